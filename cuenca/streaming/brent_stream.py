"""Monthly Brent mart kept up to date as daily prices arrive.

A streaming aggregation keeps, per month, the sum and count of valid daily
prices in Spark's state store; a late or out-of-order day simply updates its
month.  Every micro-batch hands the complete per-month table (a few hundred
rows: one per calendar month) to ``foreachBatch``, which derives the mean,
the twelve-row change and the latest-month flag with the same operators as
the batch mart and publishes the result as a new table version.  The
checkpoint keeps offsets and state, so a restart after a stop resumes
without double counting.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.functions.expressions import finite_number, month_of
from cuenca.operators.timeseries import flag_latest, period_change
from cuenca.session import checkpoint_root
from cuenca.sources import publish
from cuenca.sources.schemas import BRENT, struct_type
from cuenca.sources.tables import stream_source

COLUMNS = ["periodo", "precio_promedio_usd_barril", "variacion_interanual_pct", "es_ultimo_periodo"]


def monthly_state(daily: DataFrame) -> DataFrame:
    """Per-month sum and count of valid prices (a streaming aggregate)."""
    price = finite_number("DCOILBRENTEU")
    return (daily.select(month_of("observation_date").alias("periodo"), price.alias("p"))
            .where(F.col("p").isNotNull())
            .groupBy("periodo").agg(F.sum("p").alias("suma"), F.count("p").alias("dias")))


def mart_from_state(state: DataFrame) -> DataFrame:
    df = state.select("periodo", (F.col("suma") / F.col("dias")).alias("precio_promedio_usd_barril"))
    df = period_change(df, "periodo", "precio_promedio_usd_barril")
    return flag_latest(df, "periodo", "es_ultimo_periodo", one_per_time=True).select(*COLUMNS)


def start(spark: SparkSession, source: str, sink: str, checkpoint: str,
          available_now: bool = True, max_files_per_trigger: int | None = None,
          file_glob: str | None = None):
    """Start the stream from the Parquet folder ``source`` into ``sink``."""
    reader = spark.readStream.schema(struct_type(BRENT))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    daily = reader.parquet(source)

    def publish_batch(state: DataFrame, batch_id: int) -> None:
        publish.publish(mart_from_state(state), sink)

    writer = (monthly_state(daily).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_brent_mensual(spark: SparkSession, base: str) -> DataFrame:
    """Bring the monthly Brent mart up to date with every price landed in
    ``base`` and return it.  Progress lives under the shared checkpoint
    folder, so each call only processes what arrived since the last one."""
    source, glob = stream_source(spark, base, "precio_brent")
    key = hashlib.sha1(f"{source}/{glob}".encode("utf-8")).hexdigest()[:16]
    root = f"{checkpoint_root(spark)}/cuenca-streams/brent_mensual/{key}"
    query = start(spark, source, f"{root}/mart", f"{root}/checkpoint", file_glob=glob)
    query.awaitTermination()
    return publish.read_published(spark, f"{root}/mart")
