"""Streaming jobs fed in pieces, stopped and restarted, end with the same
result as the batch jobs over the whole input."""

import datetime as dt

from pyspark.sql import functions as F

from cuenca.plans import ingest, marts, staging
from cuenca.sources import publish
from cuenca.sources.schemas import BRENT, LINEAS_CSV, PRECIOS_SURTIDOR, struct_type
from cuenca.sources.tables import table_path
from cuenca.streaming import brent_stream, ingest_stream
from tests.conftest import data_dir


def _drop(df, folder):
    df.write.mode("append").parquet(folder)


def test_brent_stream_late_days_and_restart(spark, scratch):
    raw = spark.read.parquet(f"{data_dir()}/sf0.01/precio_brent.parquet")
    src = f"{scratch}/src"
    # Recent days land first, old days arrive late, in two restarts.
    _drop(raw.where(F.col("observation_date") >= F.lit(dt.date(2010, 1, 1))), src)
    q = brent_stream.start(spark, src, f"{scratch}/mart", f"{scratch}/ckpt")
    q.awaitTermination()
    _drop(raw.where(F.col("observation_date") < F.lit(dt.date(2010, 1, 1))), src)
    q = brent_stream.start(spark, src, f"{scratch}/mart", f"{scratch}/ckpt")
    q.awaitTermination()
    q = brent_stream.start(spark, src, f"{scratch}/mart", f"{scratch}/ckpt")
    q.awaitTermination()
    got = publish.read_published(spark, f"{scratch}/mart")
    want = marts.fct_brent_mensual(staging.stg_brent(raw)).drop("brent_mensual_id")
    assert got.count() == want.count()
    joined = got.alias("g").join(want.alias("w"), "periodo")
    bad = joined.where(
        (F.abs(F.col("g.precio_promedio_usd_barril") - F.col("w.precio_promedio_usd_barril")) > 1e-9)
        | ~F.col("g.es_ultimo_periodo").eqNullSafe(F.col("w.es_ultimo_periodo"))
        | (F.coalesce(F.abs(F.col("g.variacion_interanual_pct") - F.col("w.variacion_interanual_pct")),
                      F.lit(0.0)) > 1e-9)
        | (F.col("g.variacion_interanual_pct").isNull() != F.col("w.variacion_interanual_pct").isNull()))
    assert bad.count() == 0


def test_ingest_stream_lines_in_any_order_with_restart(spark, scratch):
    lines = spark.read.parquet(f"{data_dir()}/odd/lineas_csv.parquet").where(
        F.col("feed") == "precios_surtidor")
    src, root = f"{scratch}/lines", f"{scratch}/state"
    # Each file's lines are split over three drops, the later lines first.
    parts = [F.col("nro_linea") % 3 == 2, F.col("nro_linea") % 3 == 0, F.col("nro_linea") % 3 == 1]
    for i, cond in enumerate(parts):
        _drop(lines.where(cond), src)
        q = ingest_stream.start(spark, src, root)
        q.awaitTermination()
        emitted = ingest_stream.IngestState(spark, root).output().count()
        if i < 2:
            assert emitted == 0
    ingest_stream.flush(spark, root)
    got = ingest_stream.IngestState(spark, root).output()
    want = ingest.feed_rows(ingest.parse_feed(lines, "precios_surtidor"), "precios_surtidor").select(*got.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    q = ingest_stream.start(spark, src, root)
    q.awaitTermination()
    ingest_stream.flush(spark, root)
    assert ingest_stream.IngestState(spark, root).output().count() == want.count()


def test_brent_stream_of_a_published_table(spark, scratch):
    raw = spark.read.parquet(f"{data_dir()}/sf0.01/precio_brent.parquet")
    early = F.col("observation_date") < F.lit(dt.date(2000, 1, 1))
    for rows in (raw.where(early), raw):  # the second version replaces the first
        publish.publish(rows, table_path(scratch, "precio_brent"))
        got = brent_stream.stream_brent_mensual(spark, scratch)
        want = marts.fct_brent_mensual(staging.stg_brent(rows))
        assert got.count() == want.count()
        total = F.round(F.sum("precio_promedio_usd_barril"), 6)
        assert got.agg(total).first() == want.agg(total).first()


def test_repeated_lines_do_not_complete_a_file(spark, scratch):
    """Made-up download of three lines whose second arrives last, after the third came twice."""
    header = ",".join(c for c, _ in PRECIOS_SURTIDOR)
    text = [header, "2024-01" + "," * (len(PRECIOS_SURTIDOR) - 1), "2024-02" + "," * (len(PRECIOS_SURTIDOR) - 1)]
    for i, numbers in enumerate([[1, 3, 3], [2]]):
        rows = [("precios_surtidor", "f", dt.datetime(2024, 1, 1), n, text[n - 1]) for n in numbers]
        state = ingest_stream.IngestState(spark, f"{scratch}/state")
        ingest_stream.process_batch(state, spark.createDataFrame(rows, struct_type(LINEAS_CSV)), ingest_stream.batch_key(i), flush=True)
        assert state.output().count() == [0, 2][i]
