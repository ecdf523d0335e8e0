"""Ingest jobs: landed CSV downloads to typed raw tables.

Each feed's downloads are parsed from the landed lines (see
:mod:`cuenca.sources.csv_lines`).  The query functions return the parsed
rows of every accepted file; :func:`load_feed` publishes the newest accepted
download as the raw table, as a new version, so a failed or stopped load
leaves the previous table whole.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuenca.functions.expressions import finite_number, month_from_text
from cuenca.sources import publish
from cuenca.sources.csv_lines import ParsedFeed, infer_column_types, join_by_file, parse_as, parse_landed
from cuenca.sources.schemas import FEEDS
from cuenca.sources.tables import RawTables, table_path

log = logging.getLogger(__name__)

# Feeds reloaded on every refresh; the historical prices are a one-time backfill.
DAILY_FEEDS = ["produccion", "produccion_empresa", "precios_surtidor", "precio_brent"]
BACKFILL_FEED = "precios_historicos"


def parse_feed(lines: DataFrame, feed: str) -> ParsedFeed:
    _, columns = FEEDS[feed]
    return parse_landed(lines, feed, columns)


def feed_rows(parsed: ParsedFeed, feed: str, with_download_time: bool = True) -> DataFrame:
    """Rows of every accepted file: archivo, [descargado,] the feed's columns."""
    _, columns = FEEDS[feed]
    keys = ["archivo", "descargado"] if with_download_time else ["archivo"]
    return parsed.accepted_records().select(*keys, *[c for c, _ in columns])


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return RawTables(spark, base)("lineas_csv")


def ingest_precios_surtidor(spark: SparkSession, base: str) -> DataFrame:
    return feed_rows(parse_feed(_lines(spark, base), "precios_surtidor"), "precios_surtidor")


def ingest_precios_historicos(spark: SparkSession, base: str) -> DataFrame:
    return feed_rows(parse_feed(_lines(spark, base), BACKFILL_FEED), BACKFILL_FEED,
                     with_download_time=False)


def ingest_produccion(spark: SparkSession, base: str) -> DataFrame:
    return feed_rows(parse_feed(_lines(spark, base), "produccion"), "produccion")


def ingest_produccion_empresa(spark: SparkSession, base: str) -> DataFrame:
    return feed_rows(parse_feed(_lines(spark, base), "produccion_empresa"), "produccion_empresa")


def ingest_brent(spark: SparkSession, base: str) -> DataFrame:
    return feed_rows(parse_feed(_lines(spark, base), "precio_brent"), "precio_brent")


def infer_feed_schema(spark: SparkSession, base: str) -> DataFrame:
    """Inferred type of every column of every landed file."""
    return infer_column_types(_lines(spark, base))


def load_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per landed file: whether it loads (well formed) and its record count."""
    files = parse_landed(_lines(spark, base), None, []).files
    return files.select(
        "feed", "archivo", "descargado", F.col("well_formed").alias("aceptado"),
        F.when(F.col("well_formed"), F.col("records")).otherwise(F.lit(0)).cast("bigint").alias("filas"))


def feed_freshness(lines: DataFrame) -> DataFrame:
    """Per feed: its downloads, the latest and the latest accepted one, and how old the newest data in them is.

    A well-formed file is accepted here whatever its values; dates that can't be
    read are passed over.
    """
    parsed = parse_landed(lines, None, [(c, T.StringType()) for c in ["observation_date", "DCOILBRENTEU", "indice_tiempo", "fecha_vigencia"]])
    day = F.when(finite_number("DCOILBRENTEU").isNotNull(), parse_as(F.col("observation_date"), T.DateType()))
    newest = parsed.records.groupBy("archivo").agg(
        F.max(day).alias("dia"), F.max(month_from_text("indice_tiempo")).alias("mes"),
        F.max(parse_as(F.col("fecha_vigencia"), T.TimestampNTZType()).cast("date")).alias("vigencia"))
    newest_of = (F.when(F.col("feed") == "precio_brent", F.col("dia"))
                 .when(F.col("feed").isin("produccion", "produccion_empresa"), F.col("mes")).otherwise(F.col("vigencia")))
    accepted = lambda c: F.max(F.when(F.col("well_formed"), c))
    return (parsed.files.join(newest, "archivo", "left").groupBy("feed")
            .agg(F.count("*").alias("n_descargas"), F.count_if(~F.col("well_formed")).alias("n_rechazadas"),
                 F.max("descargado").alias("ultima_descarga"), accepted(F.col("descargado")).alias("ultima_aceptada"),
                 accepted(newest_of).alias("ultimo_dato"))
            .withColumn("dias_atraso", F.datediff(F.to_date("ultima_aceptada"), "ultimo_dato").cast("long")))


def frescura_fuentes(spark: SparkSession, base: str) -> DataFrame:
    """How fresh every landed feed is."""
    return feed_freshness(_lines(spark, base))


@dataclass(frozen=True)
class FeedLoad:
    """What one load did; ``rejected`` has archivo and reason of files judged for the first time."""
    feed: str
    table: str
    published: publish.Published | None
    rejected: DataFrame


def judge_files(lines: DataFrame, feed: str, raw_base: str) -> tuple[DataFrame, str]:
    """Verdicts of all landed files of ``feed``, and the revision of those made now.

    Verdicts are kept as a published table beside the raw ones.  Only files that
    are not in it, or have grown since, are parsed.
    """
    spark, target, revision = lines.sparkSession, table_path(raw_base, f"archivos_{feed}"), publish.new_version()
    landed = lines.where(F.col("feed") == feed).groupBy("archivo").agg(F.count("*").alias("lineas"))
    known = None
    if publish.is_published(spark, target):
        known = publish.read_published(spark, target)
        landed = landed.join(known, ["archivo", "lineas"], "left_anti")
        if landed.isEmpty():
            return known, revision
    new = parse_feed(lines.join(landed, "archivo", "left_semi"), feed).files.join(landed, "archivo").select(
        "archivo", "descargado", "lineas", "accepted", "reason", F.lit(revision).alias("revision"))
    if known is not None:
        new = known.join(landed, "archivo", "left_anti").unionByName(new)
    publish.publish(new, target)
    return publish.read_published(spark, target), revision


def load_feed(lines: DataFrame, feed: str, raw_base: str) -> FeedLoad:
    """Publish the newest accepted download of ``feed`` under ``raw_base``.

    The backfill feed is written once, from all accepted files and by year: a
    rerun after success changes nothing, a rerun after a stop redoes the
    unfinished write.  With no accepted file nothing is written: the previous
    raw table stays, and a backfill can still happen.
    """
    table, columns = FEEDS[feed]
    target = table_path(raw_base, table)
    files, revision = judge_files(lines, feed, raw_base)
    rejected = files.where(~F.col("accepted") & (F.col("revision") == revision)).select("archivo", "reason")
    chosen = files.where("accepted")
    if feed != BACKFILL_FEED:
        newest = chosen.agg(F.max(F.struct("descargado", "archivo")).alias("f")).first().f
        chosen = chosen.where(F.col("archivo") == (newest.archivo if newest else None))
        lines = lines.where(F.col("archivo") == (newest.archivo if newest else None))
    if chosen.isEmpty():
        log.warning("feed %s has no accepted file", feed)
        return FeedLoad(feed, table, None, rejected)
    rows = join_by_file(parse_feed(lines, feed).records, chosen.select("archivo"), "left_semi").select(*[c for c, _ in columns])
    if feed == BACKFILL_FEED:
        done = publish.publish(rows.hint("rebalance", F.col("anio")), target, partition_by=["anio"], once=True)
    else:
        done = publish.publish(rows, target)
    log.info("loaded %s into %s: %s rows (version %s)", feed, table, done.rows, done.version)
    return FeedLoad(feed, table, done, rejected)
