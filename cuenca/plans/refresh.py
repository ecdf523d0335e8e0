"""The weekday end-to-end refresh.

1. Reload the four daily feeds from their landed downloads (the newest
   accepted download of each becomes the raw table; newly rejected files are
   reported, and files judged before are not parsed again), and run the one-time historical backfill if it has never
   completed.  Reports of the current board that the history lacks are added to
   a table that begins with it, so that monthly prices advance with each board.
2. Rebuild staging (lazy views over the new raw tables) and all ten fact
   tables; each fact table is published as a new version and read back, so
   later tables reuse it instead of recomputing its lineage.
3. Run the six data tests on the published fact tables and publish their
   results.  Tests report; they never block or alter the published data.

Everything is written under a warehouse folder with one sub-folder per layer
(``raw``, ``marts``, ``tests``).
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuenca.operators.quality import test_results
from cuenca.plans import dims, marts, staging
from cuenca.plans.history import UPDATED, update_history
from cuenca.plans.ingest import BACKFILL_FEED, DAILY_FEEDS, load_feed
from cuenca.session import default_warehouse
from cuenca.sources import publish
from cuenca.sources.tables import RawTables, table_folders, table_path

log = logging.getLogger(__name__)

REPORT_SCHEMA = T.StructType([
    T.StructField("capa", T.StringType()), T.StructField("tabla", T.StringType()),
    T.StructField("version", T.StringType()), T.StructField("filas", T.LongType()),
    T.StructField("detalle", T.StringType()),
])


def _publish_and_read(df: DataFrame, root: str, report: list, layer: str, name: str) -> DataFrame:
    done = publish.publish(df, root)
    report.append((layer, name, done.version, done.rows, None))
    log.info("published %s %s: %s rows", layer, name, done.rows)
    return publish.read_published(df.sparkSession, root)


# Each fact table with its builder and the staged or fact tables that it is built from, in order.
MARTS = [
    ("fct_produccion", marts.fct_produccion, ["stg_produccion"]),
    ("fct_produccion_empresa", marts.fct_produccion_empresa, ["stg_produccion_empresa"]),
    ("fct_precios_surtidor", marts.fct_precios_surtidor, ["stg_precios_surtidor"]),
    ("fct_brent_actual", marts.fct_brent_actual, ["stg_brent"]),
    ("fct_brent_mensual", marts.fct_brent_mensual, ["stg_brent"]),
    ("fct_nafta_mensual", marts.fct_nafta_mensual, ["stg_precios_historicos"]),
    ("fct_comparativa_mensual", marts.fct_comparativa_mensual,
     ["fct_produccion", "fct_brent_mensual", "fct_nafta_mensual"]),
    ("fct_indices_comparativos", marts.fct_indices_comparativos, ["fct_comparativa_mensual"]),
    ("fct_indices_nafta_brent", marts.fct_indices_nafta_brent, ["fct_nafta_mensual", "fct_brent_mensual"]),
    ("fct_posicion_historica", marts.fct_posicion_historica, ["fct_comparativa_mensual"]),
]
KEYED = {"fct_produccion": "produccion_id", "fct_produccion_empresa": "produccion_empresa_id",
         "fct_precios_surtidor": "precio_id"}
STAGING = [
    ("stg_produccion", staging.stg_produccion, "produccion_petroleo"),
    ("stg_produccion_empresa", staging.stg_produccion_empresa, "produccion_petroleo_empresa"),
    ("stg_brent", staging.stg_brent, "precio_brent"),
    ("stg_precios_surtidor", staging.stg_precios_surtidor, "precios_surtidor"),
    ("stg_precios_historicos", staging.stg_precios_historicos, "precios_historicos_raw"),
]
DIMENSIONS = [
    ("dim_tipo_horario", dims.dim_tipo_horario), ("dim_bandera", dims.dim_bandera),
    ("dim_tipo_combustible", dims.dim_tipo_combustible),
]


def refresh_marts(spark: SparkSession, raw_base: str, marts_base: str, report: list) -> dict[str, DataFrame]:
    """Publish every fact table and dimension whose inputs exist, and register
    the staged tables as temporary views under their names; report the rest."""
    raw = RawTables(spark, raw_base)
    there = lambda name: publish.is_published(spark, table_path(raw_base, name))
    tables = {}
    for name, build, source in STAGING:
        if source == "precios_historicos_raw" and there(UPDATED):
            source = UPDATED
        if there(source):
            tables[name] = build(raw(source))
            tables[name].createOrReplaceTempView(name)
    if there("precios_historicos_raw"):
        outliers = staging.history_year_outliers(raw("precios_historicos_raw")).count()
        report.append(("staging", "stg_precios_historicos", None, outliers, "rows rejected for their year"))
    for name, build, inputs in MARTS:
        missing = [i for i in inputs if i not in tables]
        if missing:
            report.append(("marts", name, None, None, f"not built: {', '.join(missing)} missing"))
        else:
            tables[name] = _publish_and_read(build(*[tables[i] for i in inputs]), table_path(marts_base, name),
                                             report, "marts", name)
    if there("precios_surtidor"):
        for name, build in DIMENSIONS:
            _publish_and_read(build(raw("precios_surtidor")), table_path(marts_base, name), report, "dims", name)
    return tables


def run_refresh(spark: SparkSession, lines: DataFrame, warehouse: str) -> DataFrame:
    """Run the whole refresh; returns one report row per step and per newly rejected file."""
    raw_base, marts_base = f"{warehouse}/raw", f"{warehouse}/marts"
    report: list[tuple] = []
    rejected = []
    for feed in DAILY_FEEDS + [BACKFILL_FEED]:
        load = load_feed(lines, feed, raw_base)
        rejected.append(load.rejected)
        if load.published is not None:
            detail = "written" if load.published.written else "kept: loaded once before"
            report.append(("raw", load.table, load.published.version, load.published.rows, detail))
        elif not publish.is_published(spark, table_path(raw_base, load.table)):
            report.append(("raw", load.table, None, None, f"missing: feed {feed} has no accepted download yet"))

    prices = ["precios_historicos_raw", "precios_surtidor"]
    if all(publish.is_published(spark, table_path(raw_base, name)) for name in prices):
        done = update_history(*[RawTables(spark, raw_base)(name) for name in prices], table_path(raw_base, UPDATED),
                              table_folders(spark, raw_base, "precios_historicos_raw"))
        report.append(("raw", UPDATED, done.version, done.rows, "reports added from the current board"))

    facts = refresh_marts(spark, raw_base, marts_base, report)
    tested = [test_results(facts[name], key, name) for name, key in KEYED.items() if name in facts]
    if tested:
        tests = _publish_and_read(reduce(DataFrame.unionByName, tested), table_path(f"{warehouse}/tests", "data_test_summary"),
                                  report, "tests", "data_test_summary")
        for row in tests.where(~F.col("aprobada")).collect():
            log.warning("data test %s %s on %s: %s failures", row["prueba"], row["columna"],
                        row["tabla"], row["fallas"])
    files = reduce(DataFrame.unionByName, rejected).select(
        F.lit("rechazo").alias("capa"), F.col("archivo").alias("tabla"), F.lit(None).cast("string").alias("version"),
        F.lit(None).cast("long").alias("filas"), F.col("reason").alias("detalle"))
    return spark.createDataFrame(report, REPORT_SCHEMA).unionByName(files)


def daily_refresh(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Refresh from the landed downloads under ``base`` into ``warehouse``."""
    lines = RawTables(spark, base)("lineas_csv")
    return run_refresh(spark, lines, warehouse or default_warehouse(spark, base))
