"""Named jobs: each takes a SparkSession and the folder holding the raw
tables and returns the job's result as a lazy DataFrame.

The jobs only wire raw tables to the staging, mart and report builders; all
logic lives in those modules.  Nothing here collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.operators.quality import check_not_null, check_unique, test_results
from cuenca.operators.streaks import streak_variation as streak_scan
from cuenca.plans import dims, marts, panels, prices, reports, staging
from cuenca.session import default_warehouse
from cuenca.sources import publish
from cuenca.sources.tables import RawTables


# ---------------------------------------------------------------- staging
def stg_produccion(spark: SparkSession, base: str) -> DataFrame:
    return staging.stg_produccion(RawTables(spark, base)("produccion_petroleo"))


def stg_produccion_empresa(spark: SparkSession, base: str) -> DataFrame:
    return staging.stg_produccion_empresa(RawTables(spark, base)("produccion_petroleo_empresa"))


def stg_brent(spark: SparkSession, base: str) -> DataFrame:
    return staging.stg_brent(RawTables(spark, base)("precio_brent"))


def stg_precios_surtidor(spark: SparkSession, base: str) -> DataFrame:
    return staging.stg_precios_surtidor(RawTables(spark, base)("precios_surtidor"))


def stg_precios_historicos(spark: SparkSession, base: str) -> DataFrame:
    return staging.stg_precios_historicos(RawTables(spark, base)("precios_historicos_raw"))


def history_year_outliers(spark: SparkSession, base: str) -> DataFrame:
    return staging.history_year_outliers(RawTables(spark, base)("precios_historicos_raw"))


# ------------------------------------------------------------------ marts
def fct_produccion(spark: SparkSession, base: str) -> DataFrame:
    return marts.fct_produccion(stg_produccion(spark, base))


def fct_produccion_empresa(spark: SparkSession, base: str) -> DataFrame:
    return marts.fct_produccion_empresa(stg_produccion_empresa(spark, base))


def fct_precios_surtidor(spark: SparkSession, base: str) -> DataFrame:
    return marts.fct_precios_surtidor(stg_precios_surtidor(spark, base))


def fct_brent_actual(spark: SparkSession, base: str) -> DataFrame:
    return marts.fct_brent_actual(stg_brent(spark, base))


def fct_brent_mensual(spark: SparkSession, base: str) -> DataFrame:
    return marts.fct_brent_mensual(stg_brent(spark, base))


def fct_nafta_mensual(spark: SparkSession, base: str) -> DataFrame:
    return marts.fct_nafta_mensual(stg_precios_historicos(spark, base))


def fct_comparativa_mensual(spark: SparkSession, base: str) -> DataFrame:
    return marts.fct_comparativa_mensual(
        fct_produccion(spark, base), fct_brent_mensual(spark, base), fct_nafta_mensual(spark, base))


def fct_indices_comparativos(spark: SparkSession, base: str) -> DataFrame:
    return marts.fct_indices_comparativos(
        marts.output_and_brent(fct_produccion(spark, base), fct_brent_mensual(spark, base)))


def fct_indices_nafta_brent(spark: SparkSession, base: str) -> DataFrame:
    return marts.fct_indices_nafta_brent(fct_nafta_mensual(spark, base), fct_brent_mensual(spark, base))


def fct_posicion_historica(spark: SparkSession, base: str) -> DataFrame:
    return marts.fct_posicion_historica(
        marts.output_and_brent(fct_produccion(spark, base), fct_brent_mensual(spark, base)))


# ---------------------------------------------------------- data tests
# The three keyed fact tables and their id columns, as declared tests.
KEYED_FACTS = [
    ("fct_produccion", "produccion_id", fct_produccion),
    ("fct_produccion_empresa", "produccion_empresa_id", fct_produccion_empresa),
    ("fct_precios_surtidor", "precio_id", fct_precios_surtidor),
]


def check_unique_keys(spark: SparkSession, base: str) -> DataFrame:
    parts = [check_unique(build(spark, base), col, table) for table, col, build in KEYED_FACTS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_not_null_keys(spark: SparkSession, base: str) -> DataFrame:
    parts = [check_not_null(build(spark, base), col, table) for table, col, build in KEYED_FACTS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def data_test_summary(spark: SparkSession, base: str) -> DataFrame:
    parts = [test_results(build(spark, base), col, table) for table, col, build in KEYED_FACTS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- reports
def report_national_trend(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_national_trend(fct_produccion(spark, base))


def report_province_series(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_province_series(fct_produccion(spark, base))


def report_province_ranking(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_province_ranking(fct_produccion(spark, base))


def report_company_share(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_company_share(stg_produccion_empresa(spark, base))


def report_price_scorecards(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_price_scorecards(
        fct_brent_actual(spark, base), fct_brent_mensual(spark, base), fct_nafta_mensual(spark, base))


def report_correlation(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_correlation(fct_comparativa_mensual(spark, base))


def report_fuel_scorecards(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_fuel_scorecards(RawTables(spark, base)("precios_surtidor"))


def report_price_by_province(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_price_by_province(RawTables(spark, base)("precios_surtidor"))


def report_price_by_brand(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_price_by_brand(RawTables(spark, base)("precios_surtidor"))


def surtidor_sin_coordenadas(spark: SparkSession, base: str) -> DataFrame:
    return reports.surtidor_sin_coordenadas(RawTables(spark, base)("precios_surtidor"))


def reconcile_national_total(spark: SparkSession, base: str) -> DataFrame:
    return reports.reconcile_national_total(RawTables(spark, base)("produccion_petroleo"))


def brent_interanual_calendario(spark: SparkSession, base: str) -> DataFrame:
    return reports.brent_interanual_calendario(marts.brent_monthly_mean(stg_brent(spark, base)))


def produccion_interanual_provincia(spark: SparkSession, base: str) -> DataFrame:
    return reports.entity_interanual(stg_produccion(spark, base), "provincia")


def produccion_empresa_interanual(spark: SparkSession, base: str) -> DataFrame:
    return reports.entity_interanual(stg_produccion_empresa(spark, base), "empresa")


def streak_variation(spark: SparkSession, base: str) -> DataFrame:
    """Daily Brent change against the last different price."""
    daily = stg_brent(spark, base)
    df = streak_scan(daily, ["fecha"], "precio_usd_barril", chunk=F.year("fecha"))
    return df.select("fecha", "precio_usd_barril", "racha_id", "precio_anterior", "variacion")


# ------------------------------------------------------------------ panels
def _history(spark: SparkSession, base: str) -> DataFrame:
    return RawTables(spark, base)("precios_historicos_raw")


def variacion_racha_surtidor(spark: SparkSession, base: str) -> DataFrame:
    return panels.variacion_racha_surtidor(_history(spark, base))


def precio_vigente_historico(spark: SparkSession, base: str) -> DataFrame:
    return panels.precio_vigente_historico(_history(spark, base))


def precio_mensual_provincia_producto(spark: SparkSession, base: str) -> DataFrame:
    return panels.precio_mensual_provincia_producto(_history(spark, base))


def indice_precio_provincia_producto(spark: SparkSession, base: str) -> DataFrame:
    return panels.indice_precio_provincia_producto(_history(spark, base))


def posicion_historica_provincia_producto(spark: SparkSession, base: str) -> DataFrame:
    return panels.posicion_historica_provincia_producto(_history(spark, base))


def precio_mensual_bandera_producto(spark: SparkSession, base: str) -> DataFrame:
    return panels.precio_mensual_bandera_producto(_history(spark, base))


def approx_median_price_province_product(spark: SparkSession, base: str) -> DataFrame:
    return panels.approx_median_price_province_product(_history(spark, base))


def approx_distinct_stations_month(spark: SparkSession, base: str) -> DataFrame:
    return panels.approx_distinct_stations_month(_history(spark, base))


# -------------------------------------------------------------- dimensions
def dim_tipo_horario(spark: SparkSession, base: str) -> DataFrame:
    return dims.dim_tipo_horario(RawTables(spark, base)("precios_surtidor"))


def dim_bandera(spark: SparkSession, base: str) -> DataFrame:
    return dims.dim_bandera(RawTables(spark, base)("precios_surtidor"))


def dim_tipo_combustible(spark: SparkSession, base: str) -> DataFrame:
    return dims.dim_tipo_combustible(RawTables(spark, base)("precios_surtidor"))


def normalize_province(spark: SparkSession, base: str) -> DataFrame:
    raw = RawTables(spark, base)
    spellings = raw("precios_surtidor").select("provincia").unionByName(
        raw("precios_historicos_raw").select("provincia"))
    return dims.normalize_province(spellings, raw("provincias"))


def precios_atipicos_historico(spark: SparkSession, base: str) -> DataFrame:
    return panels.precios_atipicos_historico(RawTables(spark, base)("precios_historicos_raw"))


def rezago_reporte(spark: SparkSession, base: str) -> DataFrame:
    return panels.rezago_reporte(RawTables(spark, base)("precios_historicos_raw"))


def precio_vigente_provincia(spark: SparkSession, base: str) -> DataFrame:
    raw = RawTables(spark, base)
    return panels.precio_vigente_provincia(raw("precios_surtidor"), raw("provincias"))


# ------------------------------------------------- prices in force, time and place
def precio_en_vigor_diario(spark: SparkSession, base: str) -> DataFrame:
    return prices.precio_en_vigor_diario(_history(spark, base))


def traslado_brent_surtidor(spark: SparkSession, base: str) -> DataFrame:
    return prices.traslado_brent_surtidor(_history(spark, base), RawTables(spark, base)("precio_brent"))


def brecha_precio_5km(spark: SparkSession, base: str) -> DataFrame:
    return prices.brecha_precio_5km(RawTables(spark, base)("precios_surtidor"))


def liderazgo_precios_bandera(spark: SparkSession, base: str) -> DataFrame:
    return prices.liderazgo_precios_bandera(_history(spark, base))


def quiebres_precio_mensual(spark: SparkSession, base: str) -> DataFrame:
    return panels.quiebres_precio_mensual(_history(spark, base))


def dim_estacion(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """The stations, published as a table in ``warehouse``."""
    root = f"{warehouse or default_warehouse(spark, base)}/dims/dim_estacion.parquet"
    publish.publish(dims.dim_estacion(RawTables(spark, base)("precios_surtidor"), _history(spark, base)), root)
    return publish.read_published(spark, root)


def empresas_nombres_parecidos(spark: SparkSession, base: str) -> DataFrame:
    raw = RawTables(spark, base)
    tables = [raw(t).select("empresa") for t in ["produccion_petroleo_empresa", "precios_surtidor", "precios_historicos_raw"]]
    return dims.empresas_nombres_parecidos(tables[0].union(tables[1]).union(tables[2]))
