"""Staging: rename, type and filter one raw table each.

Staging relations are lazy DataFrames (views); the marts read them and
Catalyst inlines them, so filters and column pruning reach the raw scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuenca.functions.expressions import finite_number, month_from_text, title_case

# Label of the published national total row in the province feed.
NATIONAL_TOTAL = "Estado Nacional"

# Report years the historical price feed is trusted for; typos such as 6102
# fall outside.
FIRST_YEAR = 2016
LAST_YEAR = 2026


def stg_produccion(raw: DataFrame) -> DataFrame:
    """Province output: month parsed, measure renamed, total and NULL
    provinces removed (``!=`` drops NULL too)."""
    return raw.where(F.col("provincia") != F.lit(NATIONAL_TOTAL)).select(
        month_from_text("indice_tiempo").alias("periodo"),
        "anio", "mes", "provincia",
        F.col("produccion_petroleo_promedio_dia_m3").alias("produccion_promedio_dia_m3"),
    )


def stg_produccion_empresa(raw: DataFrame) -> DataFrame:
    """Company output: month parsed and measure renamed; no row removed."""
    return raw.select(
        month_from_text("indice_tiempo").alias("periodo"),
        "anio", "mes", "empresa",
        F.col("produccion_petroleo_promedio_dia_m3").alias("produccion_promedio_dia_m3"),
    )


def stg_brent(raw: DataFrame) -> DataFrame:
    """Daily Brent: keep days whose price text is a finite number."""
    price = finite_number("DCOILBRENTEU")
    return (raw.select(F.col("observation_date").alias("fecha"), price.alias("precio_usd_barril"))
            .where(F.col("precio_usd_barril").isNotNull()))


def stg_precios_surtidor(raw: DataFrame) -> DataFrame:
    """Current pump prices: brand renamed, province title-cased, geometry
    text and brand id dropped; no row removed."""
    return raw.select(
        "fecha_vigencia", "indice_tiempo", "idempresa", "cuit", "empresa",
        F.col("empresabandera").alias("bandera"),
        "direccion", "localidad",
        title_case("provincia").alias("provincia"),
        "region", "idproducto", "producto", "idtipohorario", "tipohorario",
        "precio", "latitud", "longitud",
    )


def in_year_range(first: int = FIRST_YEAR, last: int = LAST_YEAR):
    return F.col("anio").between(first, last)


def stg_precios_historicos(raw: DataFrame, first: int = FIRST_YEAR,
                           last: int = LAST_YEAR) -> DataFrame:
    """Historical pump prices within the trusted report years, brand renamed,
    province title-cased; repeated rows, NULL prices and rows without
    coordinates stay."""
    return raw.where(in_year_range(first, last)).select(
        "idempresa", "empresa", F.col("empresabandera").alias("bandera"),
        "direccion", "localidad", title_case("provincia").alias("provincia"),
        "idproducto", "producto", "idtipohorario", "tipohorario", "precio",
        "fecha_vigencia", "anio", "mes", "latitud", "longitud",
    )


def history_year_outliers(raw: DataFrame, first: int = FIRST_YEAR,
                          last: int = LAST_YEAR) -> DataFrame:
    """Historical reports staging rejects: report year NULL or out of range."""
    return raw.where(~F.coalesce(in_year_range(first, last), F.lit(False))).select(
        "idempresa", "idproducto", "idtipohorario", "precio", "fecha_vigencia", "anio", "mes")
