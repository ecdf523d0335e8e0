"""Marts: the fact tables, each a thin composition of general operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuenca.functions.expressions import month_from_parts, month_of, surrogate_key
from cuenca.operators.ranking import share_and_rank
from cuenca.operators.timeseries import (
    align_series, flag_latest, flag_reliable_periods, period_change, range_position, rebase)

# Product id of regular petrol ("nafta super") in the price feeds.
PETROL_PRODUCT = 2

# Grain of a current pump price: station, coordinates, product, tariff and
# effective time (one firm may reuse an address for two stations).
PRICE_GRAIN = ["idempresa", "latitud", "longitud", "idproducto", "idtipohorario", "fecha_vigencia"]


def fct_produccion(stg: DataFrame) -> DataFrame:
    """Province output per month with key, reliability flags, share of the
    month's total and rank within the month."""
    df = flag_reliable_periods(stg)
    df = df.withColumn("produccion_id", surrogate_key(df, ["periodo", "provincia"]))
    df = share_and_rank(df, "produccion_promedio_dia_m3", ["periodo"], tie_break=["provincia", "anio", "mes"])
    return df.select(
        "produccion_id", "periodo", "anio", "mes", "provincia", "produccion_promedio_dia_m3",
        "es_ultimo_periodo_confiable", "es_periodo_confiable", "participacion_pct",
        "ranking_periodo")


def fct_produccion_empresa(stg: DataFrame) -> DataFrame:
    """Company output per month with key and the same reliability flags."""
    df = flag_reliable_periods(stg)
    df = df.withColumn("produccion_empresa_id", surrogate_key(df, ["periodo", "empresa"]))
    return df.select(
        "produccion_empresa_id", "periodo", "anio", "mes", "empresa",
        "produccion_promedio_dia_m3", "es_ultimo_periodo_confiable", "es_periodo_confiable")


def fct_precios_surtidor(stg: DataFrame) -> DataFrame:
    """Current pump prices with both coordinates, keyed on the price grain.
    Repeated rows are kept; the data tests report them."""
    df = stg.where(F.col("latitud").isNotNull() & F.col("longitud").isNotNull())
    df = df.withColumns({
        "precio_id": surrogate_key(df, PRICE_GRAIN),
        "fecha_vigencia_dia": F.col("fecha_vigencia").cast("date"),
    })
    return df.select(
        "precio_id", "fecha_vigencia", "fecha_vigencia_dia", "idempresa", "cuit", "empresa",
        "bandera", "direccion", "localidad", "provincia", "region", "idproducto", "producto",
        "idtipohorario", "tipohorario", "precio", "latitud", "longitud")


def fct_brent_actual(stg: DataFrame) -> DataFrame:
    """Every valid daily Brent price, the latest date flagged."""
    return flag_latest(stg, "fecha", "es_ultimo_dato").select(
        "fecha", "precio_usd_barril", "es_ultimo_dato")


def brent_monthly_mean(stg: DataFrame) -> DataFrame:
    """Unweighted mean of the valid daily prices of each calendar month."""
    return stg.groupBy(month_of("fecha").alias("periodo")).agg(
        F.avg("precio_usd_barril").alias("precio_promedio_usd_barril"))


def fct_brent_mensual(stg: DataFrame) -> DataFrame:
    """Monthly mean Brent, change against twelve rows earlier, latest month
    flagged (even when unfinished)."""
    df = period_change(brent_monthly_mean(stg), "periodo", "precio_promedio_usd_barril")
    df = flag_latest(df, "periodo", "es_ultimo_periodo", one_per_time=True)
    df = df.withColumn("brent_mensual_id", surrogate_key(df, ["periodo"]))
    return df.select("brent_mensual_id", "periodo", "precio_promedio_usd_barril",
                     "variacion_interanual_pct", "es_ultimo_periodo")


def petrol_monthly_mean(stg_hist: DataFrame) -> DataFrame:
    """Mean regular-petrol price per report month over all reports (both
    tariffs, repeats, late reports and rows without coordinates count)."""
    return (stg_hist.where(F.col("idproducto") == PETROL_PRODUCT)
            .groupBy(month_from_parts("anio", "mes").alias("periodo"))
            .agg(F.avg("precio").alias("precio_promedio_ars_litro")))


def fct_nafta_mensual(stg_hist: DataFrame) -> DataFrame:
    """Monthly mean petrol price with twelve-row change and latest month flag."""
    df = period_change(petrol_monthly_mean(stg_hist), "periodo", "precio_promedio_ars_litro")
    df = flag_latest(df, "periodo", "es_ultimo_periodo", one_per_time=True)
    df = df.withColumn("nafta_mensual_id", surrogate_key(df, ["periodo"]))
    return df.select("nafta_mensual_id", "periodo", "precio_promedio_ars_litro",
                     "variacion_interanual_pct", "es_ultimo_periodo")


def national_output(fct_prod: DataFrame) -> DataFrame:
    """National output per reliable month, summed from the provinces."""
    return (fct_prod.where(F.col("es_periodo_confiable"))
            .groupBy("periodo")
            .agg(F.sum("produccion_promedio_dia_m3").alias("produccion_nacional_m3_dia")))


def fct_comparativa_mensual(fct_prod: DataFrame, brent_mensual: DataFrame,
                            nafta_mensual: DataFrame) -> DataFrame:
    """Output, Brent and petrol side by side: one row per month in any series."""
    df = align_series([
        national_output(fct_prod),
        brent_mensual.select("periodo", "precio_promedio_usd_barril"),
        nafta_mensual.select("periodo", "precio_promedio_ars_litro"),
    ], on="periodo", how="full")
    return df.select("periodo", "produccion_nacional_m3_dia", "precio_promedio_usd_barril",
                     "precio_promedio_ars_litro")


def output_and_brent(fct_prod: DataFrame, brent_mensual: DataFrame) -> DataFrame:
    """The months and columns of the comparison that need no pump prices."""
    return align_series([national_output(fct_prod), brent_mensual.select("periodo", "precio_promedio_usd_barril")],
                        on="periodo", how="full")


def fct_indices_comparativos(comparativa: DataFrame) -> DataFrame:
    """Output and Brent as base-100 indices from the first month with both."""
    both = comparativa.where(F.col("produccion_nacional_m3_dia").isNotNull()
                             & F.col("precio_promedio_usd_barril").isNotNull())
    df = rebase(both, "periodo", {"indice_produccion": "produccion_nacional_m3_dia",
                                  "indice_brent": "precio_promedio_usd_barril"})
    return df.select("periodo", "produccion_nacional_m3_dia", "precio_promedio_usd_barril",
                     "indice_produccion", "indice_brent")


def fct_indices_nafta_brent(nafta_mensual: DataFrame, brent_mensual: DataFrame) -> DataFrame:
    """Petrol and Brent as base-100 indices from their first common month."""
    both = align_series([
        nafta_mensual.select("periodo", "precio_promedio_ars_litro"),
        brent_mensual.select("periodo", "precio_promedio_usd_barril"),
    ], on="periodo", how="inner")
    df = rebase(both, "periodo", {"indice_nafta": "precio_promedio_ars_litro",
                                  "indice_brent": "precio_promedio_usd_barril"})
    return df.select("periodo", "precio_promedio_ars_litro", "precio_promedio_usd_barril",
                     "indice_nafta", "indice_brent")


# Gauge labels and the comparison column each one reads.
GAUGES = {"brent": "precio_promedio_usd_barril", "produccion_nacional": "produccion_nacional_m3_dia"}


def fct_posicion_historica(comparativa: DataFrame) -> DataFrame:
    """Latest Brent and national output placed within their own full range."""
    long = comparativa.select("periodo", *[F.col(src).alias(label) for label, src in GAUGES.items()])
    long = long.unpivot("periodo", list(GAUGES), "indicador", "valor")
    return range_position(long, "periodo", "valor", ["indicador"]).select(
        "indicador", "valor_actual", "valor_minimo", "valor_maximo", "pct_posicion_historica")
