"""Panel analytics over the full pump-price report history.

Every query here handles all stations, provinces, brands and products in one
pass.  Monthly means are built with grouped aggregates that combine map-side
(so the hot station that holds a large share of all reports is summed
locally before any shuffle), and windows only ever run over the per-month
aggregates, keyed by series.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuenca.functions.expressions import month_from_parts, title_case
from cuenca.operators.breaks import least_penalty, level_shifts
from cuenca.operators.streaks import streak_variation
from cuenca.operators.timeseries import period_change, range_position, rebase
from cuenca.plans.dims import fold_province, jurisdiction_names
from cuenca.plans.staging import FIRST_YEAR, LAST_YEAR, in_year_range

SERIES = ["idempresa", "idproducto", "idtipohorario"]


def trusted_reports(raw_hist: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    return raw_hist.where(in_year_range(first, last))


def _monthly_rows(raw_hist: DataFrame) -> DataFrame:
    return trusted_reports(raw_hist).where(F.col("mes").isNotNull())


def monthly_price_by_province(raw_hist: DataFrame) -> DataFrame:
    """Mean price and report count per (title-cased province, product, month).

    The partial aggregate runs on the raw province spelling; title-casing is
    applied to the few distinct spellings afterwards and the partial sums
    are merged, so the text work does not scale with the report count.
    """
    partial = (_monthly_rows(raw_hist)
               .groupBy("provincia", "idproducto", "anio", "mes")
               .agg(F.sum("precio").alias("_s"), F.count("precio").alias("_n"),
                    F.count(F.lit(1)).alias("_rows")))
    return (partial.groupBy(title_case("provincia").alias("provincia"), "idproducto",
                            month_from_parts("anio", "mes").alias("periodo"))
            .agg(F.try_divide(F.sum("_s"), F.sum("_n")).alias("precio_promedio"),
                 F.sum("_rows").cast("bigint").alias("n_reportes")))


def precio_mensual_provincia_producto(raw_hist: DataFrame) -> DataFrame:
    """Monthly mean price per province and product with the change against
    twelve rows earlier in the same series."""
    monthly = monthly_price_by_province(raw_hist)
    df = period_change(monthly, "periodo", "precio_promedio", by=["provincia", "idproducto"])
    return df.select("provincia", "idproducto", "periodo", "precio_promedio", "n_reportes",
                     "variacion_interanual_pct")


def indice_precio_provincia_producto(raw_hist: DataFrame) -> DataFrame:
    """Base-100 index of each province and product series on its first month."""
    monthly = monthly_price_by_province(raw_hist)
    df = rebase(monthly, "periodo", {"indice": "precio_promedio"}, by=["provincia", "idproducto"])
    return df.select("provincia", "idproducto", "periodo", "precio_promedio", "indice")


def posicion_historica_provincia_producto(raw_hist: DataFrame) -> DataFrame:
    """Latest monthly mean of each province and product series placed within
    that series' own full range."""
    monthly = monthly_price_by_province(raw_hist)
    return range_position(monthly, "periodo", "precio_promedio", ["provincia", "idproducto"]).select(
        "provincia", "idproducto", "valor_actual", "valor_minimo", "valor_maximo",
        "pct_posicion_historica")


def precio_mensual_bandera_producto(raw_hist: DataFrame) -> DataFrame:
    """Mean price and report count per brand, product and report month."""
    return (_monthly_rows(raw_hist)
            .groupBy(F.col("empresabandera").alias("bandera"), "idproducto",
                     month_from_parts("anio", "mes").alias("periodo"))
            .agg(F.avg("precio").alias("precio_promedio"),
                 F.count(F.lit(1)).alias("n_reportes")))


def precio_vigente_historico(raw_hist: DataFrame) -> DataFrame:
    """Latest reported price of every station, product and tariff.

    ``max`` of (effective time, price) picks the latest time and, among
    reports sharing it, the highest price; it combines map-side, so a
    station with millions of reports costs no more than a sum.
    """
    kept = trusted_reports(raw_hist).where(
        F.col("precio").isNotNull() & F.col("fecha_vigencia").isNotNull())
    agg = kept.groupBy(*SERIES).agg(
        F.max(F.struct("fecha_vigencia", "precio")).alias("_latest"),
        F.count(F.lit(1)).alias("n_reportes"))
    return agg.select(*SERIES, F.col("_latest.fecha_vigencia").alias("fecha_vigencia"),
                      F.col("_latest.precio").alias("precio"), "n_reportes")


def precios_atipicos_historico(raw_hist: DataFrame, factor: float = 10) -> DataFrame:
    """Reports priced over ``factor`` times their month's median, or below its ``factor``-th part.

    Such prices are mostly typing errors.  The median is exact, per product and
    month over all stations; its aggregate holds each distinct price once.
    """
    rows = trusted_reports(raw_hist).where("mes is not null and precio is not null").select(
        *SERIES, "fecha_vigencia", "anio", "mes", "precio")
    medians = rows.groupBy(F.col("idproducto").alias("_p"), F.col("anio").alias("_a"), F.col("mes").alias("_m")).agg(
        F.median("precio").alias("mediana"))
    far = (F.col("precio") > factor * F.col("mediana")) | (F.col("precio") < F.col("mediana") / factor)
    return (rows.join(medians, F.col("idproducto").eqNullSafe(F.col("_p")) & (F.col("anio") == F.col("_a"))
                      & (F.col("mes") == F.col("_m")))
            .where(far).select("idempresa", "idproducto", "idtipohorario", "fecha_vigencia", "anio", "mes", "precio", "mediana"))


def rezago_reporte(raw_hist: DataFrame) -> DataFrame:
    """How many reports of each province arrive so many months after their effective month."""
    delay = ((F.col("anio") - F.year("fecha_vigencia")) * 12 + F.col("mes") - F.month("fecha_vigencia")).cast("bigint")
    partial = (trusted_reports(raw_hist).where("mes is not null and fecha_vigencia is not null")
               .groupBy("provincia", delay.alias("rezago_meses")).agg(F.count("*").alias("_n")))
    counts = partial.groupBy(title_case("provincia").alias("provincia"), "rezago_meses").agg(
        F.sum("_n").alias("n_reportes"))
    total = F.sum("n_reportes").over(Window.partitionBy("provincia"))
    return counts.withColumn("participacion", F.col("n_reportes") / total)


def precio_vigente_provincia(raw_prices: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Mean current price per jurisdiction and product, each station's tariff counting once."""
    station = ["idempresa", "latitud", "longitud"]
    series = [*station, "idproducto", "idtipohorario"]
    latest = F.max(F.struct("fecha_vigencia", "precio"))
    by_spelling = (raw_prices.where("latitud is not null and longitud is not null and precio is not null and fecha_vigencia is not null")
                   .groupBy("provincia", *series).agg(latest.alias("_last")))
    placed = (by_spelling.withColumn("_fold", fold_province(F.col("provincia"))).drop("provincia")
              .join(F.broadcast(jurisdiction_names(catalogue)), "_fold", "left"))
    current = placed.groupBy("idprovincia", "provincia", *series).agg(F.max("_last").alias("_last"))
    return current.groupBy("idprovincia", "provincia", "idproducto").agg(
        F.avg("_last.precio").alias("precio_promedio"), F.count_distinct(F.struct(*station)).alias("n_estaciones"))


def variacion_racha_surtidor(raw_hist: DataFrame) -> DataFrame:
    """Price-change streaks of every station, product and tariff, each change
    measured against the previous different price."""
    kept = trusted_reports(raw_hist).where(
        F.col("precio").isNotNull() & F.col("fecha_vigencia").isNotNull()
    ).select(*SERIES, "fecha_vigencia", "precio")
    df = streak_variation(kept, ["fecha_vigencia", "precio"], "precio", by=SERIES,
                          chunk=F.year("fecha_vigencia"))
    return df.select(*SERIES, "fecha_vigencia", "precio", "racha_id", "precio_anterior", "variacion")


def approx_median_price_province_product(raw_hist: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median price per province and product.

    ``percentile_approx`` keeps a bounded quantile sketch per group, merged
    across tasks, so no group is ever gathered; with ``accuracy`` 10,000 the
    rank error is at most n / 10,000.
    """
    kept = trusted_reports(raw_hist).where(F.col("precio").isNotNull())
    return (kept.withColumn("provincia", title_case("provincia"))
            .groupBy("provincia", "idproducto")
            .agg(F.percentile_approx("precio", 0.5, accuracy).alias("mediana_aprox"),
                 F.count(F.lit(1)).alias("n_reportes")))


def approx_distinct_stations_month(raw_hist: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct reporting stations per report month
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    kept = _monthly_rows(raw_hist).where(F.col("idempresa").isNotNull())
    return (kept.groupBy(month_from_parts("anio", "mes").alias("periodo"))
            .agg(F.count(F.lit(1)).alias("n_reportes"),
                 F.approx_count_distinct("idempresa", rsd).cast("bigint").alias("estaciones_aprox")))


def quiebres_precio_mensual(raw_hist: DataFrame) -> DataFrame:
    """Months in which the median price of a province and product began to rise faster or slower.

    A series has one value a month, so each fits in a task with room to spare.
    """
    monthly = (trusted_reports(raw_hist).where("mes between 1 and 12 and precio > 0 and not isnan(precio) and precio < double('infinity')")
               .groupBy(title_case("provincia").alias("provincia"), "idproducto", month_from_parts("anio", "mes").alias("periodo"))
               .agg(F.median("precio").alias("mediana")))
    return monthly.groupBy("provincia", "idproducto").applyInArrow(
        _rate_shifts, "provincia string, idproducto long, periodo date, tasa_anterior double, tasa_nueva double")


def _rate_shifts(series: pa.Table) -> pa.Table:
    series = series.sort_by("periodo")
    months = series["periodo"].to_numpy().astype("datetime64[M]")
    rates = np.diff(np.log(series["mediana"].to_numpy())) / np.diff(months).astype(int)
    cuts = level_shifts(rates, least_penalty(rates)) if len(rates) else []
    means = [run.mean() for run in np.split(rates, cuts)] if cuts else [0.0]
    found = series.select(["provincia", "idproducto", "periodo"]).take(pa.array([c + 1 for c in cuts], pa.int64()))
    return found.append_column("tasa_anterior", pa.array(means[:-1], pa.float64())).append_column("tasa_nueva", pa.array(means[1:], pa.float64()))
