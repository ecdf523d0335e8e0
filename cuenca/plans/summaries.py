"""Stations and median prices over any span of months, from monthly summaries that merge.

A summary holds two sketches of bounded size: one estimates distinct stations,
the other quantiles of the price.  Once a month is summarised, its reports are
not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuenca.functions.expressions import month_from_parts
from cuenca.plans.panels import trusted_reports
from cuenca.session import default_warehouse
from cuenca.sources import publish
from cuenca.sources.tables import read_table, source_state

# Standard errors of 0.8 % for stations and about 0.2 % for the rank of the median.
STATION_BITS = 14
PRICE_SAMPLES = 1000
# Summaries are merged in blocks of 1, 2, 4... months up to 2**(LEVELS - 1), more than the trusted years have.
LEVELS = 9


def monthly_summaries(raw_hist: DataFrame) -> DataFrame:
    """Per product and report month: the number of reports, and sketches of their stations and prices."""
    kept = trusted_reports(raw_hist).where(
        "mes between 1 and 12 and idempresa is not null and not isnan(precio) and abs(precio) < double('infinity')")
    return kept.groupBy("idproducto", month_from_parts("anio", "mes").alias("periodo")).agg(
        F.count("*").alias("n_reportes"), F.hll_sketch_agg("idempresa", STATION_BITS).alias("estaciones"),
        F.kll_sketch_agg_double("precio", PRICE_SAMPLES).alias("precios"))


def update_summaries(raw_hist: DataFrame, root: str) -> publish.Published:
    """Add the months that the table at ``root`` lacks; its latest month, which may have grown, is summarised anew."""
    spark = raw_hist.sparkSession
    if not publish.is_published(spark, root):
        return publish.publish(monthly_summaries(raw_hist), root)
    known = publish.read_published(spark, root)
    last = known.agg(F.max("periodo")).first()[0]
    if last is None:
        return publish.publish(monthly_summaries(raw_hist), root)
    recent = raw_hist.where((F.col("anio") > last.year) | ((F.col("anio") == last.year) & (F.col("mes") >= last.month)))
    return publish.publish(known.where(F.col("periodo") < last).unionByName(monthly_summaries(recent)), root)


def merged_spans(summaries: DataFrame) -> DataFrame:
    """One row per product and pair of its months: reports, distinct stations and median price from one to the other.

    Months are merged into aligned blocks first, and a span is put together from
    the largest blocks inside it, two of each size at most.  That takes far fewer
    merges than adding up its months.
    """
    months = summaries.groupBy("idproducto").agg(F.array_sort(F.collect_list("periodo")).alias("meses"))
    placed = summaries.withColumn("i", F.row_number().over(Window.partitionBy("idproducto").orderBy("periodo")).cast("long") - 1)
    level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("nivel")
    width = F.expr("shiftleft(1L, nivel)")
    key = F.struct("idproducto", "nivel", "inicio").alias("bloque")
    blocks = (placed.select("*", level).withColumn("inicio", F.col("i") - F.col("i") % width).groupBy(key)
              .agg(F.sum("n_reportes").alias("n"), F.hll_union_agg("estaciones").alias("estaciones"), F.kll_merge_agg_double("precios").alias("precios")))

    spans = (months.select("idproducto", "meses", F.posexplode("meses").alias("a", "desde"))
             .select("idproducto", "a", "desde", F.posexplode("meses").alias("b", "hasta")).where("a <= b"))
    first = F.ceil(F.col("a") / width) * width
    last = F.floor((F.col("b") + 1) / width) * width - width
    inside = lambda start, size: (F.col("a") <= start) & (start + size <= F.col("b") + 1)
    around = F.col("inicio") - F.col("inicio") % (2 * width)  # the start of the block twice as large
    used = (spans.select("*", level).withColumn("inicio", F.explode(F.array_distinct(F.array(first, last))))
            .where((F.col("inicio") >= 0) & inside(F.col("inicio"), width) & ~inside(around, 2 * width)))
    return (used.withColumn("bloque", key).select("bloque", "desde", "hasta").join(blocks, "bloque")
            .groupBy(F.col("bloque.idproducto").alias("idproducto"), "desde", "hasta")
            .agg(F.sum("n").alias("n_reportes"), F.hll_sketch_estimate(F.hll_union_agg("estaciones")).alias("estaciones_aprox"),
                 F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("precios"), F.lit(0.5)).alias("mediana_aprox")))


def resumen_precios_tramos(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Reports, stations and median price of every product over every span of months; the summaries are kept in ``warehouse``."""
    name = "precios_historicos_raw"
    root = f"{warehouse or default_warehouse(spark, base)}/resumen/{source_state(spark, base, name)}/precios_mensuales.parquet"
    update_summaries(read_table(spark, base, name), root)
    return merged_spans(publish.read_published(spark, root))
