"""Merged monthly summaries keep their error bounds on every span (reports made up for the tests)."""

import datetime as dt
import itertools

import numpy as np
from pyspark.sql import functions as F

from cuenca.plans import summaries
from cuenca.sources import publish
from tests.conftest import data_dir
from tests.test_prices import history


def check_spans(got, reports):
    """``reports`` maps a product to month, station and price arrays."""
    seen = 0
    for product, (month, station, price) in reports.items():
        for a, b in itertools.combinations_with_replacement(np.unique(month), 2):
            row = got.pop((product, a, b))
            inside = (month >= a) & (month <= b)
            stations, prices = len(np.unique(station[inside])), np.sort(price[inside])
            n = len(prices)
            ranks = np.searchsorted(prices, row.mediana_aprox, "left") + 1, np.searchsorted(prices, row.mediana_aprox, "right")
            assert row.n_reportes == n and abs(row.estaciones_aprox - stations) <= 0.05 * stations
            assert ranks[0] <= ranks[1] and ranks[0] - 0.01 * n - 1 <= n / 2 <= ranks[1] + 0.01 * n + 1
            seen += 1
    assert not got and seen


def spans(df):
    return {(r.idproducto, np.datetime64(r.desde), np.datetime64(r.hasta)): r for r in df.collect()}


def test_every_span_of_the_history(spark, scratch):
    base = f"{data_dir()}/odd"
    rows = spark.read.parquet(f"{base}/precios_historicos_raw.parquet").where(
        "anio between 2016 and 2026 and mes between 1 and 12 and idempresa is not null and precio is not null").select(
        "idproducto", F.make_date("anio", "mes", F.lit(1)).alias("m"), "idempresa", "precio").toPandas()
    rows["idproducto"] = rows["idproducto"].astype(object).where(rows["idproducto"].notna(), None)
    groups = {None if product != product else product: g for product, g in rows.groupby("idproducto", dropna=False)}
    check_spans(spans(summaries.resumen_precios_tramos(spark, base, scratch)),
                {p: (g["m"].to_numpy("datetime64[D]"), g["idempresa"].to_numpy(), g["precio"].to_numpy()) for p, g in groups.items()})


def test_a_new_month_leaves_the_old_ones_alone(spark, scratch):
    reports = lambda month, stations: [dict(anio=2024, mes=month, idempresa=i, precio=float(i)) for i in range(stations)]
    root = f"{scratch}/t"
    summaries.update_summaries(history(spark, reports(1, 3) + reports(3, 2)), root)
    # January's reports can't be read any more, March has grown, and April is new.
    january = F.when(F.col("mes") == 1, F.raise_error(F.lit("read again")).cast("double")).otherwise(F.col("precio"))
    later = history(spark, reports(1, 3) + reports(3, 4) + reports(4, 6)).withColumn("precio", january)
    summaries.update_summaries(later, root)
    got = spans(summaries.merged_spans(publish.read_published(spark, root)))
    day = lambda m: np.datetime64(dt.date(2024, m, 1))
    assert {(k[1], k[2]): (r.n_reportes, r.estaciones_aprox) for k, r in got.items()} == {
        (day(1), day(1)): (3, 3), (day(3), day(3)): (4, 4), (day(4), day(4)): (6, 6), (day(1), day(3)): (7, 4), (day(3), day(4)): (10, 6),
        (day(1), day(4)): (13, 6)}


def test_no_reports(spark, scratch):
    for _ in range(2):
        summaries.update_summaries(history(spark, []), f"{scratch}/t")
    assert summaries.merged_spans(publish.read_published(spark, f"{scratch}/t")).count() == 0
