"""Hand-worked cases for the marts and the general operators (values
invented for the tests)."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cuenca.operators.ranking import share_and_rank, share_and_rank_large
from cuenca.operators.streaks import streak_variation
from cuenca.operators.timeseries import period_change, range_position, rebase
from cuenca.plans import marts, panels, staging
from cuenca.sources.csv_lines import infer_column_types

D = dt.date

PROD_ROWS = [
    (2024, 1, "2024-01", "Neuquén", 60.0), (2024, 1, "2024-01", "Chubut", 40.0),
    (2024, 1, "2024-01", "Estado Nacional", 100.0), (2024, 1, "2024-01", None, 7.0),
    (2024, 2, "2024-2", "Chubut", 75.0), (2024, 2, "2024-02", "Neuquén", 75.0),
    (2024, 4, "2024-04", "Neuquén", 10.0),
]
PROD_SCHEMA = ("anio long, mes long, indice_tiempo string, provincia string, "
               "produccion_petroleo_promedio_dia_m3 double")
BRENT_ROWS = [(D(2023, 12, 29), "40"), (D(2024, 1, 2), "70"), (D(2024, 1, 3), "90"), (D(2024, 1, 4), "."),
              (D(2024, 1, 5), ""), (D(2024, 2, 1), "120"), (D(2024, 3, 1), "100")]
HIST_SCHEMA = ("idempresa long, empresa string, empresabandera string, direccion string, localidad string, "
               "provincia string, idproducto long, producto string, idtipohorario long, tipohorario string, "
               "precio double, fecha_vigencia timestamp_ntz, anio long, mes long, latitud double, longitud double")


def _hist(spark, rows):
    full = [(1, "e", "b", "d", "l", "P", prod, "x", 2, "Diurno", price, None, y, m, None, None)
            for y, m, prod, price in rows]
    return spark.createDataFrame(full, HIST_SCHEMA)


@pytest.fixture
def facts(spark):
    prod = marts.fct_produccion(staging.stg_produccion(spark.createDataFrame(PROD_ROWS, PROD_SCHEMA)))
    brent = staging.stg_brent(spark.createDataFrame(BRENT_ROWS, "observation_date date, DCOILBRENTEU string"))
    hist = staging.stg_precios_historicos(_hist(spark, [
        (2024, 2, 2, 700.0), (2024, 2, 2, 900.0), (2024, 2, 3, 5000.0), (6202, 2, 2, 1.0),
        (2024, 3, 2, 1000.0), (2024, 5, 2, 1200.0)]))
    return prod, brent, hist


def test_production_share_rank_and_flags(facts):
    prod, _, _ = facts
    rows = {(r.periodo, r.provincia): r for r in prod.collect()}
    assert len(rows) == 5
    jan_n = rows[(D(2024, 1, 1), "Neuquén")]
    assert (jan_n.participacion_pct, jan_n.ranking_periodo) == (0.6, 1)
    assert (jan_n.es_periodo_confiable, jan_n.es_ultimo_periodo_confiable) == (True, False)
    feb = rows[(D(2024, 2, 1), "Chubut")], rows[(D(2024, 2, 1), "Neuquén")]
    assert [r.participacion_pct for r in feb] == [0.5, 0.5]
    assert sorted(r.ranking_periodo for r in feb) == [1, 2]
    assert all(r.es_ultimo_periodo_confiable for r in feb)
    apr = rows[(D(2024, 4, 1), "Neuquén")]
    assert (apr.es_periodo_confiable, apr.es_ultimo_periodo_confiable) == (False, False)
    assert rows[(D(2024, 1, 1), "Chubut")].produccion_id == "51e3300f4f55cfba3d4ac69d4b552607"


def test_single_month_has_no_cutoff(spark):
    prod = marts.fct_produccion(staging.stg_produccion(spark.createDataFrame(PROD_ROWS[:2], PROD_SCHEMA)))
    assert all(r.es_periodo_confiable is None and r.es_ultimo_periodo_confiable is None
               for r in prod.collect())


def test_cross_series_marts(facts):
    prod, brent, hist = facts
    bm = marts.fct_brent_mensual(brent)
    nm = marts.fct_nafta_mensual(hist)
    comp = marts.fct_comparativa_mensual(prod, bm, nm)
    got = {r.periodo: (r.produccion_nacional_m3_dia, r.precio_promedio_usd_barril, r.precio_promedio_ars_litro)
           for r in comp.collect()}
    assert got == {D(2023, 12, 1): (None, 40.0, None), D(2024, 1, 1): (100.0, 80.0, None),
                   D(2024, 2, 1): (150.0, 120.0, 800.0), D(2024, 3, 1): (None, 100.0, 1000.0),
                   D(2024, 5, 1): (None, None, 1200.0)}
    idx = {r.periodo: (r.indice_produccion, r.indice_brent) for r in marts.fct_indices_comparativos(comp).collect()}
    assert idx == {D(2024, 1, 1): (100.0, 100.0), D(2024, 2, 1): (150.0, 150.0)}
    nb = {r.periodo: (r.indice_nafta, r.indice_brent) for r in marts.fct_indices_nafta_brent(nm, bm).collect()}
    assert nb[D(2024, 2, 1)] == (100.0, 100.0)
    assert nb[D(2024, 3, 1)] == pytest.approx((125.0, 83.3333333333), rel=1e-9)
    gauges = {r.indicador: (r.valor_actual, r.valor_minimo, r.valor_maximo, r.pct_posicion_historica)
              for r in marts.fct_posicion_historica(comp).collect()}
    assert gauges == {"brent": (100.0, 40.0, 120.0, 75.0), "produccion_nacional": (150.0, 100.0, 150.0, 100.0)}
    actual = marts.fct_brent_actual(brent).collect()
    assert len(actual) == 5 and [r.fecha for r in actual if r.es_ultimo_dato] == [D(2024, 3, 1)]


def _series(spark, values, start=(2023, 1)):
    rows, (y, m) = [], start
    for v in values:
        rows.append((D(y, m, 1), float(v)))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return spark.createDataFrame(rows, "periodo date, x double")


def test_year_over_year_rows_and_calendar(spark):
    df = _series(spark, range(100, 114))
    got = [r.v for r in period_change(df, "periodo", "x", "v").orderBy("periodo").collect()]
    assert got[:12] == [None] * 12 and got[12] == pytest.approx(0.12) and got[13] == pytest.approx(12 / 101)
    gap = df.where(F.col("periodo") != F.lit(D(2023, 6, 1)))
    rows = {r.periodo: r.v for r in period_change(gap, "periodo", "x", "v").collect()}
    assert rows[D(2024, 1, 1)] is None and rows[D(2024, 2, 1)] == pytest.approx(0.13)
    cal = {r.periodo: r.v for r in period_change(gap, "periodo", "x", "v", calendar=True).collect()}
    assert cal[D(2024, 1, 1)] == pytest.approx(0.12) and cal[D(2024, 2, 1)] == pytest.approx(12 / 101)


def test_zero_divisor_gives_null_change_and_index_error(spark):
    df = spark.createDataFrame([(D(2023, 1, 1), 0.0), (D(2024, 1, 1), 5.0)], "periodo date, x double")
    got = [r.v for r in period_change(df, "periodo", "x", "v", lag=1).orderBy("periodo").collect()]
    assert got == [None, None]
    with pytest.raises(Exception):
        rebase(df, "periodo", {"i": "x"}).collect()


def test_range_position_flat_and_empty(spark):
    flat = spark.createDataFrame([("a", D(2024, m, 1), 5.0) for m in (1, 2, 3)] +
                                 [("b", D(2024, 1, 1), None)], "k string, periodo date, x double")
    rows = range_position(flat, "periodo", "x", ["k"]).collect()
    assert [(r.k, r.pct_posicion_historica) for r in rows] == [("a", None)]


def test_streak_example(spark):
    df = spark.createDataFrame([(D(2024, 1, d), float(v)) for d, v in enumerate([10, 10, 12, 12, 12, 9], 1)],
                               "fecha date, p double")
    rows = streak_variation(df, ["fecha"], "p").orderBy("fecha").collect()
    assert [r.racha_id for r in rows] == [1, 1, 2, 2, 2, 3]
    assert [r.variacion for r in rows][:5] == [None, None, 0.2, 0.2, 0.2]
    assert rows[5].variacion == pytest.approx(-0.25)


def test_year_bounds_and_outliers(spark):
    raw = _hist(spark, [(2015, 1, 2, 1.0), (2016, 1, 2, 1.0), (2026, 1, 2, 1.0), (2027, 1, 2, 1.0),
                        (None, 1, 2, 1.0)])
    kept = sorted(r.anio for r in staging.stg_precios_historicos(raw).collect())
    out = staging.history_year_outliers(raw).collect()
    assert kept == [2016, 2026] and len(out) == 3


def test_price_grain_keeps_repeats(spark):
    base = ("2026-07", 1, "30-1-1", "E", "D", "L", "RIO-NEGRO", "R", 2, "N", 2, "Diurno", 10.0,
            dt.datetime(2026, 7, 1, 10, 0), 3, "B")
    rows = [base + (-38.0, -68.0, None), base + (-38.0, -68.0, None), base + (-38.5, -68.0, None),
            base + (None, -68.0, None)]
    from cuenca.sources.schemas import PRECIOS_SURTIDOR, struct_type
    raw = spark.createDataFrame(rows, struct_type(PRECIOS_SURTIDOR))
    fact = marts.fct_precios_surtidor(staging.stg_precios_surtidor(raw)).collect()
    assert len(fact) == 3 and len({r.precio_id for r in fact}) == 2
    assert {r.provincia for r in fact} == {"Rio-Negro"}


def test_approximate_median_and_stations(spark):
    rows = [(2024, 1, 2, float(price)) for price in range(1, 100)] + [(2024, 2, 2, 1000.0), (1999, 1, 2, 5000.0)]
    hist = _hist(spark, rows).withColumn("idempresa", F.col("precio").cast("long") % 40)
    median, = panels.approx_median_price_province_product(hist).collect()
    assert (median.provincia, median.idproducto, median.n_reportes) == ("P", 2, 100)
    assert median.mediana_aprox in (50.0, 51.0)  # the exact median is 50.5
    stations = {r.periodo: (r.n_reportes, r.estaciones_aprox) for r in panels.approx_distinct_stations_month(hist).collect()}
    assert stations.keys() == {D(2024, 1, 1), D(2024, 2, 1)} and stations[D(2024, 2, 1)] == (1, 1)
    assert stations[D(2024, 1, 1)][0] == 99 and abs(stations[D(2024, 1, 1)][1] - 40) <= 2


def test_inferred_column_types(spark):
    # Made-up downloads; the short record of the first is ignored, and its last column is empty throughout.
    files = {"a.csv": ["n,x,day,at,name,none", "1,1.5,2024-01-02,2024-01-02 03:04:05,7,", "-2,3,2024-02-03,2024-01-02 00:00:00,b,", "z"],
             "b.csv": ["n", "1", "1.5"]}
    lines = spark.createDataFrame(
        [("brent", name, dt.datetime(2024, 1, 1), i, line) for name, text in files.items() for i, line in enumerate(text, 1)],
        "feed string, archivo string, descargado timestamp_ntz, nro_linea long, linea string")
    got = {(r.archivo, r.columna): r.tipo for r in infer_column_types(lines).collect()}
    assert got == {("a.csv", "n"): "BIGINT", ("a.csv", "x"): "DOUBLE", ("a.csv", "day"): "DATE", ("a.csv", "at"): "TIMESTAMP",
                   ("a.csv", "name"): "STRING", ("a.csv", "none"): "STRING", ("b.csv", "n"): "DOUBLE"}


def test_large_ranking_equals_plain_one(spark):
    dice = random.Random(3)
    names = ["Alfa", "Alba", "alga", "Ñandú", "", None, *(f"{c}{i}" for c in "XYZ" for i in range(20))]
    rows = {(dice.choice([D(2024, 1, 1), D(2024, 2, 1), None]), name, dice.choice([0.0, 0.0, None, dice.random(), -1.0]), i)
            for i in range(30) for name in names}
    df = spark.createDataFrame(list(rows), "periodo date, empresa string, x double, anio long")
    plain = share_and_rank(df, "x", ["periodo"], ["empresa", "anio"])
    large = share_and_rank_large(df, "x", "periodo", ["empresa", "anio"], parts=8)
    ranks = lambda ranked: {(r.periodo, r.empresa, r.x, r.anio): r.ranking_periodo for r in ranked.collect()}
    assert large.columns == plain.columns and ranks(large) == ranks(plain)
    assert large.groupBy("periodo").agg(F.sum("participacion_pct").alias("s")).where("abs(s - 1) > 1e-9").count() == 0
