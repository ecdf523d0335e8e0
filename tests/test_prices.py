"""Prices in force, followed and compared: hand-worked cases and plain readings
of small tables made up for the tests."""

import bisect
import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from cuenca.operators.asof import as_of_join
from cuenca.operators.joins import attach_scalars
from cuenca.plans import prices
from cuenca.sources.schemas import PRECIOS_HISTORICOS, PRECIOS_SURTIDOR, struct_type


def table(spark, columns, rows):
    """Rows given as dicts; all other columns are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c, _ in columns) for r in rows], struct_type(columns))


def history(spark, rows):
    defaults = {"anio": 2024, "mes": 1, "idempresa": 1, "idproducto": 2, "idtipohorario": 2}
    return table(spark, PRECIOS_HISTORICOS, [defaults | r for r in rows])


def at(day, hour=0, minute=0, month=1):
    return dt.datetime(2024, month, day, hour, minute)


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize("years", [1, 1000])
def test_as_of_join_equals_a_sorted_merge(spark, after, years):
    dice = random.Random(8)
    when = lambda: dt.date(2000, 1, 1) + dt.timedelta(days=dice.randrange(3000))
    key = lambda: dice.choices(["busy", "b", None], [20, 1, 1])[0]
    left = [(key(), when(), i) for i in range(300)]
    right = {(key(), when()): i for i in range(60)}
    got = as_of_join(spark.createDataFrame(left, "k string, t date, n long").repartition(3),
                     spark.createDataFrame([(*k, v) for k, v in right.items()], "k string, since date, v long"),
                     "t", "since", ["k"], lambda t: F.floor(F.year(t) / years), after)
    for row in got.collect():
        times = sorted(t for k, t in right if k == row.k)
        place = bisect.bisect_right(times, row.t) - (not after)
        want = times[place] if 0 <= place < len(times) else None
        assert (row.since, row.v) == (want, right.get((row.k, want)))
    assert got.count() == 300


def test_scalars_beside_every_row(spark):
    one = spark.createDataFrame([(None, 7)], "a string, b long")
    assert [tuple(r) for r in attach_scalars(spark.range(2), one).collect()] == [(0, None, 7), (1, None, 7)]


def test_price_in_force_each_day(spark):
    rows = [dict(fecha_vigencia=at(1, 8), precio=100.0), dict(fecha_vigencia=at(1, 9), precio=110.0),
            dict(fecha_vigencia=at(1, 9), precio=90.0), dict(fecha_vigencia=at(4), precio=120.0),
            dict(idempresa=2, fecha_vigencia=at(3), precio=50.0), dict(idempresa=2, fecha_vigencia=at(3), precio=50.0),
            dict(idempresa=3, idproducto=None, fecha_vigencia=at(4), precio=7.0), dict(fecha_vigencia=at(9), precio=1.0, anio=6202),
            dict(fecha_vigencia=at(9)), dict(precio=5.0)]
    got = {(r.idproducto, r.fecha.day): (r.precio_promedio, r.n_series) for r in prices.precio_en_vigor_diario(history(spark, rows)).collect()}
    assert got == {(2, 1): (110.0, 1), (2, 2): (110.0, 1), (2, 3): (80.0, 2), (2, 4): (85.0, 2), (None, 4): (7.0, 1)}


def test_brent_in_force_at_a_report(spark):
    rows = [dict(fecha_vigencia=at(1), precio=10.0), dict(fecha_vigencia=at(5, 23), precio=20.0), dict(fecha_vigencia=at(5, 23), precio=5.0),
            dict(fecha_vigencia=at(6), precio=float("nan")), dict(fecha_vigencia=at(8), precio=30.0)]
    brent = spark.createDataFrame([(dt.date(2024, 1, d), p) for d, p in [(3, "0"), (5, "."), (7, "60"), (8, "90")]],
                                  "observation_date date, DCOILBRENTEU string")
    got = [tuple(r)[3:] for r in prices.traslado_brent_surtidor(history(spark, rows), brent).orderBy("fecha_vigencia").collect()]
    day = lambda d: dt.date(2024, 1, d)
    assert got == [(at(1), 10.0, None, None, None, None), (at(5, 23), 20.0, day(3), 0.0, 1.0, None),
                   (at(8), 30.0, day(8), 90.0, 0.5, None)]


@pytest.mark.parametrize("most", [2000, 3])
def test_cheapest_station_near_by(spark, most):
    dice = random.Random(9)
    centres = [(-34.6, -58.4), (89.99, 10.0), (-17.0, 180.0)]  # a town, the pole and the date line
    places = []
    for i in range(90):
        lat, lon = dice.choice(centres)
        lat, lon = min(90.0, lat + dice.uniform(-0.06, 0.06)), lon + dice.uniform(-0.08, 0.08) / math.cos(math.radians(min(lat, 89)))
        places.append((i % 40, lat, lon - 360 if lon > 180 else lon, dice.choice([2, None]), float(dice.randrange(1, 50))))
    rows = [dict(idempresa=i, latitud=a, longitud=b, idproducto=p, idtipohorario=3, precio=x, fecha_vigencia=at(2)) for i, a, b, p, x in places]
    odd = [rows[0] | dict(fecha_vigencia=at(1), precio=0.5), rows[1] | dict(precio=-1.0), rows[2] | dict(latitud=91.0), rows[3]]

    def km(a, b):
        v = [[math.cos(math.radians(p[1])) * math.cos(math.radians(p[2])), math.cos(math.radians(p[1])) * math.sin(math.radians(p[2])),
              math.sin(math.radians(p[1]))] for p in (a, b)]
        return 2 * 6371 * math.asin(min(1, math.dist(*v) / 2))

    got = {tuple(r)[:4]: tuple(r)[5:] for r in prices.brecha_precio_5km(table(spark, PRECIOS_SURTIDOR, rows + odd), most=most).collect()}
    assert len(got) == len(places) and sum(r[3] > 0 for r in got.values()) > 60
    for own in places:
        near = [p for p in places if p[3] == own[3] and km(own, p) <= 5]
        least = min(p[4] for p in near)
        assert got[own[:4]] == (own[4], least, own[4] - least, len(near) - 1)


def test_who_moves_first(spark):
    town = dict(provincia=" Chubut", localidad="RAWSON ")
    def series(brand, *reports, **more):
        return [town | dict(empresabandera=brand, fecha_vigencia=t, precio=p) | more for t, p in reports]
    rows = [*series("A", (at(1), 10.0), (at(2), 12.0), (at(20), 11.0), idempresa=1),
            # Same time: not after.  Exactly 168 hours after: followed.  The second station moves earlier, but the other way.
            *series("B", (at(1), 10.0), (at(2), 11.0), (at(9), 12.0), idempresa=2), *series("B", (at(1), 10.0), (at(3), 9.0), idempresa=3),
            *series("C", (at(5), 10.0), idempresa=4, localidad="rawson"), *series("D", (at(5), 10.0), idempresa=5, localidad="Trelew"),
            *series("C", (at(27, 0, 1), 10.0), (at(20), 12.0), idempresa=6)]
    got = {tuple(r)[1:3]: tuple(r)[3:] for r in prices.liderazgo_precios_bandera(history(spark, rows)).collect()}
    assert got == {("A", "B"): (2, 1, 168.0), ("A", "C"): (2, 0, None), ("B", "A"): (3, 0, None), ("B", "C"): (3, 0, None),
                   ("C", "A"): (1, 0, None), ("C", "B"): (1, 0, None)}


def test_pairs_of_brands_by_plain_reading(spark):
    dice = random.Random(10)
    rows = [dict(provincia="P", localidad=dice.choice("xy"), empresabandera=dice.choice("ABC"), idempresa=dice.randrange(3),
                 fecha_vigencia=dt.datetime(2023, 12, 20) + dt.timedelta(hours=dice.randrange(900)), precio=float(dice.randrange(5))) for _ in range(200)]
    best = {}
    for r in rows:
        k = (r["localidad"], r["empresabandera"], r["idempresa"])
        best.setdefault(k, {})[r["fecha_vigencia"]] = max(r["precio"], best.get(k, {}).get(r["fecha_vigencia"], 0))
    moves = [(town, brand, t, p > q) for (town, brand, _), times in best.items()
             for (_, q), (t, p) in itertools.pairwise(sorted(times.items())) if p != q]
    got = {(r.bandera, r.bandera_seguidora): r for r in prices.liderazgo_precios_bandera(history(spark, rows)).collect()}
    for a, b in itertools.permutations("ABC", 2):
        hours = [min([(f[2] - m[2]).total_seconds() / 3600 for f in moves
                      if f[0] == m[0] and f[1] == b and f[3] == m[3] and 0 < (f[2] - m[2]).total_seconds() <= 168 * 3600], default=None)
                 for m in moves if m[1] == a]
        found = [h for h in hours if h is not None]
        row = got[a, b]
        assert (row.n_cambios, row.n_seguidos) == (len(hours), len(found)) and math.isclose(row.horas_promedio, sum(found) / len(found))


def random_moves(n_brands, n, town=lambda brand: "T"):
    dice = random.Random(n)
    return [dict(provincia="P", localidad=town(brand), empresabandera=f"brand {brand}", idempresa=brand, precio=dice.random(),
                 fecha_vigencia=dt.datetime(2023, 12, 20) + dt.timedelta(hours=dice.randrange(3000))) for brand in range(n_brands) for _ in range(n)]


def test_followers_across_batches(spark):
    raw = history(spark, random_moves(4, 300))
    rows = lambda: sorted((*r[:5], round(r[5], 6)) for r in prices.liderazgo_precios_bandera(raw).collect())
    whole, name = rows(), "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "3")
        assert rows() == whole and len(whole) == 12 and all(r[4] > 0 for r in whole)
    finally:
        spark.conf.set(name, before)


def test_changes_are_not_shuffled_for_each_brand(spark):
    def shuffled(town):
        files = lambda: {f.getName(): f.length() for f in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles())}
        before = files()
        prices.liderazgo_precios_bandera(history(spark, random_moves(12, 400, town))).collect()
        return sum(size for name, size in files().items() if name not in before)
    assert shuffled(lambda brand: "T") < 2 * shuffled(lambda brand: f"T{brand}")
