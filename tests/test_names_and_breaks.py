"""Breaks in price series, names written differently, stations and feed
freshness: plain readings and hand-worked cases, all made up for the tests."""

import datetime as dt
import itertools
import math
import random
import re

import numpy as np
import pytest

from cuenca.operators.breaks import least_penalty, level_shifts
from cuenca.operators.similar import close_texts
from cuenca.plans import dims, ingest, panels
from cuenca.sources.schemas import PRECIOS_SURTIDOR
from tests.test_prices import at, history, table


def cost(values, cuts, penalty):
    return penalty * len(cuts) + sum(((run - run.mean()) ** 2).sum() for run in np.split(values, cuts))


@pytest.mark.parametrize("seed", range(20))
def test_cuts_are_the_best_of_all(seed):
    dice = np.random.default_rng(seed)
    values = np.repeat(dice.normal(size=3), [3, 4, 2]) + dice.normal(size=9) * 0.2
    every = [list(c) for n in range(9) for c in itertools.combinations(range(1, 9), n)]
    for penalty in (0.01, 0.3, least_penalty(values)):
        got = level_shifts(values, penalty)
        assert math.isclose(cost(values, got, penalty), min(cost(values, c, penalty) for c in every))


def test_breaks_in_monthly_prices(spark):
    def series(province, rates, **more):
        price, rows = 100.0, []
        for i, rate in enumerate([0.0, *rates]):
            price *= math.exp(rate)
            # The median of each month is the price; the typing error does not move it.
            rows += [dict(provincia=province, anio=2020 + i // 12, mes=i % 12 + 1, precio=p) | more for p in (price * 0.9, price, price * 100)]
        return rows
    rows = [*series("RIO-NEGRO", [0.01] * 14 + [0.2] * 3 + [0.01] * 8), *series("rio-negro", [0.01] * 14, idproducto=None), *series(None, [0.05] * 20),
            *series("short", []), dict(provincia="short", mes=13, precio=1.0), dict(provincia="short", mes=1, precio=float("nan"))]
    got = sorted((tuple(r) for r in panels.quiebres_precio_mensual(history(spark, rows)).collect()), key=lambda r: r[2])
    assert [r[:3] for r in got] == [("Rio-Negro", 2, dt.date(2021, 4, 1)), ("Rio-Negro", 2, dt.date(2021, 7, 1))]
    assert np.allclose([r[3:] for r in got], [(0.01, 0.2), (0.2, 0.01)])


def edits(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_close_texts_by_plain_reading(spark, most):
    dice = random.Random(most)
    texts = {"".join(dice.choices("abñ", k=dice.randint(1, 9))) for _ in range(150)}
    want = {(*sorted((a, b), key=lambda t: (len(t), t)), edits(a, b)) for a, b in itertools.combinations(texts, 2) if edits(a, b) <= most}
    got = [tuple(r) for r in close_texts(spark.createDataFrame([(t,) for t in texts], "t string"), "t", most).collect()]
    assert set(got) == want and len(got) == len(want) and want


def test_one_firm_written_differently(spark):
    names = [" Cía. Río S.A.", "CIA RIO SA", "CIA RIO SA", "Cia Rio SRL", "Ñandú", "NANDU", "--", None, "Otra"]
    got = dims.empresas_nombres_parecidos(spark.createDataFrame([(n,) for n in names], "empresa string")).collect()
    assert {tuple(r) for r in got} == {(" Cía. Río S.A.", "CIA RIO SA", 0, 1, 2), (" Cía. Río S.A.", "Cia Rio SRL", 2, 1, 1),
                                       ("CIA RIO SA", "Cia Rio SRL", 2, 2, 1), ("NANDU", "Ñandú", 0, 1, 1)}


def test_latest_known_text_of_a_station(spark):
    place = dict(idempresa=1, latitud=-38.0, longitud=-68.0)
    board = table(spark, PRECIOS_SURTIDOR, [place | dict(fecha_vigencia=at(3), empresabandera="A"), place | dict(empresa="no date"), place | dict(latitud=None)])
    old = history(spark, [place | dict(fecha_vigencia=at(2), empresabandera="B", provincia="RIO-NEGRO", empresa="x"),
                          place | dict(fecha_vigencia=at(2), empresa="y"), place | dict(fecha_vigencia=at(9), anio=6202),
                          place | dict(latitud=-38.5, fecha_vigencia=at(1))])
    got = {tuple(r) for r in dims.dim_estacion(board, old).collect()}
    assert got == {(1, -38.0, -68.0, "y", "A", None, None, "Rio-Negro", at(2), at(3), True),
                   (1, -38.5, -68.0, None, None, None, None, None, at(1), at(1), False)}


def test_reports_are_not_sorted_to_find_stations(spark, capsys):
    dims.dim_estacion(table(spark, PRECIOS_SURTIDOR, []), history(spark, [dict(idempresa=1, latitud=-38.0, longitud=-68.0)])).explain()
    assert re.findall(r"(\w+)Aggregate", capsys.readouterr().out)[-1] == "Hash"


def test_freshness_of_feeds(spark):
    files = {("precio_brent", 1): ["﻿observation_date,DCOILBRENTEU\r", "2024-01-02,70\r", "2024-01-05,.\r", ""],
             ("precio_brent", 3): ["observation_date,DCOILBRENTEU", "2024-02-02,70,1"],
             ("precios_surtidor", 9): ["indice_tiempo,fecha_vigencia", "2024-09,2024-01-04 10:00:00", "x,yesterday"],
             ("produccion", 40): ["indice_tiempo,mes", "2023-12,99", "2023-9,1"],
             ("produccion_empresa", 2): ["indice_tiempo,mes", '"2023-12,99']}
    lines = [(feed, f"{feed}{day}", dt.datetime(2024, 1, 1) + dt.timedelta(days=day), i, line)
             for (feed, day), text in files.items() for i, line in enumerate(text, 1)]
    got = {r[0]: tuple(r)[1:] for r in ingest.feed_freshness(spark.createDataFrame(
        lines, "feed string, archivo string, descargado timestamp_ntz, nro_linea long, linea string")).collect()}
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    assert got == {"precio_brent": (2, 1, day(3), day(1), dt.date(2024, 1, 2), 0), "precios_surtidor": (1, 0, day(9), day(9), dt.date(2024, 1, 4), 6),
                   "produccion": (1, 0, day(40), day(40), dt.date(2023, 12, 1), 71), "produccion_empresa": (1, 1, day(2), None, None, None)}
