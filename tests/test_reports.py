"""Reports, key tests, dimensions and staged companies over a small set of raw
tables made up for the tests, with answers worked by hand."""

import datetime as dt
import math
import tempfile

import pytest

from cuenca.operators.quality import check_not_null, check_unique
from cuenca.plans import jobs, panels, refresh
from cuenca.sources import publish, schemas
from tests.test_prices import at, table

PRODUCTION = [  # month, province, output; January is missing, and April unfinished
    ("2023-12", "Chubut", 10.0), ("2023-12", "Neuquén", 30.0), ("2023-12", "Estado Nacional", 99.0), ("2023-12", None, 5.0),
    ("2024-2", "Chubut", 30.0), ("2024-02", "Neuquén", 60.0), ("2024-02", "Jujuy", 10.0), ("2024-02", "Salta", None),
    ("2024-03", "Chubut", 20.0), ("2024-03", "Neuquén", 20.0), ("2024-04", "Chubut", 1.0)]
COMPANIES = [("2024-1", "YPF ", 30.0), ("2024-01", "YPF", 50.0), ("2024-01", None, 20.0), ("2024-01", "Pampa", None),
             ("2024-02", "YPF", 0.0), ("2024-03", "YPF", 7.0)]
BRENT = {dt.date(2023, 2, 1): "40", dt.date(2023, 12, 4): "50", dt.date(2023, 12, 5): "70", dt.date(2024, 1, 2): ".", dt.date(2024, 2, 1): "90",
         dt.date(2024, 3, 1): "60", dt.date(2024, 3, 4): "80", dt.date(2024, 3, 5): ""}
PLACE = dict(idempresa=1, latitud=-38.0, longitud=-68.0, idproducto=2, producto="Nafta", idtipohorario=2, tipohorario="Diurno", fecha_vigencia=at(1))
BOARD = [PLACE | dict(precio=p, provincia=province, empresabandera=brand, idempresabandera=i) | more for p, province, brand, i, more in [
    (100.0, "RIO-NEGRO", "YPF", 1, {}), (200.0, "rio-negro", None, None, {}), (0.0, "CHUBUT", "YPF", 1, {}), (None, "CHUBUT", "Shell", 2, {}),
    (None, "SALTA", "Shell", 2, {"longitud": -60.0}), (900.0, " capital  federal", "Puma", 3, {"latitud": None}),
    (5.0, "Neuquen", "YPF", 1, {"idproducto": 3, "producto": "Gasoil", "idtipohorario": 3, "tipohorario": "Nocturno"})]]
HISTORY = [dict(provincia=p, idproducto=2, precio=x, anio=y, mes=m) for p, x, y, m in
           [("NEUQUÉN", 10.0, 2024, 1), ("RIO-NEGRO", 30.0, 2024, 1), (None, 80.0, 2024, 2), ("Atlantis", 5.0, 6202, 2)]]
CATALOGUE = [(62, "Río Negro", "PATAGONICA"), (58, "Neuquén", "PATAGONICA"), (26, "Chubut", "PATAGONICA")]


@pytest.fixture(scope="module")
def base(spark):
    folder = tempfile.mkdtemp(prefix="cuenca-reports-")
    part = lambda text, i: int(text.split("-")[i])
    output = "produccion_petroleo_promedio_dia_m3"
    for name, rows in {
        "produccion_petroleo": [{"anio": part(m, 0), "mes": part(m, 1), "indice_tiempo": m, "provincia": p, output: x} for m, p, x in PRODUCTION],
        "produccion_petroleo_empresa": [{"anio": part(m, 0), "mes": part(m, 1), "indice_tiempo": m, "empresa": e, output: x} for m, e, x in COMPANIES],
        "precio_brent": [{"observation_date": day, "DCOILBRENTEU": price} for day, price in BRENT.items()],
        "precios_surtidor": BOARD, "precios_historicos_raw": HISTORY,
        "provincias": [dict(zip(("idprovincia", "provincia", "region"), row)) for row in CATALOGUE],
    }.items():
        table(spark, schemas.RAW_TABLES[name], rows).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(x is None, str(x)) for x in r])


def day(year, month, date=1):
    return dt.date(year, month, date)


def test_output_of_reliable_months(spark, base):
    assert rows(jobs.report_national_trend(spark, base)) == [(day(2023, 12), 40.0), (day(2024, 2), 100.0), (day(2024, 3), 40.0)]
    series = rows(jobs.report_province_series(spark, base))
    assert len(series) == 8 and (day(2024, 2), "Salta", None) in series and max(r[0] for r in series) == day(2024, 3)


def test_latest_reliable_month_by_province(spark, base):
    ranking = rows(jobs.report_province_ranking(spark, base))
    assert [r[:4] for r in ranking] == [(day(2024, 3), "Chubut", 20.0, 0.5), (day(2024, 3), "Neuquén", 20.0, 0.5)]
    assert sorted(r[4] for r in ranking) == [1, 2]


def test_company_shares(spark, base):
    assert rows(jobs.report_company_share(spark, base)) == [
        (day(2024, 1), "Pampa", None, None, 4), (day(2024, 1), "YPF", 50.0, 0.5, 1), (day(2024, 1), "YPF ", 30.0, 0.3, 2),
        (day(2024, 1), None, 20.0, 0.2, 3), (day(2024, 2), "YPF", 0.0, None, 1)]


def test_staged_companies_keep_every_row(spark, base):
    staged = rows(jobs.stg_produccion_empresa(spark, base))
    assert len(staged) == 6 and (day(2024, 1), 2024, 1, "YPF ", 30.0) in staged and (day(2024, 1), 2024, 1, None, 20.0) in staged
    facts = jobs.fct_produccion_empresa(spark, base).collect()
    assert len(facts) == 6 and len({f.produccion_empresa_id for f in facts}) == 6 and all(len(f.produccion_empresa_id) == 32 for f in facts)
    assert {(f.periodo.month, f.es_periodo_confiable, f.es_ultimo_periodo_confiable) for f in facts} == {
        (1, True, False), (2, True, True), (3, False, False)}


def test_scorecards_and_correlation(spark, base):
    cards = {r.serie: tuple(r)[1:] for r in jobs.report_price_scorecards(spark, base).collect()}
    assert cards == {"brent_diario": (day(2024, 3, 4), 80.0, None), "brent_mensual": (day(2024, 3), 70.0, None), "nafta_mensual": (day(2024, 2), 80.0, None)}
    # Output and Brent: (40, 60), (100, 90), (40, 70).
    pairs, correlation = jobs.report_correlation(spark, base).first()
    assert pairs == 3 and correlation == pytest.approx(0.9449111825)


def test_current_prices_by_fuel_province_and_brand(spark, base):
    assert rows(jobs.report_fuel_scorecards(spark, base)) == [(2, "Nafta", 100.0, 0.0, 200.0, 5), (3, "Gasoil", 5.0, 5.0, 5.0, 1)]
    assert rows(jobs.report_price_by_province(spark, base)) == [
        (2, "Chubut", 0.0, 2), (2, "Rio-Negro", 150.0, 1), (2, "Salta", None, 3), (3, "Neuquen", 5.0, 1)]
    assert rows(jobs.report_price_by_brand(spark, base)) == [(2, "Shell", None, 3), (2, "YPF", 50.0, 2), (2, None, 200.0, 1), (3, "YPF", 5.0, 1)]


def test_price_map_keeps_prices_that_are_no_numbers(spark):
    """Only NULL prices are left out, as NaN is a value."""
    board = table(spark, schemas.PRECIOS_SURTIDOR, [PLACE | dict(provincia="CHUBUT", precio=float("nan")), PLACE | dict(provincia="NEUQUEN")])
    catalogue = spark.createDataFrame(CATALOGUE, "idprovincia long, provincia string, region string")
    row, = panels.precio_vigente_provincia(board, catalogue).collect()
    assert row.idprovincia == 26 and math.isnan(row.precio_promedio) and row.n_estaciones == 1


def test_repeated_and_missing_keys_are_reported(spark, base):
    keys = spark.createDataFrame([("a",), ("b",), ("a",), (None,), (None,), ("a",)], "k string")
    assert rows(check_unique(keys, "k", "t")) == [("t", "a", 3)] and rows(check_not_null(keys, "k", "t")) == [("t", 2)]
    repeated = jobs.check_unique_keys(spark, base).collect()
    # Four of the board's rows share station, product, tariff and time.
    assert [(r.tabla, r.n_filas) for r in repeated] == [("fct_precios_surtidor", 4)]
    assert {tuple(r) for r in jobs.check_not_null_keys(spark, base).collect()} == {
        ("fct_produccion", 0), ("fct_produccion_empresa", 0), ("fct_precios_surtidor", 0)}


def test_province_spellings(spark, base):
    assert rows(jobs.normalize_province(spark, base)) == rows(spark.createDataFrame([
        (" capital  federal", None, " capital  federal", 1), ("Atlantis", None, "Atlantis", 1), ("CHUBUT", 26, "Chubut", 2), ("NEUQUÉN", 58, "Neuquén", 1),
        ("Neuquen", 58, "Neuquén", 1), ("RIO-NEGRO", 62, "Río Negro", 2), ("SALTA", None, "SALTA", 1), ("rio-negro", 62, "Río Negro", 1),
        (None, None, None, 1)], "a string, b long, c string, d long"))


def test_dimensions(spark, base):
    assert rows(jobs.dim_tipo_horario(spark, base)) == [(2, "Diurno"), (3, "Nocturno")]
    assert rows(jobs.dim_bandera(spark, base)) == [(1, "YPF"), (2, "Shell"), (3, "Puma"), (None, None)]
    assert rows(jobs.dim_tipo_combustible(spark, base)) == [(2, "Nafta"), (3, "Gasoil")]


def test_staged_tables_can_be_read_by_name(spark, base, scratch):
    """A refresh registers them as views, which see what the raw table holds."""
    publish.publish(spark.read.parquet(f"{base}/produccion_petroleo.parquet"), f"{scratch}/raw/produccion_petroleo.parquet")
    refresh.refresh_marts(spark, f"{scratch}/raw", f"{scratch}/marts", [])
    assert spark.sql("SELECT count(*), sum(produccion_promedio_dia_m3) FROM stg_produccion WHERE anio = 2024").first()[:] == (7, 141.0)
