"""The price history grows by what each board adds, once, and never breaks
(reports made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cuenca.plans import history, refresh
from cuenca.sources import publish
from cuenca.sources.schemas import PRECIOS_HISTORICOS, PRECIOS_SURTIDOR
from tests.compare import assert_same_rows, duck_for
from tests.conftest import data_dir
from tests.test_prices import at, table

COLUMNS = [c for c, _ in PRECIOS_HISTORICOS]


def report(hour, **more):
    return dict(idempresa=1, latitud=-38.0, longitud=None, idproducto=2, idtipohorario=2, fecha_vigencia=at(1, hour), precio=5.0) | more


def start(spark, scratch, rows):
    table(spark, PRECIOS_HISTORICOS, rows).write.parquet(f"{scratch}/old")
    return spark.read.parquet(f"{scratch}/old"), f"{scratch}/table", [f"{scratch}/old"]


def test_only_missing_reports_are_added(spark, scratch):
    old, root, folders = start(spark, scratch, [report(1), report(1), report(2, fecha_vigencia=None), report(3, anio=6202)])
    board = table(spark, PRECIOS_SURTIDOR, [
        report(1, precio=9.0, empresa="other"), report(2, fecha_vigencia=None), report(3, idtipohorario=None, indice_tiempo="2024-3"),
        report(4, indice_tiempo="2024-13"), report(4, indice_tiempo="2024-13"), report(5, indice_tiempo="2024-12", localidad=" L ")])
    first = history.update_history(old, board, root, folders)
    assert first.written and first.rows == 4
    rows = publish.read_published(spark, root)
    assert rows.count() == 8 and rows.select(*COLUMNS).exceptAll(old).count() == 4
    added = {(r.fecha_vigencia.hour, r.anio, r.mes, r.localidad) for r in rows.exceptAll(old).collect()}
    assert added == {(3, 2024, 3, None), (4, None, None, None), (5, 2024, 12, " L ")}
    again = history.update_history(old, board, root, folders)
    assert (again.written, again.rows, again.version) == (False, 0, first.version)
    assert publish.read_published(spark, root).count() == 8


def test_stopped_run_leaves_the_table_whole(spark, scratch):
    old, root, folders = start(spark, scratch, [report(1)])
    board = table(spark, PRECIOS_SURTIDOR, [report(2), report(3)])
    history.update_history(old, board.limit(1), root, folders)
    failing = board.withColumn("precio", F.when(F.col("fecha_vigencia") == at(1, 3), F.raise_error(F.lit("stopped"))).otherwise(1.0))
    with pytest.raises(Exception, match="stopped"):
        history.update_history(old, failing, root, folders)
    assert publish.read_published(spark, root).count() == 2
    assert history.update_history(old, board, root, folders).rows == 1


def test_many_additions_are_written_as_one(spark, scratch, monkeypatch):
    monkeypatch.setattr(publish, "MOST_FOLDERS", 3)
    for i in range(5):
        assert publish.extend(spark.range(i, i + 1), f"{scratch}/t").rows == 1
        assert sorted(r.id for r in publish.read_published(spark, f"{scratch}/t").collect()) == [*range(i + 1)]
    assert len(publish.version_folders(spark, f"{scratch}/t")) == 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_updated_history_of_whole_tables(spark, scratch, folder):
    base = f"{data_dir()}/{folder}"
    keys = ["idempresa", "latitud", "longitud", "idproducto", "idtipohorario", "fecha_vigencia"]
    same = " AND ".join(f"h.{k} IS NOT DISTINCT FROM b.{k}" for k in keys)
    board = ", ".join({"anio": "try_cast(split_part(indice_tiempo, '-', 1) AS BIGINT)", "mes": "try_cast(split_part(indice_tiempo, '-', 2) AS BIGINT)"}.get(c, c)
                      for c in COLUMNS)
    want = duck_for(base).sql(f"""SELECT {', '.join(COLUMNS)} FROM precios_historicos_raw UNION ALL SELECT {board} FROM precios_surtidor b
        WHERE NOT EXISTS (FROM precios_historicos_raw h WHERE {same})""").fetchall()
    for _ in range(2):
        got = history.historico_precios_actualizado(spark, base, scratch)
        assert got.columns == COLUMNS
        assert_same_rows([tuple(r) for r in got.collect()], want, COLUMNS)


def test_monthly_prices_advance_with_the_board(spark, scratch):
    """After a refresh, petrol prices reach the month of the newest board."""
    report = refresh.daily_refresh(spark, f"{data_dir()}/odd", scratch)
    added, = report.where(F.col("tabla") == history.UPDATED).collect()
    assert added.filas > 0
    newest = spark.table("stg_precios_surtidor").where("idproducto = 2").agg(F.max("indice_tiempo")).first()[0]
    last = publish.read_published(spark, f"{scratch}/marts/fct_nafta_mensual.parquet").agg(F.max("periodo")).first()[0]
    assert last == dt.date(*map(int, newest.split("-")), 1)
