"""The end-to-end refresh publishes every layer and can run twice."""

from pyspark.sql import functions as F

from cuenca.plans import refresh
from cuenca.sources import publish
from cuenca.sources.tables import table_path
from tests.conftest import data_dir

MARTS = ["fct_produccion", "fct_produccion_empresa", "fct_precios_surtidor", "fct_brent_actual",
         "fct_brent_mensual", "fct_nafta_mensual", "fct_comparativa_mensual", "fct_indices_comparativos",
         "fct_indices_nafta_brent", "fct_posicion_historica"]


def test_refresh_twice(spark, scratch):
    base = f"{data_dir()}/odd"
    first = {(r.capa, r.tabla): r for r in refresh.daily_refresh(spark, base, scratch).collect()}
    for name in MARTS:
        assert ("marts", name) in first
        assert publish.is_published(spark, table_path(f"{scratch}/marts", name))
    assert first[("raw", "precios_historicos_raw")].detalle == "written"
    tests = publish.read_published(spark, table_path(f"{scratch}/tests", "data_test_summary"))
    assert tests.count() == 6
    second = {(r.capa, r.tabla): r for r in refresh.daily_refresh(spark, base, scratch).collect()}
    assert second[("raw", "precios_historicos_raw")].detalle == "kept: loaded once before"
    assert second[("raw", "precios_historicos_raw")].version == first[("raw", "precios_historicos_raw")].version
    assert second[("marts", "fct_produccion")].version != first[("marts", "fct_produccion")].version
    assert second[("marts", "fct_produccion")].filas == first[("marts", "fct_produccion")].filas
    newest = spark.read.parquet(f"{base}/lineas_csv.parquet").where(F.col("feed") == "produccion")
    assert second[("raw", "produccion_petroleo")].filas > 0 and newest.count() > 0
