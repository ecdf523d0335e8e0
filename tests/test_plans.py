"""Physical plans: filters and column pruning reach the Parquet scan, and no
job evaluates Python code per row."""

import inspect

import pytest

from cuenca.plans import ingest, jobs
from tests.conftest import data_dir

JOBS = {n: f for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_")}
JOBS.update({n: getattr(ingest, n) for n in ["ingest_precios_surtidor", "infer_feed_schema", "load_row_counts"]})


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_and_pruning_reach_the_scan(spark):
    plan = _plan(jobs.fct_nafta_mensual(spark, f"{data_dir()}/sf0.01"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "precios_historicos" in line]
    assert len(scans) == 1
    assert "PushedFilters: [" in scans[0] and "GreaterThanOrEqual(anio,2016)" in scans[0]
    assert "ReadSchema: struct<idproducto:bigint,precio:double,anio:bigint,mes:bigint>" in scans[0]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation(spark, name):
    plan = _plan(JOBS[name](spark, f"{data_dir()}/sf0.01"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in plan


@pytest.mark.parametrize("job", [jobs.fct_indices_comparativos, jobs.fct_posicion_historica])
def test_price_history_is_not_read_for_output_and_brent(spark, job):
    files = job(spark, f"{data_dir()}/sf0.01").inputFiles()
    assert files and not any("precios_historicos" in f for f in files)
