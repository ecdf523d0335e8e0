import datetime as dt

from pyspark.sql import functions as F

from cuenca.functions.expressions import finite_number, month_from_text, surrogate_key, title_case


def test_title_case_splits_on_spaces_and_punctuation(spark):
    rows = [("TIERRA DEL FUEGO",), ("RIO-NEGRO",), (" neuquen ",), ("santa  fe",), (None,), ("",)]
    df = spark.createDataFrame(rows, "p string")
    got = [r[0] for r in df.select(title_case("p")).collect()]
    assert got == ["Tierra Del Fuego", "Rio-Negro", " Neuquen ", "Santa  Fe", None, ""]


def test_surrogate_key_is_md5_of_separated_fields(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), "Chubut"), (dt.date(2024, 1, 1), None)],
                               "periodo date, provincia string")
    ids = [r[0] for r in df.select(surrogate_key(df, ["periodo", "provincia"])).collect()]
    assert ids[0] == "51e3300f4f55cfba3d4ac69d4b552607"
    assert ids[1] is not None and len(ids[1]) == 32 and ids[1] != ids[0]


def test_surrogate_key_treats_negative_zero_as_zero(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (1.5,)], "x double")
    ids = [r[0] for r in df.select(surrogate_key(df, ["x"])).collect()]
    assert ids[0] == ids[1] != ids[2]


def test_finite_number_keeps_decimal_text_only(spark):
    texts = ["63", "63.4", "-1.5e3", ".", "", None, "NaN", "Infinity", "1e999", " 63", "63.45"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(finite_number("t")).collect()]
    assert got == [63.0, 63.4, -1500.0, None, None, None, None, None, None, None, 63.45]


def test_month_from_text_takes_one_or_two_digit_months(spark):
    df = spark.createDataFrame([("2020-03",), ("2020-3",), (None,)], "t string")
    got = [r[0] for r in df.select(month_from_text("t")).collect()]
    assert got == [dt.date(2020, 3, 1), dt.date(2020, 3, 1), None]


def test_expressions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("RIO-NEGRO", "63.4")], "p string, t string")
    plan = df.select(title_case("p"), finite_number("t"), F.col("p"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
