"""Ingest of landed CSV lines against Python's csv module (a brute-force
reading of each file) and on crafted edge cases."""

import csv
import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from cuenca.plans import ingest
from cuenca.sources.csv_lines import parse_landed
from cuenca.sources.schemas import FEEDS
from tests.conftest import data_dir

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def parse_value(text, kind):
    if text is None:
        return None, True
    try:
        if kind == "bigint":
            return (int(text), True) if re.fullmatch(r"-?[0-9]+", text) else (None, False)
        if kind == "double":
            return (float(text), True) if NUMBER.fullmatch(text) else (None, False)
        if kind == "timestamp_ntz":
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S"), bool(
                re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text))
        if kind == "date":
            return dt.datetime.strptime(text, "%Y-%m-%d").date(), bool(re.fullmatch(r"\d{4}-\d{2}-\d{2}", text))
    except ValueError:
        return None, False
    return text, True


def split_line(line):
    """Fields of one line, or None when the line is malformed."""
    if not re.fullmatch(r'(?:"(?:[^"]|"")*"|[^,"][^,]*|)(?:,(?:"(?:[^"]|"")*"|[^,"][^,]*|))*', line):
        return None
    return [None if f == "" else f for f in next(csv.reader([line], strict=True))]


def brute_force(lines, feed):
    _, columns = FEEDS[feed]
    files = {}
    for r in lines:
        if r["feed"] == feed:
            files.setdefault((r["archivo"], r["descargado"]), []).append((r["nro_linea"], r["linea"]))
    out = []
    for (name, downloaded), items in files.items():
        texts = [t[:-1] if t.endswith("\r") else t for _, t in sorted(items)]
        texts = [t for t in texts if t != ""]
        header = split_line(texts[0].removeprefix("\ufeff"))
        if header is None or any(c not in header for c, _ in columns):
            continue
        rows, ok = [], True
        for t in texts[1:]:
            fields = split_line(t)
            if fields is None or len(fields) != len(header):
                ok = False
                break
            row = [name, downloaded]
            for c, kind in columns:
                value, good = parse_value(fields[header.index(c)], kind.simpleString())
                ok = ok and good
                row.append(value)
            rows.append(tuple(row))
        if ok:
            out.extend(rows)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("feed", sorted(FEEDS))
def test_ingest_matches_python_csv(spark, folder, feed):
    base = f"{data_dir()}/{folder}"
    lines = spark.read.parquet(f"{base}/lineas_csv.parquet")
    expected = brute_force([r.asDict() for r in lines.where(F.col("feed") == feed).collect()], feed)
    _, columns = FEEDS[feed]
    got = ingest.feed_rows(ingest.parse_feed(lines, feed), feed).select(
        "archivo", "descargado", *[c for c, _ in columns]).collect()
    def key(r):
        return tuple((v is None, str(v)) for v in r)

    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)


LINES_SCHEMA = "feed string, archivo string, descargado timestamp_ntz, nro_linea long, linea string"
T0 = dt.datetime(2026, 7, 1, 11, 17)


def _lines(spark, files):
    rows = [("precio_brent", name, T0, i, text) for name, texts in files.items()
            for i, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_edge_cases_of_one_feed(spark):
    # Made-up Brent downloads, one per edge case.
    files = {
        "bom_cr.csv": ["\ufeffobservation_date,DCOILBRENTEU\r", "2024-01-02,70\r", "2024-01-03,.\r", ""],
        "reordered.csv": ["DCOILBRENTEU,observation_date", '"1,5",2024-01-04', ",2024-01-05"],
        "short.csv": ["observation_date,DCOILBRENTEU", "2024-01-06"],
        "open_quote.csv": ["observation_date,DCOILBRENTEU", '2024-01-07,"70'],
        "bad_date.csv": ["observation_date,DCOILBRENTEU", "2024-13-07,70"],
        "no_column.csv": ["fecha,DCOILBRENTEU", "2024-01-08,70"],
    }
    parsed = parse_landed(_lines(spark, files), "precio_brent", FEEDS["precio_brent"][1])
    verdict = {r.archivo: (r.well_formed, r.accepted) for r in parsed.files.collect()}
    assert verdict == {"bom_cr.csv": (True, True), "reordered.csv": (True, True),
                       "short.csv": (False, False), "open_quote.csv": (False, False),
                       "bad_date.csv": (True, False), "no_column.csv": (True, False)}
    rows = sorted((r.archivo, r.observation_date, r.DCOILBRENTEU) for r in parsed.accepted_records().collect())
    assert rows == [("bom_cr.csv", dt.date(2024, 1, 2), "70"), ("bom_cr.csv", dt.date(2024, 1, 3), "."),
                    ("reordered.csv", dt.date(2024, 1, 4), "1,5"), ("reordered.csv", dt.date(2024, 1, 5), None)]


def test_quoted_json_field(spark):
    # A made-up price line whose last field is quoted JSON with commas and doubled quotes.
    header = ",".join(c for c, _ in FEEDS["precios_surtidor"][1])
    line = ('2026-07,1000,30-1-0,"FIRM, S.A.",AV 1,TOWN,NEUQUEN,PATAGONIA,2,Nafta,2,Diurno,1566.05,'
            '2026-05-30 02:39:00,31,BRAND,-35.39,-68.38,"{""type"":""Point"",""coordinates"":[-68.38,-35.39]}"')
    rows = [("precios_surtidor", "p.csv", T0, 1, header), ("precios_surtidor", "p.csv", T0, 2, line)]
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    got = ingest.feed_rows(ingest.parse_feed(lines, "precios_surtidor"), "precios_surtidor").collect()
    assert len(got) == 1
    assert got[0].empresa == "FIRM, S.A."
    assert got[0].geojson == '{"type":"Point","coordinates":[-68.38,-35.39]}'
    assert got[0].longitud == -68.38


def test_load_row_counts_counts_records_of_well_formed_files(spark):
    base = f"{data_dir()}/sf0.01"
    got = {r.archivo: (r.aceptado, r.filas) for r in ingest.load_row_counts(spark, base).collect()}
    lines = spark.read.parquet(f"{base}/lineas_csv.parquet").collect()
    for name, (accepted, n) in got.items():
        texts = [r.linea.removesuffix("\r") for r in lines if r.archivo == name]
        texts = [t for t in texts if t]
        if accepted:
            assert n == len(texts) - 1
        else:
            assert n == 0
