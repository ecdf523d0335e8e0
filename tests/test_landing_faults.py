"""Loads keep every row: late lines, odd characters, rejected chunks, large files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cuenca.plans import ingest, panels
from cuenca.sources import publish
from cuenca.sources.csv_lines import parse_landed
from cuenca.sources.schemas import FEEDS, LINEAS_CSV, PRECIOS_SURTIDOR, struct_type
from cuenca.sources.tables import table_path
from cuenca.streaming import ingest_stream


def landed(spark, feed, name, day, records, first=1, header=None):
    columns = [c for c, _ in FEEDS[feed][1]]
    texts = [",".join(columns) if header is None else header, *records]
    rows = [(feed, name, dt.datetime(2026, 1, day), i, t) for i, t in enumerate(texts, 1) if i >= first]
    order = {"feed": 0, "archivo": 1, "descargado": 2, "nro_linea": 3, "linea": 4}
    return spark.createDataFrame([tuple(r[order[c]] for c, _ in LINEAS_CSV) for r in rows], struct_type(LINEAS_CSV))


def station(number):
    return ",".join({"idempresa": str(number), "precio": "10.5"}.get(c, "") for c, _ in PRECIOS_SURTIDOR)


def test_lines_that_land_after_their_file_was_emitted(spark, scratch):
    a = landed(spark, "precios_surtidor", "a.csv", 1, [station(i) for i in range(4)])
    b = landed(spark, "precios_surtidor", "b.csv", 2, [station(9)])
    state = ingest_stream.IngestState(spark, scratch)
    ingest_stream.process_batch(state, a.where("nro_linea <= 3").unionByName(b), ingest_stream.batch_key(0))
    assert state.output().where("archivo = 'a.csv'").count() == 2
    ingest_stream.process_batch(state, a.where("nro_linea > 3"), ingest_stream.batch_key(1))
    assert sorted(r.idempresa for r in state.output().where("archivo = 'a.csv'").collect()) == [0, 1, 2, 3]


def test_backfill_waits_for_an_accepted_chunk(spark, scratch):
    bad = landed(spark, "precios_historicos", "bad.csv", 1, ["too,few"])
    assert ingest.load_feed(bad, "precios_historicos", scratch).published is None
    record = ",".join("2020" if c == "anio" else "" for c, _ in FEEDS["precios_historicos"][1])
    good = landed(spark, "precios_historicos", "good.csv", 2, [record])
    assert ingest.load_feed(bad.unionByName(good), "precios_historicos", scratch).published.rows == 1
    assert publish.read_published(spark, table_path(scratch, "precios_historicos_raw")).count() == 1


def test_control_character_is_text(spark):
    lines = landed(spark, "precio_brent", "x.csv", 1, ['2020-01-02,"a\u0001,b"'])
    assert [r.DCOILBRENTEU for r in ingest.feed_rows(ingest.parse_feed(lines, "precio_brent"), "precio_brent").collect()] \
        == ["a\u0001,b"]


def test_one_of_two_downloads_of_the_same_time(spark, scratch):
    files = [landed(spark, "precio_brent", n, 1, [f"2020-01-02,{p}"]) for n, p in (("a.csv", 1), ("b.csv", 2))]
    ingest.load_feed(files[0].unionByName(files[1]), "precio_brent", scratch)
    assert [r.DCOILBRENTEU for r in publish.read_published(spark, table_path(scratch, "precio_brent")).collect()] == ["2"]


def test_one_large_file_fills_many_partitions(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        lines = landed(spark, "precio_brent", "x.csv", 1, [f"2020-01-02,{i}" for i in range(2000)]).repartition(8)
        records = parse_landed(lines, "precio_brent", FEEDS["precio_brent"][1]).accepted_records()
        assert records.select(F.spark_partition_id()).distinct().count() > 10 and records.count() == 2000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_month_thirteen_is_an_error(spark):
    raw = spark.sql("select 'Salta' provincia, 2L idproducto, 2020L anio, 13L mes, 5.0D precio")
    with pytest.raises(Exception, match="(?i)month"):
        panels.monthly_price_by_province(raw).collect()


def test_files_are_judged_once_unless_they_grow(spark, scratch):
    bad, good = (landed(spark, "precio_brent", n, d, [r]) for n, d, r in (("a.csv", 1, "too,many,fields"), ("b.csv", 2, "2020-01-02,5")))
    first = ingest.load_feed(bad.unionByName(good), "precio_brent", scratch)
    assert [r.archivo for r in first.rejected.collect()] == ["a.csv"] and first.published.rows == 1
    verdicts = lambda: publish.committed_versions(spark, table_path(scratch, "archivos_precio_brent"))
    assert ingest.load_feed(bad.unionByName(good), "precio_brent", scratch).rejected.isEmpty() and len(verdicts()) == 1
    grown = landed(spark, "precio_brent", "b.csv", 2, ["2020-01-02,5", "2020-01-03,6"])
    assert ingest.load_feed(bad.unionByName(grown), "precio_brent", scratch).published.rows == 2 and len(verdicts()) == 2


def test_an_emission_reads_only_batches_with_its_lines(spark, scratch, monkeypatch):
    state, read = ingest_stream.IngestState(spark, scratch), []
    plain = ingest_stream.IngestState.read
    monkeypatch.setattr(ingest_stream.IngestState, "read", lambda self, kind, batches: read.append((kind, sorted(batches))) or plain(self, kind, batches))
    for day in range(1, 5):
        lines = landed(spark, "precios_surtidor", f"{day}.csv", day, [station(day)])
        ingest_stream.process_batch(state, lines, ingest_stream.batch_key(day))
    assert read == [("landing", [ingest_stream.batch_key(day)]) for day in (1, 2, 3)]
    assert sorted(r.idempresa for r in state.output().collect()) == [1, 2, 3]
