"""Continuous ingest of pump-price downloads as their lines land.

Lines of a download may arrive in any order and spread over many
micro-batches, so a file can only be parsed once it is complete.  Each
micro-batch (``foreachBatch``, with the batch id as the unit of
idempotence):

1. stores its lines in a landing table (``landing/batch=<id>``);
2. merges per-file line statistics into a small manifest (one row per file:
   download time, number of lines, highest line number, the batches they landed
   in, lines emitted and the batch that emitted them);
3. emits the files that are complete and hold lines not yet emitted: a file is
   complete when its lines 1..n have all landed and it is *closed*, either
   because a newer download of the feed has landed or because the caller
   asked for a final flush (catch-up run over data that has fully landed);
4. reads the batches that hold lines of those files, parses them with the batch
   parser, writes the accepted records to
   ``out/batch=<id>`` and the rejected files with their reason to
   ``rejects/batch=<id>``, and publishes the new manifest.

When more lines of an emitted file land, it is parsed again as a whole, and
readers see only the result of the batch that the manifest names last.

Every write is a committed version (see :mod:`cuenca.sources.publish`) keyed
by batch id; a batch replayed after a stop writes a new version of the same
batch, which replaces the old one for readers, so no row is lost or doubled.
The stream's own checkpoint holds the source offsets.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.operators.joins import broadcast_if_small
from cuenca.session import checkpoint_root
from cuenca.sources import publish
from cuenca.sources.csv_lines import parse_landed
from cuenca.sources.schemas import LINEAS_CSV, PRECIOS_SURTIDOR, struct_type
from cuenca.sources.tables import stream_source

FEED = "precios_surtidor"
OUTPUT_COLUMNS = ["archivo", "descargado", "idempresa", "cuit", "empresa", "direccion", "provincia",
                  "idproducto", "idtipohorario", "precio", "fecha_vigencia", "empresabandera",
                  "latitud", "longitud", "geojson"]
MANIFEST_SCHEMA = ("archivo string, descargado timestamp_ntz, lineas long, max_linea long, "
                   "emitidas long, lote string, lotes array<string>")


class IngestState:
    """Folders of one continuous ingest: landing, manifest, output, rejects."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _batches(self, kind: str) -> list[str]:
        """Keys of the batches that have a folder, complete or not, latest first."""
        fs, path = publish._hadoop_path(self.spark, f"{self.root}/{kind}")
        if not fs.exists(path):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(path)]
        return sorted((n.split("=", 1)[1] for n in names if n.startswith("batch=")), reverse=True)

    def read(self, kind: str, batches: list[str]) -> DataFrame:
        """Rows of the given batches, with the batch of each in ``lote``."""
        roots = [f"{self.root}/{kind}/batch={b}" for b in batches]
        rows = self.spark.read.parquet(*[f"{r}/{publish.current_version(self.spark, r)}" for r in roots])
        return rows.withColumn("lote", F.regexp_extract("_metadata.file_path", "/batch=([^/]+)/", 1))

    def last_manifest(self, before: str = "~") -> str | None:
        return next((b for b in self._batches("manifest")
                     if b < before and publish.is_published(self.spark, f"{self.root}/manifest/batch={b}")), None)

    def manifest_before(self, key: str) -> DataFrame:
        last = self.last_manifest(key)
        if last is None:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return publish.read_published(self.spark, f"{self.root}/manifest/batch={last}")

    def write(self, kind: str, key: str, df: DataFrame) -> None:
        publish.publish(df, f"{self.root}/{kind}/batch={key}")

    def output(self) -> DataFrame:
        empty = self.spark.createDataFrame([], struct_type(
            [("archivo", PRECIOS_SURTIDOR[0][1]), ("descargado", LINEAS_CSV[2][1])] + PRECIOS_SURTIDOR))
        out = self._current("out")
        return (out if out is not None else empty).select(*OUTPUT_COLUMNS)

    def rejects(self) -> DataFrame | None:
        return self._current("rejects")

    def _current(self, kind: str) -> DataFrame | None:
        last = self.manifest_before("~").where("lote is not null").select("archivo", "lote")
        batches = [r.lote for r in last.select("lote").distinct().collect()]
        if not batches:
            return None
        return self.read(kind, batches).join(last, ["archivo", "lote"], "left_semi").drop("lote")


def batch_key(batch_id: int, flush: bool = False) -> str:
    """Sortable key of a micro-batch; a flush sorts after its batch and
    before the next one."""
    return f"{batch_id:012d}-{1 if flush else 0}"


def process_batch(state: IngestState, lines: DataFrame, key: str, flush: bool = False) -> None:
    """One micro-batch: land lines, update the manifest, emit closed files."""
    lines = lines.where(F.col("feed") == FEED).select(*[c for c, _ in LINEAS_CSV])
    state.write("landing", key, lines)

    stats = lines.groupBy("archivo").agg(
        F.max("descargado").alias("descargado"), F.count(F.lit(1)).alias("lineas"),
        F.max("nro_linea").alias("max_linea"), F.lit(0).cast("long").alias("emitidas"),
        F.lit(None).cast("string").alias("lote"), F.array(F.lit(key)).alias("lotes"))
    merged = (state.manifest_before(key).unionByName(stats)
              .groupBy("archivo").agg(F.max("descargado").alias("descargado"),
                                      F.sum("lineas").alias("lineas"),
                                      F.max("max_linea").alias("max_linea"),
                                      F.max("emitidas").alias("emitidas"),
                                      F.max("lote").alias("lote"),
                                      F.array_distinct(F.flatten(F.collect_list("lotes"))).alias("lotes"))).cache()
    newest = merged.agg(F.max("descargado")).scalar()
    complete = F.col("lineas") >= F.col("max_linea")
    closed = F.lit(True) if flush else (F.col("descargado") < newest)
    due = merged.where(complete & closed & (F.col("lineas") > F.col("emitidas")))
    batches = [r.b for r in due.select(F.explode("lotes").alias("b")).distinct().collect()]
    due = due.select("archivo")

    if batches:
        landed = state.read("landing", batches).drop("lote").dropDuplicates(["archivo", "nro_linea"])
        landed = landed.join(broadcast_if_small(due), "archivo", "left_semi")
        # Lines that arrived twice can hide gaps, so only distinct ones decide.
        whole = landed.groupBy("archivo").agg(F.count("*").alias("n"), F.max("nro_linea").alias("ultima")).where("n = ultima")
        due = whole.select("archivo")
        file_lines = landed.join(broadcast_if_small(due), "archivo", "left_semi")
        parsed = parse_landed(file_lines, FEED, PRECIOS_SURTIDOR)
        state.write("out", key, parsed.accepted_records().select(*OUTPUT_COLUMNS))
        state.write("rejects", key, parsed.files.where(~F.col("accepted"))
                    .select("archivo", "descargado", "reason"))
    emitted = merged.join(due.withColumn("_due", F.lit(True)), "archivo", "left").select(
        "archivo", "descargado", "lineas", "max_linea",
        F.when(F.col("_due"), F.col("lineas")).otherwise(F.col("emitidas")).alias("emitidas"),
        F.when(F.col("_due"), F.lit(key)).otherwise(F.col("lote")).alias("lote"), "lotes")
    state.write("manifest", key, emitted)
    merged.unpersist()


def start(spark: SparkSession, source: str, root: str, available_now: bool = True,
          max_files_per_trigger: int | None = None, file_glob: str | None = None):
    """Start the continuous ingest of the landed-lines Parquet folder ``source``."""
    state = IngestState(spark, root)
    reader = spark.readStream.schema(struct_type(LINEAS_CSV))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    writer = (reader.parquet(source).writeStream
              .option("checkpointLocation", f"{state.root}/checkpoint")
              .foreachBatch(lambda df, batch_id: process_batch(state, df, batch_key(batch_id))))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def flush(spark: SparkSession, root: str) -> None:
    """Emit every complete file not yet emitted (after a catch-up run)."""
    state = IngestState(spark, root)
    done = state.last_manifest()
    last = int(done.split("-")[0]) if done else 0
    process_batch(state, spark.createDataFrame([], struct_type(LINEAS_CSV)),
                  batch_key(last, flush=True), flush=True)


def stream_ingest_precios_surtidor(spark: SparkSession, base: str) -> DataFrame:
    """Catch up with every line landed under ``base``, flush complete files
    and return all records emitted so far."""
    source, glob = stream_source(spark, base, "lineas_csv")
    key = hashlib.sha1(f"{source}/{glob}".encode("utf-8")).hexdigest()[:16]
    root = f"{checkpoint_root(spark)}/cuenca-streams/ingest_precios_surtidor/{key}"
    query = start(spark, source, root, file_glob=glob)
    query.awaitTermination()
    flush(spark, root)
    return IngestState(spark, root).output()
