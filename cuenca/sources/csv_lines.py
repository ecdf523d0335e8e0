"""Parse landed CSV downloads held one physical line per row.

Landed files arrive as rows of (feed, archivo, descargado, nro_linea, linea).
Parsing them as DataFrame expressions keeps the work on the executors and
splits a large file over many tasks, where a file-based CSV reader would
need the file on shared storage and give no per-file verdict.

Rules: a trailing carriage return is removed and empty lines are skipped;
the first remaining line of a file is its header (a leading byte-order mark
is dropped) and columns bind by header name; fields are comma-separated and
may be wrapped in double quotes, inside which commas are literal and a
doubled quote stands for one quote; an empty field is NULL.

A file is *well formed* when every record has as many fields as its header
and no unterminated quote; it is *accepted* when, in addition, its header
names every declared column and every value parses as its declared type.
Per-file verdicts are grouped aggregates (combined map-side).  Lines meet their
file's header and verdict in joins whose key also holds a slice of the line
number, so a large file is spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuenca.functions.expressions import DECIMAL_NUMBER

# One CSV field: quoted (doubled quotes inside), bare (not starting with a
# quote, no comma), or empty.  Possessive quantifiers keep matching linear.
QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
BARE_FIELD = r'[^,"][^,]*+'
FIELD = f"(?:{QUOTED_FIELD}|{BARE_FIELD}|)"
RECORD = f"^{FIELD}(?:,{FIELD})*+$"
# Each field and the comma after it, anchored at the end of the previous
# match, so a comma inside a quoted field is never taken as a separator.
FIELD_AND_COMMA = f"\\G({FIELD}),"
# A file's lines are spread over this many join keys, so that a large one is parsed by many tasks.
FILE_SLICES = 32
BYTE_ORDER_MARK = "\ufeff"

BIGINT_TEXT = r"^-?[0-9]+$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def clean_line(c: Column) -> Column:
    """Line text without a trailing carriage return."""
    return F.regexp_replace(c, "\r$", "")


def is_well_formed(text: Column) -> Column:
    return text.rlike(RECORD)


def split_fields(text: Column) -> Column:
    """Array of the line's fields: quotes removed, doubled quotes undone,
    empty fields NULL.  Only meaningful for well-formed lines."""
    parts = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(FIELD_AND_COMMA), F.lit(1))

    def unquote(f: Column) -> Column:
        inner = F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
        value = F.when(f.startswith('"'), inner).otherwise(f)
        return F.when(value != "", value)

    return F.transform(parts, unquote)


def parse_as(text: Column, dtype: T.DataType) -> Column:
    """The text parsed as ``dtype``; NULL when it does not parse."""
    if isinstance(dtype, T.LongType):
        return F.when(text.rlike(BIGINT_TEXT), text.try_cast("bigint"))
    if isinstance(dtype, T.DoubleType):
        value = text.try_cast("double")
        return F.when(text.rlike(DECIMAL_NUMBER) & ~F.isnan(value)
                      & (F.abs(value) != F.lit(float("inf"))), value)
    if isinstance(dtype, T.TimestampNTZType):
        return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))
    if isinstance(dtype, T.DateType):
        return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))
    return text


@dataclass(frozen=True)
class ParsedFeed:
    """``records``: one row per data record of every file, with typed
    columns and the per-record flags; ``files``: one row per file with its
    verdicts (well_formed, accepted, reason) and record count."""
    records: DataFrame
    files: DataFrame

    def accepted_records(self) -> DataFrame:
        ok = self.files.where(F.col("accepted")).select("archivo")
        return join_by_file(self.records, ok, "left_semi")


def join_by_file(lines: DataFrame, files: DataFrame, how: str = "inner") -> DataFrame:
    """Join lines to the one row of their file, with the lines of a file in FILE_SLICES partitions."""
    sliced = lines.withColumn("_slice", F.pmod("nro_linea", F.lit(FILE_SLICES)))
    copies = files.withColumn("_slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(FILE_SLICES - 1).cast("long"))))
    return sliced.join(copies, ["archivo", "_slice"], how).drop("_slice")


def landed_lines(lines: DataFrame, feed: str | None = None) -> DataFrame:
    """Non-empty cleaned lines (of one feed) with their fields tokenised."""
    if feed is not None:
        lines = lines.where(F.col("feed") == feed)
    text = clean_line(F.col("linea"))
    return (lines.select("feed", "archivo", "descargado", "nro_linea", text.alias("texto"))
            .where(F.col("texto") != ""))


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header line (first non-empty line) tokenised."""
    first = lines.groupBy("archivo").agg(
        F.min_by(F.struct("feed", "descargado", "nro_linea", "texto"), F.col("nro_linea")).alias("h"))
    text = F.regexp_replace(F.col("h.texto"), "^" + BYTE_ORDER_MARK, "")
    return first.select(
        "archivo", F.col("h.feed").alias("feed"), F.col("h.descargado").alias("descargado"),
        F.col("h.nro_linea").alias("nro_cabecera"),
        is_well_formed(text).alias("cabecera_ok"),
        split_fields(text).alias("cabecera"))


def parse_landed(lines: DataFrame, feed: str | None, columns: list[tuple[str, T.DataType]]) -> ParsedFeed:
    """Parse every file of ``feed`` (all files when None) into typed rows of
    ``columns``; with no columns only the structure is checked."""
    cleaned = landed_lines(lines, feed)
    names = [n for n, _ in columns]
    headers = file_headers(cleaned).withColumns({
        f"_pos_{n}": F.array_position(F.col("cabecera"), n) for n in names
    })
    declared = F.array(*[F.lit(n) for n in names]).cast("array<string>")
    headers = headers.withColumn(
        "_missing", F.filter(declared, lambda n: ~F.array_contains(F.col("cabecera"), n)))

    data = (join_by_file(cleaned, headers.drop("feed", "descargado"))
            .where(F.col("nro_linea") > F.col("nro_cabecera")))
    well_formed = is_well_formed(F.col("texto"))
    data = data.withColumn("_wf", well_formed)
    data = data.withColumn("_fields", F.when(F.col("_wf"), split_fields(F.col("texto"))))
    data = data.withColumn("_count_ok", F.col("_wf") & (F.size("_fields") == F.size("cabecera")))

    typed, failed = {}, []
    for name, dtype in columns:
        pos = F.col(f"_pos_{name}")
        raw = F.when(F.col("_count_ok") & (pos > 0), F.try_element_at(F.col("_fields"), pos.cast("int")))
        typed[name] = parse_as(raw, dtype).alias(name)
        failed.append((name, raw.isNotNull() & parse_as(raw, dtype).isNull()))
    bad_value = F.lit(None).cast("string")
    if failed:
        bad_value = F.coalesce(*[F.when(cond, F.lit(f"value of {name} does not parse"))
                                 for name, cond in failed])
    reason = (F.when(~F.col("_wf"), F.lit("unterminated quote or malformed field"))
              .when(~F.col("_count_ok"), F.lit("field count differs from header"))
              .otherwise(bad_value))

    records = data.select(
        "archivo", "descargado", "nro_linea", F.col("_count_ok").alias("structure_ok"),
        reason.alias("reason"), *[typed[n] for n in names])

    per_file = records.groupBy("archivo").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(F.when(~F.col("structure_ok"), F.col("nro_linea"))).alias("_bad_structure_line"),
        F.min(F.when(F.col("reason").isNotNull(), F.struct("nro_linea", "reason"))).alias("_first_bad"))
    files = headers.select("archivo", "feed", "descargado", "cabecera_ok", "_missing").join(
        per_file, "archivo", "left")
    header_reason = (F.when(~F.col("cabecera_ok"), F.lit("malformed header"))
                     .when(F.size("_missing") > 0,
                           F.concat(F.lit("header lacks "), F.array_join("_missing", ", "))))
    line_reason = F.when(F.col("_first_bad").isNotNull(), F.concat(
        F.lit("line "), F.col("_first_bad.nro_linea").cast("string"), F.lit(": "),
        F.col("_first_bad.reason")))
    files = files.select(
        "feed", "archivo", "descargado",
        (F.col("cabecera_ok") & F.col("_bad_structure_line").isNull()).alias("well_formed"),
        F.coalesce(header_reason, line_reason).alias("reason"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"))
    files = files.withColumn("accepted", F.col("reason").isNull())
    return ParsedFeed(records, files)


# Column types tried in order when inferring a column's type.
INFERRED_TYPES = [
    ("BIGINT", lambda v: v.rlike(BIGINT_TEXT) & v.try_cast("bigint").isNotNull()),
    ("DOUBLE", lambda v: v.rlike(DECIMAL_NUMBER)),
    ("DATE", lambda v: v.rlike(DATE_TEXT) & v.try_cast("date").isNotNull()),
    ("TIMESTAMP", lambda v: v.rlike(TIMESTAMP_TEXT) & v.try_cast("timestamp_ntz").isNotNull()),
]


def infer_column_types(lines: DataFrame) -> DataFrame:
    """One row per file and header column with the first type that every
    non-empty value satisfies (BIGINT, DOUBLE, DATE, TIMESTAMP, else STRING).
    Records whose field count differs from the header are ignored."""
    cleaned = landed_lines(lines)
    headers = file_headers(cleaned)
    data = (join_by_file(cleaned, headers.select("archivo", "nro_cabecera", "cabecera"))
            .where(F.col("nro_linea") > F.col("nro_cabecera")))
    data = data.where(is_well_formed(F.col("texto")))
    data = data.withColumn("_fields", split_fields(F.col("texto"))).where(
        F.size("_fields") == F.size("cabecera"))
    values = data.select("archivo", F.posexplode("_fields").alias("pos", "valor")).where(
        F.col("valor").isNotNull())
    verdicts = values.groupBy("archivo", "pos").agg(*[
        F.bool_and(test(F.col("valor"))).alias(name) for name, test in INFERRED_TYPES])
    tipo = F.lit("STRING")
    for name, _ in reversed(INFERRED_TYPES):
        tipo = F.when(F.coalesce(F.col(name), F.lit(False)), F.lit(name)).otherwise(tipo)
    columns = headers.select("feed", "archivo", F.posexplode("cabecera").alias("pos", "columna"))
    return columns.join(verdicts, ["archivo", "pos"], "left").select(
        "feed", "archivo", "columna", tipo.alias("tipo"))
