"""Column expressions shared by the staging, mart and report jobs.

All of them are built from Spark's own functions; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A word is a run of letters, their combining accents and digits; anything else (spaces, hyphens,
# dots, slashes...) separates words and is kept as written.
WORD_OR_GAP = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+"
# Words that only spaces separate, which initcap handles whole.
ONLY_SPACED_WORDS = r"^[\p{L}\p{M}\p{N} ]*$"

# A finite decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.  '63', '63.4', '-1.5e3'.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Separators of the surrogate key: unit separator between fields, record
# separator standing for NULL (concat_ws would otherwise skip NULLs).
KEY_FIELD_SEPARATOR = "\x1f"
KEY_NULL_MARK = "\x1e"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: str | Column) -> Column:
    """Upper-case each word's first letter and lower-case the rest.

    Words are split by white space and punctuation, and the separators are
    kept, so ``RIO-NEGRO`` gives ``Rio-Negro`` and `` neuquen `` gives
    `` Neuquen ``.  NULL stays NULL.
    """
    text = _col(c)
    tokens = F.regexp_extract_all(text, F.lit(WORD_OR_GAP), 0)
    by_word = F.array_join(F.transform(tokens, lambda t: F.initcap(t)), "")
    return F.when(text.rlike(ONLY_SPACED_WORDS), F.initcap(text)).otherwise(by_word)


def month_from_text(c: str | Column) -> Column:
    """First day of the month written as ``YYYY-MM`` or ``YYYY-M``."""
    return F.try_to_date(_col(c), "yyyy-M")


def month_from_parts(year: str | Column, month: str | Column) -> Column:
    """First day of month (year, month); a month outside 1..12 is an error."""
    return F.make_date(_col(year).cast("int"), _col(month).cast("int"), F.lit(1))


def month_of(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(_col(c).cast("date"), "month")


def finite_number(c: str | Column) -> Column:
    """The text as a DOUBLE when it is a finite decimal number, else NULL.

    '.', empty text, 'NaN' and infinities all give NULL.
    """
    text = _col(c)
    value = text.try_cast("double")
    ok = text.rlike(DECIMAL_NUMBER) & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(ok, value)


def round_half_away(c: str | Column, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, halves away from zero."""
    return F.round(_col(c), scale)


def _canonical(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        # -0.0 and 0.0 are the same value and must give the same key.
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def surrogate_key(df: DataFrame, cols: list[str]) -> Column:
    """Deterministic 32-character hex id of the given columns.

    MD5 of the canonical text of each column, joined by a unit separator,
    with NULL written as a record separator, so equal tuples give equal ids,
    different tuples different ids, and a NULL member still gives an id.
    """
    fields = {f.name: f for f in df.schema.fields}
    parts = [F.coalesce(_canonical(fields[c]), F.lit(KEY_NULL_MARK)) for c in cols]
    return F.md5(F.concat_ws(KEY_FIELD_SEPARATOR, *parts))
