"""Find secrets in texts: credentials by their form, and strings by their randomness.

Three patterns find assignments, access keys and hexadecimal strings.  Of all
other long tokens the encoding is inferred from the characters they use, and
three tests ask how odd the token would be as a random string in it: the
chi-squared test of uniform characters, the runs test of the lower and upper half
of the alphabet, and the correlation of neighbours.  Those that pass are weighed
against ordinary tokens: how many times likelier are their pairs of characters in
a random string than in names and paths?  An ordinary token reaches a ratio of r
with a probability of 1/r at most, so the ratio that keeps mistakes below an
accepted share follows from the number of tokens, and a single random token among
millions is found like one of many.

Matches leave their text as rows, and sorted windows place them and find
overlaps, so the work grows with the number of matches however many a text has.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuenca.llm.ordinary import CHARACTERS, pair_bits
from cuenca.llm.storage import documents, staged

# kind: pattern, group whose length counts, its least length.  Kinds are reported in this order.
FORMS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
# Tokens of each set of separators, and what they must contain.  A key in a path or behind a name is
# thus tested on its own as well as with what surrounds it.
TOKENS = [(r"[A-Za-z0-9]{20,}={0,2}", "[A-Za-z]"), (r"[A-Za-z0-9+/]{20,}={0,2}", "[+/]"), (r"[A-Za-z0-9_-]{20,}={0,2}", "[_-]")]
DIGITS, LOWER, UPPER = string.digits, string.ascii_lowercase, string.ascii_uppercase
# Characters of each encoding, from the narrowest on.
ENCODINGS = [DIGITS + "abcdef", DIGITS + "ABCDEF", LOWER, UPPER, UPPER + "234567", DIGITS + LOWER, DIGITS + UPPER, UPPER + LOWER,
             DIGITS + UPPER + LOWER, UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_"]
LEAST_PROBABILITY = 0.001  # of a random string to look as odd as a token that is still taken for one
MOST_BITS = 200  # enough for any number of tokens
SPAN = "struct<kind:string,start:int,end:int>"


def matches(text: Column, series: int, kind: str, pattern: str, group: int, least: int, part: str = "") -> Column:
    """Every match of ``pattern``, leftmost first and apart, with its size and the gap before it, in characters.

    token is null for matches that don't count; they still take up their place.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    zipped = F.arrays_zip(gaps.alias("gap"), found.alias("match"), counted.alias("counted"))
    counts = lambda m: (F.length(m["counted"]) >= least) & m["match"].rlike(part)
    placed = F.transform(zipped, lambda m: F.struct(
        F.lit(series).alias("series"), F.lit(kind).alias("kind"), F.length(m["gap"]).alias("gap"),
        F.length(m["match"]).alias("size"), F.when(counts(m), m["match"] if kind == "random" else F.lit("")).alias("token")))
    return F.when(text.rlike(pattern), placed).otherwise(
        F.array().cast("array<struct<series:int,kind:string,gap:int,size:int,token:string>>"))


def random_bits(token: Column) -> Column:
    """How many times likelier ``token`` is as a random string of its encoding than as an ordinary token.

    The result is a binary logarithm, rounded down; null if the token has no
    encoding or one of the three tests tells it from a random string.
    """
    costs = F.lit(pair_bits())
    body = F.rtrim(token, F.lit("="))
    coded = F.struct(body.alias("body"), F.coalesce(*[F.when(F.translate(body, a, "") == "", F.lit(a)) for a in ENCODINGS]).alias("alphabet"))

    def spelled(t: Column) -> Column:
        characters = F.split(t["body"], "")
        return (t.withField("n", F.length(t["body"]).cast("double")).withField("k", F.length(t["alphabet"]).cast("double"))
                .withField("uses", F.transform(F.array_distinct(characters),
                                               lambda c: F.length(t["body"]) - F.length(F.replace(t["body"], c, F.lit("")))))
                .withField("at", F.transform(characters, lambda c: F.instr(t["alphabet"], c) - 1)))

    def tested(t: Column) -> Column:
        n, k = t["n"], t["k"]
        squares = F.aggregate(t["uses"], F.lit(0.0), lambda s, u: s + u * u)
        uniform = (k * squares / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        pairs = neighbours(t["at"])
        changes = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + ((p["a"] < k / 2) != (p["b"] < k / 2)).cast("int"))
        runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        centre = (k - 1) / 2
        product = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - centre) * (p["b"] - centre))
        serial = product / F.sqrt(n - 1) / ((k * k - 1) / 12)
        return t.withField("z2", uniform * uniform + runs * runs + serial * serial)

    def likely(t: Column) -> Column:
        # The upper tail of the chi-squared distribution with three degrees of freedom, to within a few per cent.
        z = F.sqrt(t["z2"])
        tail = F.exp(-0.717 * z - 0.416 * t["z2"]) + math.sqrt(2 / math.pi) * z * F.exp(-t["z2"] / 2)
        return tail >= LEAST_PROBABILITY

    def weighed(t: Column) -> Column:
        # Names in capitals throughout spell like others, so they are weighed in lower case.
        written = F.when(t["body"] == F.upper(t["body"]), F.lower(t["body"])).otherwise(t["body"])
        at = F.transform(F.split(written, ""), lambda c: F.instr(F.lit(CHARACTERS), c) - 1)
        ordinary = F.aggregate(neighbours(at), F.lit(0.0), lambda s, p: s + F.get(costs, p["a"] * len(CHARACTERS) + p["b"]))
        return F.least(F.floor(ordinary - (t["n"] - 1) * F.log2(t["k"])), F.lit(MOST_BITS)).cast("int")

    # Each step is a function over an array of one token, so that it is worked out once however often it is used.
    known = F.filter(F.array(coded), lambda t: t["alphabet"].isNotNull())
    return F.get(F.transform(F.filter(F.transform(F.transform(known, spelled), tested), likely), weighed), F.lit(0))


def neighbours(values: Column) -> Column:
    """Every two values in a row, as a and b."""
    count = F.size(values) - 1
    return F.zip_with(F.slice(values, 1, count), F.slice(values, 2, count), lambda a, b: F.struct(a.alias("a"), b.alias("b")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mistaken: float = 0.1) -> DataFrame:
    """One row per row of ``docs``: id and secrets, an array of kind, start and end by start.

    Positions count characters and ends are exclusive.  Kinds are those of
    FORMS and random, for tokens that only their randomness gives away and that
    overlap no other span; long numbers are never taken for one.  A null or
    empty text has no secrets, a very long one is read whole; an empty table
    gives an empty one; repeated rows are reported each; other columns are
    ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    searched = [(kind, *form) for kind, form in FORMS.items()] + [("random", pattern, 0, 20, part) for pattern, part in TOKENS]
    found = staged(docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                               F.concat(*[matches(text, i, *search) for i, search in enumerate(searched)]).alias("matches")))

    placed = found.select("id", "row", F.posexplode_outer("matches").alias("pos", "match")).select("id", "row", "pos", "match.*")
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row", "series").orderBy("pos")).cast("int")
    placed = placed.repartition("row").withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
    formed = (F.col("kind") != "random") & F.col("token").isNotNull()
    # Of the spans that begin before a token's last character, one that ends behind its first overlaps it.
    reach = F.max(F.when(formed, F.col("end"))).over(
        Window.partitionBy("row").orderBy(F.when(formed, F.col("start")).otherwise(F.col("end") - 1)))
    apart = (F.col("kind") == "random") & (F.coalesce("reach", F.lit(0)) <= F.col("start")) & F.col("token").isNotNull()
    span = F.struct("kind", "start", "end")
    spans = staged(placed.withColumn("reach", reach).select(
        "id", "row", F.when(formed, span).alias("formed"), F.when(apart, span).alias("token"),
        F.when(apart, F.xxhash64("token")).alias("distinct"),
        F.when(apart, random_bits(F.col("token"))).alias("bits")))

    random = without_overlaps(spans.where(F.col("bits") >= least_bits(spans, mistaken)).select("row", "token.*", "bits"))
    both = spans.select("id", "row", F.col("formed").alias("span")).unionByName(random, allowMissingColumns=True)
    order = F.create_map(*[F.lit(x) for i, kind in enumerate([*FORMS, "random"]) for x in (kind, i)])
    ranked = F.struct(F.col("span.start"), order[F.col("span.kind")].alias("rank"), F.col("span.end"), F.col("span.kind"))
    return both.groupBy("row").agg(F.first("id", ignorenulls=True).alias(id_col), F.array_sort(F.collect_list(
        F.when(F.col("span").isNotNull(), ranked))).alias("spans")).select(
        id_col, F.transform("spans", lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("secrets"))


def without_overlaps(tokens: DataFrame) -> DataFrame:
    """row and span of ``tokens``; of those that overlap, the ones with the most bits."""
    by_start = Window.partitionBy("row").orderBy("start", "end", "bits")
    reach = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    cluster = F.sum((F.col("start") >= F.coalesce("reach", F.lit(0))).cast("int")).over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("bits")).alias("rank"), "start", "end", "kind")))
    overlap = lambda chosen, t: F.exists(chosen, lambda c: (c["start"] < t["end"]) & (t["start"] < c["end"]))
    chosen = F.aggregate("ranked", F.array().cast(f"array<{SPAN}>"), lambda chosen, t: F.when(overlap(chosen, t), chosen).otherwise(
        F.array_append(chosen, F.struct(t["kind"], t["start"], t["end"]))))
    return (tokens.withColumn("reach", reach).withColumn("cluster", cluster).groupBy("row", "cluster").agg(ranked.alias("ranked"))
            .select("row", F.explode(chosen).alias("span")))


def least_bits(spans: DataFrame, mistaken: float) -> int:
    """The fewest bits from which tokens are reported, so that at most the share ``mistaken`` of them is ordinary.

    ``spans`` has distinct, the token's hash or null where there is none, and
    bits, null for tokens that don't look random.  A token counts once however
    often it occurs, or one unlucky name in many places would pass for many keys.
    """
    counts = (spans.where("distinct is not null").groupBy("distinct").agg(F.first("bits").alias("bits"))
              .groupBy(F.greatest("bits", F.lit(0)).alias("bits")).count().collect())  # a row for each number of bits
    tested, least, reported = sum(count for _, count in counts), MOST_BITS + 1, 0
    for bits, count in sorted(counts, reverse=True):
        reported += count
        if bits > 0 and 2.0 ** bits * reported * mistaken >= tested:
            least = bits
    return least


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each form, all spans, and a digest of those found by form."""
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    formed = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(documents(spark, folder)).select(
        "doc_id", *map(count, FORMS), F.sha2(shown(formed), 256).alias("base_sha256"), shown(F.col("secrets")).alias("spans"))
