"""Tell good documents from junk, by what they look like and where they come from.

A logistic regression on simple shares (symbols, capitals, repeated words and so
on) weighs the evidence in each document.  Sites and their sections shift the
odds: the mean verdict on a section's documents is drawn toward its site's, and
the site's toward that of the whole corpus, the more the fewer documents there
are.  How strongly is estimated from how much sites differ (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.llm.storage import documents, staged
from cuenca.sources.tables import read_table


def text_shares(text: Column) -> dict[str, Column]:
    """What the classifier sees: counts as shares of the text, on a scale that spreads small ones."""
    text = F.coalesce(text, F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    n_words, n_chars = F.greatest(count(r"\S+"), F.lit(1)), F.greatest(F.length(text), F.lit(1))
    spread = lambda part, whole: F.log1p(100 * part / whole)
    return {
        "symbols": spread(count(r"[^\p{L}\p{N}\s.,;:'\"()?-]"), n_chars),
        "capitals": spread(count(r"\p{Lu}"), n_chars),
        "digits": spread(count(r"\p{N}"), n_chars),
        "repeats": spread(count(r"(?<!\S)(\S+)\s+(?=\1(?!\S))"), n_words),
        "word_length": F.log1p(n_chars / n_words),
    }


def log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def chance(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


def fit_evidence(labelled: DataFrame, features: Sequence[str]) -> Column:
    """The log odds of label 1, as an expression over ``features``; 0 where labels don't differ."""
    if labelled.select("label").distinct().count() < 2:
        return F.lit(0.0)
    rows = VectorAssembler(inputCols=list(features), outputCol="features").transform(labelled)
    model = LogisticRegression(maxIter=50, regParam=1e-4).fit(rows)
    terms = [F.lit(float(w)) * F.col(f) for w, f in zip(model.coefficients, features)]
    return sum(terms, F.lit(float(model.intercept)))


def shrunk_rates(groups: DataFrame) -> DataFrame:
    """Add rate: each group's mean drawn toward ``prior``.

    ``groups`` has n, mean and prior.  The prior weighs as many documents as fit
    the spread of the means beyond what chance explains.
    """
    p = F.col("prior")
    noise = p * (1 - p) / F.col("n")
    spread, inner = groups.agg(F.avg(F.pow(F.col("mean") - p, 2) - noise), F.avg(p * (1 - p))).first()
    weight = inner / max(spread or 0, 1e-4) if inner else 1.0
    return groups.withColumn("rate", (F.col("n") * F.col("mean") + weight * p) / (F.col("n") + weight))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  site_col: str = "source", section_col: str = "lang", label_col: str = "quality",
                  least: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: id, evidence, site_rate, section_rate, quality and kept.

    ``labels`` has the id and ``label_col``, 1 for good and 0 for junk, of some
    documents; all of them train the classifier.  quality is the probability of
    a good document and kept says that it is ``least`` or more.  Null sites and
    sections are groups of their own, a null text counts as empty, null labels
    are ignored, and without labels of both kinds every document is kept.  An
    empty table gives an empty one; other columns are ignored.
    """
    shares = text_shares(F.col(text_col))
    seen = staged(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(site_col).cast("string"), F.lit("\0")).alias("site"),
                              F.coalesce(F.col(section_col).cast("string"), F.lit("\0")).alias("section"),
                              *[share.alias(name) for name, share in shares.items()]))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).where("label in (0, 1)")
    evidence = fit_evidence(seen.join(known, "id"), list(shares))
    judged = seen.select("id", "site", "section", evidence.alias("evidence"))

    sections = staged(judged.groupBy("site", "section").agg(F.count("*").alias("n"), F.avg(chance(F.col("evidence"))).alias("mean")))
    overall = sections.agg(F.sum(F.col("n") * F.col("mean")) / F.sum("n")).first()[0] or 0.5
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"))
    sites = shrunk_rates(sites.withColumn("prior", F.lit(overall))).select("site", F.col("rate").alias("prior"))
    rates = staged(shrunk_rates(sections.join(sites, "site")).select(
        "site", "section", F.col("prior").alias("site_rate"), F.col("rate").alias("section_rate")))
    quality = chance(F.col("evidence") + log_odds(F.col("section_rate")) - log_odds(F.lit(overall)))
    return judged.join(rates, ["site", "section"]).select(
        F.col("id").alias(id_col), "evidence", "site_rate", "section_rate", quality.alias("quality"),
        (quality >= least).alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that :func:`score_quality` keeps, with all of their columns.

    Rows that share an id stay or go together.
    """
    junk = staged(score_quality(docs, labels, id_col).where("not kept").select(id_col))
    return docs.join(junk, id_col, "left_anti").select(*docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Evidence, rates of its source and language, and quality of every document."""
    return score_quality(documents(spark, folder), read_table(spark, folder, "labels"))
