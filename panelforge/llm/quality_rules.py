"""Quality rules: a table of thresholds compiled into one projection.

A rule names a measure of a text and the range in which the measure of a good
text lies.  All measures are Spark expressions over the text, so the rules run
in the scan of the documents without a shuffle and without user functions.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
LETTERS_OR_DIGITS = r"[\p{L}\p{N}]"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "on", "are", "as", "with", "be", "at", "by",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "des", "ist", "im", "nicht",
    "le", "la", "les", "de", "et", "un", "une", "du", "est", "que", "en", "dans", "pour", "par",
    "el", "los", "las", "y", "con", "para", "una", "se", "no", "al",
)


class Rule(NamedTuple):
    """A text passes if ``low <= measure <= high``; None leaves a side open."""

    name: str
    measure: str
    low: float | None
    high: float | None


RULES = (
    Rule("word length", "word_chars / n_words", 2, 15),
    Rule("symbols per word", "n_symbols / n_words", None, 0.2),
    Rule("stop words", "n_stop_words / n_words", 0.02, None),
    Rule("repeated lines", "n_dup_lines / n_lines", None, 0.5),
    Rule("words per line", "n_words / n_lines", 2, None),
)
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct ``_m`` of measures of each text, leaving other columns alone.

    Words are runs of anything but ASCII white space.  Repeated words are
    those inside a run of three words that occurs twice or more in the text:
    runs are compared by hash after sorting, so a text of n words costs
    n log n.
    """
    pieces = F.split(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE)
    df = docs.withColumn("_w", F.filter(pieces, lambda w: w != ""))
    run = lambda i: F.xxhash64(F.get("_w", i), F.get("_w", i + 1), F.get("_w", i + 2))
    df = df.withColumn("_runs", F.when(F.size("_w") > 2, F.transform(F.sequence(F.lit(0), F.size("_w") - 3), run)))
    placed = F.array_sort(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("_sorted", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), F.sort_array(placed)))
    same = lambda x, i: F.coalesce(F.get("_sorted", i)["h"] == x["h"], F.lit(False))
    df = df.withColumn("_at", F.transform(
        F.filter("_sorted", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))
    df = df.withColumn("_lines", F.filter(
        F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\x0c\r")) != ""))
    covered = F.array_distinct(F.concat("_at", F.transform("_at", lambda i: i + 1), F.transform("_at", lambda i: i + 2)))
    whole = F.coalesce(F.length(text), F.lit(0))
    without = lambda pattern: F.coalesce(F.length(F.regexp_replace(text, pattern, "")), F.lit(0))
    stop = F.filter("_w", lambda w: F.lower(w).isin(*STOP_WORDS))
    long = lambda c: c.cast("long")
    # Exploding one struct keeps Spark from copying these expressions into a filter on them.
    return df.withColumn("_m", F.explode(F.array(F.struct(
        long(F.size("_w")).alias("n_words"),
        long(without(WHITE_SPACE)).alias("word_chars"),
        long(whole - without(SYMBOLS)).alias("n_symbols"),
        long(F.size("_lines")).alias("n_lines"),
        long(F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        long(F.when(F.col("_at").isNull(), 0).otherwise(F.size(covered))).alias("n_repeat_words"),
        long(F.size(stop)).alias("n_stop_words"),
    )))).drop("_w", "_runs", "_sorted", "_at", "_lines")


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """The rules as one Boolean expression over the measures; a text without words fails."""
    tests = []
    for rule in rules:
        over, _, under = rule.measure.partition(" / ")
        value = F.try_divide(F.col(f"_m.{over}"), F.col(f"_m.{under}"))
        tests += [value >= rule.low] if rule.low is not None else []
        tests += [value <= rule.high] if rule.high is not None else []
    return F.coalesce(reduce(lambda a, b: a & b, tests), F.lit(False))


def base_failed() -> Column:
    """Too few words, or too many of them inside repeated runs."""
    return (F.col("_m.n_words") < MIN_WORDS) | (
        100 * F.col("_m.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("_m.n_words"))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measure every document and say whether it is kept.

    Returns ``doc_id``, the measures, ``base_failed`` and ``kept``, one row
    per input row, repeated rows and rows without an id included.  A missing
    or empty text has no words and is not kept.
    """
    return measured(docs.select("doc_id", "text")).select(
        "doc_id", "_m.*", base_failed().alias("base_failed"), (~base_failed() & verdict(rules)).alias("kept"))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass, with all their columns unchanged."""
    inner = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col("text").alias("_text"))
    return measured(inner, "_text").where(~base_failed() & verdict(rules)).select("_row.*")
