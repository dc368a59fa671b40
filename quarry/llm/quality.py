"""Clean texts line by line, then reject documents that lose too much.

Every line is judged alone: stray punctuation, navigation and boilerplate
lines go. A document stays if its text as a whole passes the basic checks and
most of its characters survive the cleaning. Built-in functions only.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import BLANKS, lines, with_text, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words of a repeated passage
MAX_LOST = 0.5

# Marks that prose seldom holds, and phrases of licence, cookie and page footers.
STRAY_MARKS = SYMBOLS + "!{}[]=_^~\\"
NAVIGATION = r"^[\s|»›>•·-]*(?:home|menu|search|log ?in|sign ?(?:in|up)|next|previous|back to top|read more)[\s|»›>•·.-]*$"
BOILERPLATE = (
    "all rights reserved", "licensed under", "released under", "under the terms of", "copyright (c)", "copyright ©",
    "privacy policy", "terms of use", "terms of service", "uses cookies", "use cookies", "accept cookies",
    "accept all cookies", "enable javascript", "subscribe to our",
)
PHRASE_REACH = 100  # characters of a line that one such phrase accounts for; longer lines are prose that mentions it


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def one_of(chars: str) -> str:
    """A pattern for one of the characters."""
    return "[" + "".join(f"\\x{ord(c):02x}" for c in chars) + "]"


def count_chars(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, one_of(chars) + "+", ""))


def repeated_words(tokens: Column) -> Column:
    """Words within ``WINDOW``-word passages that occur again in the same text, the first time included."""
    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    starts = F.when(F.size(tokens) >= WINDOW, F.sequence(F.lit(1), F.size(tokens) - WINDOW + 1)).otherwise(F.array().cast("array<int>"))
    windows = bound(hashes, lambda h: F.transform(starts, lambda i: F.xxhash64(F.slice(h, i, F.lit(WINDOW)))))

    def covered(passages: Column) -> Column:
        ranked = F.array_sort(F.transform(passages, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

        def again(all_ranked: Column) -> Column:
            same = lambda x, i: x["hash"].eqNullSafe(F.get(all_ranked, i)["hash"])
            return F.filter(all_ranked, lambda x, i: same(x, i - 1) | same(x, i + 1))

        places = F.array_sort(F.transform(bound(ranked, again), lambda x: x["at"]))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
        return F.aggregate(
            places,
            start,
            lambda s, at: F.struct((at + WINDOW).alias("end"), (s["total"] + at + WINDOW - F.greatest(s["end"], at)).alias("total")),
            lambda s: s["total"],
        )

    return bound(windows, lambda p: F.when(F.size(F.array_distinct(p)) == F.size(p), 0).otherwise(covered(p)))


def fails_line_rules(line: Column) -> Column:
    """Whether a line is stray punctuation, shouting, navigation or boilerplate; blank lines pass."""
    lower = F.lower(line)
    n = count_chars(line, BLANKS) + 1
    stray = line.rlike(one_of(STRAY_MARKS)) & (5 * count_chars(line, STRAY_MARKS) >= n)
    shouting = (line != lower) & (line == F.upper(line)) & (n > 3)
    phrases = reduce(add, (lower.contains(phrase).cast("int") for phrase in BOILERPLATE))
    boilerplate = (F.length(line) <= PHRASE_REACH * len(BOILERPLATE)) & (phrases > 0) & (F.length(line) <= PHRASE_REACH * phrases)
    return stray | shouting | ((F.length(line) < 60) & lower.rlike(NAVIGATION)) | boilerplate


def judge_documents(docs: DataFrame) -> DataFrame:
    """Figures, verdict and cleaned text of every document.

    Returns ``doc, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, lost_chars, cleaned``; ``doc`` has all columns of the
    input row. A null or empty text has no words and fails. ``kept`` is false if the basic checks fail or if the line rules
    remove over ``MAX_LOST`` of the characters.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(F.struct("*").alias("doc"), text.alias("text"), words(text).alias("tokens"), lines(text).alias("parts"))
    with_words = F.filter("parts", lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    figures = split.select(
        "doc",
        F.length("text").alias("chars"),
        F.size("tokens").cast("long").alias("n_words"),
        (F.length("text") - count_chars(F.col("text"), BLANKS)).cast("long").alias("word_chars"),
        count_chars(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        bound(with_words, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("tokens")).cast("long").alias("n_repeat_words"),
        F.array_join(F.filter("parts", lambda line: ~fails_line_rules(line)), "\n").alias("cleaned"),
    )
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    lost = F.col("chars") - F.length("cleaned")
    return figures.select(
        "doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & (lost <= MAX_LOST * F.col("chars"))).alias("kept"),
        lost.cast("long").alias("lost_chars"), "cleaned",
    )


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that are kept, without the lines that failed; columns as in ``docs``."""
    return judge_documents(docs).where("kept").select(*with_text(docs.columns, F.col("cleaned")))


def quality_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judge_documents(docs).select("doc.doc_id", "*").drop("doc", "cleaned")
