"""Finds benchmark questions in documents, also with other numbers and names.

Words that a question can vary are replaced by what they are: a number, a name
or a unit of measure.  Windows of the resulting template words are joined by
hash, which finds re-parameterised questions like verbatim ones.  Names are
told by their capitals, so every window also exists in a plain form that keeps
names as words and finds copies in other case.  A question counts as leaked if
enough of its windows occur in either form and its varied words were replaced
consistently, each value by one other throughout.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwave.operators.joins import join_small
from postwave.session import checkpoint_root

WINDOW_WORDS = 8
#: Words from which a question shorter than a window is looked for inside documents too.
LEAST_WORDS = 4
#: Least share of a question's windows, and of its varied words that agree.
COVERAGE, CONSISTENCY = 0.5, 0.8
#: Words that are tested in place, as a constant of the query.
MOST_ANCHORS = 10_000

# placeholders: characters for private use, which count as words of their own
NAME, NUMBER, UNIT = "", "", ""
_UNITS = ("km|m|cm|mm|mi|miles?|feet|foot|ft|inch(?:es)?|kg|g|mg|grams?|pounds?|lbs?|tons?|litres?|liters?|l|ml|gallons?|"
          "hours?|minutes?|seconds?|days?|weeks?|months?|years?|dollars?|cents?|euros?|percent|mph|kmh|watts?|volts?|degrees?")
_BREAKS = r"[^\p{L}\p{N}\x{E000}-\x{E002}]+"


def words(text: Column) -> Column:
    """The letter and digit runs of a text."""
    return F.array_remove(F.split(text, _BREAKS), "")


def fold(text: Column) -> Column:
    """The text in lower case, word for word the same for every way to write it in capitals."""
    return F.replace(F.lower(F.replace(text, F.lit("İ"), F.lit("I"))), F.lit("ß"), F.lit("ss"))


def template(text: Column) -> Column:
    """The same runs in lower case, with placeholders for numbers, names and units.

    A name is a capitalised word inside a sentence, a number a run that begins
    with a digit, a unit a known word right after a number.
    """
    return plain(F.regexp_replace(text, r"(?<=[\p{L}\p{N},;'-] )\p{Lu}[\p{L}\p{N}]*", NAME))


def plain(text: Column) -> Column:
    """The same runs in lower case, with placeholders for numbers and units alone."""
    text = F.regexp_replace(text, r"(?<![\p{L}\p{N}])[0-9][\p{L}\p{N}]*", NUMBER)
    return words(F.regexp_replace(fold(text), rf"(?<={NUMBER} )(?:{_UNITS})(?![\p{{L}}\p{{N}}])", UNIT))


def _runs(texts: DataFrame, key: str, size: int, value: Callable[[Column], Column]) -> DataFrame:
    """``key``, the place and ``value`` of every run of ``size`` words, or of all words if they are fewer."""
    last = F.greatest(F.size("_template") - size, F.lit(0))
    return (texts.select(key, template(F.col("text")).alias("_template"), plain(F.col("text")).alias("_plain"))
                 .select(key, F.posexplode(F.transform(F.sequence(F.lit(0), last), value)).alias("place", "_at")))


def _run(form: str, start: Column, size: int) -> list[Column]:
    return [F.get(form, start + k) for k in range(size)]


def _hashes(start: Column, size: int) -> Column:
    """One hash for each form of a run; they are the same where it holds no name."""
    return F.array_distinct(F.array(*[F.xxhash64(*_run(form, start, size)) for form in ("_template", "_plain")]))


def document_windows(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, place, window``: the hashes of every run of ``size`` words."""
    return _runs(docs, "doc_id", size, lambda i: _hashes(i, size)).select("doc_id", "place", F.explode("_at").alias("window"))


def question_windows(items: DataFrame, size: int) -> DataFrame:
    """``item_id, asked_at, window, anchor``: the same hashes, with the longest word of each run.

    Runs of placeholders alone say nothing about a question and are left out.
    The anchor is no name, number or unit, so both forms of the run hold it.
    """
    def window(start: Column) -> Column:
        own = F.filter(F.array(*_run("_template", start, size)), lambda w: ~w.isin(NAME, NUMBER, UNIT))
        longest = F.array_max(F.transform(own, lambda w: F.struct(F.length(w), w.alias("word"))))["word"]
        return F.struct(_hashes(start, size).alias("windows"), longest.alias("anchor"))

    return (_runs(items, "item_id", size, window).where("_at.anchor IS NOT NULL")
            .select("item_id", F.col("place").alias("asked_at"), F.explode("_at.windows").alias("window"), "_at.anchor"))


def _suspects(docs: DataFrame, asked: DataFrame, coverage: float) -> DataFrame:
    """The documents with a word that no leak can lack.

    Of every question the longest anchors are taken until the windows left
    without one are too few for ``coverage``.  It saves most documents the work
    on templates; anchors too many to test in place save nothing, and all
    documents pass.
    """
    item = Window.partitionBy("item_id")
    before = F.sum("n").over(item.orderBy(F.desc(F.length("anchor")), "anchor").rowsBetween(Window.unboundedPreceding, -1))
    needed = (asked.groupBy("item_id", "anchor").agg(F.count_distinct("asked_at").alias("n"))
                   .withColumn("total", F.sum("n").over(item)).withColumn("before", F.coalesce(before, F.lit(0)))
                   .where(F.col("before") <= (1 - coverage) * F.col("total")))
    anchors = [row["anchor"] for row in needed.select("anchor").distinct().limit(MOST_ANCHORS + 1).collect()]
    if len(anchors) > MOST_ANCHORS:
        return docs
    return docs.where(F.arrays_overlap(words(fold(F.col("text"))), F.lit(sorted(anchors) or [""])))


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
               coverage: float = COVERAGE, consistency: float = CONSISTENCY) -> DataFrame:
    """Questions of ``benchmark(item_id, text)`` that occur in ``docs(doc_id, text)``.

    Returns ``doc_id, item_id, coverage, consistency``, one row for each
    document and question that reach both shares.  Texts that are null or have
    no words, and rows without id, leak nothing and are not leaked.  A
    question shorter than a window is a window of its own; one of fewer than
    ``LEAST_WORDS`` words is found only where it is a whole document.  Repeated
    rows of one id give one row.

    Each copy in a document is judged for itself, so a fragment before a whole
    question does not hide it.  A copy into which words were put is judged by
    the first place of each window.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    length = F.size(words(F.col("text")))
    short = sorted(row["n"] for row in items.where(length.between(LEAST_WORDS, size - 1)).select(length.alias("n")).distinct().collect())
    asked = reduce(DataFrame.union, (question_windows(items.where(length == n), n) for n in short),
                   question_windows(items.where(~length.isin(short)), size))
    totals = asked.groupBy("item_id").agg(F.count_distinct("asked_at").alias("total"))
    suspects = _suspects(docs, asked, coverage)
    said = reduce(DataFrame.union, (document_windows(suspects, n) for n in [size, *short]))
    hits = join_small(said, asked.drop("anchor"), "window").select("doc_id", "item_id", "asked_at", "place").distinct().checkpoint()
    first = hits.groupBy("doc_id", "item_id", "asked_at").agg(F.min("place").alias("place")).withColumn("copy", F.lit(None).cast("int"))
    found = (hits.withColumn("copy", F.col("place") - F.col("asked_at")).unionByName(first)
             .groupBy("doc_id", "item_id", "copy").agg(F.count("*").alias("hits"), F.collect_list(F.struct("asked_at", "place")).alias("at")))
    covered = (join_small(found, totals, "item_id").withColumn("coverage", F.col("hits") / F.col("total"))
               .where(F.col("coverage") >= coverage).checkpoint())

    questions = items.select("item_id", words(fold(F.col("text"))).alias("asked"), template(F.col("text")).alias("kinds"))
    matched = join_small(docs, join_small(covered, questions, "item_id"), "doc_id").withColumn("said", words(fold(F.col("text"))))
    pair = lambda hit, k: F.struct(F.get("kinds", hit["asked_at"] + k).alias("kind"), F.get("asked", hit["asked_at"] + k).alias("asked"),
                                   F.get("said", hit["place"] + k).alias("said"))
    pairs = F.flatten(F.transform("at", lambda hit: F.array(*[pair(hit, k) for k in range(size)])))
    slots = F.array_distinct(F.filter(pairs, lambda p: p["kind"].isin(NAME, NUMBER, UNIT)))
    values = F.size(F.array_distinct(F.transform("slots", lambda p: p["asked"])))
    return (matched.withColumn("slots", slots)
                   .withColumn("consistency", F.when(F.size("slots") == 0, 1.0).otherwise(values / F.size("slots")))
                   .groupBy("doc_id", "item_id", "copy").agg(F.max("coverage").alias("coverage"), F.max("consistency").alias("consistency"))
                   .where(F.col("consistency") >= consistency)
                   .groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"), F.max("consistency").alias("consistency")))
