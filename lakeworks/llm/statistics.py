"""Per-document text statistics, computed inside each row with SQL functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.ngrams import with_ngram_hashes

WORD = r"[^\x20\x09-\x0D]+"
WINDOW_WORDS = 8
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_upper",
    "n_lines",
    "n_distinct_words",
)


def _repeated_starts(ordered: Column) -> Column:
    """Ascending starts of the windows whose hash stands next to an equal one in the sorted array."""

    def twice(entry: Column, place: Column) -> Column:
        before, after = F.get(ordered, place - 1)["hash"], F.get(ordered, place + 1)["hash"]
        return entry["hash"].eqNullSafe(before) | entry["hash"].eqNullSafe(after)

    starts = F.transform(ordered, lambda entry, place: F.when(twice(entry, place), entry["start"]))
    return F.array_sort(F.filter(starts, lambda start: start.isNotNull()))


def _covered_words(starts: Column) -> Column:
    """Words inside the windows with the given ascending starts."""
    whole = F.lit(WINDOW_WORDS)
    widths = F.transform(starts, lambda s, place: F.least(whole, F.coalesce(F.get(starts, place + 1) - s, whole)))
    return F.coalesce(F.aggregate(widths, F.lit(0), lambda total, width: total + width), F.lit(0))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace column ``text`` by the columns of ``STATISTICS`` (all long) of the whole text.

    n_words: runs of characters other than ASCII white space; word_chars: code points in
    them; n_symbols: characters of ``#*$%&|<>``; n_dup_lines: lines with a word that equal
    an earlier line; n_repeat_words: words inside windows of eight words that occur more
    than once in the text; n_upper: upper-case letters; n_lines: lines with a word;
    n_distinct_words: different words. A null text counts as empty: every statistic is 0.
    Other columns stay, except those named like a statistic or starting with ``_``.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    own = [F.col(f"`{c}`") for c in docs.columns if c not in (text, *STATISTICS) and not c.startswith("_")]
    split = docs.select(
        *own,
        F.regexp_extract_all(body, F.lit(WORD), F.lit(0)).alias("_words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(body, F.lit(r"\p{Lu}")).alias("n_upper"),
    )
    hashed = split.select(
        *own,
        "n_symbols",
        "n_upper",
        F.size("_lines").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        F.char_length(F.array_join("_words", "")).alias("word_chars"),
        F.transform("_words", lambda word: F.xxhash64(word)).alias("_hashes"),
    )
    windows = with_ngram_hashes(hashed, "_hashes", WINDOW_WORDS, "_windows")
    pairs = F.transform("_windows", lambda h, start: F.struct(h.alias("hash"), start.alias("start")))
    ordered = windows.withColumn(
        "_ordered", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.array_sort(pairs))
    )
    starts = ordered.withColumn("_starts", _repeated_starts(F.col("_ordered")))
    counted = starts.withColumns(
        {
            "n_words": F.size("_hashes"),
            "n_distinct_words": F.size(F.array_distinct("_hashes")),
            "n_repeat_words": _covered_words(F.col("_starts")),
        }
    )
    return counted.select(*own, *[F.col(c).cast("long").alias(c) for c in STATISTICS])
