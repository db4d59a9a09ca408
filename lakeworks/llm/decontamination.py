"""Benchmark decontamination by windows of consecutive words.

Every window of 13 words of the benchmark items is known by hashes of its parts. Documents
are scanned for those in steps that no window can slip through, and the windows around each
find are verified on the words themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.joins import broadcast_if_small
from lakeworks.session import materialize, read_named

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_OF_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 13
#: Largest set of part hashes that is broadcast (12 bytes each, some 50 in the hash table).
BROADCAST_PARTS = 2_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised_words(text: Column) -> Column:
    """Words of letters, digits and characters outside ASCII, with A-Z lower-cased; a null text has none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def coarse_words(text: Column) -> Column:
    """The same words in upper case, which takes far less time.

    Words that are equal when normalised are equal here; a few others are too.
    """
    return F.regexp_extract_all(F.upper(F.coalesce(text, F.lit(""))), F.lit(WORD_OF_ANY_CASE), F.lit(0))


def part_words(size: int) -> int:
    """Number of words of the parts by which windows of ``size`` words are found.

    A document is scanned for parts at every ``part_step`` words. Each window then holds
    exactly one scanned part that starts in its first ``part_step`` words.
    """
    return (size + 1) // 2


def part_step(size: int) -> int:
    return size + 1 - part_words(size)


def _parts(words: str, size: int, starts: Column) -> Column:
    """Structs ``size, start, hash`` of the parts at the given places."""
    part = lambda start: F.xxhash64(F.slice(words, start + 1, F.lit(part_words(size))))
    return F.transform(
        starts, lambda start: F.struct(F.lit(size).alias("size"), start.alias("start"), part(start).alias("hash"))
    )


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of each item: ``item_id, size, window`` (its words, space-joined).

    An item of fewer than 13 words, but not none, is one window of its own size.
    """
    items = benchmark.select("item_id", normalised_words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    items = items.withColumn("size", F.least(F.size("words"), F.lit(WINDOW_WORDS)))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)
    windows = F.transform(starts, lambda start: F.array_join(F.slice("words", start, F.col("size")), " "))
    return materialize(items.select("item_id", "size", F.explode(windows).alias("window")).distinct())


def _window_sizes(windows: DataFrame) -> list[int]:
    """The sizes of windows that occur, 13 at most."""
    return sorted(row["size"] for row in windows.select("size").distinct().collect())


def scan_documents(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """Per document ``doc_id, n_words`` and its ``parts`` for windows of the given sizes, from one pass over the texts."""
    found = []
    for size in sizes:
        last = F.size("words") - part_words(size)
        starts = F.sequence(F.lit(0), last, F.lit(part_step(size)))
        found.append(F.when(last >= 0, _parts("words", size, starts)))
    parts = F.flatten(F.array_compact(F.array(*found))) if found else F.lit(None).cast("array<struct<size:int,start:int,hash:bigint>>")
    words = docs.select("doc_id", coarse_words(F.col("text")).alias("words"))
    return materialize(words.select("doc_id", F.size("words").cast("long").alias("n_words"), parts.alias("parts")))


def _suspects(scanned: DataFrame, windows: DataFrame, sizes: list[int]) -> DataFrame:
    """Per document with a part of a benchmark window: ``doc_id, places`` (structs ``start, size`` of the parts)."""
    known = None
    for size in sizes:
        words = windows.filter(F.col("size") == size).select(F.split(F.upper("window"), " ").alias("words"))
        starts = F.sequence(F.lit(0), F.lit(part_step(size) - 1))
        parts = words.select(F.explode(_parts("words", size, starts)).alias("part")).select("part.size", "part.hash")
        known = parts if known is None else known.unionByName(parts)
    parts = scanned.filter(F.col("doc_id").isNotNull()).select("doc_id", F.explode("parts").alias("part")).select("doc_id", "part.*")
    if known is None:
        found = parts.filter(F.lit(False))
    else:
        known = materialize(known.distinct())
        found = parts.join(F.broadcast(known) if known.count() <= BROADCAST_PARTS else known, ["size", "hash"])
    return materialize(found.groupBy("doc_id").agg(F.collect_set(F.struct("start", "size")).alias("places")))


def _windows_around(place: Column) -> Column:
    """Structs ``start, size, window`` of the windows of the column ``words`` that a part at ``place`` can belong to."""
    size = place["size"]
    step = size + 1 - F.floor((size + 1) / 2).cast("int")
    starts = F.filter(
        F.sequence(place["start"] - step + 1, place["start"]), lambda start: (start >= 0) & (start + size <= F.size("words"))
    )
    return F.transform(
        starts,
        lambda start: F.struct(
            start.alias("start"), size.alias("size"), F.array_join(F.slice("words", start + 1, size), " ").alias("window")
        ),
    )


def _verified_hits(docs: DataFrame, scanned: DataFrame, windows: DataFrame, sizes: list[int]) -> DataFrame:
    suspects = _suspects(scanned, windows, sizes)
    suspects = broadcast_if_small(suspects, 8 * F.size("places") + 32)
    # Few documents are suspect, so their words are written rather than computed per place.
    suspects = materialize(
        docs.join(suspects, "doc_id").select("doc_id", "places", normalised_words(F.col("text")).alias("words"))
    )
    around = suspects.select("doc_id", F.explode(F.flatten(F.transform("places", _windows_around))).alias("hit"))
    items = materialize(windows.groupBy("size", "window").agg(F.collect_set("item_id").alias("items")))
    items = broadcast_if_small(items, F.octet_length("window") + 16 * F.size("items") + 32)
    verified = around.select("doc_id", "hit.*").join(items, ["size", "window"])
    verified = verified.dropDuplicates(["doc_id", "start", "size", "window"])
    return verified.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size", "items")).alias("hits"))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document that shares a window with the benchmark: ``doc_id, hits``.

    ``hits`` holds structs ``start, size, items``: the place of the first word and the
    number of words of each shared window, and the ids of the items with it. Rows with a
    null id are left out. Repeated rows give the same hits once.
    """
    windows = benchmark_windows(benchmark)
    sizes = _window_sizes(windows)
    return _verified_hits(docs, scan_documents(docs, sizes), windows, sizes)


def hit_words(hits: Column) -> Column:
    """Number of words inside any of the hits."""
    ordered = F.array_sort(F.transform(hits, lambda h: F.struct(h["start"].alias("start"), (h["start"] + h["size"]).alias("end"))))
    nothing = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    total = F.aggregate(
        ordered,
        nothing,
        lambda done, hit: F.struct(
            (done["words"] + F.greatest(F.lit(0), hit["end"] - F.greatest(done["end"], hit["start"]))).alias("words"),
            F.greatest(done["end"], hit["end"]).alias("end"),
        ),
    )
    return total["words"].cast("long")


def decontamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document its words, the words hit, the benchmark items found, and whether it is contaminated.

    A document is contaminated if a twentieth of its words or more are hit. Null and empty
    texts have no words and are clean.
    """
    windows = benchmark_windows(benchmark)
    sizes = _window_sizes(windows)
    scanned = scan_documents(docs, sizes)
    hits = _verified_hits(docs, scanned, windows, sizes)
    items = F.array_sort(F.transform(F.array_distinct(F.flatten("hits.items")), lambda item: item.cast("string")))
    found = hits.select(
        F.col("doc_id").alias("hit_id"), hit_words(F.col("hits")).alias("hit"), F.array_compact(items).alias("items")
    )
    counts = scanned.select("doc_id", "n_words")
    n_hit, items = F.coalesce("hit", F.lit(0).cast("long")), F.coalesce("items", F.array().cast("array<string>"))
    return counts.join(found, counts["doc_id"] == found["hit_id"], "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    report = materialize(decontamination_report(docs, benchmark).select("doc_id", "contaminated"))
    bad = report.filter("contaminated").select("doc_id")
    return docs.join(broadcast_if_small(bad), "doc_id", "left_anti").select(docs.columns)


def run_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document of the table ``documents`` against the table ``benchmark``."""
    return decontamination_report(read_named(spark, root, "documents"), read_named(spark, root, "benchmark"))
