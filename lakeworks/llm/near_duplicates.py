"""Near-duplicate documents by MinHash.

One pass over a text gives all its hash minima: each shingle has one hash, whose top bits
choose a bin and which competes there (one-permutation hashing). Empty bins borrow from
bins drawn for them at random (optimal densification). Bands of bins form buckets; in each
bucket the documents are linked to one centre, so candidates grow with the documents, not
with their square. Candidates are confirmed on the full shingle sets. Buckets whose documents
still stand apart are then compared in blocks, which return only links that join groups, so
no link is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.hashing import combined, mixed, shingles, word_hashes
from lakeworks.llm.joins import broadcast_if_small, one_row_per_id
from lakeworks.operators.graphs import connected_components
from lakeworks.session import materialize, read_named

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
#: 32 bands of 8 bins miss a pair at the threshold with a chance of 4 in 100,000.
BANDS, BAND_BINS = 32, 8
BINS = BANDS * BAND_BINS
#: Sketches of pairs at the threshold differ in 19 of 256 bits on average, and in more than
#: this many with a chance of 3 in a million; such pairs are not compared in full.
SKETCH_DISTANCE = 38
TILE_DOCUMENTS = 500
#: Rows that a task turns into Python objects together, so that a worker holds few at a time.
ROWS_AT_ONCE = 500

_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - 8)
_BIN_CODES = mixed(np.arange(1, BINS + 1, dtype=np.uint64))
#: Row i: the place of each bin in the random order in which empty bin i asks for a value.
_ASKED = np.random.default_rng(7).permuted(np.tile(np.arange(BINS, dtype=np.int16), (BINS, 1)), axis=1)


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin, from sorted distinct hashes; empty bins borrow one."""
    at = np.append(np.searchsorted(hashes, _EDGES), len(hashes))
    full = np.flatnonzero(at[1:] > at[:-1])
    if len(full) == BINS:
        return hashes[at[:-1]]
    lender = np.arange(BINS)
    empty = np.flatnonzero(at[1:] == at[:-1])
    lender[empty] = full[_ASKED[empty][:, full].argmin(axis=1)]
    return hashes[at[lender]]


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ROWS_AT_ONCE; memory once used for large ones would stay with the worker."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _sign(size: int):
    """Arrow task function: size and digest of each shingle set, a sketch of 256 bits, and the band hashes."""
    names = ["doc_id", "n_shingles", "digest", "sketch", "bands"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sliced(batches):
            sizes, digests, sketches = [], [], []
            bands = np.zeros((len(batch), BANDS), np.int64)
            for i, text in enumerate(batch["text"]):
                hashes = shingles(word_hashes(text.as_py() or ""), size)
                sizes.append(len(hashes))
                digests.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
                signature = minima(hashes) if len(hashes) else np.zeros(BINS, np.uint64)
                bits = mixed(signature ^ _BIN_CODES) & np.uint64(1)
                sketches.append(np.packbits(bits.astype(np.uint8)).tobytes())
                bands[i] = combined(signature.reshape(BANDS, BAND_BINS)).view(np.int64)
            offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * BANDS)
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())]
            columns.append(pa.ListArray.from_arrays(offsets, pa.array(bands.reshape(-1))))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names)

    return run


def _shingle_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sliced(batches):
            sets = [shingles(word_hashes(text.as_py() or ""), size).tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return run


def similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether 100 * shared >= percent * union for two sorted arrays of distinct hashes."""
    small, large = (one, other) if len(one) <= len(other) else (other, one)
    needed = -(-percent * (len(small) + len(large)) // (100 + percent))
    if len(small) < needed:
        return False
    near = np.minimum(np.searchsorted(large, small), len(large) - 1)
    return np.count_nonzero(large[near] == small) >= needed


def _confirm(percent: int):
    """Arrow task function over tiles: a tile's shingle sets come first, then its pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, sets = None, {}
        for batch in _sliced(batches):
            found = []
            for at, a, b, hashes in zip(*(batch[name].to_pylist() for name in ("tile", "a", "b", "shingles"))):
                if at != tile:
                    tile, sets = at, {}
                if hashes is not None:
                    sets[a] = np.frombuffer(hashes, np.uint64)
                elif similar(sets[a], sets[b], percent):
                    found.append((a, b))
            yield _links(found)

    return run


def _links(found: list[tuple[int, int]]) -> pa.RecordBatch:
    columns = list(zip(*found)) or [(), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])


def _confirmed(pairs: DataFrame, sets: DataFrame, blocks: int, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose shingle sets are similar enough.

    Documents are dealt to blocks by hash, and pairs to tiles by the blocks of both sides:
    a set travels once to each tile that needs it instead of once per pair, and a tile
    holds at most two blocks of documents, however many pairs one document is in.
    """
    block = lambda column: F.pmod(F.xxhash64(column), F.lit(blocks))
    tiled = pairs.withColumn("tile", block("a") * blocks + block("b"))
    ends = tiled.select("tile", F.col("a").alias("doc_id")).unionByName(tiled.select("tile", F.col("b").alias("doc_id")))
    rows = ends.distinct().join(sets, "doc_id").select(
        "tile", F.col("doc_id").alias("a"), F.lit(None).cast("long").alias("b"), "shingles"
    )
    rows = rows.unionByName(tiled.select("tile", "a", "b", F.lit(None).cast("binary").alias("shingles")))
    ordered = rows.repartition("tile").sortWithinPartitions("tile", F.col("b").isNotNull())
    return ordered.mapInArrow(_confirm(percent), "a long, b long")


def _star_pairs(buckets: DataFrame) -> DataFrame:
    """Every document of a bucket with the bucket's centre.

    The centre is the smallest ``doc_id`` xor bucket hash: a different document in each
    band, found by a plain minimum that is aggregated before the shuffle.
    """
    mark = F.col("doc_id").bitwiseXOR(F.col("bucket"))
    centres = buckets.groupBy("bucket").agg(F.min(mark).alias("mark"), F.count(F.lit(1)).alias("n"))
    centres = centres.filter(F.col("n") > 1).select("bucket", F.col("mark").bitwiseXOR(F.col("bucket")).alias("centre"))
    # Written first, so that the join has a shuffle of its own, in which Spark can split a hot bucket.
    centres = materialize(centres)
    return (
        buckets.join(centres, "bucket")
        .filter(F.col("doc_id") != F.col("centre"))
        .select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"))
        .distinct()
    )


def _joining_links(rows: list[dict], percent: int) -> Iterator[tuple[int, int]]:
    """Links between different components among the documents of one tile.

    A pair is compared if its sketches are alike and this bucket is the first that it
    shares; a link found joins two components, whose pairs then need no comparison.
    """
    bucket = rows[0]["bucket"]
    sketches = np.array([np.frombuffer(r["sketch"], np.uint64) for r in rows])
    bands = np.array([r["bands"] for r in rows])
    sets = [np.frombuffer(r["shingles"], np.uint64) for r in rows]
    component, side = np.array([r["component"] for r in rows]), np.array([r["block"] for r in rows])
    across = side.min() != side.max()
    for i in range(len(rows) - 1):
        rest = slice(i + 1, None)
        distance = np.bitwise_count(sketches[rest] ^ sketches[i]).sum(axis=1)
        near = (distance <= SKETCH_DISTANCE) & (component[rest] != component[i])
        if across:
            near &= side[rest] != side[i]
        places = np.flatnonzero(near) + i + 1
        if len(places):
            first = (bands[places] == bands[i]).argmax(axis=1)
            places = places[bands[i][first] == bucket]
        for j in places.tolist():
            if component[i] != component[j] and similar(sets[i], sets[j], percent):
                component[component == component[j]] = component[i]
                yield rows[i]["doc_id"], rows[j]["doc_id"]


def _compare(percent: int):
    """Arrow task function over sorted tiles; holds the documents of one tile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in _sliced(batches) for row in batch.to_pylist())
        for _, tile in groupby(rows, key=lambda row: (row["bucket"], row["low"], row["high"])):
            yield _links(list(_joining_links(list(tile), percent)))

    return run


def _tiles(members: DataFrame) -> DataFrame:
    """Rows ``doc_id, bucket, component, block, low, high``: which documents of a bucket meet in which tile.

    ``members`` has the ``component`` of each document of each bucket. Documents of the
    bucket's largest component are linked already, so only the others are compared, with
    each other and with all the rest. Both kinds are cut into blocks of about
    TILE_DOCUMENTS, and a tile holds two of them. A bucket with few others gives as many rows
    as it has documents, and a bucket of one component none.
    """
    sizes = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = F.max(F.struct("n", "component"))
    blocks = lambda n: F.ceil(n / TILE_DOCUMENTS).cast("int")
    mixed_buckets = sizes.groupBy("bucket").agg(largest.alias("main"), F.sum("n").alias("n")).filter(F.col("n") > F.col("main.n"))
    mixed_buckets = mixed_buckets.select(
        "bucket", F.col("main.component").alias("main"),
        blocks(F.col("n") - F.col("main.n")).alias("others"), blocks(F.col("main.n")).alias("mains"),
    )
    is_main = F.col("component") == F.col("main")
    # Blocks of the others come first; every tile has at least one of them.
    block = F.when(is_main, F.col("others") + F.pmod(F.xxhash64("doc_id"), "mains")).otherwise(F.pmod(F.xxhash64("doc_id"), "others"))
    meets = F.when(is_main, F.col("others")).otherwise(F.col("others") + F.col("mains"))
    dealt = members.join(mixed_buckets, "bucket").withColumn("block", block.cast("int"))
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0), meets - 1))).select(
        "doc_id", "bucket", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )


def _late_links(buckets: DataFrame, leaders: DataFrame, sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Links that join components inside buckets which hold documents of several.

    Pairs exist only inside a task; rows are documents, and links that join.
    """
    node = components.select(F.col("node").alias("doc_id"), "component")
    members = buckets.join(node, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    rows = _tiles(members).join(leaders.select("doc_id", "sketch", "bands").join(sets, "doc_id"), "doc_id")
    keys = ["bucket", "low", "high"]
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compare(percent), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """``doc_id, n_shingles, component_id``: groups of documents linked by similar shingle sets.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased; a
    text of fewer words than ``size`` is one shingle. Two documents are linked if their
    sets' Jaccard similarity is at least ``percent``; the group's id is its smallest
    ``doc_id``. Null and empty texts have no shingle and are linked with nothing. Rows with
    a null id are left out; repeated rows give the same group twice.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    signed = materialize(
        texts.mapInArrow(_sign(size), "doc_id long, n_shingles long, digest binary, sketch binary, bands array<long>")
    )
    filled = signed.filter(F.col("n_shingles") > 0)
    # Equal sets are linked through their smallest id alone; only that one is compared with others.
    first = materialize(filled.groupBy("digest").agg(F.min("doc_id").alias("first")))
    leaders = filled.join(first, (filled["digest"] == first["digest"]) & (filled["doc_id"] == first["first"]), "left_semi")
    leaders = materialize(leaders.dropDuplicates(["doc_id"]))
    buckets = leaders.select("doc_id", F.explode("bands").alias("bucket"))
    pairs = materialize(_star_pairs(buckets))
    # All documents that share a bucket are in some pair.
    candidates = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    n = candidates.count()
    sets = materialize(texts.join(broadcast_if_small(candidates), "doc_id").mapInArrow(_shingle_sets(size), "doc_id long, shingles binary"))
    links = _confirmed(pairs, sets, n // TILE_DOCUMENTS + 1, percent)
    components = connected_components(links)
    late = _late_links(buckets, leaders, sets, components, percent)
    stars = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
    components = connected_components(stars.unionByName(late))
    groups = first.join(components, first["first"] == components["node"], "left").select(
        "digest", F.coalesce("component", "first").alias("component")
    )
    return signed.join(groups, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, that with the smallest id.

    An id stands for one document: of several rows with the same id, the one with the
    longest text is taken. Rows with a null id are compared with nothing and stay.
    """
    docs = one_row_per_id(docs)
    groups = near_duplicate_groups(docs)
    copies = materialize(groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct())
    return docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(docs.columns)


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group the whole table ``documents``; the smallest id of each group is kept."""
    groups = near_duplicate_groups(read_named(spark, root, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
