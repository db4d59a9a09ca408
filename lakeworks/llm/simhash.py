"""Near-duplicate documents by SimHash.

A text's fingerprint has 64 bits, each the majority of that bit over the hashes of its
word shingles. Fingerprints that differ in few bits are found by comparing only those that
share a part of their bits. Inside a task the fingerprints are stored by bit plane, 64 of
them to a word, so that one operation on a word advances 64 comparisons; a block of 64 is
abandoned as soon as all of it lies beyond the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakeworks.llm.joins import broadcast_if_small
from lakeworks.operators.graphs import connected_components
from lakeworks.session import materialize, read_named

SHINGLE_WORDS = 3
SEED = 42
#: Two counter bits tell distances up to 3 apart from larger ones.
RADIUS = 3
BITS = 64
#: Buckets with more fingerprints than this are divided by further bits.
BUCKET_ROWS = 8192
#: Rows and blocks of 64 comparisons that a task holds at a time.
CHUNK_ROWS, CHUNK_BLOCKS = 1 << 16, 1 << 16
#: Bit planes added between two looks at which blocks are still within the radius.
PLANES_AT_ONCE = 9


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 hashes of all runs of ``size`` words, as a signed 64-bit integer.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. A text
    of fewer words is one run; without words the fingerprint is zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(size, len(words))
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - size + 1]
    cuts = map(slice, starts.tolist(), (ends[size - 1 :] - 1).tolist())
    hashes = np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, cuts), repeat(SEED)), "<u8", len(starts))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), CHUNK_ROWS):
        part = hashes[at : at + CHUNK_ROWS].view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), size) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return run


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row b holds bit b of all values, 64 of them to a word."""
    padded = np.zeros(-(-len(values) // 64) * 64, "<u8")
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, BITS)
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def _lanes(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Words whose bits from ``low`` up to but not including ``high`` are set; both are clipped to 0..64."""
    below = np.append((np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1), ~np.uint64(0))
    return below[np.clip(high, 0, 64)] & ~below[np.clip(low, 0, 64)]


def within_radius(values: np.ndarray, planes: np.ndarray, rows: np.ndarray, blocks: np.ndarray, open_lanes: np.ndarray):
    """Which lanes of each block lie within the radius of a value: kept rows, blocks and lanes.

    The distances of a block's 64 lanes are counted together: three bit planes go through
    a full adder, and its sum and carry into two counter bits with a flag for overflow.
    """
    ones, twos = np.zeros(len(rows), np.uint64), np.zeros(len(rows), np.uint64)
    for plane in range(0, BITS, 3):
        differing = []
        for b in range(plane, min(plane + 3, BITS)):
            bit = (values[rows] >> np.uint64(b)) & np.uint64(1)
            differing.append(planes[b][blocks] ^ (np.uint64(0) - bit))
        x, y, z = (*differing, np.uint64(0), np.uint64(0))[:3]
        total, carry = x ^ y ^ z, (x & y) | (z & (x ^ y))
        more = ones & total
        ones = ones ^ total
        open_lanes = open_lanes & ~((twos & (carry | more)) | (carry & more))
        twos = twos ^ carry ^ more
        if plane % PLANES_AT_ONCE == 0 or plane + 3 >= BITS:
            alive = np.flatnonzero(open_lanes)
            rows, blocks, open_lanes, ones, twos = (a[alive] for a in (rows, blocks, open_lanes, ones, twos))
    return rows, blocks, open_lanes


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give rows that links a-b connect the smallest label among them."""
    while len(a):
        one, other = labels[a], labels[b]
        apart = one != other
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        np.minimum.at(labels, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(nearer := labels[labels], labels):
            labels[:] = nearer


def linked_rows(values: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """For each value, the first row that it is connected with by links inside its bucket.

    ``buckets`` is sorted. Each value is compared with the later ones of its bucket.
    """
    n, planes = len(values), bit_planes(values)
    labels, row = np.arange(n), np.arange(n)
    ends = np.searchsorted(buckets, buckets, side="right")
    first = (row + 1) // 64
    until = np.cumsum(np.where(ends > row + 1, (ends - 1) // 64 - first + 1, 0))
    for start in range(0, int(until[-1]) if n else 0, CHUNK_BLOCKS):
        number = np.arange(start, min(start + CHUNK_BLOCKS, until[-1]))
        rows = np.searchsorted(until, number, side="right")
        blocks = (ends[rows] - 1) // 64 - (until[rows] - 1 - number)
        lanes = _lanes(rows + 1 - 64 * blocks, ends[rows] - 64 * blocks)
        rows, blocks, lanes = within_radius(values, planes, rows, blocks, lanes)
        at, lane = np.nonzero(np.unpackbits(lanes.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64))
        _merge(labels, rows[at], 64 * blocks[at] + lane)
    return labels


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task function over sorted buckets: links between the documents ``first`` of near fingerprints."""
    held: list[np.ndarray] = []

    def links(table: np.ndarray) -> pa.RecordBatch:
        labels = linked_rows(table[2].view(np.uint64), np.cumsum(_turns(table)))
        moved = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.RecordBatch.from_arrays([pa.array(table[3][moved]), pa.array(table[3][labels[moved]])], ["a", "b"])

    for batch in batches:
        held.append(np.stack([batch[name].to_numpy() for name in ("mask", "bits", "fingerprint", "first")]))
        if sum(part.shape[1] for part in held) >= CHUNK_ROWS:
            table = np.concatenate(held, axis=1)
            last = int(np.flatnonzero(_turns(table))[-1])  # the last bucket may go on in the next batch
            held = [table[:, last:]]
            if last:
                yield links(table[:, :last])
    if held:
        yield links(np.concatenate(held, axis=1))


def _turns(table: np.ndarray) -> np.ndarray:
    """Where a new bucket starts."""
    return np.append(True, (table[:2, 1:] != table[:2, :-1]).any(axis=0))


def _parts(mask: int) -> list[int]:
    """Masks that fix one more part each of the bits that ``mask`` leaves free, cut into one part more than the radius."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    cuts = [len(free) * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return [mask | sum(1 << b for b in free[low:high]) for low, high in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _dealt(rows: DataFrame, masks: list[int]) -> DataFrame:
    """Each row once for every part of the free bits under its mask; one of them is equal in all pairs within the radius."""
    parts = F.create_map(*(x for m in masks for x in (F.lit(_signed(m)), F.array(*(F.lit(_signed(p)) for p in _parts(m))))))
    return rows.select("fingerprint", "first", F.explode(parts[F.col("mask")]).alias("mask")).withColumn(
        "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )


def _near_links(distinct: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within the radius of each other.

    A bucket that is too large for one comparison is divided by the bits that it leaves
    free, again and again; its fingerprints are distinct, so this ends.
    """
    rows, masks, found = distinct.withColumn("mask", F.lit(0).cast("long")), [0], []
    while True:
        dealt = _dealt(rows, masks)
        # Different masks may lead to the same one.
        rows = materialize(dealt if masks == [0] else dealt.distinct())
        masks = sorted({part for mask in masks for part in _parts(mask)})
        sizes = rows.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("n"))
        large = materialize(sizes.filter(F.col("n") > BUCKET_ROWS).select("mask", "bits"))
        done = large.isEmpty()
        small = rows if done else rows.join(broadcast_if_small(large), ["mask", "bits"], "left_anti")
        ordered = small.select("mask", "bits", "fingerprint", "first").repartition("mask", "bits").sortWithinPartitions("mask", "bits")
        found.append(ordered.mapInArrow(_compare, "a long, b long"))
        if done:
            break
        rows = rows.join(broadcast_if_small(large), ["mask", "bits"], "left_semi")
        masks = [m for m in masks if _signed(m) in {row["mask"] for row in large.select("mask").distinct().collect()}]
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def simhash_groups(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint, component_id``: documents linked by fingerprints that differ in at most 3 bits.

    The group's id is its smallest ``doc_id``. Null, empty and blank texts have fingerprint
    zero and are linked like any other. Rows with a null id are left out; repeated rows give
    the same result twice. An empty table gives no rows.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    signed = materialize(texts.mapInArrow(_sign(size), "doc_id long, fingerprint long"))
    distinct = materialize(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    components = connected_components(_near_links(distinct))
    groups = distinct.join(components, distinct["first"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    return signed.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def run_simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group the whole table ``documents``; fingerprints are 16 hexadecimal digits."""
    groups = simhash_groups(read_named(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
