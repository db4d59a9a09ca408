"""Best-fit packing of tokenized documents into sequences of fixed capacity.

Only lengths decide how pieces are packed, and there are no more lengths than the
capacity, so the plan is made from a histogram: each step fills the gap beside the longest
piece left, exactly by one, two or three pieces if their lengths allow, else by the
longest that fits. The step is repeated as often as the counts last. Pieces then look
their places up by length and by their rank among pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.llm.tokens import END_ID, encoder, word_tokenizer
from lakeworks.session import materialize, read_named

CAPACITY = 4096
#: Documents whose pieces a task passes on together, so that it holds few ids at a time.
DOCS_AT_ONCE = 500


class GapIndex:
    """Which lengths, and sums of two lengths, are available under the current counts."""

    def __init__(self, left: np.ndarray):
        self.left = left
        self.refresh()

    def refresh(self) -> None:
        """Index the sums of all pairs of available lengths."""
        lengths = np.flatnonzero(self.left)
        single = sum(1 << int(n) for n in lengths)
        sums = 0
        for n in lengths.tolist():
            sums |= (single ^ (1 << n) if self.left[n] < 2 else single) << n
        size = len(self.left)
        packed = (sums & ((1 << size) - 1)).to_bytes(size // 8 + 1, "little")
        self.pairs = np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little")[:size].astype(bool)

    def pair(self, gap: int) -> list[int]:
        """Two available lengths that sum to ``gap``, the longer as long as can be."""
        low = self.left[1 : gap // 2 + 1]
        found = np.flatnonzero((low > 0) & (self.left[gap - 1 : gap - len(low) - 1 : -1] > 0))
        for n in (found + 1).tolist()[:2]:
            if 2 * n != gap or self.left[n] > 1:
                return [gap - n, n]
        return []

    def exact(self, gap: int) -> list[int]:
        """One, two or three available lengths that sum to ``gap``; none if there are no such."""
        if self.left[gap]:
            return [gap]
        if found := self.pair(gap):
            return found
        third = np.flatnonzero((self.left[1:gap] > 0) & self.pairs[gap - 1 : 0 : -1]) + 1
        for n in third[::-1].tolist():
            self.left[n] -= 1
            found = self.pair(gap - n)
            self.left[n] += 1
            if found:
                return [n, *found]
        return []


def plan_sequences(counts: np.ndarray) -> pd.DataFrame:
    """Places for ``counts[n]`` pieces of each length n, in sequences of ``len(counts) - 1`` tokens.

    Row by row: pieces of ``length`` with ranks from ``rank`` on go to sequences from
    ``sequence`` on, ``each`` of them side by side in every one, from ``offset`` on. The
    number of rows depends on the number of lengths, not on that of pieces.
    """
    left, capacity = counts.astype(np.int64), len(counts) - 1
    index, used, places, sequence, steps = GapIndex(left), np.zeros_like(left), [], 0, 0
    longest = capacity
    while True:
        while longest and not left[longest]:
            longest -= 1
        if not longest:
            break
        chosen, gap = Counter({longest: 1}), capacity - longest
        left[longest] -= 1
        while gap and (fitting := np.flatnonzero(left[1 : gap + 1])).size:
            best = index.exact(gap) or [int(fitting[-1]) + 1]
            if len(best) == 1 and best[0] < gap:  # residual: as many of the best fit as go in
                best *= min(gap // best[0], int(left[best[0]]))
            for n in best:
                chosen[n] += 1
                left[n] -= 1
                gap -= n
        repeats = 1 + min(int(left[n]) // each for n, each in chosen.items())
        offset = 0
        for n, each in chosen.items():
            places.append((n, int(used[n]), sequence, each, offset))
            used[n] += each * repeats
            left[n] -= each * (repeats - 1)
            offset += n * each
        sequence += repeats
        steps += 1
        if steps % 64 == 0:
            index.refresh()
    return pd.DataFrame(places, columns=["length", "rank", "sequence", "each", "offset"], dtype=np.int64)


def _cut(path: str, capacity: int, end_id: int, with_ids: bool):
    """Arrow task function: tokenize, cut at ``capacity`` and number the pieces of each length in the task."""
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth", *["ids"] * with_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(path), np.array([end_id], "<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), Counter()
        types = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64(), pa.binary()]
        for batch in batches:
            docs = zip(batch["doc_id"].to_pylist(), encode(text.as_py() for text in batch["text"]))
            while some := list(islice(docs, DOCS_AT_ONCE)):
                rows = []
                for doc, ids in some:
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        length = len(part) // 4
                        row = (doc, piece, at // 4, length, zlib.crc32(part), task, seen[length])
                        rows.append((*row, part) if with_ids else row)
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return run


def _placed(plan: pd.DataFrame):
    """Arrow UDF from (length, rank) to the piece's sequence and offset."""
    plan = plan.sort_values(["length", "rank"])
    keys = (plan["length"].to_numpy() << 48) + plan["rank"].to_numpy()
    columns = {name: plan[name].to_numpy() for name in ("rank", "sequence", "each", "offset")}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy() << 48) + rank.to_numpy(), side="right") - 1
        nth = rank.to_numpy() - columns["rank"][at]
        each = columns["each"][at]
        sequence = columns["sequence"][at] + nth // each
        return pd.DataFrame({"sequence_id": sequence, "offset": columns["offset"][at] + nth % each * length.to_numpy()})

    return place


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False
) -> DataFrame:
    """Places of all documents in sequences of at most ``capacity`` tokens, one row per piece.

    Every document ends with ``end_id``; only longer ones are cut. Columns: ``doc_id``,
    ``piece`` (from 0), ``start`` (the document's ids before it), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``, and the ``ids`` themselves (little-endian 32-bit) if
    asked for. A null or empty text is its end id alone; repeated rows and rows with null
    ids are packed like any other. An empty table gives no rows.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
    source = docs.select(F.col("doc_id").cast("long"), "text")
    pieces = materialize(
        source.mapInArrow(_cut(tokenizer, capacity, end_id, with_ids), schema + ", ids binary" * with_ids)
    )
    tasks = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row per length
        counts[row["length"]] = row["n"]
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = tasks.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    place = _placed(plan_sequences(counts))
    placed = pieces.join(ranks, ["length", "task"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"]
    return placed.select(*columns, *["ids"] * with_ids)


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """Pack the whole table ``documents`` into sequences of 4096 tokens."""
    return pack_documents(read_named(spark, root, "documents"), word_tokenizer())
