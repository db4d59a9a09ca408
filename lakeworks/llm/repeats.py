"""Removal of long byte strings that occur more than once in the corpus.

A string repeats if a window of 400 bytes does. Windows are grouped by fingerprints chosen
from their content, not by a radix sort of suffixes: that would shuffle a row for every
byte of text, while neighbouring windows mostly share a fingerprint. Each pass hashes a
longer part of the windows, groups equal ones, and sends on only those that are neither
unique nor known to repeat:

1. by a string of 200 bytes that each window chooses from its own content, one for a
   hundred windows in a row on average;
2. by cells of 32 neighbouring windows, first by the bytes that all of them share, then by
   all bytes that any of them covers: equal cells repeat as a whole;
3. by whole windows, only at the edges of repeated passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.hashing import BLOCK_BYTES, mixed, prefix_codes, range_hashes
from lakeworks.session import materialize, read_named

WINDOW = 400
DIGIT = 200
CELL = 32
_PLACE_BITS = np.uint64(BLOCK_BYTES * 2 - 1)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, from running minima of blocks both ways."""
    size = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    behind = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    return np.minimum(ahead[:size], behind[width - 1 : width - 1 + size])


def chosen_digits(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """For runs of windows that choose the same digit: its hash and place, and the run's first and last window.

    A window chooses the digit of smallest hash inside it, the first of equal ones, so
    equal windows choose alike wherever they stand.
    """
    found = []
    for start in range(0, len(data) - WINDOW + 1, BLOCK_BYTES):
        codes = prefix_codes(data[start : start + BLOCK_BYTES + WINDOW - 1])
        places = np.arange(len(codes) - DIGIT)
        hashes = range_hashes(codes, places, places + DIGIT)
        marked = hashes & ~_PLACE_BITS | places.astype(np.uint64)
        choice = (_sliding_minima(marked, WINDOW - DIGIT + 1) & _PLACE_BITS).astype(np.int64)
        first = np.flatnonzero(np.diff(choice, prepend=-1))
        last = np.append(first[1:], len(choice)) - 1
        found.append((hashes[choice[first]].view(np.int64), choice[first] + start, first + start, last + start))
    return tuple(np.concatenate(columns) for columns in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges near each other, from codes of bounded blocks."""
    out = np.zeros(len(starts), np.uint64)
    block = starts // BLOCK_BYTES
    for number in np.unique(block):
        inside, start = block == number, number * BLOCK_BYTES
        codes = prefix_codes(data[start : start + BLOCK_BYTES + 2 * WINDOW])
        out[inside] = range_hashes(codes, starts[inside] - start, ends[inside] - start)
    return out.view(np.int64)


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer((text.as_py() or "").encode(), np.uint8)


def _emit(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    """One record batch from tuples of a document id and equally long arrays."""
    ids = np.concatenate([np.full(len(columns[0]), doc, np.int64) for doc, *columns in rows] or [np.zeros(0, np.int64)])
    columns = [np.concatenate(c) for c in list(zip(*rows))[1:]] or [np.zeros(0, np.int64)] * (len(names) - 1)
    return pa.RecordBatch.from_arrays([pa.array(ids), *[pa.array(c.astype(np.int64)) for c in columns]], names)


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(doc, *chosen_digits(_bytes(text))) for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"])]
        yield _emit(rows, ["doc_id", "digit", "place", "first", "last"])


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells of windows around repeated digits: last window, hash of the shared bytes, hash of all bytes."""
    for batch in batches:
        rows = []
        for doc, text, runs in zip(batch["doc_id"].to_pylist(), batch["text"], batch["runs"]):
            data = _bytes(text)
            place, first, last = (runs.values.field(name).to_numpy() for name in ("place", "first", "last"))
            low, high = (place - last) // CELL, (place - first) // CELL
            counts = high - low + 1
            cell = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
            ends = np.unique(np.repeat(place, counts) - CELL * cell)
            begins = ends - CELL + 1
            core = _hashes(data, ends, begins + WINDOW)
            whole = (begins >= 0) & (ends + WINDOW <= len(data))
            # A cell cut by an end of the text equals no other one.
            every = mixed(ends.astype(np.uint64) ^ mixed(np.full(len(ends), doc, np.int64).view(np.uint64))).view(np.int64)
            every[whole] = _hashes(data, begins[whole], ends[whole] + WINDOW)
            rows.append((doc, ends, core, every))
        yield _emit(rows, ["doc_id", "cell", "core", "every"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, cells in zip(batch["doc_id"].to_pylist(), batch["text"], batch["cells"]):
            data = _bytes(text)
            starts = np.unique(cells.values.to_numpy()[:, None] - np.arange(CELL))
            starts = starts[(starts >= 0) & (starts + WINDOW <= len(data))]
            rows.append((doc, starts, _hashes(data, starts, starts + WINDOW)))
        yield _emit(rows, ["doc_id", "start", "hash"])


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Runs of repeated windows: ``doc_id, start, n`` for windows starting at start, ..., start + n - 1.

    Windows are 400 bytes of UTF-8 text that also start anywhere else, in the same document
    or another. Runs may overlap. Rows with a null id take no part; ids must be unique.
    """
    runs = materialize(docs.mapInArrow(_choose, "doc_id long, digit long, place long, first long, last long"))
    shared = runs.groupBy("digit").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("digit")
    # Written first, so that the joins have shuffles of their own, in which Spark can split a hot key.
    shared = materialize(shared)
    near = runs.join(shared, "digit").groupBy("doc_id").agg(F.collect_list(F.struct("place", "first", "last")).alias("runs"))
    cells = materialize(
        docs.join(near, "doc_id").mapInArrow(_cells, "doc_id long, cell long, core long, every long")
    )
    kinds = cells.groupBy("core", "every").agg(
        F.count(F.lit(1)).alias("n"), F.first(F.struct("doc_id", "cell")).alias("one")
    )
    kinds = materialize(kinds)
    equal = cells.join(kinds.filter(F.col("n") > 1).select("core", "every"), ["core", "every"])
    # Where cells share their core but differ around it, one of each kind stands for its windows.
    unlike = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("kinds")).filter(F.col("kinds") > 1).select("core")
    edges = kinds.join(unlike, "core").select("one.*").groupBy("doc_id").agg(F.collect_list("cell").alias("cells"))
    windows = materialize(docs.join(edges, "doc_id").mapInArrow(_windows, "doc_id long, start long, hash long"))
    twice = windows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("hash")
    twice = materialize(twice)
    single = windows.join(twice, "hash").select("doc_id", "start", F.lit(1).cast("long").alias("n"))
    whole = equal.select("doc_id", (F.col("cell") - (CELL - 1)).alias("start"), F.lit(CELL).cast("long").alias("n"))
    return whole.unionByName(single)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the windows out of each text and describe what was removed and what stays."""
    for batch in batches:
        rows = []
        for doc, text, starts, sizes in zip(batch["doc_id"].to_pylist(), batch["text"], batch["starts"], batch["sizes"]):
            data = _bytes(text)
            turns = np.zeros(len(data) + 1, np.int64)
            if starts.is_valid:
                start = starts.values.to_numpy()
                np.add.at(turns, start, 1)
                np.add.at(turns, start + sizes.values.to_numpy() + WINDOW - 1, -1)
            gone = np.cumsum(turns[:-1]) > 0
            spans = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
            kept = data[~gone].tobytes()
            rows.append((doc, len(data), int(gone.sum()), int(spans), hashlib.sha256(kept).hexdigest(), kept))
        types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        columns = list(zip(*rows)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the bytes inside repeated windows.

    Columns: ``doc_id, n_bytes, n_removed, n_spans`` (maximal removed runs),
    ``kept_sha256`` and ``kept`` (the bytes that stay; a cut may split a character). All
    windows are judged on the input, so every copy loses the passage. Null texts are empty.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = repeated_windows(texts.filter(F.col("doc_id").isNotNull()))
    ranges = found.groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_list(F.struct("start", "n")).alias("runs")
    )
    joined = texts.join(ranges, F.col("doc_id") == F.col("id"), "left")
    columns = ["doc_id", "text", F.col("runs.start").alias("starts"), F.col("runs.n").alias("sizes")]
    return joined.select(*columns).mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def run_repeat_removal(spark: SparkSession, root: str) -> DataFrame:
    """What each document of the table ``documents`` loses to repeated passages, and the digest of the rest."""
    return without_repeats(read_named(spark, root, "documents")).drop("kept")
