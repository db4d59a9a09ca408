"""Line deduplication across documents.

Hashes of long lines are range-partitioned and sorted by hash and document, so that a
line held by many documents spans several partitions instead of filling one task. Each
partition is streamed once: it sees the first occurrence of each line (that of the largest
document id) and marks the others. What comes back is one bitmap per document that loses
lines, not its text, and Spark's own functions take the lines out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from lakeworks.llm.joins import broadcast_if_small
from lakeworks.session import materialize, read_named

MIN_CHARS = 40
MIN_DOCUMENTS = 5
WHITE_SPACE = " \t\n\x0b\x0c\r"
KEYS = ("high", "low", "doc_id", "version", "line")


def _line_keys(min_chars: int):
    """Arrow task function: one row (hash halves, document and its version, line number) per long enough line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, versions, lines, digests = [], [], [], []
            for doc, version, text in zip(batch["doc_id"].to_pylist(), batch["version"].to_pylist(), batch["text"]):
                for number, line in enumerate((text.as_py() or "").split("\n")):
                    key = line.strip(WHITE_SPACE)
                    if len(key) >= min_chars:
                        docs.append(doc)
                        versions.append(version)
                        lines.append(number)
                        digests.append(xxhash.xxh3_128_digest(key.encode().lower()))
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            columns = [halves[:, 0], halves[:, 1], np.array(docs, np.int64), np.array(versions, np.int64), np.array(lines, np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], KEYS)

    return run


def _marked(rows: np.ndarray, min_documents: int, first: bool, last: bool) -> pa.RecordBatch:
    """Judge sorted rows made of whole runs of equal hashes.

    Runs that may go on in a neighbouring partition (the first and the last) are passed on
    undecided, with their number of documents on their first row; of the others only the
    rows to drop are returned.
    """
    high, low, doc, *_ = rows
    new_run = np.ones(len(doc), bool)
    new_run[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    new_doc = new_run.copy()
    new_doc[1:] |= doc[1:] != doc[:-1]
    starts = np.flatnonzero(new_run)
    run = np.cumsum(new_run) - 1
    documents = np.add.reduceat(new_doc.astype(np.int64), starts) if len(starts) else starts
    undecided = (run == 0) & first | (run == len(starts) - 1) & last
    drop = ~undecided & (documents[run] >= min_documents) & (doc != doc[starts][run]) if len(starts) else undecided
    out = undecided | drop
    counts = np.where(new_run, documents[run] if len(starts) else 0, 0)
    columns = [*(column[out] for column in rows), undecided[out], counts[out]]
    columns[4] = columns[4].astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*KEYS, "undecided", "documents"])


def _judge_runs(min_documents: int):
    """Arrow task function over one sorted partition; holds back only the last run seen."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first = [], True
        for batch in batches:
            rows = np.stack([batch[name].to_numpy(zero_copy_only=False).astype(np.int64) for name in KEYS])
            if not rows.shape[1]:
                continue
            other = (rows[0] != rows[0, -1]) | (rows[1] != rows[1, -1])
            cut = int(np.flatnonzero(other)[-1]) + 1 if other.any() else 0
            if cut == 0 and held and (held[-1][:2, -1] != rows[:2, 0]).any():
                yield _marked(np.concatenate(held, axis=1), min_documents, first, False)
                held, first = [], False
            elif cut:
                yield _marked(np.concatenate([*held, rows[:, :cut]], axis=1), min_documents, first, False)
                held, first = [], False
            held.append(rows[:, cut:])
        if held:
            yield _marked(np.concatenate(held, axis=1), min_documents, first, True)

    return run


@F.pandas_udf(ArrayType(LongType()))
def _bitmap(dropped: pd.Series) -> pd.Series:
    def packed(lines: np.ndarray) -> np.ndarray:
        keep = np.ones(int(max(lines)) // 64 * 64 + 64, bool)
        keep[lines] = False
        return np.packbits(keep, bitorder="little").view("<i8")

    return dropped.map(packed)


def line_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Per document that loses lines: ``doc_id`` (long), ``version``, ``n_dropped`` and the bitmap ``keep``.

    A line's key is the line without ASCII white space at its ends and with A-Z
    lower-cased. Keys of at least ``min_chars`` characters found in ``min_documents``
    documents or more lose all their lines except those in the largest ``doc_id``. Bit i
    of the bitmap (64 to an element, least significant bit first) is 1 if line i stays;
    lines past its end stay. Null texts have no long line; rows without an id are never touched
    and do not count. Rows with the same id count as one document, but each different text
    among them has a bitmap of its own; ``version`` is the text's hash.
    """
    lines = materialize(
        docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("version"))
        .filter(F.col("doc_id").isNotNull())
        .mapInArrow(_line_keys(min_chars), "high long, low long, doc_id long, version long, line int")
    )
    order = ["high", "low", F.col("doc_id").desc()]
    judged = materialize(
        lines.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(
            _judge_runs(min_documents),
            "high long, low long, doc_id long, version long, line int, undecided boolean, documents long",
        )
    )
    # At most two runs a partition are undecided, so their totals are a few rows.
    undecided = judged.filter("undecided")
    totals = undecided.groupBy("high", "low").agg(F.sum("documents").alias("total"), F.max("doc_id").alias("keeper"))
    late = undecided.join(F.broadcast(totals.filter(F.col("total") >= min_documents)), ["high", "low"])
    dropped = judged.filter(~F.col("undecided")).select("doc_id", "version", "line").unionByName(
        late.filter(F.col("doc_id") != F.col("keeper")).select("doc_id", "version", "line")
    )
    found = dropped.groupBy("doc_id", "version").agg(F.collect_set("line").alias("lines"))
    return found.select("doc_id", "version", F.size("lines").cast("long").alias("n_dropped"), _bitmap("lines").alias("keep"))


def _kept_text(text: Column, keep: Column) -> Column:
    def stays(line: Column, number: Column) -> Column:
        return F.coalesce(F.getbit(F.get(keep, F.shiftright(number, 6)), number % 64) == 1, F.lit(True))

    return F.when(keep.isNull(), text).otherwise(F.array_join(F.filter(F.split(text, "\n"), stays), "\n"))


def _judged(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``row`` (the document), ``n_dropped`` and ``kept``, the text that the bitmaps leave (a null text as empty)."""
    bitmaps = broadcast_if_small(materialize(bitmaps), 8 * F.size("keep") + 40)
    # All columns of a document stay inside one, so none can clash with those joined here.
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = (F.col("row.doc_id") == F.col("doc_id")) & (F.xxhash64("row.text") == F.col("version"))
    text: Column = F.coalesce(F.col("row.text"), F.lit(""))
    return rows.join(bitmaps, same, "left").select(
        "row", F.coalesce("n_dropped", F.lit(0).cast("long")).alias("n_dropped"), _kept_text(text, F.col("keep")).alias("kept")
    )


def without_shared_lines(docs: DataFrame) -> DataFrame:
    """All documents without the lines that ``line_keep_bitmaps`` drops; a column ``n_chars`` follows the text.

    Other columns stay as they are, whatever their names, and so do null texts.
    """
    changed = {"text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}
    column = lambda name: F.col("row").getField(name)
    return _judged(docs, line_keep_bitmaps(docs)).select(
        *[
            (F.when(F.col("n_dropped") > 0, changed[name]).otherwise(column(name)) if name in changed else column(name)).alias(name)
            for name in docs.columns
        ]
    )


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Line counts and the SHA-256 of what stays of every document of the table ``documents``."""
    docs = read_named(spark, root, "documents").select("doc_id", "text")
    return _judged(docs, line_keep_bitmaps(docs)).select(
        "row.doc_id",
        F.size(F.split(F.coalesce("row.text", F.lit("")), "\n")).cast("long").alias("n_lines"),
        "n_dropped",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
