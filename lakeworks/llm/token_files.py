"""Token files: frequency-ranked ids in a byte-aligned variable-length code.

Ids are replaced by their rank of frequency in the corpus, so that the commonest fit one
byte. Each row of a token file holds one document: a string of control bytes, with the
byte lengths (less one) of four ids in each, and the string of the ids' own bytes.
Decoding looks the lengths up by control byte and needs no loop over ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.llm.tokens import END_ID, encoder, id_type, word_tokenizer
from lakeworks.session import materialize, read_named, run_dir

#: Byte lengths of the four ids that each control byte stands for, first id in the lowest bits.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1
PLACES = np.arange(4, dtype=np.uint8)
#: Documents whose ids a task holds at a time.
ROWS_AT_ONCE = 1000
#: Documents packed or unpacked together, so that short ones cost little more than their ids.
PACKED_AT_ONCE = 100


def _places(sizes: np.ndarray) -> np.ndarray:
    """Where ids stand if each document's, of which ``sizes`` gives the number, begin at a multiple of four."""
    padded = -(-sizes // 4) * 4
    return np.arange(sizes.sum()) + np.repeat(np.cumsum(padded) - padded - np.cumsum(sizes) + sizes, sizes)


def _pack_all(ids: np.ndarray, sizes: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control bytes and data bytes of documents whose unsigned 32-bit ids follow each other."""
    extra = (ids > 0xFF).astype(np.uint8) + (ids > 0xFFFF) + (ids > 0xFFFFFF)
    quarters = -(-sizes // 4)
    codes = np.zeros(4 * quarters.sum(), np.uint8)
    codes[_places(sizes)] = extra
    control = codes[::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)[PLACES <= extra[:, None]]
    ends = np.concatenate([[0], np.cumsum(extra + 1, dtype=np.int64)])[np.cumsum(sizes)]
    return _binaries(control, np.cumsum(quarters)), _binaries(data, ends)


def _unpack_all(control: bytes, data: bytes, sizes: np.ndarray) -> np.ndarray:
    """The ids that ``_pack_all`` packed, from all control bytes and all data bytes."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[_places(sizes)]
    ids = np.zeros((len(lengths), 4), np.uint8)
    ids[PLACES < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return ids.view("<u4").reshape(-1)


def _binaries(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of ``data`` up to each end as one value."""
    content, ends = data.tobytes(), ends.tolist()
    return pa.array([content[start:end] for start, end in zip([0, *ends], ends)], pa.binary())


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, PACKED_AT_ONCE) for at in range(0, len(batch), PACKED_AT_ONCE))


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit integers."""
    control, data = _pack_all(ids, np.array([len(ids)]))
    return control[0].as_py(), data[0].as_py()


def unpack_ids(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` integers that ``pack_ids`` packed."""
    return _unpack_all(control, data, np.array([count]))


def _tokenize(path: str, end_id: int, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(path), np.array([end_id], kind).tobytes()
        for batch in batches:
            encoded = encode(text.as_py() for text in batch["text"])
            for part in (batch.slice(at, ROWS_AT_ONCE) for at in range(0, len(batch), ROWS_AT_ONCE)):
                ids = [np.frombuffer(ids, "<u4").astype(kind).tobytes() + end for ids in islice(encoded, len(part))]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return run


def _count_ids(kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                # One count over many documents: each makes an array as long as the vocabulary.
                counts = np.bincount(np.frombuffer(b"".join(batch["ids"].slice(at, ROWS_AT_ONCE).to_pylist()), kind))
                if len(counts) > len(total):
                    total = np.pad(total, (0, len(counts) - len(total)))
                total[: len(counts)] += counts
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["id", "n"])

    return run


def _pack(ranks: np.ndarray, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            ids = np.frombuffer(b"".join(part["ids"].to_pylist()), kind)
            sizes = pc.binary_length(part["ids"]).to_numpy().astype(np.int64) // np.dtype(kind).itemsize
            columns = [part["doc_id"], pa.array(sizes), *_pack_all(ranks[ids], sizes)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "control", "data"])

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write ``path/tokens`` (one row per document, in ascending ``doc_id``) and ``path/ranks``.

    File part-00000 holds the smallest ids, and so on. A null text gives the end id alone,
    repeated rows are written as often as they come, and rows with a null id come first.
    The ranks table has one row per token id in use, as many as the vocabulary at most.
    """
    kind = id_type(tokenizer, end_id)
    ids = materialize(docs.select("doc_id", "text").mapInArrow(_tokenize(tokenizer, end_id, kind), "doc_id long, ids binary"))
    counts = ids.select("ids").mapInArrow(_count_ids(kind), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    order = [row["id"] for row in counts.orderBy(F.desc("n"), "id").collect()]
    ranks = np.zeros(max(order, default=0) + 1, np.uint32)
    ranks[order] = np.arange(len(order))
    spark = docs.sparkSession
    spark.createDataFrame(list(enumerate(order)), "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")
    (
        ids.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(_pack(ranks, kind), "doc_id long, n_tokens long, control binary, data binary")
        .withColumns({"shard": F.spark_partition_id(), "row": F.monotonically_increasing_id()})
        .write.option("compression", "zstd")
        .parquet(f"{path}/tokens")
    )


def _unpack(order: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            sizes = part["n_tokens"].to_numpy()
            ids = order[_unpack_all(*(b"".join(part[name].to_pylist()) for name in ("control", "data")), sizes)]
            columns = [*(part[name] for name in ("doc_id", "shard", "row", "n_tokens")), _binaries(ids, 4 * np.cumsum(sizes))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shard", "row", "n_tokens", "ids"])

    return run


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id, shard, row, n_tokens, ids`` (little-endian 32-bit)."""
    order = [row["id"] for row in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()]
    tokens = spark.read.parquet(f"{path}/tokens")
    return tokens.mapInArrow(_unpack(np.array(order, "<u4")), "doc_id long, shard int, row long, n_tokens long, ids binary")


def with_starts(documents: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids before each document over all files in order.

    ``documents`` holds ``shard, row, n_tokens`` of every document of the token files.
    """
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, so this window and the table it gives are small.
    shards = (
        documents.groupBy("shard")
        .agg(F.sum("n_tokens").alias("_n"))
        .select("shard", F.coalesce(F.sum("_n").over(earlier.orderBy("shard")), F.lit(0)).alias("_before"))
    )
    inside = F.coalesce(F.sum("n_tokens").over(earlier.partitionBy("shard").orderBy("row")), F.lit(0))
    return (
        documents.withColumn("_inside", inside)
        .join(F.broadcast(shards), "shard")
        .withColumn("start", F.col("_before") + F.col("_inside"))
        .drop("_before", "_inside")
    )


def with_checksums(documents: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the unsigned CRC-32 of their bytes."""
    return documents.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def run_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the table ``documents`` as token files, read them back and return a digest per document."""
    path = run_dir(spark, "token_files")
    write_token_files(read_named(spark, root, "documents"), path, word_tokenizer())
    digests = materialize(with_checksums(read_token_files(spark, path)))
    return with_starts(digests).select("doc_id", "start", "n_tokens", "ids_crc32")
