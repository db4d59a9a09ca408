"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept, written as Parquet and read
again, and returns documents with the same columns; the last returns their packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeworks.llm.additive_model import without_low_quality
from lakeworks.llm.decontamination import without_contaminated
from lakeworks.llm.line_dedup import without_shared_lines
from lakeworks.llm.near_duplicates import without_near_duplicates
from lakeworks.llm.packing import pack_documents
from lakeworks.llm.tokens import word_tokenizer
from lakeworks.session import materialize, read_named


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a classifier trained on the table ``labels`` does not reject."""
    return without_low_quality(docs, read_named(spark, sf_dir, "labels"))


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines that many documents share, but for one document each."""
    return without_shared_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the table ``benchmark``."""
    return without_contaminated(docs, read_named(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 4096 tokens."""
    return pack_documents(docs, word_tokenizer(), with_ids=True)


STAGES = [
    ("quality classifier", quality),
    ("line dedup", lines),
    ("near-duplicate removal", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``sf_dir``."""
    docs = read_named(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
