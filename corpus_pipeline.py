"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents that go on,
in their own columns; the last returns the packed pieces.  ``run`` stores every
stage's result, so a lost executor or a stopped run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from embargo_spark.llm import line_quality, mixture, packing, secret_scan, simhash
from embargo_spark.llm.jobs import ranks_file
from embargo_spark.session import read_table, stored


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop short, repetitive and depleted documents, and boilerplate lines from the others."""
    return line_quality.clean(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials, also those behind encodings."""
    return secret_scan.mask_secrets(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw each source up to its target weight."""
    return mixture.mix(docs)


def packed_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack(docs, ranks_file()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", quality_rules),
    ("simhash near-dedup", near_duplicates),
    ("secret scans", secret_scans),
    ("source mixture", source_mixture),
    ("packing", packed_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored table of documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
