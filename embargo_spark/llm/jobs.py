"""Whole jobs of ``(spark, data_dir)``: each applies one operator to a stored table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embargo_spark.llm import context_tree, language_id, line_quality, minhash, mixture, packing, passages, secret_scan, simhash, word_counts
from embargo_spark.session import read_table, stored


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty words or more that a document shares with another one."""
    found = passages.repeated_passages(read_table(spark, data_dir, "documents"))
    return found.withColumnRenamed("doc", "doc_id").withColumnRenamed("other", "other_doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text counts and whether the quality rules keep it."""
    verdicts = line_quality.judge(read_table(spark, data_dir, "documents"))
    return verdicts.select(F.col("id").alias("doc_id"), *line_quality.COUNTS, "base_failed", "kept", "cut_words")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document id it is linked to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of shingles and the smallest document id that links of alike shingle sets lead to."""
    found = minhash.near_duplicates(read_table(spark, data_dir, "documents"))
    first = F.col("id").eqNullSafe(F.col("component"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), first.alias("kept"))


def mixture_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes, and into which shards."""
    taken = mixture.draws(read_table(spark, data_dir, "documents"))
    by_doc = taken.groupBy("row", "id", "size", "source_size", "target").agg(
        F.coalesce(F.sum("words"), F.lit(0)).cast("long").alias("taken"), F.sort_array(F.collect_list("shard")).alias("shards")
    )
    return by_doc.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "shards")


def ranks_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


#: The control token of that vocabulary.
END_OF_TEXT = {"<|endoftext|>": 50256}


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return packing.pack(read_table(spark, data_dir, "documents"), ranks_file(), control=END_OF_TEXT).withColumnRenamed("id", "doc_id")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit(docs.filter(~held_out))
    found = language_id.predict(model, docs).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts and checksum of the open ones, spans of all."""
    found = secret_scan.secret_spans(read_table(spark, data_dir, "documents"))
    plain = F.filter("spans", lambda s: s["layers"] == "")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("id").alias("doc_id"), *map(number, secret_scan.KINDS), F.sha2(written(plain), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under word frequencies and under a context tree, learned from six sevenths.

    Rows are numbered first, so null and repeated ids give one row each; a row
    without an id belongs to neither part and is not learned from.
    """
    docs = read_table(spark, data_dir, "documents").select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    docs = stored(docs, "scored_texts")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    training = docs.filter(~held_out)
    counts = word_counts.count_words(training)
    words = word_counts.score_words(counts, docs, "row").withColumnRenamed("score", "base_score")
    scores = context_tree.score(context_tree.fit(training), docs, "row")
    return words.join(scores, "id").join(docs.select(F.col("row").alias("id"), "doc_id"), "id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(counts.total).cast("long").alias("train_tokens"), "base_score", "score", "n_bytes",
    )
