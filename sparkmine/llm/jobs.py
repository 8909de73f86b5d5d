"""Corpus jobs: each reads its tables from a folder and returns one operator's result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm import (
    benchmark_tiles,
    language_pieces,
    line_runs,
    merkle_manifest,
    page_text,
    private_data,
    quality_trees,
    simhash_groups,
    source_mix,
    tables,
    token_counts,
    token_rules,
    vector_codes,
)


def vocabulary_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones that are not held out."""
    documents = _table(spark, folder, "documents")
    trees = quality_trees.fit_quality(documents, _table(spark, folder, "labels"))
    accepted = (F.col("score") >= quality_trees.ACCEPT_FROM).cast("int")
    return quality_trees.score_quality(documents, trees).select(
        "doc_id", (~quality_trees.learnable()).alias("held_out"), "score", accepted.alias("predicted")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the documents with a language that are not held out."""
    documents = _table(spark, folder, "documents")
    model = language_pieces.fit_languages(documents, vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    return language_pieces.identify_languages(documents, model).select(
        "doc_id", (~language_pieces.learnable()).alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that give test items away: ``doc_id, item_id, coverage, n_tiles``."""
    return benchmark_tiles.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint (16 hexadecimal digits) and the group of near duplicates it is in."""
    groups = simhash_groups.near_duplicate_groups(_table(spark, folder, "documents"), shingle=3, distance=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def repeated_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat runs of lines seen before, with the line numbers (from 0) to delete."""
    found = line_runs.repeated_lines_of_documents(_table(spark, folder, "documents"))
    return found.select("doc_id", "removed_lines", F.size("removed_lines").alias("n_removed_lines"))


def token_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, line and token statistics of every document, and whether it is kept."""
    return token_rules.judge_documents(_table(spark, folder, "documents"), vocabulary_file("piece_bpe_32k.model"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, repeats counted."""
    mix = source_mix.mix_sources(_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return page_text.extract_main_text(_table(spark, folder, "pages"))


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a checksum of the usual forms and all spans."""
    return private_data.find_private_data(_table(spark, folder, "documents"))


def vector_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector in four bytes, with its squared error and that of all vectors with the same label."""
    compressed = vector_codes.compress_vectors(_table(spark, folder, "embeddings"))
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    by_label = compressed.vectors.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    totals = tables.stored(by_label, "label-errors")
    return compressed.vectors.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(compressed.codebooks_digest()).alias("codebooks_sha256")
    )


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the digest tree, tested by putting a third of the texts in lower case."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.translate("text", capitals, capitals.lower())
    others = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = _table(spark, folder, "documents").select(
        "doc_id", "lang", merkle_manifest.leaf_digest(*others, F.col("text")).alias("leaf"),
        F.when(tampered, merkle_manifest.leaf_digest(*others, changed)).alias("tampered")
    )
    folded = merkle_manifest.fold_manifest(leaves.withColumn("replacement", F.coalesce("tampered", "leaf")))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than ``limit`` tokens."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), vocabulary_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
