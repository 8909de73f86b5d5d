"""From raw documents to a training mix, in five stages.

Each stage takes the documents the one before kept and returns documents; ``run`` writes every result to the shared
checkpoint folder, so that a stage starts from files and a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmine.llm.benchmark_tiles import remove_leaking_documents
from sparkmine.llm.jobs import vocabulary_file
from sparkmine.llm.line_runs import remove_repeated_lines
from sparkmine.llm.simhash_groups import keep_one_of_each_group
from sparkmine.llm.source_mix import mixed_documents
from sparkmine.llm.tables import stored
from sparkmine.llm.token_rules import keep_good_documents


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or tokenise unlike their language."""
    return keep_good_documents(docs, vocabulary_file("piece_bpe_32k.model"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that an earlier document has already."""
    return remove_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs, shingle=3, distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that give items of the benchmark away."""
    return remove_leaking_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixed_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "corpus-pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
