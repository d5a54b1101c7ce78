"""From raw documents to a training mix, in stages that each write their result.

``run(spark, tables_dir)`` applies ``STAGES`` to the ``documents`` table. A stage takes
(spark, docs, tables_dir) and returns the documents it keeps, with all their columns; the last
one returns the order in which the documents are read for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from likewise.llm import containment, exact_dedup, language_crf, mixture, simhash
from likewise.llm.jobs import is_held_out
from likewise.session import materialize


def identified_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach; clean mixes of those languages stay."""
    return language_crf.keep_identified(docs, train=~is_held_out(5))


def one_of_each_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the largest id of those whose lower-cased texts are identical."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def one_of_each_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return containment.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def training_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw from the sources by evened-out weights; each row is one reading of a document."""
    return mixture.mix_sources(docs)


STAGES = [
    ("language_id", identified_language),
    ("exact_dedup", one_of_each_text),
    ("near_dedup", one_of_each_near_copy),
    ("decontamination", without_benchmark_items),
    ("source_mixing", training_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix; every stage's result is written below the checkpoint folder and read back."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir.rstrip("/")))
    return docs
