"""Corpus jobs: each applies one operator, with production parameters, to a folder of tables.

Every function takes (spark, tables_dir) and returns a DataFrame over the whole
table. The tables are ``documents`` (doc_id, text, lang, source), ``pages``
(page_id, url), ``labels`` (doc_id, quality, toxic) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from likewise.llm import (collocations, containment, exact_dedup, host_reputation, importance_sampling, language_crf,
                           lattice_lm, mixture, packing, simhash, sparse_suffixes, suffix_trees, token_counts)

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's url, by rules first and by its host's labelled pages otherwise.

    A label belongs to the page of the same number; toxic or low-quality pages count as bad.
    """
    labels = _table(spark, tables_dir, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("toxic") == 1) | (F.col("quality") == 0)).cast("int").alias("bad"))
    return host_reputation.judge_urls(_table(spark, tables_dir, "pages"), labels, URL_RULES)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose lower-cased texts are identical; the one with the largest id stays."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"), keep="largest")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents over 64-bit SimHash fingerprints of 3-word shingles at most 3 bits apart."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)


def is_held_out(folds: int) -> Column:
    """True for the documents that models must not learn from: CRC-32 of the id as text, 0 modulo ``folds``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a fifth of the documents is held out from learning."""
    docs = _table(spark, tables_dir, "documents")
    return (language_crf.identify_languages(docs, ~is_held_out(5))
            .select("doc_id", is_held_out(5).alias("held_out"), "lang_pred", "score"))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every document's tokens in the default subword vocabulary."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with the lattice language model; a tenth of the documents is held out from learning."""
    docs = _table(spark, tables_dir, "documents")
    return (lattice_lm.score_documents(docs, ~is_held_out(10)).withColumn("held_out", is_held_out(10))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def shared_long_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the passages of at least 50 words that a document shares with an earlier one."""
    return sparse_suffixes.shared_passages(_table(spark, tables_dir, "documents"))


def repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every passage of 13 words or more that an earlier document has; digests stand for the texts left."""
    return suffix_trees.remove_repeats(_table(spark, tables_dir, "documents"), with_text=False)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List documents that hold at least 0.8 of a benchmark item's 5-word shingles."""
    return containment.contained_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a training mix as large as the corpus, with sources evened out to 0.95 of the greatest entropy."""
    return mixture.mix_sources(_table(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each language's 2,000 strongest phrases of two or three words that occur at least ten times."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 1,024 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the tenth of the documents whose words are most like those of the benchmark texts."""
    return importance_sampling.draw_like_target(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
