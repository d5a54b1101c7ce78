"""Exact duplicate documents by 128-bit content hash, confirmed byte by byte.

Texts are grouped by their MD5 digest together with the text itself, so Spark
spreads groups by digest and still compares bytes within a digest: two texts
that collide stay apart. Grouping pre-aggregates inside every task, so a text
that a third of all documents share reaches the shuffle as one row per task.
Only digests travel when group facts return to the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likewise.llm.text import lower_ascii, unused_names


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per document: (doc_id, keep_id, group_size, kept, text_sha256).

    Texts are equal when identical after lower-casing A-Z; a null text counts as
    empty. ``keep`` names the id that stays, ``"smallest"`` or ``"largest"``.
    Repeated rows count towards ``group_size`` and all carry the same verdict; a
    null id stays only where its whole group has none. No documents, no rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    choose = F.min if keep == "smallest" else F.max
    body = docs.select("doc_id", lower_ascii(F.coalesce(F.col("text"), F.lit(""))).alias("body"))
    hashed = body.withColumn("digest", F.unhex(F.md5("body")))
    groups = (hashed.groupBy("digest", "body")
              .agg(choose("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("digest", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"))
    members = hashed.select("doc_id", "digest", F.sha2("body", 256).alias("text_sha256"))
    return (members.join(groups, ["digest", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The documents that stay, with all their columns: one row for each distinct text."""
    # One plain key for ids, null included, lets the last step reuse the join's partitions.
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    keys = unused_names(docs, "id_key", "text_key")
    kept = exact_duplicates(docs, keep).where("kept").select(name.alias(keys[0]), F.col("text_sha256").alias(keys[1])).distinct()
    sha = F.sha2(lower_ascii(F.coalesce(F.col("text"), F.lit(""))), 256)
    return docs.withColumns(dict(zip(keys, (name, sha)))).join(kept, keys).dropDuplicates(keys).drop(*keys)
