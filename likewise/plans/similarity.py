"""Similar-item jobs over a folder of tables.

Each function takes the session and the folder holding the parquet tables and
returns a DataFrame. Searches write shared intermediate tables while the plan is
built; the rest runs when the caller acts on the result. The ``run_*`` functions
are the batch jobs that also write their outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likewise.operators import cosine as C
from likewise.operators import matrix as M
from likewise.operators import minhash as J
from likewise.operators.components import connected_components
from likewise.operators.evaluation import pair_precision_recall, unordered_pairs
from likewise.operators.pairs import member_pairs, mirror_edges, top_k_per_group
from likewise.sources import tables as T
from likewise.session import materialize
from likewise.sources.text_files import write_similar_pairs

JACCARD_THRESHOLD = 0.5
COSINE_THRESHOLD = 0.5


def rating_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (item_id, user_id) of all rating rows, null ratings included."""
    return M.interactions(T.rating_interactions(spark, tables_dir))


def view_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (item_id, user_id) of all viewing-log rows."""
    return M.interactions(T.view_interactions(spark, tables_dir))


def item_rater_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characteristic matrix: each item's distinct raters, ascending, and their count."""
    return M.item_user_sets(rating_interactions(spark, tables_dir))


def matrix_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users, items and cells, all rows, and the largest user id plus one."""
    return M.matrix_shape(T.rating_interactions(spark, tables_dir))


def item_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse 0/1 rater vector and norm per item, the input of cosine search."""
    return M.item_vectors(rating_interactions(spark, tables_dir))


def minhash_signatures(spark: SparkSession, tables_dir: str, num_hashes: int = 300) -> DataFrame:
    """300-value min-wise signature per item over its raters."""
    return J.minhash_signatures(T.rating_interactions(spark, tables_dir), num_hashes)


def lsh_band_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signatures cut into 100 bands of 3 values: (item_id, band, bucket)."""
    return J.lsh_bands(minhash_signatures(spark, tables_dir), 3)


def lsh_candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item pairs sharing a bucket in at least one band, with the number of such bands."""
    return J.lsh_candidates(lsh_band_buckets(spark, tables_dir))


def jaccard_similar_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item pairs with rater-set Jaccard >= 0.5 (min-wise LSH, verified exactly)."""
    return J.jaccard_similar_items(rating_interactions(spark, tables_dir), JACCARD_THRESHOLD, 300, 3)


def run_jaccard_similar_items(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Batch job: find the pairs and write ``a, b, similarity`` lines sorted by (a, b)."""
    pairs = jaccard_similar_items(spark, tables_dir)
    write_similar_pairs(pairs, out_path)
    return spark.read.text(out_path)


def exact_jaccard_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item pair with Jaccard >= 0.5, from exact co-occurrence counts."""
    return J.exact_jaccard_pairs(rating_interactions(spark, tables_dir), JACCARD_THRESHOLD)


def item_cooccurrence_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users shared by every pair of items that share at least one user."""
    return J.cooccurrence_counts(rating_interactions(spark, tables_dir))


def normalize_curated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated similar titles as distinct unordered non-self pairs (id_a < id_b)."""
    return unordered_pairs(T.curated_pairs(spark, tables_dir), "item_a", "item_b")


def jaccard_precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact Jaccard >= 0.5 pairs scored against the curated pairs."""
    return pair_precision_recall(exact_jaccard_pairs(spark, tables_dir),
                                 normalize_curated_pairs(spark, tables_dir))


def lsh_recall_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many exact pairs the banded search finds, and at what candidate cost."""
    inter = materialize(rating_interactions(spark, tables_dir))
    sizes = M.set_sizes(inter, M.ITEM, "n")
    co = J.with_set_sizes(J.cooccurrence_counts(inter), sizes)
    co = co.select("id_a", "id_b", J.jaccard_of().alias("similarity"))
    cand = J.lsh_candidates(J.lsh_bands(J.minhash_signatures(inter), 3))
    labelled = (co.join(cand.select("id_a", "id_b", F.lit(True).alias("_cand")), ["id_a", "id_b"], "left"))
    counts = labelled.agg(
        F.count_if(F.col("similarity") >= JACCARD_THRESHOLD).cast("bigint").alias("n_true"),
        F.count_if((F.col("similarity") >= JACCARD_THRESHOLD) & F.col("_cand").isNotNull())
        .cast("bigint").alias("n_found"),
        F.count(F.lit(1)).alias("n_all_pairs"))
    n_cand = cand.agg(F.count(F.lit(1)).alias("n_candidates"))
    return (counts.crossJoin(n_cand)
            .select("n_true", "n_candidates", "n_found",
                    F.try_divide(F.col("n_found").cast("double"), F.col("n_true").cast("double")).alias("recall"),
                    "n_all_pairs"))


def top_similar_items(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every item, its ``k`` most Jaccard-similar items among those sharing a rater."""
    inter = materialize(rating_interactions(spark, tables_dir))
    sizes = M.set_sizes(inter, M.ITEM, "n")
    co = J.with_set_sizes(J.cooccurrence_counts(inter), sizes)
    sim = co.select("id_a", "id_b", J.jaccard_of().alias("similarity"))
    both = mirror_edges(sim, "id_a", "id_b", "item_id", "other_item_id", ("similarity",))
    top = top_k_per_group(both, "item_id", [F.col("similarity").desc(), F.col("other_item_id")], k,
                          spread_by="other_item_id")
    return top.select("item_id", F.col("rank").cast("int").alias("rank"), "other_item_id", "similarity")


def similar_item_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the Jaccard >= 0.5 item graph: cluster id and size per item."""
    edges = exact_jaccard_pairs(spark, tables_dir)
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("item_id"), F.col("component").alias("cluster_id"), "cluster_size"))


def series_similarity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: episodes, rated episodes, their pairs, mean pair Jaccard, pairs >= 0.5.

    Only pairs of episodes of the same series are formed (a self-join on
    series_id, salted for long series); shared raters are counted by probing
    the (item, user) interactions, never by materialising rater sets.
    """
    inter = materialize(rating_interactions(spark, tables_dir))
    sizes = M.set_sizes(inter, M.ITEM, "n")
    eps = T.titles(spark, tables_dir, ("item_id", "series_id")).where(F.col("series_id").isNotNull())
    rated = eps.join(sizes, "item_id")
    per_series = eps.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_episodes"))
    n_rated = rated.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_rated"))
    pairs = member_pairs(rated.select("series_id", "item_id"), "series_id", "item_id")
    shared = J.shared_counts(pairs.select("id_a", "id_b"), inter, sizes)
    c = F.coalesce("n_common", F.lit(0))
    pair_sim = (J.with_set_sizes(pairs, sizes)
                .join(shared.select("id_a", "id_b", "n_common"), ["id_a", "id_b"], "left")
                .select("series_id", (c / (F.col("n_a") + F.col("n_b") - c)).alias("j")))
    stats = pair_sim.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg("j").alias("mean_jaccard"),
        F.count_if(F.col("j") >= JACCARD_THRESHOLD).cast("bigint").alias("n_pairs_05"))
    return (per_series.join(n_rated, "series_id", "left").join(stats, "series_id", "left")
            .select("series_id", "n_episodes",
                    F.coalesce("n_rated", F.lit(0)).cast("bigint").alias("n_rated"),
                    F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"),
                    "mean_jaccard",
                    F.coalesce("n_pairs_05", F.lit(0)).cast("bigint").alias("n_pairs_05")))


def jaccard_similar_items_from_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item pairs with viewer-set Jaccard >= 0.5 in the viewing log (LSH, verified)."""
    return J.jaccard_similar_items(view_interactions(spark, tables_dir), JACCARD_THRESHOLD, 300, 3)


def update_minhash_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rating signatures folded with the viewing log's interactions.

    The merge is an element-wise minimum, so replaying the same views changes
    nothing and items seen only in the log get new rows.
    """
    stored = minhash_signatures(spark, tables_dir)
    fresh = J.minhash_signatures(T.view_interactions(spark, tables_dir))
    return J.merge_signatures(stored, fresh)


# Cosine search -------------------------------------------------------------

def hyperplane_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20-bit random-hyperplane signature per item over its rater vector."""
    return C.hyperplane_signatures(rating_interactions(spark, tables_dir), 20)


def sorted_neighbour_candidates(spark: SparkSession, tables_dir: str, beam: int = 150) -> DataFrame:
    """Candidate pairs fewer than ``beam`` places apart in one of 18 bit orders."""
    return C.sorted_neighbour_candidates(hyperplane_signatures(spark, tables_dir), 18, beam)


def exact_cosine_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item pair with cosine >= 0.5 between 0/1 rater vectors, found exactly."""
    return C.exact_cosine_pairs(rating_interactions(spark, tables_dir), COSINE_THRESHOLD)


def cosine_similar_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item pairs with cosine >= 0.5 over rater sets, found by min-wise LSH and verified exactly."""
    return C.cosine_similar_items(rating_interactions(spark, tables_dir), COSINE_THRESHOLD)


def run_cosine_similar_items(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Batch job: write the sorted pairs and return their score against curated pairs."""
    pairs = cosine_similar_items(spark, tables_dir)
    write_similar_pairs(pairs, out_path)
    written = spark.read.csv(out_path, schema="id_a long, id_b long, similarity double", sep=",",
                             ignoreLeadingWhiteSpace=True)
    return pair_precision_recall(written, normalize_curated_pairs(spark, tables_dir))


def cosine_precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact cosine >= 0.5 pairs scored against the curated pairs."""
    return pair_precision_recall(exact_cosine_pairs(spark, tables_dir),
                                 normalize_curated_pairs(spark, tables_dir))


def cosine_similar_items_from_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item pairs with viewer-vector cosine >= 0.5 in the viewing log (min-wise LSH, verified)."""
    return C.cosine_similar_items(view_interactions(spark, tables_dir), COSINE_THRESHOLD)


def cosine_search_recall_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall and candidate cost of both cosine searches against the exact cosine >= 0.5 pairs.

    One row per method: ``minhash`` (300 min-wise hashes in 150 bands of 2) and
    ``hyperplane`` (20 bits, 18 bit orders, beam 150). Shows how many true
    pairs each candidate generator reaches and how many candidates it checks.
    """
    inter = materialize(rating_interactions(spark, tables_dir))
    exact = materialize(J.with_set_sizes(J.cooccurrence_counts(inter), M.set_sizes(inter, M.ITEM, "n"))
                        .select("id_a", "id_b", C.cosine_of().alias("similarity"))
                        .where(F.col("similarity") >= COSINE_THRESHOLD).select("id_a", "id_b"))
    minhash = (J.lsh_candidates(J.lsh_bands(J.minhash_signatures(inter), 2)).select("id_a", "id_b", F.lit(True).alias("_cand"))
               .join(exact.withColumn("_true", F.lit(True)), ["id_a", "id_b"], "full_outer")
               .agg(F.lit("minhash").alias("method"), F.count("_true").alias("n_true"), F.count("_cand").alias("n_candidates"),
                    F.count_if(F.col("_cand") & F.col("_true")).alias("n_found")))
    signatures = materialize(C.hyperplane_signatures(inter, 20))
    # These candidates far outnumber the items: they are counted where they are found, and the exact pairs look up their distance.
    near = C.sorted_neighbour_candidates(signatures, 18, 150).agg(F.count(F.lit(1)).alias("n_candidates"))
    found = (C.gaps_of_pairs(exact, C.sorted_positions(signatures, 20, 18))
             .agg(F.count(F.lit(1)).alias("n_true"), F.count_if(F.col("gap") < 150).alias("n_found")))
    out = minhash.unionByName(near.crossJoin(found).withColumn("method", F.lit("hyperplane")))
    return out.select("method", "n_true", "n_candidates", "n_found",
                      F.try_divide(F.col("n_found").cast("double"), F.col("n_true").cast("double")).alias("recall"))


def run_update_minhash_signatures(spark: SparkSession, tables_dir: str, out_path: str,
                                  stored_path: str | None = None) -> DataFrame:
    """Batch job: fold the viewing log into a stored signature table and write the merged table.

    ``stored_path`` holds (item_id, signature) from an earlier run; without it
    the stored table is computed from the ratings. The merge is an element-wise
    minimum, so running it again over the same views writes the same table.
    """
    stored = spark.read.parquet(stored_path) if stored_path else minhash_signatures(spark, tables_dir)
    fresh = J.minhash_signatures(T.view_interactions(spark, tables_dir))
    J.merge_signatures(stored, fresh).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)
