"""Rating-prediction jobs: neighbourhood filtering, baselines and error reports.

Training rows are the rated rows of ``video_ratings`` whose whole
(user, item, rating) triple is absent from ``holdout_ratings``. A cell's
rating r(u, i) is the mean of its training rows; user and item means count
every training row. Every job predicts each distinct (user, item) target
once and joins the estimate back to all hold-out rows, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likewise.functions.stats import fold_out_of_range
from likewise.operators import matrix as M
from likewise.operators import minhash as J
from likewise.operators import neighbourhood as N
from likewise.operators.evaluation import METRIC_COLUMNS, error_metrics
from likewise.operators.pairs import mirror_edges, top_k_per_group
from likewise.sources import tables as T
from likewise.session import materialize
from likewise.sources.text_files import write_predictions

USER, ITEM = M.USER, M.ITEM
USER_MIN_OVERLAP = 6
ITEM_MIN_OVERLAP = 2
IMPUTE_MIN_WEIGHT = 0.9
IMPUTED_MIN_OVERLAP = 3
GATE_THRESHOLD = 0.5
GATE_HASHES = 186
GATE_ROWS_PER_BAND = 3
ITEM_GATES = ("all", "train", "none", "exact_all")


def train_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows (user_id, item_id, rating), a multiset."""
    return M.holdout_split(T.video_ratings(spark, tables_dir), T.holdout_ratings(spark, tables_dir))


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training split: rating rows not matched by a hold-out triple."""
    return train_rows(spark, tables_dir)


def user_rating_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training user: item -> cell rating map, distinct items and row count."""
    return M.rating_profiles(train_rows(spark, tables_dir), USER)


def item_rating_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training item: user -> cell rating map, distinct users and row count."""
    return M.rating_profiles(train_rows(spark, tables_dir), ITEM)


def user_mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean training rating and row count per user."""
    return M.mean_ratings(train_rows(spark, tables_dir), USER)


def item_mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean training rating and row count per item."""
    return M.mean_ratings(train_rows(spark, tables_dir), ITEM)


def leave_one_out_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training cell with the user's mean over their other cells."""
    cells = M.rating_cells(train_rows(spark, tables_dir))
    return M.leave_one_out_means(cells).select(USER, ITEM, F.col("r").alias("rating"), "loo_mean")


def cold_start_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out rows whose user, item or both have no training row."""
    train = train_rows(spark, tables_dir)
    test = T.holdout_ratings(spark, tables_dir)
    users = train.select(USER).distinct().withColumn("_wu", F.lit(True))
    items = train.select(ITEM).distinct().withColumn("_wi", F.lit(True))
    flagged = test.join(users, USER, "left").join(items, ITEM, "left")
    cu, ci = F.col("_wu").isNull(), F.col("_wi").isNull()
    return flagged.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(cu).cast("bigint").alias("n_cold_user"),
        F.count_if(ci).cast("bigint").alias("n_cold_item"),
        F.count_if(cu & ci).cast("bigint").alias("n_cold_both"),
        F.count_if(~cu & ~ci).cast("bigint").alias("n_warm"))


# User-based ----------------------------------------------------------------

def corated_user_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User pairs with at least six co-rated training items."""
    cells = materialize(M.rating_cells(train_rows(spark, tables_dir)))
    return N.corated_pairs(cells, USER, USER_MIN_OVERLAP)


def user_pearson_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson weight of every user pair with at least six co-rated items."""
    cells = materialize(M.rating_cells(train_rows(spark, tables_dir)))
    return N.pearson_weights(cells, USER, USER_MIN_OVERLAP)


def impute_from_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells copied from users correlated above 0.9, with the chosen donor."""
    cells = materialize(M.rating_cells(train_rows(spark, tables_dir)))
    weights = materialize(N.pearson_weights(cells, USER, USER_MIN_OVERLAP))
    return N.impute_from_neighbours(cells, weights, IMPUTE_MIN_WEIGHT)


def _attach(test: DataFrame, pred: DataFrame) -> DataFrame:
    """Hold-out rows (repeats kept) with their target's prediction."""
    return test.join(pred.select(USER, ITEM, "prediction", "n_neighbours"), [USER, ITEM], "left")


def stable_weights(cells: DataFrame, by: str, min_overlap: int) -> DataFrame:
    """Written Pearson weights rounded to 9 places, so that rounding noise decides nothing that compares them."""
    return materialize(N.pearson_weights(cells, by, min_overlap).withColumn("weight", F.round("weight", 9)))


def user_cf_predictions(spark: SparkSession, tables_dir: str, combine: str = "weighted") -> DataFrame:
    """Hold-out rows with user-based predictions and their neighbour counts."""
    train = train_rows(spark, tables_dir)
    test = T.holdout_ratings(spark, tables_dir)
    cells = materialize(M.rating_cells(train))
    weights = materialize(N.pearson_weights(cells, USER, USER_MIN_OVERLAP))
    pred = N.predict_user_based(cells, M.mean_ratings(train, USER), weights, test, combine)
    return _attach(test, pred)


def user_based_cf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-based Pearson prediction of every hold-out row (weighted neighbour deviations)."""
    return user_cf_predictions(spark, tables_dir, "weighted").select(USER, ITEM, "rating", "prediction")


def user_based_cf_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-based prediction where only the highest-id usable neighbour decides."""
    return user_cf_predictions(spark, tables_dir, "last").select(USER, ITEM, "rating", "prediction")


def user_based_cf_imputed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-based prediction after imputing cells from users correlated above 0.9.

    Weights are recomputed on the enlarged cells at overlap 3; neighbours'
    ratings and leave-one-out means come from the enlarged cells, the target
    user's mean from the observed training rows.
    """
    train = train_rows(spark, tables_dir)
    test = T.holdout_ratings(spark, tables_dir)
    cells = materialize(M.rating_cells(train))
    weights = materialize(N.pearson_weights(cells, USER, USER_MIN_OVERLAP))
    imputed = N.impute_from_neighbours(cells, weights, IMPUTE_MIN_WEIGHT)
    enlarged = materialize(N.enlarge_cells(cells, imputed))
    weights2 = materialize(N.pearson_weights(enlarged, USER, IMPUTED_MIN_OVERLAP))
    pred = N.predict_user_based(enlarged, M.mean_ratings(train, USER), weights2, test, "weighted",
                                loo_cells=M.leave_one_out_means(enlarged))
    return _attach(test, pred).select(USER, ITEM, "rating", "prediction")


def top_similar_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every user, the ``k`` most positively correlated other users."""
    weights = user_pearson_weights(spark, tables_dir).where(F.col("weight") > 0)
    both = mirror_edges(weights, "user_a", "user_b", USER, "neighbour_id", ("weight", "n_common"))
    top = top_k_per_group(both, USER, [F.col("weight").desc(), F.col("neighbour_id")], k,
                          spread_by="neighbour_id")
    return top.select(USER, F.col("rank").cast("int").alias("rank"), "neighbour_id", "weight", "n_common")


def recommend_items_user_cf(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every user, the ``k`` unrated items with the highest user-based estimate.

    Candidates are the items the user's neighbours rated (w != 0, known
    leave-one-out mean) and the user did not; each is scored with the same
    weighted estimate and fold as hold-out prediction.
    """
    train = train_rows(spark, tables_dir)
    cells = materialize(M.rating_cells(train))
    weights = materialize(N.pearson_weights(cells, USER, USER_MIN_OVERLAP))
    return N.recommend_user_based(cells, M.mean_ratings(train, USER), weights, k)


def fold_of(folds: int) -> F.Column:
    """(7u + 3i) mod ``folds`` of a row's user u and item i; remainders first, so that large ids don't overflow."""
    user, item = (F.pmod(c, F.lit(folds)) for c in (USER, ITEM))
    return F.pmod(user * 7 + item * 3, F.lit(folds)).cast("int")


def user_based_cf_cross_validated(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """Five-fold cross-validation of user-based prediction over the training cells.

    Cell (u, i) belongs to fold (7u + 3i) mod 5; each fold's method is rebuilt
    from training rows outside the fold and predicts the fold's cells.
    """
    train = train_rows(spark, tables_dir)
    train = train.withColumn("fold", fold_of(folds))
    per_fold = []
    for f in range(folds):
        fit = train.where(F.col("fold") != f).drop("fold")
        held = M.rating_cells(train.where(F.col("fold") == f).drop("fold"))
        cells = materialize(M.rating_cells(fit))
        weights = materialize(N.pearson_weights(cells, USER, USER_MIN_OVERLAP))
        pred = N.predict_user_based(cells, M.mean_ratings(fit, USER), weights, held, "weighted")
        scored = held.join(pred, [USER, ITEM], "left")
        per_fold.append(scored.agg(
            F.lit(f).alias("fold"),
            F.count(F.lit(1)).alias("n_targets"),
            F.count("prediction").alias("n_predicted"),
            F.count_if(F.col("n_neighbours") > 0).cast("bigint").alias("n_with_neighbour"),
            F.sqrt(F.avg((F.col("r") - F.col("prediction")) ** 2)).alias("rmse")))
    out = per_fold[0]
    for df in per_fold[1:]:
        out = out.unionByName(df)
    return out


# Item-based ----------------------------------------------------------------

def _gate_pairs(spark: SparkSession, tables_dir: str, train: DataFrame, gate: str) -> DataFrame | None:
    """Item pairs allowed to carry a weight: (item_a, item_b, jaccard), or None for no gate.

    ``all``: Jaccard >= 0.5 over all rating rows by 186 min-wise hashes in 62
    bands, each candidate verified exactly; ``exact_all``: the same set found
    exactly; ``train``: exact Jaccard over training raters only.
    """
    if gate == "none":
        return None
    if gate == "train":
        inter = M.interactions(train)
        found = J.exact_jaccard_pairs(inter, GATE_THRESHOLD)
    else:
        inter = M.interactions(T.rating_interactions(spark, tables_dir))
        if gate == "exact_all":
            found = J.exact_jaccard_pairs(inter, GATE_THRESHOLD)
        else:
            cand = J.lsh_candidates(J.lsh_bands(J.minhash_signatures(inter, GATE_HASHES), GATE_ROWS_PER_BAND))
            found = J.verify_jaccard(cand, inter, GATE_THRESHOLD)
    return found.select(F.col("id_a").alias("item_a"), F.col("id_b").alias("item_b"),
                        F.col("similarity").alias("jaccard"))


def item_weights(spark: SparkSession, tables_dir: str, train: DataFrame, cells: DataFrame,
                 gate: str) -> DataFrame:
    """Item Pearson weights (item_a, item_b, n_common, weight[, jaccard]) under a gate."""
    if gate not in ITEM_GATES:
        raise ValueError(f"gate must be one of {ITEM_GATES}")
    pairs = _gate_pairs(spark, tables_dir, train, gate)
    if pairs is None:
        return N.pearson_weights(cells, ITEM, ITEM_MIN_OVERLAP)
    pairs = materialize(pairs)
    w = N.pearson_for_pairs(cells, pairs, ITEM_MIN_OVERLAP)
    return w.join(pairs, ["item_a", "item_b"])


def corated_item_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item pairs with at least two common training raters."""
    cells = materialize(M.rating_cells(train_rows(spark, tables_dir)))
    return N.corated_pairs(cells, ITEM, ITEM_MIN_OVERLAP)


def item_pearson_weights_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson weight of every item pair with at least two common training raters."""
    train = train_rows(spark, tables_dir)
    return item_weights(spark, tables_dir, train, materialize(M.rating_cells(train)), "none")


def item_pearson_weights_gated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item Pearson weights only for pairs whose full rater sets have Jaccard >= 0.5."""
    train = train_rows(spark, tables_dir)
    w = item_weights(spark, tables_dir, train, M.rating_cells(train), "exact_all")
    return w.select("item_a", "item_b", "n_common", "jaccard", "weight")


def item_cf_predictions(spark: SparkSession, tables_dir: str, gate: str = "all",
                        combine: str = "weighted") -> DataFrame:
    """Hold-out rows with item-based predictions and their neighbour counts."""
    train = train_rows(spark, tables_dir)
    test = T.holdout_ratings(spark, tables_dir)
    cells = materialize(M.rating_cells(train))
    weights = materialize(item_weights(spark, tables_dir, train, cells, gate))
    pred = N.predict_item_based(cells, M.mean_ratings(train, ITEM), weights, test, combine)
    return _attach(test, pred)


def item_based_cf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item-based prediction over neighbours gated by rater-set Jaccard >= 0.5 (min-wise LSH)."""
    return item_cf_predictions(spark, tables_dir, "all").select(USER, ITEM, "rating", "prediction")


def item_based_cf_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item-based prediction where only the highest-id usable neighbour item decides."""
    return item_cf_predictions(spark, tables_dir, "all", "last").select(USER, ITEM, "rating", "prediction")


def item_based_cf_ungated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item-based prediction with weights over all item pairs, no similarity gate."""
    return item_cf_predictions(spark, tables_dir, "none").select(USER, ITEM, "rating", "prediction")


def item_based_cf_train_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item-based prediction whose gate uses training raters only (no hold-out leak)."""
    return item_cf_predictions(spark, tables_dir, "train").select(USER, ITEM, "rating", "prediction")


# Baselines and reports -----------------------------------------------------

def _baseline_predictions(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    train = train_rows(spark, tables_dir)
    test = T.holdout_ratings(spark, tables_dir)
    if kind == "user_mean":
        m = M.mean_ratings(train, USER).select(USER, F.col("mean_rating").alias("prediction"))
        return test.join(m, USER, "left")
    if kind == "item_mean":
        m = M.mean_ratings(train, ITEM).select(ITEM, F.col("mean_rating").alias("prediction"))
        return test.join(m, ITEM, "left")
    g = M.global_mean(train).select(F.col("global_mean").alias("prediction"))
    return test.crossJoin(F.broadcast(g))


def baseline_user_mean_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error metrics of predicting each hold-out rating by the user's training mean."""
    return error_metrics(_baseline_predictions(spark, tables_dir, "user_mean"))


def baseline_item_mean_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error metrics of predicting each hold-out rating by the item's training mean."""
    return error_metrics(_baseline_predictions(spark, tables_dir, "item_mean"))


def global_mean_baseline_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error metrics of predicting every hold-out rating by the mean of all training rows."""
    return error_metrics(_baseline_predictions(spark, tables_dir, "global_mean"))


def prediction_report(scored: DataFrame) -> DataFrame:
    """Metrics of hold-out rows with ``prediction`` and ``n_neighbours``: errors plus neighbour use."""
    m = error_metrics(scored)
    nb = scored.agg(F.count_if(F.col("n_neighbours") > 0).cast("bigint").alias("n_with_neighbour"))
    return nb.crossJoin(m)


def method_comparison_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbourhood predictors and mean baselines scored on the same hold-out rows."""
    rows = []
    for name, kind in (("user_mean", "user_mean"), ("item_mean", "item_mean")):
        m = error_metrics(_baseline_predictions(spark, tables_dir, kind))
        rows.append(m.select(F.lit(name).alias("method"), F.lit(None).cast("bigint").alias("n_with_neighbour"),
                             *METRIC_COLUMNS))
    train, test = train_rows(spark, tables_dir), T.holdout_ratings(spark, tables_dir)
    cells = materialize(M.rating_cells(train))
    weights = materialize(N.pearson_weights(cells, USER, USER_MIN_OVERLAP))
    user_cf = {c: _attach(test, N.predict_user_based(cells, M.mean_ratings(train, USER), weights, test, c)) for c in N.COMBINE_MODES}
    methods = (("user_cf", user_cf["weighted"]), ("user_cf_last", user_cf["last"]),
               ("item_cf_ungated", item_cf_predictions(spark, tables_dir, "none")),
               ("item_cf_train_gate", item_cf_predictions(spark, tables_dir, "train")))
    for name, scored in methods:
        rows.append(prediction_report(scored).select(F.lit(name).alias("method"), "n_with_neighbour",
                                                     *METRIC_COLUMNS))
    out = rows[0]
    for df in rows[1:]:
        out = out.unionByName(df)
    return out


def _size_bucket(n: F.Column) -> F.Column:
    return (F.when(n.isNull() | (n == 0), F.lit("0"))
            .when(n < 10, F.lit("1-9"))
            .when(n < 100, F.lit("10-99"))
            .when(n < 1000, F.lit("100-999"))
            .otherwise(F.lit("1000+")))


def _bucket_rmse(scored: DataFrame, bucket: str) -> DataFrame:
    err = F.col("rating") - F.col("prediction")
    return scored.groupBy(bucket).agg(F.count(F.lit(1)).alias("n_rows"),
                                      F.count("prediction").alias("n_scored"),
                                      F.sqrt(F.avg(err * err)).alias("rmse"))


def rmse_by_item_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-based error by the target item's number of training rows."""
    scored = user_cf_predictions(spark, tables_dir)
    counts = M.mean_ratings(train_rows(spark, tables_dir), ITEM).select(ITEM, "n_rows")
    b = scored.join(counts, ITEM, "left").withColumn("bucket", _size_bucket(F.col("n_rows")))
    return _bucket_rmse(b, "bucket")


def rmse_by_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-based error by the target user's number of training rows."""
    scored = user_cf_predictions(spark, tables_dir)
    counts = M.mean_ratings(train_rows(spark, tables_dir), USER).select(USER, "n_rows")
    b = scored.join(counts, USER, "left").withColumn("bucket", _size_bucket(F.col("n_rows")))
    return _bucket_rmse(b, "bucket")


def rmse_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-based error per genre of the target title ('unknown' without genres)."""
    scored = user_cf_predictions(spark, tables_dir)
    genres = T.titles(spark, tables_dir, ("item_id", "genres"))
    g = scored.join(genres, ITEM, "left")
    g = g.withColumn("genre", F.explode(
        F.when(F.size(F.coalesce(F.array_distinct("genres"), F.array())) > 0, F.array_distinct("genres"))
        .otherwise(F.array(F.lit("unknown")))))
    return _bucket_rmse(g, "genre")


# Batch jobs that write and report ------------------------------------------

def run_prediction_job(predictions: DataFrame, out_path: str) -> DataFrame:
    """Write ``user, item, prediction`` lines sorted by (user, item) and return the metrics row."""
    write_predictions(predictions.where(F.col("prediction").isNotNull()), out_path)
    return error_metrics(predictions)


def run_user_based_cf(spark: SparkSession, tables_dir: str, out_path: str, combine: str = "weighted") -> DataFrame:
    """Batch job: write sorted ``user, item, prediction`` lines and return one report row.

    The report has n_test, n_scored, rmse, the five error buckets and
    n_correlated_pairs, the number of user pairs that carry a weight.
    """
    train = train_rows(spark, tables_dir)
    test = T.holdout_ratings(spark, tables_dir)
    cells = materialize(M.rating_cells(train))
    weights = materialize(N.pearson_weights(cells, USER, USER_MIN_OVERLAP))
    pred = N.predict_user_based(cells, M.mean_ratings(train, USER), weights, test, combine)
    scored = materialize(_attach(test, pred))
    write_predictions(scored.where(F.col("prediction").isNotNull()), out_path)
    pairs = weights.agg(F.count(F.lit(1)).alias("n_correlated_pairs"))
    return error_metrics(scored).crossJoin(pairs)


def run_item_based_cf(spark: SparkSession, tables_dir: str, out_path: str, gate: str = "all",
                      combine: str = "weighted") -> DataFrame:
    """Batch job: write sorted item-based prediction lines and return one report row."""
    scored = materialize(item_cf_predictions(spark, tables_dir, gate, combine))
    write_predictions(scored.where(F.col("prediction").isNotNull()), out_path)
    return error_metrics(scored)
