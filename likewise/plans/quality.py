"""How good the predictors are together, as ranked lists, and beyond chance."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likewise.operators import matrix as M
from likewise.operators import neighbourhood as N
from likewise.operators.ranking import with_rank
from likewise.plans import factorization as FAC
from likewise.plans import prediction as P
from likewise.session import materialize
from likewise.sources import tables as T

USER, ITEM = M.USER, M.ITEM
INPUTS = ("user_cf", "item_cf", "factors")
LISTS = ("popular", "user_cf", "als")
LIST_LENGTH = 10
LIKED = 4.0
DRAWS = 2000


# Blending ------------------------------------------------------------------

def blend_weights(rows: DataFrame, inputs: tuple[str, ...] = INPUTS) -> DataFrame:
    """(fold, c0, c1, ...): for each fold, the least-squares weights of ``inputs`` over the other fold's rows.

    ``rows`` has fold (0 or 1), rating and the inputs. Means and covariances are all that reaches the
    driver. When inputs depend on each other, the smallest weights that do are taken; an empty
    other fold gives no row.
    """
    columns = [*inputs, "rating"]
    stats = rows.groupBy("fold").agg(*[F.avg(c).alias(c) for c in columns],
                                     *[F.covar_pop(a, b).alias(f"{a}*{b}") for a in inputs for b in columns]).collect()
    weights = []
    for row in stats:
        spread = np.array([[row[f"{a}*{b}"] for b in inputs] for a in inputs])
        slopes = np.linalg.pinv(spread, rcond=1e-10, hermitian=True) @ [row[f"{a}*rating"] for a in inputs]
        weights.append((1 - row["fold"], float(row["rating"] - slopes @ [row[a] for a in inputs]), *map(float, slopes)))
    names = ", ".join(f"c{i} double" for i in range(len(inputs) + 1))
    return rows.sparkSession.createDataFrame(weights, f"fold int, {names}")


def blend_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out rows whose user and item are both known, with their fold and the three predictors' estimates."""
    model, train = FAC.fit(spark, tables_dir)
    test = T.holdout_ratings(spark, tables_dir)
    rows = test.join(train.select(USER).distinct(), USER, "left_semi").join(train.select(ITEM).distinct(), ITEM, "left_semi")
    cells = materialize(M.rating_cells(train))
    item_weights = materialize(P.item_weights(spark, tables_dir, train, cells, "train"))
    found = {
        "user_cf": N.predict_user_based(cells, M.mean_ratings(train, USER), materialize(N.pearson_weights(cells, USER, P.USER_MIN_OVERLAP)), rows),
        "item_cf": N.predict_item_based(cells, M.mean_ratings(train, ITEM), item_weights, rows),
        "factors": model.predict(rows.select(USER, ITEM).distinct()).withColumnRenamed("raw_score", "prediction")}
    for name, predicted in found.items():
        rows = rows.join(predicted.select(USER, ITEM, F.col("prediction").alias(name)), [USER, ITEM], "left")
    fold = (F.pmod(USER, F.lit(2)) != F.pmod(ITEM, F.lit(2))).cast("int")
    return materialize(rows.select(USER, ITEM, "rating", fold.alias("fold"), *INPUTS))


def blend(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """``rows`` with ``prediction``, the blend by their own fold's weights; null where there are none."""
    total = F.col("c0") + sum(F.col(f"c{i}") * F.col(name) for i, name in enumerate(INPUTS, 1))
    return rows.join(F.broadcast(weights), "fold", "left").select(USER, ITEM, "rating", "fold", *INPUTS, total.alias("prediction"))


def blended_rating_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out rows with one rating predicted from all three predictors, by weights learned on the other half."""
    rows = blend_inputs(spark, tables_dir)
    return blend(rows, blend_weights(rows))


def run_blended_rating_predictions(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Batch job: write ``weights`` and ``predictions``; return the RMSE of the blend and of each input over the same rows."""
    rows = blend_inputs(spark, tables_dir)
    blend_weights(rows).write.parquet(f"{out_path}/weights")
    blend(rows, spark.read.parquet(f"{out_path}/weights")).write.parquet(f"{out_path}/predictions")
    done = spark.read.parquet(f"{out_path}/predictions").where("prediction is not null")
    return done.agg(F.count(F.lit(1)).alias("n_rows"),
                    *[F.sqrt(F.avg((F.col("rating") - F.col(c)) ** 2)).alias(f"{c}_rmse") for c in ("prediction", *INPUTS)])


# Ranked lists ----------------------------------------------------------------

def popular_ranks(train_cells: DataFrame, wanted: DataFrame) -> DataFrame:
    """(user_id, rank) of each ``wanted`` (user_id, item_id) in the user's list of most popular items not yet rated.

    An item moves up by one place for every more popular item that the user rated, so no user needs a
    list of their own. Items without a rating have no place.
    """
    popular = with_rank(train_cells.groupBy(ITEM).agg(F.count(F.lit(1)).alias("n")), [F.desc("n"), F.asc(ITEM)], "place").select(ITEM, "place")
    rated = train_cells.select(USER, ITEM).join(popular, ITEM).select(USER, F.col("place").alias("rated_place"))
    placed = wanted.join(popular, ITEM)
    ahead = (placed.join(rated, USER).where("rated_place < place").groupBy(USER, ITEM).agg(F.count(F.lit(1)).alias("ahead")))
    return (placed.join(ahead, [USER, ITEM], "left")
            .select(USER, (F.col("place") - F.coalesce("ahead", F.lit(0))).cast("int").alias("rank")))


def ranking_scores(relevant: DataFrame, hits: dict[str, DataFrame], length: int = LIST_LENGTH) -> DataFrame:
    """One row for each k up to ``length``: n_users, n_relevant, and hits and mean NDCG of every list.

    ``relevant`` has each user's relevant items once, ``hits`` for each list the places
    (user_id, rank) at which it has one of them.
    """
    ideal = np.cumsum([1 / math.log2(r + 1) for r in range(1, length + 1)]).tolist()
    per_user = relevant.groupBy(USER).agg(F.count(F.lit(1)).alias("n"))
    out = (per_user.agg(F.count(F.lit(1)).alias("n_users"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_relevant"))
           .select(F.explode(F.sequence(F.lit(1), F.lit(length))).alias("k"), "n_users", "n_relevant"))
    for name, found in hits.items():
        best = F.get(F.array(*map(F.lit, ideal)), F.least(F.col("k"), F.col("n")).cast("int") - 1)
        scores = (found.where(F.col("rank") <= length).join(per_user, USER)
                  .withColumn("k", F.explode(F.sequence("rank", F.lit(length)))).groupBy("k")
                  .agg(F.count(F.lit(1)).alias("hits"), F.sum(1 / F.log2(F.col("rank") + 1) / best).alias("gain")))
        out = (out.join(scores, "k", "left").withColumn(f"{name}_hits", F.coalesce("hits", F.lit(0)))
               .withColumn(f"{name}_ndcg", F.try_divide(F.coalesce("gain", F.lit(0.0)), F.col("n_users"))).drop("hits", "gain"))
    return out


def recommendation_ranking_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many held-out liked items three kinds of recommendation lists rank among their first 1 to 10."""
    model, train = FAC.fit(spark, tables_dir)
    cells = materialize(M.rating_cells(train))
    liked = T.holdout_ratings(spark, tables_dir).where(F.col("rating") >= LIKED).select(USER, ITEM).distinct()
    relevant = materialize(liked.join(cells, [USER, ITEM], "left_anti").join(cells.select(USER).distinct(), USER, "left_semi"))
    # Only users with something to find need lists.
    own = train.join(relevant.select(USER).distinct(), USER, "left_semi")
    lists = {"user_cf": N.recommend_user_based(cells, M.mean_ratings(own, USER), P.stable_weights(cells, USER, P.USER_MIN_OVERLAP), LIST_LENGTH, 9),
             "als": model.recommend(own, LIST_LENGTH)}
    hits = {"popular": popular_ranks(cells, relevant)}
    hits |= {name: found.join(relevant, [USER, ITEM]).select(USER, "rank") for name, found in lists.items()}
    return ranking_scores(relevant, hits)


# Intervals -------------------------------------------------------------------

def poisson_weights(users: np.ndarray, draws: int) -> np.ndarray:
    """How often each draw takes each user: Poisson numbers with mean 1 that depend on the id and the draw alone."""
    with np.errstate(over="ignore"):
        x = users.astype(np.int64).view(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(1, draws + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    share = (x ^ (x >> np.uint64(31))) / 2.0**64
    return np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]), share)


def error_intervals(scored: DataFrame, methods: list[str], base: str, draws: int = DRAWS) -> DataFrame:
    """RMSE of each method and its lead over ``base``, with 95% intervals over users drawn with replacement.

    ``scored`` has user_id, rating and one column of estimates for each method. A user's rows are
    drawn together. Every draw takes a user as often as a hash of id and draw says, so all draws are
    sums of one pass and come out the same for any order and partitioning.
    """
    def errors(name: str, where: F.Column) -> list[F.Column]:
        return [F.count_if(where), F.coalesce(F.sum(F.when(where, (F.col("rating") - F.col(name)) ** 2)), F.lit(0.0))]

    stats = []
    for m in methods:
        own, both = F.col(m).isNotNull(), F.col(m).isNotNull() & F.col(base).isNotNull()
        stats.append(F.array(*[c.cast("double") for c in [*errors(m, own), *errors(m, both), errors(base, both)[1]]]))
    per_user = scored.groupBy(USER).agg(F.flatten(F.array(*stats)).alias("stats"))
    width = 5 * len(methods)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((draws + 1, width))
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                stats = np.stack(part["stats"].to_numpy())
                total[0] += stats.sum(axis=0)
                total[1:] += poisson_weights(part[USER].to_numpy(), draws).T @ stats
        yield pd.DataFrame({"draw": np.arange(draws + 1), "stats": list(total)})

    sums = (per_user.mapInPandas(draw, "draw int, stats array<double>").groupBy("draw")
            .agg(F.array(*[F.sum(F.get("stats", F.lit(i))) for i in range(width)]).alias("stats")))
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("method"), *[F.get("stats", F.lit(5 * i + j)).alias(c) for j, c in enumerate(
        ("n", "sse", "n_both", "sse_both", "sse_base"))]) for i, m in enumerate(methods)])).alias("m")
    figures = sums.select("draw", each).select(
        "draw", "m.method", F.sqrt(F.try_divide("m.sse", "m.n")).alias("rmse"),
        (F.sqrt(F.try_divide("m.sse_base", "m.n_both")) - F.sqrt(F.try_divide("m.sse_both", "m.n_both"))).alias("gain"))
    drawn = F.col("draw") > 0
    bounds = figures.groupBy("method").agg(*[c for name in ("rmse", "gain") for c in (
        F.max(F.when(~drawn, F.col(name))).alias(name), F.percentile(F.when(drawn, F.col(name)), F.lit(0.025)).alias(f"{name}_low"),
        F.percentile(F.when(drawn, F.col(name)), F.lit(0.975)).alias(f"{name}_high"))])
    users = (scored.agg(*[F.count_distinct(F.when(F.col(m).isNotNull(), F.col(USER))).alias(m) for m in methods])
             .select(F.explode(F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).alias("n_users")) for m in methods])).alias("m")).select("m.*"))
    return users.join(bounds, "method", "left").select("method", "n_users", "rmse", "rmse_low", "rmse_high", "gain", "gain_low", "gain_high")


def prediction_error_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How certain each predictor's RMSE is, and whether its lead over the plain user mean is more than chance."""
    train, scored = P.train_rows(spark, tables_dir), T.holdout_ratings(spark, tables_dir)
    test, cells = scored, materialize(M.rating_cells(train))
    means = {by: M.mean_ratings(train, by) for by in (USER, ITEM)}
    users = P.stable_weights(cells, USER, P.USER_MIN_OVERLAP)
    gated = materialize(P.item_weights(spark, tables_dir, train, cells, "train").withColumn("weight", F.round("weight", 9)))
    found = {"user_cf": N.predict_user_based(cells, means[USER], users, test),
             "user_cf_last": N.predict_user_based(cells, means[USER], users, test, "last"),
             "item_cf_ungated": N.predict_item_based(cells, means[ITEM], P.stable_weights(cells, ITEM, P.ITEM_MIN_OVERLAP), test),
             "item_cf_train_gate": N.predict_item_based(cells, means[ITEM], gated, test)}
    for name, by in (("user_mean", USER), ("item_mean", ITEM)):
        scored = scored.join(means[by].select(by, F.col("mean_rating").alias(name)), by, "left")
    for name, predicted in found.items():
        scored = scored.join(predicted.select(USER, ITEM, F.col("prediction").alias(name)), [USER, ITEM], "left")
    return error_intervals(materialize(scored), ["user_mean", "item_mean", *found], "user_mean")
