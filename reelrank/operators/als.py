"""Collaborative filtering with ALS: repeatable splits, fitting, scoring and
error reports."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.factors import recommend
from reelrank.operators.joins import bounded_broadcast
from reelrank.plans.common import materialize
from reelrank.session import ensure_checkpoint_dir

DEFAULT_SEED = 42
RECOMMEND_K = 30
# Spark's ALS defaults, which the jobs use: rank 10, 10 iterations, 0.1.
ALS_RANK = 10
ALS_ITERATIONS = 10
ALS_REG = 0.1
# Lighter regularisation for the in-sample error check.
LIGHT_REG = 0.01
# Epoch seconds of 2017-01-01 00:00 UTC: earlier ratings train, later are scored.
CUTOFF_2017 = 1483228800

HOLDOUT_WEIGHTS = (0.7, 0.2, 0.1)
CURVE_WEIGHTS = (0.8, 0.15, 0.05)
SPLIT_NAMES = ("train", "validation", "test")
RATING_COLUMNS = ("idx_user", "idx_movie", "rating", "time")

_UNIT = float(2 ** 53)


def uniform(seed: int, cols: Sequence[str] = RATING_COLUMNS) -> F.Column:
    """A repeatable number in [0, 1) from a row's values and a seed.

    It depends only on the row, not on partitioning, so a split is the same on
    any cluster layout (identical repeated rows share it).
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_UNIT)


def split_ratings(ratings: DataFrame, weights: Sequence[float] = CURVE_WEIGHTS,
                  seed: int = DEFAULT_SEED, names: Sequence[str] = SPLIT_NAMES) -> DataFrame:
    """Label every row with a split in the given proportions, repeatably."""
    total = float(sum(weights))
    u = uniform(seed)
    label = None
    edge = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        edge += w / total
        label = (F.when(u < edge, F.lit(name)) if label is None
                 else label.when(u < edge, F.lit(name)))
    label = label.otherwise(F.lit(names[-1])) if label is not None else F.lit(names[-1])
    return ratings.withColumn("split", label)


def observations(ratings: DataFrame) -> DataFrame:
    """Rows with a rating; repeats stay separate observations."""
    return ratings.where(F.col("rating").isNotNull())


def subset_ids(seed: int = DEFAULT_SEED) -> Column:
    """The subsets 1-8 that a training row belongs to: 1-3 are disjoint (1/8, 2/8,
    3/8), 4-7 independent samples of k/8, and 8 is the whole set."""
    u = uniform(seed + 1)
    member = [u < 1 / 8, (u >= 1 / 8) & (u < 3 / 8), (u >= 3 / 8) & (u < 6 / 8)]
    member += [uniform(seed + k) < k / 8 for k in range(4, 8)]
    member += [F.lit(True)]
    ids = F.array(*[F.when(m, F.lit(i + 1)) for i, m in enumerate(member)])
    return F.filter(ids, lambda x: x.isNotNull())


def training_subsets(train: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One row per training row and subset that it belongs to."""
    return train.select(F.explode(subset_ids(seed)).alias("subset"), *RATING_COLUMNS)


# Spark's default block count, kept as the floor.
MIN_ALS_BLOCKS = 10
# One task sorts a block and takes about 90 bytes a rating for it; more blocks send the vectors to more places.
RATINGS_PER_BLOCK = 20_000_000


def als_blocks(ratings: int, parallelism: int) -> int:
    """Blocks for all cores, and enough of them to keep each one at a bounded size."""
    return max(MIN_ALS_BLOCKS, parallelism, math.ceil(ratings / RATINGS_PER_BLOCK))


def _als(rank: int, max_iter: int, reg: float, seed: int, blocks: int) -> ALS:
    return ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed,
               userCol="idx_user", itemCol="idx_movie", ratingCol="rating",
               implicitPrefs=False, coldStartStrategy="drop",
               numUserBlocks=blocks, numItemBlocks=blocks)


def fit_als(obs: DataFrame, rank: int = ALS_RANK, max_iter: int = ALS_ITERATIONS,
            reg: float = ALS_REG, seed: int = DEFAULT_SEED, blocks: int | None = None) -> ALSModel:
    """Explicit-feedback ALS on (idx_user, idx_movie, rating); ids fit 32 bits.

    Each iteration works block by block, so the user and item block counts
    bound its parallelism and one task's memory; by default they follow the
    cluster's parallelism and the number of ratings (``als_blocks``).  Factor
    lineage is checkpointed to the shared folder every 10 iterations.
    """
    spark = obs.sparkSession
    ensure_checkpoint_dir(spark)
    n_blocks = blocks or als_blocks(obs.count(), spark.sparkContext.defaultParallelism)
    data = obs.select(F.col("idx_user").cast("int").alias("idx_user"),
                      F.col("idx_movie").cast("int").alias("idx_movie"),
                      F.col("rating").cast("float").alias("rating"))
    return _als(rank, max_iter, reg, seed, n_blocks).fit(data)


# Bounds of a table of vectors that every executor can hold: as text, vectors take about twice their size.
VECTOR_ROWS = 4_000_000
VECTOR_TEXT_BYTES = 512 << 20


def predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Score (user, item) rows; rows with an unknown user or item are dropped.

    The vectors go to the rows, which are many more, so the rows stay in place.
    """
    users, items = (bounded_broadcast(v, VECTOR_ROWS, VECTOR_TEXT_BYTES) for v in (
        user_vectors(model).withColumnRenamed("vector", "user_vector"),
        item_vectors(model).withColumnRenamed("vector", "item_vector")))
    score = sum((F.col("user_vector")[i] * F.col("item_vector")[i] for i in range(model.rank)), F.lit(0.0).cast("float"))
    return (pairs.join(users, "idx_user").join(items, "idx_movie")
            .select(*pairs.columns, score.alias("prediction")))


def item_vectors(model: ALSModel) -> DataFrame:
    return model.itemFactors.select(F.col("id").cast("bigint").alias("idx_movie"), F.col("features").alias("vector"))


def user_vectors(model: ALSModel) -> DataFrame:
    return model.userFactors.select(F.col("id").cast("bigint").alias("idx_user"), F.col("features").alias("vector"))


def recommend_for_users(model: ALSModel, k: int = RECOMMEND_K) -> DataFrame:
    """Each user's ``k`` highest-scoring items (ties by idx_movie), with rank.

    Already-rated items are not excluded and scores are not clipped.
    """
    return recommend(user_vectors(model), item_vectors(model), k)


def error_metrics(scored: DataFrame, label: str = "rating",
                  prediction: str = "prediction") -> DataFrame:
    """n, mse, rmse, mae of ``prediction`` against ``label`` in one aggregate."""
    e = F.col(label) - F.col(prediction)
    return (scored.agg(F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"),
                       F.avg(F.abs(e)).alias("mae"))
            .select("n", "mse", F.sqrt("mse").alias("rmse"), "mae"))


def grouped_errors(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    e = F.col("rating") - F.col("prediction")
    return scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                   F.sqrt(F.avg(e * e)).alias("rmse"),
                                   F.avg(F.abs(e)).alias("mae"))


def join_predictions(actual: DataFrame, predicted: DataFrame) -> DataFrame:
    """Each actual rating paired with the prediction for the same user and item."""
    return actual.join(predicted, ["idx_user", "idx_movie"], "inner").select(
        "idx_user", "idx_movie", "rating", "time", "prediction")


def predict_ratings(ratings: DataFrame, cutoff: int = CUTOFF_2017,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit on ratings before ``cutoff``; score the distinct later pairs."""
    model = fit_als(observations(ratings).where(F.col("time") < cutoff), seed=seed)
    pairs = ratings.where(F.col("time") >= cutoff).select("idx_user", "idx_movie").distinct()
    return predict(model, pairs).select("idx_user", "idx_movie",
                                        F.col("prediction").cast("float").alias("prediction"))


def holdout_report(ratings: DataFrame, weights: Sequence[float] = HOLDOUT_WEIGHTS,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit on the first split; RMSE on all three, scored in one pass."""
    labelled = materialize(split_ratings(observations(ratings), weights, seed))
    model = fit_als(labelled.where(F.col("split") == SPLIT_NAMES[0]), seed=seed)
    scored = predict(model, labelled)
    return grouped_errors(scored, ["split"]).select("split", "n", "rmse")


def learning_curve(ratings: DataFrame, seed: int = DEFAULT_SEED,
                   fractions: Sequence[int] = tuple(range(2, 9))) -> DataFrame:
    """RMSE and MAE on train, validation and test as training grows in eighths."""
    # One written copy of the rows; each names the subsets it is in.
    labelled = materialize(split_ratings(observations(ratings), CURVE_WEIGHTS, seed)
                           .withColumn("subsets", subset_ids(seed)))
    train = labelled.where(F.col("split") == "train").drop("split")
    held = labelled.where(F.col("split") != "train").drop("subsets")
    parts = []
    for f in fractions:
        subset = train.where(F.array_contains("subsets", f)).drop("subsets")
        model = fit_als(subset, seed=seed)
        rows = subset.withColumn("split", F.lit("train")).unionByName(held)
        parts.append(grouped_errors(predict(model, rows), ["split"])
                     .withColumn("fraction", F.lit(f).cast("int")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("fraction", "split", "n", "rmse", "mae")


# Settings that are compared: iterations and regularisation.
TUNED = tuple((iterations, reg) for iterations in (5, 10) for reg in (0.01, 0.1))


def compare_settings(ratings: DataFrame, settings: Sequence[tuple[int, float]] = TUNED,
                     weights: Sequence[float] = HOLDOUT_WEIGHTS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Held-out errors of each setting: iterations, regularisation, validation_rmse, test_rmse, chosen.

    All settings are fitted on the same part.  The lowest validation error is
    chosen, then fewer iterations, then more regularisation.
    """
    labelled = materialize(split_ratings(observations(ratings), weights, seed))
    train, held = (labelled.where(F.col("split") == "train"), labelled.where(F.col("split") != "train"))
    rows = []
    for iterations, reg in settings:
        model = fit_als(train, max_iter=iterations, reg=reg, seed=seed)
        errors = {r["split"]: r["rmse"] for r in grouped_errors(predict(model, held), ["split"]).collect()}
        rows.append((iterations, reg, errors.get("validation"), errors.get("test")))
    best = min(rows, key=lambda r: (r[2] is None, r[2], r[0], -r[1]))
    return ratings.sparkSession.createDataFrame(
        [(*row, row is best) for row in rows],
        "iterations int, regularisation double, validation_rmse double, test_rmse double, chosen boolean")


def training_mse(ratings: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """In-sample mean squared error of a lightly regularised fit."""
    obs = observations(ratings)
    model = fit_als(obs, reg=LIGHT_REG, seed=seed)
    return error_metrics(predict(model, obs)).select("n", "mse")
