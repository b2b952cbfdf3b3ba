"""Jobs for item similarity and collaborative filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import als
from reelrank.operators import similarity as sim
from reelrank.operators.events import VALID_EVENTS_SQL, valid_events
from reelrank.operators.factors import fold_in, recommend
from reelrank.operators.recency import collect_ranked
from reelrank.plans.common import materialize, spread, store
from reelrank.sinks.tables import publish_replace, publish_upsert, read_published
from reelrank.sources import tables as t


def item_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.item_terms(spread(t.movies(spark, data_dir)))


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.tfidf_weights(spread(t.movies(spark, data_dir))).select("idx", "term", "weight")


def cosine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.cosine_pairs(spread(t.movies(spark, data_dir)))


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-28 similar items; replaces the similarity table with one list per
    movie_id of (neighbour movie_id, score) in rank order.  A repeated movie_id
    publishes the list of its greatest idx."""
    movies = t.movies(spark, data_dir)
    top = materialize(sim.similar_items(spread(movies)))
    ids = movies.select(F.col("idx").alias("neighbour_idx"), F.col("movie_id").alias("neighbour_id"))
    latest = movies.groupBy("movie_id").agg(F.max("idx").alias("idx"))
    named = top.join(ids, "neighbour_idx").join(latest, "idx")
    lists = collect_ranked(named, "movie_id", "neighbours", ("rank", "neighbour_id", "score"))
    every = latest.select("movie_id").join(lists, "movie_id", "left")  # an empty list where nothing is similar
    publish_replace(every.withColumn("neighbours", F.coalesce("neighbours", F.array().cast(lists.schema["neighbours"].dataType))),
                    "similar_items", store(spark))
    return top


def similar_items_by_movie_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the published similarity lists and read them back as rows."""
    similar_items(spark, data_dir)
    return (read_published(spark, "similar_items").select("movie_id", F.explode("neighbours").alias("n"))
            .select("movie_id", "n.neighbour_id", "n.score", "n.rank"))


def because_you_liked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggestions from each user's last five-star rating; replaces the table of that name."""
    similar = materialize(sim.similar_items(spread(t.movies(spark, data_dir))))
    rows = materialize(sim.because_you_liked(t.ratings(spark, data_dir), similar))
    publish_replace(collect_ranked(rows, "idx_user", "items", ("rank", "idx_movie", "score")),
                    "because_you_liked", store(spark))
    return rows


def _lists(recs: DataFrame) -> DataFrame:
    return collect_ranked(recs, "idx_user", "items", ("rank", "idx_movie", "score"))


def _publish_recommendations(spark: SparkSession, ratings: DataFrame, settings: dict | None = None) -> DataFrame:
    """Fit on all ratings and replace the published suggestions, item vectors and user count."""
    model = als.fit_als(als.observations(ratings), **(settings or {}))
    recs = materialize(als.recommend_for_users(model))
    publish_replace(als.item_vectors(model), "item_vectors", store(spark))
    published = publish_replace(_lists(recs), "recommendations", store(spark))
    publish_replace(published.agg(F.count(F.lit(1)).alias("users")), "recommended_users", store(spark))
    return recs


def als_recommendations(spark: SparkSession, data_dir: str, tuned: bool = False, rated: int | None = None) -> DataFrame:
    """Top-30 ALS items per user; replaces the recommendations table with one
    list per user and records how many users were recommended.

    With ``tuned``, the settings that ``tune_recommendations`` chose are used.
    ``rated`` is the number of ratings with a value; if unknown, they are counted.
    """
    settings = {} if rated is None else {"blocks": als.als_blocks(rated, spark.sparkContext.defaultParallelism)}
    if tuned:
        chosen = read_published(spark, "recommendation_settings").first()
        settings |= {"max_iter": chosen["iterations"], "reg": chosen["regularisation"]}
    return _publish_recommendations(spark, t.ratings(spark, data_dir), settings)


def refit_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggestions fitted on the published training history: old ratings and live ones."""
    return _publish_recommendations(spark, training_history(spark, data_dir))


def tune_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare settings on held-out panel ratings; the chosen ones are stored for the recommendation job."""
    compared = materialize(als.compare_settings(t.panel_ratings(spark, data_dir)))
    publish_replace(compared.where("chosen").select("iterations", "regularisation"), "recommendation_settings", store(spark))
    return compared


def live_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating events of the topic, in the columns of ``ratings``."""
    return (valid_events(spread(t.event_messages(spark, data_dir))).where("type_event = 'rating' AND value IS NOT NULL")
            .select("idx_movie", "idx_user", F.col("value").alias("rating"), "time"))


def fold_in_live_users(spark: SparkSession, data_dir: str, refit: bool = True) -> DataFrame:
    """New suggestions for users with live ratings, while all item vectors stay as fitted.

    Returns the vectors of all items and of those users (kind, id, vector).  The
    users' lists are replaced in the recommendations table; other lists stay.
    Without ``refit``, the item vectors of the last published fit are used.
    """
    history = als.observations(t.ratings(spark, data_dir)).select("idx_movie", "idx_user", "rating", "time")
    if refit:
        _publish_recommendations(spark, history)
    items = read_published(spark, "item_vectors")
    live = materialize(live_ratings(spark, data_dir))
    changed = live.join(items.select("idx_movie"), "idx_movie", "left_semi").select("idx_user").distinct()
    mine = history.join(changed, "idx_user", "left_semi").unionByName(live.join(changed, "idx_user", "left_semi"))
    users = materialize(fold_in(mine, items, als.ALS_RANK, als.ALS_REG))
    publish_upsert(materialize(_lists(recommend(users, items, als.RECOMMEND_K))), "recommendations", ["idx_user"], store(spark))
    return (items.select(F.lit("item").alias("kind"), F.col("idx_movie").alias("id"), "vector")
            .unionByName(users.select(F.lit("user").alias("kind"), F.col("idx_user").alias("id"), "vector")))


def recommended_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users a fit on all ratings gives suggestions: those with a rated item.

    Replaces the count that stands beside the recommendations table.
    """
    users = (t.ratings(spark, data_dir).where("rating IS NOT NULL")
             .agg(F.countDistinct("idx_user").alias("users")))
    return publish_replace(users, "recommended_users", store(spark))


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating history together with the live rating events, for the next fit.

    Replaces the published training table, which has the columns of ``ratings``.
    """
    history = als.observations(t.ratings(spark, data_dir)).select("idx_movie", "idx_user", "rating", "time")
    both = history.unionByName(live_ratings(spark, data_dir))
    return publish_replace(both, "training_history", store(spark))


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return als.holdout_report(t.ratings(spark, data_dir))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return als.learning_curve(t.ratings(spark, data_dir))


def training_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    return als.training_mse(t.ratings(spark, data_dir))


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return als.predict_ratings(t.ratings(spark, data_dir))


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return als.split_ratings(t.ratings(spark, data_dir))


def training_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = als.split_ratings(als.observations(t.ratings(spark, data_dir)))
    return als.training_subsets(labelled.where(F.col("split") == "train").drop("split"))


RECOMMENDED_USER_COUNT_SQL = "SELECT COUNT(DISTINCT idx_user) AS users FROM ratings WHERE rating IS NOT NULL"

TRAINING_HISTORY_SQL = f"""
SELECT idx_movie, idx_user, rating, time FROM ratings WHERE rating IS NOT NULL
UNION ALL
SELECT idx_movie, idx_user, value, time FROM ({VALID_EVENTS_SQL}) WHERE type_event = 'rating' AND value IS NOT NULL
"""
