"""ALS checks without a reference query: scores are factor dot products, the
top-k equals brute force, unknown ids drop out, and a planted low-rank matrix
is fitted better than by the global mean."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import als
from reelrank.plans import models
from reelrank.sinks.tables import read_published
from reelrank.sources.tables import panel_ratings


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    users, items = rng.normal(size=(50, 2)), rng.normal(size=(40, 2))
    full = users @ items.T
    rows = [(int(u), int(i), float(3.0 + full[u, i]), int(u * 100 + i))
            for u in range(50) for i in range(40) if rng.random() < 0.6]
    return spark.createDataFrame(rows, "idx_user BIGINT, idx_movie BIGINT, rating DOUBLE, time BIGINT")


@pytest.fixture(scope="module")
def model(planted):
    # 3 + U V^T has rank at most 3: two planted factors plus the constant.
    return als.fit_als(planted, rank=3, max_iter=15, reg=0.01)


def test_beats_global_mean(planted, model):
    scored = als.predict(model, planted)
    fit = als.error_metrics(scored).first().rmse
    mean = planted.agg(F.avg("rating")).first()[0]
    base = als.error_metrics(planted.withColumn("prediction", F.lit(mean))).first().rmse
    assert fit < 0.5 * base


def test_scores_are_dot_products_and_top_k_is_exact(spark, model):
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    recs = als.recommend_for_users(model, k=5).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r.idx_user, []).append((r.rank, r.idx_movie, r.score))
    for u, got in by_user.items():
        scores = sorted(((-float(np.float32(users[u] @ items[i])), i) for i in items))[:5]
        want = [i for _, i in scores]
        assert [i for _, i, _ in sorted(got)] == want
        for _, i, s in got:
            assert s == pytest.approx(float(users[u] @ items[i]), rel=1e-4, abs=1e-4)


def test_unknown_ids_are_dropped(spark, model):
    pairs = spark.createDataFrame([(1, 1), (999, 1), (1, 999)], "idx_user BIGINT, idx_movie BIGINT")
    got = als.predict(model, pairs).select("idx_user", "idx_movie").collect()
    assert [(r.idx_user, r.idx_movie) for r in got] == [(1, 1)]


def test_scoring_leaves_the_ratings_in_place(spark, planted, model, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        als.predict(model, planted).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in plan


def test_blocks_grow_with_the_ratings():
    assert als.als_blocks(1_000, 4) == 10 and als.als_blocks(1_000, 24) == 24
    assert als.als_blocks(600_000_000, 12) == 30


def test_holdout_report_shape(planted):
    rows = {r.split: r for r in als.holdout_report(planted).collect()}
    assert set(rows) == {"train", "validation", "test"}
    assert rows["train"].rmse < planted.agg(F.stddev_pop("rating")).first()[0]


def test_settings_are_compared_on_held_out_ratings(spark, sf_dir):
    rows = models.tune_recommendations(spark, sf_dir).collect()
    spread = panel_ratings(spark, sf_dir).agg({"rating": "stddev_pop"}).first()[0]
    best = min(rows, key=lambda r: (r["validation_rmse"], r["iterations"], -r["regularisation"]))
    assert len(rows) == 4 and [r for r in rows if r["chosen"]] == [best] and best["test_rmse"] < 0.75 * spread


def test_live_ratings_change_only_their_users_lists(spark, sf_dir):
    vectors = models.fold_in_live_users(spark, sf_dir)
    after = {r[0]: r[1] for r in read_published(spark, "recommendations").select("idx_user", "items").collect()}
    users = {r["id"] for r in vectors.where("kind = 'user'").collect()}
    # Lists of other users are those of a plain fit.
    plain = {r["idx_user"]: r["idx_movie"] for r in models.als_recommendations(spark, sf_dir).where("rank = 1").collect()}
    rest = set(plain) - users
    assert users and users <= set(after) and len(after) == len(set(plain) | users) and all(len(v) == 30 for v in after.values())
    assert sum(after[u][0]["idx_movie"] == plain[u] for u in rest) >= 0.9 * len(rest)
