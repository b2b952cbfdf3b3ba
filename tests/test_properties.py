"""Laws the jobs must keep, checked on the project tables and on small rows."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelrank.operators import als, facets as fa, similarity as sim
from reelrank.operators.sequence import number_in_order
from reelrank.plans.common import materialize
from reelrank.session import run_dir
from reelrank.sinks.files import  write_csv
from reelrank.sinks.tables import publish_replace, publish_upsert, read_published
from reelrank.sources import tables as t


def test_uncut_shares_sum_to_100(spark, sf_dir):
    shares = fa.facet_shares(t.ratings(spark, sf_dir), t.movies(spark, sf_dir))
    sums = shares.groupBy("idx_user").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r.s - 100.0) < 0.001 * 60 for r in sums)


def test_cosine_symmetric_and_bounded(spark, sf_dir):
    pairs = sim.cosine_pairs(t.movies(spark, sf_dir))
    back = pairs.select(F.col("other_idx").alias("idx"), F.col("idx").alias("other_idx"),
                        F.col("cosine").alias("back"))
    joined = pairs.join(back, ["idx", "other_idx"], "full")
    assert joined.where("cosine IS NULL OR back IS NULL OR abs(cosine - back) > 1e-6").count() == 0
    assert pairs.where("cosine <= 0 OR cosine > 1.000001").count() == 0


def brute_cosines(weights):
    w = weights.select("idx", "term", "weight")
    return (w.alias("a").join(w.alias("b"), "term")
            .where("a.idx <> b.idx")
            .groupBy(F.col("a.idx").alias("idx"), F.col("b.idx").alias("other_idx"))
            .agg(F.round(F.sum(F.col("a.weight") * F.col("b.weight")), 6).alias("cosine"))
            .where("cosine > 0"))


def tuples(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


@pytest.mark.parametrize("block_items", [7, 100000])
def test_blocked_pairs_equal_brute_force(spark, sf_dir, block_items):
    weights = sim.tfidf_weights(t.movies(spark, sf_dir))
    columns = ("idx", "other_idx", "cosine")
    assert tuples(sim.blocked_cosine(weights, block_items), *columns) == tuples(brute_cosines(weights), *columns)


@pytest.mark.parametrize("k", [1, 5, 300])
def test_nearest_items_equal_brute_force(spark, sf_dir, k):
    weights = sim.tfidf_weights(t.movies(spark, sf_dir))
    order = Window.partitionBy("idx").orderBy(F.desc("cosine"), "other_idx")
    best = brute_cosines(weights).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    columns = ("idx", "other_idx", "cosine", "rank")
    assert tuples(sim.nearest_by_cosine(weights, k), *columns) == tuples(best, *columns)


def test_nearest_items_of_a_catalog_in_parts(spark, sf_dir):
    """No more than the best pairs of each part leave the tasks, and together they hold the best of all."""
    weights = materialize(sim.tfidf_weights(t.movies(spark, sf_dir)))
    pairs, parts = sim.candidate_pairs(sim._ranked_terms(weights), 5, part_postings=3000)
    assert parts > 1 and pairs.count() <= 5 * parts * weights.select("idx").distinct().count()
    order = Window.partitionBy("idx").orderBy(F.desc("cosine"), "other_idx")
    best = brute_cosines(weights).withColumn("rank", F.row_number().over(order)).where("rank <= 5")
    columns = ("idx", "other_idx", "cosine", "rank")
    assert tuples(sim.nearest_by_cosine(weights, 5, part_postings=3000), *columns) == tuples(best, *columns)


def test_nearest_items_skip_pairs_that_share_only_common_words(spark):
    """600 made-up movies in series of six; all of them share one genre."""
    movies = spark.range(600).selectExpr(
        "id AS idx", "concat('series', id div 6, ' part', id % 6) AS title", "'drama' AS genres",
        "concat('director', id div 6) AS directors", "CAST(NULL AS STRING) AS writers")
    weights = materialize(sim.tfidf_weights(movies))
    pairs, _ = sim.candidate_pairs(materialize(sim._ranked_terms(weights)), 5)
    assert pairs.count() < 600 * 599 / 20
    best = sim.nearest_by_cosine(weights, 5)
    assert best.count() == 3000 and best.where("idx div 6 <> other_idx div 6").count() == 0


def test_items_are_sent_to_no_more_tasks_than_memory_and_cores_ask_for():
    assert sim.shares_and_parts(1_000, 12) == (12, 1)
    assert sim.shares_and_parts(60_000_000, 12) == (4, 4)


def test_a_text_is_split_into_words_once(spark):
    movies = spark.createDataFrame([(1, "The Long Road", None, "Ann Lee", "")], "idx long, title string, genres string, directors string, writers string")
    terms = sim.item_terms(movies)
    assert {r["term"] for r in terms.collect()} == {"long", "road", "ann", "lee", "long road", "road ann", "ann lee", "long road ann", "road ann lee"}
    assert terms._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1


def test_tfidf_rows_are_unit_length(spark, sf_dir):
    norms = sim.tfidf_weights(t.movies(spark, sf_dir)).groupBy("idx").agg(
        F.sum(F.col("weight") * F.col("weight")).alias("n")).collect()
    assert all(abs(r.n - 1.0) < 1e-9 for r in norms)


def test_split_is_complete_disjoint_and_layout_free(spark, sf_dir):
    ratings = t.ratings(spark, sf_dir)
    a = als.split_ratings(ratings)
    b = als.split_ratings(ratings.repartition(13, "time"))
    assert a.count() == ratings.count()
    key = ["idx_user", "idx_movie", "rating", "time", "split"]
    assert a.groupBy(*key).count().exceptAll(b.groupBy(*key).count()).count() == 0
    shares = {r.split: r["count"] / ratings.count() for r in a.groupBy("split").count().collect()}
    for name, w in zip(als.SPLIT_NAMES, als.CURVE_WEIGHTS):
        assert abs(shares[name] - w) < 0.02


def test_training_subsets_are_nested_samples(spark, sf_dir):
    train = als.split_ratings(als.observations(t.ratings(spark, sf_dir))).where("split = 'train'").drop("split")
    subsets = als.training_subsets(train)
    n = train.count()
    sizes = {r.subset: r["count"] for r in subsets.groupBy("subset").count().collect()}
    assert sizes[8] == n
    for k in range(1, 8):
        assert abs(sizes[k] / n - k / 8) < 0.02
    one_two_three = subsets.where("subset <= 3")
    cols = ["idx_user", "idx_movie", "rating", "time"]
    assert one_two_three.groupBy(*cols).agg(F.countDistinct("subset").alias("c")).where("c > 1").count() == \
        one_two_three.groupBy(*cols).agg(F.count("*").alias("n"), F.countDistinct("subset").alias("c")).where(
            "c > 1 AND n = c").count()


def test_numbering_is_consecutive_across_partitions(spark):
    df = spark.range(0, 1000).select(F.format_string("id%05d", (F.col("id") * 7919) % 1000).alias("k"))
    numbered = number_in_order(df, ["k"], start=41, partitions=7).orderBy("k").collect()
    assert [r.seq for r in numbered] == list(range(42, 1042))
    assert [r.k for r in numbered] == sorted(r.k for r in numbered)


def test_csv_round_trip(spark, sf_dir):
    path = run_dir(spark, "counts")
    counts = t.ratings(spark, sf_dir).groupBy("idx_movie").agg(F.count("*").alias("views"))
    write_csv(counts, path)
    back = spark.read.schema("idx_movie BIGINT, views BIGINT").csv(path)
    assert back.exceptAll(counts).count() == 0 and counts.exceptAll(back).count() == 0


def test_plain_decimals_have_no_exponent(spark):
    path = run_dir(spark, "plain")
    write_csv(spark.createDataFrame([(0.0005,), (50.0,), (1e-7,)], "x DOUBLE"), path)
    text = sorted(r.value for r in spark.read.text(path).collect())
    assert text == ["0.0000001", "0.0005", "50.0"]


def test_upsert_replaces_keys_and_is_idempotent(spark):
    root, ns = run_dir(spark, "upsert"), "t_" + uuid.uuid4().hex[:8]
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k BIGINT, v STRING")
    new = spark.createDataFrame([(2, "B"), (4, "D")], "k BIGINT, v STRING")
    publish_upsert(old, "kv", ["k"], root, ns, buckets=4)
    publish_upsert(new, "kv", ["k"], root, ns, buckets=4)
    first = sorted(tuple(r) for r in read_published(spark, "kv", ns).collect())
    publish_upsert(new, "kv", ["k"], root, ns, buckets=4)
    again = sorted(tuple(r) for r in read_published(spark, "kv", ns).collect())
    assert first == again == [(1, "a"), (2, "B"), (3, "c"), (4, "D")]
    gone = spark.createDataFrame([(3,)], "k BIGINT")
    publish_upsert(spark.createDataFrame([], "k BIGINT, v STRING"), "kv", ["k"], root, ns, buckets=4, deletes=gone)
    assert sorted(tuple(r) for r in read_published(spark, "kv", ns).collect()) == [(1, "a"), (2, "B"), (4, "D")]


def test_replace_switches_whole_snapshots(spark):
    root, ns = run_dir(spark, "replace"), "t_" + uuid.uuid4().hex[:8]
    a = spark.createDataFrame([(1, 10), (2, 20)], "k BIGINT, v BIGINT")
    b = spark.createDataFrame([(2, 21), (3, 31)], "k BIGINT, v BIGINT")
    publish_replace(a, "kv", root, ns)
    reader = read_published(spark, "kv", ns)
    assert sorted(tuple(r) for r in reader.collect()) == [(1, 10), (2, 20)]
    publish_replace(b, "kv", root, ns)
    assert sorted(tuple(r) for r in read_published(spark, "kv", ns).collect()) == [(2, 21), (3, 31)]


def test_coded_and_string_facet_counts_agree(spark, sf_dir):
    ratings, movies = t.ratings(spark, sf_dir), t.movies(spark, sf_dir)
    coded = fa.user_facet_value_counts(ratings, movies)
    plain = fa.user_facet_value_counts(ratings, movies, coded=False)
    assert coded.count() == plain.count()
    assert coded.exceptAll(plain).count() == 0 and plain.exceptAll(coded).count() == 0


def test_published_profiles_equal_computed(spark, sf_dir):
    from reelrank.plans import ranking
    profiles = ranking.user_facet_profiles(spark, sf_dir)
    ranking.user_facet_profiles(spark, sf_dir)
    for facet in t.FACETS:
        stored = (read_published(spark, f"{facet}_profile")
                  .select("idx_user", F.explode("profile").alias("p"))
                  .select("idx_user", "p.value", "p.share", "p.rank"))
        want = profiles.where(F.col("facet") == facet).select("idx_user", "value", "share", "rank")
        assert stored.exceptAll(want).count() == 0 and want.exceptAll(stored).count() == 0


def test_media_manifest_trailers_switch(spark, sf_dir):
    from reelrank.operators import feed as fd
    feed = t.scraped_feed(spark, sf_dir)
    posters = fd.media_manifest(feed)
    both = fd.media_manifest(feed, trailers=True)
    assert posters.where(~F.col("file_name").endswith(".jpg")).count() == 0
    assert both.exceptAll(posters).where(~F.col("file_name").endswith(".mp4")).count() == 0
    assert both.count() >= posters.count()
