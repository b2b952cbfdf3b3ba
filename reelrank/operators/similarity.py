"""Item similarity: TF-IDF over word n-grams of catalog text, cosine scores and
each item's nearest neighbours."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.text import DEFAULT_STOP_WORDS, ngrams, tokens
from reelrank.operators.catalog import item_text
from reelrank.operators.events import LIKE_VALUE, latest_like
from reelrank.operators.joins import bounded_broadcast
from reelrank.plans.common import materialize

SIMILAR_K = 28
SCORE_DECIMALS = 6
# Items per block in the blocked product; bounds one task's memory.
BLOCK_ITEMS = 1500
# Postings that are read before the best sums so far are looked at, as a multiple of the neighbours wanted.
SEED_POSTINGS = 20
# Postings that a task holds as lists (about 60 bytes each), and those of the items it finds neighbours for.
PART_POSTINGS = 16_000_000
SHARE_POSTINGS = 16_000_000
# Items whose neighbours form one batch of rows.
ASKED_AT_ONCE = 5_000
# Scores closer than this may be equal once rounded.
SLACK = 2 * 10 ** -SCORE_DECIMALS

PAIR_SCHEMA = T.StructType([
    T.StructField("idx", T.LongType()),
    T.StructField("other_idx", T.LongType()),
    T.StructField("cosine", T.DoubleType()),
])


def item_terms(movies: DataFrame, stop_words: Sequence[str] = DEFAULT_STOP_WORDS,
               max_n: int = 3) -> DataFrame:
    """(idx, term, n): 1- to 3-gram counts of each item's text."""
    # The tokens are a column of their own: inside the n-grams' lambda the text would be split once per n-gram.
    return (item_text(movies)
            .select("idx", tokens("text", stop_words).alias("tokens"))
            .select("idx", F.explode(ngrams("tokens", max_n)).alias("term"))
            .groupBy("idx", "term").agg(F.count(F.lit(1)).alias("n")))


def tfidf_weights(movies: DataFrame, stop_words: Sequence[str] = DEFAULT_STOP_WORDS,
                  max_n: int = 3) -> DataFrame:
    """(idx, term, term_id, df, weight): tf * (ln((1 + N) / (1 + df)) + 1), unit length per item.

    N counts every catalog row, items without terms included.  The n-grams are
    computed once, into a written table.  Document frequencies are one row per
    term, numbered by ``term_id``, and join back broadcast when the vocabulary
    is within the bound.
    """
    n_items = movies.count()
    terms = materialize(item_terms(movies, stop_words, max_n))
    df = materialize(terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
                     .withColumn("term_id", F.monotonically_increasing_id()))
    idf = F.log(F.lit(float(1 + n_items)) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    raw = terms.join(bounded_broadcast(df), "term").select(
        "idx", "term", "term_id", "df", (F.col("n") * idf).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("idx")))
    return raw.select("idx", "term", "term_id", "df", (F.col("raw") / norm).alias("weight"))


def _long(items: pd.DataFrame) -> pd.DataFrame:
    """Packed items as one row per term: place of the item in its block, term, weight."""
    return pd.DataFrame({"row": np.repeat(np.arange(len(items)), items["terms"].map(len)),
                         "term": np.concatenate(items["terms"].to_list()),
                         "weight": np.concatenate(items["weights"].to_list())})


def _score_blocks(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    """Cosine of every pair of items from two blocks that share a term."""
    left, right = (pdf[pdf["side"] == side] for side in (0, 1))
    if left.empty or right.empty:
        return pd.DataFrame({"idx": [], "other_idx": [], "cosine": []})
    met = _long(left).merge(_long(right), on="term", suffixes=("", "_o"))
    # One cell per item pair: a block's size bounds the matrix.
    cells = np.bincount(met["row"] * len(right) + met["row_o"], met["weight"] * met["weight_o"],
                        len(left) * len(right)).round(SCORE_DECIMALS)
    at = np.flatnonzero(cells)
    s = pd.DataFrame({"idx": left["idx"].to_numpy()[at // len(right)],
                      "other_idx": right["idx"].to_numpy()[at % len(right)], "cosine": cells[at]})
    s = s[s["idx"] != s["other_idx"]]
    if key[0] != key[1]:
        s = pd.concat([s, s.rename(columns={"idx": "other_idx", "other_idx": "idx"})], ignore_index=True)
    return s[["idx", "other_idx", "cosine"]]


def blocked_cosine(weights: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Cosine of every item pair that shares a term, computed block pair by block pair.

    Items are hashed into B blocks (B grows with the item count so a block
    stays near ``block_items``).  Each item travels as one row with all its
    terms, once to every block pair (i <= j) it takes part in, and one pandas
    task scores each block pair.  Terms of a single item cannot add to any
    score and are dropped.
    """
    packed = materialize(weights.where(F.col("df") > 1).groupBy("idx")
                         .agg(F.collect_list(F.struct("term_id", "weight")).alias("t"))
                         .select("idx", F.col("t.term_id").alias("terms"), F.col("t.weight").alias("weights")))
    blocks = max(1, math.ceil(packed.count() / block_items))
    with_b = packed.withColumn("b", F.pmod(F.xxhash64("idx"), F.lit(blocks)).cast("int"))
    item = ("idx", "terms", "weights")
    left = with_b.select(F.col("b").alias("bi"), F.explode(F.sequence(F.col("b"), F.lit(blocks - 1))).alias("bj"),
                         F.lit(0).alias("side"), *item)
    right = with_b.select(F.explode(F.sequence(F.lit(0), F.col("b"))).alias("bi"), F.col("b").alias("bj"),
                          F.lit(1).alias("side"), *item)
    return left.unionByName(right).groupBy("bi", "bj").applyInPandas(_score_blocks, PAIR_SCHEMA)


def _ranked_terms(weights: DataFrame) -> DataFrame:
    """Each item's shared terms with ``df``, their rank: no other item has the rest."""
    return weights.where(F.col("df") > 1).select("idx", "df", "term_id", "weight")


def _best(pairs: DataFrame, score: str, k: int) -> DataFrame:
    order = Window.partitionBy("idx").orderBy(F.desc(score), F.asc("other_idx"))
    return pairs.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


class PostingLists:
    """Items by term and terms by item, for the neighbours of one item after another.

    What one search costs follows the postings that it reads, not the number of items.
    """

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        self.ids, self.own_weights = ids, weights
        self.own_ends = np.append(0, np.cumsum(sizes))
        self.terms, self.own_terms = np.unique(terms, return_inverse=True)
        order = np.argsort(self.own_terms, kind="stable")
        self.items, self.weights = np.repeat(np.arange(len(ids)), sizes)[order], weights[order]
        self.ends = np.append(0, np.cumsum(np.bincount(self.own_terms)))
        self.tops = np.maximum.reduceat(self.weights, self.ends[:-1])
        # Both are zero between searches.
        self.sums, self.asked = np.zeros(len(ids)), np.zeros(len(self.terms))

    def places(self, terms: np.ndarray) -> np.ndarray:
        """Where the lists of these terms are, -1 for those that no item has."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def _cosines(self, items: np.ndarray) -> np.ndarray:
        """Cosines of some items with the one asked for, over all of their terms."""
        if not len(items):
            return np.zeros(0)
        sizes = self.own_ends[items + 1] - self.own_ends[items]
        starts = np.cumsum(sizes) - sizes
        own = np.repeat(self.own_ends[items] - starts, sizes) + np.arange(sizes.sum())
        return np.add.reduceat(self.asked[self.own_terms[own]] * self.own_weights[own], starts)

    def _floor(self, met: np.ndarray, k: int) -> float:
        """A cosine that at least ``k`` items reach: the ``k``-th best of those with the best sums so far."""
        if len(met) < k:
            return 0.0
        first = min(2 * k, len(met))
        return np.partition(self._cosines(met[np.argpartition(self.sums[met], -first)[-first:]]), -k)[-k]

    def nearest(self, idx: int, at: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` items nearest to one whose terms, given by their places, come rarest first.

        Once all further terms together stay under a cosine that ``k`` items
        reach (by Cauchy-Schwarz, or by each term's greatest weight), they
        cannot lift a new item into the best ``k``.  From then on they are only
        looked up for the items that can still get there.
        """
        weights, at = weights[at >= 0], at[at >= 0]
        onwards = lambda values: np.cumsum(values[::-1])[::-1]
        bounds = np.minimum(np.sqrt(onwards(weights * weights)), onwards(weights * self.tops[at]))
        own = np.searchsorted(self.ids, idx)
        own = slice(own, own + int(own < len(self.ids) and self.ids[own] == idx))
        self.sums[own] = -np.inf  # never its own neighbour
        self.asked[at] = weights
        met, fresh, done = np.zeros(0, int), [], 0
        floor, read, next_look = 0.0, 0, SEED_POSTINGS * k
        lists = list(zip(self.ends[at].tolist(), self.ends[at + 1].tolist(), weights.tolist(), bounds.tolist()))
        for start, end, weight, bound in lists:
            if read + end - start >= next_look:
                next_look = 2 * (read + end - start)
                met, fresh = np.concatenate([met, *fresh]), []
                floor = max(floor, self._floor(met, k))
            if bound < floor - SLACK:
                break
            listed = self.items[start:end]
            sums = self.sums[listed]
            fresh.append(listed[sums == 0])
            self.sums[listed] = sums + weight * self.weights[start:end]
            read += end - start
            done += 1
        met = np.concatenate([met, *fresh])
        floor = max(floor, self._floor(met, k))
        near = np.sort(met[self.sums[met] > floor - (bounds[done] if done < len(at) else 0) - SLACK])
        sums = self.sums[near]
        for (start, end, weight, _), rest in zip(lists[done:], bounds[done + 1:].tolist()):
            if len(near) <= 2 * k:
                break
            place = np.minimum(np.searchsorted(self.items[start:end], near), end - start - 1) + start
            sums += np.where(self.items[place] == near, weight * self.weights[place], 0)
            able = sums > floor - rest - SLACK
            near, sums = near[able], sums[able]
        cosines = self._cosines(near).round(SCORE_DECIMALS)
        self.sums[met] = self.sums[own] = self.asked[at] = 0
        if len(near) > k:
            kept = cosines >= np.partition(cosines, -k)[-k]
            near, cosines = near[kept], cosines[kept]
        near, cosines = near[cosines > 0], cosines[cosines > 0]
        order = np.lexsort((near, -cosines))[:k]  # ids ascend with their places
        return self.ids[near[order]], cosines[order]


def _nearest_in_part(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best pairs between the items asked for and the listed ones of one partition."""
    asked, listed = [], []
    for batch in batches:
        asked.append(batch.filter(batch["asked"]))
        listed.append(batch.filter(pc.invert(batch["asked"])))
    if not sum(map(len, asked)) or not sum(map(len, listed)):
        return
    flat = lambda table, name: table[name].combine_chunks().flatten().to_numpy()
    table = pa.Table.from_batches(listed).sort_by("idx")
    listed.clear()
    lists = PostingLists(table["idx"].to_numpy(), pc.list_value_length(table["terms"]).to_numpy(),
                         flat(table, "terms"), flat(table, "weights"))
    del table
    for batch in asked:
        for start in range(0, len(batch), ASKED_AT_ONCE):
            some = pa.Table.from_batches([batch.slice(start, ASKED_AT_ONCE)])
            ids, at, weights = some["idx"].to_numpy(), lists.places(flat(some, "terms")), flat(some, "weights")
            ends = np.append(0, np.cumsum(pc.list_value_length(some["terms"]).to_numpy())).tolist()
            best = [lists.nearest(idx, at[ends[i]:ends[i + 1]], weights[ends[i]:ends[i + 1]], k) for i, idx in enumerate(ids)]
            sizes = [len(others) for others, _ in best]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, sizes)), pa.array(np.concatenate([others for others, _ in best])),
                 pa.array(np.concatenate([cosines for _, cosines in best])),
                 pa.array(np.concatenate([np.arange(1, n + 1, dtype=np.int32) for n in sizes]))],
                names=["idx", "other_idx", "cosine", "rank"])


def shares_and_parts(postings: int, parallelism: int, part_postings: int = PART_POSTINGS) -> tuple[int, int]:
    """Into how many shares the items asked for are dealt, and into how many parts the listed ones.

    Every share meets every part in a task of its own.  An item is sent once to
    each share and once to each part, so there are no more of either than
    memory and the cluster's cores ask for.
    """
    parts = max(1, math.ceil(postings / part_postings))
    return max(math.ceil(parallelism / parts), math.ceil(postings / SHARE_POSTINGS)), parts


def candidate_pairs(postings: DataFrame, k: int, part_postings: int = PART_POSTINGS) -> tuple[DataFrame, int]:
    """Each item's ``k`` best pairs within every part of the catalog, and the number of parts.

    A part's posting lists fit one task.  Every task gets the lists of a part
    and a share of the items, so what is shuffled follows the catalog and the
    number of shares and parts, not the number of item pairs.
    """
    ranked = F.sort_array(F.collect_list(F.struct("df", "term_id", "weight")))  # rarest first
    packed = materialize(postings.groupBy("idx").agg(ranked.alias("t"))
                         .select("idx", F.col("t.term_id").alias("terms"), F.col("t.weight").alias("weights")))
    size = packed.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]
    shares, parts = shares_and_parts(size, packed.sparkSession.sparkContext.defaultParallelism, part_postings)
    dealt = lambda n: F.pmod(F.xxhash64("idx"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = packed.select(dealt(shares).alias("share"), each(parts).alias("part"), F.lit(True).alias("asked"), "idx", "terms", "weights")
    listed = packed.select(each(shares).alias("share"), dealt(parts).alias("part"), F.lit(False).alias("asked"), "idx", "terms", "weights")
    placed = asked.unionByName(listed).repartitionById(shares * parts, F.col("share") * parts + F.col("part"))
    pairs = placed.drop("share", "part").mapInArrow(
        lambda batches: _nearest_in_part(batches, k), "idx long, other_idx long, cosine double, rank int")
    return pairs, parts


def nearest_by_cosine(weights: DataFrame, k: int, part_postings: int = PART_POSTINGS) -> DataFrame:
    """Each item's ``k`` best cosines (ties to the smaller idx), exact, through an inverted index."""
    pairs, parts = candidate_pairs(_ranked_terms(weights), k, part_postings)
    return pairs if parts == 1 else _best(pairs, "cosine", k)


def cosine_pairs(movies: DataFrame, stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """Every ordered pair of distinct items with cosine > 0 (rounded to 6 places)."""
    return blocked_cosine(tfidf_weights(movies, stop_words))


def similar_items(movies: DataFrame, k: int = SIMILAR_K,
                  stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """Each item's ``k`` most similar other items: idx, neighbour_idx, score, rank."""
    return nearest_by_cosine(tfidf_weights(movies, stop_words), k).select(
        "idx", F.col("other_idx").alias("neighbour_idx"), F.col("cosine").alias("score"), "rank")


def because_you_liked(ratings: DataFrame, similar: DataFrame) -> DataFrame:
    """For each user, the items most similar to the one they last gave five stars.

    ``similar`` holds each catalog item's top list.  A user whose last liked
    item has none (it left the catalog, or shares no term) gets no rows.
    """
    likes = latest_like(ratings.where(F.col("rating") == LIKE_VALUE))
    return (likes.select("idx_user", F.col("idx_movie").alias("liked_idx_movie"))
            .join(bounded_broadcast(similar.withColumnRenamed("idx", "liked_idx_movie")), "liked_idx_movie")
            .select("idx_user", "liked_idx_movie", F.col("neighbour_idx").alias("idx_movie"), "score", "rank"))


# ---------------------------------------------------------------------------
# DuckDB references.

_TEXT = ("concat_ws(' ', COALESCE(title, ''), COALESCE(genres, ''), COALESCE(directors, ''), "
         "COALESCE(writers, ''))")
_STOP = ", ".join(f"'{w}'" for w in DEFAULT_STOP_WORDS)

ITEM_TERMS_SQL = f"""
WITH t AS (SELECT idx, list_filter(regexp_extract_all(lower({_TEXT}), '[\\p{{L}}\\p{{N}}_]{{2,}}'),
                                   lambda w: NOT list_contains([{_STOP}], w)) AS toks FROM movies),
g AS (SELECT idx, array_to_string(toks[i:i + n - 1], ' ') AS term
      FROM t, (SELECT unnest([1, 2, 3]) AS n) ns,
           LATERAL (SELECT unnest(range(1, len(toks) - n + 2)) AS i))
SELECT idx, term, count(*) AS n FROM g GROUP BY idx, term
"""

TFIDF_WEIGHTS_SQL = f"""
WITH tf AS ({ITEM_TERMS_SQL}),
d AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
r AS (SELECT tf.idx, tf.term, tf.n * (ln((1 + (SELECT count(*) FROM movies)) / (1 + d.df)) + 1) AS raw
      FROM tf JOIN d USING (term))
SELECT idx, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY idx)) AS weight FROM r
"""

COSINE_PAIRS_SQL = f"""
WITH w AS ({TFIDF_WEIGHTS_SQL})
SELECT a.idx, b.idx AS other_idx, round(sum(a.weight * b.weight), 6) AS cosine
FROM w a JOIN w b ON a.term = b.term AND a.idx <> b.idx
GROUP BY a.idx, b.idx HAVING round(sum(a.weight * b.weight), 6) > 0
"""

SIMILAR_ITEMS_SQL = f"""
SELECT idx, other_idx AS neighbour_idx, cosine AS score,
       CAST(row_number() OVER (PARTITION BY idx ORDER BY cosine DESC, other_idx) AS INTEGER) AS rank
FROM ({COSINE_PAIRS_SQL}) QUALIFY rank <= 28
"""

BECAUSE_YOU_LIKED_SQL = f"""
WITH l AS (SELECT idx_user, idx_movie FROM ratings WHERE rating = 5
           QUALIFY row_number() OVER (PARTITION BY idx_user ORDER BY time DESC, idx_movie DESC) = 1)
SELECT idx_user, l.idx_movie AS liked_idx_movie, neighbour_idx AS idx_movie, score, rank
FROM l JOIN ({SIMILAR_ITEMS_SQL}) s ON s.idx = l.idx_movie
"""

SIMILAR_ITEMS_BY_MOVIE_ID_SQL = f"""
WITH ids AS (SELECT movie_id, max(idx) AS idx FROM movies GROUP BY movie_id)
SELECT ids.movie_id, n.movie_id AS neighbour_id, score, rank
FROM ({SIMILAR_ITEMS_SQL}) s JOIN ids USING (idx) JOIN movies n ON n.idx = s.neighbour_idx
"""
