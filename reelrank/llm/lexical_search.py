"""Exact ranked search of documents by weighted terms, after LEMP.

A document is a sparse vector of impacts, one for each term that some query
asks for, and a query a vector of term weights.  The score is their inner
product.  Documents are put into buckets in the order of their vectors' length.
A bucket is left out for a query whose length times the longest vector's can't
reach the best scores known so far (Cauchy-Schwarz).  Inside a bucket, the
query's strongest coordinates bound each document's score, with the same
inequality for the rest.  Only documents that pass both are scored, in whole
numbers.  The longest vectors of the corpus are searched first and give the
scores to beat.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.common import documents, materialize, slices, spread
from reelrank.llm.spans import LOWER, cut_words, runs, text_bytes
from reelrank.sources.tables import load_table

TOP = 10
# Bytes of query text searched in one pass over the documents.
PASS_BYTES = 16 << 20
BUCKET_DOCUMENTS = 1024
# Documents whose scores give the first bounds: those with the longest vectors.
FIRST_DOCUMENTS = 4096
# Coordinates of a query that bound a score before the others are looked at.
FOCUS = 8

_TERM = np.zeros(256, bool)
_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

FOUND = "query int, doc_id long, score long"


def terms_of(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The text number of every term, and the terms: runs of letters, digits and non-ASCII signs."""
    data, offsets = text_bytes(texts)
    inside = _TERM[data]
    opens = runs(inside, offsets)
    return np.searchsorted(offsets, np.flatnonzero(opens), "right") - 1, cut_words(LOWER[data], inside, opens)


def match_terms(docs: DataFrame, terms: pa.Array) -> DataFrame:
    """(doc_id, n, terms, tf): each document's length in terms, and the given terms in it with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            text, words = terms_of(part["text"].combine_chunks())
            known = pc.fill_null(pc.index_in(words.dictionary, shared.value), -1).to_numpy()
            codes = known[words.indices.to_numpy()] if len(words) else np.zeros(0, np.int32)
            asked = codes >= 0
            keys, tf = np.unique(text[asked] * len(shared.value) + codes[asked], return_counts=True)
            edges = pa.array(np.searchsorted(keys, np.arange(len(part) + 1) * len(shared.value)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(edges, pa.array(values.astype(np.int32)))
                     for values in (keys % max(len(shared.value), 1), tf)]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].combine_chunks(), pa.array(np.bincount(text, minlength=len(part))), *lists],
                names=["doc_id", "n", "terms", "tf"])

    return docs.mapInArrow(run, "doc_id long, n long, terms array<int>, tf array<int>")


class Bucket:
    """Documents of similar vector length, their impacts sorted by term."""

    def __init__(self, length: np.ndarray, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        order = np.lexsort((rows, terms))
        self.length, self.rows, self.impacts = length, rows[order], impacts[order]
        self.terms, starts = np.unique(terms[order], return_index=True)
        self.edges = np.append(starts, len(order))

    def coordinate(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that hold a term, ascending, and its impacts there."""
        at = np.searchsorted(self.terms, term)
        found = at < len(self.terms) and self.terms[at] == term
        part = slice(self.edges[at], self.edges[at + 1]) if found else slice(0)
        return self.rows[part], self.impacts[part]

    def search(self, terms: list[int], weights: list[int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``least`` or more, and their scores; the strongest weights come first."""
        scores = np.zeros(len(self.length), np.int64)
        covered = np.zeros(len(self.length))
        for term, weight in zip(terms[:FOCUS], weights[:FOCUS]):
            rows, impacts = self.coordinate(term)
            scores[rows] += weight * impacts
            covered[rows] += impacts.astype(np.float64) ** 2
        left = math.sqrt(sum(w * w for w in weights[FOCUS:]))
        # A little is added for rounding, so that no document is lost.
        bounds = scores + left * np.sqrt(np.maximum(self.length ** 2 - covered, 0) + 1) * (1 + 1e-9)
        able = np.flatnonzero(bounds >= least)
        exact = scores[able]
        for term, weight in zip(terms[FOCUS:], weights[FOCUS:]):
            rows, impacts = self.coordinate(term)
            if len(rows) and len(able):
                at = np.minimum(np.searchsorted(rows, able), len(rows) - 1)
                exact += np.where(rows[at] == able, weight * impacts[at], 0)
        best = exact >= least
        return able[best], exact[best]


def best_scores(vectors: DataFrame, queries: list[tuple[list[int], list[int]]], least: np.ndarray, top: int) -> DataFrame:
    """Each query's ``top`` documents, of those in ``vectors`` that score ``least`` or more."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, known = shared.value
        lengths = [math.sqrt(sum(w * w for w in weights)) for _, weights in asked]
        known = known.copy()
        for batch in batches:
            length = batch.column("length").to_numpy()
            ids = batch.column("doc_id")
            # Equal scores go by id, a null id last.
            places = pc.rank(ids, sort_keys="ascending", null_placement="at_end", tiebreaker="first").to_numpy().astype(np.int64)
            sizes = pc.list_value_length(batch.column("terms")).to_numpy()
            row = np.repeat(np.arange(len(length)), sizes)
            terms, impacts = (batch.column(c).flatten().to_numpy() for c in ("terms", "impacts"))
            order = np.argsort(-length, kind="stable")
            position = np.argsort(order)[row]
            found: dict[int, list] = {}
            for start in range(0, len(order), BUCKET_DOCUMENTS):
                mine = order[start:start + BUCKET_DOCUMENTS]
                held = position // BUCKET_DOCUMENTS == start // BUCKET_DOCUMENTS
                bucket = Bucket(length[mine], position[held] - start, terms[held], impacts[held])
                for q, (query_terms, weights) in enumerate(asked):
                    if lengths[q] * bucket.length[0] * (1 + 1e-9) < known[q]:
                        continue
                    rows, scores = bucket.search(query_terms, weights, known[q])
                    if len(rows):
                        before = found.get(q, (np.zeros(0, np.int64),) * 2)
                        rows, scores = np.append(before[0], mine[rows]), np.append(before[1], scores)
                        best = np.lexsort((places[rows], -scores))[:top]
                        found[q] = rows[best], scores[best]
                        if len(best) == top:
                            known[q] = max(known[q], scores[best[-1]])
            for q, (rows, scores) in found.items():
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), q, np.int32)), ids.take(pa.array(rows)), pa.array(scores)],
                                                 names=["query", "doc_id", "score"])

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return vectors.mapInArrow(run, FOUND).withColumn("rank", rank).where(F.col("rank") <= top)


def _search_pass(docs: DataFrame, items: list[tuple[object, str]], top: int) -> DataFrame | None:
    """Search for items whose texts fit in one pass."""
    text, words = terms_of(pa.array([t for _, t in items], pa.string()))
    if not len(words):
        return None
    spark = docs.sparkSession
    matched = materialize(match_terms(docs, words.dictionary))
    n_docs, total = matched.where(F.col("n") > 0).agg(F.count(F.lit(1)), F.sum("n")).first()
    if not n_docs:
        return None
    df = np.zeros(len(words.dictionary), np.int64)
    for term, n in matched.select(F.explode("terms").alias("t")).groupBy("t").count().collect():  # one row per query term
        df[term] = n
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()]
    asked = [Counter() for _ in items]
    for t, code in zip(text.tolist(), words.indices.to_pylist()):
        asked[t][code] += weights[code]
    queries = [tuple(map(list, zip(*((t, w) for t, w in query.most_common() if w)))) or ([], []) for query in asked]

    m = F.expr(f"25 + CAST((75 * CAST(n AS DECIMAL(18,0)) * CAST({n_docs} AS DECIMAL(18,0))) div CAST({total} AS DECIMAL(18,0)) AS LONG)")
    vectors = (matched.where(F.size("terms") > 0).withColumn("m", m)
               .select("doc_id", "terms", F.expr("transform(tf, t -> (1000000000L * t) div (1000L * t + 8 * m))").alias("impacts"))
               .withColumn("length", F.expr("sqrt(aggregate(impacts, 0D, (s, x) -> s + CAST(x AS DOUBLE) * x))")))
    least = np.ones(len(items), np.int64)
    first = best_scores(vectors.orderBy(F.desc("length")).limit(FIRST_DOCUMENTS), queries, least, top)
    for query, score in first.where(F.col("rank") == top).select("query", "score").collect():  # one row per item
        least[query] = score
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], "query int, item_id long")
    return best_scores(vectors, queries, least, top).join(names, "query").select(
        "item_id", F.col("rank").cast("int"), "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The ``top`` documents for each item's text: item_id, rank (from 1), doc_id and score.

    ``docs`` has doc_id and text, ``items`` item_id and text.  A term that occurs
    tf times in a document of n terms has impact 10^9 tf / (1000 tf + 8 m),
    rounded down, where m is 25 plus 75 times n over the mean length.  Its
    weight falls with the number of documents that hold it.  Equal scores go by
    doc_id, a null one last.  Documents that score nothing are left out, so an
    item can have fewer rows or none.  Null texts have no terms.  Repeated
    documents rank one by one.  Each row of ``items`` is searched for, repeated
    ids included; other columns are ignored.

    Items are searched in passes of ``pass_bytes`` of text (one item at least),
    and every pass reads all documents.
    """
    texts = spread(docs.select("doc_id", "text"))
    found, block, size = [], [], 0
    for item, text in items.select("item_id", F.coalesce("text", F.lit(""))).toLocalIterator():
        if block and size + len(text) > pass_bytes:
            found.append(_search_pass(texts, block, top))
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    found = [f for f in (*found, block and _search_pass(texts, block, top)) if f]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    merged = found[0]
    for more in found[1:]:
        merged = merged.unionByName(more)
    return merged


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents closest to each benchmark item."""
    return rank_documents(documents(spark, data_dir), load_table(spark, data_dir, "benchmark"))
