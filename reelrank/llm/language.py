"""Language identification with word-first backoff.

A known word scores by its log frequency in each language.  An unseen word
falls back to its character n-grams: at each letter the longest known n-gram
counts, from four letters down to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import SPACE, documents, keeps_columns, slices, split_words, spread

DOCS_PER_LANGUAGE = 5_000
LONGEST_NGRAM = 4
WORDS_AT_ONCE = 50_000
UNKNOWN = "und"
EDGES = r"^[^\pL]+|[^\pL]+$"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class LanguageModel:
    """Log frequencies by language (columns) of words and hashed n-grams (rows)."""

    languages: list[str]
    words: pa.Array
    word_scores: np.ndarray
    ngrams: np.ndarray
    ngram_scores: np.ndarray


def _ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Letters of ``words``, each closed by a zero: word of each letter, and by n its
    hashed n-grams from there (0: none, as it would cross the end of the word)."""
    text = "\0".join(words.to_pylist()) + "\0"
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = letters == 0
    owner = np.cumsum(ends) - ends
    hashes, crossed, out = np.zeros(len(letters), np.uint64), np.zeros(len(letters), bool), []
    for n in range(LONGEST_NGRAM):
        ahead, over = np.zeros_like(letters), np.ones_like(crossed)
        ahead[:len(letters) - n], over[:len(letters) - n] = letters[n:], False
        hashes = (hashes ^ (ahead + np.uint64(n + 1))) * MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
        # The end of the word may close an n-gram of two letters or more, but never stand inside it.
        out.append(np.where(crossed | over | ends, np.uint64(0), hashes))
        crossed = crossed | (ahead == 0)
    return owner, ends, out


def train(labelled: DataFrame, max_docs: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on rows with text and lang; rows with a null in either teach nothing.

    Of each language, about ``max_docs`` documents are counted, or all if there
    are fewer, with all their words.  The bound holds whatever the size of the
    table, so the model grows with these documents only.
    The documents are chosen by the hash of ``doc_id``, so copies of a text are
    drawn one by one; without that column, by the hash of the text.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    shares = labelled.groupBy("lang").agg((F.lit(max_docs) / F.count(F.lit(1)) * (1 << 30)).alias("_share"))
    drawn = F.pmod(F.xxhash64("doc_id" if "doc_id" in labelled.columns else "text"), F.lit(1 << 30)) < F.col("_share")
    words = spread(labelled.join(F.broadcast(shares), "lang").where(drawn).select("lang", "text")).select("lang", F.explode(F.split(F.lower("text"), SPACE)).alias("word"))
    rows = (words.withColumn("word", F.regexp_replace("word", r"^\P{L}+|\P{L}+$", "")).where("word != ''")
            .groupBy("lang", "word").count().toArrow().sort_by([("lang", "ascending"), ("word", "ascending")]).combine_chunks())

    def column(name: str) -> pa.Array:
        return pa.concat_arrays(rows[name].chunks) if len(rows) else pa.array([], rows[name].type)

    langs, words = column("lang").dictionary_encode(), column("word").dictionary_encode()
    lang, count = langs.indices.to_numpy(), column("count").to_numpy().astype(np.float64)
    n = len(langs.dictionary)
    word_sums = np.zeros((len(words.dictionary), n))
    np.add.at(word_sums, (words.indices.to_numpy(), lang), count)
    # Word by word, n-grams take far more room than their sums, so they are added up in parts.
    ngrams, ngram_sums = np.zeros(0, np.uint64), np.zeros((0, n))
    for a in range(0, len(rows), WORDS_AT_ONCE):
        owner, _, grams = _ngrams(column("word").slice(a, WORDS_AT_ONCE))
        keys = np.concatenate([g[g != 0] for g in grams])
        own = a + np.concatenate([owner[g != 0] for g in grams])
        distinct, at = np.unique(np.concatenate([ngrams, keys]), return_inverse=True)
        sums = np.zeros((len(distinct), n))
        sums[at[:len(ngrams)]] = ngram_sums
        np.add.at(sums, (at[len(ngrams):], lang[own]), np.log1p(count[own]))
        ngrams, ngram_sums = distinct, sums

    def scores(sums: np.ndarray) -> np.ndarray:
        return np.log((sums + 0.5) / (sums + 0.5).sum(0)).astype(np.float32)

    return LanguageModel(langs.dictionary.to_pylist(), words.dictionary, scores(word_sums), ngrams, scores(ngram_sums))


def score_words(model: LanguageModel, words: pa.Array) -> np.ndarray:
    """Log frequency of each word by language; words without a letter score 0 throughout."""
    known = pc.fill_null(pc.index_in(words, model.words), -1).to_numpy(zero_copy_only=False)
    out = np.zeros((len(words), len(model.languages)), np.float32)
    out[known >= 0] = model.word_scores[known[known >= 0]]
    unseen = np.flatnonzero((known < 0) & (pc.binary_length(words).to_numpy(zero_copy_only=False) > 0))
    if len(unseen) and len(model.ngrams):
        owner, _, grams = _ngrams(words.take(pa.array(unseen)))
        found = np.full(len(owner), -1)
        for gram in reversed(grams):
            open_ = np.flatnonzero((found < 0) & (gram != 0))
            at = np.minimum(np.searchsorted(model.ngrams, gram[open_]), len(model.ngrams) - 1)
            hit = model.ngrams[at] == gram[open_]
            found[open_[hit]] = at[hit]
        hits = found >= 0
        letters = np.maximum(np.bincount(owner[hits], minlength=len(unseen)), 1)
        for k in range(len(model.languages)):
            total = np.bincount(owner[hits], model.ngram_scores[found[hits], k], minlength=len(unseen))
            out[unseen, k] = total / letters
    return out


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the winner's probability) of every row.

    The whole text counts and nothing else.  Without a letter (null and empty
    texts too), or without a learned language, the answer is ``und`` with score 0.
    """
    languages = np.array([*model.languages, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            per_text, codes, words = split_words(part["text"].combine_chunks())
            words = pc.replace_substring_regex(pc.utf8_lower(words), EDGES, "")
            lettered = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
            scored, owner = score_words(model, words), np.repeat(np.arange(len(per_text)), per_text)
            totals = np.stack([np.bincount(owner, scored[codes, k], minlength=len(per_text))
                               for k in range(len(model.languages))] or [np.zeros(len(per_text))], axis=1)
            some = (np.bincount(owner, lettered[codes], minlength=len(per_text)) > 0) & bool(model.languages)
            best = np.where(some, totals.argmax(1), len(model.languages))
            chance = 1 / np.exp(totals - totals.max(1, keepdims=True)).sum(1)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].combine_chunks(), pa.array(languages[best], pa.string()), pa.array(np.where(some, chance, 0.0))],
                names=["doc_id", "lang_pred", "score"])

    return spread(docs.select("doc_id", "text")).mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by checksum of the id, that training never sees."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


@keeps_columns
def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without rows whose text has no recognisable language, all columns as they were.

    If no row teaches a language, every text with a letter stays.
    """
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    model = train(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    if not model.languages:
        return lettered
    known = predict(docs, model).where(F.col("lang_pred") != UNKNOWN).select(F.col("doc_id").alias("_known")).distinct()
    # The text test tells apart rows that repeat an id.
    return lettered.join(known, lettered["doc_id"].eqNullSafe(F.col("_known")), "left_semi")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, by a model that never saw the held-out third."""
    docs = documents(spark, data_dir)
    model = train(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    return predict(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
