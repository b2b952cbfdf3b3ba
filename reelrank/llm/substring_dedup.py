"""Removal of passages that repeat across documents, by fingerprints of fixed word windows.

Every word starts a suffix.  Suffixes are split into memory-sized groups by
their first words: a rare word is prefix enough, frequent ones are extended by
the words that follow.  Only the first words of a suffix, one window, are
compared, by their fingerprint: a suffix then costs a few bytes, not its words.
Adjoining windows that repeat make up the whole repeated passage.

Each batch of documents first merges its own repeats.  A passage that stands
in every document therefore reaches its group once per batch; its other copies
are decided already and go past the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import documents, slices, split_words, spread

WINDOW_WORDS = 13
GROUP_SUFFIXES = 1_000_000
BLOCK_BYTES = 8 << 20
BATCH_BYTES = 8 << 20
WORD_CELLS = 4096  # resolution of the word frequencies that choose the prefixes
NO_ID = np.iinfo(np.int64).max
FACTOR = np.uint64(0x9E3779B97F4A7C15)
ZSTD = pa.Codec("zstd", compression_level=1)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _squeeze(values: np.ndarray) -> bytes:
    """Compressed differences of an integer array, small where neighbours are close."""
    raw = np.diff(values, prepend=values.dtype.type(0)).tobytes()
    return len(raw).to_bytes(8, "little") + ZSTD.compress(raw, asbytes=True)


def _expand(data: bytes, dtype: type) -> np.ndarray:
    raw = ZSTD.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)
    return np.cumsum(np.frombuffer(raw, dtype), dtype=dtype)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words per text and the hash of each word in turn."""
    per_text, codes, words = split_words(texts)
    hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) if len(words) else np.zeros(0, np.uint64)
    return per_text, hashes[codes]


def _word_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Share of each hash cell among all words, and the number of words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(WORD_CELLS, np.int64)
        for part in slices(batches, "text"):
            counts += np.bincount((_word_hashes(part["text"].combine_chunks())[1] % WORD_CELLS).astype(np.int64),
                                  minlength=WORD_CELLS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(WORD_CELLS)), pa.array(counts)], names=["cell", "n"])

    totals = np.zeros(WORD_CELLS, np.int64)
    for cell, n in docs.select("text").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        totals[cell] = n
    return np.maximum(totals, 1) / max(totals.sum(), 1), int(totals.sum())


def _prefix_groups(words: np.ndarray, n: int, log_share: np.ndarray, least: float, groups: int, width: int) -> np.ndarray:
    """The group of each of the first ``n`` suffixes: its prefix ends where it is rare enough."""
    prefix, rarity = words[:n].copy(), log_share[(words[:n] % WORD_CELLS).astype(np.int64)]
    for j in range(1, width):
        common = np.flatnonzero(rarity > least)
        if not len(common):
            break
        nxt = words[common + j]
        prefix[common] = prefix[common] * FACTOR + nxt
        rarity[common] += log_share[(nxt % WORD_CELLS).astype(np.int64)]
    return (_mix(prefix) % np.uint64(groups)).astype(np.int32)


def batch_suffixes(part: pa.Table, decided: int, groups: int, log_share: np.ndarray, least: float,
                   width: int) -> Iterator[pa.RecordBatch]:
    """Packed suffixes of one batch of documents: those that have to ask, by prefix group, and the rest.

    The rest repeat a document with a smaller id in the batch itself.  They need
    no lookup and form a group of their own, ``decided``, without paths.
    """
    part = part.sort_by("id")
    per_text, words = _word_hashes(part["text"].combine_chunks())
    n = len(words) - width + 1
    if n < 1:
        return
    path = np.zeros(n, np.uint64)
    for j in range(width):
        path = path * FACTOR + words[j:j + n]
    path = _mix(path) << np.uint64(8)  # seven bytes; the group adds to them
    group = _prefix_groups(words, n, log_share, least, groups, width).astype(np.int64)
    ends = np.cumsum(per_text)
    doc = np.repeat(np.arange(len(per_text)), per_text)[:n]
    start = np.arange(n) - (ends - per_text)[doc]
    whole = np.arange(n) + width <= ends[doc]
    path, group, doc, start = path[whole], group[whole], doc[whole], start[whole]
    if not len(path):
        return
    ids, tags = part["id"].to_numpy()[doc], part["tag"].to_numpy()[doc]
    # Within the batch, only the smallest id of a path has to ask its group.
    order = np.argsort(path, kind="stable")
    fresh = np.diff(path[order], prepend=~path[order[:1]]) != 0
    first_id = ids[order][np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
    known = np.zeros(len(path), bool)
    known[order] = ids[order] > first_id
    group[known] = decided
    order = np.argsort(group, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        asks = group[rows[0]] != decided
        yield pa.RecordBatch.from_pydict({
            "grp": pa.array(group[rows[:1]]),
            "paths": [path[rows].view(np.uint8).reshape(-1, 8)[:, 1:].tobytes() if asks else b""],
            **{name: [_squeeze(values[rows])] for name, values in (("ids", ids), ("tags", tags), ("starts", start))}})


def repeated_windows(docs: DataFrame, blocks: int, width: int = WINDOW_WORDS,
                     group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Windows of ``width`` words that also start in a document with a smaller id.

    ``docs`` has columns id, tag and text; the tag tells apart rows that repeat
    an id.  Returns packed rows: ``block`` (pmod of the id's hash) and the
    compressed arrays ``ids``, ``tags`` and ``starts``, one entry per window.
    """
    share, total = _word_frequencies(docs)
    groups = math.ceil(total / group_suffixes) or 1
    log_share, least = np.log(share), math.log(group_suffixes / 8 / max(total, 1))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for k, part in enumerate(slices(batches, "text", BATCH_BYTES), 1):
            yield from batch_suffixes(part, -(first + k), groups, log_share, least, width)

    def subtree(rows: pa.Table) -> pa.Table:
        """The suffixes of one group whose window also opens one in a document with a smaller id, by block."""
        found = {name: np.concatenate([_expand(x.as_py(), np.int64) for x in rows[name]]) for name in ("ids", "tags", "starts")}
        if rows["grp"][0].as_py() >= 0:
            raw = np.frombuffer(b"".join(x.as_py() for x in rows["paths"]), np.uint8).reshape(-1, 7)
            path = np.zeros((len(raw), 8), np.uint8)
            path[:, 1:] = raw
            path = path.reshape(-1).view(np.uint64)
            order = np.argsort(path, kind="stable")
            opens = np.flatnonzero(np.diff(path[order], prepend=~path[order[:1]]))
            smallest = np.minimum.reduceat(found["ids"][order], opens)
            later = np.zeros(len(path), bool)
            later[order] = found["ids"][order] > np.repeat(smallest, np.diff(np.append(opens, len(order))))
            found = {name: values[later] for name, values in found.items()}
        block = (_mix(found["ids"].astype(np.uint64)) % np.uint64(blocks)).astype(np.int64)
        order = np.lexsort((found["starts"], found["ids"], block))
        parts = [p for p in np.split(order, np.flatnonzero(np.diff(block[order])) + 1) if len(p)]
        return pa.table({"block": pa.array([block[p[0]] for p in parts], pa.int32()),
                         **{name: pa.array([_squeeze(v[p]) for p in parts], pa.binary()) for name, v in found.items()}})

    return (docs.mapInArrow(suffixes, "grp long, paths binary, ids binary, tags binary, starts binary").groupBy("grp")
            .applyInArrow(subtree, "block int, ids binary, tags binary, starts binary"))


def remove_repeats(docs: DataFrame, width: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Drop every word covered by a window that a document with a smaller id also has.

    Returns one row per input row: doc_id, ``n_words``, ``n_removed`` and
    ``kept_text``, the words left, joined by one space (``""`` if none; null
    texts have no words).  Repeats are judged on the texts as given.  Rows that
    repeat an id don't count as smaller than each other, and a null id counts
    as the largest.  Other columns are ignored.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(total / block_bytes) or 1
    texts = spread(docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("id"),
                               F.pmod(F.xxhash64("text"), F.lit(1 << 16)).alias("tag"), "text"))
    found = repeated_windows(texts, blocks, width)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = (_mix(batch.column("id").to_numpy().astype(np.uint64)) % np.uint64(blocks)).astype(np.int32)
            yield batch.append_column("block", pa.array(block))

    def apply(rows: pa.Table, windows: pa.Table) -> pa.Table:
        """Cut the windows of one block of documents out of their texts."""
        get = lambda name: np.concatenate([_expand(x.as_py(), np.int64) for x in windows[name]] or [np.zeros(0, np.int64)])
        ids, tags, starts = get("ids"), get("tags"), get("starts")
        order = np.lexsort((tags, ids))
        ids, tags, starts = ids[order], tags[order], starts[order]
        out = []
        for i, tag, text in zip(rows["id"].to_pylist(), rows["tag"].to_pylist(), rows["text"].to_pylist()):
            words = (text or "").encode().split()
            lo, hi = np.searchsorted(ids, [i, i + 1] if i < NO_ID else [i, i], "left")
            hi = len(ids) if i == NO_ID else hi
            mine = starts[lo:hi][tags[lo:hi] == tag]
            kept = words
            if len(mine):
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, mine, 1)
                np.add.at(edge, mine + width, -1)
                kept = [words[k] for k in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
            out.append((None if i == NO_ID else i, len(words), len(words) - len(kept), b" ".join(kept).decode()))
        columns = list(zip(*out)) or [(), (), (), ()]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                         pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.string())],
                        names=["doc_id", "n_words", "n_removed", "kept_text"])

    dealt = texts.mapInArrow(deal, "id long, tag long, text string, block int")
    return (dealt.groupBy("block").cogroup(found.groupBy("block"))
            .applyInArrow(apply, "doc_id long, n_words long, n_removed long, kept_text string"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed per document of the table, and the digest of what is left."""
    return (remove_repeats(documents(spark, data_dir))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))
