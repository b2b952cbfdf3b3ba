"""Phrases whose words occur together far more often than by chance.

Phrases are counted in a burst trie over word ids: a few levels of trie nodes
with hash containers below.  Each word enters it once, with the words that
follow; every beginning of that sequence is a phrase.  A task that holds too
many sequences writes whole subtrees out as sorted runs, and Spark merges the
runs by ranges of prefixes, where a phrase's count is a sum over neighbouring
rows.  A phrase can only be frequent if all words, pairs and triples in it are.
Two passes over the texts therefore mark frequent words, then pairs and triples
of such words, in bitmaps of a fixed size, and the trie takes in nothing else.
A bitmap has no false negatives, so it saves work and never changes a count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelrank.llm.common import documents, materialize, slices, spread
from reelrank.llm.spans import LOWER, cut_words, runs, text_bytes

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
NO_LANGUAGE = "und"
# A phrase goes if a longer one has at least this percentage of its occurrences.
COVERED_PERCENT = 100
# Bits of each bitmap (a power of two): 8 MB, whatever the corpus size.
BITMAP_BITS = 1 << 26
# Bits in one group of Spark's bitmap functions.
GROUP_BITS = 32768
# Bits by which pairs and triples are told apart while they are counted. The bytes above them are zero, which
# shuffles cheaply; two that share a hash can only be marked for nothing.
HASH_BITS = 40
# Sequences in a hash container before it bursts, and in a task before it writes subtrees out.
CONTAINER_KEYS = 4096
TASK_KEYS = 300_000
# Text that a task works on at once; its arrays take about thirty times as much.
SLICE_BYTES = 4 << 20

_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_WORD = ~_BREAK & ~np.isin(np.arange(256), list(b" \t"))


class PhraseTrie:
    """Counts of word-id sequences, each a string of four-byte ids.

    A node is a dict from the next id to what lies below: another node, or a
    container with the rest of each sequence.  Containers burst into nodes,
    but for the last id a sequence can have.
    """

    class Container(dict):
        pass

    def __init__(self, container_keys: int = CONTAINER_KEYS):
        self.root: dict = {}
        self.container_keys = container_keys

    def _add(self, node: dict, rest: bytes, n: int) -> None:
        while True:
            head, rest = rest[:4], rest[4:]
            below = node.get(head)
            if below is None:
                below = node[head] = self.Container()
            if type(below) is self.Container:
                below[rest] = below.get(rest, 0) + n
                if len(below) > self.container_keys:
                    self._burst(node, head)
                return
            if not rest:  # the sequence ends at a node
                below[b""] = below.get(b"", 0) + n
                return
            node = below

    def _burst(self, node: dict, head: bytes) -> None:
        full, node[head] = node[head], {}
        for rest, n in full.items():
            if rest:
                self._add(node[head], rest, n)
            else:
                node[head][b""] = n

    def add(self, sequences: list[bytes]) -> None:
        for sequence, n in Counter(sequences).items():
            self._add(self.root, sequence, n)

    def _walk(self, below, path: bytes) -> Iterator[tuple[bytes, int]]:
        if isinstance(below, int):
            yield path, below
        else:
            for key, child in below.items():
                yield from self._walk(child, path + key)

    def size(self, below=None) -> int:
        """Sequences held in the trie, or in one subtree."""
        below = self.root if below is None else below
        if type(below) is self.Container:
            return len(below)
        return sum(1 if isinstance(child, int) else self.size(child) for child in below.values())

    def take(self, head: bytes) -> list[tuple[bytes, int]]:
        """Remove the subtree under a first id; its sequences with their counts."""
        return list(self._walk(self.root.pop(head), head))


def _coded(part: pa.Table) -> tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]:
    """Languages, distinct words, and for each word its code (language * words + word) and its piece."""
    languages = pc.fill_null(part["lang"].combine_chunks(), NO_LANGUAGE).dictionary_encode()
    data, offsets = text_bytes(part["text"].combine_chunks())
    inside = _WORD[data]
    opens = runs(inside, offsets)
    words = cut_words(LOWER[data], inside, opens)
    at = np.flatnonzero(opens)
    text = np.searchsorted(offsets, at, "right") - 1
    breaks = np.cumsum(_BREAK[data], dtype=np.int32)[at]
    codes = languages.indices.to_numpy()[text].astype(np.int64) * len(words.dictionary) + words.indices.to_numpy()
    return languages.dictionary, words.dictionary, codes, text + breaks


def _marks(languages: pa.Array, words: pa.Array, codes: np.ndarray) -> np.ndarray:
    """The hash of every word with its language, as Spark computes it from "language word"."""
    table = np.zeros(len(languages) * len(words), np.uint64)
    used = np.flatnonzero(np.bincount(codes, minlength=len(table)))
    heads = [f"{name} ".encode() for name in languages.to_pylist()]
    table[used] = [xxh64_intdigest(heads[c // len(words)] + w, 42)
                   for c, w in zip(used.tolist(), words.take(pa.array(used % len(words))).to_pylist())]
    return table[codes]


def _mix(head: np.ndarray, following: np.ndarray) -> np.ndarray:
    """One hash for a word or pair and the word after it."""
    mixed = head * np.uint64(0x9E3779B97F4A7C15) + following * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ (mixed >> np.uint64(32))


def _short(marks: np.ndarray, pieces: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The words at which a pair, then a triple, begins within one piece, and its hash."""
    pair = np.flatnonzero(pieces[:-1] == pieces[1:])
    triple = np.flatnonzero(pieces[:-2] == pieces[2:])
    return [(pair, _mix(marks[pair], marks[pair + 1])),
            (triple, _mix(_mix(marks[triple], marks[triple + 1]), marks[triple + 2]))]


def _has(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def bitmap_of(rows: DataFrame, hashed: Column, bits: int = BITMAP_BITS) -> np.ndarray:
    """A bitmap with the bit of every row's hash set: ``bits`` / 8 bytes for any number of rows."""
    bits = max(bits, GROUP_BITS)
    at = F.pmod(hashed, F.lit(bits)) + 1  # Spark's bitmap functions count from 1
    groups = (rows.groupBy(F.bitmap_bucket_number(at).alias("g"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("b")))
    found = np.zeros((bits // GROUP_BITS, GROUP_BITS // 8), np.uint8)
    for row in groups.toLocalIterator():
        found[row["g"] - 1] = np.frombuffer(row["b"], np.uint8)
    return found.ravel()


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, n): occurrences of every word in each language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            languages, words, codes, _ = _coded(part)
            n = np.bincount(codes, minlength=1)
            used = np.flatnonzero(n)
            if len(used):
                yield pa.RecordBatch.from_arrays(
                    [languages.take(pa.array(used // len(words))), words.take(pa.array(used % len(words))).cast(pa.large_string()).cast(pa.string()),
                     pa.array(n[used])], names=["lang", "word", "n"])

    return docs.mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def count_short(docs: DataFrame, frequent_words: np.ndarray) -> DataFrame:
    """(hash, n): occurrences of every pair and triple of marked words."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            languages, words, codes, pieces = _coded(part)
            marks = _marks(languages, words, codes)
            known = np.append(_has(shared.value, marks), [False, False])
            for size, (at, hashes) in enumerate(_short(marks, pieces), 2):
                able = np.all([known[at + i] for i in range(size)], axis=0)
                found, n = np.unique(hashes[able] & np.uint64((1 << HASH_BITS) - 1), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["hash", "n"])

    # Hardly a hash repeats within a task, so the rows are shuffled before they are summed.
    return docs.mapInArrow(run, "hash long, n long").repartition("hash").groupBy("hash").agg(F.sum("n").alias("n"))


def count_sequences(docs: DataFrame, frequent_short: np.ndarray, longest: int = LONGEST,
                    task_keys: int = TASK_KEYS) -> DataFrame:
    """(lang, words, n): sorted runs of the longest sequence from each word on.

    A sequence is a marked pair, or up to ``longest`` words in which all triples
    are marked.  It has a row for every run that it occurs in.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent_short)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = {}
        ids: dict[bytes, int] = {}

        def spill(least: int) -> Iterator[pa.RecordBatch]:
            """Write out the largest subtrees until at most ``least`` sequences stay."""
            names = [w.decode() for w in ids]
            subtrees = sorted(((trie.size(below), lang, head) for lang, trie in tries.items()
                               for head, below in trie.root.items()), reverse=True)
            held = sum(size for size, _, _ in subtrees)
            for size, lang, head in subtrees:
                if held <= least:
                    break
                held -= size
                rows = sorted(([names[i] for i in memoryview(s).cast("I")], n) for s, n in tries[lang].take(head))
                words, counts = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(rows)), pa.array(words), pa.array(counts)],
                                                 names=["lang", "words", "n"])

        for part in slices(batches, "text", SLICE_BYTES):
            languages, words, codes, pieces = _coded(part)
            pairs, triples = (at[_has(shared.value, hashes)] for at, hashes in _short(_marks(languages, words, codes), pieces))
            joined = np.zeros(len(codes), bool)
            joined[pairs] = True
            triples = triples[joined[triples] & joined[triples + 1]]
            # How many marked triples follow one another from each word on.
            last = np.arange(len(codes) + 1)
            last[triples] = len(codes)
            ahead = np.minimum.accumulate(last[::-1])[::-1] - np.arange(len(last))
            at, ahead = pairs, np.minimum(ahead + 1, longest - 1)
            used = np.unique(np.concatenate([codes[at], codes[at + 1]]) % len(words))
            local = np.zeros(len(words), np.uint32)
            local[used] = [ids.setdefault(w, len(ids)) for w in words.take(pa.array(used)).to_pylist()]
            raw = local[codes % len(words)].tobytes()
            language = codes[at] // len(words)
            for code in np.unique(language).tolist():
                mine = at[language == code]
                tries.setdefault(languages[code].as_py(), PhraseTrie()).add(
                    [raw[4 * i:4 * (i + 1 + m)] for i, m in zip(mine.tolist(), ahead[mine].tolist())])
            if sum(trie.size() for trie in tries.values()) > task_keys:
                yield from spill(task_keys // 2)
        yield from spill(0)

    return docs.mapInArrow(run, "lang string, words array<string>, n long")


def merge_runs(sequences: DataFrame, least: int, longest: int = LONGEST) -> DataFrame:
    """(lang, phrase, a): the phrases of two words or more that occur ``least`` times.

    In sorted rows, those that begin with a phrase are neighbours.  A phrase at
    either end of a batch may go on in the next one, so it always passes on to
    the last sum.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, n = batch.column("words"), batch.column("n").to_numpy()
            if not len(n):
                continue
            sizes = pc.list_value_length(lists).to_numpy()
            table = np.full((len(n), longest), -1)
            table[np.arange(longest) < sizes[:, None]] = lists.flatten().dictionary_encode().indices.to_numpy()
            language = batch.column("lang").dictionary_encode().indices.to_numpy()
            changes = np.append(True, language[1:] != language[:-1]) | np.append(True, table[1:, 0] != table[:-1, 0])
            for size in range(2, longest + 1):
                changes = changes | np.append(True, table[1:, size - 1] != table[:-1, size - 1])
                starts = np.flatnonzero(changes)
                total = np.add.reduceat(n, starts)
                kept = total >= least
                kept[[0, -1]] = True
                kept &= sizes[starts] >= size
                rows = pa.array(starts[kept])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").take(rows), pa.array([" ".join(w[:size]) for w in lists.take(rows).to_pylist()], pa.string()),
                     pa.array(total[kept])], names=["lang", "phrase", "a"])

    ordered = sequences.repartitionByRange("lang", "words").sortWithinPartitions("lang", "words")
    return (ordered.mapInArrow(run, "lang string, phrase string, a long")
            .groupBy("lang", "phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= least))


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, top: int = TOP,
                 covered_percent: int = COVERED_PERCENT, bitmap_bits: int = BITMAP_BITS) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than by chance.

    Texts are lower-cased (A to Z) and cut at punctuation and line ends; words
    are separated by spaces and tabs.  A phrase of two to ``longest`` words with
    ``a`` >= ``least`` occurrences is scored at its weakest cut: the first part
    occurs ``l`` times, the rest ``r`` times, and the score is 1000 a n / (l r),
    rounded down, with n words in the language.  It goes if a longer phrase that
    holds it has ``covered_percent`` of its occurrences.  Returns lang, rank,
    phrase, a, l, r, n and score.  Ties go to the more frequent phrase, then to
    the smaller one.  A null language counts as "und", null texts are empty,
    repeated rows count again, other columns are ignored, and a table without
    frequent phrases gives no rows.
    """
    texts = spread(docs.select("text", "lang"))
    words = materialize(count_words(texts))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    common = words.where(F.col("n") >= least)
    short = count_short(texts, bitmap_of(common, F.xxhash64(F.concat("lang", F.lit(" "), "word")), bitmap_bits))
    sequences = materialize(count_sequences(texts, bitmap_of(short.where(F.col("n") >= least), F.col("hash"), bitmap_bits), longest))
    phrases = materialize(merge_runs(sequences, least, longest).withColumn("words", F.split("phrase", " ")))

    known = common.select("lang", F.col("word").alias("part"), F.col("n").alias("times")).unionByName(
        phrases.select("lang", F.col("phrase").alias("part"), F.col("a").alias("times")))
    parts = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = (phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", parts(F.lit(1), F.col("k")).alias("first"),
                    parts(F.col("k") + 1, F.size("words")).alias("rest")))
    scored = (cuts.join(known.select("lang", F.col("part").alias("first"), F.col("times").alias("l")), ["lang", "first"])
              .join(known.select("lang", F.col("part").alias("rest"), F.col("times").alias("r")), ["lang", "rest"])
              .join(totals, "lang"))
    # Decimals hold the products, which can pass 64 bits.
    score = F.expr("(1000 * CAST(a AS DECIMAL(18,0)) * CAST(total AS DECIMAL(18,0))) div (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))")
    weakest = (scored.groupBy("lang", "phrase", "a", F.col("total").alias("n"))
               .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    # A phrase inside a longer one lies in the longer one's first or last words, or in those of one between.
    inner = F.array(parts(F.lit(1), F.size("words") - 1), parts(F.lit(2), F.size("words")))
    longer = (phrases.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("b"))
              .groupBy("lang", "phrase").agg(F.max("b").alias("b")))
    kept = (weakest.join(longer, ["lang", "phrase"], "left")
            .where(F.col("b").isNull() | (F.col("b") * 100 < F.col("a") * covered_percent)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score")))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in the document table."""
    return collocations(documents(spark, data_dir))
