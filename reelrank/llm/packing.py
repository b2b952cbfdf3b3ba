"""Best-fit packing of tokenised documents into fixed-length sequences.

How many pieces there are of each length is all that a packing plan needs: at
most ``capacity`` numbers, whatever the corpus size.  The plan solves the
configuration linear program over them.  A configuration is a set of lengths
that fit one sequence; multiplicative weights price the lengths by how far
they are from being covered, and a knapsack dynamic program finds the best
configuration around each length.  Rounding turns the solution into whole
sequences, and best fit places what rounding leaves.  Spark then gives each
piece its place in the plan by its number among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import documents, materialize, number_within, slices, spread
from reelrank.llm.tokens import ByteBpe

CAPACITY = 1024
END_ID = 2
VOCABULARY = "byte_bpe_50k.json"
ROUNDS = 60

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", sequence_id long, offset long"


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenise every text, end it with ``end_id``, and cut what is longer than a sequence.

    A null or empty text is the end id alone.  All pieces of a document but the
    first are full.  Only lengths and checksums leave the tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(vocabulary)
        for part in slices(batches, "text"):
            ids, counts = bpe.encode(part["text"].combine_chunks())
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id).astype("<u4")
            counts = counts + 1
            pieces = -(-counts // capacity)
            doc = np.repeat(np.arange(len(counts)), pieces)
            number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = counts - (pieces - 1) * capacity
            start = np.where(number == 0, 0, first[doc] + (number - 1) * capacity)
            length = np.where(number == 0, first[doc], capacity)
            at = (np.cumsum(counts) - counts)[doc] + start
            raw = memoryview(ids).cast("B")
            crc = [zlib.crc32(raw[4 * a:4 * (a + n)]) for a, n in zip(at.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].combine_chunks().take(pa.array(doc)), pa.array(number, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return spread(docs.select("doc_id", "text")).mapInArrow(run, PIECES)


def _best_fills(prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack over lengths: best price for each room, and the length to add there (0: none)."""
    value, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        options = value[room - 1::-1] + prices[1:room + 1]  # add length 1, 2, ... to the best fill of the rest
        best = int(np.argmax(options))
        value[room], choice[room] = (options[best], best + 1) if options[best] > value[room - 1] else (value[room - 1], 0)
    return value, choice


def _fill(choice: np.ndarray, room: int) -> list[int]:
    lengths = []
    while room > 0:
        if choice[room]:
            lengths.append(int(choice[room]))
            room -= lengths[-1]
        else:
            room -= 1
    return lengths


def solve_configurations(counts: np.ndarray, capacity: int, rounds: int = ROUNDS) -> Counter:
    """Fractional uses of configurations that together cover ``counts`` (by length).

    Each round prices a length by its size and, with a multiplicative weight,
    by how much it lags behind in coverage.  The cheapest way to complete each
    lagging length then covers a share of its demand.
    """
    lengths = np.flatnonzero(counts)
    covered, weight = np.zeros(capacity + 1), np.zeros(capacity + 1)
    weight[lengths] = 1.0
    uses: Counter = Counter()
    for turn in range(1, rounds + 1):
        _, choice = _best_fills(np.where(counts > 0, np.arange(capacity + 1) / capacity * weight, 0), capacity)
        goal = counts * (turn / rounds)
        for length in lengths[::-1].tolist():
            lag = goal[length] - covered[length]
            if lag <= 0:
                continue
            pattern = Counter([length, *_fill(choice, capacity - length)])
            # No other length of the pattern runs ahead by more than a round's share.
            step = min([lag / pattern[length], *(max(goal[x] + counts[x] / rounds - covered[x], 0) / n
                                                 for x, n in pattern.items() if x != length)])
            if step < lag / pattern[length] / 4:
                pattern, step = Counter([length]), 0.0
            for x, n in pattern.items():
                covered[x] += n * step
            if step:
                uses[tuple(sorted(pattern.elements(), reverse=True))] += step
        ahead = covered[lengths] / counts[lengths] - turn / rounds
        weight[lengths] *= np.exp(-np.clip(ahead * rounds, -1, 1) * 0.05)
    return uses


def _best_fit(counts: np.ndarray, capacity: int) -> Counter:
    """Best fit, longest first: each piece goes where it leaves the least room.

    Sequences with equal contents are handled as one entry with a count, so the
    work depends on the number of lengths, not of pieces.
    """
    opened: Counter = Counter()
    for length in range(capacity, 0, -1):
        n = int(counts[length])
        for room, lengths in [*sorted(key for key in opened if key[0] >= length), (capacity, ())]:
            if n == 0:
                break
            each = room // length  # a sequence just used is the tightest one, until it is full
            there = opened.pop((room, lengths), n)
            full = min(there, n // each)
            rest = n - full * each if full < there else 0
            for times, pieces in ((full, each), (int(rest > 0), rest), (there - full - int(rest > 0), 0)):
                if times and (pieces or lengths):
                    opened[room - pieces * length, lengths + (length,) * pieces] += times
            n -= full * each + rest
    total: Counter = Counter()
    for (_, lengths), times in opened.items():
        total[lengths] += times
    return total


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Whole sequences for all pieces: (lengths in a sequence, how many such sequences).

    ``counts[n]`` is the number of pieces of length n.  The plan uses every
    piece exactly once.
    """
    left = np.asarray(counts, np.int64).copy()
    plan: Counter = Counter()
    while left[1:].sum() > 4 * capacity:
        before = left.sum()
        for pattern, share in solve_configurations(left, capacity).most_common():
            need = Counter(pattern)
            times = min(round(share), *(int(left[x]) // n for x, n in need.items()))
            if times > 0:
                plan[pattern] += times
                for x, n in need.items():
                    left[x] -= n * times
        if before - left.sum() < before // 4:
            break
    plan.update(_best_fit(left, capacity))
    return sorted(plan.items(), reverse=True)


def _places(plan: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """The plan as runs of places: (length, first number of that length, first sequence, offset)."""
    used: Counter = Counter()
    rows, sequence = [], 0
    for pattern, times in plan:
        offset = 0
        for length in pattern:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def pack(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.  Each row of ``docs`` is packed, repeated ids
    included; its other columns are ignored.  No rows give no sequences.
    """
    pieces = materialize(cut_pieces(docs, vocabulary, capacity, end_id))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[length] = n
    lengths, firsts, sequences, offsets = _places(plan_sequences(counts, capacity))
    keys = (lengths << 44) + firsts

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("number").to_numpy()
            run = np.searchsorted(keys, (batch.column("length").to_numpy() << 44) + number, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequences[run] + number - firsts[run]), pa.array(offsets[run])],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    numbered = number_within(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "number")
    return (numbered.select("doc_id", "piece", "start", "length", "ids_crc32", F.col("number").cast("long"))
            .mapInArrow(place, PLACED))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table packed into training sequences."""
    return pack(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
