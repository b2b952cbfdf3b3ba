"""Token counts of whole texts by a tokenizer compiled into two transducers.

The first reads characters and marks where a word of the tokenizer's split
pattern opens.  It has so few states that every way in which a stretch of text
can map entry states to exit states has a number.  All stretches are therefore
read at once, and a parallel prefix scan over their numbers gives each its true
entry state.  The second transducer reads the bytes of a word, and each of its
transitions carries the number of tokens that the byte adds to or takes from
the count.  Its states are compiled when a text first reaches them.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from reelrank.llm.common import documents, slices, spread
from reelrank.llm.spans import cut_words
from reelrank.llm.tokens import byte_letters

VOCABULARY = "word_bpe_49k.json"
LIMIT = 2048
SLICE_BYTES = 4 << 20
STRETCH = 256
# Compiled states that a worker keeps; beyond them it starts afresh.
STATES_KEPT = 1_000_000

# The split pattern that the character transducer reads.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Character classes.  An apostrophe that a contraction's letters follow has a class by their number.
SPACE, LETTER, NUMBER, OTHER, SHORT, LONG, SPECIAL = range(7)
# States: between words, in letters, in other signs, one or two letters before a contraction ends.
BETWEEN, LETTERS, SIGNS, ONE_LEFT, TWO_LEFT = range(5)
# (next state, whether a word opens) by class, in the order of the states.
MOVES = {
    SPACE: [(BETWEEN, 0)] * 5,
    LETTER: [(LETTERS, 1), (LETTERS, 0), (LETTERS, 1), (BETWEEN, 0), (ONE_LEFT, 0)],
    NUMBER: [(BETWEEN, 1)] * 5,
    OTHER: [(SIGNS, 1), (SIGNS, 1), (SIGNS, 0), (SIGNS, 1), (SIGNS, 1)],
    SHORT: [(ONE_LEFT, 1), (ONE_LEFT, 1), (SIGNS, 0), (ONE_LEFT, 1), (ONE_LEFT, 1)],
    LONG: [(TWO_LEFT, 1), (TWO_LEFT, 1), (SIGNS, 0), (TWO_LEFT, 1), (TWO_LEFT, 1)],
    SPECIAL: [(BETWEEN, 1)] * 5,
}
NEXT = np.array([[to for to, _ in MOVES[c]] for c in range(7)], np.uint8)
OPENS = np.array([[opens for _, opens in MOVES[c]] for c in range(7)], bool)

# Lone surrogates can't occur in a text: they stand for special tokens and for the ends of texts.
SPECIAL_MARK, END_MARK = "\ud800", "\ud801"


def _state_maps() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every map of entry to exit states that some text causes; (map, class) -> map; (map, map) -> both in turn."""
    maps = [tuple(range(NEXT.shape[1]))]
    after = []
    for states in maps:  # grows while it is read
        reached = [tuple(int(row[s]) for s in states) for row in NEXT]
        maps.extend(dict.fromkeys(m for m in reached if m not in maps))
        after.append([maps.index(m) for m in reached])
    both = [[maps.index(tuple(second[s] for s in first)) for second in maps] for first in maps]
    return np.array(maps, np.uint8), np.array(after, np.uint16), np.array(both, np.uint16)


MAPS, AFTER, BOTH = _state_maps()


def word_opens(classes: np.ndarray, stretch: int = STRETCH) -> np.ndarray:
    """Whether a word opens at each character, the text beginning between words."""
    rows = -(-len(classes) // stretch)
    grid = np.zeros((rows, stretch), np.uint8)  # filled up with spaces
    grid.ravel()[:len(classes)] = classes
    columns = np.ascontiguousarray(grid.T)
    maps = np.zeros(rows, np.uint16)
    for column in columns:
        maps = AFTER[maps, column]
    step = 1
    while step < rows:  # after each turn a map covers twice as many stretches
        maps = np.concatenate([maps[:step], BOTH[maps[:-step], maps[step:]]])
        step *= 2
    states = np.concatenate([[BETWEEN], MAPS[maps[:-1], BETWEEN]]).astype(np.uint8)
    opens = np.empty(columns.shape, bool)
    for i, column in enumerate(columns):
        opens[i] = OPENS[column, states]
        states = NEXT[column, states]
    return opens.T.ravel()[:len(classes)]


@lru_cache(1)
def character_classes() -> np.ndarray:
    """The class of each code point, as the tokenizer's own pattern engine sees it."""
    classes = np.full(0x110000, OTHER, np.uint8)
    points = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)])
    text = "".join(map(chr, points))
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for _, (start, end) in Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(text):
            classes[points[start:end]] = kind
    classes[[ord(SPECIAL_MARK), ord(END_MARK)]] = SPECIAL, SPACE
    return classes


def classify(points: np.ndarray) -> np.ndarray:
    """Character classes of lower-case text, contractions marked at their apostrophe."""
    classes = character_classes()[points]
    at = np.flatnonzero(points == ord("'"))
    one, two = (np.append(points, [0, 0])[at + i] for i in (1, 2))
    classes[at[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pairs = one.astype(np.int64) << 21 | two
    classes[at[np.isin(pairs, [ord(a) << 21 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
    return classes


class WordTransducer:
    """Counts the byte-pair tokens of a word, byte by byte.

    The tokens of every beginning of a word are settled: its last token is the
    one that fits the last token of what stands before it.  A state holds the
    places where a token may have begun that is still open, each with its node
    in the tree of all tokens, the token before it, and the count up to there
    relative to the present one.  The last byte of a word is a symbol of its own.
    """

    def __init__(self, vocabulary: dict[str, int], merges: Sequence, suffix: str):
        letters = byte_letters()

        def symbols(token: str) -> tuple[int, ...]:
            ends = token.endswith(suffix)
            found = [letters[c] for c in (token[:-len(suffix)] if ends else token)]
            return (*found[:-1], found[-1] + 256 * ends)

        self.children: list[dict[int, int]] = [{}]
        self.token: list[int | None] = [None]
        self.symbols = {}
        for text, token in vocabulary.items():
            node = 0
            self.symbols[token] = symbols(text)
            for symbol in self.symbols[token]:
                if symbol not in self.children[node]:
                    self.children[node][symbol] = len(self.children)
                    self.children.append({})
                    self.token.append(None)
                node = self.children[node][symbol]
            self.token[node] = token
        pairs = (m.split(" ") if isinstance(m, str) else m for m in merges)
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        self._fits: dict[tuple[int | None, int], bool] = {}
        self._reset()

    def _reset(self) -> None:
        start = ((0, None, 0),)
        self.states, self.numbers = [start], {start: 0}
        self.moves: list[dict[int, tuple[int, int]]] = [{}]

    def _encode(self, symbols: tuple[int, ...]) -> list[int]:
        """Tokens by merging, which defines them; used on two tokens at most."""
        tokens = [self.token[self.children[0][s]] for s in symbols]
        while len(tokens) > 1:
            (_, merged), at = min((self.merges.get(pair, (len(self.merges), 0)), i)
                                  for i, pair in enumerate(zip(tokens, tokens[1:])))
            if _ == len(self.merges):
                break
            tokens[at:at + 2] = [merged]
        return tokens

    def _follows(self, before: int | None, token: int) -> bool:
        key = before, token
        if key not in self._fits:
            head = () if before is None else (before,)
            text = sum((self.symbols[t] for t in (*head, token)), ())
            self._fits[key] = self._encode(text) == [*head, token]
        return self._fits[key]

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        opened, last, count = [], None, 0
        for node, before, relative in self.states[state]:
            node = self.children[node].get(symbol)
            if node is None:
                continue
            token = self.token[node]
            if last is None and token is not None and self._follows(before, token):
                last, count = token, relative + 1
            if self.children[node]:
                opened.append((node, before, relative))
        reached = (*((node, before, relative - count) for node, before, relative in opened), (0, last, 0))
        number = self.numbers.setdefault(reached, len(self.states))
        if number == len(self.states):
            self.states.append(reached)
            self.moves.append({})
        self.moves[state][symbol] = number, count
        return number, count

    def count(self, word: bytes) -> int:
        if len(self.states) > STATES_KEPT:
            self._reset()
            self._fits.clear()
        state = total = 0
        moves = self.moves
        for symbol in word[:-1]:
            state, added = moves[state].get(symbol) or self._compile(state, symbol)
            total += added
        symbol = word[-1] + 256
        return total + (moves[state].get(symbol) or self._compile(state, symbol))[1]


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library does for a word-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        if split["pattern"] != {"Regex": PATTERN} or not model["end_of_word_suffix"]:
            raise ValueError(f"{path} is not a vocabulary with word ends and the split pattern {PATTERN}")
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.words = WordTransducer(model["vocab"], model["merges"], model["end_of_word_suffix"])

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null has none."""
        text = END_MARK.join(t or "" for t in texts.to_pylist()) + END_MARK
        for token in self.special:
            text = text.replace(token, SPECIAL_MARK)
        # Lower case letter by letter: a sigma stays the same at the end of a word.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        classes = classify(points)
        opens = word_opens(classes)
        # The same marks for bytes: a character's first byte is where its word opens.
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        first = (data & 0xC0) != 0x80
        character = np.cumsum(first, dtype=np.int32) - 1
        words = cut_words(data, (classes != SPACE)[character], opens[character] & first)
        mark = SPECIAL_MARK.encode("utf-8", "surrogatepass")
        counts = np.array([1 if w == mark else self.words.count(w) for w in words.dictionary.to_pylist()], np.int64)
        before = np.concatenate([[0], np.cumsum(counts[words.indices.to_numpy()])]) if len(words) else np.zeros(1, np.int64)
        ends = np.cumsum(opens)[points == ord(END_MARK)]
        return np.diff(before[ends], prepend=0)


@lru_cache(1)
def load_counter(path: str) -> TokenCounter:
    """One counter for all tasks of a worker."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = LIMIT) -> DataFrame:
    """Bytes and tokens of every whole text: doc_id, n_bytes, n_tokens and over_limit.

    ``over_limit`` tells whether a text has more than ``limit`` tokens.  Special
    tokens written in a text count as one.  A null text counts as empty and has
    no tokens.  There is one row per input row, repeated rows included; other
    columns are ignored, and an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            texts = part["text"].combine_chunks()
            n = load_counter(vocabulary).count(texts)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].combine_chunks(), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()), pa.array(n),
                 pa.array(n > limit)], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return spread(docs.select("doc_id", "text")).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the document table."""
    return count_tokens(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
