"""Ranked search, token counts and collocations against brute-force versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelrank.llm import lexical_search, phrases, token_counts

# Columns that the operators also use for their own values.
SCHEMA = "doc_id long, text string, lang string, n int, terms string, word string, rank int"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
lower = lambda text: re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def made_up_rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéÖ1", k=rng.randint(1, 4))) for _ in range(60)]
    fixed = ["The Old Mill", "red_fox runs", "a a a a", "x y z u v w"]
    texts = [" ".join(rng.choice([rng.choice(words), rng.choice(fixed)]) + rng.choice(["", "", ".", ",\n", "\t"])
                      for _ in range(rng.randint(1, 40))) for _ in range(150)]
    texts += [None, "", " \n\t", "...", "<|endoftext|>", texts[0], texts[0], "mill " * 3000, "é" * 5000]
    rows = [(i, t, ("en", "fr", None)[i % 3], 1, "t", "w", 2) for i, t in enumerate(texts)]
    return rows + [rows[4], (None, texts[1], "en", 1, "t", "w", 2)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA)


def ranked(rows: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    terms = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(r[1])) for r in rows]
    held = [Counter(t) for t in terms]
    n_docs, total, df = sum(map(bool, terms)), sum(map(len, terms)), Counter(t for h in held for t in h)
    out = []
    for item, text in items:
        scores = []
        for (doc_id, *_), words, h in zip(rows, terms, held):
            m = 25 + 75 * len(words) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * h[t] // (1000 * h[t] + 8 * m))
                        for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text)) if h[t])
            if score:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item, i, doc_id, -s) for i, (s, _, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return out


@pytest.mark.parametrize("pass_bytes", [lexical_search.PASS_BYTES, 30])
def test_ranking_equals_scoring_every_document(spark, docs, pass_bytes):
    texts = ["The old mill, the OLD mill", "red fox", "é1 a b c d e f g h ab ba aa bb cc dd ee", None, "", "unheard of", "mill"]
    items = list(enumerate(texts))
    got = lexical_search.rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"), 7, pass_bytes)
    key = lambda r: (r[0], r[1])
    assert sorted(map(tuple, got.collect()), key=key) == ranked(made_up_rows(), items, 7)


def test_buckets_lose_no_document():
    rng = np.random.default_rng(1)
    impacts = np.where(rng.random((300, 40)) < 0.3, rng.integers(1, 10 ** 6, (300, 40)), 0)
    rows, terms = np.nonzero(impacts)
    bucket = lexical_search.Bucket(np.sqrt((impacts.astype(float) ** 2).sum(1)), rows, terms, impacts[rows, terms])
    for n in (1, 8, 30):
        asked = rng.permutation(40)[:n]
        weights = np.sort(rng.integers(1, 9000, n))[::-1]
        scores = impacts[:, asked] @ weights
        least = int(np.sort(scores)[-10])
        found, exact = bucket.search(asked.tolist(), weights.tolist(), least)
        assert found.tolist() == np.flatnonzero(scores >= least).tolist() and exact.tolist() == scores[found].tolist()


def test_nothing_to_rank(spark, docs):
    items = spark.createDataFrame([(1, "mill")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).isEmpty()
    assert lexical_search.rank_documents(docs, items.limit(0)).isEmpty()


def odd_texts() -> list[str | None]:
    rng = random.Random(2)
    parts = ["a", "s", "t", "'", "re", "v", "ll", " ", "1", "!", "é", "\n", "th", "ing", "er", "日", "́", "S", "Σ", "İ",
             "‍", "\x85", "<|endoftext|>", "<|startoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 70))) for _ in range(3000)]
    return [*texts, None, "", "'", "it's I'LL 'RE've", "ΑΣ ΣΑΣ", "x" * 4000, "ab" * 3000, "\x00 a"]


def test_token_counts_equal_the_tokenizer():
    texts = odd_texts()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    want = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert token_counts.TokenCounter(VOCABULARY).count(pa.array(texts, pa.string())).tolist() == want


def test_stretches_compose_to_one_reading():
    classes = np.random.default_rng(0).integers(0, 7, 5000).astype(np.uint8)
    state, want = token_counts.BETWEEN, []
    for c in classes:
        want.append(token_counts.OPENS[c, state])
        state = token_counts.NEXT[c, state]
    for stretch in (1, 7, 5000, 9000):
        assert token_counts.word_opens(classes, stretch).tolist() == want


def test_token_table(docs):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    sizes = {}
    for row in made_up_rows():
        text = row[1] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        sizes[row[0]] = (len(text.encode()), n, n > 50)
    got = token_counts.count_tokens(docs, VOCABULARY, limit=50).collect()
    assert len(got) == len(made_up_rows()) and all(tuple(r)[1:] == sizes[r["doc_id"]] for r in got)
    assert token_counts.count_tokens(docs.limit(0), VOCABULARY).isEmpty()


def all_phrases(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, c in counts.items():
        frequent = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        covering = Counter()
        for p, a in frequent.items():
            for i in range(len(p)):
                for j in range(i + 1, len(p) + (i > 0)):
                    covering[p[i:j]] = max(covering[p[i:j]], a)
        found = []
        for p, a in frequent.items():
            if covering[p] < a:
                score, k = min((1000 * a * totals[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


# With few bitmap bits most words pass as frequent, which must not change the result.
@pytest.mark.parametrize("bits", [phrases.BITMAP_BITS, 32768])
def test_collocations_equal_counting_everything(docs, bits):
    got = phrases.collocations(docs, least=4, top=50, bitmap_bits=bits)
    assert sorted(map(tuple, got.collect())) == all_phrases(made_up_rows(), 4, 50)
    assert phrases.collocations(docs.limit(0)).isEmpty()


def test_pairs_and_triples_are_counted_by_short_hashes(docs):
    """Every word passes as frequent here; each pair and triple keeps its own count."""
    short = phrases.count_short(docs, np.full(phrases.GROUP_BITS // 8, 255, np.uint8)).collect()
    want = Counter()
    for _, text, lang, *_ in made_up_rows():
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            want.update((lang or "und", *words[i:i + k]) for k in (2, 3) for i in range(len(words) - k + 1))
    assert sorted(r["n"] for r in short) == sorted(want.values())
    assert all(0 <= r["hash"] < 1 << phrases.HASH_BITS for r in short)


def test_collocation_columns(docs):
    assert phrases.collocations(docs, least=4).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def test_trie_bursts_and_keeps_its_counts():
    rng = random.Random(4)
    sequences = [np.array(rng.choices(range(6), k=rng.randint(2, 5)), np.uint32).tobytes() for _ in range(3000)]
    trie = phrases.PhraseTrie(container_keys=20)
    for i in range(0, 3000, 500):
        trie.add(sequences[i:i + 500])
    assert trie.size() == len(set(sequences)) and any(type(below) is dict for below in trie.root.values())
    assert dict(pair for head in list(trie.root) for pair in trie.take(head)) == Counter(sequences) and not trie.root
