"""Corpus operators against brute-force versions, on small tables with odd rows.

All texts, keys and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from reelrank.llm import (exact_dedup, html_text, language, mixing, packing, secrets, sharding, simhash, substring_dedup,
                          tokens, vector_search)
from reelrank.session import shared_dir
from tests.conftest import assert_same_rows, duck_views

# Columns that operators also use for their results.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, keep_id string, size int, key string, "
          "block int, mark string, place string")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    passage = " ".join(rng.choices(words, k=40))
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    texts += [f"{t} {passage}\n{passage}" for t in texts[:8]] + [texts[3] + " one", texts[4].replace(" ", " \t\n")]
    texts += [texts[0]] * 30 + [None, "", " \n ", "x", "a b", "12 !!", passage, " ".join(rng.choices(words, k=9000))]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts()
    rows = [(i * 3 % 113, t, ("en", "fr", None)[i % 3], ("b", "a", None, "a", "a")[i % 5], 1, "k", 2, "k", 3, "m", "p")
            for i, t in enumerate(texts)]
    rows.append(rows[7])  # a row stored twice
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_match_sql(spark, data_root):
    con = duck_views(f"{data_root}/sf0.01")
    con.sql(f"CREATE VIEW documents AS SELECT * FROM '{data_root}/sf0.01/documents.parquet'")
    assert_same_rows(exact_dedup.exact_copies(spark, f"{data_root}/sf0.01"), con, exact_dedup.EXACT_COPIES_SQL)


def test_directory_doubles_until_buckets_fit():
    directory = exact_dedup.split_directory({0: 5, 1: 5, 9: 4}, capacity=6, max_depth=4)
    assert len(directory) == 16 and directory[0] != directory[1] and len(set(directory[8:])) == 1
    assert len(exact_dedup.split_directory({3: 100}, capacity=6, max_depth=4)) == 16  # one overfull cell chains
    assert exact_dedup.split_directory({}, 6, 4) == [0]


def test_drop_copies_keeps_one_row_per_text(docs):
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    squeeze = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    assert sorted(map(squeeze, texts)) == sorted({squeeze(r.text) for r in docs.collect()})


def test_mix_reaches_targets(docs):
    rows = mixing.sample_copies(docs).collect()
    assert len(rows) == docs.count() and rows and mixing.sample_copies(docs).exceptAll(mixing.sample_copies(docs)).isEmpty()
    total = sum(r["size"] for r in rows)
    groups = {r["source"]: (r["source_size"], r["target"]) for r in rows}
    assert sum(t for _, t in groups.values()) == pytest.approx(1.5 * total)
    for source, (size, target) in groups.items():
        mine = [r for r in rows if r["source"] == source]
        assert size == sum(r["size"] for r in mine) and target <= 2 * size + 1e-6
        assert all(r["taken"] <= 2 * r["size"] for r in mine)
        assert abs(sum(r["taken"] for r in mine) - target) <= max(r["size"] for r in mine)


def test_encoder_equals_tokenizer():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    texts = [*made_up_texts(), "<|endoftext|>", "a <|endoftext|> b<|endoftext|>\n<|endoftext", "a  b", " a", "a\n b", "it's I'll\n\n", "<|endoftext|> x", "x　 y", "日本 語 3４ !!"]
    ids, counts = tokens.ByteBpe(VOCABULARY).encode(pa.array(texts, pa.string()))
    at = 0
    for text, n in zip(texts, counts):
        assert ids[at:at + n].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
        at += n


def test_packing_is_gapless_and_whole(docs):
    rows = packing.pack(docs, VOCABULARY, capacity=64).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.03 * sum(r["length"] for r in rows) / 64 + 1
    bpe = tokens.ByteBpe(VOCABULARY)
    want = []
    for d in docs.collect():
        ids = np.append(bpe.encode(pa.array([d.text], pa.string()))[0], 2).astype("<u4")
        first = (len(ids) - 1) % 64 + 1
        cuts = [0, *range(first, len(ids) + 1, 64)]
        want += [(d.doc_id, k, a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((r["doc_id"], r["piece"], r["start"], r["ids_crc32"]) for r in rows) == sorted(want)


def test_plan_uses_every_piece():
    counts = np.zeros(1025, np.int64)
    counts[[700, 324, 500, 24, 1024]] = [50_000, 50_000, 20_000, 20_000, 7]
    plan = packing.plan_sequences(counts)
    used = np.zeros(1025, np.int64)
    for lengths, times in plan:
        assert sum(lengths) <= 1024
        np.add.at(used, list(lengths), times)
    assert (used == counts).all() and sum(t for _, t in plan) <= 60_700


def test_plan_for_many_pieces_takes_no_longer():
    """Few short pieces beside very many long ones leave most of them to the final best fit."""
    counts = np.zeros(1025, np.int64)
    counts[[600, 300]] = [100_000_000, 1_000_000]
    plan = packing.plan_sequences(counts)
    assert sum(times * lengths.count(600) for lengths, times in plan) == 100_000_000
    assert sum(times * lengths.count(300) for lengths, times in plan) == 1_000_000
    assert sum(times for _, times in plan) <= 100_010_000


def test_best_fit_by_counts_equals_best_fit_by_piece():
    rng = np.random.default_rng(5)
    for _ in range(100):
        capacity = int(rng.integers(3, 30))
        counts = np.append(0, rng.integers(0, 6, capacity) * (rng.random(capacity) < 0.5))
        bins = []
        for length in np.repeat(np.arange(capacity + 1), counts)[::-1].tolist():
            fits = [b for b in bins if sum(b) + length <= capacity]
            if not fits:
                fits = [[]]
                bins.append(fits[0])
            max(fits, key=sum).append(length)
        placed = list(packing._best_fit(counts, capacity).elements())
        # Sequences with equal room may swap places, which leaves the same sums.
        assert sorted(map(sum, placed)) == sorted(map(sum, bins))
        assert sorted(itertools.chain(*placed)) == sorted(itertools.chain(*bins))


def test_rare_words_of_the_sample_stay_known(spark):
    """30,000 made-up words that occur once each, beside one frequent word."""
    rare = " ".join("w" + "".join(chr(97 + int(d)) for d in str(i)) for i in range(30_000))
    rows = spark.createDataFrame([(1, rare + " und" * 50, "de"), (2, "and " * 50, "en")], "doc_id long, text string, lang string")
    assert len(language.train(rows).words) == 30_002


def test_near_groups_match_brute_force(docs):
    rows = simhash.near_groups(docs).collect()
    def plain(text):
        words = (text or "").encode().lower().split()
        shingles = [words[i:i + 3] for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxh64_intdigest(b" ".join(s), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert sorted((r.doc_id, int(r.fingerprint, 16)) for r in rows) == sorted((d.doc_id, plain(d.text)) for d in docs.collect())
    marks = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    root = {i: i for i in marks}
    for _ in marks:
        for a, b in itertools.combinations(marks, 2):
            if (marks[a] ^ marks[b]).bit_count() <= 2:
                root[a] = root[b] = min(root[a], root[b])
    assert {r.doc_id: r.component_id for r in rows} == root


def test_one_document_of_each_group_stays(spark):
    text = "one two three four five six"
    rows = [(4, text), (4, text.upper()), (4, "quite another text about other things"), (9, text + " "), (None, text.title()),
            (None, "a text without any id at all")]
    kept = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text.lower() for r in kept) == sorted([text, rows[2][1], rows[5][1]])
    assert [r.doc_id for r in kept if r.text.lower() == text] == [4]


def test_near_links_join_chains(spark):
    chain = [0, 3, 15, 63, 1 << 63 | 63]  # neighbours differ in two bits or one
    marks = spark.createDataFrame([(m - (1 << 64) if m >> 63 else m,) for m in [*chain, 1 << 40 | 1023]], "mark long")
    edges = simhash.components(simhash.near_links(marks)).collect()
    assert len(edges) == 4 and len({e.v for e in edges}) == 1


def test_shards_hold_every_row_once(spark, docs):
    records, buckets = sharding.shuffle_to_shards(docs, f"{shared_dir(spark)}/test-shards-{uuid.uuid4().hex}", 4, 4000)
    assert buckets.count() > 4
    assert records.select(*docs.columns).exceptAll(docs).isEmpty() and records.count() == docs.count()
    slots = {}
    for r in records.join(buckets, ["_shard", "_bucket"]).collect():
        slots.setdefault(r["_shard"], []).append(r["_first"] + r["_at"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    moved = spark.range(5000).select(sharding.choose_shard(F.col("id"), 8).alias("a"), sharding.choose_shard(F.col("id"), 9).alias("b"))
    assert {r.b for r in moved.where("a != b").collect()} == {8}


def test_repeats_match_brute_force(docs):
    rows = [(d.doc_id, (d.text or "").encode().split()) for d in docs.collect()]
    first: dict[tuple, int] = {}
    for i, words in sorted(rows):
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), i)
    want = []
    for i, words in rows:
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < i for j in range(13)}
        want.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    assert sorted(map(tuple, substring_dedup.remove_repeats(docs, block_bytes=3000).collect())) == sorted(want)


def test_copies_ask_their_group_once_per_batch():
    text = " ".join(f"w{k}" for k in range(40))
    part = pa.table({"id": range(500), "tag": [0] * 500, "text": [text] * 500})
    rare = np.full(substring_dedup.WORD_CELLS, -20.0)
    rows = [r for b in substring_dedup.batch_suffixes(part, -1, 3, rare, -5.0, 13) for r in b.to_pylist()]
    sizes = {r["grp"]: len(substring_dedup._expand(r["ids"], np.int64)) for r in rows}
    assert sum(n for group, n in sizes.items() if group >= 0) == 28 and sizes[-1] == 499 * 28


def test_held_out_languages(spark, data_root):
    got = language.document_languages(spark, f"{data_root}/sf0.1").where("held_out")
    truth = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "lang")
    right = got.join(truth, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_language_of_odd_texts(docs):
    model = language.train(docs.select("text", "lang"))
    for r in language.predict(docs.where("text IS NULL OR text IN ('', '12 !!', 'x')"), model).collect():
        assert 0 <= r.score <= 1
    assert {r.lang_pred for r in language.predict(docs.where("text IS NULL OR text = '12 !!'"), model).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    texts = ["the house and the tree"] * 3000 + ["la maison et le jardin"] * 2
    rows = [(i, t, "fr" if t.startswith("la") else "en") for i, t in enumerate(texts)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_docs=100)
    assert model.languages == ["en", "fr"]
    drawn = np.exp(model.word_scores[model.words.index("house").as_py()][0])
    assert 0.15 < drawn < 0.25  # one of five words, from some of the copies


def test_unlabelled_documents_stay(spark):
    rows = [(1, "some words", None), (2, "12 !!", None), (3, None, None), (None, "more words", None), (5, "", None)]
    kept = language.keep_known_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(r.text for r in kept.collect()) == ["more words", "some words"]


def test_secrets(spark):
    key = "q7Zp0XvR3kLm9TtYw2Bn"  # made up
    texts = [f'é token = "{key}" end', "api_key=short", "AKIA" + "X9" * 8, "x " + "0123456789abcdef" + " z", f"see {key}Hd8 now",
             "id 123e4567-e89b-12d3-a456-426614174000", None, "", "a_long_readable_identifier_name"]
    rows = secrets.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                        os.path.join(os.environ["TOKENIZER_DIR"], secrets.VOCABULARY)).orderBy("doc_id").collect()
    assert [(r.n_assign, r.n_access, r.n_hex) for r in rows] == [(1, 0, 0), (0, 0, 0), (0, 1, 0), (0, 0, 1)] + [(0, 0, 0)] * 5
    assert rows[0].base_sha256 == hashlib.sha256(b"assign:2:31").hexdigest()
    assert rows[4].spans == "random:4:27" and [r.spans for r in rows[5:]] == [""] * 4


def test_random_strings_beside_readable_text():
    encoding = secrets.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], secrets.VOCABULARY))
    found = lambda text: [text[a:b] for a, b, _ in secrets.random_spans(text, encoding)]
    path, rng = "platform/infrastructure/environments/production/credentials/", random.Random(3)
    for n in (12, 16, 19, 24, 40):  # made-up keys
        key = "x7Q" + "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=n - 3))
        assert found(f"see {key} now") == found(f"in {path}{key}") == found(f"{key}/{path}") == [key]
    assert found(path + "x7Qz9Lw/K7vR2pN+b4TzQ8m") == ["x7Qz9Lw/K7vR2pN+b4TzQ8m"]
    assert found(f"{path}123e4567-e89b-12d3-a456-4266a4b7c0d1 2024-01-15T10 take_2d_int16 getElementById Donaudampfschiff") == []


def test_main_text():
    page = """<html><head><title>T</title><body class="has-sidebar"><header><h2>Site</h2></header><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies</div><article><header><h1>Head &amp; shoulders</h1></header><p>First   line<br>goes on.
    <p>Short.</p><div class="ad">Buy</div><form>Mail <input></form><section class="comments"><p>Nice!</p></section></article>
    <aside>More</aside><footer>&copy;</footer><script>if (a < b) "</p>"</script></body></html>"""
    assert html_text.main_text(page) == "Head & shoulders\nFirst line goes on.\nShort."
    loose = "<div id=nav><a>a</a><a>b</a></div><div id=text><h1>Title</h1><p>" + "long text " * 30 + "</p><p>End.</p></div>"
    assert html_text.main_text(loose) == "Title\n" + ("long text " * 30).strip() + "\nEnd."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p> </p>") == ""


def test_marks_on_page_wrappers():
    body = "<h1>Title</h1><p>" + "long text " * 30 + "</p><p>Short.</p><p>" + "more text " * 20 + "</p>"
    want = "\n".join(["Title", ("long text " * 30).strip(), "Short.", ("more text " * 20).strip()])
    rest = "<div class='ad'>Buy this</div><div class='comments'>" + "<p>" + "I think so too " * 60 + "</p></div>"
    for inner in (body, f"<article>{body}</article>", f"<main>{body}</main>"):
        for start, end in (("<form id=aspnetForm>", "</form>"), ("<div class='content with-sidebar'>", "</div>"),
                           ("<form><div class='post has-comments'><div id=no-banner>", "</div></div></form>")):
            for page in (f"{start}<nav>Menu</nav>{inner}{rest}{end}<footer>F</footer>", f"{start}{inner}{end}{rest}"):
                assert html_text.main_text(f"<html><body>{page}</body></html>") == want
    nested = "<div class=ad>" * 50_000 + body
    assert html_text.main_text(nested) == want


def test_top_matches_are_exact(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 12)).astype(np.float32)
    x[50:90] = x[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(400, None), (401, [None] * 12), (402, [float("nan")] * 12), (403, [1.0])]
    got = vector_search.top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0,
                                    shard_vectors=60).collect()
    whole, want = np.floor(256 * x.astype(float)), []
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        want += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)]
    assert sorted(map(tuple, got)) == want


def test_large_components_score_exactly(spark):
    rng = np.random.default_rng(4)
    whole = rng.integers(-4 * 10 ** 8, 4 * 10 ** 8, size=(60, 3))
    rows = [(i, (v / 256).tolist()) for i, v in enumerate(whole)]
    got = vector_search.top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=3)
    scores = sorted(((-sum(int(a) * int(b) for a, b in zip(whole[0], v)), i) for i, v in enumerate(whole) if i))[:3]
    assert [(r.vec_id, -r.score) for r in got.orderBy("rank").collect()] == [(i, s) for s, i in scores]


def test_pipeline_stages_keep_columns(spark, docs, empty):
    for frame in (docs, empty):
        kept = frame
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = corpus_pipeline.materialize(stage(spark, kept, ""))
            assert kept.columns == docs.columns
        assert packing.pack(kept, VOCABULARY).count() >= kept.count()


def test_empty_tables(spark, empty):
    assert exact_dedup.find_copies(empty).isEmpty() and mixing.sample_copies(empty).isEmpty()
    assert simhash.near_groups(empty).isEmpty() and substring_dedup.remove_repeats(empty).isEmpty()
    assert language.predict(empty, language.train(empty)).isEmpty()
    assert html_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.top_matches(none, F.col("vec_id") % 50 == 0).isEmpty()
    records, _ = sharding.shuffle_to_shards(empty, f"{shared_dir(spark)}/test-shards-{uuid.uuid4().hex}")
    assert records.isEmpty()


def test_stages_leave_all_columns_alone(spark):
    """Columns with the names that the stages use inside come back unchanged."""
    names = ["_sha", "_id", "_hash", "_copy", "_copies", "_known", "_bucket", "mark", "n.b"]
    texts = [f"made up text number {i} of words {i * 7} and more" for i in range(30)]
    rows = [(i, t, "en", "a", *[f"{n}{i}" for n in names]) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    for stage in (language.keep_known_languages, exact_dedup.drop_copies, simhash.drop_near_copies, mixing.mix_documents):
        kept = stage(frame)
        assert kept.columns == frame.columns
        found = [tuple(r) for r in kept.collect()]
        assert found and set(found) <= set(rows)
    records, _ = sharding.shuffle_to_shards(frame.drop("n.b"), f"{shared_dir(spark)}/test-shards-{uuid.uuid4().hex}", 2)
    assert {(r["doc_id"], r["column_bucket"]) for r in records.collect()} == {(r[0], r[10]) for r in rows}


def test_vectors_with_large_components_take_part(spark):
    rows = [(0, [1.0, 2.0, 0.5]), (1, [2_000_000.0, 0.0, 0.0]), (2, [1.0, 1.0, 1.0]), (3, [-1e12, 3.0, 0.0]), (4, [3e30, 1.0, 1.0]),
            (5, [float("inf"), 1.0, 1.0]), (6, [0.0, 1e9, 7.0])]
    whole = {i: [int(x * 256) for x in v] for i, v in rows if i != 5}  # all are whole multiples of 1/256
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in vector_search.top_matches(frame, F.col("vec_id") % 2 == 0, k=6).orderBy("query_id", "rank").collect()]
    want = []
    for q in (0, 2, 4, 6):
        scores = sorted((-max(min(sum(a * b for a, b in zip(whole[q], v)), 2 ** 63 - 1), -2 ** 63), i) for i, v in whole.items() if i != q)
        want += [(q, r, i, -s) for r, (s, i) in enumerate(scores, 1)]
    assert got == want
