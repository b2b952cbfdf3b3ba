"""Secret scan: known credential forms, and random strings by token efficiency.

A vocabulary trained on text encodes words in few tokens and random characters
in many.  A run with few characters per token is therefore suspect, unless it
is a digest or an identifier.  Readable text joined to a random string would
hide it, so the parts between separators are tested as well.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from reelrank.llm.common import documents, slices, spread
from reelrank.llm.tokens import SPLIT

VOCABULARY = "byte_bpe_50k.tiktoken"
# Known forms, in the order in which spans with one start are listed:
# pattern, group whose length counts, and least length.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
# The same matches as the "hex" form, found faster.
LONG_HEX = re.compile(r"[0-9a-f]{16,}")
RANDOM = "random"
# From twelve characters on, the ratio tells random strings from readable ones; words, numbers and words with a
# number, alone or joined, can be as hard to encode and are told apart only from twenty on.
LEAST_RUN = 12
LEAST_NAME = 20
NAME = r"(?:[0-9]*(?:[A-Z]?[a-z]+|[A-Z]+)[0-9]*|[0-9]+)"
NAMES = re.compile(rf"[-_/+]*{NAME}(?:[-_/+]+{NAME})*[-_/+]*=*")
RUN = re.compile(r"[A-Za-z0-9+/_-]{%d,}={0,2}" % LEAST_RUN)
CHARS_PER_TOKEN = 2.0
UUID = r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
PART = re.compile(rf"{UUID}(?![A-Za-z0-9])|[A-Za-z0-9]+=*")
# Digests (32 to 128 hex digits), UUIDs, and words or numbers joined by - _ / or +.
HARMLESS = re.compile(r"[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
                      rf"|{UUID}"
                      r"|[0-9]+|[-_/+]*(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)[-_/+]+)+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)?")

Span = tuple[int, int, str]


def load_encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def known_spans(text: str) -> list[Span]:
    """(start, end, kind) of the known forms, by start, then kind as listed."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(FORMS.items()):
        for m in (LONG_HEX if kind == "hex" else pattern).finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), order, m.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def random_spans(text: str, encoding: tiktoken.Encoding, chars_per_token: float = CHARS_PER_TOKEN) -> list[Span]:
    """Runs of twelve characters or more that the vocabulary encodes badly, digests and identifiers apart.

    Where a run as a whole is readable, its badly encoded parts are listed,
    neighbours as one.  A run can also be a known form, which is then listed
    under both kinds.
    """
    def unreadable(run: str) -> bool:
        return (not (len(run) < LEAST_NAME and NAMES.fullmatch(run)) and not HARMLESS.fullmatch(run)
                and len(run) < chars_per_token * len(encoding.encode_ordinary(run)))

    found = []
    for m in RUN.finditer(text):
        run, at = m.group(), m.start()
        if unreadable(run):
            found.append((at, m.end(), RANDOM))
        elif not run.isalnum():
            for bad, parts in groupby(PART.finditer(run), lambda p: unreadable(p.group())):
                first, *rest = parts
                end = (rest or [first])[-1].end()
                if bad and end - first.start() >= LEAST_RUN:
                    found.append((at + first.start(), at + end, RANDOM))
    return found


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Secrets in every whole text, one row per input row.

    ``n_assign``, ``n_access`` and ``n_hex`` count the known forms and
    ``base_sha256`` is the digest of their list; ``spans`` lists all finds as
    kind:start:end in code points, end exclusive.  A null text has none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary)
        for part in slices(batches, "text"):
            rows = []
            for value in part["text"].to_pylist():
                known = known_spans(value or "")
                extra = random_spans(value or "", encoding)
                kinds = [kind for _, _, kind in known]
                rows.append((*map(kinds.count, FORMS), sha256(_listed(known).encode()).hexdigest(),
                             _listed(sorted(known + extra, key=lambda s: s[0]))))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].combine_chunks(), *map(pa.array, zip(*rows))],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return spread(docs.select("doc_id", "text")).mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the document table."""
    return scan(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
