"""Token ids of whole Arrow columns under a byte-level BPE vocabulary.

Natural text repeats its words, and the vocabulary's split pattern never joins
what stands on both sides of a single space.  Each distinct word is therefore
encoded once per column and its ids are copied to all its places, which gives
the same ids as encoding every text for a fraction of the time.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

# The split pattern of the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space in the pattern's sense, as a regular-expression class.
_SPACES = r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
# Texts in which a space doesn't stand between two other characters.
IRREGULAR = f"^{_SPACES}|{_SPACES}$| {_SPACES}|{_SPACES} "


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Printable bytes stand for themselves; the others take the letters from 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Encoder for a ``tokenizers`` file with a byte-level BPE model.

    A special token written in a text gets its own id, as the library gives it.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self._bpe = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._special, self._marks = special, "|".join(map(re.escape, special))
        self._opens = np.zeros(max(ranks.values()) + 1, bool)  # ids whose first byte is a space
        self._opens[[i for token, i in ranks.items() if token[:1] == b" "]] = True

    def _whole(self, text: str) -> list[int]:
        """The ids of one text with its special tokens."""
        if not self._marks:
            return self._bpe.encode_ordinary(text)
        ids: list[int] = []
        for part in re.split(f"({self._marks})", text):
            ids += [self._special[part]] if part in self._special else self._bpe.encode_ordinary(part)
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts on end, and the number of ids of each text (null: none)."""
        texts = pc.fill_null(texts, "")
        odd = pc.match_substring_regex(texts, IRREGULAR)
        for token in self._special:
            odd = pc.or_(odd, pc.match_substring(texts, token))
        chunks = pc.split_pattern(pc.if_else(odd, "", texts), " ")
        offsets = chunks.offsets.to_numpy().astype(np.int64)
        offsets -= offsets[0]
        encoded = chunks.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)

        # One entry per distinct word: the ids of " word".  An empty text's only chunk is "".
        words = pc.replace_substring_regex(encoded.dictionary, "^$", "x")
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0].as_py()
        ids = np.array(self._bpe.encode_ordinary(" " + joined) if len(words) else [], np.uint32)
        starts = np.flatnonzero(self._opens[ids])
        # Then one entry per text: its first chunk, which no space precedes, or an irregular text whole.
        firsts = chunks.flatten().take(pa.array(offsets[:-1])).to_pylist()
        for i in np.flatnonzero(odd.to_numpy(zero_copy_only=False)):
            firsts[i] = texts[i].as_py()
        own = [self._whole(t) for t in firsts]
        sizes = np.concatenate([np.diff(np.append(starts, len(ids))), np.fromiter(map(len, own), np.int64, len(own))])
        table = np.concatenate([ids, *(np.array(x, np.uint32) for x in own)]) if own else ids
        codes[offsets[:-1]] = len(words) + np.arange(len(texts))

        begin = np.cumsum(sizes) - sizes
        n = sizes[codes]
        total = np.cumsum(n)
        places = np.repeat(begin[codes] - (total - n), n) + np.arange(total[-1] if len(total) else 0)
        per_text = np.diff(np.concatenate([[0], total])[offsets])
        return table[places], per_text
