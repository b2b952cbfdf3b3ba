"""Words of whole Arrow text columns, cut with array operations on their bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each byte with A to Z in lower case, all others as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts on end, and where each text begins, with the end last.  Null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def runs(inside: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Whether each byte opens a run of ``inside`` bytes; runs end at the places in ``begins`` too."""
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cut = begins[begins < len(inside)]
    opens[cut] = inside[cut]
    return opens


def cut_words(data: np.ndarray, inside: np.ndarray, opens: np.ndarray) -> pa.DictionaryArray:
    """The runs as words in their order, equal words under one code."""
    kept = data[inside]
    edges = np.append(np.flatnonzero(opens[inside]), len(kept))
    return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1,
                                 [None, pa.py_buffer(edges), pa.py_buffer(kept)]).dictionary_encode()
