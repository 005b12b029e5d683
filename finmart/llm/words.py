"""Texts as dictionary-coded words, so that work per word is done once per distinct word of a batch."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class CodedWords(NamedTuple):
    """``code`` gives each word of all texts in order, ``start`` where each text begins (one more at the end)."""

    distinct: list[str]
    code: np.ndarray
    start: np.ndarray

    def hashes(self) -> np.ndarray:
        """A signed 64-bit hash of each distinct word."""
        found = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in self.distinct), np.uint64, len(self.distinct))
        return found.view(np.int64)


def text_slices(data: pa.RecordBatch | pa.Array, texts: pa.Array, most_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch | pa.Array]:
    """``data`` in slices of whole rows with at most so many bytes of text, or one row, to bound memory."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most_bytes, side="right")))
        yield data.slice(at, to - at)
        at = to


def release_memory() -> None:
    """Give freed memory back to the system, as Python workers outlive a job and later ones need it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc keeps what numpy and Python have freed
        trim(0)


def coded_words(texts: pa.Array) -> CodedWords:
    """Words between ASCII white space, A-Z lower-cased; missing texts have none."""
    runs = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat = runs.flatten()
    real = pc.not_equal(flat, "")  # white space at either end leaves empty words
    offsets = runs.offsets.to_numpy() - runs.offsets[0].as_py()
    start = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])[offsets]
    coded = pc.dictionary_encode(flat.filter(real))
    return CodedWords(coded.dictionary.to_pylist(), coded.indices.to_numpy(), start)
