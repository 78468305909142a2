"""Word-level dictionary coding of Arrow text batches.

Natural text repeats its words, so per-word work is done once per distinct
word and spread back over the documents with numpy.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def plain(texts) -> pa.Array:
    """A contiguous array of the texts in which null is the empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return pc.fill_null(texts.cast(pa.large_string()), "")


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a batch into runs of whole texts of about ``limit`` bytes, so that memory stays bounded."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def coded(words: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Codes of all listed words, the offsets of each list, and the distinct words."""
    offsets = words.offsets.to_numpy().astype(np.int64)
    encoded = words.flatten().dictionary_encode()
    return encoded.indices.to_numpy(), offsets - offsets[0], encoded.dictionary


def spread(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Concatenate the value run of every code, in order."""
    counts = sizes[codes]
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    places = np.repeat(starts[codes] - (ends - counts), counts)
    places += np.arange(total)
    return values[places]


def summed(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between successive offsets; an empty run sums to 0."""
    ends = np.concatenate(([0], np.cumsum(values)))
    return ends[offsets[1:]] - ends[offsets[:-1]]


def release_memory() -> None:
    """Give freed memory back to the machine.

    A Python worker outlives its task and would keep it, while later tasks run in other workers.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)
