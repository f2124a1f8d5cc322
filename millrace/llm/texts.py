"""Whole texts of Arrow batches as words, for operators that run in Python.

A word is a run of anything but the six ASCII white space characters. Texts
are handled in slices of a few megabytes, so memory stays bounded however many
rows a batch holds; one text always stays whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Row ranges of the batches whose texts add up to about SLICE_BYTES, each
    with its texts; NULL texts are empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start)
            start = stop
        del batch, texts
        pa.default_memory_pool().release_unused()  # else a worker keeps its largest batch for good


class Words(NamedTuple):
    """Words of several texts: text ``i`` has ``codes[starts[i]:starts[i + 1]]``,
    which are places in ``distinct``."""

    starts: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def split_words(texts: pa.Array) -> Words:
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten().dictionary_encode()
    codes = flat.indices.to_numpy(zero_copy_only=False)
    offsets = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))))
    filled = pc.binary_length(flat.dictionary).to_numpy(zero_copy_only=False)[codes] > 0 if len(codes) else np.zeros(0, bool)
    starts = np.concatenate(([0], np.cumsum(filled)))[offsets]
    return Words(starts, codes[filled], flat.dictionary)


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each range between two successive ``starts``."""
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[starts])
