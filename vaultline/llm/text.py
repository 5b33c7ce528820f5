"""Words of whole texts as flat numpy arrays, for operators that work on Arrow batches.

A word is a run of characters other than the six ASCII white-space characters.
Batches are cut into slices of a few megabytes of text, so a task's memory
depends on its longest text and not on how many rows Spark puts in a batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about ``limit`` bytes of ``column``, at least one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size.astype(np.int64) + 64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same on every machine and in every run."""
    if not len(strings):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


class Words:
    """The words of a column of texts: ``codes`` index ``vocabulary``; text i owns ``starts[i]:starts[i + 1]``."""

    def __init__(self, texts: pa.Array, lower: bool = False) -> None:
        texts = texts.cast(pa.string()).fill_null("")
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        coded = split.flatten().dictionary_encode()
        self.vocabulary = coded.dictionary
        codes = coded.indices.to_numpy(zero_copy_only=False)
        starts = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))])
        empty = pc.index(self.vocabulary, "").as_py() if len(self.vocabulary) else -1
        if empty >= 0:
            full = codes != empty
            starts = np.concatenate([[0], np.cumsum(full)])[starts]
            codes = codes[full]
        self.codes, self.starts = codes, starts.astype(np.int64)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return string_hashes(self.vocabulary)[self.codes]


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each ``starts[i]:starts[i + 1]``; empty ranges give 0."""
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return total[starts[1:]] - total[starts[:-1]]


def windows(hashes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the position of each run's first word."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    n = len(hashes) - size + 1
    run = np.zeros(n, np.uint64)
    for k in range(size):
        run = run * np.uint64(0x9E3779B97F4A7C15) + mixed(hashes[k : k + n])
    inside = np.ones(len(hashes), bool)
    ends = starts[1:][np.diff(starts) > 0]
    for k in range(1, size):  # the last size - 1 words of a text begin no full run
        at = ends - k
        inside[at[at >= 0]] = False
    first = np.flatnonzero(inside[:n])
    return mixed(run[first]), first


def utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """All texts as one run of UTF-8 bytes, and where each text starts in it; NULL counts as empty."""
    texts = texts.cast(pa.string()).fill_null("")
    starts = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return data.to_pybytes()[starts[0] : starts[-1]] if data else b"", (starts - starts[0]).astype(np.int64)
