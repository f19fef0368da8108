"""Words and word shingles of many texts at once, as hashed numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lowered.  Texts are handled in slices of
half a megabyte, so memory in a task does not grow with its partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 512 << 10
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(11).integers(0, 2**64, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACES = np.random.default_rng(12).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words(NamedTuple):
    """Every word of some texts: its hash and its bytes' span; text i has words offsets[i] to offsets[i + 1]."""

    data: np.ndarray
    text_starts: np.ndarray
    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values in which every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def in_small_batches(texts: DataFrame) -> DataFrame:
    """texts, with its session set to hand rows to Python four megabytes at a time unless it has a limit of its own."""
    conf = texts.sparkSession.conf
    conf.set(_BATCH_LIMIT, conf.get(_BATCH_LIMIT, "4m"))
    return texts


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about `limit` bytes of text, one row at least."""
    total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + limit, "right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each followed by one space, and the place where each begins (and the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    blank = pa.scalar(b"", pa.large_binary())
    texts = pc.fill_null(texts.cast(pa.large_string()).cast(pa.large_binary()), blank)
    joined = pc.binary_join_element_wise(texts, blank, pa.scalar(b" ", pa.large_binary()))
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(joined) + 1, joined.offset * 8)
    return np.frombuffer(data, np.uint8, offsets[-1]) if data and offsets[-1] else np.empty(0, np.uint8), offsets


def words_of(texts: pa.Array) -> Words:
    """The hashed words of each text; a null text has none."""
    data, text_starts = text_bytes(texts)
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    begins, ends = edges[0::2], edges[1::2]
    lengths = ends - begins
    if len(lengths):
        first = np.cumsum(lengths) - lengths
        place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
        powers = np.cumprod(np.full(lengths.max(), _STEP, np.uint64))
        hashes = np.add.reduceat(_BYTE_VALUES[_LOWER[data[inside]]] * powers[place], first)
    else:
        hashes = np.empty(0, np.uint64)
    return Words(data, text_starts, scramble(hashes), begins, ends, np.searchsorted(begins, text_starts))


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's runs of `size` words, the word each begins at, and the texts' offsets.

    A text with fewer words has its whole sequence as one shingle; one without words has none.
    """
    hashes, offsets = words.hashes, words.offsets
    counts = np.diff(offsets)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    combined = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        combined += padded[k:k + len(hashes)] * _PLACES[k]
    keep = np.ones(len(hashes), bool)
    for k in range(1, size):
        last = offsets[1:] - k
        keep[last[last >= offsets[:-1]]] = False
    for n in range(1, size):
        at = offsets[:-1][counts == n]
        combined[at] = sum((hashes[at + k] * _PLACES[k] for k in range(n)), np.full(len(at), _PLACES[size + n], np.uint64))
        keep[at] = True
    upto = np.concatenate([[0], np.cumsum(keep)])
    return scramble(combined[keep]), np.flatnonzero(keep), upto[offsets]
