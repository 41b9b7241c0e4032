"""Texts of an Arrow batch as one flat byte array, cut into words and hashed without a Python loop over words.

White space is the ASCII space and the controls 0x09 to 0x0D; everything else belongs to a word. Null texts
count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHUNK_BYTES = 4 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240607)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """The texts in order, in slices of about `size` bytes (one longer text makes a slice of its own)."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def add_from_texts(df: DataFrame, text: str, new: dict[str, str], columns: Callable[[pa.Array], list[pa.Array]], keep_text: bool = True) -> DataFrame:
    """Add the columns `new` (name to type), made from the text column in Arrow batches; columns of these names are replaced.

    Without keep_text the text itself doesn't travel back from the tasks' Python side."""
    names = [f"`{c}`" for c in df.columns if c not in new and (keep_text or c != text)]
    rest = df.select(*names, F.col(f"`{text}`").cast("string").alias("__text"))
    kept = len(names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_chunks(batch.column(kept)):
                others = [c.slice(start, len(texts)) for c in batch.columns[:kept]]
                yield pa.RecordBatch.from_arrays([*others, *columns(texts)], names=[*batch.schema.names[:kept], *new])

    added = StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in new.items()))
    return rest.mapInArrow(run, StructType([*rest.schema.fields[:kept], *added.fields]))


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a large_string array without nulls, and the offsets of its texts in them."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


@dataclass
class Words:
    """Words of several texts: byte bounds in `raw`, 64-bit hashes, and for each text where its words start."""

    raw: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # one more than texts: text i has the words first[i] to first[i + 1] - 1

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(texts: pa.Array, lower: bool = False, apart: np.ndarray = SPACE) -> Words:
    """The words between bytes for which `apart` is true."""
    raw, bounds = flat_bytes(texts)
    if lower:
        raw = LOWER[raw]
    inside = np.zeros(len(raw) + 1, dtype=bool)
    np.logical_not(apart[raw], out=inside[:-1])
    opens = inside[:-1].copy()
    opens[1:] &= ~inside[:-2]
    edges = bounds[:-1][np.diff(bounds) > 0]
    opens[edges] = inside[edges]
    closes = inside[:-1].copy()
    closes[:-1] &= ~inside[1:-1]
    last = bounds[1:][np.diff(bounds) > 0] - 1
    closes[last] = inside[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(raw, starts, ends, _word_hashes(raw, starts, ends), np.searchsorted(starts, bounds))


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = ends - starts
    longest = int(lengths.max())
    powers = np.multiply.accumulate(np.full(longest, _BASE, dtype=np.uint64))
    firsts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    codes = _BYTE_CODES[raw[place + np.repeat(starts, lengths)]] * powers[place]
    return mixed(np.add.reduceat(codes, firsts) + lengths.astype(np.uint64))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` consecutive words; windows may cross texts, callers leave those out."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(length):
        total *= _BASE
        total += hashes[k : k + count]
    return mixed(total)


def window_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Indexes of the words at which a window of `length` words lies within one text."""
    sizes = np.maximum(np.diff(first) - length + 1, 0)
    shift = first[:-1] - np.concatenate(([0], np.cumsum(sizes)[:-1]))
    return np.arange(int(sizes.sum())) + np.repeat(shift, sizes)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of start, start + 1, ... for each start and length."""
    firsts = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - firsts, lengths)
