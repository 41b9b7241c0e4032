"""Moving very many hashes between tasks: packed into one binary value per sender and bucket, not a row each.

Documents are divided into parts of about PART_BYTES of text, hashes into as many buckets. A bucket's task
sees all copies of its hashes, sorts them with numpy, and answers each part with what concerns it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_BYTES = 8 << 20
NO_KEY = 2**63 - 1


def text_bytes(df: DataFrame, text: str) -> int:
    return df.agg(F.sum(F.octet_length(F.col(f"`{text}`").cast("string")))).first()[0] or 0


def part_count(size: int) -> int:
    """Into how many parts texts of so many bytes are divided: a prime number, so that keys in regular steps use all of them."""
    parts = max(13, size // PART_BYTES)
    while any(parts % d == 0 for d in range(2, int(parts**0.5) + 1)):
        parts += 1
    return parts


def key_column(key: str) -> Column:
    """The document key; null counts as the greatest key."""
    return F.coalesce(F.col(f"`{key}`").cast("bigint"), F.lit(NO_KEY))


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)


def pack_short(hashes: np.ndarray) -> bytes:
    """The low half of each hash. With the bucket it tells hashes apart but for about one in thousands, whatever the
    size of the data, since buckets grow in number and not in size; use it where such a match costs only time."""
    return hashes.astype("<u4").tobytes()


def unpack_short(table: pa.Table, column: str = "hashes") -> np.ndarray:
    """Bucket and low half of each packed hash, as one number."""
    packed = table[column].to_pylist()
    low = np.frombuffer(b"".join(packed), dtype="<u4").astype(np.uint64)
    return low | (np.repeat(table["bucket"].to_numpy().astype(np.uint64), [len(p) // 4 for p in packed]) << np.uint64(32))


def short(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """What unpack_short gives for these hashes."""
    return (hashes & np.uint64(0xFFFFFFFF)) | (bucket_of(hashes, buckets).astype(np.uint64) << np.uint64(32))


def by_group(groups: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each value with the places where it stands, in their order."""
    order = np.argsort(groups, kind="stable")
    ordered = groups[order]
    cuts = runs(ordered)
    for a, b in zip(cuts, np.append(cuts[1:], len(order))[: len(cuts)], strict=True):
        yield int(ordered[a]), order[a:b]


def joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(ordered) else np.empty(0, dtype=np.int64)
