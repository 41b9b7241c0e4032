"""Removal of passages that repeat across documents, by level-wise doubling of word windows.

The first level looks at windows of half the wanted length, and of those only at the one with the least hash in each
stretch that a full window spans: equal full windows have equal such halves. Only where a half is repeated in another
document are windows of the full length formed and compared. Longer repeats are unions of full windows, so doubling ends there.

A word goes if a window covers it whose words also start somewhere in a document with a smaller key. Windows are
judged on the input. Words are runs of characters other than ASCII white space, unchanged; null texts have none.
Rows with one key count as one document, a null key as the greatest. Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.flat_text import Words, text_chunks, window_hashes, window_starts, words
from strata.llm.hash_exchange import NO_KEY, bucket_of, by_group, joined, key_column, pack_short, part_count, runs, short, text_bytes, unpack_short


def _halves(found: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each full window, the place of its least half window, and all half hashes."""
    half = (length + 1) // 2
    starts = window_starts(found.first, length)
    hashes = window_hashes(found.hashes, half)
    place, least = starts.copy(), hashes[starts]
    for step in range(1, length - half + 1):
        other = hashes[starts + step]
        lower = other < least
        place[lower], least[lower] = starts[lower] + step, other[lower]
    return starts, place, hashes


def _owner(found: Words, at: np.ndarray) -> np.ndarray:
    return np.searchsorted(found.first, at, side="right") - 1


def remove_repeated_passages(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = 13) -> DataFrame:
    """Key, n_words, n_removed and kept_text (the kept words joined by one space) of each row."""
    parts = part_count(text_bytes(df, text))
    docs = df.select(key_column(key).alias("key"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))

    def send_halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for start, texts in text_chunks(batch.column(1)):
                found = words(texts)
                _, place, hashes = _halves(found, length)
                place = np.unique(place)
                sent, owners = hashes[place], keys[start + _owner(found, place)]
                rows = [(b, pack_short(sent[at]), owners[at].tobytes()) for b, at in by_group(bucket_of(sent, parts))]
                yield pa.RecordBatch.from_pydict({"bucket": pa.array([r[0] for r in rows], pa.int32()), "hashes": pa.array([r[1] for r in rows], pa.binary()), "keys": pa.array([r[2] for r in rows], pa.binary())})

    def repeated_halves(table: pa.Table) -> pa.Table:
        hashes, keys = unpack_short(table), joined(table["keys"], "<i8")
        order = np.argsort(hashes, kind="stable")
        hashes, keys = hashes[order], keys[order]
        starts = runs(hashes)
        several = np.maximum.reduceat(keys, starts) > np.minimum.reduceat(keys, starts)
        kept = np.repeat(several, np.diff(np.append(starts, len(hashes))))
        hashes, part = hashes[kept], keys[kept] % parts
        order = np.lexsort((hashes, part))
        hashes, part = hashes[order], part[order]
        new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (part[1:] != part[:-1])))[: len(hashes)]
        rows = [(p, pack_short(hashes[new][at])) for p, at in by_group(part[new])]
        bucket = pa.array([table["bucket"][0].as_py()] * len(rows), pa.int32())
        return pa.table({"part": pa.array([r[0] for r in rows], pa.int64()), "bucket": bucket, "hashes": pa.array([r[1] for r in rows], pa.binary())})

    def send_windows(left: pa.Table, right: pa.Table) -> pa.Table:
        known = np.unique(unpack_short(right))
        out: dict[str, list] = {"bucket": [], "hashes": [], "keys": [], "places": []}
        if len(known) and len(left):
            keys = left["key"].to_numpy()
            for start, texts in text_chunks(left["text"]):
                found = words(texts)
                starts, place, halves = _halves(found, length)
                wanted = short(halves[place], parts)
                at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
                starts = starts[known[at] == wanted]
                owner = _owner(found, starts)
                hashes, owners, places = window_hashes(found.hashes, length)[starts], keys[start + owner], (starts - found.first[owner]).astype("<i4")
                for bucket, at in by_group(bucket_of(hashes, parts)):
                    for name, value in (("bucket", bucket), ("hashes", hashes[at].tobytes()), ("keys", owners[at].tobytes()), ("places", places[at].tobytes())):
                        out[name].append(value)
        return pa.table({"bucket": pa.array(out["bucket"], pa.int32()), **{c: pa.array(out[c], pa.binary()) for c in ("hashes", "keys", "places")}})

    def later_windows(table: pa.Table) -> pa.Table:
        hashes, keys, places = joined(table["hashes"], "<u8"), joined(table["keys"], "<i8"), joined(table["places"], "<i4")
        order = np.argsort(hashes, kind="stable")
        starts = runs(hashes[order])
        first = np.repeat(np.minimum.reduceat(keys[order], starts), np.diff(np.append(starts, len(order))))
        later = np.sort(order[keys[order] > first])  # back in page order, which packs well
        keys, places = keys[later], places[later]
        rows = [(p, keys[at].tobytes(), places[at].tobytes()) for p, at in by_group(keys % parts)]
        return pa.table({"part": pa.array([r[0] for r in rows], pa.int64()), "keys": pa.array([r[1] for r in rows], pa.binary()), "places": pa.array([r[2] for r in rows], pa.binary())})

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        gone_keys, places = joined(right["keys"], "<i8"), joined(right["places"], "<i4")
        order = np.argsort(gone_keys, kind="stable")
        gone_keys, places = gone_keys[order], places[order]
        keys, counts, removed, kept = left["key"].to_numpy(), [], [], []
        for start, texts in text_chunks(left["text"]):
            found = words(texts)
            mine = keys[start : start + len(texts)]
            a, b = np.searchsorted(gone_keys, mine), np.searchsorted(gone_keys, mine, side="right")
            edges = np.zeros(len(found.starts) + length + 1, dtype=np.int64)
            for i in np.flatnonzero(b > a):
                at = found.first[i] + places[a[i] : b[i]].astype(np.int64)
                at = at[at + length <= found.first[i + 1]]  # another row of this key may be longer
                np.add.at(edges, at, 1)
                np.add.at(edges, at + length, -1)
            stays = np.cumsum(edges)[: len(found.starts)] == 0
            counts.append(np.diff(found.first))
            removed.append(np.diff(np.concatenate(([0], np.cumsum(~stays)))[found.first]))
            kept += _kept_texts(found, stays)
        flat = lambda x: np.concatenate(x).astype(np.int64) if x else np.empty(0, dtype=np.int64)
        return pa.table({"key": left["key"].cast(pa.int64()), "n_words": flat(counts), "n_removed": flat(removed), "kept_text": pa.array(kept, pa.string())})

    by_part = docs.withColumn("part", F.pmod("key", F.lit(parts)).cast("bigint"))
    halves = docs.mapInArrow(send_halves, "bucket int, hashes binary, keys binary").groupBy("bucket").applyInArrow(repeated_halves, "part bigint, bucket int, hashes binary")
    windows = by_part.groupBy("part").cogroup(halves.groupBy("part")).applyInArrow(send_windows, "bucket int, hashes binary, keys binary, places binary")
    later = windows.groupBy("bucket").applyInArrow(later_windows, "part bigint, keys binary, places binary")
    done = by_part.groupBy("part").cogroup(later.groupBy("part")).applyInArrow(cut, "key bigint, n_words bigint, n_removed bigint, kept_text string")
    return done.select(F.nullif("key", F.lit(NO_KEY)).alias(key), "n_words", "n_removed", "kept_text")


def _kept_texts(found: Words, stays: np.ndarray) -> list[str]:
    """The kept words of each text, joined by one space."""
    starts, ends = found.starts[stays], found.ends[stays]
    first = np.concatenate(([0], np.cumsum(stays)))[found.first]
    lengths = ends - starts + 1
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    place = np.arange(int(offsets[-1])) - np.repeat(offsets[:-1] - starts, lengths)
    out = np.append(found.raw, np.uint8(0x20))[place]
    out[offsets[1:] - 1] = 0x20
    flat = out.tobytes()
    return [flat[offsets[a] : max(offsets[a], offsets[b] - 1)].decode() for a, b in zip(first[:-1], first[1:], strict=True)]
