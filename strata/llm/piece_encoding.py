"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

Texts are cut before each run of spaces, since no piece of a white-space-split BPE model continues over one. Every
distinct segment of a chunk is then encoded once, all of them together: flat arrays of symbols, in each round the best
pair rank of every segment, all its leftmost non-overlapping occurrences merged at once, finished segments taken out.
Where such a merge makes a pair that ranks before the round's own, one-by-one order could differ, so that segment
merges only its leftmost occurrence in this round. The ids equal those of the sentencepiece library.

Null texts count as empty and give only the begin and end ids. Other columns of the input stay, but for those named
as an output column, which are replaced.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.flat_text import add_from_texts, flat_bytes, ranges

SPACE_MARK = "▁"
NO_PAIR = np.int32(2**31 - 1)
SLOT_BITS = 20


class PieceModel:
    """Merge table and piece bytes of a sentencepiece BPE model with byte fallback and the identity normaliser."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        names = [self.library.id_to_piece(i) for i in range(size)]
        special = [self.library.is_control(i) or self.library.is_unknown(i) for i in range(size)]
        is_byte = [self.library.is_byte(i) for i in range(size)]
        self.begin, self.end = self.library.bos_id(), self.library.eos_id()
        plain = {name: i for i, name in enumerate(names) if not special[i] and not is_byte[i]}
        if any(SPACE_MARK in name.lstrip(SPACE_MARK) for name in plain) or sum(is_byte) != 256:
            raise ValueError("the model must split at white space and fall back to bytes")
        if self.library.normalize("a  ﬁ\t") != f"{SPACE_MARK}a{SPACE_MARK * 2}ﬁ\t":
            raise ValueError("the model must leave texts as they are, with a space put before them")
        self.char_ids = np.full(0x110000, -1, dtype=np.int32)
        for name, i in plain.items():
            if len(name) == 1:
                self.char_ids[ord(name)] = i
        self.char_ids[ord(" ")] = self.char_ids[ord(SPACE_MARK)]
        self.byte_ids = np.zeros(256, dtype=np.int32)
        for i in np.flatnonzero(is_byte):
            self.byte_ids[int(names[i][3:5], 16)] = i
        self._merges(plain, size)
        pieces = [b"" if special[i] else bytes([int(names[i][3:5], 16)]) if is_byte[i] else names[i].replace(SPACE_MARK, " ").encode() for i in range(size)]
        self.piece_lengths = np.array([len(p) for p in pieces], dtype=np.int64)
        self.piece_starts = np.cumsum(self.piece_lengths) - self.piece_lengths
        self.piece_bytes = np.frombuffer(b"".join(pieces), dtype=np.uint8)

    def _merges(self, plain: dict[str, int], size: int) -> None:
        scores = {i: self.library.get_score(i) for i in plain.values()}
        ranks = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        rows = sorted(
            (plain[name[:cut]] * size + plain[name[cut:]], ranks[scores[i]], i)
            for name, i in plain.items()
            for cut in range(1, len(name))
            if name[:cut] in plain and name[cut:] in plain
        )
        table = np.array(rows, dtype=np.int64).reshape(-1, 3)
        self.size, keys = size, table[:, 0]
        slots, first = np.unique(self._slot(keys), return_index=True)
        self.slot_keys, self.slot_rows = np.full(1 << SLOT_BITS, -1, dtype=np.int64), np.zeros(1 << SLOT_BITS, dtype=np.int32)
        self.slot_keys[slots], self.slot_rows[slots] = keys[first], first
        rest = np.setdiff1d(np.arange(len(keys)), first)  # pairs whose slot another one holds, found by their sorted keys
        self.shared = np.zeros(1 << SLOT_BITS, dtype=bool)
        self.shared[self._slot(keys[rest])] = True
        self.rest_keys, self.rest_rows = np.append(keys[rest], size * size), np.append(rest, 0)
        self.pair_ranks, self.pair_ids = table[:, 1].astype(np.int32), table[:, 2].astype(np.int32)

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of each pair of symbols; NO_PAIR where they don't merge."""
        keys = left.astype(np.int64) * self.size + right
        slots = self._slot(keys)
        found, rows = self.slot_keys[slots] == keys, self.slot_rows[slots]
        again = np.flatnonzero(self.shared[slots] & ~found)
        at = np.searchsorted(self.rest_keys, keys[again])
        found[again], rows[again] = self.rest_keys[at] == keys[again], self.rest_rows[at]
        return np.where(found, self.pair_ranks[rows], NO_PAIR), self.pair_ids[rows]

    def symbols(self, raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First symbols of segments: a known character's id, else its bytes' ids; and the number in each segment."""
        heads = (raw & 0xC0) != 0x80
        chars = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
        ids = self.char_ids[chars][np.cumsum(heads) - 1]
        known = ids >= 0
        kept = heads | ~known
        counts = np.add.reduceat(kept, bounds[:-1], dtype=np.int64)
        return np.where(known, ids, self.byte_ids[raw])[kept], counts

    def encode_segments(self, raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all segments (none of them empty), one after the other, and how many each has."""
        ids, counts = self.symbols(raw, bounds)
        owner = np.repeat(np.arange(len(counts)), counts)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank, merged = self._neighbours(ids, owner)
        while len(ids):
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            sizes = np.diff(np.concatenate((starts, [len(ids)])))
            best = np.minimum.reduceat(rank, starts)
            active = best < NO_PAIR
            if not active.all():
                stay = np.repeat(active, sizes)
                done.append((owner[~stay], ids[~stay]))
                ids, owner, rank, merged = ids[stay], owner[stay], rank[stay], merged[stay]
                starts, sizes, best = np.cumsum(sizes[active]) - sizes[active], sizes[active], best[active]
                if not len(ids):
                    break
            ids, owner, rank, merged = self._round(ids, owner, rank, merged, np.repeat(best, sizes))
        owners, out = np.concatenate([o for o, _ in done]), np.concatenate([i for _, i in done])
        order = np.argsort(owners, kind="stable")
        return out[order], np.bincount(owners, minlength=len(counts))

    def _neighbours(self, ids: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of each symbol with the next one of its segment."""
        rank, merged = np.full(len(ids), NO_PAIR), np.full(len(ids), -1, dtype=np.int32)
        same = owner[1:] == owner[:-1]
        found, into = self.pairs(ids[:-1], ids[1:])
        rank[:-1], merged[:-1] = np.where(same, found, NO_PAIR), into
        return rank, merged

    def _round(self, ids, owner, rank, merged, best):
        """Merge the best pair of every segment wherever it occurs, from the left, and look up the new neighbours."""
        at = np.flatnonzero(rank == best)
        run = np.flatnonzero(np.concatenate(([True], np.diff(at) != 1)))
        place = np.arange(len(at)) - np.repeat(run, np.diff(np.concatenate((run, [len(at)]))))
        at = at[place % 2 == 0]
        again = owner[at[1:]] == owner[at[:-1]]
        if again.any():
            several = np.append(again, False) | np.concatenate(([False], again))
            at = np.sort(np.concatenate((at[~several], self._in_order(ids, owner, merged, best, at[several]))))
        ids[at] = merged[at]
        keep = np.ones(len(ids), dtype=bool)
        keep[at + 1] = False
        changed = np.zeros(len(ids), dtype=bool)
        changed[at] = True
        ids, owner, rank, merged, changed = ids[keep], owner[keep], rank[keep], merged[keep], changed[keep]
        look = changed.copy()
        look[:-1] |= changed[1:]
        look = np.flatnonzero(look)
        rank[look] = NO_PAIR
        look = look[look + 1 < len(ids)]
        look = look[owner[look] == owner[look + 1]]
        rank[look], merged[look] = self.pairs(ids[look], ids[look + 1])
        return ids, owner, rank, merged

    def _in_order(self, ids, owner, merged, best, at):
        """Of segments with several occurrences, those where a merge opens a pair that ranks no later keep the first only."""
        after = np.minimum(at + 2, len(ids) - 1)
        right, _ = self.pairs(merged[at], ids[after])
        right[(after != at + 2) | (owner[after] != owner[at])] = NO_PAIR
        before = np.maximum(at - 1, 0)
        left_id = ids[before].copy()
        joined = np.concatenate(([False], np.diff(at) == 2))
        left_id[joined] = merged[at[np.flatnonzero(joined) - 1]]
        plain_left, _ = self.pairs(ids[before], merged[at])
        joined_left, _ = self.pairs(left_id, merged[at])
        left = np.minimum(plain_left, joined_left)
        left[(at == 0) | (owner[before] != owner[at])] = NO_PAIR
        early = np.unique(owner[at[np.minimum(left, right) <= best[at]]])
        later = np.concatenate(([False], owner[at[1:]] == owner[at[:-1]]))
        return at[~(later & np.isin(owner[at], early))]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, with begin and end ids, and the offsets of each text's ids."""
        raw, bounds = flat_bytes(texts)
        sizes = np.diff(bounds)
        filled = np.flatnonzero(sizes)
        ends = np.cumsum(sizes[filled] + 1)
        spaced = np.full(int(ends[-1]) if len(ends) else 0, ord(" "), dtype=np.uint8)
        fronts = ends - sizes[filled] - 1
        body = np.ones(len(spaced), dtype=bool)
        body[fronts] = False
        spaced[body] = raw
        blank = spaced == ord(" ")
        opens = blank.copy()
        opens[1:] &= ~blank[:-1]
        opens[fronts] = True
        counts = np.full(len(sizes), 2, dtype=np.int64)
        flat = np.empty(0, dtype=np.int32)
        if len(filled):
            starts = np.flatnonzero(opens)
            cuts = pa.py_buffer(np.append(starts, len(spaced)).astype(np.int64))
            segments = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, cuts, pa.py_buffer(spaced)]).dictionary_encode()
            distinct, cut = flat_bytes(segments.dictionary)
            ids, lengths = self.encode_segments(distinct, cut)
            which = segments.indices.to_numpy()
            each = lengths[which]
            flat = ids[ranges((np.cumsum(lengths) - lengths)[which], each)]
            counts[filled] += np.add.reduceat(each, np.searchsorted(starts, fronts))
        offsets = np.concatenate(([0], np.cumsum(counts)))
        out = np.empty(int(offsets[-1]), dtype=np.uint32)
        inner = np.ones(len(out), dtype=bool)
        inner[offsets[:-1]] = inner[offsets[1:] - 1] = False
        out[offsets[:-1]], out[offsets[1:] - 1], out[inner] = self.begin, self.end, flat
        return out, offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of the texts that the ids stand for, and their offsets. The ids must come from encoded text."""
        lengths = self.piece_lengths[ids]
        out = self.piece_bytes[ranges(self.piece_starts[ids], lengths)]
        ends = np.concatenate(([0], np.cumsum(lengths)))[offsets]
        filled = np.flatnonzero(np.diff(ends))
        keep = np.ones(len(out), dtype=bool)
        keep[ends[filled]] = out[ends[filled]] != ord(" ")
        return out[keep], np.concatenate(([0], np.cumsum(keep)))[ends]


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    return PieceModel(model)


def encode_pieces(df: DataFrame, model_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column `ids` (array of int): the token ids of `text`, begin and end ids included."""
    model = _read(model_path)
    return add_from_texts(df, text, {ids: "array<int>"}, lambda texts: _id_columns(piece_model(model), texts))


def count_pieces(df: DataFrame, model_path: str, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """Replace the text by the number of its token ids, begin and end ids included."""
    model = _read(model_path)
    return add_from_texts(df, text, {tokens: "bigint"}, lambda texts: [pa.array(np.diff(piece_model(model).encode(texts)[1]))], keep_text=False)


def decode_pieces(df: DataFrame, model_path: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the column `text`: what the library's decoder makes of the ids. Null ids give an empty text, null ids within are skipped."""
    model = _read(model_path)

    @F.pandas_udf("string")
    def decoded(column):
        library = piece_model(model).library
        return column.map(lambda row: "" if row is None else library.decode([int(i) for i in row if i is not None and i == i]))

    return df.withColumn(text, decoded(F.col(f"`{ids}`")))


def piece_digests(df: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Replace the text by n_tokens, ids_sha256 (ids as little-endian 32-bit integers) and decoded_sha256 (the decoded text).

    The ids themselves stay in the tasks, so checking a round trip of a large table moves only the digests."""
    model = _read(model_path)
    new = {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}
    return add_from_texts(df, text, new, lambda texts: _digest_columns(piece_model(model), texts), keep_text=False)


def _id_columns(model: PieceModel, texts: pa.Array) -> list[pa.Array]:
    ids, offsets = model.encode(texts)
    return [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))]


def _digest_columns(model: PieceModel, texts: pa.Array) -> list[pa.Array]:
    ids, offsets = model.encode(texts)
    decoded, ends = model.decode(ids, offsets)
    return [
        pa.array(np.diff(offsets)),
        pa.array(_sha256(ids.astype("<u4").view(np.uint8), offsets * 4)),
        pa.array(_sha256(decoded, ends)),
    ]


def _sha256(raw: np.ndarray, offsets: np.ndarray) -> list[str]:
    view = memoryview(np.ascontiguousarray(raw))
    return [hashlib.sha256(view[a:b]).hexdigest() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()
