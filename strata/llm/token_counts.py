"""Token counts of byte-level BPE vocabularies by dynamic programming over prefixes.

A sequence of tokens is the encoding of its text exactly if each two neighbours are the encoding of their own text.
So the encoding of a prefix is that of a shorter prefix and one more token that agrees with its last one, and one pass
over a word gives the exact count at every prefix. With a text's counts at hand, how many tokens its first characters
take, and how many characters fit a token budget, are lookups.

Words are found for all texts of a chunk at once from the classes of their characters, and every distinct word is
counted once, all words side by side; words over `WIDE` bytes go one by one through the same recurrence.

Null texts count as empty (no tokens). Other columns of the input stay, but for those named as an output column.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from strata.llm.flat_text import add_from_texts, flat_bytes

# The split pattern of byte-level vocabularies: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_WORDS = 600_000
WIDE = 32
SLOT_BITS = 20
SIGN, LETTER, DIGIT, BLANK = range(4)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_BASE, _SPREAD = np.uint64(0xD1342543DE82EF95), np.uint64(0x9E3779B97F4A7C15)


def _classes() -> np.ndarray:
    """For each code point whether the split pattern takes it for a letter, a digit, white space or another sign."""
    every = "".join(map(chr, [*range(0xD800), *[0x21] * 0x800, *range(0xE000, 0x110000)]))
    classes = np.full(len(every), SIGN, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (BLANK, r"\s+")):
        for found in regex.finditer(pattern, every):
            classes[found.start() : found.end()] = kind
    return classes


def _spread(keys: np.ndarray) -> np.ndarray:
    return (keys.astype(np.uint64) * _SPREAD) >> np.uint64(64 - SLOT_BITS)


def _byte_letters() -> dict[str, int]:
    """The characters by which vocabulary files write bytes: printable ones stand for themselves, others follow U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenCounter:
    def __init__(self, tokenizer: bytes) -> None:
        spec = json.loads(tokenizer)
        letters = _byte_letters()
        as_bytes = lambda name: bytes(letters[c] for c in name)
        if spec["model"]["type"] != "BPE" or spec.get("normalizer") or spec["pre_tokenizer"].get("add_prefix_space"):
            raise ValueError("only byte-level BPE without a normaliser or an added space is counted")
        specials = [t["content"] for t in spec["added_tokens"]]
        self.tokens = {as_bytes(name) for name in spec["model"]["vocab"] if all(c in letters for c in name)}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.specials = frozenset(specials)
        self.split_specials = regex.compile("(" + "|".join(map(regex.escape, sorted(specials, key=len, reverse=True))) + ")") if specials else None
        self.split = regex.compile(SPLIT)
        lengths: dict[bytes, set[int]] = {}
        for token in self.tokens:
            lengths.setdefault(token[-2:], set()).add(len(token))
        self.lengths = {end: sorted(sizes, reverse=True) for end, sizes in lengths.items()}
        self.agreeing: dict[tuple[bytes, bytes], bool] = {}
        self.words: dict[str, int] = {}
        self.classes = _classes()
        self._index_tokens()

    def _index_tokens(self) -> None:
        """Tokens of up to WIDE bytes by a hash of their bytes, and room for which pairs of them agree."""
        self.names = [b"", *sorted(t for t in self.tokens if len(t) <= WIDE)]
        hashes = np.zeros(len(self.names), dtype=np.uint64)
        for i, name in enumerate(self.names):
            value = 0
            for byte in name:
                value = (value * int(_BASE) + byte + 1) & (2**64 - 1)
            hashes[i] = value
        order = np.argsort(hashes[1:]) + 1
        self.token_hashes, self.token_numbers = hashes[order], order.astype(np.int32)
        slots, first = np.unique(_spread(self.token_hashes), return_index=True)
        self.slot_hashes, self.slot_tokens = np.zeros(1 << SLOT_BITS, dtype=np.uint64), np.full(1 << SLOT_BITS, -1, dtype=np.int32)
        self.slot_hashes[slots], self.slot_tokens[slots] = self.token_hashes[first], self.token_numbers[first]
        self.crowded = np.bincount(_spread(self.token_hashes).astype(np.int64), minlength=1 << SLOT_BITS) > 1
        self.pair_keys, self.pair_agrees = np.full(1 << SLOT_BITS, -1, dtype=np.int64), np.zeros(1 << SLOT_BITS, dtype=bool)

    def _token_at(self, hashes: np.ndarray) -> np.ndarray:
        """The number of the token with this hash, or -1."""
        slots = _spread(hashes)
        tokens = np.where(self.slot_hashes[slots] == hashes, self.slot_tokens[slots], -1)
        again = np.flatnonzero(self.crowded[slots] & (tokens < 0))
        at = np.minimum(np.searchsorted(self.token_hashes, hashes[again]), len(self.token_hashes) - 1)
        tokens[again] = np.where(self.token_hashes[at] == hashes[again], self.token_numbers[at], -1)
        return tokens

    def _pairs_agree(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * len(self.names) + right
        slots = _spread(keys)
        agrees = self.pair_agrees[slots]
        unknown = np.flatnonzero(self.pair_keys[slots] != keys)
        if len(unknown):
            new, back = np.unique(keys[unknown], return_inverse=True)
            said = np.array([self._agree(self.names[k // len(self.names)], self.names[k % len(self.names)]) for k in new.tolist()])
            agrees[unknown] = said[back]
            self.pair_keys[_spread(new)], self.pair_agrees[_spread(new)] = new, said
        return agrees

    def word_counts(self, raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Tokens of each word, by the counts at all its prefixes; all words advance by one byte at a time."""
        lengths = np.diff(bounds)
        out = np.zeros(len(lengths), dtype=np.int64)
        for i in np.flatnonzero(lengths > WIDE):
            out[i] = self._long_word(raw[bounds[i] : bounds[i + 1]].tobytes())
        order = np.argsort(-lengths, kind="stable")
        order = order[np.searchsorted(-lengths[order], -WIDE) :]
        lengths, starts = lengths[order], bounds[:-1][order]
        longest = int(lengths[0]) if len(lengths) else 0
        hashes = np.zeros((longest + 1, len(order)), dtype=np.uint64)
        last, counts = np.zeros((longest + 1, len(order)), dtype=np.int32), np.zeros((longest + 1, len(order)), dtype=np.int16)
        powers = np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(WIDE, _BASE))))
        for end in range(1, longest + 1):
            n = int(np.searchsorted(-lengths, -end, side="right"))
            hashes[end, :n] = hashes[end - 1, :n] * _BASE + raw[starts[:n] + end - 1] + np.uint64(1)
            left = np.arange(n)
            for size in range(1, end + 1):
                token = self._token_at(hashes[end, left] - hashes[end - size, left] * powers[size])
                some = np.flatnonzero(token >= 0)
                some = some[self._pairs_agree(last[end - size, left[some]], token[some])]
                found = left[some]
                last[end, found], counts[end, found] = token[some], counts[end - size, found] + 1
                left = np.delete(left, some)
                if not len(left):
                    break
            else:
                raise ValueError("the vocabulary lacks a byte")
        out[order] = counts[lengths, np.arange(len(order))]
        return out

    def _long_word(self, word: bytes) -> int:
        return self._word(word.decode())

    def word_starts(self, chars: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Where the split pattern starts a word in the texts that begin at `first` (none of them empty)."""
        kind = self.classes[chars]
        opens = np.ones(len(chars), dtype=bool)
        opens[1:] = kind[1:] != kind[:-1]
        opens[first] = True
        text_first = np.zeros(len(chars) + 1, dtype=bool)
        text_first[first] = text_first[-1] = True
        after = np.flatnonzero(opens[1:] & (kind[:-1] == BLANK) & (kind[1:] != BLANK) & ~text_first[1:-1]) + 1
        opens[after - 1] = True  # the last blank before a word stands alone, and a space there joins the word
        opens[after[chars[after - 1] == 0x20]] = False
        quotes = np.flatnonzero((chars == 0x27) & opens)
        for ending in CONTRACTIONS:
            at = quotes[quotes + len(ending) <= len(chars)]
            for k, letter in enumerate(ending[1:], 1):
                at = at[(chars[at + k] == ord(letter)) & ~text_first[at + k]]
            opens[at + 1] = False
            after = at + len(ending)
            opens[after[after < len(chars)]] = True
        return np.flatnonzero(opens)

    def count_texts(self, texts: pa.Array, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """What count_and_fit gives, for all texts of an array."""
        raw, bounds = flat_bytes(texts)
        heads = np.flatnonzero((raw & 0xC0) != 0x80)
        chars = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
        edges = np.searchsorted(heads, bounds)  # in characters
        totals, fits = np.zeros(len(texts), dtype=np.int64), np.diff(edges)
        filled = np.flatnonzero(fits)
        if len(filled):
            starts = self.word_starts(chars, edges[:-1][filled])
            cuts = pa.py_buffer(np.append(heads[starts], len(raw)).astype(np.int64))
            parts = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, cuts, pa.py_buffer(raw)]).dictionary_encode()
            counts = self.word_counts(*flat_bytes(parts.dictionary))[parts.indices.to_numpy()]
            sums = np.concatenate(([0], np.cumsum(counts)))
            first = np.searchsorted(starts, edges)
            totals = sums[first[1:]] - sums[first[:-1]]
            over = np.flatnonzero(totals > limit)
            fits[over] = starts[np.searchsorted(sums, sums[first[over]] + limit, side="right") - 1] - edges[over]
        if self.specials:
            for i in np.flatnonzero(pc.match_substring_regex(texts, "|".join(map(regex.escape, self.specials))).to_numpy(zero_copy_only=False)):
                totals[i], fits[i] = self.count_and_fit(texts[int(i)].as_py(), limit)
        return totals, fits

    def _merged(self, text: bytes) -> list[bytes]:
        """The encoding of a short text by the merge rules."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, 1 << 30), i) for i, pair in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == 1 << 30:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _agree(self, left: bytes, right: bytes) -> bool:
        known = self.agreeing.get((left, right))
        if known is None:
            if len(self.agreeing) > KEPT_WORDS:
                self.agreeing.clear()
            known = self.agreeing[left, right] = self._merged(left + right) == [t for t in (left, right) if t]
        return known

    def prefix_counts(self, word: bytes) -> list[int]:
        """Tokens of the first 0, 1, 2, ... bytes of one word of the split pattern."""
        counts, last = [0], [b""]
        for end in range(1, len(word) + 1):
            # a one-byte token ends every prefix, so some candidate always agrees
            for size in (*self.lengths.get(word[max(0, end - 2) : end], ()), 1):
                if size > end:
                    continue
                token = word[end - size : end]
                if token in self.tokens and self._agree(last[end - size], token):
                    counts.append(counts[end - size] + 1)
                    last.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks a byte")
        return counts

    def _word(self, word: str) -> int:
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        count = self.words[word] = 1 if word in self.specials else self.prefix_counts(word.encode())[-1]
        return count

    def parts(self, text: str) -> list[str]:
        """The words and special strings that are encoded apart from each other."""
        if self.split_specials is None or not any(s in text for s in self.specials):
            return self.split.findall(text)
        return [w for i, part in enumerate(self.split_specials.split(text)) for w in ([part] if i % 2 else self.split.findall(part))]

    def part_counts(self, parts: list[str]) -> list[int]:
        found = list(map(self.words.get, parts))
        if None in found:
            found = [self._word(w) if c is None else c for w, c in zip(parts, found, strict=True)]
        return found

    def text_prefixes(self, text: str) -> np.ndarray:
        """Exact token counts of the first 0, 1, 2, ... characters of a text, each as if the text ended there."""
        counts, base = [0], 0
        parts = self.parts(text)
        for i, part in enumerate(parts):
            counts.extend(base + c for c in self._cut_counts(parts, i))
            base += self.part_counts([part])[0]
        return np.array(counts, dtype=np.int64)

    def _cut_counts(self, parts: list[str], i: int) -> list[int]:
        """Tokens that part i adds when the text ends after its first, second, ... character."""
        part = parts[i]
        if part in self.specials:
            return [*(sum(self.part_counts(self.split.findall(self._tail(parts, i) + part[:k]))) - self._tail_count(parts, i) for k in range(1, len(part))), 1]
        at_byte = self.prefix_counts(part.encode())
        ends = np.cumsum([len(c.encode()) for c in part])
        counts = [at_byte[e] for e in ends]
        if part[0] == "'" and part[1:].isalpha():  # a cut contraction is a quote sign and letters, and joins signs before it
            return [*(sum(self.part_counts(self.split.findall(self._tail(parts, i) + part[:k]))) - self._tail_count(parts, i) for k in range(1, len(part))), counts[-1]]
        if part[0].isspace() and i and parts[i - 1].isspace():  # the cut leaves one longer run of white space at the end
            for k in range(1, len(part) - len(part.lstrip()) + 1):
                counts[k - 1] = self.part_counts([parts[i - 1] + part[:k]])[0] - self.part_counts([parts[i - 1]])[0]
        return counts

    def _tail(self, parts: list[str], i: int) -> str:
        return parts[i - 1] if i and parts[i - 1] not in self.specials else ""

    def _tail_count(self, parts: list[str], i: int) -> int:
        return self.part_counts([parts[i - 1]])[0] if self._tail(parts, i) else 0

    def count_and_fit(self, text: str, limit: int) -> tuple[int, int]:
        """Tokens of the text, and characters of its longest run of whole words from the start within `limit` tokens."""
        parts = self.parts(text)
        counts = self.part_counts(parts)
        total = sum(counts)
        if total <= limit:
            return total, len(text)
        fit = int(np.searchsorted(np.cumsum(counts), limit, side="right"))
        return total, sum(map(len, parts[:fit]))


@lru_cache(maxsize=2)
def token_counter(tokenizer: bytes) -> TokenCounter:
    return TokenCounter(tokenizer)


def count_tokens(df: DataFrame, tokenizer_path: str, limit: int, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add n_bytes (UTF-8), n_tokens, over_limit (more than `limit` tokens) and fit_chars, the length in characters of
    the longest start of the text that ends at a word's end and keeps within `limit` tokens."""
    tokenizer = _read(tokenizer_path)
    new = {"n_bytes": "bigint", "n_tokens": "bigint", "over_limit": "boolean", "fit_chars": "bigint"}

    def columns(texts: pa.Array) -> list[pa.Array]:
        totals, fits = token_counter(tokenizer).count_texts(texts, limit)
        return [pc.binary_length(texts), pa.array(totals), pa.array(totals > limit), pa.array(fits)]

    return add_from_texts(df, text, new, columns, keep_text)


def token_prefixes(df: DataFrame, tokenizer_path: str, text: str = "text", counts: str = "prefix_tokens") -> DataFrame:
    """Add the array `counts`: its element k is the exact number of tokens of the text's first k characters, from k = 0.

    The array answers any later truncation or budget question about the text without encoding it again."""
    tokenizer = _read(tokenizer_path)

    def columns(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([token_counter(tokenizer).text_prefixes(t) for t in texts.to_pylist()], pa.list_(pa.int64()))]

    return add_from_texts(df, text, {counts: "array<bigint>"}, columns)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()
