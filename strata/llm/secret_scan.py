"""Secret scans: fixed patterns, and a character convolution network over every other token that could be a credential.

Patterns find assignments to names like `password` or `api_key`, cloud access ids and long hexadecimal runs. Every run of 8 or more token
characters that no pattern covers is scored by the network from the run and the text around it; a window slides over long runs, and the
highest score counts. The network learns from labelled findings (a window of text and whether it is a secret): the patterns' matches in
all documents, generated credentials of other forms, and ordinary tokens. Its scores are calibrated on a held-out part, and the
threshold is the highest that still finds the demanded share of the held-out secrets.

Null texts count as empty. Spans are in code points with exclusive ends, ordered by start and then by kind. Other columns stay, but for
those named as an output column.
"""

from __future__ import annotations

import heapq
import random
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.flat_text import add_from_texts, flat_bytes, text_chunks

KINDS = ("assign", "access", "hex", "model")
PATTERNS = {
    "assign": re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII),
    "access": re.compile(r"(AKIA[A-Z0-9]+)"),
    "hex": re.compile(r"([0-9a-f]+)"),
}
LEAST = {"assign": 6, "access": 20, "hex": 24}
#: Texts without this have no pattern match; Arrow's automaton rules them out quickly.
HINT = r"(?i:(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=])|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"
TOKEN = np.zeros(256, dtype=bool)
TOKEN[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")] = True
SHORTEST = 8
BEFORE, INSIDE, AFTER = 24, 32, 8
WIDTH = BEFORE + INSIDE + AFTER


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    return [(m.start(), m.end(), kind) for kind, pattern in PATTERNS.items() for m in pattern.finditer(text) if m.end(1) - m.start(1) >= LEAST[kind]]


def long_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and end (exclusive, in code points) of every run of SHORTEST or more token characters."""
    raw, bounds = flat_bytes(texts)
    part = np.zeros(len(raw) + 2, dtype=np.int8)
    part[1:-1] = TOKEN[raw]
    steps = np.diff(part)
    starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    # a run over the border of two texts is cut there
    cut = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(raw))]
    cut = np.unique(cut[(part[cut] == 1) & (part[cut + 1] == 1)])
    starts, ends = np.sort(np.concatenate((starts, cut))), np.sort(np.concatenate((ends, cut)))
    kept = ends - starts >= SHORTEST
    starts, ends = starts[kept], ends[kept]
    owner = np.searchsorted(bounds, starts, side="right") - 1
    points = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))  # code points before each byte
    first = points[bounds[owner]]
    return owner, points[starts] - first, points[ends] - first


def window(text: str, start: int, end: int) -> str:
    """The start of a token and what stands around it, each at its fixed place."""
    return text[max(0, start - BEFORE) : start].rjust(BEFORE) + text[start : min(end, start + INSIDE)].ljust(INSIDE) + text[end : end + AFTER].ljust(AFTER)


def windows_over(text: str, start: int, end: int) -> list[str]:
    """Windows over a whole token, each half over the one before it; the last one ends with the token."""
    last = max(start, end - INSIDE)
    return [window(text, a, min(end, a + INSIDE)) for a in (*range(start, last, INSIDE // 2), last)]


def scan(texts: pa.Array) -> Iterator[tuple[int, str, list[tuple[int, int, str]], list[tuple[int, int]]]]:
    """Number, text, pattern spans and uncovered candidates of each text that has any."""
    hinted = pc.match_substring_regex(texts, HINT).to_numpy(zero_copy_only=False)
    owner, starts, ends = long_tokens(texts)
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    for i in np.flatnonzero(hinted | (np.diff(first) > 0)).tolist():
        text = texts[i].as_py()
        known = pattern_spans(text) if hinted[i] else []
        some = zip(starts[first[i] : first[i + 1]].tolist(), ends[first[i] : first[i + 1]].tolist(), strict=True)
        yield i, text, known, [(a, b) for a, b in some if not any(s < b and a < e for s, e, _ in known)]


@dataclass
class SecretModel:
    """An embedding of characters, one convolution with its maximum over all places, and a logistic unit."""

    letters: np.ndarray  # character code -> vector
    filters: np.ndarray  # place in the filter, vector, filter
    shifts: np.ndarray
    weights: np.ndarray
    offset: float
    slope: float = 1.0  # calibration of the score
    level: float = 0.0
    threshold: float = 0.5

    @staticmethod
    def codes(windows: list[str]) -> np.ndarray:
        flat = np.frombuffer("".join(windows).encode("utf-32-le"), dtype=np.uint32)
        return np.where(flat < 127, flat, 127).astype(np.int64).reshape(-1, WIDTH)

    def _features(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = self.letters[codes]
        vectors[:, BEFORE : BEFORE + INSIDE, -1] = 1.0  # tells the token from its surroundings
        width = len(self.filters)
        places = WIDTH - width + 1
        found = sum(vectors[:, k : k + places] @ self.filters[k] for k in range(width)) + self.shifts
        return vectors, found.argmax(axis=1), np.maximum(found.max(axis=1), 0)

    def raw_scores(self, codes: np.ndarray) -> np.ndarray:
        """The network's scores; what a character adds at each place of the filters is looked up, not multiplied anew."""
        inner = self.letters.copy()
        inner[:, -1] = 1.0
        added = np.concatenate((self.letters, inner)) @ self.filters  # place in the filter, character outside or inside the token, filter
        codes = codes.copy()
        codes[:, BEFORE : BEFORE + INSIDE] += len(inner)
        places = WIDTH - len(added) + 1
        scores = [np.empty(0)]
        for i in range(0, len(codes), 128):
            found = added[0].take(codes[i : i + 128, :places], axis=0)
            for k in range(1, len(added)):
                found += added[k].take(codes[i : i + 128, k : k + places], axis=0)
            scores.append(np.maximum(found.max(axis=1) + self.shifts, 0) @ self.weights + self.offset)
        return np.concatenate(scores)

    def probabilities(self, windows: list[str]) -> np.ndarray:
        scores = [self.raw_scores(self.codes(windows[i : i + 16_384])) for i in range(0, len(windows), 16_384)]
        return _logistic(self.slope * np.concatenate(scores) + self.level) if windows else np.empty(0)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train_secret_model(windows: list[str], labels: list[bool], *, recall: float = 0.98, filters: int = 24, epochs: int = 12, seed: int = 7) -> SecretModel | None:
    """Fit the network on three quarters of the findings; calibrate it and set its threshold on the rest.

    Half of the training secrets are repeated with their surroundings blanked, so that the token itself counts too. None if a class
    has fewer than eight findings."""
    truth = np.array(labels, dtype=np.float32)
    if min(truth.sum(), (1 - truth).sum()) < 8:
        return None
    rng = np.random.default_rng(seed)
    codes = SecretModel.codes(windows)
    order = np.concatenate([rng.permutation(np.flatnonzero(truth == c)) for c in (0, 1)])
    held = np.arange(len(order)) % 4 == 0
    held_codes, held_truth = codes[order[held]], truth[order[held]]
    codes, truth = codes[order[~held]], truth[order[~held]]
    bare = codes[truth == 1][::2].copy()
    bare[:, :BEFORE] = bare[:, BEFORE + INSIDE :] = ord(" ")
    codes, truth = np.concatenate((codes, bare)), np.concatenate((truth, np.ones(len(bare), dtype=np.float32)))
    model = SecretModel(rng.normal(0, 0.5, (128, 9)).astype(np.float32), rng.normal(0, 0.2, (5, 9, filters)).astype(np.float32), np.zeros(filters, dtype=np.float32), rng.normal(0, 0.2, filters).astype(np.float32), 0.0)
    weight = np.where(truth == 1, len(truth) / (2 * truth.sum()), len(truth) / (2 * (1 - truth).sum()))
    moments = {name: (0.0, 0.0) for name in ("letters", "filters", "shifts", "weights", "offset")}
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(codes)), max(1, len(codes) // 64)):
            step += 1
            vectors, at, pooled = model._features(codes[rows])
            error = (_logistic(pooled @ model.weights + model.offset) - truth[rows]) * weight[rows] / len(rows)
            back = (error[:, None] * model.weights) * (pooled > 0)
            slopes = {"weights": pooled.T @ error, "offset": error.sum(), "shifts": back.sum(axis=0), "filters": np.zeros_like(model.filters), "letters": np.zeros_like(model.letters)}
            line = np.arange(len(rows))[:, None]
            for k in range(len(model.filters)):
                seen = vectors[line, at + k]  # rows, filters, vector
                slopes["filters"][k] = np.einsum("rf,rfv->vf", back, seen)
                np.add.at(slopes["letters"], codes[rows][line, at + k], back[:, :, None] * model.filters[k].T)
            for name, slope in slopes.items():  # Adam
                mean, spread = (0.9 * moments[name][0] + 0.1 * slope, 0.999 * moments[name][1] + 0.001 * slope**2)
                moments[name] = (mean, spread)
                setattr(model, name, getattr(model, name) - 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8))
    _calibrate(model, held_codes, held_truth, recall)
    return model


def _calibrate(model: SecretModel, codes: np.ndarray, truth: np.ndarray, recall: float) -> None:
    """Fit slope and level of the logistic curve by gradient steps, then take the highest threshold with enough recall."""
    scores = model.raw_scores(codes)
    scale = max(float(scores.std()), 1e-6)
    slope, level = 1.0, 0.0
    for _ in range(300):
        error = _logistic(slope * scores / scale + level) - truth
        slope, level = slope - 0.5 * float((error * scores / scale).mean()), level - 0.5 * float(error.mean())
    model.slope, model.level = slope / scale, level
    found = np.sort(_logistic(model.slope * scores[truth == 1] + level))
    lowest = found[int(np.floor((1 - recall) * len(found)))]
    highest_other = _logistic(model.slope * scores[truth == 0] + level).max()
    # between the classes where they part, else where the recall is met
    model.threshold = float((lowest + highest_other) / 2 if highest_other < lowest else lowest)


def generated_findings(around: list[str], count: int, seed: int = 7) -> tuple[list[str], list[bool]]:
    """Windows with invented passwords and keys of forms that no pattern covers, and as many with numbers, capitals and
    other ordinary tokens.

    They stand in the surroundings of the given windows, or at the end of a path, so that only the token tells them apart."""
    rng = random.Random(seed)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    drawn = lambda letters, low, high: "".join(rng.choices(letters, k=rng.randint(low, high)))
    forms = (
        lambda: drawn(lower + upper + digits, 6, 13) + rng.choice(digits) + rng.choice(upper),
        lambda: drawn(lower + digits, 7, 14) + rng.choice(digits),
        lambda: drawn(lower + upper, 16, 40),
        lambda: drawn(lower + upper + digits + "+/", 20, 44),
        lambda: drawn(lower, 2, 3) + rng.choice("_-") + drawn(lower + upper + digits, 20, 40),
    )
    words = ("documentation", "international", "understanding", "www.example.com/index.html", "well-known")
    ordinary = (
        lambda near: rng.choice(words),
        lambda near: drawn(digits, 8, 16),
        lambda near: drawn(digits, 3, 3) + "-" + drawn(digits, 4, 7),
        lambda near: ".".join(drawn(digits, 2, 3) for _ in range(4)),
        lambda near: (near[BEFORE : BEFORE + INSIDE].strip() or rng.choice(words)).upper(),
        lambda near: (near[BEFORE : BEFORE + INSIDE].strip() or rng.choice(words)).upper(),
    )
    texts, labels = [], []
    for i in range(2 * count):
        secret = i < count
        near = rng.choice(around) if around else " " * WIDTH
        token = forms[i % len(forms)]() if secret else ordinary[i % len(ordinary)](near)
        before, after = near[:BEFORE], near[BEFORE + INSIDE :]
        if secret and i % 7 == 0:
            before += rng.choice(("www.example.com/files/", "/home/data/", "example.org/a/b?key="))
        text = before + token + after
        texts.append(windows_over(text, len(before), len(before) + len(token))[-1])
        labels.append(secret)
    return texts, labels


def _could_be_key(token: str) -> bool:
    """Whether some part of a token mixes digits with letters, as keys do; such a token is no proof of a harmless one."""
    return any(len(part) >= SHORTEST and not part.isalpha() and not part.isdigit() for part in re.split(r"[/_.=+-]", token))


def _ordinary_windows(texts: pa.Array) -> set[str]:
    return {w for _, t, _, some in scan(texts) for a, b in some if not _could_be_key(t[a:b]) for w in windows_over(t, a, b)}


def _sample(texts: DataFrame, most: int) -> DataFrame:
    """About so many of the texts, chosen by a hash of their content."""
    total = texts.count()
    return texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * most / total)) if total > most else texts


def labelled_findings(df: DataFrame, text: str = "text", *, max_documents: int = 20_000, max_findings: int = 6_000) -> tuple[list[str], list[bool]]:
    """Labelled windows: what a pattern matches in any document, generated credentials, and other tokens from a bounded sample of the
    documents as harmless ones. Documents and findings are drawn by a hash of their content, so equal tables give equal findings."""
    texts = df.select(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    sample = _sample(texts, max_documents)
    most = max_findings // 2

    def matched(chunk: pa.Array) -> set[str]:
        hinted = chunk.filter(pc.match_substring_regex(chunk, HINT)).to_pylist()
        return {window(t, m.start(1), m.end(1)) for t in hinted for a, _, kind in pattern_spans(t) for m in [PATTERNS[kind].match(t, a)]}

    def drawn(source: DataFrame, windows: Callable[[pa.Array], set[str]]) -> list[str]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, chunk in text_chunks(batch.column(0)):
                    least = heapq.nsmallest(most, ((crc32(w.encode()), w) for w in windows(chunk)))
                    yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in least], pa.int64()), pa.array([w for _, w in least], pa.string())], names=["place", "window"])

        return [r.window for r in source.mapInArrow(run, "place bigint, window string").distinct().orderBy("place", "window").limit(most).collect()]

    secrets, harmless = drawn(texts, matched), drawn(sample, _ordinary_windows)
    made, labels = generated_findings(harmless, most // 2)
    return secrets + harmless + made, [True] * len(secrets) + [False] * len(harmless) + labels


def _mistaken(sample: DataFrame, model: SecretModel, most: int) -> list[str]:
    """The ordinary tokens that the model is most sure are secrets, each window once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, chunk in text_chunks(batch.column(0)):
                windows = sorted(_ordinary_windows(chunk))
                scores = model.probabilities(windows)
                first = np.argsort(-scores, kind="stable")[:most]
                first = first[scores[first] >= model.threshold / 2]
                yield pa.RecordBatch.from_arrays([pa.array(scores[first]), pa.array([windows[i] for i in first], pa.string())], names=["score", "window"])

    return [r.window for r in sample.mapInArrow(run, "score double, window string").distinct().orderBy(F.desc("score"), "window").limit(most).collect()]


def fit_secret_model(df: DataFrame, text: str = "text", *, rounds: int = 4, max_documents: int = 20_000, max_findings: int = 6_000) -> SecretModel:
    """A model for these documents. After each training the ordinary tokens that it takes for secrets, in a bounded sample
    of the documents, join the harmless findings, and it is trained anew."""
    windows, labels = labelled_findings(df, text, max_documents=max_documents, max_findings=max_findings)
    model = train_secret_model(windows, labels)
    sample = _sample(df.select(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text")), max_documents)
    for _ in range(rounds):
        more = _mistaken(sample, model, max_findings // 2)
        if not more:
            break
        windows, labels = windows + more, labels + [False] * len(more)
        model = train_secret_model(windows, labels)
    return model


def find_secrets(df: DataFrame, model: SecretModel | None, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add `secrets`: an array of structs of kind, start and end; kind `model` marks what only the network finds."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def columns(texts: pa.Array) -> list[pa.Array]:
        spans: list[list[tuple[int, int, str]]] = [[] for _ in range(len(texts))]
        places, windows = [], []
        for i, content, known, some in scan(texts):
            spans[i] = known
            for a, b in some:
                over = windows_over(content, a, b)
                places += [(i, a, b)] * len(over)
                windows += over
        if model is not None:
            for i, a, b in dict.fromkeys(places[hit] for hit in np.flatnonzero(model.probabilities(windows) >= model.threshold)):
                spans[i].append((a, b, "model"))
        ordered = (sorted(s, key=lambda x: (x[0], KINDS.index(x[2]))) for s in spans)
        return [pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in s] for s in ordered], kind)]

    return add_from_texts(df, text, {"secrets": "array<struct<kind: string, start: bigint, end: bigint>>"}, columns, keep_text)


def written_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span, overlapping ones together, replaced by a mark."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("at"))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, (state["at"] + 1).cast("int"), F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        done = F.when(span["start"] >= state["at"], F.concat(state["done"], between, F.lit(mark))).otherwise(state["done"])
        return F.struct(done.alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, lambda s: F.concat(s["done"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))).otherwise(text)
