"""Ranked search by words, with hashed max-sketches as upper bounds.

A first pass over the documents counts them, their terms, and in how many of them each searched term stands. In the second, a term's share
of a document's score (its impact, without the term's weight) is folded into the document's sketch: a row of SKETCH places, each the greatest impact of the terms
that hash to it. The places of all searched terms, times their weights, give a score that no document exceeds. For each search the documents are then scored exactly
from the highest bound downwards, until the bound falls below the worst of the best scores so far. Tasks keep these from batch to batch and return their best documents.

Terms are runs of ASCII letters and digits and of characters beyond ASCII, with A to Z in lower case; they are compared by 64-bit hashes. Null texts have none.
With N documents that have terms, L terms in them, n in one document, df documents with a term and tf occurrences in one, the weight is
floor(1000 ln((2N + 2) / (2df + 1))) and the impact 10^9 tf div (1000 tf + 8m), where m is 10 + 90nN div L. A term counts once in a search.
Equal scores are ordered by key, null last; repeated documents and searches are each ranked on their own.

Searches are read in blocks of bounded size and go to the tasks; every block is a pass over the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.flat_text import Words, ranges, text_chunks, words
from strata.llm.hash_exchange import NO_KEY, key_column, runs

SKETCH = 1024
CHUNK_DOCUMENTS = 2048
BLOCK_SEARCHES, BLOCK_BYTES = 1000, 4 << 20
LOOKUPS = 32  # searches whose places are looked up at once
STEP = 8  # documents that a search scores between two looks at its bound

# Everything that is not an ASCII letter or digit parts terms; bytes from 0x80 belong to other scripts' characters.
APART = np.ones(256, dtype=bool)
APART[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def terms_of(texts: pa.Array) -> Words:
    return words(texts, lower=True, apart=APART)


@dataclass
class Searches:
    """A block of searches: their ids, and the terms of each as numbers into the sorted hashes of all terms."""

    ids: list
    hashes: np.ndarray
    first: np.ndarray
    terms: np.ndarray

    @staticmethod
    def of(ids: list, texts: list[str | None]) -> Searches:
        _, found = next(iter(text_chunks(pa.array(texts, pa.string()), 2**62)))
        parts = terms_of(found)
        hashes = np.unique(parts.hashes)
        each = [np.unique(np.searchsorted(hashes, parts.hashes[a:b])) for a, b in zip(parts.first[:-1], parts.first[1:], strict=True)]
        return Searches(ids, hashes, np.concatenate(([0], np.cumsum([len(e) for e in each]))), np.concatenate([*each, np.empty(0, dtype=np.int64)]).astype(np.int64))

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each term, -1 if no search has it."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)


def _chunks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for start, texts in text_chunks(batch.column(column)):
            for a in range(0, len(texts), CHUNK_DOCUMENTS):
                some = texts.slice(a, CHUNK_DOCUMENTS)
                yield batch.slice(start + a, len(some)), terms_of(some)


def term_counts(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and occurrences of every distinct term of each text, text by text."""
    order = np.argsort(found.hashes)
    owner = found.text_of.astype(np.uint16)[order]  # a chunk has fewer texts than that
    by_text = np.argsort(owner, kind="stable")
    hashes, owner = found.hashes[order][by_text], owner[by_text].astype(np.int64)
    starts = np.flatnonzero(np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])))) if len(hashes) else np.empty(0, dtype=np.int64)
    return owner[starts], hashes[starts], np.diff(np.append(starts, len(hashes)))


def _statistics(texts: DataFrame, searches: Searches) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and in how many documents each searched term stands."""
    count = len(searches.hashes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, total, holding = 0, 0, np.zeros(count, dtype=np.int64)
        for _, found in _chunks(batches, 0):
            sizes = np.diff(found.first)
            documents, total = documents + int((sizes > 0).sum()), total + int(sizes.sum())
            term = searches.known(found.hashes)
            pairs = np.unique(found.text_of[term >= 0] * count + term[term >= 0])
            holding += np.bincount(pairs % count, minlength=count)
        some = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(([-2, -1], some))), pa.array(np.concatenate(([documents, total], holding[some])))], names=["term", "n"])

    # one row for each searched term at most
    sums = {r.term: r.n for r in texts.mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return sums.get(-2, 0), sums.get(-1, 0), np.array([sums.get(t, 0) for t in range(count)], dtype=np.int64)


class _Best:
    """The best documents of each search so far, best first; the last one's score is the search's threshold."""

    def __init__(self, searches: Searches, weights: np.ndarray, k: int) -> None:
        self.searches, self.weights, self.k = searches, weights[searches.terms], k
        self.places = (searches.hashes % np.uint64(SKETCH)).astype(np.int64)[searches.terms]
        self.scores = np.zeros((len(searches.ids), k), dtype=np.int64)
        self.keys = np.full((len(searches.ids), k), NO_KEY, dtype=np.int64)

    def bounds(self, owner: np.ndarray, hashes: np.ndarray, impacts: np.ndarray, count: int) -> np.ndarray:
        """For each search with terms, and each document, a score that it can't exceed."""
        place = (hashes % np.uint64(SKETCH)).astype(np.int64) * count + owner
        sketch = np.zeros(count * SKETCH, dtype=np.int64)
        np.maximum.at(sketch, place, impacts)
        sketch, first = sketch.reshape(SKETCH, count), self.searches.first
        some = np.flatnonzero(np.diff(first) > 0)
        out = np.empty((len(some), count), dtype=np.int64)
        for a in range(0, len(some), LOOKUPS):
            group = some[a : a + LOOKUPS]
            low, high = first[group[0]], first[group[-1] + 1]
            out[a : a + LOOKUPS] = np.add.reduceat(sketch[self.places[low:high]] * self.weights[low:high, None], first[group] - low)
        return out

    def add(self, keys: np.ndarray, found: Words, amounts: tuple[int, int]) -> None:
        searches, terms = self.searches, len(self.searches.hashes)
        owner, hashes, often = term_counts(found)
        if not len(owner):
            return
        documents, total = amounts
        norm = 10 + 90 * np.diff(found.first).astype(np.int64) * documents // total
        impacts = 1_000_000_000 * often // (1000 * often + 8 * norm[owner])
        bounds = self.bounds(owner, hashes, impacts, len(keys))
        term = searches.known(hashes)
        # sorted, as texts come in order; a place of its own ends the list
        pairs = owner[term >= 0] * terms + term[term >= 0]
        order = np.argsort(pairs)
        pairs, impacts = np.append(pairs[order], -1), np.append(impacts[term >= 0][order], 0)
        active = np.flatnonzero(np.diff(searches.first) > 0)
        ranked, at = np.argsort(-bounds, axis=1, kind="stable"), np.zeros(len(active), dtype=np.int64)
        line = np.arange(len(active))
        while len(line):
            # the next documents of every search whose bound still reaches its threshold
            columns = at[line][:, None] + np.arange(STEP)
            inside = columns < len(keys)
            chosen = ranked[line[:, None], np.minimum(columns, len(keys) - 1)]
            reach = bounds[line[:, None], chosen]
            inside &= (reach > 0) & (reach >= self.scores[active[line], -1][:, None])
            row, column = np.nonzero(inside)
            document, search = chosen[row, column], active[line[row]]
            if not len(document):
                break
            lengths = searches.first[search + 1] - searches.first[search]
            entry = ranges(searches.first[search], lengths)
            wanted = np.repeat(document, lengths) * terms + searches.terms[entry]
            place = np.searchsorted(pairs[:-1], wanted)
            part = np.where(pairs[place] == wanted, impacts[place], 0) * self.weights[entry]
            self._keep(search, keys[document], np.add.reduceat(part, np.cumsum(lengths) - lengths))
            at[line] += STEP
            line = line[inside.all(axis=1)]

    def _keep(self, search: np.ndarray, keys: np.ndarray, scores: np.ndarray) -> None:
        cuts = runs(search)
        for a, b in zip(cuts, np.append(cuts[1:], len(search)), strict=True):
            q = search[a]
            all_scores, all_keys = np.concatenate((self.scores[q], scores[a:b])), np.concatenate((self.keys[q], keys[a:b]))
            order = np.lexsort((all_keys, -all_scores))[: self.k]
            self.scores[q], self.keys[q] = all_scores[order], all_keys[order]


def _searched(documents: DataFrame, searches: Searches, k: int) -> DataFrame:
    """Number of the search, key and score of the best documents of each task."""
    documents_with_terms, total, holding = _statistics(documents.select("text"), searches)
    weights = np.array([math.floor(1000 * math.log((2 * documents_with_terms + 2) / (2 * df + 1))) for df in holding.tolist()], dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(searches, weights, k)
        for rows, found in _chunks(batches, 1):
            best.add(rows.column(0).to_numpy(), found, (documents_with_terms, total))
        search, place = np.nonzero(best.scores)
        yield pa.RecordBatch.from_arrays([pa.array(search), pa.array(best.keys[search, place]), pa.array(best.scores[search, place])], names=["search", "key", "score"])

    return documents.mapInArrow(run, "search bigint, key bigint, score bigint")


def _blocks(queries: DataFrame, key: str, text: str) -> Iterator[tuple[list, list]]:
    """Ids and texts of the searches, so many at a time that a block fits every task."""
    ids: list = []
    texts: list = []
    size = 0
    for item, content in queries.select(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string")).toLocalIterator():
        ids.append(item)
        texts.append(content)
        size += len(content or "")
        if len(ids) == BLOCK_SEARCHES or size > BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def search_documents(df: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", *, query_key: str = "item_id", query_text: str = "text", k: int = 10) -> DataFrame:
    """The query's key, rank (from 1), the document's key and the score of the k best documents of every query; only scores above 0."""
    documents = df.select(key_column(key).alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    kind = queries.schema[query_key].dataType
    found = [df.sparkSession.createDataFrame([], f"{query_key} {kind.simpleString()}, rank int, {key} bigint, score bigint")]
    order = [F.desc("score"), F.asc("key")]
    for ids, texts in _blocks(queries, query_key, query_text):
        searches = Searches.of(ids, texts)
        if not len(searches.hashes):
            continue
        best = _searched(documents, searches, k).withColumn("part", F.spark_partition_id() % 256)
        # what the tasks found is narrowed in two steps, so that no task meets the rows of all others
        for by in (["search", "part"], ["search"]):
            best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= k)
        names = df.sparkSession.createDataFrame(list(enumerate(ids)), f"search bigint, id {kind.simpleString()}")
        found.append(best.join(F.broadcast(names), "search").select(F.col("id").alias(query_key), "rank", F.nullif("key", F.lit(NO_KEY)).alias(key), "score"))
    return reduce(DataFrame.unionByName, found)
