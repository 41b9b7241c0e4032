"""Repeated passages and near duplicates against plain searches over all documents."""

from __future__ import annotations

import re

import pytest
from corpus_pipeline import drop_near_duplicates

from strata.llm.components import connected_components
from strata.llm.near_duplicates import near_duplicates
from strata.llm.passages import remove_repeated_passages

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_words_of_earlier_passages_go(documents, rows, nothing):
    order = lambda key: float("inf") if key is None else key
    first = {}
    words = [WORDS.findall(text or "") for _, text in rows]
    for (key, _), w in zip(rows, words, strict=True):
        for k in range(len(w) - 12):
            first[tuple(w[k : k + 13])] = min(first.get(tuple(w[k : k + 13]), float("inf")), order(key))
    want = []
    for (key, _), w in zip(rows, words, strict=True):
        gone = {i for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < order(key) for i in range(k, k + 13)}
        want.append((order(key), len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    got = [(order(r.doc_id), r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(documents).collect()]
    assert sorted(got) == sorted(want)
    assert remove_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_components_of_all_similar_pairs(documents, rows, n, percent):
    grams, root = {}, {}
    for key, text in rows:
        w = WORDS.findall((text or "").translate(LOWER))
        grams[key] = {tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
        root[key] = key
    keys = sorted(k for k in grams if k is not None)
    find = lambda k: k if root[k] == k else find(root[k])
    for a in keys:
        for b in keys:
            shared = len(grams[a] & grams[b])
            if a < b and shared and 100 * shared >= percent * len(grams[a] | grams[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    want = {k: (len(grams[k]), k if k is None else find(k)) for k in grams}
    got = near_duplicates(documents, n=n, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert len(got) == len(rows)


def test_no_documents_have_no_duplicates(nothing):
    assert near_duplicates(nothing).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 20)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 120), 100), 200: 200, 201: 200}


def test_documents_without_id_stay_and_repeated_rows_go(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(None, text), (None, "no id"), (1, text), (1, text), (2, text), (3, "three"), (3, "three"), (3, "another three"), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(None, text), (None, "no id"), (1, text), (3, "three"), (3, "another three"), (4, None)], key=str)
