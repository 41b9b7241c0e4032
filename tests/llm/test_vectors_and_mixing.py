"""Recall of the vector search against brute force, budgets of the mix, and the corpus pipeline."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.mixing import leaf_budgets, mix_sources
from strata.llm.vector_search import nearest_vectors

SCHEMA = "vec_id bigint, embedding array<float>, list int, cell int"


def test_search_finds_most_of_the_nearest(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3_000, 64)).astype(np.float32)
    vectors[100:400] = vectors[100]  # one common vector
    rows = [(i, v.tolist(), 0, 0) for i, v in enumerate(vectors)]
    odd = [(9_000, None, 0, 0), (9_020, [0.0] * 64, 0, 0), (9_040, [float("nan")] * 64, 0, 0), (9_060, [None] * 64, 0, 0), (9_080, [1.0], 0, 0), (9_100, [], 0, 0)]
    got: dict[int, list] = {}
    for r in nearest_vectors(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(got) == list(range(0, 3_000, 20))
    exact = vectors.astype(np.float64)
    hits = 0
    for query, found in got.items():
        scores = (exact * exact[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(len(scores)), -scores)).tolist() if i != query][:20]
        found.sort()
        assert [r for r, _, _ in found] == list(range(1, 21))
        assert [s for _, _, s in found] == pytest.approx(scores[[v for _, v, _ in found]])
        assert [(-s, v) for _, v, s in found] == sorted((-s, v) for _, v, s in found)
        hits += len({v for _, v, _ in found} & set(order))
    assert hits >= 0.9 * 20 * len(got)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 0, 0), (1, [1.0, 1.0], 0, 0), (2, [2.0, 0.0], 0, 0)], SCHEMA)
    assert [(r["rank"], r.vec_id, r.score) for r in nearest_vectors(few, F.col("vec_id") == 0).orderBy("rank").collect()] == [(1, 2, 2.0), (2, 1, 1.0)]
    assert nearest_vectors(few.where("false"), F.col("vec_id") == 0).count() == 0


def test_shortage_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1_000), ("b", "x", 1_000), ("b", "y", 1_000), ("c", "x", 5)], "top string, leaf string, tokens bigint")
    got = {(r.top, r.leaf): r.budget for r in leaf_budgets(leaves, ["top", "leaf"], {("a",): 1.0, ("b",): 1.0, ("c",): 2.0}, 605.0, 1).collect()}
    # c holds 5 of its share, so a and b get 300 each; in a, x holds 10 and y takes the rest
    assert got == pytest.approx({("a", "x"): 10, ("a", "y"): 290, ("b", "x"): 150, ("b", "y"): 150, ("c", "x"): 5})


def test_mix_meets_its_budget_and_repeats_itself(spark, documents, nothing):
    rows = [(i, "w " * (1 + i % 7), f"s{i % 4 and 1}") for i in range(2_000)]
    df = spark.createDataFrame(rows, "doc_id int, text string, source string")
    mix = lambda d: mix_sources(d, {"source": F.col("source")}, {("s0",): 3.0}, total=8_000, max_epochs=3)
    first = sorted((r.doc_id, r.epoch) for r in mix(df).collect())
    assert first == sorted((r.doc_id, r.epoch) for r in mix(df.repartition(7)).collect())
    size = {i: 1 + i % 7 for i in range(2_000)}
    # s0 weighs three times s1, but can't give more than three epochs; s1 takes the rest
    upper = min(6_000, 3 * sum(n for i, n in size.items() if i % 4 == 0))
    for is_s0, budget in ((True, upper), (False, 8_000 - upper)):
        taken = sum(size[i] for i, _ in first if (i % 4 == 0) == is_s0)
        assert budget - 7 <= taken <= budget
    odd = mix_sources(documents, {"lang": F.col("lang"), "source": F.col("source")}, {}, max_epochs=1)
    assert odd.columns == [*documents.columns, "epoch"]
    assert odd.count() > 0
    assert mix_sources(nothing, {"lang": F.col("lang")}, {}).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_mix_meets_its_targets_in_real_tokens(spark):
    """Texts on one line, on many, and in a script without spaces, against plain counting with the library."""
    import sentencepiece
    from strata.llm.jobs import PIECE_MODEL, tokenizer_file
    from strata.llm.piece_encoding import count_pieces

    model = tokenizer_file(PIECE_MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = {"plain": "some words in a row ", "lines": "one\nline\neach\n", "dense": "漢字仮名交文"}
    rows = [(i, texts[s] * (1 + i % 9), s) for i, s in enumerate(["plain", "lines", "dense"] * 400)]
    df = spark.createDataFrame(rows, "doc_id int, text string, source string")
    size = {i: len(library.encode(t)) + 2 for i, t, _ in rows}
    total = 0.3 * sum(size.values())
    got = mix_sources(df, {"source": F.col("source")}, {("plain",): 2.0}, tokens=lambda d: count_pieces(d, model), total=total, max_epochs=3).collect()
    for source, share in (("plain", 0.5), ("lines", 0.25), ("dense", 0.25)):
        taken = sum(size[r.doc_id] for r in got if r.source == source)
        assert total * share - max(size.values()) <= taken <= total * share


def test_a_large_last_slice_is_cut_again(spark, monkeypatch):
    df = spark.createDataFrame([(i, "a b c", f"s{i % 2}") for i in range(3_000)], "doc_id int, text string, source string")
    mix = lambda: sorted(r.doc_id for r in mix_sources(df, {"source": F.col("source")}, {}, total=3_000, max_epochs=1).collect())
    once = mix()
    monkeypatch.setattr("strata.llm.mixing.SLICES", 4)
    monkeypatch.setattr("strata.llm.mixing.SLICE_ROWS", 5)
    assert len(once) == 1_000 and mix() == once


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_pipeline_stages(spark, small):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small)
        assert docs.columns == columns
    assert corpus_pipeline.run(spark, small).count() > 0
