"""Small documents with odd rows, and their words. All texts and credentials here are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(["ta", "ri", "mo", "len", "é", "sk"], k=rng.randint(1, 4))) for _ in range(count)]


@pytest.fixture(scope="session")
def rows() -> list[tuple[int | None, str | None]]:
    base, passage = prose(1, 300), prose(2, 60)
    near = [base[:k] + ["changed"] + base[k + 1 :] for k in (10, 120, 200, 290)]
    texts = [None, "", "   \n\t ", "one", "one", "Two words", "two words", "a b c d e f g h i j k l m", "  nbsp stays \x1c in"]
    texts += [" ".join(base), " ".join(base), "\n".join(base), *(" ".join(n) for n in near)]
    texts += [" ".join(prose(10 + k, 80) + passage + prose(20 + k, 80)) for k in range(4)]
    texts += [" ".join(passage * 3), "x" * 40_000, " ".join(prose(30, 12_000)), "aaa " * 500, "漢字 😀 <|endoftext|> 'll don't   x"]
    return list(enumerate(texts)) + [(None, "row without a key"), (3, "one")]


@pytest.fixture(scope="session")
def documents(spark, rows):
    """The rows with columns whose names the operators use themselves."""
    data = [(k, t, "en" if i % 3 else None, f"s{i % 2}", i, "x", 1) for i, (k, t) in enumerate(rows)]
    return spark.createDataFrame(data, "doc_id bigint, text string, lang string, source string, part int, hashes string, rest int").repartition(3)


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.where("false")
