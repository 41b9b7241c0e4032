"""Lexical search, address rules and manifests against plain Python versions. All texts and addresses are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F
from strata.llm.lexical_search import search_documents
from strata.llm.manifest import verified_rows
from strata.llm.url_rules import judge_urls

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERMS = re.compile(r"[0-9A-Za-z]|[^\x00-\x7F]")


def _terms(text):
    return "".join(c if TERMS.match(c) else " " for c in (text or "").translate(SMALL)).split(" ")


def _ranked(rows, searches, k):
    found = [(key, Counter(t for t in _terms(text) if t)) for key, text in rows]
    found = [(key, c, sum(c.values())) for key, c in found if c]
    count, total, holding = len(found), sum(n for *_, n in found), Counter(t for _, c, _ in found for t in c)
    out = []
    for item, text in searches:
        scores = []
        for key, c, n in found:
            m = 10 + 90 * n * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in {t for t in _terms(text) if t} if c[t])
            scores += [(-score, key is None, key or 0)] if score else []
        out += [(item, rank, None if none else key, -score) for rank, (score, none, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def test_search_equals_scoring_every_document(spark, rows, documents):
    searches = [(1, "Two WORDS, and one row without a key"), (2, None), (3, "!?"), (4, "aaa"), (None, "漢字 x nbsp"), (6, rows[9][1]), (7, "one"), (7, "one"), (8, "nowhere")]
    queries = spark.createDataFrame(searches, "item_id bigint, text string")
    got = search_documents(documents, queries, k=3)
    assert sorted((tuple(r) for r in got.collect()), key=str) == _ranked(rows, searches, 3)


def test_search_keeps_ties_in_order_over_many_batches(spark):
    rows = [(i, f"common t{i % 7} " + "pad " * (i % 3)) for i in range(5000, 0, -1)]
    searches = [(i, f"t{i} common") for i in range(7)]
    got = search_documents(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3), spark.createDataFrame(searches, "item_id bigint, text string"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == _ranked(rows, searches, 10)


def test_search_over_nothing(spark, documents, nothing):
    queries = spark.createDataFrame([(1, "one")], "item_id bigint, text string")
    assert search_documents(nothing, queries).count() == 0
    assert search_documents(documents, queries.where("false")).columns == ["item_id", "rank", "doc_id", "score"]


RULES = [
    ("net", "/", "block"),
    ("Example.net", "/en/", "allow"),
    ("example.com", "/de/a", "block"),
    ("org", "", "block"),
    ("a.org", "", "allow"),
    ("a.org", "", "block"),
    ("x.a.org", "/p/q/", None),
    (None, None, "block"),
    ("net", "en", "allow"),
]
URLS = [
    None, "", "no address", "://", "http://EXAMPLE.net/en/1?x=/#y", "http://b.example.net/en", "http://anexample.net/en/", "http://net", "http://net?/", "https://www.example.com/de/abc", "https://example.com/de/", "http://a.org",
    "http://x.a.org/p/q/r", "http://b.org#://a.org/", "http://example.net/x://a.org/en/", "http://a.b.c.d.e.f.g.net/" + "x/" * 3000, "http://" + "a." * 3000 + "org", "http://a.org\n/x", "http://É.net/é",
]


def _verdict(url):
    host = path = ""
    if "://" in (url or ""):
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
    host = host.translate(SMALL)
    rules = [(h or "", p or "", v) for h, p, v in RULES if v]
    fit = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules if (host == h.translate(SMALL) or host.endswith("." + h.translate(SMALL)) and h) and path.startswith(p)]
    return (host, path, *(max(fit)[3:] if fit else (None, "allow")))


def test_verdicts_equal_trying_every_rule(spark):
    pages = [(i, u, 1, "x") for i, u in enumerate(URLS)] + [(4, URLS[4], 2, "y"), (None, None, 1, "z"), (None, None, 1, "z")]
    df = spark.createDataFrame(pages, "page_id bigint, url string, row int, rule string").repartition(3)
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    want = sorted(((i, *_verdict(u)) for i, u, *_ in pages), key=str)
    for size in (1 << 20, 0):  # rules broadcast, and shuffled but for common hosts
        assert sorted((tuple(r) for r in judge_urls(df, rules, broadcast_bytes=size).collect()), key=str) == want


def test_verdicts_without_rules_or_pages(spark):
    df = spark.createDataFrame([(1, "http://a.net/")], "page_id bigint, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert [tuple(r) for r in judge_urls(df, rules.where("false")).collect()] == [(1, "a.net", "/", None, "allow")]
    assert judge_urls(df.where("false"), rules).count() == 0


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(values):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(level):
    """Levels of a tree, leaves first."""
    levels = [level]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def _siblings(levels, at):
    for level in levels[:-1]:
        first = at // 8 * 8
        yield level[first:at], level[at + 1 : first + 8]
        at //= 8


def _proofs(rows, received):
    """What every row's proof must be; rows are (key, group, text)."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0, _leaf(row)), row))
    groups = {g: sorted(v) for g, v in groups.items()}
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([leaf for (*_, leaf), _ in v]) for g, v in groups.items()}
    top = _tree([trees[g][-1][0] for g in order])
    for g in order:
        for i, ((*_, leaf), row) in enumerate(groups[g]):
            siblings = [*_siblings(trees[g], i), *_siblings(top, order.index(g))]
            folded = _leaf((row[0], row[1], received(row[2])))
            for before, after in siblings:
                folded = _hash(*before, folded, *after)
            yield row[0], leaf, trees[g][-1][0], top[-1][0], _hash(*(h for pair in siblings for side in pair for h in side)), folded, folded == top[-1][0]


def test_proofs_equal_a_plain_tree(spark):
    text = lambda i: None if i % 11 == 0 else f"Row {i} é" if i % 3 else "row small"
    sizes = {"en": 70, None: 9, "": 8, "de": 1, "é": 65, "z": 2, "Z": 1, "f": 1, "g": 1, "h": 3}
    rows = [(1000 * k + i, g, text(i)) for k, (g, n) in enumerate(sizes.items()) for i in range(n)] + [(None, "en", "No key"), (None, "en", None), (5, "en", "Twice"), (5, "en", "Twice")]
    for some in (rows, rows[:70], rows[79:80], rows[87:89]):
        df = spark.createDataFrame([(*r, 1, "x") for r in some], "doc_id bigint, lang string, text string, tree int, hash string").repartition(4)
        got = verified_rows(df, ["doc_id", "lang", "text"], {"text": F.lower("text")})
        assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(_proofs(some, lambda t: t and t.lower()), key=str)
    assert verified_rows(df.where("false"), ["text"]).count() == 0
