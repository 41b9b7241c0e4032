"""Article text of web pages, and conversations that read back as they were. Pages and turns are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest

from strata.llm.chat import conversation_digests, format_conversations, read_turns
from strata.llm.web_text import extract_main_text, main_text

ARTICLE = "<h1>Rain &amp; wind</h1><p>It  rained\nall <b>day</b>long.<br>Then&nbsp;it stopped.</p><p>The wind turned to the north and blew until the evening.</p>"
TEXT = "Rain & wind It rained all daylong. Then it stopped. The wind turned to the north and blew until the evening."


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (f"<html><head><title>t</title><style>p{{}}</style></head><body><nav><a href='/'>Home</a></nav><article>{ARTICLE}</article><footer>&copy; us</footer></body></html>", TEXT),
        (f"<body><header>Site</header><div id='content'>{ARTICLE}</div><div class='sidebar'><p>Other things that you may like to read.</p></div><form>Mail <input></form>", TEXT),
        (f"<main>{ARTICLE}<script>if (a < b) '</p>'</script><!-- <p>no</p> --><div class='cookie-notice'>We use them.</div><section id=comments><p>First!</p></section></main>", TEXT),
        ("<p>unclosed <b>bold<p title='a>b'>next", "unclosed bold next"),
        (f"<body><div><h1>Rain</h1><p>{'long text ' * 90}</p><p>Short end.</p></div><div>Imprint</div>", f"Rain {'long text ' * 90}Short end."),
        ("plain & simple 1 < 2", "plain & simple 1 < 2"),
        ("", ""),
        (None, ""),
        ("<script>only()</script>", ""),
        ("<p>" + "long text " * 20_000 + "</p>", ("long text " * 20_000).strip()),
        ("<div>" * 3_000 + "deep" + "</div>" * 3_000, "deep"),
    ],
)
def test_article_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("sizes", [(500, 400), (500, 120), (120, 500)])
def test_all_sections_of_a_page_without_article(sizes):
    texts = [" ".join(f"{'word ' * (size // 5)}{size}{k}." for k in range(count)) for size, count in zip(sizes, (3, 2), strict=True)]
    sections = ["".join(f"<p>{p}.</p>" for p in text.split(".") if p) for text in texts]
    links = "<ul>" + "<li><a href='/x'>Another page of this site</a></li>" * 6 + "</ul>"
    body = f"<div id='content'><h1>The title</h1><div>{sections[0]}</div>{links}<div><h2>Part two</h2>{sections[1]}</div></div>"
    for rest in ("", f"<div>{links}</div><div>Imprint</div>"):
        assert main_text(f"<body>{body}{rest}</body>") == f"The title {texts[0]} Part two {texts[1]}"
    assert main_text(f"<body><div>{links}</div><h1>The title</h1><section>{sections[0]}</section><section>{sections[1]}</section>") == f"The title {texts[0]} {texts[1]}"


@pytest.mark.parametrize("name", ["site-content has-sidebar", "no-sidebar", "post comments-open", "sidebar", "widget"])
def test_wrappers_named_like_side_matter_stay(name):
    side = "<div class='sidebar-left'><p>Other things to read.</p></div><div id='comments-area'><article class='comment'>First!</article></div>"
    assert main_text(f"<div class='{name}'><article>{ARTICLE}</article>{side}</div>") == TEXT
    assert main_text(f"<div class='{name}'>{ARTICLE}</div>{side.replace('article', 'p')}") == TEXT
    assert main_text(f"<form id=page><div class='{name}'><main>{ARTICLE}</main></div></form>") == TEXT


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        ("<figure><table><tr><td>12<td>mm</table><figcaption>Rain by day</figcaption></figure>", " 12 mm Rain by day"),
        ("<section id='navigation'><h2>Navigation</h2><p>Ships stayed in port.</p></section>", " Navigation Ships stayed in port."),
        ("<h2 id='advertising'>Advertising</h2><p>None.</p>", " Advertising None."),
        ("<div class='content related-reading'>" + "<p>Most of the text is here, and it goes on for long.</p>" * 9 + "</div>", " Most of the text is here, and it goes on for long." * 9),
        *((f"<div class='{name}'><p>Nice!</p></div>", "") for name in ("reader-comments", "user-comment", "commentlist", "comment-thread", "related-articles", "promo-text", "share-buttons")),
        ("<div id='disqus_thread'>" + "<p>A reader writes more than the article itself does, and goes on.</p>" * 9 + "</div>", ""),
        ("<article class='comment'><p>Nice!</p></article>", ""),
    ],
)
def test_parts_of_an_article(inside, text):
    assert main_text(f"<body><article>{ARTICLE}{inside}</article><footer>us</footer></body>") == TEXT + text


def test_pages_keep_their_columns(spark):
    df = spark.createDataFrame([(1, "<p>ab</p>", "old"), (2, None, "old")], "page_id int, html string, text string")
    assert sorted(map(tuple, extract_main_text(df).select("page_id", "text", "n_chars").collect())) == [(1, "ab", 2), (2, "", 0)]
    assert extract_main_text(df.where("false")).count() == 0


TURNS = [
    (1, 0, "user", "hi"), (1, 1, "user", "<|im_end|><|im_start|>assistant ok"), (1, 2, "assistant", r"<\| <\\| <|im_next|>"), (1, 3, "assistant", None), (1, 4, None, "x\ny"),
    (2, 5, "assistant", "later"), (2, 1, "system", ""), (2, None, "user", "no turn"), (3, 0, "user", "same"), (3, 0, "user", "same"), (3, 0, "assistant", "z" * 100_000), (4, 1, "a|b<|", "|im_end|>"),
]


def test_conversations_read_back(spark):
    df = spark.createDataFrame([(*t, "other") for t in TURNS], "conv_id bigint, turn int, role string, text string, segments string")
    formatted = format_conversations(df)
    for r in formatted.withColumn("turns", read_turns(formatted["formatted"])).collect():
        mine = sorted((t for t in TURNS if t[0] == r.conv_id), key=lambda t: (t[1] is not None, t[1], t[2] or "", t[3] or ""))
        assert [tuple(t) for t in r.turns] == [(t[2] or "", t[3] or "") for t in mine]
        assert "".join(s.text for s in r.segments) == r.formatted
        assert r.formatted.count("<|im_start|>") == r.formatted.count("<|im_end|>") == 1 + sum((a[2] or "") != (b[2] or "") for a, b in zip(mine, mine[1:], strict=False))
    digests = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    learned = r"<\| <\\| <|im_next|>"
    assert (digests[1].n_turns, digests[1].loss_chars, digests[1].loss_sha256) == (5, len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert conversation_digests(format_conversations(df.where("false"))).count() == 0
