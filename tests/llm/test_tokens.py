"""Token ids and counts equal those of the libraries that the vocabularies belong to."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from strata.llm.jobs import BYTE_TOKENIZER, PIECE_MODEL, tokenizer_file
from strata.llm.piece_encoding import decode_pieces, encode_pieces, piece_digests, piece_model
from strata.llm.token_counts import count_tokens, token_counter, token_prefixes

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
ALPHABETS = ["ab", "aeinrst ", "=-_. '!", "0123456789 \n\n ", "éèabc漢😀 \n\x85\xa0", "Who' s're'll ve \t"]


def strings(count: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices(letters, k=rng.choice([0, 5, 30, 300]))) for letters in ALPHABETS for _ in range(count)]


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def byte_tokens():
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_merge_rounds_equal_the_library(pieces):
    with open(tokenizer_file(PIECE_MODEL), "rb") as file:
        model = piece_model(file.read())
    texts = strings(200)
    ids, offsets = model.encode(pa.array(texts, pa.large_string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)] == pieces.encode(texts, add_bos=True, add_eos=True)


def test_document_ids_and_round_trip(documents, rows, pieces, nothing):
    path = tokenizer_file(PIECE_MODEL)
    encoded = decode_pieces(encode_pieces(documents, path), path, text="back")
    got = {(r.doc_id, r.text): (r.ids, r.back) for r in encoded.collect()}
    digests = {r.part: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in piece_digests(documents, path).collect()}
    for i, (key, text) in enumerate(rows):
        ids = pieces.encode(text or "", add_bos=True, add_eos=True)
        assert got[key, text] == (ids, pieces.decode(ids))
        sha = lambda raw: hashlib.sha256(raw).hexdigest()
        assert digests[i] == (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(pieces.decode(ids).encode()))
    assert encode_pieces(nothing, path).count() == 0


def test_counts_equal_the_library(documents, rows, byte_tokens, nothing):
    counted = count_tokens(documents, tokenizer_file(BYTE_TOKENIZER), 20)
    got = {r.part: (r.n_bytes, r.n_tokens, r.over_limit) for r in counted.collect()}
    for i, ((_, text), n) in enumerate(zip(rows, byte_tokens([t or "" for _, t in rows]), strict=True)):
        assert got[i] == (len((text or "").encode()), n, n > 20)
    assert count_tokens(nothing, tokenizer_file(BYTE_TOKENIZER), 20).count() == 0


def test_every_prefix_has_its_exact_count(byte_tokens, spark):
    with open(tokenizer_file(BYTE_TOKENIZER), "rb") as file:
        counter = token_counter(file.read())
    texts = [*(t[:40] for t in strings(25)), "a<|endoftext|>b", "'<|endoftext|>'re"]
    for text in texts:
        assert counter.text_prefixes(text).tolist() == byte_tokens([text[:k] for k in range(len(text) + 1)])
    totals, fits = counter.count_texts(pa.array(texts, pa.large_string()), 7)
    assert totals.tolist() == byte_tokens(texts)
    assert all(n <= 7 for n in byte_tokens([t[:k] for t, k in zip(texts, fits.tolist(), strict=True)]))
    df = spark.createDataFrame([("ab cd",), (None,)], "text string")
    assert [len(r.prefix_tokens) for r in token_prefixes(df, tokenizer_file(BYTE_TOKENIZER)).collect()] == [6, 1]
