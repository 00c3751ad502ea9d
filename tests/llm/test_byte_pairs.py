"""Byte-level BPE against the tiktoken library, and the round trip."""

from __future__ import annotations

import hashlib
import os
import time

import numpy as np
import pytest
import tiktoken

from spanmetrics.llm import byte_pairs

# Made up for the test: odd white space, contractions, long runs and several scripts.
TEXTS = [
    "It's the end, isn't it?  We'LL see\n\n  two  lines \t", "", None, "   ", "\x1c\x85  x 　y", "a" * 700, "=" * 900 + " ok",
    "Ünïcode – 漢字かな交じり文 😀😀 ١٢٣", "<|endoftext|> is text", "aaabaaab ababab 1234567 12 3", "Thntndtha an thoningou of thsh", "x" * 3 + "\n" * 40 + "y",
]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_ids_equal_the_library_and_decode_to_the_text(spark, rank_file):
    vocab = byte_pairs.read_vocabulary(rank_file)
    ranks = {piece: i for i, piece in enumerate(vocab.pieces) if piece}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [(i, text, "other") for i, text in enumerate(TEXTS + TEXTS[:1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in byte_pairs.decode_ids(byte_pairs.encode_texts(docs, vocab), vocab).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        assert np.frombuffer(found[i].ids, "<u4").tolist() == library.encode_ordinary(text or ""), text
        assert bytes(found[i].decoded) == (text or "").encode()


def test_later_slices_refer_to_earlier_matches(spark, rank_file, monkeypatch):
    vocab = byte_pairs.read_vocabulary(rank_file)
    texts = [f"word{i % 7} of {i}  texts\n \nhere " * 3 for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    monkeypatch.setattr(byte_pairs, "SLICE_TEXT", 200)
    monkeypatch.setattr(byte_pairs, "MOST_MATCHES", 40)
    batches = list(byte_pairs._new_matches(iter(docs.toArrow().to_batches()), vocab))
    starts = [b["before"][0].as_py() for b in batches]
    assert len(batches) > 10 and starts.count(0) > 1 and max(starts) > 0
    ids = {i: x for b in byte_pairs._in_text_order(iter(batches)) for i, x in zip(*b.to_pydict().values())}
    assert {i: b"".join(vocab.pieces[k] for k in np.frombuffer(x, "<u4")).decode() for i, x in ids.items()} == dict(enumerate(texts))


def test_a_very_long_match(spark, rank_file):
    vocab = byte_pairs.read_vocabulary(rank_file)
    draw = np.random.default_rng(4)
    text = "".join(draw.choice(list("abcdeéthn"), 60_000))  # made up for the test: one word
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    began = time.monotonic()
    row = byte_pairs.encode_and_decode(docs, vocab).first()
    assert bytes(row.decoded).decode() == text and time.monotonic() - began < 30
    ranks = {piece: i for i, piece in enumerate(vocab.pieces) if piece}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)


def test_digests_and_empty_table(spark, rank_file):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    row = byte_pairs.encoded_digests(docs, rank_file).first()
    empty = hashlib.sha256(b"").hexdigest()
    assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (0, empty, empty)
    assert byte_pairs.encoded_digests(docs.limit(0), rank_file).count() == 0


def test_the_plan_does_not_spell_out_the_merge_tables(spark, rank_file):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert len(byte_pairs.encoded_digests(docs, rank_file)._jdf.queryExecution().toString()) < 100_000
