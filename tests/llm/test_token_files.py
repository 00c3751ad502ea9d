"""Token files: round trip against the tokenizers library, grammar and random access."""

from __future__ import annotations

import os
import random
import uuid

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from spanmetrics.llm import token_files
from spanmetrics.session import shared_run_folder

# Made up for the test: odd white space, combined letters, names of special tokens.
ODD = ["It's  DON'T\n\n12 a1b2", None, "", " \x85\x1c x y z ", "é ́a É ß İ ΑΣ ΑΣ.", "<|endoftext|> <|startoftext|>x", "漢字 😀😀😀 !!!???", "a" * 9000, "J\u030c j\u030c E\u0301T\u0323\u0307, a|b | || c|",
       "it's-it's 'S !'s 5'll a'b,'re x_y (z)2.5e-3 A=\u0338 b\u0301! I\u0307. ÉCOLE\u0301? K\u212a", "é, É's ß'll ×, ÷! ÿ. é=\u0338"]


def test_round_trip(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        definition = file.read()
    draw = random.Random(8)
    texts = ODD + [" ".join(draw.choice(["the", "cat", "sat", "on", "Mats,", "again"]) for _ in range(draw.randint(0, 300))) for _ in range(200)]
    rows = [(i * 3, text, 1) for i, text in enumerate(texts)] + [(3, None, 2), (9000, "last", 1)]
    draw.shuffle(rows)
    path = shared_run_folder(spark, "tokens") + uuid.uuid4().hex
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string, part int"), definition, path)
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    start = 0
    assert [r.doc_id for r in found] == sorted(r[0] for r in rows)
    for r, (_, text, _) in zip(found, sorted(rows, key=lambda r: r[0])):
        expected = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(r.ids, "<u4").tolist() == expected, text
        assert (r.start, r.n_tokens) == (start, len(expected))
        start += len(expected)


def test_grammar_gives_any_span():
    draw = np.random.default_rng(1)
    for ids in (draw.integers(0, 9, 5000), np.full(3001, 7), np.arange(6), np.zeros(0, int), np.tile([1, 2, 3, 1, 2], 900)):
        pairs, lengths, sequence = token_files.compress(ids)
        assert token_files.expand(pairs, sequence).tolist() == ids.tolist()
        for _ in range(20):
            a, b = sorted(draw.integers(0, len(ids) + 1, 2))
            assert token_files.ids_between(pairs, lengths, sequence, a, b).tolist() == ids[a:b].tolist()
    assert len(sequence) < 900


def test_remembered_words_are_bounded_between_tasks(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        words = token_files._word_ids(file.read())
    monkeypatch.setattr(token_files, "MOST_BYTES", 1000)
    library = Tokenizer.from_str(words.tokenizer.to_str())
    library.encode_special_tokens = True
    for i in range(20):
        texts = [" ".join(f"{'abcdefghij'[k % 10] * 30}é{i}x{k}" for k in range(20)), None, f"word{i}"]
        ids, lengths = words.encode(pa.array(texts))
        expected = [library.encode(text or "", add_special_tokens=False).ids for text in texts]
        assert ids.tolist() == sum(expected, []) and lengths.tolist() == [len(x) for x in expected]
        assert sum(map(len, words.known)) < 3000


def test_empty_table(spark):
    path = shared_run_folder(spark, "tokens")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), file.read(), path)
    assert token_files.document_checksums(token_files.read_token_files(spark, path)).count() == 0


def test_rare_repeats_are_compressed_too():
    draw = np.random.default_rng(3)
    passage = draw.integers(0, 40_000, 5_000)
    ids = np.concatenate([x for _ in range(6) for x in (draw.integers(0, 40_000, 20_000), passage)]).astype(np.int32)
    pairs, lengths, sequence = token_files.compress(ids)
    left = sequence[:-1].astype(np.int64) << 32 | sequence[1:]
    assert len(np.unique(left)) == len(left) and len(sequence) < 121_000
    assert (token_files.expand(pairs, sequence) == ids).all()
    assert (token_files.ids_between(pairs, lengths, sequence, 24_000, 46_000) == ids[24_000:46_000]).all()
