"""Word-level BPE against the tokenizers library, to ids and back."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from spanmetrics.llm import word_tokens

# Made up for the test: odd white space, combined letters, names of special tokens, long words.
ODD = [
    "It's  DON'T\n\n12 a1b2", None, "", " \x85\x1c x y z ", "é ́a É ß İ ΑΣ ΑΣ.", "x<|endoftext|>y <|startoftext|><|endoftext|>",
    "漢字 😀😀😀 !!!???", "a" * 9000, "J̌ ÉṬ̇, a|b 'S 5'll", "ab" * 31 + "c", "ab" * 32, "|'s|" * 40,
]


@pytest.fixture(scope="module")
def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        return file.read()


def test_equal_to_the_library(spark, definition):
    draw = random.Random(4)
    letters = "etaoinshr dlu'.,1é"
    texts = ODD + ["".join(draw.choice(letters) for _ in range(draw.choice([5, 80, 3000]))) for _ in range(150)]
    rows = [(i, text, i) for i, text in enumerate(texts)] + [(3, ODD[3], 0), (3, "another text", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    found = word_tokens.decode_words(word_tokens.encode_words(docs, definition), definition).collect()
    library = Tokenizer.from_str(definition)
    encoded = [library.encode(text or "", add_special_tokens=False).ids for _, text, _ in rows]
    expected = [(i, ids, library.decode(ids, skip_special_tokens=False)) for (i, _, _), ids in zip(rows, encoded)]
    assert sorted((r.doc_id, r.ids, r.text) for r in found) == sorted(expected)


def test_long_word_takes_seconds(definition):
    draw = random.Random(5)
    word = "".join(draw.choice("etaoinshrdlu") for _ in range(200_000))
    tokenizer = word_tokens.WordTokenizer(definition)
    ids = tokenizer._merge([word])[0]
    assert ids.tolist() == Tokenizer.from_str(definition).encode(word, add_special_tokens=False).ids


def test_empty_table_and_unknown_ids(spark, definition):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert word_tokens.decode_words(word_tokens.encode_words(none, definition), definition).count() == 0
    ids = spark.createDataFrame([(1, [49406, 60_000, -1, 320]), (2, []), (3, [60_000])], "doc_id long, ids array<int>")
    texts = {r.doc_id: r.text for r in word_tokens.decode_words(ids, definition).collect()}
    assert texts == {1: "<|startoftext|> a</w>", 2: "", 3: ""}
