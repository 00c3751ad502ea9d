"""Toxicity scores on held-out texts, and odd rows."""

from __future__ import annotations

import random

import pyarrow as pa

from spanmetrics.llm.toxicity import bags, fit_toxicity, score_toxicity


def test_unseen_misspellings_score_like_known_words(spark):
    draw = random.Random(1)
    plain = ["table", "garden", "river", "evening", "window", "letter", "market", "summer"]
    rude = ["grubnakker", "slimefoot", "muckbrain"]  # made-up insults
    rows = []
    for i in range(400):
        words = [draw.choice(plain) for _ in range(20)]
        if i % 3 == 0:
            words[5:8] = rude
        rows.append((i, " ".join(words), "x"))
    rows += [(1000, "table muckbrainz the slimefoots grubnaker river", "x"), (1001, "garden river table", "x"), (1002, None, "x"), (1003, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert scores[1000] >= 0.3 > scores[1001]
    assert scores[1002] == scores[1003]
    assert sum((scores[i] >= 0.3) == (i % 3 == 0) for i in range(400)) >= 390


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_toxicity(docs, fit_toxicity(docs, none)).count() == 1
    assert score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), none)).count() == 0


def test_training_bags_share_two_arrays():
    bagged = bags(pa.array(["some words here", None, "", "other words"]))
    assert all(len(found) == len(part) for found, part in bagged) and abs(bagged[0][1].sum() - 1) < 1e-6
    assert len({id(x.base) for x, _ in bagged}) == len({id(x.base) for _, x in bagged}) == 1
