"""The corpus pipeline over the small tables and over odd rows."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from spanmetrics.llm.storage import stored


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_take_effect(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts, columns = [docs.count()], docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
        counts.append(docs.count())
        if name != "encoding":
            assert docs.dtypes == columns, name
    start, clean, single, cut, mixed, encoded = counts
    assert start > clean > single == cut and 0 < mixed == encoded
    assert docs.columns == ["doc_id", "n_tokens", "ids"]


def test_empty_table(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, data_dir), "empty")
    assert docs.count() == 0
