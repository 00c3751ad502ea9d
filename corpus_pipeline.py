"""From crawled documents to training tokens, in five stages.

Toxic documents go; one document of each group of near-duplicates stays; passages that
earlier documents hold are cut out; sources are mixed to their weights; and the texts
become byte-level BPE ids. ``run`` writes each stage's result to shared storage and
starts the next one from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanmetrics.llm import byte_pairs, mixing, near_duplicates, passages, toxicity
from spanmetrics.llm.queries import BYTE_RANKS
from spanmetrics.llm.storage import read_table, stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the labels of ``sf_dir`` does not find toxic.

    Null and empty texts stay. Without labels of both kinds everything stays.
    """
    labels = read_table(spark, sf_dir, "labels")
    model = toxicity.fit_toxicity(read_table(spark, sf_dir, "documents"), labels)
    return toxicity.remove_toxic(docs, model) if 0 < model.prior < 1 else docs


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that of the smallest id.

    Documents without words are in no group and stay, as do rows without an id; rows that
    repeat both id and text are one document.
    """
    kept = near_duplicates.near_duplicates(docs.where("doc_id is not null")).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).union(docs.where("doc_id is null"))


def remove_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document less the passages of 50 words or more that an earlier one holds.

    ``n_chars`` follows the text where there is such a column. A document may end up empty.
    """
    cut = passages.remove_repeated_passages(docs, layout=True)
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return cut.select(*(new.get(x, F.col(f"row.`{x}`")).alias(x) for x in docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of every source as often as its weight asks for: never, once or twice."""
    return mixing.take_mix(docs, mixing.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, n_tokens and ``ids`` (little-endian unsigned 32-bit integers) of every document."""
    vocab = byte_pairs.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS))
    return byte_pairs.encode_texts(docs, vocab).select("doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("passages", remove_passages),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
