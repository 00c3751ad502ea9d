"""The operators applied to the whole tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanmetrics.llm import (
    byte_pairs, divergence, hard_negatives, licenses, line_rules, mixing, near_duplicates, neighbours, passages,
    token_files, toxicity, urls, word_tokens,
)
from spanmetrics.llm.storage import read_table
from spanmetrics.session import shared_run_folder

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document: count, digest, and digest of the decoded bytes."""
    return byte_pairs.encoded_digests(read_table(spark, data_dir, "documents"), _tokenizer_file(BYTE_RANKS))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of a quarter of the ids."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by three quarters or more."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document, and whether it outlives its host's boilerplate."""
    return line_rules.judge_documents(read_table(spark, data_dir, "documents")).drop("removed_lines")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, and list place and checksum of each as read back."""
    with open(_tokenizer_file(WORD_TOKENIZER)) as definition:
        path = shared_run_folder(spark, "token-files")
        token_files.write_token_files(read_table(spark, data_dir, "documents"), definition.read(), path)
    return token_files.document_checksums(token_files.read_token_files(spark, path))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150 % of the corpus takes from every document, by source weights."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return urls.judge_urls(read_table(spark, data_dir, "pages"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices found in the documents."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest embeddings of every fiftieth id."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that every document repeats from earlier ones, and the digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return passages.remove_repeated_passages(docs).select("row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def word_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-level BPE ids of every document: count, digest, and digest of the decoded text."""
    with open(_tokenizer_file(WORD_TOKENIZER)) as file:
        definition = file.read()
    decoded = word_tokens.decode_words(word_tokens.encode_words(read_table(spark, data_dir, "documents"), definition), definition)
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        digest(F.col("text")).alias("decoded_sha256"),
    )


def source_vocabulary_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that stand out in each."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh row counts under the next label."""
    rows = read_table(spark, data_dir, "embeddings").where(
        "label is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < float('infinity'))"
    )
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = rows.select("vec_id", label.alias("label"), vector.alias("vector"))
    return hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))
