"""Quality rules: measures of each text, and lines that recur across a host's documents.

Boilerplate repeats from page to page of a host. Every line with a word is normalised
(lower case, white space and digits evened out) and hashed; the distinct documents of a
host that hold it are counted. Lines above the limit go, except from the first document
that has them, and a document that keeps too few of its words is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanmetrics.llm.storage import stored
from spanmetrics.llm.words import mix, slices, split_words, windows

LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of the words
REPEAT_WINDOW = 3
#: A line in more distinct documents of a host than this is boilerplate.
MOST_DOCUMENTS = 20
#: Percent of its words that a document must keep once such lines are gone.
LEAST_LEFT = 30

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_DIGITS = re.compile(rb"[0-9]+")


def _repeated_words(hashed: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """By text, the words in windows that occur twice or more in it, the first time included."""
    n = len(hashed) - REPEAT_WINDOW + 1
    counts = np.diff(bounds)
    if n <= 0:
        return np.zeros(len(counts), np.int64)
    doc = np.repeat(np.arange(len(counts)), counts)
    inside = doc[:n] == doc[REPEAT_WINDOW - 1 :]
    own = np.flatnonzero(inside)
    key = mix(windows(hashed, REPEAT_WINDOW)[own] + mix(doc[own].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(own), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(hashed), bool)
    for k in range(REPEAT_WINDOW):
        covered[own[twice] + k] = True
    return np.bincount(doc[covered], minlength=len(counts))


def normalised(line: bytes) -> bytes:
    """What two lines must share to count as one; empty for a line without a word."""
    return _DIGITS.sub(b"0", b" ".join(line.split()).lower())


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = split_words(batch["text"])
        sums = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[words.doc_start])
        characters = ~_SPACE[words.data] & ((words.data & 0xC0) != 0x80)
        again, lines, text_hash = [], [], []
        for text in batch["text"]:
            raw = (text.as_py() or "").encode()
            seen, own, copies = set(), {}, 0
            for line in raw.split(b"\n"):
                held = len(line.split())
                if held:
                    copies += line in seen
                    seen.add(line)
                    key = int.from_bytes(blake2b(normalised(line), digest_size=8).digest(), "little", signed=True)
                    own[key] = own.get(key, 0) + held
            again.append(copies)
            lines.append([{"line": k, "words": n} for k, n in own.items()])
            text_hash.append(int.from_bytes(blake2b(raw, digest_size=8).digest(), "little", signed=True))
        numbers = [words.counts, sums(characters), sums(_SYMBOL[words.data]), again, _repeated_words(words.hash, words.bounds), text_hash]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["host"], *(pa.array(x, pa.int64()) for x in numbers), pa.array(lines, _LINES)], names=_NAMES
        )


_LINES = pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64())]))
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_NAMES = ["doc_id", "host", *_MEASURES, "text_hash", "lines"]


def judge_documents(
    docs: DataFrame, host: str = "source", most_documents: int = MOST_DOCUMENTS, least_left: int = LEAST_LEFT
) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (doc_id, text and the ``host`` column).

    Returns doc_id, n_words, word_chars (code points in words), n_symbols, n_dup_lines,
    n_repeat_words, ``base_failed`` (too short or too repetitive), ``kept``, ``n_left``
    (words outside boilerplate) and ``removed_lines`` (hashes of the lines to remove, see
    ``without_lines``). Texts with equal content count as one document of their host, so
    copies make no boilerplate. A null host is a host of its own. A null or empty text has
    no words and fails. Repeated rows get a row each.
    """
    measured = stored(
        docs.select(F.col("doc_id").cast("bigint"), F.col(host).cast("string").alias("host"), "text").mapInArrow(
            _measured,
            "doc_id long, host string, " + ", ".join(f"{x} long" for x in _MEASURES) + ", text_hash long, lines array<struct<line:long,words:long>>",
        ),
        "line-hashes",
    )
    lines = measured.select("doc_id", "host", "text_hash", F.explode("lines.line").alias("line"))
    common = (
        lines.groupBy("host", "line", "text_hash")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("documents"), F.min_by("text_hash", "doc_id").alias("first_text"))
        .where(F.col("documents") > most_documents)
    )
    removed = (
        measured.select("host", "text_hash", F.explode("lines").alias("part"))
        .select("host", "text_hash", "part.*")
        .alias("l")
        .join(common.alias("c"), F.col("l.host").eqNullSafe(F.col("c.host")) & (F.col("l.line") == F.col("c.line")))
        .where("l.text_hash <> c.first_text")
        .select("l.host", "l.text_hash", "l.line", "l.words")
        .distinct()
        .groupBy("host", "text_hash")
        .agg(F.sum("words").alias("n_removed"), F.collect_list("line").alias("removed_lines"))
    )
    left = F.col("n_words") - F.coalesce("n_removed", F.lit(0))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (
        measured.drop("lines").alias("m")
        .join(removed.alias("r"), F.col("m.host").eqNullSafe(F.col("r.host")) & (F.col("m.text_hash") == F.col("r.text_hash")), "left")
        .select("m.doc_id", *_MEASURES, failed.alias("base_failed"), left.alias("n_left"), "removed_lines")
        .withColumn("kept", ~F.col("base_failed") & (100 * F.col("n_left") >= least_left * F.col("n_words")))
        .select("doc_id", *_MEASURES, "base_failed", "kept", "n_left", "removed_lines")
    )


def without_lines(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The kept documents with their boilerplate lines taken out of ``text``; ids must be unique."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = []
            for text, removed in zip(batch["text"].to_pylist(), batch["removed_lines"].to_pylist()):
                gone = set(removed or ())
                key = lambda line: int.from_bytes(blake2b(normalised(line), digest_size=8).digest(), "little", signed=True)
                texts.append(b"\n".join(x for x in text.encode().split(b"\n") if not gone or key(x) not in gone).decode())
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["removed_lines"])

    kept = docs.join(judged.where("kept").select("doc_id", "removed_lines"), "doc_id").select(*docs.columns, "removed_lines")
    return kept.mapInArrow(cut, docs.schema)
