"""Toxicity scores from a linear softmax over averaged subword embeddings.

A text is a bag of character n-grams of its lower-cased words, with word ends
marked. Each n-gram hashes to one row of an embedding table; the rows are
averaged and a linear softmax reads the average. Table and softmax are trained
jointly in numpy on a bounded sample of labelled texts. Since a misspelt or
inflected word shares most n-grams with the known one, it scores alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanmetrics.llm.words import slices, utf8

GRAMS = (3, 4, 5, 6)
BUCKET_BITS = 18
DIMENSIONS = 8
EPOCHS = 6
#: Most labelled texts of each class that a model is fitted on.
SAMPLE_PER_CLASS = 3000
THRESHOLD = 0.3

#: Bytes with A-Z in lower case and every ASCII white space as a space.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32


@dataclass
class ToxicityModel:
    embeddings: np.ndarray  # bucket x dimension
    weights: np.ndarray  # logit of toxic against clean, by dimension
    bias: float
    prior: float  # share of toxic texts among the labelled: the score of a text without n-grams

    def projected(self) -> np.ndarray:
        """What one n-gram adds to the logit, times the number of n-grams."""
        return (self.embeddings @ self.weights).astype(np.float32)


def gram_buckets(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length the bucket at every position and whether it lies in one word.

    ``data`` are folded bytes; the white space around a word marks its ends.
    """
    space = data == 32
    wide = data.astype(np.uint32)
    for n in GRAMS:
        m = len(data) - n + 1
        if m <= 0:
            continue
        hashed = np.full(m, n, np.uint32)
        inner = np.zeros(m, bool)
        for k in range(n):
            hashed = hashed * np.uint32(0x01000193) ^ wide[k : k + m]
            if 0 < k < n - 1:
                inner |= space[k : k + m]
        hashed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        yield hashed >> np.uint32(32 - BUCKET_BITS), ~inner


def _folded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, start = utf8(texts)
    return np.concatenate([[np.uint8(32)], _FOLD[data]]), start


def bags(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of each text with their share of its n-grams.

    All are parts of two long arrays, whose memory is given back at once when they are done with.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    most = int(np.minimum(len(GRAMS) * (sizes + 2), 1 << BUCKET_BITS).sum())
    buckets, shares = np.empty(most, np.int32), np.empty(most, np.float32)
    out, end = [], 0
    for k in range(len(texts)):
        data, _ = _folded(texts.slice(k, 1))
        counts = np.zeros(1 << BUCKET_BITS, np.int32)
        for bucket, inside in gram_buckets(data):
            counts += np.bincount(bucket[inside], minlength=1 << BUCKET_BITS).astype(np.int32)
        found = np.flatnonzero(counts)
        start, end = end, end + len(found)
        buckets[start:end], shares[start:end] = found, counts[found] / max(1, counts.sum())
        out.append((buckets[start:end], shares[start:end]))
    return out


def train(
    bagged: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, share: float, epochs: int = EPOCHS, rate: float = 0.4
) -> ToxicityModel:
    """Fit table and softmax by AdaGrad, one text at a time; ``share`` is the toxic share outside the sample.

    A fifth of the texts is held back to calibrate the bias: the cut with the best
    F1 at the true class shares gets the score ``THRESHOLD``.
    """
    rng = np.random.default_rng(7)
    table = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    weights, bias = rng.normal(0, 1, DIMENSIONS).astype(np.float32), 0.0
    model = ToxicityModel(table, weights, bias, share)
    if not 0 < toxic.sum() < len(toxic):
        table[:] = 0
        model.bias = float(np.log((share + 1e-6) / (1 - share + 1e-6)))
        return model
    order = rng.permutation(len(bagged))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    seen = np.full(1 << BUCKET_BITS, 1e-8, np.float32)
    for _ in range(epochs):
        for i in rng.permutation(used):
            found, part = bagged[i]
            rows = table[found]
            mean = part @ rows
            slope = 1 / (1 + np.exp(-float(mean @ weights + bias))) - toxic[i]
            step = slope * part
            seen[found] += step**2 * (weights @ weights)
            table[found] = rows - rate * np.outer(step / np.sqrt(seen[found]), weights)
            weights -= 0.02 * slope * mean
            bias -= 0.02 * slope
    projected = model.projected()
    held = held if 0 < toxic[held].sum() < len(held) else order
    logits = np.array([part @ projected[found] for found, part in (bagged[i] for i in held)])
    truth = toxic[held] > 0
    weight = np.where(truth, share / truth.mean(), (1 - share) / (1 - truth.mean()))
    down = np.argsort(-logits, kind="stable")
    hit, taken = np.cumsum((weight * truth)[down]), np.cumsum(weight[down])
    f1 = 2 * hit / (taken + (weight * truth).sum())
    # The middle between the neighbouring logits of every cut that comes within 1 % of the best.
    good = np.flatnonzero(f1 >= f1.max() - 0.01)
    low, high = logits[down[min(good[-1] + 1, len(down) - 1)]], logits[down[good[0]]]
    model.bias = float(np.log(THRESHOLD / (1 - THRESHOLD)) - (low + high) / 2)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Train on at most ``per_class`` labelled texts of either class, chosen by a hash of their id.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; rows with
    null do not count). With labels of one class only, every text scores alike.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.union(part)
    # At most twice per_class rows: small enough to send to every task, so that no text is shuffled.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toArrow().sort_by("doc_id")
    return train(bags(sample["text"].combine_chunks()), sample["toxic"].to_numpy(), counts[1] / max(1, counts[0]))


def text_scores(texts: pa.Array, projected: np.ndarray, bias: float, prior: float) -> np.ndarray:
    """Probability of the toxic class for each text; without any n-gram, the prior."""
    data, start = _folded(texts)
    total, number = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
    for bucket, inside in gram_buckets(data):
        edge = np.minimum(start, len(bucket))
        number += np.diff(np.concatenate([[0], np.cumsum(inside)])[edge])
        total += np.diff(np.concatenate([[0], np.cumsum(np.where(inside, projected[bucket], 0), dtype=np.float64)])[edge])
    score = 1 / (1 + np.exp(-np.clip(total / np.maximum(number, 1) + bias, -500, 500)))
    return np.where(number > 0, score, prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every whole text.

    A null text counts as empty and scores the share of toxic texts among the
    labelled. Only doc_id and text are read, whatever other columns there are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.projected())  # 2**BUCKET_BITS numbers
    bias, prior = model.bias, model.prior

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = text_scores(batch["text"], shared.value, bias, prior)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")


def remove_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model.projected())  # 2**BUCKET_BITS numbers
    bias, prior = model.bias, min(model.prior, threshold / 2)  # a text without n-grams is not toxic

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(text_scores(batch["text"], shared.value, bias, prior) < threshold))

    return docs.mapInArrow(clean, docs.schema)
