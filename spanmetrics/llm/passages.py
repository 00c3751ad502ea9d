"""Removing passages that an earlier document already holds.

A passage is repeated if ``WINDOW`` consecutive words of it also stand in a document
with a smaller id. Every window of that length contains an anchor: the 25-word run with
the lowest hash among those in the window. Only anchors that several documents share can
lie in repeated passages. Their surroundings are brought together by anchor, where a
suffix automaton grows from document to document: a document is first streamed through
it, which gives for each word the longest run ending there that an earlier document has,
and then added. Runs of ``WINDOW`` words or more are removed.

An anchor that very many documents share is not gathered in one place. Of its equal
surroundings only those of the smallest id are kept, and their windows go by their own
hash, for which the smallest id is enough.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanmetrics.llm.storage import stored
from spanmetrics.llm.words import SLICE_BYTES, runs, slices, split_words, windows

WINDOW = 50
ANCHOR = WINDOW // 2
#: Rows from which on an anchor's windows are compared by hash.
HOT = 50_000
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_SPANS = "doc_id long, text_key long, start int, stop int"


class SuffixAutomaton:
    """All runs of the sequences added so far, as paths from state 0."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def add(self, sequence: list[int]) -> None:
        last = 0
        for item in sequence:
            last = self._extend(last, item)

    def _extend(self, last: int, item: int) -> int:
        follow, link, length = self.next, self.link, self.length
        known = follow[last].get(item)
        if known is not None:
            return known if length[known] == length[last] + 1 else self._split(last, item, known)
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and item not in follow[state]:
            follow[state][item] = new
            state = link[state]
        if state >= 0:
            known = follow[state][item]
            link[new] = known if length[known] == length[state] + 1 else self._split(state, item, known)
        return new

    def _split(self, state: int, item: int, known: int) -> int:
        """A state of its own for the shorter runs that end in ``known``."""
        follow, link = self.next, self.link
        copy = len(follow)
        follow.append(dict(follow[known]))
        self.length.append(self.length[state] + 1)
        link.append(link[known])
        link[known] = copy
        while state >= 0 and follow[state].get(item) == known:
            follow[state][item] = copy
            state = link[state]
        return copy

    def matches(self, sequence: list[int]) -> list[int]:
        """For each item the length of the longest run ending there that was added before."""
        follow, link, length = self.next, self.link, self.length
        state = matched = 0
        out = []
        for item in sequence:
            while state and item not in follow[state]:
                state = link[state]
                matched = length[state]
            if item in follow[state]:
                state = follow[state][item]
                matched += 1
            out.append(matched)
        return out


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``size`` consecutive values."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def anchors(hashed: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and hash of every anchor; texts begin at ``bounds``."""
    n = len(hashed) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    short = windows(hashed, ANCHOR)
    lowest = _sliding(short, WINDOW - ANCHOR + 1, np.minimum)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    lowest[text[:n] != text[WINDOW - 1 :]] = 0  # such a window reaches into the next text
    edge = np.zeros(WINDOW - ANCHOR, np.uint64)
    place = np.flatnonzero(_sliding(np.concatenate([edge, lowest, edge]), WINDOW - ANCHOR + 1, np.maximum) == short)
    return place, short[place]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = split_words(batch["text"])
        place, found = anchors(words.hash, words.bounds)
        doc = words.doc[place]
        rows = pa.array(doc)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), batch["doc_id"].take(rows), batch["text_key"].take(rows), pa.array((place - words.bounds[doc]).astype(np.int32))],
            names=["anchor", "doc_id", "text_key", "place"],
        )


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words that lie within a window's reach of each shared anchor."""
    around = WINDOW - ANCHOR
    for batch in slices(batches, "text"):
        words = split_words(batch["text"])
        short = words.hash.astype(np.uint32)
        out: list[tuple] = []
        for row, (doc_id, text_key, found) in enumerate(zip(*(batch[x].to_pylist() for x in ("doc_id", "text_key", "anchors")))):
            a, b = words.bounds[row], words.bounds[row + 1]
            for x in found:
                first, last = max(0, x["place"] - around), min(b - a, x["place"] + WINDOW)
                out.append((x["anchor"], doc_id, text_key, first, short[a + first : a + last].tobytes(), x["hot"]))
        columns = list(zip(*out)) or [()] * 6
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.bool_())
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(columns, types)], names=["key", "doc_id", "text_key", "start", "words", "hot"]
        )


def _by_window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of some surroundings under its own hash."""
    for batch in slices(batches, "words", SLICE_BYTES // 8):
        flat = [windows(np.frombuffer(x.as_buffer(), np.uint32).astype(np.uint64), WINDOW) for x in batch["words"]]
        n = np.array([len(x) for x in flat])
        row = np.repeat(np.arange(len(n)), n)
        start = batch["start"].to_numpy()[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(flat).view(np.int64)), *(batch[x].take(pa.array(row)) for x in ("doc_id", "text_key")), pa.array(start.astype(np.int32))],
            names=["key", "doc_id", "text_key", "start"],
        )


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of words that lie in windows of a document with a smaller id."""
    for group in runs(batches, "key"):
        ids, keys, starts, texts = (group[x].to_pylist() for x in ("doc_id", "text_key", "start", "words"))
        automaton, added, waiting, out = SuffixAutomaton(), set(), [], []
        for i, text in enumerate(texts):
            if i and ids[i] != ids[i - 1]:
                for other in waiting:
                    automaton.add(np.frombuffer(other, np.uint32).tolist())
                added.update(waiting)
                waiting = []
            if text in added:  # the same surroundings: all of it is known
                out.append((ids[i], keys[i], starts[i], starts[i] + len(text) // 4))
                continue
            if added:
                matched = automaton.matches(np.frombuffer(text, np.uint32).tolist())
                ends = [k + 1 for k, n in enumerate(matched) if n >= WINDOW]
                for k, end in enumerate(ends):  # neighbouring windows make one span
                    if k and end == ends[k - 1] + 1:
                        out[-1] = (*out[-1][:3], starts[i] + end)
                    else:
                        out.append((ids[i], keys[i], starts[i] + end - WINDOW, starts[i] + end))
            if ids[i] != ids[-1]:
                waiting.append(text)
        if out:
            columns = zip(zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in columns], names=["doc_id", "text_key", "start", "stop"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans of repeated words: doc_id, text_key (hash of the text), start and stop, in words."""
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), "text")
    found = stored(texts.mapInArrow(_anchor_rows, "anchor long, doc_id long, text_key long, place int"), "anchors")
    shared = (
        found.groupBy("anchor")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), (F.count("*") > HOT).alias("hot"))
        .where("first < last")
        .select("anchor", "hot")
    )
    listed = found.join(shared, "anchor").groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("place", "anchor", "hot")).alias("anchors"))
    around = stored(
        texts.join(listed, ["doc_id", "text_key"]).mapInArrow(
            _surroundings, "key long, doc_id long, text_key long, start int, words binary, hot boolean"
        ),
        "surroundings",
    )
    gathered = around.where("not hot").drop("hot").repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(_repeats, _SPANS)
    # Of equal surroundings, those of the smallest id stand for all; the others are repeats as a whole.
    hot = around.where("hot")
    equal = hot.groupBy("words").agg(F.min("doc_id").alias("first"))
    hot = stored(hot.join(equal, "words").select("doc_id", "text_key", "start", "words", "first"), "equal-surroundings")
    whole = hot.where("doc_id > first").select("doc_id", "text_key", "start", (F.col("start") + F.length("words") / 4).cast("int").alias("stop"))
    keyed = hot.where("doc_id = first").drop("first").mapInArrow(_by_window, "key long, doc_id long, text_key long, start int")
    first = keyed.groupBy("key").agg(F.min("doc_id").alias("first"))
    by_hash = keyed.join(first, "key").where("doc_id > first").select("doc_id", "text_key", "start", (F.col("start") + WINDOW).alias("stop"))
    return gathered.union(whole).union(by_hash)


def _without(text: bytes, kept: list[bool]) -> bytes:
    """The text less the words that are not kept and the white space before them."""
    out, at = [], 0
    for word, stays in zip(_WORD.finditer(text), kept):
        if stays:
            out.append(text[at : word.end()])
        at = word.end()
    return b"".join([*out, text[at:]])


def _cut(batches: Iterator[pa.RecordBatch], layout: bool) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rows = []
        for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
            raw = (text.as_py() or "").encode()
            words = raw.split()
            kept = np.ones(len(words), bool)
            for span in spans or ():
                kept[span["start"] : span["stop"]] = False
            left = int(kept.sum())
            if layout:
                raw = raw if left == len(words) else _without(raw, kept.tolist())
            else:
                raw = b" ".join(words if left == len(words) else compress(words, kept.tolist()))
            rows.append((len(words), len(words) - left, raw.decode()))
        columns = zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))
        yield pa.RecordBatch.from_arrays(
            [batch["row"], *(pa.array(x, t) for x, t in columns)], names=["row", "n_words", "n_removed", "kept_text"]
        )


def remove_repeated_passages(docs: DataFrame, layout: bool = False) -> DataFrame:
    """Take every passage out of ``docs`` that a document with a smaller id holds.

    Returns ``row`` (a struct of all columns but the text), n_words, n_removed and
    ``kept_text`` for every row: the remaining words joined by one space or, with
    ``layout``, with the white space between them as it was. Words are compared unchanged,
    and windows on the whole input. A null text has no words. Rows without an id keep
    everything and are no reference; repeated rows of one id do not count as repeats of
    each other.
    """
    spans = repeated_spans(docs).distinct().groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    row = F.struct(*(F.col(f"`{x}`") for x in docs.columns if x != "text")).alias("row")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text", row)
    joined = texts.join(spans, ["doc_id", "text_key"], "left").select("text", "spans", "row")
    kind = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(lambda x: _cut(x, layout), f"row {kind}, n_words long, n_removed long, kept_text string")
