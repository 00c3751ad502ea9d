"""Byte-level BPE: encoding whole texts by merge ranks, and decoding ids.

Texts are cut by the vocabulary's split pattern. A task merges every distinct match when
it first meets it, many matches at a time: each step joins the leftmost pair of lowest
rank in all of them, as looked up in a table. Later slices of the same partition refer
to a match by number. The ids of the matches are then put back in text order. No text
crosses a shuffle.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanmetrics.llm.word_tokens import NO_RANK, merge_all
from spanmetrics.llm.words import slices, take_runs

#: Where a text is cut before its parts are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Where a text can be cut first, as no match goes on there.
BORDER = regex.compile(r" (?=\S)")
LOOSE_SPACE = regex.compile(r" (?!\S)")
SLICE_TEXT = 1 << 20
#: Matches that a task remembers before it starts afresh, and parts between borders.
MOST_MATCHES, MOST_PARTS = 3 << 17, 1 << 17

#: More than any id or rank.
ID_END = 1 << 16
EMPTY = 1 << 40


@dataclass
class Vocabulary:
    """Pieces by id, and the merge ranks as a sparse table whose rows lie interleaved.

    The pair (left, right) may stand at ``table[offset[left] + right]``, which holds
    left * 65536 + rank if it does. A rank is also the id of the piece that the pair becomes.
    """

    pieces: list[bytes]
    byte_ids: np.ndarray
    offset: np.ndarray
    table: np.ndarray

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs; a blank (-1) joins with nothing."""
        found = self.table[self.offset[left] + right] ^ left * ID_END
        return np.where(found.view(np.uint64) < ID_END, found, NO_RANK)

    @cached_property
    def of_pair(self) -> dict[int, int]:
        """The same ranks by left << 32 | right, to look up one at a time."""
        place = np.flatnonzero(self.table < EMPTY)
        left, rank = np.divmod(self.table[place], ID_END)
        return dict(zip((left << 32 | place - self.offset[left]).tolist(), rank.tolist()))


@lru_cache(maxsize=4)
def read_vocabulary(path: str) -> Vocabulary:
    """A rank file (base64 piece and rank on each line), at most 65,535 pieces."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return vocabulary(ranks)


def vocabulary(ranks: dict[bytes, int]) -> Vocabulary:
    rows: dict[int, list[tuple[int, int]]] = {}
    for piece, rank in ranks.items():
        for cut in range(1, len(piece)):
            left, right = ranks.get(piece[:cut]), ranks.get(piece[cut:])
            if left is not None and right is not None:
                rows.setdefault(left, []).append((right, rank))
    size = max(ranks.values()) + 1
    if size >= ID_END:
        raise ValueError(f"at most {ID_END - 1} pieces fit, not {size}")
    wide = 2 * ID_END + sum(map(len, rows.values())) * 2 + size
    table, offset = np.full(wide + ID_END, EMPTY, np.int64), np.full(ID_END, wide, np.int64)
    free = np.ones(wide, bool)
    single = [left for left, row in rows.items() if len(row) == 1]
    draw = np.random.default_rng(5)
    for left, row in sorted(((k, v) for k, v in rows.items() if len(v) > 1), key=lambda x: -len(x[1])):
        right = np.array([r for r, _ in row])
        while True:  # any place where no entry of this row meets one of another
            tried = draw.integers(0, wide - ID_END, 256)
            fits = free[tried[:, None] + right].all(axis=1) if len(right) < 64 else np.array([free[t + right].all() for t in tried[:8]])
            if fits.any():
                break
        offset[left] = tried[fits.argmax()]
        free[offset[left] + right] = False
        table[offset[left] + right] = left * ID_END + np.array([rank for _, rank in row])
    places = ID_END + np.flatnonzero(free[ID_END:])[: len(single)]
    for left, place in zip(single, places.tolist()):
        right, rank = rows[left][0]
        offset[left], table[place] = place - right, left * ID_END + rank
    used = int(np.flatnonzero(table < EMPTY).max(initial=0)) + 1
    offset[offset == wide] = used
    pieces = [b""] * size
    for piece, rank in ranks.items():
        pieces[rank] = piece
    return Vocabulary(pieces, np.array([ranks[bytes([b])] for b in range(256)], np.int32), offset, table[: used + ID_END])


class _Numbering(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class _Matches:
    """Numbers of the matches in texts. What stands between two borders is searched once."""

    def __init__(self) -> None:
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.numbers = _Numbering()
        self.known: dict[str, bytes] = {}

    def places(self, text: str) -> bytes:
        parts = BORDER.split(text) if LOOSE_SPACE.search(text) else text.split(" ")
        known, numbers = self.known, self.numbers
        for part in set(parts[1:]).difference(known):
            known[part] = np.array([numbers[x] for x in self.pattern.findall(" " + part)], np.int32).tobytes()
        first = np.array([numbers[x] for x in self.pattern.findall(parts[0])], np.int32).tobytes()
        return first + b"".join(map(known.__getitem__, parts[1:]))


def _new_matches(batches: Iterator[pa.RecordBatch], vocab: Vocabulary) -> Iterator[pa.RecordBatch]:
    """One row for each slice of texts: ids of matches not met before, and where each text uses which."""
    matches, merged = _Matches(), np.arange(ID_END)
    for batch in slices(batches, "text", SLICE_TEXT):
        if len(matches.numbers) > MOST_MATCHES:
            matches = _Matches()
        if len(matches.known) > MOST_PARTS:
            matches.known = {}
        before = len(matches.numbers)
        places = [matches.places(text.as_py() or "") for text in batch["text"]]
        new = [word.encode() for word in islice(matches.numbers, before, None)]
        symbols = vocab.byte_ids[np.frombuffer(b"".join(new), np.uint8)]
        ids, length = merge_all(symbols, np.fromiter(map(len, new), np.int64, len(new)), vocab, merged)
        words = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)).astype(np.int32)), pa.array(ids.astype(np.uint16)))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64())),
                pa.array([before]),
                pa.array([places], pa.list_(pa.binary())),
                pa.ListArray.from_arrays(pa.array([0, len(new)], pa.int32()), words),
            ],
            names=["doc_ids", "before", "places", "words"],
        )


def _in_text_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of every document of a slice as little-endian unsigned 32-bit integers.

    Rows arrive as ``_new_matches`` made them in the same task, so the matches that a row
    refers to stand in it or in rows before it.
    """
    ids, start, length = np.zeros(0, np.uint16), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        for row in range(batch.num_rows):
            if not batch["before"][row].as_py():
                ids, start, length = ids[:0], start[:0], length[:0]
            words = batch["words"].slice(row, 1).flatten()
            ids = np.concatenate([ids, words.flatten().to_numpy()])
            length = np.concatenate([length, words.value_lengths().to_numpy().astype(np.int64)])
            start = np.cumsum(length) - length
            doc_ids = batch["doc_ids"].slice(row, 1).flatten()
            encoded = []
            for places in batch["places"].slice(row, 1).flatten():
                used = np.frombuffer(places.as_buffer() or b"", np.int32)
                encoded.append(take_runs(ids, start[used], length[used]).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(encoded, pa.binary())], names=["doc_id", "ids"])


def _encoded(docs: DataFrame, vocab: Vocabulary, then, schema: str) -> DataFrame:
    """``then`` applied to the ids of every text, in the task that made them."""
    shared = docs.sparkSession.sparkContext.broadcast(replace(vocab, pieces=[]))  # merges of at most 65,535 pieces
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: then(_in_text_order(_new_matches(batches, shared.value))), schema
    )


def _decoded(batches: Iterator[pa.RecordBatch], pieces: list[bytes]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "ids", SLICE_TEXT):
        texts = [b"".join(map(pieces.__getitem__, np.frombuffer(ids.as_buffer() or b"", "<u4").tolist())) for ids in batch["ids"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"])


def encode_texts(docs: DataFrame, vocab: Vocabulary) -> DataFrame:
    """``doc_id`` and ``ids`` (binary, unsigned 32-bit, little-endian) of every whole text.

    A null text counts as empty and has no ids. Repeated rows are encoded each for
    itself; columns other than doc_id and text are not read. Special tokens are
    never made: their names in a text are ordinary text.
    """
    return _encoded(docs, vocab, iter, "doc_id bigint, ids binary")


def decode_ids(encoded: DataFrame, vocab: Vocabulary) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``decoded``, the bytes that the ids' pieces join to."""
    pieces = encoded.sparkSession.sparkContext.broadcast(vocab.pieces)  # at most 65,535
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: _decoded(batches, pieces.value), "doc_id bigint, ids binary, decoded binary"
    )


def encode_and_decode(docs: DataFrame, vocab: Vocabulary) -> DataFrame:
    """The same as ``decode_ids`` of ``encode_texts``, with one Python worker fewer a task."""
    pieces = docs.sparkSession.sparkContext.broadcast(vocab.pieces)
    return _encoded(docs, vocab, lambda encoded: _decoded(encoded, pieces.value), "doc_id bigint, ids binary, decoded binary")


def encoded_digests(docs: DataFrame, path: str) -> DataFrame:
    """Encode and decode every text; token count and SHA-256 of ids and decoded bytes."""
    return encode_and_decode(docs, read_vocabulary(path)).select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
