"""Token files: ids of whole texts in id order, compressed by a grammar for random access.

Every file row is a shard of neighbouring documents. Its ids form one sequence in which
pairs are replaced by new symbols, frequent ones first, until no pair occurs twice
(Re-Pair). The row keeps
the pair behind every symbol, how many ids the symbol expands to, and the remaining
sequence. Sums of those lengths lead to any span of ids, and only the symbols that
cover it are expanded.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit, Sequence

from spanmetrics.llm.words import slices, take_runs

END_ID = 2
SHARD_TEXT = 2 << 20
#: The first round replaces pairs that make up more than this part of the sequence.
FREQUENT = 1 / 4096
#: Ids from here on are symbols of the grammar.
FIRST_SYMBOL = 1 << 20
#: Words whose ids a process remembers at a time, and their bytes.
MOST_WORDS, MOST_BYTES = 1 << 19, 8 << 20
#: Words encoded in one line.
LINE = 64
#: Stands between words that are encoded together.
MARK = "|"
#: Between a letter (of ASCII or Latin-1) or ASCII digit and ASCII punctuation.
BORDER = re.compile(rb"(?=[!-/:-@\[-`{-~])(?:(?<=[A-Za-z0-9])|(?<=\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]))")
#: Words of small letters of ASCII and Latin-1 only.
SMALL_LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")
#: A capital before a character that may be a combining accent.
ACCENTED_CAPITAL = re.compile(rb"[A-Z][\xc4-\xff]")

FILE_SCHEMA = (
    "part int, ids_before long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "pairs binary, expansion_lengths binary, sequence binary"
)


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs behind the symbols, their expansion lengths, and the remaining sequence.

    Every round takes pairs half as frequent as the one before, down to those that occur twice.
    From then on only pairs with a symbol of the last round can occur twice.
    """
    now = ids.astype(np.int64)
    pairs, lengths = np.zeros((0, 2), np.int64), np.zeros(0, np.int64)
    least, newest = 2 * max(2, int(len(now) * FREQUENT)), 0
    while len(now) > 2:
        least = max(2, least // 2)
        if newest:
            new = now >= newest
            place = np.flatnonzero(new[:-1] | new[1:])
        else:
            bucket = (((now[:-1] << 32 | now[1:]).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).view(np.int64)
            place = np.flatnonzero((np.bincount(bucket, minlength=1 << 20) >= least)[bucket])
        found = pa.array(now[place] << 32 | now[place + 1]).dictionary_encode()
        kind, which = found.dictionary.to_numpy(), found.indices.to_numpy()
        often = (np.bincount(which, minlength=len(kind)) >= least)[which]
        place, which = place[often], which[often]
        if not len(place):
            if least == 2:
                break
            continue
        # Where frequent pairs overlap, every other one of the run is replaced.
        begins = np.ones(len(place), bool)
        begins[1:] = np.diff(place) > 1
        run = np.flatnonzero(begins)[np.cumsum(begins) - 1]
        chosen = (np.arange(len(place)) - run) % 2 == 0
        place, which = place[chosen], which[chosen]
        used = np.flatnonzero(np.bincount(which, minlength=len(kind)))
        used = used[np.argsort(kind[used])]
        number = np.zeros(len(kind), np.int64)
        number[used] = FIRST_SYMBOL + len(pairs) + np.arange(len(used))
        new = np.stack([kind[used] >> 32, kind[used] & 0xFFFFFFFF], axis=1)
        width = np.where(new >= FIRST_SYMBOL, lengths[np.maximum(new - FIRST_SYMBOL, 0)] if len(lengths) else 1, 1)
        newest = FIRST_SYMBOL + len(pairs) if least == 2 else 0
        now[place] = number[which]
        kept = np.ones(len(now), bool)
        kept[place + 1] = False
        now = now[kept]
        pairs, lengths = np.concatenate([pairs, new]), np.concatenate([lengths, width.sum(axis=1)])
    return pairs.astype(np.int32), lengths.astype(np.int32), now.astype(np.int32)


def _widths(sequence: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many ids each id or symbol of a sequence stands for."""
    symbol = sequence >= FIRST_SYMBOL
    width = np.ones(len(sequence), np.int64)
    width[symbol] = lengths[sequence[symbol] - FIRST_SYMBOL]
    return width


def expand(pairs: np.ndarray, sequence: np.ndarray) -> np.ndarray:
    """The ids that a sequence of ids and symbols stands for."""
    lengths, todo = np.zeros(len(pairs), np.int64), np.arange(len(pairs))
    while len(todo):
        width = _widths(pairs[todo].ravel(), lengths).reshape(-1, 2)
        ready = width.all(axis=1)
        lengths[todo[ready]] = width[ready].sum(axis=1)
        todo = todo[~ready]
    width = _widths(sequence, lengths)
    out, place = np.empty(int(width.sum()), np.int32), np.cumsum(width) - width
    while len(sequence):
        symbol = sequence >= FIRST_SYMBOL
        out[place[~symbol]] = sequence[~symbol]
        left, right = pairs[sequence[symbol] - FIRST_SYMBOL].T
        place = np.concatenate([place[symbol], place[symbol] + _widths(left, lengths)])
        sequence = np.concatenate([left, right])
    return out


def ids_between(pairs: np.ndarray, lengths: np.ndarray, sequence: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a shard, expanding only what covers them."""
    ends = np.cumsum(_widths(sequence, lengths))
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = int(ends[first - 1]) if first else 0
    return expand(pairs, sequence[first:last])[start - skipped : stop - skipped]


class _WordIds:
    """Ids of texts from the ids of their words, each of which is encoded once.

    The tokenizer drops white space and lets nothing reach across it, nor across the
    border between a letter or digit and the punctuation after it. It leaves a word of
    small letters as it is, so the library's model gets such words without the steps before it.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.known: dict[bytes, bytes] = {b"": b""}
        self.known_bytes = 0
        self.mark = self._ids(self.tokenizer, [MARK])
        if len(self.mark) != 1:
            raise ValueError(f"the tokenizer needs one id for {MARK!r}")
        suffix = json.loads(self.tokenizer.model.__getstate__())["end_of_word_suffix"]
        if not suffix:
            raise ValueError("the tokenizer has to mark word ends")
        self.ends_word = np.zeros(1 << 16, bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab(False).items() if token.endswith(suffix)]] = True
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = Sequence([CharDelimiterSplit(" "), ByteLevel(add_prefix_space=False, use_regex=False)])

    @staticmethod
    def _ids(tokenizer: Tokenizer, texts: list[str]) -> np.ndarray:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.concatenate([np.array(x.ids, np.uint16) for x in found])

    def _remember(self, words: list[bytes], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = ids.tobytes()
        self.known.update((word, raw[2 * i : 2 * j]) for word, i, j in zip(words, starts.tolist(), ends.tolist(), strict=True))

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words, many at a time; all but those of small letters with a mark after each."""
        others = []
        letters = [word for word in words if SMALL_LETTERS.fullmatch(word) or others.append(word)]
        for part in _parts(letters):
            ids = self._ids(self.letters, [b" ".join(line).decode() for line in _parts(part, LINE)])
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            self._remember(part, ids, np.append(0, ends[:-1]), ends)
        for word in others:
            if MARK.encode() in word:
                self.known[word] = self._ids(self.tokenizer, [word.decode()]).tobytes()
        for part in _parts([word for word in others if MARK.encode() not in word]):
            ids = self._ids(self.tokenizer, [b"".join(word + b" | " for word in line).decode() for line in _parts(part, LINE)])
            ends = np.flatnonzero(ids == self.mark[0])
            self._remember(part, ids, np.append(0, ends[:-1] + 1), ends)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and their number in each text."""
        split = pc.ascii_split_whitespace(pa.array([_parted((text.as_py() or "").encode()) for text in texts], pa.string()))
        words = split.flatten().cast(pa.binary()).dictionary_encode()
        if len(self.known) > MOST_WORDS or self.known_bytes > MOST_BYTES:
            self.known, self.known_bytes = {b"": b""}, 0
        distinct, known = words.dictionary.to_pylist(), self.known
        new = [word for word in distinct if word not in known]
        self.known_bytes += sum(map(len, new))
        self._learn(new)
        found = list(map(known.__getitem__, distinct))
        length = np.fromiter(map(len, found), np.int64, len(found)) // 2
        place = words.indices.to_numpy()
        ids = take_runs(np.frombuffer(b"".join(found), np.uint16), (np.cumsum(length) - length)[place], length[place])
        ends = np.append(0, np.cumsum(length[place]))[np.append(0, np.cumsum(split.value_lengths().to_numpy()))]
        return ids, np.diff(ends)


@lru_cache(maxsize=1)
def _word_ids(definition: str) -> _WordIds:
    """Kept for the next tasks of the same process."""
    return _WordIds(definition)


def _parts(words: list[bytes], most: int = 1 << 12) -> Iterator[list[bytes]]:
    return (words[a : a + most] for a in range(0, len(words), most))


def _parted(text: bytes) -> bytes:
    """``text`` with white space at each border that no token reaches across."""
    # The tokenizer composes accents before it lower-cases, so a capital may keep one that its small letter would take in.
    return BORDER.sub(b" ", text if ACCENTED_CAPITAL.search(text) else text.lower())


def write_token_files(docs: DataFrame, definition: str, path: str, end_id: int = END_ID) -> None:
    """Encode every whole text and write the shards as Parquet to ``path``.

    ``definition`` is the JSON text of a tokenizer with fewer than 65,536 ids that lower-cases
    and splits texts at white space and before punctuation. Documents are in ascending doc_id order, null first, and each
    ends with ``end_id``; a null text has only that. Repeated rows stay, side by side.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one tokenizer file

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, before, part = _word_ids(shared.value), 0, TaskContext.get().partitionId()
        for batch in slices(batches, "text", SHARD_TEXT):
            inside, lengths = words.encode(batch["text"])
            lengths = lengths + 1
            ids = np.full(lengths.sum(), end_id, np.int32)
            inner = np.ones(len(ids), bool)
            inner[np.cumsum(lengths) - 1] = False
            ids[inner] = inside
            packed = (pa.array([x.tobytes()], pa.binary()) for x in compress(ids))
            row = [pa.array([part], pa.int32()), *(pa.array([int(x)]) for x in (before, len(ids)))]
            lists = (pa.array([x], pa.list_(pa.int64())) for x in (batch["doc_id"].to_pylist(), lengths.tolist()))
            yield pa.RecordBatch.from_arrays([*row, *lists, *packed], names=[x.split()[0] for x in FILE_SCHEMA.split(", ")])
            before += len(ids)

    (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(shards, FILE_SCHEMA)
        .write.option("compression", "zstd")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: doc_id, ``start`` (ids of all before it), n_tokens and ``ids``.

    ``ids`` is binary, little-endian unsigned 32-bit integers, the end id included.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                pairs = np.frombuffer(row["pairs"], np.int32).reshape(-1, 2)
                ids = expand(pairs, np.frombuffer(row["sequence"], np.int32)).astype("<u4")
                ends = np.cumsum(np.array(row["lengths"], np.int64))
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["first"]),
                        pa.array(row["lengths"], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row for each written partition, so the table is small however many documents there are.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.expr("coalesce(sum(n) over (order by part rows between unbounded preceding and 1 preceding), 0)").alias("before")
    )
    placed = files.join(F.broadcast(parts), "part").select((F.col("before") + F.col("ids_before")).alias("first"), "doc_ids", "lengths", "pairs", "sequence")
    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def document_checksums(documents: DataFrame) -> DataFrame:
    """``documents`` as read from token files, with ``ids_crc32`` in place of the ids."""
    return documents.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
