"""Ids of whole texts by BPE over words, and the texts back from the ids.

The pairs of neighbouring symbols of a word are the leaves of a segment tree that keeps the
least rank; of equal ranks the leftmost is the least. Its root names the next merge, which
changes three leaves and the nodes above them, so a word of n letters takes n log n steps.
Short words are merged many at a time, with one tree each in a common array.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spanmetrics.llm.words import slices

#: Words of up to this many symbols are merged together.
SHORT = 63
#: Bytes of words, and their number, that a task remembers with their ids.
MOST_BYTES, MOST_WORDS = 8 << 20, 1 << 18
NO_RANK = np.int64(1) << 40
BLANK = -1


class PairRanks:
    """Rank of every mergeable pair of ids; pairs are looked up many at a time.

    A table with open addressing: a pair stands in the slot of its hash or in the next free one.
    """

    def __init__(self, pairs: np.ndarray) -> None:
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        self.of_pair = dict(zip(keys.tolist(), range(len(keys))))
        self.bits = max(4, int(len(keys)).bit_length() + 2)
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_RANK)
        todo, slot = np.arange(len(keys)), self._slot(keys)
        while len(todo):
            free = self.keys[slot] < 0
            self.keys[slot[free]] = keys[todo[free]]
            placed = self.keys[slot] == keys[todo]
            self.ranks[slot[placed]] = todo[placed]
            todo, slot = todo[~placed], self._next(slot[~placed])

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).view(np.int64)

    def _next(self, slot: np.ndarray) -> np.ndarray:
        return (slot + 1) & ((1 << self.bits) - 1)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slot = self._slot(keys)
        found = self.keys[slot]
        ranks = np.where(found == keys, self.ranks[slot], NO_RANK)
        left_over = np.flatnonzero((found != keys) & (found >= 0))
        slot = slot[left_over]
        while len(left_over):
            slot = self._next(slot)
            found = self.keys[slot]
            hit = found == keys[left_over]
            ranks[left_over[hit]] = self.ranks[slot[hit]]
            more = ~hit & (found >= 0)
            left_over, slot = left_over[more], slot[more]
        return ranks


def merge_short(symbols: np.ndarray, ranks: PairRanks, merged: np.ndarray) -> np.ndarray:
    """Merge every row of ``symbols`` to its end; rows are filled up with ``BLANK``, once at least.

    The width is a power of two. ``merged`` is the id that the pair of each rank becomes. Ids
    that were merged away leave a ``BLANK``.
    """
    count, width = symbols.shape
    ids = symbols.astype(np.int64).ravel()
    place = np.arange(width)
    after = np.tile(np.minimum(place + 1, width - 1), count)
    before = np.tile((place - 1) % width, count)
    tree = np.full((count, 2 * width), NO_RANK * width)
    right = np.roll(symbols, -1, axis=1)
    tree[:, width:] = ranks(ids, right.ravel()).reshape(count, width) * width + place
    for node in range(width - 1, 0, -1):
        tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
    tree = tree.ravel()
    row = np.arange(count)
    while True:
        least = tree[row * 2 * width + 1]
        live = least < NO_RANK * width
        row, least = row[live], least[live]
        if not len(row):
            return ids.reshape(count, width)
        start, root = row * width, row * 2 * width
        at = least % width
        gone = after[start + at]
        following, leading = after[start + gone], before[start + at]
        ids[start + at] = merged[least // width]
        ids[start + gone] = BLANK
        after[start + at] = following
        before[start + following] = at
        own, left, right = ids[start + at], ids[start + leading], ids[start + following]
        tree[root + width + gone] = NO_RANK * width
        tree[root + width + at] = ranks(own, right) * width + at
        tree[root + width + leading] = ranks(left, own) * width + leading
        node, root = np.concatenate([gone, at, leading]) + width, np.tile(root, 3)
        for _ in range(width.bit_length() - 1):
            node >>= 1
            below = root + 2 * node
            tree[root + node] = np.minimum(tree[below], tree[below + 1])


def merge_long(symbols: list[int], ranks: PairRanks, merged: list[int]) -> list[int]:
    """Merge one word of any length to its end."""
    ids, count = [*symbols, BLANK], len(symbols)
    width = 1 << count.bit_length()
    none, of_pair = int(NO_RANK) * width, ranks.of_pair
    after, before = [*range(1, count + 1), count], [count, *range(count)]
    tree = [none] * (2 * width)
    for i in range(count - 1):
        rank = of_pair.get(ids[i] << 32 | ids[i + 1])
        if rank is not None:
            tree[width + i] = rank * width + i
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] < none:
        rank, at = divmod(tree[1], width)
        gone, leading = after[at], before[at]
        following = after[gone]
        ids[at], ids[gone] = merged[rank], BLANK
        after[at], before[following] = following, at
        pairs = [(gone, None), (at, of_pair.get(ids[at] << 32 | ids[following]) if following < count else None)]
        if leading < count:
            pairs.append((leading, of_pair.get(ids[leading] << 32 | ids[at])))
        for leaf, rank in pairs:
            node = width + leaf
            tree[node] = none if rank is None else rank * width + leaf
            while node > 1:
                node >>= 1
                least = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == least:
                    break
                tree[node] = least
    return [x for x in ids if x != BLANK]


def merge_all(symbols: np.ndarray, sizes: np.ndarray, ranks: PairRanks, merged: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge pieces that lie one after another: their ids in the same order, and how many each has."""
    ends = np.cumsum(sizes)
    place = np.arange(len(symbols)) - np.repeat(ends - sizes, sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    kept = np.full(len(symbols), BLANK, np.int64)
    low = 0
    while low < SHORT:
        width = 2 * (low + 1)
        fits = (sizes > low) & (sizes < width)
        rows = np.flatnonzero(fits)
        if len(rows):
            own = fits[owner]
            line = np.searchsorted(rows, owner[own])
            table = np.full((len(rows), width), BLANK, np.int64)
            table[line, place[own]] = symbols[own]
            kept[own] = merge_short(table, ranks, merged)[line, place[own]]
        low = width - 1
    listed = merged.tolist() if (sizes > low).any() else []
    for i in np.flatnonzero(sizes > low):
        start = ends[i] - sizes[i]
        ids = merge_long(symbols[start : ends[i]].tolist(), ranks, listed)
        kept[start : start + len(ids)] = ids
    held = kept != BLANK
    return kept[held].astype(np.int32), np.bincount(owner[held], minlength=len(sizes))


class WordTokenizer:
    """Ids of texts, from a tokenizer's JSON text: BPE over byte characters with word ends.

    The library normalises the words and splits them into pieces. Its added tokens are found
    where they stand in a text as written. Nothing reaches across white space, so a word is
    encoded once and remembered. Words of ASCII letters only have to be one piece, in small letters.
    """

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        model, added = parts["model"], parts["added_tokens"]
        suffix = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not suffix or parts["decoder"] or model["unk_token"] or model["dropout"]:
            raise ValueError("the tokenizer has to be a plain BPE model with word ends and without a decoder")
        if any(x["single_word"] or x["lstrip"] or x["rstrip"] or x["normalized"] or len(x["content"].split()) != 1 for x in added):
            raise ValueError("added tokens have to be found as written, without white space")
        library = Tokenizer.from_str(definition)
        self.normalise, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        vocabulary = model["vocab"]
        merges = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        self.ranks = PairRanks(np.array([(vocabulary[a], vocabulary[b]) for a, b in merges], np.int64).reshape(-1, 2))
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        letters = {ord(x): i for x, i in vocabulary.items() if len(x) == 1}
        self.inner = np.full(max(letters) + 1, BLANK, np.int64)
        self.inner[list(letters)] = list(letters.values())
        self.last = np.full(len(self.inner), BLANK, np.int64)
        self.last[list(letters)] = [vocabulary.get(chr(x) + suffix, BLANK) for x in letters]
        self.added = {x["content"]: x["id"] for x in added}
        names = sorted(self.added, key=len, reverse=True)
        self.find_added = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None
        self.known: dict[bytes, bytes] = {}
        self.known_bytes = 0

    def _pieces(self, words: list[str]) -> tuple[list[str], np.ndarray]:
        """Pieces of byte characters, and the place of the word that each is from."""
        plain = np.array([word.isalpha() and word.isascii() for word in words], bool)
        mixed = np.flatnonzero(~plain)
        clean = [words[i].lower() if words[i].isascii() else self.normalise(words[i]) for i in mixed.tolist()]
        ends = np.cumsum([len(word) + 1 for word in clean])
        found = self.split(" ".join(clean))
        owner = mixed[np.searchsorted(ends, [span[0] for _, span in found], "right")] if found else mixed[:0]
        order = np.concatenate([np.flatnonzero(plain), owner])
        pieces = [word.lower() for word, whole in zip(words, plain) if whole] + [piece for piece, _ in found]
        place = np.argsort(order, kind="stable")
        return [pieces[i] for i in place.tolist()], order[place]

    def _merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, one after another, and their number in each piece."""
        letters = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        sizes = np.array([len(x) for x in pieces], np.int64)
        ends = np.cumsum(sizes)
        symbols = self.inner[letters]
        symbols[ends - 1] = self.last[letters[ends - 1]]
        return merge_all(symbols, sizes, self.ranks, self.merged)

    def _learn(self, words: list[bytes]) -> None:
        texts = [word.decode() for word in words]
        if self.find_added:
            marked = [i for i, text in enumerate(texts) if self.find_added.search(text)]
            for i in marked:  # an added token stands for itself, what is around it is encoded alone
                parts = [x for x in self.find_added.split(texts[i]) if x]
                ids = [np.array([self.added[x]], np.int32).tobytes() if x in self.added else self._encode_words([x])[0] for x in parts]
                self.known[words[i]] = b"".join(ids)
            if marked:
                plain = sorted(set(range(len(words))).difference(marked))
                words, texts = [words[i] for i in plain], [texts[i] for i in plain]
        self.known.update(zip(words, self._encode_words(texts)))

    def _encode_words(self, texts: list[str]) -> list[bytes]:
        pieces, owner = self._pieces(texts)
        if not pieces:
            return [b""] * len(texts)
        ids, counts = self._merge(pieces)
        ends = np.cumsum(np.bincount(owner, counts, minlength=len(texts)).astype(np.int64)) * 4
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of every text as 32-bit integers; null counts as empty."""
        split = [(text.as_py() or "").encode().split() for text in texts]
        if self.known_bytes > MOST_BYTES or len(self.known) > MOST_WORDS:
            self.known, self.known_bytes = {}, 0
        new = list(set(chain.from_iterable(split)).difference(self.known))
        self.known_bytes += sum(map(len, new))
        if new:
            self._learn(new)
        known = self.known.__getitem__
        return [b"".join(map(known, words)) for words in split]


def encode_words(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` as doc_id and ``ids``, the ids of every whole text.

    ``definition`` is the JSON text of a tokenizer; no special tokens are put in, but those that
    stand in a text are found. Null and empty texts give an empty array; repeated rows stay,
    each with its ids; other columns play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one tokenizer file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(shared.value)
        for batch in slices(batches, "text"):
            found = tokenizer.encode(batch["text"])
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.array(np.frombuffer(b"".join(found), np.int32))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_words(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` (doc_id and ids) with ``text``: the tokens of the ids, joined by spaces.

    Ids without a token are left out; no ids give an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(definition)  # one tokenizer file

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = json.loads(shared.value)
        tokens = parts["model"]["vocab"] | {x["content"]: x["id"] for x in parts["added_tokens"]}
        names: list[str | None] = [None] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            names[i] = token
        names = pa.array(names, pa.large_string())
        for batch in batches:
            ids = batch["ids"]
            flat, sizes = ids.flatten(), pc.list_value_length(ids).to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(len(ids)), sizes)
            values = flat.to_numpy()
            known = (values >= 0) & (values < len(names))
            known[known] = names.is_valid().to_numpy(zero_copy_only=False)[values[known]]
            ends = np.cumsum([0, *np.bincount(owner[known], minlength=len(ids))])
            lists = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), names.take(pa.array(values[known])))
            texts = pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, texts], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
