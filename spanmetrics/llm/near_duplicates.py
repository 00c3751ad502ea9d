"""Near-duplicate documents by a chosen-path set similarity join.

A document's set holds its distinct five-word shingles (A-Z lower-cased; a
shorter text counts as one shingle). Documents with the same set form a class,
and one document stands for each class. The representatives descend several
independent random trees: at every node the tree selects minwise tokens, and
documents that agree on a token go to the same child. Similar documents meet in
small nodes with high probability, others part within a few levels. In a small node,
short signatures tell which documents may be similar. Only those are compared on their
full sets, and a group that meets in many nodes is compared once. In a large node, documents
meet the one at its centre first. Those linked with it, which may be thousands of copies
of an original, are then compared only with documents at least half like the centre, as
no others can be similar to them, and leave the node. The rest descends further. A node
that stays large all the same is a crowd: it is compared in blocks first, and then every
two of its documents that are not yet in one component.

With similarity ``s`` a pair follows a given branch with probability ``s``, so
with two branches a node a pair of similarity 0.75 shares a child with
probability 1 - 0.25**2 a level. Six trees find it with probability over 0.9999
at the starting depth. Its signatures agree in too few places with a probability
under one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanmetrics.llm.components import connected_components
from spanmetrics.llm.storage import stored
from spanmetrics.llm.words import mix, powers, runs, slices, split_words, windows

SHINGLE = 5
PERCENT = 75
TREES = 6
BRANCHES = 2
#: Each level selects among tokens of its own, so no path asks for one twice.
LEVELS, TOKENS_A_LEVEL = 8, 8
START_DEPTH = 2
NODE_LIMIT = 400
PIVOTS = 8
#: Tokens by which the centre of a large node is chosen.
CENTRE_TOKENS = range(0, LEVELS * TOKENS_A_LEVEL, 4)
#: Bytes of sets that a task copies to leaves at a time.
COPIED_BYTES = 4 << 20
#: The last tokens give a byte each to the signature. Similar documents agree in three quarters of the bytes.
SIGNATURE, LEAST_ALIKE = 32, 10
#: Pairs of documents whose signatures are compared at a time.
PAIRS = 1 << 20
_SEEDS = mix(powers(np.uint64(0xD1342543DE82EF95), LEVELS * TOKENS_A_LEVEL)) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, document after document, and where each begins."""
    words = split_words(texts, lower=True)
    counts = words.counts
    # Windows may not cross documents; a document with fewer words has one for all of them.
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    rolled = windows(np.concatenate([words.hash, np.zeros(size - 1, np.uint64)]), size)
    place = np.arange(n.sum()) + np.repeat(words.bounds[:-1] - np.concatenate([[0], np.cumsum(n)[:-1]]), n)
    hashed = rolled[place]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = words.hash[words.bounds[i] : words.bounds[i + 1]]
        hashed[n[:i].sum()] = mix((own * powers(np.uint64(0x2545F4914F6CDD1D), len(own))).sum(keepdims=True))[0]
    doc = np.repeat(np.arange(len(counts)), n)
    order = np.lexsort((hashed, doc))
    hashed, doc = hashed[order], doc[order]
    first = np.ones(len(hashed), bool)
    first[1:] = (hashed[1:] != hashed[:-1]) | (doc[1:] != doc[:-1])
    hashed, doc = hashed[first], doc[first]
    return hashed, np.searchsorted(doc, np.arange(len(counts) + 1))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        hashed, bounds = shingle_sets(batch["text"])
        n = np.diff(bounds)
        full = np.flatnonzero(n)
        at = bounds[:-1][full]
        sums = np.zeros((2, len(n)), np.uint64)
        tokens = np.zeros((len(full), len(_SEEDS)), np.int32)
        if len(full):
            sums[0, full] = np.add.reduceat(mix(hashed), at)
            sums[1, full] = np.add.reduceat(mix(hashed ^ _SEEDS[0]), at)
            for k, seed in enumerate(_SEEDS):
                tokens[:, k] = (np.minimum.reduceat(hashed * seed, at) >> np.uint64(20)).astype(np.uint32).view(np.int32)
        held = np.full(len(n), False)
        held[full] = True
        lists = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(held * len(_SEEDS))]).astype(np.int32)), pa.array(tokens.ravel())
        )
        signatures = np.zeros((len(n), SIGNATURE), np.uint8)
        signatures[full] = tokens[:, -SIGNATURE:].astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n), *(pa.array(x.view(np.int64)) for x in sums), lists, pa.array([x.tobytes() for x in signatures], pa.binary())],
            names=["doc_id", "n_shingles", "set_a", "set_b", "tokens", "signature"],
        )


def _children(depth: int):
    """The child nodes that a document with ``tokens`` reaches from ``node``."""
    def child(branch):
        place = F.pmod(F.xxhash64("node", branch), F.lit(TOKENS_A_LEVEL)).cast("int") + depth * TOKENS_A_LEVEL
        return F.xxhash64("node", place, F.get("tokens", place))

    return F.array_distinct(F.array(*(child(F.lit(k)) for k in range(BRANCHES))))


def _descend(rows: DataFrame, depth: int) -> DataFrame:
    return rows.withColumn("node", F.explode(_children(depth)))


def _start_nodes(sketches: DataFrame) -> DataFrame:
    """Every document's nodes at ``START_DEPTH``: node, doc_id."""
    rows = sketches.withColumn("node", F.explode(F.array(*(F.lit(k).cast("long") for k in range(TREES)))))
    for depth in range(START_DEPTH):
        rows = _descend(rows, depth)
    return stored(rows.select("node", "doc_id"), "nodes")


def _sizes(rows: DataFrame, *more: Column) -> DataFrame:
    """Nodes of several documents with their number and two sums that tell their members."""
    sizes = rows.groupBy("node").agg(
        F.count("*").alias("n"),
        # Different members may agree in one sum, but hardly in two independent ones.
        F.sum(F.xxhash64("doc_id").bitwiseAND(F.lit((1 << 40) - 1))).alias("members_a"),
        F.sum(F.xxhash64("doc_id", F.lit(1)).bitwiseAND(F.lit((1 << 40) - 1))).alias("members_b"),
        *more,
    )
    return stored(sizes.where("n > 1"), "node-sizes")


def _small(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Nodes to compare as they are (leaf, doc_id), every one with the same members once."""
    small = sizes.where(F.col("n") <= NODE_LIMIT).groupBy("n", "members_a", "members_b").agg(F.min("node").alias("node"))
    return rows.join(small, "node").select(F.col("node").alias("leaf"), "doc_id")


def _medians(rows: DataFrame) -> DataFrame:
    """Medians of the tokens in each large node (node, doc_id, tokens), and their hash: node, medians, around.

    Where many documents vary one original, most of them have its tokens, so the median of
    each token is the original's, and all nodes of such a group have the same medians.
    """
    medians = F.array(*(F.percentile_approx(F.get("tokens", F.lit(k)), 0.5, 200) for k in CENTRE_TOKENS))
    return stored(rows.groupBy("node").agg(medians.alias("medians")).withColumn("around", F.xxhash64("medians")), "medians")


def _centred(rows: DataFrame, medians: DataFrame) -> DataFrame:
    """Each document once with the centre of all nodes that have the same medians: around, doc_id, centre.

    The centre is the document that agrees with the medians most.
    """
    members = rows.select("around", "doc_id", "tokens").dropDuplicates(["around", "doc_id"])
    apart = sum((F.get("tokens", F.lit(k)) != F.get("medians", F.lit(i))).cast("int") for i, k in enumerate(CENTRE_TOKENS))
    centres = (
        members.join(medians.select("around", "medians").dropDuplicates(["around"]), "around")
        .groupBy("around")
        .agg(F.min_by("doc_id", F.struct(apart.alias("apart"), "doc_id")).alias("centre"))
    )
    return stored(members.drop("tokens").join(centres, "around"), "centres")


def _nearness(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents at least half like the centre of their leaf, and whether the two are linked."""
    for leaf in runs(batches, "leaf"):
        ids, centre = leaf["doc_id"].to_numpy(), leaf["centre"][0].as_py()
        sets = leaf["shingles"].combine_chunks()
        middle = np.frombuffer(sets[int(np.flatnonzero(ids == centre)[0])].as_py(), np.uint64)
        common, size = np.zeros((2, len(ids)), np.int64)
        for i, held in enumerate(sets):
            own = np.frombuffer(held.as_buffer(), np.uint64)
            place = np.minimum(np.searchsorted(middle, own), len(middle) - 1)
            common[i], size[i] = (middle[place] == own).sum(), len(own)
        union = size + len(middle) - common
        near = np.flatnonzero(2 * common >= union)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(near), centre)), pa.array(ids[near]), pa.array((100 * common >= PERCENT * union)[near])],
            names=["centre", "doc_id", "linked"],
        )


def _around_centres(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Compare ``members`` (centre, doc_id) with their centres: centre, doc_id, linked."""
    blocks = members.groupBy("centre").agg(F.ceil(F.count("*") / NODE_LIMIT).alias("blocks"))
    leaf = lambda block: F.xxhash64("centre", block)
    others = members.where("doc_id <> centre").join(blocks, "centre").select("centre", leaf(F.pmod(F.xxhash64("doc_id"), F.col("blocks"))).alias("leaf"), "doc_id")
    own = blocks.select("centre", F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), leaf)).alias("leaf"))
    leaves = others.union(own.select("centre", "leaf", F.col("centre").alias("doc_id")))
    return stored(
        _sets(docs, leaves.select("leaf", "doc_id"))
        .join(own, "leaf")
        .repartition("leaf")
        .sortWithinPartitions("leaf")
        .mapInArrow(_nearness, "centre long, doc_id long, linked boolean"),
        "around-centres",
    )


def _borders(near: DataFrame) -> DataFrame:
    """Leaves in which the documents linked with a centre meet those that are only half like it.

    By the triangle inequality of the Jaccard distance, no other document can be similar
    to one that is linked with the centre.
    """
    parts = near.groupBy("centre").agg(
        F.ceil(F.count_if("linked") * 2 / NODE_LIMIT).alias("inside"), F.ceil(F.count_if(~F.col("linked")) * 2 / NODE_LIMIT).alias("outside")
    )
    block = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n))
    places = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    leaves = F.when(F.col("linked"), F.transform(places("outside"), lambda k: F.xxhash64("centre", block("inside"), k))).otherwise(
        F.transform(places("inside"), lambda k: F.xxhash64("centre", k, block("outside")))
    )
    return near.join(parts.where("outside > 0"), "centre").select(F.explode(leaves).alias("leaf"), "doc_id")


def _parted(rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Nodes (node, doc_id, above, tokens) taken down their trees until they are small: leaves and crowds."""
    found = crowds = None
    for depth in range(START_DEPTH, LEVELS + 1):
        if depth > START_DEPTH:
            rows = _descend(rows, depth - 1)
        rows = stored(rows, "nodes")
        sizes = _sizes(rows, F.min("above").alias("above"))
        leaves = _small(rows, sizes)
        found = leaves if found is None else found.union(leaves)
        large = sizes.where(F.col("n") > NODE_LIMIT).select("node", F.col("n").alias("size"), F.col("above").alias("parent"))
        # Members that agree on nearly every token are all alike: no further token parts them.
        tight = (F.col("size") > 0.9 * F.col("parent")) if depth < LEVELS else F.lit(True)
        large = large.withColumn("tight", F.coalesce(tight, F.lit(False)))
        left = large.groupBy().agg(F.count_if("tight"), F.count_if(~F.col("tight"))).first()
        if left[0]:
            held = rows.join(large.where("tight"), "node").select("node", "doc_id")
            crowds = held if crowds is None else crowds.union(held)
        if not left[1]:
            break
        rows = rows.join(large.where(~F.col("tight")), "node").select("node", "doc_id", F.col("size").alias("above"), "tokens")
    return found, None if crowds is None else _united(crowds)


def _united(crowds: DataFrame) -> DataFrame:
    """Crowds as (node, doc_id, size), those that share their lowest hash of an id as one.

    The trees find a group of similar documents again and again with nearly the same
    members. Such crowds mostly share that hash, and are then compared once.
    """
    lowest = crowds.groupBy("node").agg(F.min(F.xxhash64("doc_id")).alias("lowest"))
    rows = stored(crowds.join(lowest, "node").select(F.col("lowest").alias("node"), "doc_id").distinct(), "crowds")
    return rows.join(rows.groupBy("node").agg(F.count("*").alias("size")), "node")


def _blocks(rows: DataFrame) -> DataFrame:
    """Crowds in blocks that share some members.

    Every block also holds the same few pivots, which tie the blocks together.
    """
    block = F.xxhash64("node", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("size") / NODE_LIMIT)))
    pivots = rows.groupBy("node", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(PIVOTS))).agg(
        F.min("doc_id").alias("doc_id"), F.first("size").alias("size")
    )
    shared = pivots.select(
        F.explode(F.transform(F.sequence(F.lit(0), F.ceil(F.col("size") / NODE_LIMIT) - 1), lambda k: F.xxhash64("node", k))).alias("leaf"),
        "doc_id",
    )
    return rows.select(block.alias("leaf"), "doc_id").union(shared).distinct()


def _uncompared(crowds: DataFrame, components: DataFrame) -> DataFrame:
    """Leaves in which all documents of a crowd meet that are not in one component.

    Blocks of documents outside the crowd's largest component meet every other block;
    those of the largest component need not meet each other.
    """
    labels = components.select(F.col("node").alias("doc_id"), "component")
    rows = crowds.join(labels, "doc_id", "left").select("node", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    largest = (
        rows.groupBy("node", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("node")
        .agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("size"))
        .where("size > largest.n")
    )
    blocks = lambda n: F.ceil(n / (NODE_LIMIT / 2))
    outside, inside = blocks(F.col("size") - F.col("largest.n")), blocks(F.col("largest.n"))
    within = F.col("component") == F.col("largest.component")
    own = F.when(within, outside + F.pmod(F.xxhash64("doc_id"), inside)).otherwise(F.pmod(F.xxhash64("doc_id"), outside))
    others = F.sequence(F.lit(0).cast("long"), F.when(within, outside).otherwise(outside + inside) - 1)
    return (
        rows.join(largest, "node")
        .select("node", "doc_id", own.alias("own"), F.explode(others).alias("other"))
        .where("own <> other")
        .select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("leaf"), "doc_id")
    )


def _sets_by_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        hashed, bounds = shingle_sets(batch["text"])
        leaves = batch["leaves"]
        n = leaves.value_lengths().to_numpy()
        row = np.repeat(np.arange(batch.num_rows), n)
        raw = hashed.tobytes()
        own = [raw[8 * a : 8 * b] for a, b in zip(bounds, bounds[1:])]
        # A long document in many leaves is copied for each, so the bytes of a batch are bounded, not its rows.
        piece = np.cumsum(8 * np.diff(bounds)[row]) // COPIED_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(row)]
        for a, b in zip(cuts, cuts[1:]):
            part = row[a:b]
            yield pa.RecordBatch.from_arrays(
                [leaves.flatten()[a:b], batch["doc_id"].take(pa.array(part)), pa.array([own[i] for i in part], pa.binary())],
                names=["leaf", "doc_id", "shingles"],
            )


def similar_groups(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set the first index it is linked with, directly or through others."""
    n = len(sets)
    sizes = np.array([len(x) for x in sets])
    if n == 2:
        common = sizes.sum() - len(np.unique(np.concatenate(sets)))
        return np.array([0, 0 if 100 * common >= percent * (sizes.sum() - common) else 1])
    value, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    new = np.cumsum(count > 1) - 1
    shared = count[place] > 1
    column, row = new[place][shared], np.repeat(np.arange(n), sizes)[shared]
    common = np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    width = 4096
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + width + 1, width))
    for k, (a, b) in enumerate(zip(edges, edges[1:])):
        held = np.zeros((n, width), np.float32)
        held[row[a:b], column[a:b] - k * width] = 1
        common += held @ held.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    group = np.arange(n)
    while True:
        low = np.where(linked, group[None, :], n).min(axis=1)
        low = np.minimum(low, group)[np.minimum(low, group)]
        if (low == group).all():
            return group
        group = low


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out: list[np.ndarray] = []
    for node in runs(batches, "leaf"):
        ids = node["doc_id"].to_numpy()
        group = similar_groups([np.frombuffer(x, np.uint64) for x in node["shingles"].to_pylist()])
        moved = group != np.arange(len(ids))
        if moved.any():
            out.append(np.stack([ids[moved], ids[group[moved]]]))
    found = np.concatenate(out, axis=1) if out else np.zeros((2, 0), np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], names=["a", "b"])


def _sets(docs: DataFrame, leaves: DataFrame) -> DataFrame:
    """The shingle set of each document in every leaf that it is in."""
    members = leaves.groupBy("doc_id").agg(F.collect_set("leaf").alias("leaves"))
    return docs.join(members, "doc_id").mapInArrow(_sets_by_leaf, "leaf long, doc_id long, shingles binary")


def alike(signatures: np.ndarray) -> np.ndarray:
    """For leaves of equal size (leaf, document, byte): the first document that each may be linked with, directly or through others."""
    count, size, _ = signatures.shape
    agree = np.zeros((count, size, size), np.uint8)
    for byte in np.moveaxis(signatures, 2, 0):
        agree += byte[:, :, None] == byte[:, None, :]
    near = agree >= LEAST_ALIKE
    group = np.tile(np.arange(size), (count, 1))
    todo = np.flatnonzero(near.sum(axis=(1, 2)) > size)
    while len(todo):
        low = np.where(near[todo], group[todo][:, None, :], size).min(axis=2)
        moved = (low != group[todo]).any(axis=1)
        group[todo] = low
        todo = todo[moved]
    return group


def _likely_groups(leaf: np.ndarray, ids: np.ndarray, signatures: np.ndarray) -> pa.RecordBatch:
    """Groups of documents that may be linked, named by the ids of their members."""
    starts = np.flatnonzero(np.append(True, leaf[1:] != leaf[:-1]))
    sizes = np.diff(np.append(starts, len(leaf)))
    found = [np.zeros((2, 0), np.int64)]
    for size in np.unique(sizes[sizes > 1]).tolist():
        same = starts[sizes == size]
        step = max(1, PAIRS // size**2)
        for a in range(0, len(same), step):
            rows = same[a : a + step, None] + np.arange(size)
            group = (alike(signatures[rows]) + np.arange(len(rows))[:, None] * size).ravel()
            held = np.flatnonzero(np.bincount(group, minlength=len(group))[group] > 1)
            if len(held):
                members, place = ids[rows.ravel()[held]], np.unique(group[held], return_inverse=True)[1]
                names = np.zeros(place.max() + 1, np.uint64)
                np.add.at(names, place, mix(mix(members.view(np.uint64)) ^ _SEEDS[1]))
                found.append(np.stack([names[place].view(np.int64), members]))
    return pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], names=["leaf", "doc_id"])


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_likely_groups`` of rows in the order of their leaves; the last leaf of a batch may go on in the next."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        now = [batch["leaf"].to_numpy(), batch["doc_id"].to_numpy(), np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8).reshape(-1, SIGNATURE)]
        if held:
            now = [np.concatenate(x) for x in zip(held, now)]
        cut = int(np.flatnonzero(now[0] == now[0][-1])[0])
        held = [x[cut:] for x in now]
        if cut:
            yield _likely_groups(*(x[:cut] for x in now))
    if held:
        yield _likely_groups(*held)


def _compared(docs: DataFrame, sketches: DataFrame, leaves: DataFrame) -> DataFrame:
    """Links (a, b) that join the similar documents of each leaf."""
    members = leaves.groupBy("doc_id").agg(F.collect_set("leaf").alias("leaves"))
    signed = sketches.select("doc_id", "signature").join(members, "doc_id").select(F.explode("leaves").alias("leaf"), "doc_id", "signature")
    likely = signed.repartition("leaf").sortWithinPartitions("leaf").mapInArrow(_likely, "leaf long, doc_id long")
    leaves = stored(likely.distinct(), "likely-groups")
    return _sets(docs, leaves).repartition("leaf").sortWithinPartitions("leaf", "doc_id").mapInArrow(_links, "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of 0.75 or more.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reachable through links, its own included) and ``kept``
    (whether the document is that smallest one). Documents without words, or
    with a null text, have no shingles and no links. Other columns of ``docs``
    are not read, whatever their names. An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    sketches = stored(
        docs.mapInArrow(_sketches, "doc_id long, n_shingles long, set_a long, set_b long, tokens array<int>, signature binary"), "sketches"
    )
    full = sketches.where("n_shingles > 0")
    keys = ["n_shingles", "set_a", "set_b"]
    classes = full.groupBy(*keys).agg(F.min("doc_id").alias("first_id"))
    ones = full.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    rows = _start_nodes(ones)
    sizes = _sizes(rows)
    leaves, crowds, links = _small(rows, sizes), None, None
    large = sizes.where(F.col("n") > NODE_LIMIT).select("node")
    if not large.isEmpty():
        held = stored(rows.join(large, "node", "left_semi").join(ones.select("doc_id", "tokens"), "doc_id"), "large-nodes")
        medians = _medians(held)
        held = stored(held.join(medians.select("node", "around"), "node"), "large-nodes")
        centred = _centred(held, medians)
        near = _around_centres(docs, centred.select("centre", "doc_id").distinct())
        links = near.where("linked").select("doc_id", "centre")
        # What is linked with the centre has met all it can be similar to, and leaves the node.
        gone = centred.join(links, ["centre", "doc_id"]).select("around", "doc_id")
        rest = held.join(gone, ["around", "doc_id"], "left_anti")
        parted, crowds = _parted(rest.select("node", "doc_id", F.lit(None).cast("long").alias("above"), "tokens"))
        leaves = leaves.union(_borders(near)).union(parted)
        if crowds is not None:
            leaves = leaves.union(_blocks(crowds))
    found = _compared(docs, ones, leaves)
    components = connected_components(found if links is None else found.union(links))
    if crowds is not None:
        rest = stored(_uncompared(crowds, components), "uncompared")
        if not rest.isEmpty():
            components = connected_components(components.union(_compared(docs, ones, rest)))
    labels = classes.join(components, classes.first_id == components.node, "left").select(
        *keys, F.coalesce("component", "first_id").alias("component")
    )
    return (
        sketches.drop("tokens", "signature")
        .join(labels, keys, "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
