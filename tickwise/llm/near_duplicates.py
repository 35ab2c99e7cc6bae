"""Near-duplicate documents by an LSH forest of MinHash signatures.

Documents with equal shingle sets collapse to one class first. Each class
gets a MinHash signature, and the forest keeps the classes in several sorted
orders, each by its own part of the signature. Classes next to each other in
an order have the longest common prefixes there, so they are the candidates:
where many classes resemble each other the neighbours agree to a great depth,
elsewhere a short prefix is enough. That links most groups of copies, but not
copies of one text that were each edited in another place: they resemble the
text more than each other, and it is a neighbour of few. So where more classes
share a prefix than neighbours reach, and links do not tie them all yet, they
are compared in blocks, each with every other. Every link is confirmed on the
full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tickwise.llm.components import components
from tickwise.llm.storage import stored
from tickwise.llm.words import Shingles, mix, shingles_of, slices

#: Values in a signature, sorted orders, and signature values in each order.
VALUES, ORDERS, DEPTH = 256, 16, 8
#: Two classes are candidates if they agree in so many first values of an order,
SHALLOWEST = 2
#: lie so close in it,
NEIGHBOURS = 4
#: and their signatures' one-bit digests differ in fewer bits than this many
#: standard deviations above the mean of a pair at the threshold.
DEVIATIONS = 4.5
#: Classes, and shingles in them, in a block of those that share a prefix.
BLOCK, BLOCK_SHINGLES = 1_000, 1_000_000
#: Shingles whose places in a block are compared at a time.
_COLUMNS = 4_096

_ROUNDS = 8
_SEEDS = np.random.default_rng(7).integers(1, 2**63, _ROUNDS + VALUES, dtype=np.uint64)
_NONE = np.uint64(2**64 - 1)


def signatures(sets: Shingles) -> np.ndarray:
    """MinHash signatures, one row of ``VALUES`` per set.

    Each round throws every shingle of a set into one place, which keeps the
    least (round, hash); few rounds fill a large set's signature. Places that
    stay empty in a small set take the least hash of the whole set."""
    counts = np.diff(sets.first)
    out = np.full((len(counts), VALUES), _NONE)
    flat = out.reshape(-1)
    hashes, row = sets.hashes, np.repeat(np.arange(len(counts)), counts)
    for k in range(_ROUNDS):
        if not len(hashes):
            return out
        h = mix(hashes ^ _SEEDS[k])
        place = row * VALUES + (h & np.uint64(VALUES - 1)).astype(np.int64)
        np.minimum.at(flat, place, (h >> np.uint64(8)) | np.uint64(k << 56))
        gaps = (out == _NONE).any(axis=1)
        going = gaps[row]
        hashes, row = hashes[going], row[going]
    for r in np.unique(row):
        empty = np.flatnonzero(out[r] == _NONE)
        own = sets.hashes[sets.first[r] : sets.first[r + 1]]
        h = mix(own[:, None] ^ _SEEDS[_ROUNDS + empty][None, :])
        out[r, empty] = (h >> np.uint64(8)).min(axis=0) | np.uint64(_ROUNDS << 56)
    return out


def _fixed(values: np.ndarray) -> pa.Array:
    """A binary column of equally long rows."""
    width = values.shape[1]
    offsets = np.arange(len(values) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def _signed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(1)):
            sets = shingles_of(texts, size)
            signed = mix(signatures(sets))
            counts = np.diff(sets.first)
            sums = np.zeros((2, len(sets.hashes) + 1), np.uint64)
            np.cumsum(mix(sets.hashes), out=sums[0, 1:])
            np.cumsum(mix(sets.hashes ^ _SEEDS[0]), out=sums[1, 1:])
            set_a, set_b = (s[sets.first[1:]] - s[sets.first[:-1]] for s in sums)
            keys = signed[:, : ORDERS * DEPTH].astype(np.uint16)
            digest = np.packbits((signed >> np.uint64(40) & np.uint64(1)).astype(np.uint8), axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(texts.row, len(texts)),
                    pa.array(counts, pa.int64()),
                    pa.array(set_a.view(np.int64)),
                    pa.array(set_b.view(np.int64)),
                    _fixed(keys.view(np.uint8)),
                    _fixed(digest),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "keys", "digest"],
            )


def most_different_bits(similarity: float) -> int:
    """Bits in which the digests of a pair at ``similarity`` may differ."""
    apart = (1 - similarity) / 2
    return int(VALUES * apart + DEVIATIONS * (VALUES * apart * (1 - apart)) ** 0.5)


def _bytes(column: pa.Array, width: int) -> np.ndarray:
    offsets = np.frombuffer(column.buffers()[1], np.int32)
    at = offsets[column.offset]
    return np.frombuffer(column.buffers()[2], np.uint8)[at : at + len(column) * width].reshape(-1, width)


def _neighbours(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Candidates among rows that arrive in order, and the partition's first
    and last rows, whose neighbours may lie in another partition."""
    width, most = 2 * SHALLOWEST, most_different_bits(similarity)
    names = ["place", "key", "node", "n", "digest"]
    kinds = [pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.binary()]
    none = [pa.nulls(0, k) for k in kinds]
    tail, first = None, True

    def found(a: np.ndarray, b: np.ndarray, bits: np.ndarray, rows: pa.RecordBatch | None) -> pa.RecordBatch:
        edge = none if rows is None else rows.columns
        m = 0 if rows is None else rows.num_rows
        pairs = [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(bits, pa.int32())]
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays([x, pa.nulls(m, x.type)]) for x in pairs]
            + [pa.concat_arrays([pa.nulls(len(a), k), x.cast(k)]) for k, x in zip(kinds, edge)],
            ["a", "b", "bits", *names],
        )

    for batch in batches:
        if not batch.num_rows:
            continue
        if first:
            yield found([], [], [], batch.slice(0, NEIGHBOURS))
            first = False
        if tail is not None:
            batch = pa.Table.from_batches([tail, batch]).combine_chunks().to_batches()[0]
        old = 0 if tail is None else tail.num_rows
        place = batch.column(0).to_numpy()
        key = _bytes(batch.column(1), 2 * DEPTH)[:, :width]
        node, n = batch.column(2).to_numpy(), batch.column(3).to_numpy()
        digest = _bytes(batch.column(4), VALUES // 8)
        for step in range(1, min(NEIGHBOURS, len(node) - 1) + 1):
            i = np.arange(max(0, old - step), len(node) - step)
            j = i + step
            near = (place[i] == place[j]) & (key[i] == key[j]).all(axis=1)
            near &= np.minimum(n[i], n[j]) >= similarity * np.maximum(n[i], n[j]) * (1 - 1e-12)
            i, j = i[near], j[near]
            bits = np.bitwise_count(digest[i] ^ digest[j]).sum(axis=1)
            close = (bits <= most) & (node[i] != node[j])
            i, j, bits = i[close], j[close], bits[close]
            yield found(np.minimum(node[i], node[j]), np.maximum(node[i], node[j]), bits, None)
        tail = batch.slice(max(0, batch.num_rows - NEIGHBOURS))
    if tail is not None:
        yield found([], [], [], tail)


_FOUND = "a long, b long, bits int, place int, key binary, node long, n long, digest binary"


def _candidates(classes: DataFrame, similarity: float) -> DataFrame:
    """Pairs of classes that are neighbours in an order of the forest."""
    order = ["place", "key", "node"]
    part = lambda k: F.struct(F.lit(k).alias("place"), F.substring("keys", 2 * DEPTH * k + 1, 2 * DEPTH).alias("key"))
    rows = classes.select(
        F.explode(F.array(*[part(k) for k in range(ORDERS)])).alias("at"),
        F.col("doc_id").alias("node"),
        F.col("n_shingles").alias("n"),
        "digest",
    ).select("at.*", "node", "n", "digest")
    scan = lambda batches: _neighbours(batches, similarity)
    found = stored(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(scan, _FOUND), "candidates"
    )
    # A few rows for each partition; in order again, they hold every pair that a border parts.
    borders = found.where("node is not null").select("place", "key", "node", "n", "digest").distinct()
    across = borders.coalesce(1).sortWithinPartitions(*order).mapInArrow(scan, _FOUND)
    pairs = found.select("a", "b", "bits").unionByName(across.select("a", "b", "bits"))
    return pairs.where("a is not null").groupBy("a", "b").agg(F.min("bits").alias("bits"))


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets are as similar as asked for."""
    share = round(similarity * 10**6)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, left, right = (batch.column(k) for k in range(4))
            sets = [
                [s.hashes[i:j] for t in slices(x) for s in [shingles_of(t, size)] for i, j in zip(s.first[:-1], s.first[1:])]
                for x in (left, right)
            ]
            common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)], np.int64)
            union = np.array([len(x) + len(y) for x, y in zip(*sets)], np.int64) - common
            yes = pa.array(10**6 * common >= share * union)
            yield pa.RecordBatch.from_arrays([a.filter(yes), b.filter(yes)], ["a", "b"])

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("right"))
    both = pairs.select("a", "b").hint("merge").join(left, "a").hint("merge").join(right, "b")
    both = both.select("a", "b", "left", "right")
    return both.mapInArrow(compare, "a long, b long")


def _facing(batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the two blocks that meet, which may be the same one."""
    if not batch.num_rows or batch.column("i")[0].as_py() == batch.column("j")[0].as_py():
        return np.arange(batch.num_rows), np.arange(batch.num_rows)
    block = batch.column("block").to_numpy()
    first = block == batch.column("i")[0].as_py()
    return np.flatnonzero(first), np.flatnonzero(~first)


def _similar_digests(rows: pa.Table, similarity: float) -> pa.Table:
    """The rows of two blocks that may have a link to another component."""
    left, right = _facing(rows)
    component, n = rows.column("component").to_numpy(), rows.column("n").to_numpy()
    digest = np.frombuffer(b"".join(rows.column("digest").to_pylist()), np.uint64).reshape(len(n), -1)
    bits = np.zeros((len(left), len(right)), np.int16)
    for word in digest.T:
        bits += np.bitwise_count(word[left][:, None] ^ word[right][None, :])
    low, high = np.minimum.outer(n[left], n[right]), np.maximum.outer(n[left], n[right])
    near = (bits <= most_different_bits(similarity)) & (low >= similarity * high * (1 - 1e-12))
    near &= component[left][:, None] != component[right][None, :]
    found = np.union1d(left[near.any(axis=1)], right[near.any(axis=0)])
    return rows.select(["at", "i", "j", "block", "node", "component"]).take(pa.array(found))


def _similar_sets(rows: pa.Table, size: int, similarity: float) -> pa.Table:
    """Links between components among the rows of two blocks: not all, but
    enough to tie whatever they tie."""
    left, right = _facing(rows)
    component, node = rows.column("component").to_numpy(), rows.column("node").to_numpy()
    sets = [shingles_of(t, size) for t in slices(rows.column("text"))]
    counts = np.concatenate([np.diff(s.first) for s in sets])
    row = np.repeat(np.arange(len(counts)), counts)
    _, shingle, held = np.unique(np.concatenate([s.hashes for s in sets]), return_inverse=True, return_counts=True)
    # A shingle of one row only is in no intersection.
    order = np.argsort(shingle, kind="stable")
    order = order[held[shingle[order]] > 1]
    row, shingle = row[order], (np.cumsum(held > 1) - 1)[shingle[order]]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int((held > 1).sum()), _COLUMNS):
        a, b = np.searchsorted(shingle, [start, start + _COLUMNS])
        holds = np.zeros((len(counts), _COLUMNS), np.float32)
        holds[row[a:b], shingle[a:b] - start] = 1
        common += holds[left] @ holds[right].T
    common = common.astype(np.int64)
    union = counts[left][:, None] + counts[right][None, :] - common
    linked = np.zeros((len(counts), len(counts)), bool)
    linked[np.ix_(left, right)] = (10**6 * common >= round(similarity * 10**6) * union) & (
        component[left][:, None] != component[right][None, :]
    )
    linked |= linked.T
    links, new = [], linked.any(axis=1)
    while new.any():
        todo = [int(np.argmax(new))]
        new[todo[0]] = False
        while todo:
            k = todo.pop()
            reached = np.flatnonzero(linked[k] & new)
            new[reached] = False
            todo += reached.tolist()
            links += [(k, m) for m in reached.tolist()]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": node[a], "b": node[b]})


def _links_in_crowds(classes: DataFrame, groups: DataFrame, documents: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links between different ``groups`` among classes that share a prefix
    with more others than its neighbours."""
    prefix = lambda k: F.xxhash64(F.lit(k), F.substring("keys", 2 * DEPTH * k + 1, 2 * SHALLOWEST))
    ties = groups.select(F.col("node").alias("doc_id"), "component").hint("merge")
    members = classes.join(ties, "doc_id", "left").select(
        F.explode(F.array(*[prefix(k) for k in range(ORDERS)])).alias("at"),
        F.col("doc_id").alias("node"),
        F.col("n_shingles").alias("n"),
        F.coalesce("component", "doc_id").alias("component"),
    )
    parts = members.groupBy("at", "component").agg(F.count("*").alias("rows"), F.sum("n").alias("n"))
    blocks = lambda rows, n: F.ceil(F.greatest(rows / BLOCK, n / BLOCK_SHINGLES)).cast("int")
    largest = F.max(F.struct("rows", "n", "component"))
    crowds = (
        parts.groupBy("at")
        .agg(F.sum("rows").alias("rows"), F.sum("n").alias("n"), F.count("*").alias("parts"), largest.alias("most"))
        .where((F.col("rows") > NEIGHBOURS + 1) & (F.col("parts") > 1))
        .withColumn("whole", blocks(F.col("rows"), F.col("n")) == 1)
        # The largest component's own rows need not meet each other.
        .select(
            "at",
            F.when(~F.col("whole"), F.col("most.component")).alias("main"),
            F.when(F.col("whole"), 1)
            .otherwise(blocks(F.col("rows") - F.col("most.rows"), F.col("n") - F.col("most.n")))
            .alias("others"),
            F.when(F.col("whole"), 0).otherwise(blocks(F.col("most.rows"), F.col("most.n"))).alias("mains"),
        )
    )
    in_main = F.col("component").eqNullSafe(F.col("main"))
    salt = F.xxhash64("node")
    block = F.when(in_main, F.col("others") + F.pmod(salt, F.col("mains"))).otherwise(F.pmod(salt, F.col("others")))
    meets = F.sequence(F.lit(0), F.when(in_main, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1)
    digests = classes.select(F.col("doc_id").alias("node"), "digest").hint("merge")
    dealt = (
        members.join(crowds.hint("merge"), "at")
        .select("at", "node", "n", "component", block.cast("int").alias("block"), meets.alias("meets"))
        .join(digests, "node")
        .select("*", F.explode("meets").alias("other"))
        .select("at", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node", "n", "component", "digest")
    )
    pair = ["at", "i", "j"]
    near = stored(
        dealt.groupBy(*pair).applyInArrow(
            lambda rows: _similar_digests(rows, similarity), "at long, i int, j int, block int, node long, component long"
        ),
        "crowds",
    )
    texts = documents.join(near.select(F.col("node").alias("doc_id")).distinct().hint("merge"), "doc_id", "left_semi")
    texts = texts.select(F.col("doc_id").alias("node"), "text")
    return (
        near.join(texts.hint("merge"), "node")
        .groupBy(*pair)
        .applyInArrow(lambda rows: _similar_sets(rows, size, similarity), "a long, b long")
    )


def near_duplicates(documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Class of near-duplicates of each row of ``documents(doc_id, text)``.

    Two documents are linked if the Jaccard similarity of their sets of
    distinct ``shingle_words``-word shingles is at least ``similarity``.
    Returns ``doc_id, n_shingles, component_id, kept``: the size of the set,
    the smallest doc_id reachable over links, and whether that is the row's
    own. A text with fewer words is one shingle; a null text or one without
    words has none and is linked with nothing. Rows that share a doc_id count
    as one document; a row without doc_id stands alone, with a null component,
    and is kept. Other columns are ignored; an empty table gives no rows."""
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    signed = stored(
        documents.mapInArrow(
            lambda batches: _signed(batches, shingle_words),
            "doc_id long, n_shingles long, set_a long, set_b long, keys binary, digest binary",
        ),
        "signatures",
    )
    usable = signed.where("doc_id is not null and n_shingles > 0")
    same = ["set_a", "set_b", "n_shingles"]
    first = usable.groupBy(*same).agg(F.min("doc_id").alias("doc_id"))
    classes = stored(usable.join(first, [*same, "doc_id"], "left_semi").dropDuplicates([*same, "doc_id"]), "classes")
    pairs = stored(_candidates(classes, similarity), "pairs")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # The candidates grow with the corpus, so they are never broadcast.
    needed = documents.join(nodes.hint("merge"), "doc_id", "left_semi")
    texts = stored(needed.select(F.col("doc_id").alias("node"), "text"), "texts")

    # The closest pair of each class links most groups; the others matter only where they join two groups.
    closest = pairs.groupBy("b").agg(F.min_by("a", F.struct("bits", "a")).alias("a"))
    links = stored(_confirmed(closest, texts, shingle_words, similarity), "links")
    groups = components(links, "a", "b")
    of = lambda x: groups.select(F.col("node").alias(x), F.col("component").alias(f"{x}_group"))
    apart = (
        pairs.join(closest, ["a", "b"], "left_anti")
        .join(of("a"), "a", "left")
        .join(of("b"), "b", "left")
        .where("coalesce(a_group, a) <> coalesce(b_group, b)")
    )
    groups = components(links.unionByName(_confirmed(apart, texts, shingle_words, similarity)), "a", "b")
    crowded = _links_in_crowds(classes, groups, documents, shingle_words, similarity)
    links = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(crowded)
    equal = usable.join(first.withColumnRenamed("doc_id", "least"), same).select(
        F.col("doc_id").alias("a"), F.col("least").alias("b")
    )
    groups = components(links.unionByName(equal), "a", "b")
    component = F.coalesce("component", "doc_id")
    return signed.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
