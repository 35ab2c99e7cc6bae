"""Exact similarity join of documents on their word sequences.

Two sets that are similar enough share one of their first few members, whatever
order the members are put in. So candidates must share such a prefix in
several orders at once. The first order puts the most frequent sequences last,
so that boilerplate is in few prefixes; pairs come from a join on its prefixes.
The other orders are random and sift those pairs by short lists, before any
text is fetched and the full sets are compared.

Documents with equal sets are one node. In a group of copies the node that shares
most is compared with all others first; what that ties together needs no more
pairs. Links between the groups that remain are found by tasks that compare
blocks of nodes, so no pairs of a group are ever listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tickwise.llm.components import components
from tickwise.llm.storage import stored
from tickwise.llm.words import mix, shingles_of, slices

#: Frequent sequences that the first order puts last. More make its prefixes rarer; results do not depend on them.
FREQUENT = 1 << 18
#: One in so many shared sequences takes part in choosing the node that others are compared with first.
SAMPLE = 8

#: Nodes of a crowd, and members of their sets, that are compared at a time.
BLOCK, BLOCK_MEMBERS = 1_000, 1_000_000
#: Sequences whose holders are compared at a time.
COLUMNS = 4_096

_SEEDS = np.random.default_rng(12).integers(1, 2**63, 3, dtype=np.uint64)
_NODES = "doc_id long, n_shingles long, node long, frequent long, times long"


def prefix_length(n: np.ndarray, share: int) -> np.ndarray:
    """Members of a set of ``n`` of which a set as similar as ``share`` percent must
    have one."""
    return n + (-share * n) // 100 + 1


def least_shared(n: np.ndarray, m: np.ndarray, share: int) -> np.ndarray:
    """Members that the prefixes of two sets of ``n`` and ``m`` must share: whatever
    else they have in common lies behind the prefix that ends first."""
    common = -(-share * (n + m) // (100 + share))
    behind = np.maximum(n - prefix_length(n, share), m - prefix_length(m, share))
    return np.maximum(common - behind, 1)


def _lowest(values: np.ndarray, many: int) -> np.ndarray:
    return np.sort(np.partition(values, many - 1)[:many]) if many < len(values) else np.sort(values)


def _binary(parts: list[np.ndarray]) -> pa.Array:
    return pa.array([p.tobytes() for p in parts], pa.binary())


def _node_of(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A number for each set, from all its members."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes ^ _SEEDS[0]), out=sums[1:])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _nodes(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Each document's node, and the sequences that several documents of a slice hold."""
    names = ["doc_id", "n_shingles", "node", "frequent", "times"]
    for batch in batches:
        for texts in slices(batch.column(1)):
            sets = shingles_of(texts, size)
            known, times = np.unique(sets.hashes, return_counts=True)
            known, times = known[times > 1], times[times > 1]
            docs = [batch.column(0).slice(texts.row, len(texts)), pa.array(np.diff(sets.first)), pa.array(_node_of(sets.hashes, sets.first))]
            often = [pa.array(known.view(np.int64)), pa.array(times)]
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([c, pa.nulls(len(known), c.type)]) for c in docs] + [pa.concat_arrays([pa.nulls(len(texts), c.type), c]) for c in often],
                names,
            )


def _other_prefixes(batches: Iterator[pa.RecordBatch], size: int, share: int) -> Iterator[pa.RecordBatch]:
    """The prefixes of nodes in the random orders."""
    for batch in batches:
        for texts in slices(batch.column(1)):
            sets = shingles_of(texts, size)
            counts = np.diff(sets.first)
            many = prefix_length(counts, share)
            lists = []
            for seed in _SEEDS[1:]:
                # Half of a hash is enough to find what two lists share.
                own = (mix(sets.hashes ^ seed) >> np.uint64(32)).astype(np.uint32)
                lists.append(_binary([_lowest(own[a:b], m) for a, b, m in zip(sets.first[:-1], sets.first[1:], many)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.row, len(texts)), pa.array(counts), *lists], ["node", "n_shingles", "second", "third"]
            )


def _prefixes(batches: Iterator[pa.RecordBatch], size: int, share: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The prefix of each node in the first order, once for each task."""
    seen: set[int] = set()
    for batch in batches:
        for texts in slices(batch.column(0)):
            sets = shingles_of(texts, size)
            counts = np.diff(sets.first)
            many = prefix_length(counts, share)
            at = np.minimum(np.searchsorted(frequent, sets.hashes), max(len(frequent) - 1, 0))
            last = frequent[at] == sets.hashes if len(frequent) else np.zeros(len(sets.hashes), bool)
            order = (mix(sets.hashes) >> np.uint64(1)) | (last.astype(np.uint64) << np.uint64(63))
            out, nodes, n = [], [], []
            for node, a, count, m in zip(_node_of(sets.hashes, sets.first).tolist(), sets.first, counts, many):
                if count and node not in seen:
                    seen.add(node)
                    out.append(_lowest(order[a : a + count], m))
                    nodes.append(node)
                    n.append(count)
            if out:
                lengths = [len(o) for o in out]
                columns = np.concatenate(out).view(np.int64), np.repeat(np.array(nodes), lengths), np.repeat(np.array(n, np.int32), lengths)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["token", "node", "n"])


def _sifted(batches: Iterator[pa.RecordBatch], share: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose prefixes in the other orders share enough too."""
    for batch in batches:
        least = least_shared(batch.column(2).to_numpy(), batch.column(3).to_numpy(), share)
        yes = np.ones(batch.num_rows, bool)
        for k in (4, 6):
            lists = [[np.frombuffer(x, np.uint32) for x in batch.column(c).to_pylist()] for c in (k, k + 1)]
            yes &= np.array([int(np.isin(x, y).sum()) for x, y in zip(*lists)], int) >= least
        yield pa.RecordBatch.from_arrays([c.filter(pa.array(yes)) for c in batch.columns[:2]], ["a", "b"])


def _confirmed(pairs: DataFrame, lists: DataFrame, texts: DataFrame, size: int, share: int) -> DataFrame:
    """The ``pairs`` of nodes that pass the other orders and are similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[s.hashes[i:j] for t in slices(batch.column(k)) for s in [shingles_of(t, size)] for i, j in zip(s.first[:-1], s.first[1:])] for k in (2, 3)]
            common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sides)], np.int64)
            union = np.array([len(x) + len(y) for x, y in zip(*sides)], np.int64) - common
            yes = pa.array(100 * common >= share * union)
            yield pa.RecordBatch.from_arrays([c.filter(yes) for c in batch.columns[:2]], ["a", "b"])

    side = lambda table, key, *columns: table.select(F.col("node").alias(key), *(F.col(c).alias(f"{key}_{c}") for c in columns)).hint("merge")
    columns = ["n_shingles", "second", "third"]
    both = pairs.join(side(lists, "a", *columns), "a").join(side(lists, "b", *columns), "b")
    both = both.select("a", "b", *(f"{x}_{c}" for c in columns for x in "ab"))
    near = stored(both.mapInArrow(lambda batches: _sifted(batches, share), "a long, b long"), "sifted")
    full = near.join(side(texts, "a", "text"), "a").join(side(texts, "b", "text"), "b")
    return full.select("a", "b", "a_text", "b_text").mapInArrow(compare, "a long, b long")


def _common(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many members each of the ``left`` sets shares with each of the ``right``."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, member, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(member, kind="stable")
    order = order[holders[member[order]] > 1]
    row, column = row[order], (np.cumsum(holders > 1) - 1)[member[order]]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int((holders > 1).sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[row[a:b], column[a:b] - start] = 1
        common += holds[left] @ holds[right].T
    return common.astype(np.int64)


def _spanning(linked: np.ndarray) -> list[tuple[int, int]]:
    """As many links as are needed to tie what the matrix ``linked`` ties."""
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
    return links


def _facing(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows of each of the two blocks that meet, and which pairs of them are
    of different groups."""
    block, group = rows.column("block").to_numpy(), rows.column("group").to_numpy()
    left, right = (np.flatnonzero(block == rows.column(c)[0].as_py()) for c in "ij")
    return left, right, group[left][:, None] != group[right][None, :]


def _with_candidates(rows: pa.Table, share: int) -> pa.Table:
    """The nodes of two blocks whose prefixes in the other orders share enough
    with those of a node of the other block."""
    left, right, near = _facing(rows)
    n = rows.column("n_shingles").to_numpy()
    low, high = np.minimum.outer(n[left], n[right]), np.maximum.outer(n[left], n[right])
    near &= 100 * low >= share * high
    least = least_shared(low, high, share)
    for order in ("second", "third"):
        if near.any():
            near &= _common([np.frombuffer(x, np.uint32) for x in rows.column(order).to_pylist()], left, right) >= least
    found = np.union1d(left[near.any(axis=1)], right[near.any(axis=0)])
    return rows.select(["crowd", "i", "j", "block", "node", "group"]).take(pa.array(found))


def _links_of_blocks(rows: pa.Table, size: int, share: int) -> pa.Table:
    """Links of different groups between two blocks of a crowd, or within one."""
    left, right, near = _facing(rows)
    sets = [s.hashes[i:j] for t in slices(rows.column("text")) for s in [shingles_of(t, size)] for i, j in zip(s.first[:-1], s.first[1:])]
    counts = np.array([len(s) for s in sets])
    common = _common(sets, left, right)
    linked = np.zeros((len(sets), len(sets)), bool)
    linked[np.ix_(left, right)] = near & (100 * common >= share * (counts[left][:, None] + counts[right][None, :] - common))
    a, b = np.array(_spanning(linked | linked.T), np.int64).reshape(-1, 2).T
    node = rows.column("node").to_numpy()
    return pa.table({"a": node[a], "b": node[b]})


def _links_between_groups(shared: DataFrame, links: DataFrame, lists: DataFrame, texts: DataFrame, size: int, share: int) -> DataFrame:
    """Links that the groups made by ``links`` still lack.

    Where several groups hold a sequence, its holders join the crowd of the group
    that has most of them. So whatever shares a sequence meets in a crowd, once
    for all that the crowd shares. Its main group's nodes need not meet each
    other. Tasks compare blocks of a crowd and return links only."""
    groups = components(links, "a", "b").withColumnRenamed("component", "group")
    grouped = shared.join(groups.hint("merge"), "node", "left").withColumn("group", F.coalesce("group", "node"))
    main = grouped.groupBy("token", "group").count().groupBy("token").agg(
        F.max_by("group", F.struct("count", "group")).alias("crowd"), F.count("*").alias("groups")
    )
    members = stored(grouped.join(main.where("groups > 1"), "token").select("crowd", "node", "group", "n").distinct(), "crowds")
    is_main = F.col("group") == F.col("crowd")
    blocks = lambda which: F.ceil(F.greatest(F.count_if(which) / BLOCK, F.sum(F.when(which, F.col("n")).otherwise(0)) / BLOCK_MEMBERS)).cast("int")
    sizes = members.groupBy("crowd").agg(blocks(~is_main).alias("others"), blocks(is_main).alias("mains"))
    salt = F.xxhash64("node")
    block = F.when(is_main, F.col("others") + F.pmod(salt, F.greatest("mains", F.lit(1)))).otherwise(F.pmod(salt, F.col("others")))
    meets = F.sequence(F.lit(0), F.col("others") + F.when(is_main, 0).otherwise(F.col("mains")) - 1)
    dealt = members.join(sizes, "crowd").select("crowd", "node", "group", block.cast("int").alias("block"), F.explode(meets).alias("other"))
    dealt = dealt.select("*", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).drop("other")
    pair = ["crowd", "i", "j"]
    kinds = "crowd long, i int, j int, block int, node long, group long"
    near = stored(dealt.join(lists.hint("merge"), "node").groupBy(*pair).applyInArrow(lambda rows: _with_candidates(rows, share), kinds), "near")
    return near.join(texts.hint("merge"), "node").groupBy(*pair).applyInArrow(
        lambda rows: _links_of_blocks(rows, size, share), "a long, b long"
    )


def similar_documents(documents: DataFrame, shingle_words: int = 5, share: int = 80) -> DataFrame:
    """Groups of similar rows of ``documents(doc_id, text)``.

    A document's set holds its distinct sequences of ``shingle_words`` words, or
    all its words as one if they are fewer; a null text or one without words
    has none and is linked with nothing. Two documents are linked if their
    sets' intersection is at least ``share`` percent of the union. No link is
    missed, however many documents resemble each other.

    Returns ``doc_id, n_shingles, component_id``: the set's size and the smallest
    doc_id reachable over links. Texts may be of any length. Rows that share a
    doc_id count as one document; a row without doc_id stands alone, with a
    null component. Other columns are ignored; an empty table gives no rows."""
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    read = stored(documents.mapInArrow(lambda b: _nodes(b, shingle_words), _NODES), "nodes")
    of_doc = read.where("node is not null").select("doc_id", "n_shingles", "node")
    usable = of_doc.where("doc_id is not null and n_shingles > 0")
    nodes = usable.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    nodes = stored(nodes, "distinct-nodes")

    often = read.where("frequent is not null").groupBy("frequent").agg(F.sum("times").alias("times"))
    often = often.orderBy(F.desc("times"), "frequent").limit(FREQUENT).select("frequent").toPandas()
    frequent = documents.sparkSession.sparkContext.broadcast(np.sort(often.to_numpy(np.int64).ravel().view(np.uint64)))
    held = documents.where("doc_id is not null").select("text")
    prefixes = held.mapInArrow(lambda b: _prefixes(b, shingle_words, share, frequent.value), "token long, node long, n int")
    once = prefixes.repartition("token").groupBy("token", "node").agg(F.first("n").alias("n"))
    # Holders whose sets differ too much in size to be linked, over any others between them, count as holders of different tokens.
    by_size = Window.partitionBy("token").orderBy("n", "node")
    gap = 100 * F.lag("n").over(by_size).cast("long") < share * F.col("n")
    parts = once.withColumn("gap", F.coalesce(gap.cast("int"), F.lit(0))).withColumn("part", F.sum("gap").over(by_size))
    holders = F.count("*").over(Window.partitionBy("token", "part")).alias("holders")
    shared = parts.select(F.xxhash64("token", "part").alias("token"), "node", "n", holders).where("holders > 1")
    shared = stored(shared, "shared")

    partners = shared.select("node").distinct().join(nodes.select("node", "doc_id").hint("merge"), "node")
    texts = documents.join(partners.hint("merge"), "doc_id").dropDuplicates(["node"]).select("node", "text")
    texts = stored(texts, "texts")
    sifting = lambda batches: _other_prefixes(batches, shingle_words, share)
    lists = stored(texts.select("node", "text").mapInArrow(sifting, "node long, n_shingles long, second binary, third binary"), "lists")

    # The node whose sequences most others share is the likeliest to be linked with them.
    some = shared.where(F.pmod("token", F.lit(SAMPLE)) == 0)
    support = some.groupBy("node").agg(F.sum("holders").alias("support"))
    centre = some.join(support, "node").groupBy("token").agg(F.max(F.struct("support", "node")).alias("centre"))
    votes = some.join(centre, "token").groupBy("node", "centre").count()
    first = votes.groupBy("node").agg(F.max_by("centre.node", F.struct("count", "centre")).alias("b"))
    links = stored(_confirmed(first.where("node <> b").select(F.col("node").alias("a"), "b"), lists, texts, shingle_words, share), "links")

    links = stored(links.unionByName(_links_between_groups(shared, links, lists, texts, shingle_words, share)), "links")

    ids = lambda key: nodes.select(F.col("node").alias(key), F.col("doc_id").alias(f"{key}_doc"))
    between = links.join(ids("a"), "a").join(ids("b"), "b").select("a_doc", "b_doc")
    equal = usable.join(nodes.select("node", F.col("doc_id").alias("b_doc")), "node").select(F.col("doc_id").alias("a_doc"), "b_doc")
    found = components(between.unionByName(equal), "a_doc", "b_doc").withColumnRenamed("node", "doc_id")
    return of_doc.join(found, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
