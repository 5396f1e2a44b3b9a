"""Near-duplicate documents by a chosen-path set similarity join.

Two documents are linked when the Jaccard similarity of their word shingles
reaches a threshold; documents linked directly or through others form a group.

1. A pass over the texts keeps a signature of each document: the number of its
   shingles, a fingerprint of the whole set, and the low byte of its minwise
   shingle under each of 128 hash functions. Equal sets become one member from
   here on, so thousands of exact copies cost one.
2. Members walk down several trees. A node picks one signature position, and
   at times a second, so that on average a pair at the threshold stays together
   in one child of every node. Small nodes are compared exhaustively by
   signature. In a large node each member is first compared with a pivot: what
   is clearly close to it hangs on the pivot and leaves the node, the rest goes
   on. Links lost by leaving are bridged, as everything near enough to a
   leaver is near the pivot, too, and was hung on it as well.
3. What hangs together so far (with a wide margin below the threshold) is
   compared on full shingle sets, a cluster at a time; large clusters are dealt
   into blocks, and each pair of blocks is compared on its own.

Trees repeat until a pair at the threshold is missed with a chance below
``1 - recall``; closer pairs are missed far less. No pair of equal sets is ever
formed, and a cluster gives back at most one link for each member and block.

Null and empty texts, and texts without words, have no shingles and stay
alone. A text with fewer words than a shingle is one shingle. Ids name
documents: rows that repeat an id count as parts of one document and all get
its group; a null id gets a null group and is kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.groups import map_whole_groups, runs
from tillroll.llm.words import BETWEEN_SPACES, all_words, mixed, shingles, slices
from tillroll.operators.components import connected_components
from tillroll.session import cut_lineage, limit_text_batches, stored

POSITIONS = 128


@dataclass(frozen=True)
class NearDuplicates:
    """What counts as near, and how the join goes about it."""

    shingle_words: int = 5
    #: Shared shingles as a percentage of all shingles of both, for a link.
    percent: int = 80
    #: Chance that a pair right at the threshold meets in some tree.
    recall: float = 0.9999
    #: Members of a node that are compared exhaustively.
    small_node: int = 512
    #: Members and shingles of a cluster that one task compares.
    block_members: int = 4096
    block_shingles: int = 4_000_000

    @property
    def trees(self) -> int:
        # A pair at the threshold lives through a tree's first levels about every other time.
        return math.ceil(math.log(1 - self.recall) / math.log(0.5))

    @property
    def near(self) -> int:
        """Equal positions that make a cluster: five standard errors below the threshold."""
        p = self.percent / 100
        return math.floor(POSITIONS * (p - 5 * math.sqrt(p * (1 - p) / POSITIONS)))


def near_duplicate_groups(docs: DataFrame, id_column: str, text_column: str, rule: NearDuplicates = NearDuplicates()) -> DataFrame:
    """One row for each row of ``docs``: ``id``, ``n_shingles``, ``component_id`` (smallest id of its group) and ``kept``.

    ``kept`` is true for the document that stands for its group.
    """
    limit_text_batches(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = stored(_sketches(texts, rule), "sketches")
    members = stored(
        sketches.where("n_shingles > 0 and id is not null")
        .groupBy("n_shingles", "print_a", "print_b")
        .agg(F.min("id").alias("id"), F.first("signature").alias("signature")),
        "members",
    )
    clusters = cut_lineage(connected_components(_near_in_trees(members.select("id", "signature"), rule)))
    links = _exact_links(texts, members.select("id", "n_shingles"), clusters, rule)
    groups = connected_components(links)
    named = (
        members.join(groups, "id", "left")
        .select("n_shingles", "print_a", "print_b", F.coalesce("component", "id").alias("component_id"))
    )
    found = sketches.drop("signature").join(named, ["n_shingles", "print_a", "print_b"], "left")
    group = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return found.select("id", "n_shingles", group.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))
    )


def _sketches(texts: DataFrame, rule: NearDuplicates) -> DataFrame:
    size = rule.shingle_words

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, offsets = all_words(part.column("text"), BETWEEN_SPACES)
                sets = [np.unique(shingles(hashes[a:b], size)) for a, b in zip(offsets, offsets[1:])]
                counts = np.array([len(s) for s in sets], np.int64)
                prints, signatures = _set_summaries(np.concatenate(sets), counts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(counts), *map(pa.array, prints), pa.array(list(signatures), pa.binary())],
                    ["id", "n_shingles", "print_a", "print_b", "signature"],
                )

    return texts.mapInArrow(sketch, "id long, n_shingles long, print_a long, print_b long, signature binary")


def _set_summaries(values: np.ndarray, counts: np.ndarray) -> tuple[list[np.ndarray], list[bytes]]:
    """Two 64-bit fingerprints and the signature of each of several sets, given end to end."""
    signatures = np.zeros((len(counts), POSITIONS), np.uint8)
    prints = [np.zeros(len(counts), np.uint64) for _ in range(2)]
    some = np.flatnonzero(counts)
    if len(some):
        starts = (np.cumsum(counts) - counts)[some]
        for k, sums in enumerate(prints):
            sums[some] = np.add.reduceat(mixed(values + np.uint64(k + 1)), starts)
        short = (values >> np.uint64(32)).astype(np.uint32)
        keys = mixed(np.arange(2 * POSITIONS, dtype=np.uint64) + np.uint64(11)).astype(np.uint32)
        for i in range(POSITIONS):
            least = np.minimum.reduceat((short ^ keys[2 * i]) * (keys[2 * i + 1] | np.uint32(1)), starts)
            signatures[some, i] = (mixed(least.astype(np.uint64)) >> np.uint64(56)).astype(np.uint8)
    return [p.view(np.int64) for p in prints], [row.tobytes() for row in signatures]


def _children(nodes: np.ndarray, signatures: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and child nodes: one child for each row, a second for the share of nodes that makes up for losses."""
    rows, made = [], []
    draw = [mixed(nodes ^ np.uint64(k)) for k in (0xA1, 0xB2, 0xC3)]
    for k, here in ((0, np.arange(len(nodes))), (1, np.flatnonzero((draw[2] >> np.uint64(11)) * 2.0**-53 < 100 / percent - 1))):
        position = (draw[k][here] % np.uint64(POSITIONS)).astype(np.int64)
        token = position * 256 + signatures[here, position]
        rows.append(here)
        made.append(mixed(nodes[here] * np.uint64(0x9E3779B97F4A7C15) + token.astype(np.uint64)))
    return np.concatenate(rows), np.concatenate(made)


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    data = np.frombuffer(column.buffers()[2], np.uint8)
    start = np.frombuffer(column.buffers()[1], np.int32)[column.offset]
    return data[start : start + len(column) * POSITIONS].reshape(-1, POSITIONS)


#: Levels of a tree that are walked before its nodes are first looked at.
FIRST_LEVELS = 3


def _near_in_trees(members: DataFrame, rule: NearDuplicates) -> DataFrame:
    """Links (``u``, ``v``) that hang together all members which may be near each other."""
    trees, percent = rule.trees, rule.percent

    def enter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, signatures = batch.column("id").to_numpy(), _matrix(batch.column("signature"))
            for tree in range(trees):
                rows, nodes = np.arange(len(ids)), np.full(len(ids), tree, np.uint64)
                for _ in range(FIRST_LEVELS):
                    kept, nodes = _children(nodes, signatures[rows], percent)
                    rows = rows[kept]
                yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), pa.array(ids[rows])], ["node", "id"])

    found = None
    places = stored(members.mapInArrow(enter, "node long, id long"), "places")
    while True:
        sizes = places.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("pivot")).where("size > 1")
        shared = stored(places.join(sizes, "node").join(members, "id"), "shared-nodes")
        small = map_whole_groups(
            shared.where(F.col("size") <= rule.small_node).select("node", "id", "signature"), "node", _compare_small(rule.near), "u long, v long"
        )
        large = shared.where(F.col("size") > rule.small_node)
        pivots = large.where("id = pivot").select("node", F.col("signature").alias("pivot_signature")).dropDuplicates(["node"])
        passed = stored(large.join(pivots, "node").mapInArrow(_pass_pivot(rule), "u long, v long, node long, id long"), "passed-nodes")
        links = small.unionByName(passed.where("u is not null").select("u", "v"))
        found = links if found is None else found.unionByName(links)
        places = passed.where("node is not null").select("node", "id")
        if places.isEmpty():
            return found


def _compare_small(near: int):
    """For each node: links from every member to the first of those it hangs together with."""

    def compare(table: pa.Table) -> pa.RecordBatch:
        ids, signatures = table.column("id").to_numpy(), _matrix(table.column("signature"))
        bounds = runs(table.column("node").to_numpy())
        sizes = np.diff(bounds)
        firsts = bounds[:-1][sizes == 2]
        same = (signatures[firsts] == signatures[firsts + 1]).sum(1) >= near
        u, v = [ids[firsts[same]]], [ids[firsts[same] + 1]]
        for start, size in zip(bounds[:-1][sizes > 2], sizes[sizes > 2]):
            rest = np.arange(start, start + size)
            while len(rest) > 1:
                front, rest = rest[:1], rest[1:]
                while len(front) and len(rest):
                    close = (signatures[rest] == signatures[front[0]]).sum(1) >= near
                    u.append(ids[rest[close]])
                    v.append(np.full(close.sum(), ids[front[0]]))
                    front, rest = np.concatenate([front[1:], rest[close]]), rest[~close]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(u)), pa.array(np.concatenate(v))], ["u", "v"])

    return compare


def _pass_pivot(rule: NearDuplicates):
    """Hangs on a large node's pivot what is near it; all but the closest go on to the node's children.

    With the distance 1 - similarity, a partner of a leaver is at most the
    leaver's distance and the link's apart from the pivot, so it hangs there, too.
    """
    slack = 5 * math.sqrt(0.25 / POSITIONS)
    link = 1 - rule.percent / 100
    leave = math.ceil(POSITIONS * (1 - link))
    hang = math.floor(POSITIONS * (1 - 2 * link - slack))

    def pass_by(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, pivots = batch.column("id").to_numpy(), batch.column("pivot").to_numpy()
            signatures = _matrix(batch.column("signature"))
            same = (signatures == _matrix(batch.column("pivot_signature"))).sum(1)
            hung, stays = same >= hang, np.flatnonzero((same < leave) & (ids != pivots))
            rows, nodes = _children(batch.column("node").to_numpy().view(np.uint64)[stays], signatures[stays], rule.percent)
            none = lambda n: pa.nulls(n, pa.int64())
            names = ["u", "v", "node", "id"]
            yield pa.RecordBatch.from_arrays([pa.array(ids[hung]), pa.array(pivots[hung]), none(hung.sum()), none(hung.sum())], names)
            yield pa.RecordBatch.from_arrays([none(len(rows)), none(len(rows)), pa.array(nodes.view(np.int64)), pa.array(ids[stays][rows])], names)

    return pass_by


def _exact_links(texts: DataFrame, members: DataFrame, clusters: DataFrame, rule: NearDuplicates) -> DataFrame:
    """Links (``u``, ``v``) confirmed on full sets: each member to the smallest of those it is linked with in its block."""
    placed = clusters.join(members, "id").withColumnRenamed("component", "cluster")
    blocks = F.greatest(F.count(F.lit(1)) / rule.block_members, F.sum("n_shingles") / rule.block_shingles)
    sizes = placed.groupBy("cluster").agg(F.ceil(blocks).cast("int").alias("blocks"), F.count(F.lit(1)).alias("size")).where("size > 1")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_except(F.sequence(F.lit(0), F.col("blocks") - 1), F.array("own")))
    dealt = (
        placed.join(sizes, "cluster")
        .withColumn("own", own)
        .withColumn("other", F.explode(others))
        .select("id", F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other")).alias("block"))
    )
    size, percent = rule.shingle_words, rule.percent

    def compare(table: pa.Table) -> pa.RecordBatch:
        ids = table.column("id").to_numpy()
        hashes, offsets = all_words(table.column("text"), BETWEEN_SPACES)
        bounds = runs(table.column("block").to_numpy())
        u, v = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for a, b in zip(bounds, bounds[1:]):
            sets = [np.unique(shingles(hashes[offsets[i] : offsets[i + 1]], size)) for i in range(a, b)]
            first = linked_sets(ids[a:b], sets, percent)
            moved = first != ids[a:b]
            u.append(ids[a:b][moved])
            v.append(first[moved])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(u)), pa.array(np.concatenate(v))], ["u", "v"])

    # The members of clusters grow with the corpus, so they are not broadcast at any size.
    return map_whole_groups(texts.join(dealt.hint("merge"), "id"), "block", compare, "u long, v long")


def linked_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the smallest id that it reaches through links of at least ``percent`` similarity.

    One set at a time is compared with all others. It is enough to do so for
    sets outside the largest group: a link between two groups always has such an end.
    """
    counts = np.array([len(s) for s in sets])
    filled = np.flatnonzero(counts)
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(counts) - counts
    group, done = np.arange(len(ids)), counts == 0
    mark = np.zeros(len(values), bool)
    while True:
        largest = np.bincount(group).argmax()
        todo = np.flatnonzero(~done & (group != largest))
        if not len(todo):
            break
        one = todo[0]
        done[one] = True
        own = codes[starts[one] : starts[one] + counts[one]]
        mark[own] = True
        both = np.zeros(len(ids), np.int64)
        both[filled] = np.add.reduceat(mark[codes], starts[filled], dtype=np.int64)
        mark[own] = False
        linked = (100 * both >= percent * (counts + counts[one] - both)) & (counts > 0)
        joined = np.unique(group[linked])
        group[np.isin(group, joined)] = joined[0]
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids)
    return least[group]
