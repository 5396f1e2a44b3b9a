"""Shards of near-equal size from a k-d tree over document metadata.

All documents start in one node. Every level splits each node across the
metadata dimension in which it is widest, at the weighted median: the place
that leaves each side its part of the bytes. Leaves are the shards, so a shard
holds documents of like length, language and source.

Medians come from histograms that Spark sums and refines; no node is ever
gathered in one task, and the driver sees one row for each node. Ties in a
dimension are ordered by the text and then by the id, so a source or a group of
copies with a third of all bytes splits as well as any other, while equal texts
mostly stay together.

Null metadata counts as the smallest value, a null text as no bytes.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import stored

#: Bits for the place in a dimension, then for the text and the id that order its ties.
PLACE, TEXT, ID = 16, 26, 20
#: Bits by which one histogram narrows a median down; it is near enough once the rest weighs this part of its node.
STEP, NEAR_ENOUGH = 12, 0.0005


def document_size(text: str) -> Column:
    """UTF-8 bytes of the text and 16 more for its record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def text_crc32(text: str) -> Column:
    return F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def _number(docs: DataFrame, column: str) -> Column:
    """A column as a number: for texts the first six bytes, in the order of the texts."""
    if docs.schema[column].dataType.typeName() != "string":
        return F.coalesce(F.col(column).cast("double"), F.lit(float("-inf")))
    head = F.substring(F.coalesce(F.col(column), F.lit("")).cast("binary"), 1, 6)
    return F.conv(F.rpad(F.hex(head), 12, "0"), 16, 10).cast("double")


@dataclass(frozen=True)
class ShardTree:
    """A finished tree. It tells the shard of a document from the document alone, so no join has to bring the two together."""

    dimensions: list[str]
    #: Least and greatest finite value of each dimension.
    ranges: list[tuple[float | None, float | None]]
    #: For each level the axis and the cut of its nodes.
    levels: list[tuple[dict[int, int], dict[int, int]]]
    #: The shard of each leaf.
    leaves: dict[int, int]
    rows: int

    @property
    def shards(self) -> int:
        return len(self.leaves)

    def shard(self, docs: DataFrame, id_column: str, text_column: str) -> Column:
        """The shard of each row of ``docs``, the table that the tree was grown from."""
        place = _scaled([_number(docs, d) for d in self.dimensions], self.ranges)
        # Held in a one-element array, so that the text is read once.
        held = F.array(F.struct(place.alias("place"), _tie(text_crc32(text_column), F.col(id_column)).alias("tie")))
        return F.transform(held, lambda h: self.shard_at(h["place"], h["tie"]))[0]

    def shard_at(self, place: Column, tie: Column) -> Column:
        def down(node: Column, level: Column) -> Column:
            at = (node - level["first"]).cast("int")
            cut = F.get(level["cuts"], at)
            key = F.shiftleft(F.get(place, F.get(level["axes"], at)), TEXT + ID) + tie
            return F.when(cut.isNull(), node).otherwise(2 * node + (key >= cut).cast("long"))

        levels = []
        for axes, cuts in self.levels:
            nodes = range(min(cuts), max(cuts) + 1)
            levels.append({"first": nodes[0], "axes": [axes.get(n) for n in nodes], "cuts": [cuts.get(n) for n in nodes]})
        listed = F.from_json(F.lit(json.dumps(levels)), "array<struct<first: long, axes: array<int>, cuts: array<long>>>")
        leaf = F.aggregate(listed, F.lit(1).cast("long"), down)
        return _looked_up(leaf, self.leaves, "long").cast("int")


def with_shards(docs: DataFrame, id_column: str, text_column: str, dimensions: list[str], shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """One row for each document: ``id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, its place in the shard.

    ``dimensions`` are number or text columns of ``docs``. The number of shards is given, or
    follows from ``target_bytes``.
    """
    placed, tree = _grown(docs, id_column, text_column, dimensions, shards, target_bytes)
    sharded = placed.select("id", "size", "text_crc32", tree.shard_at(F.col("place"), F.col("tie")).alias("shard"))
    return _with_slots(sharded, 1 + tree.rows // 500_000)


def shard_tree(docs: DataFrame, id_column: str, text_column: str, dimensions: list[str], shards: int | None = None, target_bytes: int | None = None) -> ShardTree:
    """The tree by which ``with_shards`` deals the documents."""
    return _grown(docs, id_column, text_column, dimensions, shards, target_bytes)[1]


def _tie(crc32: Column, document: Column) -> Column:
    return F.shiftleft(F.shiftright(crc32, 32 - TEXT), ID) + F.pmod(F.xxhash64(document), F.lit(1 << ID))


def _scaled(numbers: list[Column], ranges: list[tuple[float | None, float | None]]) -> Column:
    places = []
    for number, (low, high) in zip(numbers, ranges):
        finite = F.when(number > float("-inf"), number)
        share = (finite - low) / (high - low) if low is not None and high > low else F.lit(0.0)
        places.append(F.coalesce(F.floor(share * ((1 << PLACE) - 1)), F.lit(0)).cast("long"))
    return F.array(*places)


def _grown(
    docs: DataFrame, id_column: str, text_column: str, dimensions: list[str], shards: int | None, target_bytes: int | None
) -> tuple[DataFrame, ShardTree]:
    """The documents as points, and the tree that parts them."""
    points = docs.select(
        F.col(id_column).alias("id"),
        document_size(text_column).alias("size"),
        text_crc32(text_column).alias("text_crc32"),
        F.array(*[_number(docs, d) for d in dimensions]).alias("numbers"),
    )
    points = stored(points, "points")
    numbers = [F.col("numbers")[i] for i in range(len(dimensions))]
    finite = [F.when(x > float("-inf"), x) for x in numbers]
    whole = points.agg(F.count(F.lit(1)), F.sum("size"), *[f(c) for c in finite for f in (F.min, F.max)]).first()
    rows, size, ranges = whole[0], whole[1] or 0, list(zip(whole[2::2], whole[3::2]))
    shards = shards or max(1, round(size / target_bytes))
    placed = points.select("id", "size", "text_crc32", _scaled(numbers, ranges).alias("place"), _tie(F.col("text_crc32"), F.col("id")).alias("tie"))

    nodes = [(1, shards, 0)]
    leaves, levels = {}, []
    moved = placed.select("size", "place", "tie", F.lit(1).cast("long").alias("node"))
    while nodes:
        leaves |= {n: first for n, part, first in nodes if part == 1}
        nodes = [n for n in nodes if n[1] > 1]
        if nodes:
            moved, nodes, level = _split(moved, nodes, len(dimensions))
            levels.append(level)
    return placed, ShardTree(dimensions, ranges, levels, leaves, rows)


def _looked_up(node: Column, values: dict[int, float], kind: str) -> Column:
    """The value of each row's node, null for a node without one.

    Nodes of a level are numbered without gaps, so their values lie in an array by number.
    """
    first = min(values)
    listed = json.dumps([values.get(n) for n in range(first, max(values) + 1)])
    return F.get(F.from_json(F.lit(listed), f"array<{kind}>"), (node - first).cast("int"))


def _split(placed: DataFrame, nodes: list[tuple[int, int, int]], dimensions: int) -> tuple[DataFrame, list[tuple[int, int, int]], tuple[dict, dict]]:
    """Every document moved to a child of its node, the children, and the axis and cut of each node."""
    place = [F.get("place", F.lit(i)) for i in range(dimensions)]
    widths = placed.groupBy("node").agg(*[F.max(x) - F.min(x) for x in place]).collect()
    axis = {r["node"]: int(np.argmax(r[1:])) for r in widths}
    axes = {n: axis.get(n, 0) for n, _, _ in nodes}
    chosen = _looked_up(F.col("node"), axes, "long")
    part = _looked_up(F.col("node"), {n: (leaves // 2) / leaves for n, leaves, _ in nodes}, "double")
    keys = placed.withColumns({"axis": chosen.cast("int"), "part": part})
    keys = stored(keys.withColumn("key", F.shiftleft(F.get("place", "axis"), TEXT + ID) + F.col("tie")), "kd-keys")
    cuts = _weighted_medians(keys.where("axis is not null").select("node", "key", "size", "part"))
    cuts = {n: cuts.get(n, 0) for n, _, _ in nodes}
    cut = _looked_up(F.col("node"), cuts, "long")
    side = F.when(F.col("cut").isNull(), F.col("node")).otherwise(2 * F.col("node") + (F.col("key") >= F.col("cut")).cast("long"))
    moved = keys.withColumn("cut", cut).select("size", "place", "tie", side.alias("node"))
    children = []
    for n, leaves, first in nodes:
        left = leaves // 2
        children += [(2 * n, left, first), (2 * n + 1, leaves - left, first + left)]
    return moved, children, (axes, cuts)


def _weighted_medians(keys: DataFrame) -> dict[int, int]:
    """For each node the key below which ``part`` of its bytes lie."""
    spark = keys.sparkSession
    bits = PLACE + TEXT + ID
    cuts: dict[int, int] = {}
    # What is known of each open median: the high bits of its key, and the bytes below those.
    open_rows = None
    while bits > 0:
        step = min(STEP, bits)
        bits -= step
        if open_rows is None:
            near, below, total = keys, F.lit(0).cast("long"), F.lit(None).cast("long")
        else:
            known = spark.createDataFrame(open_rows, "node long, head long, below long, total long")
            near = keys.join(known, "node").where(F.shiftright("key", bits + step) == F.col("head"))
            below, total = F.col("below"), F.col("total")
        bins = near.groupBy("node", F.shiftright("key", bits).alias("head")).agg(
            F.sum("size").alias("size"), F.first("part").alias("part"), F.first(below).alias("below"), F.first(total).alias("total")
        )
        node = Window.partitionBy("node")
        summed = (
            bins.withColumn("total", F.coalesce("total", F.sum("size").over(node)))
            .withColumn("upto", F.col("below") + F.sum("size").over(node.orderBy("head")))
            .where(F.col("upto") >= F.col("part") * F.col("total"))
        )
        found = summed.groupBy("node").agg(F.min(F.struct("head", "upto", "size", "part", "total")).alias("m")).select("node", "m.*").collect()
        open_rows = []
        for r in found:
            goal = r["part"] * r["total"]
            before = r["upto"] - r["size"]
            cuts[r["node"]] = (r["head"] + int(r["upto"] - goal < goal - before)) << bits
            if r["size"] > NEAR_ENOUGH * r["total"]:
                open_rows.append((r["node"], r["head"], before, r["total"]))
        if not open_rows:
            break
    return cuts


def _with_slots(sharded: DataFrame, parts: int) -> DataFrame:
    """Numbers the documents of each shard without gaps; a shard is numbered in parts, so its size doesn't matter."""
    dealt = sharded.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    counts = dealt.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = counts.select("shard", "part", (F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id"))
    return dealt.withColumn("number", number).join(before, ["shard", "part"]).select(
        "id", "size", "text_crc32", "shard", (F.col("before") + F.col("number") - 1).alias("slot")
    )
