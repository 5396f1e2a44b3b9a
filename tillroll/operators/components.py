"""Connected components of a graph held as a table of links.

Alternating star contraction: a round first hangs every vertex's larger
neighbours under its smallest neighbour, then does the same with its smaller
ones. Every link moves towards the smallest id of its component, and long
chains shorten geometrically, so the number of rounds grows with the logarithm
of the graph and needs no limit. The rounds end when the links no longer
change; each component is then a star around its smallest id.

A round is two grouped minimums, each joined back to the links. Minimums
combine on each task first, and adaptive execution splits the joins where a vertex
is linked to a large part of all others. The links are checkpointed
every round, which keeps plans short and lets a lost executor cost one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every vertex of ``links``, a table of two id columns of one type.

    ``component`` is the smallest id that the vertex reaches. Links with a null
    end are ignored; a link of a vertex to itself puts it in the result.
    """
    given = cut_lineage(_downward(links.toDF("u", "v").where("u is not null and v is not null")).distinct())
    links = given.where("u <> v")
    before = _fingerprint(links)
    while True:
        links = cut_lineage(_small_star(_large_star(links)).distinct())
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    # A star's centre, and a vertex linked to itself alone, belong to themselves.
    own = links.select(F.col("v").alias("u"), "v").unionByName(given.where("u = v"))
    return links.unionByName(own).groupBy("u").agg(F.min("v").alias("v")).toDF("id", "component")


def link_through(pairs: DataFrame, member: str, group: str) -> DataFrame:
    """Links that join all ``member`` values sharing a ``group``: each one to the group's smallest.

    As many links as there are pairs, however large a group is.
    """
    known = pairs.select(member, group).where(F.col(member).isNotNull() & F.col(group).isNotNull())
    first = known.groupBy(group).agg(F.min(member).alias("_first"))
    return known.join(first, group).select(member, "_first").distinct()


def _downward(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))


def _least_neighbours(links: DataFrame) -> DataFrame:
    """The smallest neighbour ``m`` of each vertex ``u``.

    Spark splits a hot vertex in a join only if both sides are shuffled for that join.
    Grouping by a hash as well keeps the join from reusing this grouping's shuffle.
    """
    return links.groupBy("u", F.xxhash64("u").alias("hash")).agg(F.min("v").alias("m")).drop("hash")


def _large_star(links: DataFrame) -> DataFrame:
    """Hangs each vertex's larger neighbours under the smallest of its neighbourhood."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = _least_neighbours(both).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hangs each vertex and its smaller neighbours under the smallest of them."""
    least = _least_neighbours(links)
    moved = links.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v")))


def _fingerprint(links: DataFrame) -> tuple:
    hashed = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(hashed)).first())


def shared_card_groups(orders: DataFrame) -> DataFrame:
    """Buyers linked, directly or through others, by paying with the same card.

    One row per buyer in a group of two or more: the group's smallest
    ``user_uuid`` as ``group_id``, its number of buyers and of distinct cards.
    """
    pairs = cut_lineage(orders.select("user_uuid", "card_number").dropna().distinct())
    labels = cut_lineage(connected_components(link_through(pairs, "user_uuid", "card_number")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size")).filter(F.col("group_size") >= 2)
    # Every card belongs to one group, that of any of its buyers.
    cards = (
        pairs.groupBy("card_number")
        .agg(F.min("user_uuid").alias("id"))
        .join(labels, "id")
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("cards"))
    )
    return (
        labels.join(sizes, "component")
        .join(cards, "component")
        .select(F.col("id").alias("user_uuid"), F.col("component").alias("group_id"), "group_size", "cards")
    )
