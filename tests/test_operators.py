"""Next-row lookup and connected components against plain brute-force versions."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.components import _large_star, connected_components, link_through, shared_card_groups
from tillroll.operators.window import with_next_in_order
from tillroll.plans.star import Star


def _rows_with_ties(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        y = rng.choice([2001, 2002, 2003, None])
        d = rng.choice([1, 2, 3, 4, None])
        t = rng.randint(0, 50)
        rows.append((i, y, d, t, rng.choice([t * 10, None])))
    return rows


def test_next_in_order_equals_global_window(spark):
    for seed in range(3):
        df = spark.createDataFrame(_rows_with_ties(seed), "id int, y int, d int, t int, v int")
        # Distinct order keys, so the plain window's answer is fully determined.
        keys = df.dropDuplicates(["y", "d", "t"])
        order = ["y", "d", "t"]
        plain = keys.withColumn(
            "want", F.lead(F.struct(F.col("v").alias("v"))).over(Window.orderBy(*[F.col(c).asc_nulls_last() for c in order]))
        )
        ours = with_next_in_order(keys, order, "v", "got", levels=(2, 1))
        joined = plain.join(ours.select("id", "got"), "id")
        mismatched = joined.filter(~F.col("want").eqNullSafe(F.col("got")))
        assert mismatched.count() == 0
        assert ours.count() == keys.count()


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for user, card in edges:
        a, b = find(("u", user)), find(("c", card))
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for user, _ in edges:
        groups.setdefault(find(("u", user)), set()).add(user)
    return {u: min(members) for members in groups.values() for u in members}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(f"u{rng.randint(0, 60):03d}", f"c{rng.randint(0, 80):03d}") for _ in range(120)]
    # A card shared by a large share of buyers, as a hot key.
    edges += [(f"u{i:03d}", "c_hot") for i in range(0, 60, 3)]
    edges += [(None, "c000"), ("u999", None)]
    df = spark.createDataFrame(edges, "user_uuid string, card_number string")
    links = link_through(df, "user_uuid", "card_number")
    got = {r["id"]: r["component"] for r in connected_components(links).collect()}
    want = _union_find([e for e in edges if e[0] is not None and e[1] is not None])
    assert got == want


def test_a_long_chain_is_one_component(spark):
    ids = list(range(300))
    random.Random(5).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, ids[1:])) + [(1000, 1001), (2000, 2000), (None, 7)], "a long, b long")
    got = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert got == dict.fromkeys(ids, 0) | {1000: 1000, 1001: 1000, 2000: 2000}


def test_joins_of_a_hot_vertex_are_split(spark):
    ids = F.col("id") + 1_000
    links = spark.range(40_000).select(ids.alias("u"), F.when(ids % 2 == 0, 1).otherwise(ids - 1).cast("long").alias("v"))
    lowered = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k) for k in lowered}
    try:
        for k, v in lowered.items():
            spark.conf.set(k, v)
        hung = _large_star(links.repartition(8))
        assert hung.count() == 40_000
        hung.collect()
        assert "skew=true" in hung._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_shared_card_groups_on_tables(spark, small_dir):
    orders = Star.from_sources(spark, small_dir).orders
    edges = [(r[0], r[1]) for r in orders.select("user_uuid", "card_number").dropna().distinct().collect()]
    label = _union_find(edges)
    sizes, cards = {}, {}
    for user, g in label.items():
        sizes[g] = sizes.get(g, 0) + 1
    for user, card in edges:
        cards.setdefault(label[user], set()).add(card)
    want = {u: (g, sizes[g], len(cards[g])) for u, g in label.items() if sizes[g] >= 2}
    got = {r["user_uuid"]: (r["group_id"], r["group_size"], r["cards"]) for r in shared_card_groups(orders).collect()}
    assert got == want
