"""Operators against brute-force versions."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from regrank.operators.components import connected_components
from regrank.operators.dedup import latest_packed, latest_per_key
from regrank.operators.ranking import number_rows, number_rows_multi, top_n_per_group


def _rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def _hot_frame(spark, n=6000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if rnd.random() < 0.45 else rnd.choice(["a", "b", None])
        q = rnd.choice([None, 0, 1, 1, 2, 3, 50]) if rnd.random() < 0.9 else rnd.randint(0, 10 ** 6)
        rows.append((g, rnd.choice([2023, 2024]), q, f"n{rnd.randint(0, 300)}", i))
    return spark.createDataFrame(rows, "g string, y int, q bigint, name string, id int")


def test_hot_group_numbering_matches_window(spark):
    df = _hot_frame(spark)
    order = [F.col("q").desc_nulls_last(), F.col("name").asc_nulls_first(), F.col("id").asc()]
    ranged = number_rows(df, ["g", "y"], order, "rk")
    plain = df.withColumn("rk", F.row_number().over(Window.partitionBy("g", "y").orderBy(*order)))
    assert _rows(ranged) == _rows(plain)


def test_numbering_without_groups_and_two_orders(spark):
    df = _hot_frame(spark, n=1500, seed=3)
    order_a = [F.col("q").desc_nulls_last(), F.col("id").asc()]
    order_b = [F.col("name").asc_nulls_first(), F.col("id").asc()]
    got = number_rows_multi(df, ["y"], {"a": order_a, "b": order_b})
    want = df.withColumn("a", F.row_number().over(Window.partitionBy("y").orderBy(*order_a))) \
             .withColumn("b", F.row_number().over(Window.partitionBy("y").orderBy(*order_b)))
    assert _rows(got) == _rows(want)
    whole = number_rows(df, [], order_a, "r")
    assert sorted(r.r for r in whole.collect()) == list(range(1, 1501))


def test_top_n_keeps_n_per_group(spark):
    df = _hot_frame(spark, n=800, seed=5)
    top = top_n_per_group(df, ["g"], [F.col("q").desc_nulls_last(), F.col("id").asc()], 10, "r")
    counts = {r.g: r["count"] for r in top.groupBy("g").count().collect()}
    assert all(c == 10 for c in counts.values())


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_key = {}
    for node, key in pairs:
        find(node)
        if key is not None:
            by_key.setdefault(key, []).append(node)
    for nodes in by_key.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    # made-up chain-heavy graph: long chains need several propagation rounds
    pairs = [(f"n{i:03d}", f"k{i // 2}") for i in range(120)] + [(f"n{i:03d}", f"k{(i + 1) // 2}") for i in range(0, 120, 7)]
    pairs += [(f"m{rnd.randint(0, 40)}", f"x{rnd.randint(0, 25)}") for _ in range(80)] + [("lonely", None)]
    df = spark.createDataFrame(pairs, "node string, key string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _union_find(pairs)


def test_packed_rows_keep_the_same_row_as_wide_ones(spark):
    # made up: texts that are prefixes of each other, null, empty or hold the characters used for packing
    texts = [None, "", "a", "ab", "a b", "\0", "\1", "\0\1", "\1\0", "\1\2", "a\0b", "é", "\U0001f600"]
    rows = [(i % 3 if i % 3 else None, f"2024-01-0{1 + i % 2}", a, b, i % 2) for i, (a, b) in enumerate(itertools.product(texts, texts))]
    df = spark.createDataFrame(rows, "k int, at string, a string, b string, n int")
    for part in (df, df.where("a < 'a'"), df.where("a IS NULL"), df.where("b > 'a'"), df.where("length(a) = 2")):
        got = latest_packed(part, ["k"], "at", ["b"])
        assert got.schema == part.schema
        assert sorted(map(repr, got.collect())) == sorted(map(repr, latest_per_key(part, ["k"], ["at", "b"]).collect()))
    every = latest_packed(df, ["k", F.struct("a", "b")], "at", [])
    assert sorted(map(repr, every.collect())) == sorted(map(repr, df.collect()))
