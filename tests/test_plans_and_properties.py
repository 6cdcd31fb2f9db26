"""Physical-plan checks and properties that must hold for any input partitioning."""

from __future__ import annotations

import random
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regrank.operators.dedup import latest_per_key
from regrank.plans import gold, raw, reports, silver
from regrank.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_typed_and_analytic_plans_have_no_python_and_limit_dedup_before_shuffle(spark, sf001):
    for df in [silver.silver_bank_irregularities(spark, sf001), gold.complaint_ombudsman_risk(spark, sf001),
               raw.bank_irregularity_file_load(spark, sf001, "t"), raw.file_classification(spark, sf001),
               gold.top_irregularities_per_quarter(spark, sf001)]:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
    dedup_plan = _plan(silver.silver_bank_irregularities(spark, sf001))
    assert dedup_plan.count("WindowGroupLimit") >= 1


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    df = raw.failed_requests(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "body" not in plan.split("ReadSchema")[1].split("\n")[0]
    inv = raw.landed_file_inventory(spark, sf001)
    assert "StringEndsWith(path,.csv)" in inv._jdf.queryExecution().executedPlan().toString()


def test_ranks_are_one_to_n_and_join_keeps_rows(spark, sf001):
    ranking = gold.complaint_ranking(spark, sf001)
    groups = {}
    for r in ranking.select("ano", "trimestre", "ranking_periodo").collect():
        groups.setdefault((r.ano, r.trimestre), []).append(r.ranking_periodo)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in groups.values())
    assert gold.complaint_ombudsman_risk(spark, sf001).count() == ranking.count()


def test_irregularity_ranks_move_each_row_once_per_rank(spark):
    # made-up rows; two are equal in every column
    rows = [(2024, 1, "A", "x", 5), (2024, 1, "A", "y", 7), (2024, 1, "B", "x", None), (2024, 1, "B", "y", 7), (2024, 1, "B", "y", 7)]
    typed = spark.createDataFrame(rows, "ano int, trimestre int, instituicao_financeira string, irregularidade string, qtd_procedentes long")
    for c in gold.BANK_IRREGULARITY_RANKING_INPUT:
        if c not in typed.columns:
            typed = typed.withColumn(c, F.lit("1"))
    ranked = gold.rank_bank_irregularities(typed)
    plan = _plan(ranked)
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan
    got = sorted((r.instituicao_financeira, r.irregularidade, r.ranking_dentro_instituicao, r.ranking_dentro_irregularidade)
                 for r in ranked.collect())
    assert got == [("A", "x", 2, 1), ("A", "y", 1, 1), ("B", "x", 3, 2), ("B", "y", 1, 2), ("B", "y", 2, 3)]


def test_results_do_not_depend_on_input_partitioning(spark, odd):
    raw_rows = read_table(spark, odd, "bank_irregularity_rows")
    base = Counter(map(repr, map(tuple, gold.rank_bank_irregularities(
        silver.bank_irregularities_typed(raw_rows)).collect())))
    shuffled = raw_rows.repartition(7, F.rand(3))
    again = Counter(map(repr, map(tuple, gold.rank_bank_irregularities(
        silver.bank_irregularities_typed(shuffled)).collect())))
    assert base == again


def test_approximate_distincts_within_five_percent(spark, sf001):
    typed = silver.silver_bank_irregularities(spark, sf001)
    approx = {(r.ano, r.trimestre): r for r in reports.approx_distincts(typed).collect()}
    exact = typed.groupBy("ano", "trimestre").agg(F.count_distinct("instituicao_financeira").alias("i"),
                                                 F.count_distinct("irregularidade").alias("t"),
                                                 F.count(F.lit(1)).alias("n")).collect()
    for r in exact:
        a = approx[(r.ano, r.trimestre)]
        assert a.linhas == r.n
        assert abs(a.qtd_instituicoes - r.i) <= 0.05 * r.i and abs(a.qtd_tipos - r.t) <= 0.05 * r.t


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from(["2026-01-01", "2026-02-01", "2026-03-01"]),
              st.one_of(st.none(), st.text(alphabet="xy ", max_size=3))),
    min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(min_value=1, max_value=5))
def test_dedup_is_idempotent_and_picks_the_greatest(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, ts string, v string").repartition(parts)
    once = latest_per_key(df, ["k"], ["ts", "v"])
    twice = latest_per_key(once, ["k"], ["ts", "v"])
    got = sorted(map(repr, map(tuple, once.collect())))
    assert got == sorted(map(repr, map(tuple, twice.collect())))
    best = {}
    for k, ts, v in rows:
        rank = (ts, (0, "") if v is None else (1, v))
        if k not in best or rank > best[k][0]:
            best[k] = (rank, (k, ts, v))
    assert got == sorted(repr(t) for _, t in best.values())


def test_random_hot_key_dedup_ships_one_row_per_task(spark):
    rnd = random.Random(1)
    # made-up rows: one key holds most copies
    rows = [("hot" if rnd.random() < 0.8 else f"k{rnd.randint(0, 50)}", f"2026-01-{rnd.randint(10, 28)}", str(i))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, ts string, v string").repartition(6)
    out = latest_per_key(df, ["k"], ["ts", "v"])
    assert out.where(F.col("k") == "hot").count() == 1
    assert "WindowGroupLimit" in _plan(out)


rank_rows = st.lists(st.tuples(st.sampled_from(["g1", "g2", None]), st.one_of(st.none(), st.integers(0, 5)),
                               st.text(alphabet="ab", max_size=2)), min_size=1, max_size=60)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rank_rows)
def test_number_rows_orders_each_group_like_a_sort(spark, rows):
    from regrank.operators.ranking import number_rows
    data = [(g, q, n, i) for i, (g, q, n) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, q int, n string, i int")
    order = [F.col("q").desc_nulls_last(), F.col("n").asc_nulls_first(), F.col("i").asc()]
    got = {r.i: r.rk for r in number_rows(df, ["g"], order, "rk").collect()}
    groups = {}
    for g, q, n, i in data:
        groups.setdefault(g, []).append((g, q, n, i))
    for members in groups.values():
        ordered = sorted(members, key=lambda t: (t[1] is None, -(t[1] or 0), t[2], t[3]))
        assert [got[t[3]] for t in ordered] == list(range(1, len(ordered) + 1))
