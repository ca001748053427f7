"""Distributed ranking and running sums agree with a sequential pass even
when one group spans many partitions."""

from __future__ import annotations

import random

import pytest

from hydrocast.operators import profiles
from hydrocast.operators.ranking import group_cumsum, group_rank
from hydrocast.tables import read_table


def test_hot_group_rank_and_running_sum(spark):
    rng = random.Random(7)
    # one hot group holding most rows, a few small groups, and a NULL order key
    rows = [("hot", i, rng.random()) for i in rng.sample(range(100_000), 6000)]
    rows += [(f"g{j}", i, float(i)) for j in range(5) for i in range(j + 1)]
    rows.append(("g9", None, 1.5))
    df = spark.createDataFrame(rows, "g string, k long, v double").repartition(8)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        spread = df.repartitionByRange("g", "k").where("g = 'hot'").rdd.mapPartitions(
            lambda it: [sum(1 for _ in it)]).collect()
        assert sum(1 for n in spread if n > 0) > 1
        ranked = group_rank(df, ["g"], ["k"], "rk")
        summed = group_cumsum(ranked, ["g"], ["rk"], "v", "cum").collect()
    finally:
        spark.conf.set(key, before)
    by_group: dict[str, list] = {}
    for r in rows:
        by_group.setdefault(r[0], []).append(r)
    want = {}
    for g, rs in by_group.items():
        rs.sort(key=lambda r: (r[1] is not None, r[1]))
        total = 0.0
        for i, r in enumerate(rs, start=1):
            total += r[2]
            want[(g, r[1])] = (i, total)
    assert len(summed) == len(rows)
    for r in summed:
        rank, cum = want[(r.g, r.k)]
        assert r.rk == rank
        assert r.cum == pytest.approx(cum, rel=1e-12)


def test_a_page_equals_that_page_of_the_whole_ranking(spark, data_dir):
    bins = read_table(spark, f"{data_dir}/odd", "profile_bins")
    ranked = {}
    for r in profiles.select_bins(bins, hi=400).collect():
        ranked.setdefault((r.cruise_id, r.station_id), []).append((r.dbar_bin, r.time_iso, r.filename))
    for page in (1, 3):
        found = {}
        for r in profiles.profile_page(bins, page, hi=400).collect():
            assert r.page == page
            found.setdefault((r.cruise_id, r.station_id), {})[r.row_rank] = (r.dbar_bin, r.time_iso, r.filename)
        first = 15 * (page - 1)
        assert found == {k: dict(enumerate(sorted(v)[first:first + 15], first + 1)) for k, v in ranked.items() if len(v) > first}


def test_a_page_read_stores_nothing_and_sorts_slices_only(spark, data_dir):
    plan = profiles.profile_page(read_table(spark, f"{data_dir}/odd", "profile_bins"), 2)._jdf.queryExecution().executedPlan().toString()
    assert "Scan ExistingRDD" not in plan and "rangepartitioning" not in plan
