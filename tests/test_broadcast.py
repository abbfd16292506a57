"""Size-checked broadcast: a dimension within its bound is broadcast, one past
it is joined by a shuffle, and the join result is the same either way."""

from __future__ import annotations

import contextlib
import io

from incidentgrid.operators.broadcast import broadcast_if_small, has_at_most


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_has_at_most_counts_exactly_at_the_bound(spark):
    df = spark.range(10)
    assert has_at_most(df, 10)
    assert not has_at_most(df, 9)
    assert has_at_most(spark.range(0), 0)


def test_small_side_broadcast_large_side_shuffled_same_rows(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).selectExpr("id % 7 as k", "id")
        dim = spark.range(7).selectExpr("id as k", "id * 10 as v")

        within = facts.join(broadcast_if_small(dim, max_rows=7), "k", "left")
        past = facts.join(broadcast_if_small(dim, max_rows=6), "k", "left")

        assert "BroadcastHashJoin" in _plan(within)
        assert "BroadcastHashJoin" not in _plan(past)
        assert sorted(within.collect()) == sorted(past.collect())
        assert within.count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
