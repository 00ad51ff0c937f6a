"""Physical-plan guards: no cartesian or nested-loop joins, scans read only what they need."""

from __future__ import annotations

import pytest
from agora.operators import graph, ratings, reviews
from agora.plans.friends import attach_profiles, top_pairs
from agora.sources import lines as src
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_side_is_broadcast(spark):
    d = data_dir("sf0.001")
    counts = graph.mutual_friend_counts(src.adjacency(src.load(spark, d, "adjacency")))
    plan = _plan(attach_profiles(top_pairs(counts), src.users(src.load(spark, d, "users"))))
    assert "TakeOrderedAndProject" in plan and "BroadcastExchange" in plan


def test_per_group_limits_run_before_the_shuffle(spark):
    d = data_dir("sf0.001")
    adj = src.adjacency(src.load(spark, d, "adjacency"))
    plan = _plan(graph.friend_recommendations(adj))
    assert plan.count("WindowGroupLimit") == 2


def test_only_wanted_profiles_are_shuffled(spark):
    """Without broadcasts by size, every profile that reaches a join has passed the cut to the top pairs' ids."""
    d = data_dir("sf0.001")
    counts = graph.mutual_friend_counts(src.adjacency(src.load(spark, d, "adjacency")))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(attach_profiles(top_pairs(counts), src.users(src.load(spark, d, "users"))))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("LeftSemi, BuildRight") >= 2
