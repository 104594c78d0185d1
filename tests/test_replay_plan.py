"""Request replay uses sort-merge joins to stay distributed, even with small input files."""

from hourcast.plans.baselines.persistence import replay_requests_as_of
from tests.plans import get_plan_text


def test_neither_requested_hours_nor_prices_are_broadcast(spark, odd_dir):
    plan = get_plan_text(replay_requests_as_of(spark, odd_dir)).splitlines()
    joins = [line for line in plan if "Join" in line and "LeftSemi" not in line]
    assert len(joins) == 2 and all("SortMergeJoin" in line for line in joins)
