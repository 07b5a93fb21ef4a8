from __future__ import annotations

from collections import Counter

import pytest

from landsieve.llm.sharding import assign_shards, build_lookup_table


def test_lookup_table_is_balanced_and_order_independent():
    lookup_table = build_lookup_table(range(100))
    assert set(Counter(lookup_table).values()) == {655, 656}
    assert lookup_table == build_lookup_table(reversed(range(100)))


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = build_lookup_table(range(64))
    after = build_lookup_table(set(range(64)) - {17})
    assert sum(old not in (17, new) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "n_shards, n_slots", [(3, 100), (0, 7), (8, 7), (1, 1), (1, 2**31 - 1)]
)
def test_rejects_invalid_shard_or_slot_counts(n_shards, n_slots):
    with pytest.raises(ValueError):
        build_lookup_table(range(n_shards), n_slots)


def test_assign_shards_uses_broadcast_join_without_shuffle_or_python(spark):
    sharded_df = assign_shards(
        spark.range(8000).withColumnRenamed("id", "doc_id"), range(8)
    )
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "RDD" not in plan
    )
    assert all(900 < n < 1100 for _, n in sharded_df.groupBy("shard").count().collect())
