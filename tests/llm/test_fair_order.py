"""Test fair scheduling partitioned by slot range against a sequential reference implementation."""

import random

import pytest

from airwarden.llm.fair_order import Tiers, schedule_fair_slots


def compute_reference_order(tiers, n_slots):
    scheduled_counts = {
        (tier, member): 0
        for tier, size in tiers.sizes.items()
        for member in range(size)
    }
    period = sum(tiers.shares[tier] for tier, _ in scheduled_counts)
    for slot in range(n_slots):
        deadline, member_key, release = min(
            (
                -(-(block + 1) * period // tiers.shares[member_key[0]]),
                member_key,
                release,
            )
            for member_key, block in scheduled_counts.items()
            if (release := block * period // tiers.shares[member_key[0]]) <= slot
        )
        yield *member_key, scheduled_counts[member_key], release, deadline, slot
        scheduled_counts[member_key] += 1


@pytest.mark.parametrize("range_slots", [1, 7, 64, 5000])
def test_partitioned_schedule_matches_sequential_reference(spark, range_slots):
    rng = random.Random(range_slots)
    shares = dict(enumerate([1, 2, 3, 400, *rng.sample(range(4, 60), 6)]))
    tiers = Tiers(shares, {tier: rng.choice([1, 1, 2, 5]) for tier in shares})
    n_slots = tiers.period + 50
    actual = schedule_fair_slots(spark, tiers, n_slots, range_slots).collect()
    assert sorted(actual, key=lambda row: row.slot) == list(
        compute_reference_order(tiers, n_slots)
    )
