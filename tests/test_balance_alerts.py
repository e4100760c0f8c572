"""Alerts must not depend on the order in which lines are delivered, or on restarts."""

import random

import pytest

from rfmkit import jobs
from rfmkit.plans.history_sql import STREAM_NEGATIVE_BALANCE_ALERTS
from rfmkit.sources.ledger import LEDGER_SCHEMA, load_ledger
from rfmkit.streaming.balance_alerts import balance_steps, correct_alerts, first_below_zero
from rfmkit.streaming.ledger_streams import read_stream
from tests.helpers import ledger_rows, ts
from tests.reference import assert_same_rows

LINES = [
    (c, f"i{c}", "2024-01-01 10:00:00", q, p, "A1", "UK", when)
    for c, q, p, when in [
        # Refunded before the purchase is delivered; in order of arrival never below zero.
        (1, 5, "2.00", "2024-01-02 08:00:00"),
        (1, -5, "2.00", "2024-01-02 08:00:00.5"),
        # Below zero on the second day, and lower on the third.
        (2, 1, "4.00", "2024-01-02 09:00:00"),
        (2, -2, "3.00", "2024-01-03 09:00:00"),
        (2, -2, "3.00", "2024-01-04 09:00:00"),
        # Two lines of one step count together.
        (3, -1, "9.00", "2024-01-02 09:00:00"),
        (3, 1, "9.00", "2024-01-02 09:00:00"),
        (4, -1, None, "2024-01-02 09:00:00"),
        (None, -1, "9.00", "2024-01-02 09:00:00"),
    ]
]


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_split_gives_the_same_alerts(spark, scratch_dir, seed):
    lines = random.Random(seed).sample(LINES, len(LINES))
    source, state = f"{scratch_dir}/lines", f"{scratch_dir}/state"
    for part in (lines[:3], lines[3:5], lines[5:]):  # each call restarts from the checkpoint
        ledger_rows(spark, part).repartition(2).write.mode("append").parquet(source)
        found = correct_alerts(read_stream(spark, source, LEDGER_SCHEMA, max_files_per_trigger=1), "late_alerts", state)
    assert [(r[0], r[1], float(r[2])) for r in found.collect()] == [(2, ts("2024-01-03 09:00:00"), -2.0)]


def test_alerts_of_the_stored_ledger(spark, small_dir):
    found = jobs.stream_negative_balance_alerts_late_arrivals(spark, small_dir)
    assert_same_rows(found, small_dir, STREAM_NEGATIVE_BALANCE_ALERTS)


def test_no_python_process_per_customer(spark, small_dir):
    """Histories are walked by Spark's own operators, so very many customers cost no Python call each."""
    steps = balance_steps(load_ledger(spark, small_dir))
    plan = first_below_zero(steps)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Python" not in plan and "Pandas" not in plan
