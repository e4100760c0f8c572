"""Returns beyond purchases, customer flow and merchandising: reference SQL and hand-worked examples."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from rfmkit import jobs
from rfmkit.plans import customer_flow, merchandising, refunds
from rfmkit.plans import customer_questions_sql as sql
from tests.helpers import ledger_rows
from tests.reference import assert_same_rows

CASES = {
    "refund_loophole_audit": (jobs.refund_loophole_audit, sql.REFUND_LOOPHOLE_AUDIT),
    "customer_base_bridge": (jobs.customer_base_bridge, sql.CUSTOMER_BASE_BRIDGE),
    "second_order_conversion": (jobs.second_order_conversion, sql.SECOND_ORDER_CONVERSION),
    "cross_sell_suggestions": (jobs.cross_sell_suggestions, sql.CROSS_SELL_SUGGESTIONS),
    "heavy_buyer_demand": (jobs.heavy_buyer_demand, sql.HEAVY_BUYER_DEMAND),
    "detach_closed_accounts": (jobs.detach_closed_accounts, sql.DETACHED_LEDGER),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    job, text = CASES[name]
    tables = os.path.join(data_root, folder)
    assert_same_rows(job(spark, tables), tables, text)


def test_returns_are_covered_only_by_earlier_purchases(spark):
    rows = [
        # Bought after the return: two units were missing at the time.
        (1, "a", "2024-01-05 10:00:00", -2, "5.00"),
        (1, "b", "2024-01-06 10:00:00", 9, "5.00"),
        # One instant counts together, and an undated purchase counts from the start.
        (2, "c", "2024-01-05 10:00:00", 3, "5.00"),
        (2, "d", "2024-01-05 10:00:00", -3, "5.00"),
        (3, "e", None, 4, "5.00"),
        (3, "f", "2024-01-05 10:00:00", -4, None),
        # An undated return counts at the end, and a line sent again counts once.
        (4, "g", "2024-01-05 10:00:00", 1, "5.00"),
        (4, "h", None, -3, "5.00"),
        (4, "h", None, -3, "5.00"),
        # Never bought; two days of returns.
        (5, "i", "2024-01-05 10:00:00", -1, "2.50"),
        (5, "j", "2024-02-05 10:00:00", -1, None),
    ]
    found = {r["customer_id"]: tuple(r)[2:] for r in refunds.refund_loophole_audit(ledger_rows(spark, rows)).collect()}
    assert found == {
        1: (9, 2, 2, Decimal("10.0000"), "return beyond purchases"),
        4: (1, 3, 2, Decimal("15.0000"), "return beyond purchases"),
        5: (0, 2, 2, Decimal("2.5000"), "unlinked return"),
    }


def test_bridge_of_a_customer_who_lapses_and_returns(spark):
    rows = [
        (1, "a", "2024-01-01 10:00:00", 1, "10.00"),  # active to 2024-03-31, exactly 90 days
        (1, "b", "2024-06-10 10:00:00", 1, "20.00"),
        (2, "c", "2024-03-20 10:00:00", 1, "5.00"),
        (2, "d", "2024-06-01 10:00:00", 1, "7.00"),
        (None, "e", "2024-07-15 10:00:00", 1, "1.00"),  # the latest line sets the last close
    ]
    rows = customer_flow.customer_base_bridge(ledger_rows(spark, rows)).orderBy("month").collect()
    assert [tuple(r)[1:6] for r in rows] == [(0, 1, 0, 0, 1), (1, 0, 0, 0, 1), (1, 1, 0, 0, 2), (2, 0, 0, 1, 1), (1, 0, 0, 0, 1), (1, 0, 1, 0, 2), (2, 0, 0, 0, 2)]
    assert [r["month"] for r in rows] == [dt.date(2024, m, 1) for m in range(1, 8)]
    assert [int(sum(tuple(r)[6:])) for r in rows] == [10, 0, 5, 0, 0, 27, 0]


def test_second_orders_count_up_to_the_ninetieth_day(spark):
    rows = [
        (1, "a", "2024-01-01 23:59:00", 1, "1.00", "lamp"),
        (1, "b", "2024-03-31 00:01:00", 1, "1.00", "cup"),  # day 90
        (2, "c", "2024-01-01 10:00:00", 1, "1.00", "lamp"),
        (2, "d", "2024-01-01 12:00:00", 1, "1.00", "cup"),  # the same day is no second order
        (2, "e", "2024-04-01 00:01:00", 1, "1.00", "cup"),  # day 91
        (3, "f", "2024-05-01 10:00:00", 1, "1.00", "cup"),  # 90 days before the latest line
        (4, "g", "2024-05-02 10:00:00", 1, "1.00", "cup"),  # too late to count
        (None, "h", "2024-07-30 10:00:00", 1, "1.00", "cup"),
    ]
    found = {tuple(r) for r in customer_flow.second_order_conversion(ledger_rows(spark, rows)).collect()}
    assert found == {("lamp", 2, 1, Decimal("0.500000"), Decimal("1.500000")), ("cup", 2, 0, Decimal(0).quantize(Decimal("0.000000")), Decimal("0.000000"))}


def test_suggestions_are_new_to_the_customer_and_ranked_by_value(spark):
    baskets = [("lamp", "bulb"), ("lamp", "bulb"), ("lamp", "shade"), ("lamp", "shade"), ("cup", "bulb"), ("cup", "bulb")]
    rows = [(9, f"i{i}", "2024-01-01 10:00:00", 1, "1.00", code) for i, pair in enumerate(baskets) for code in pair]
    rows += [(1, "own", "2024-01-01 10:00:00", 1, "1.00", "lamp"), (1, "own2", "2024-01-01 10:00:00", 1, "1.00", "cup")]
    catalogue = [("bulb", True, "3.00"), ("shade", True, "9.00"), ("lamp", True, "20.00"), ("cup", True, "2.00")]
    products = spark.createDataFrame([(c, s, Decimal(p)) for c, s, p in catalogue], "stock_code string, is_stock_item boolean, list_price decimal(18,4)")
    customers = spark.createDataFrame([(1, "Lost", "421"), (9, "Champions", "444")], "customer_id long, tactical_segment string, rfm_score string")
    found = merchandising.cross_sell_suggestions(ledger_rows(spark, rows), products, customers).collect()
    # Of five lamp invoices two have a shade, and of three cup invoices two have a bulb.
    assert [tuple(r) for r in sorted(found, key=lambda r: r["rank"])] == [
        (1, 1, "shade", "lamp", 0.4, Decimal("3.600000")),
        (1, 2, "bulb", "cup", 2 / 3, Decimal("2.000000")),
    ]


@pytest.mark.parametrize("step", ["_withdraw_outputs", "save_table", "_publish_outputs"])
def test_detaching_repairs_a_run_that_stopped(spark, small_dir, monkeypatch, step):
    tables = (jobs.LEDGER_TABLE, jobs.PROFILE_TABLE, jobs.SEGMENT_VIEW, jobs.MID_TIER_TABLE)
    stored = lambda: [sorted(map(str, spark.table(t).collect())) for t in tables]
    jobs.nightly_rebuild(spark, small_dir)
    jobs.detach_closed_accounts(spark, small_dir)
    whole = stored()

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(jobs, step, stop)
        with pytest.raises(InterruptedError):
            jobs.detach_closed_accounts(spark, small_dir)
    jobs.detach_closed_accounts(spark, small_dir)
    assert stored() == whole
