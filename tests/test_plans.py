"""Physical plans: no single-task stage over customers, no Python in the core jobs, filters at the scan."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame

from rfmkit import jobs
from rfmkit.plans import ledger as ledger_plans
from rfmkit.plans import products, refunds
from rfmkit.sources.ledger import load_ledger
from tests.helpers import ledger_rows, ts

CORE_JOBS = [
    "rfm_profile",
    "customer_segments",
    "mid_tier_split",
    "dormant_high_spenders",
    "basket_by_score",
    "revenue_concentration",
    "spend_quartiles_by_segment",
    "campaign_audience_by_track",
    "customer_activity",
    "estimated_clv",
    "predictive_net_clv",
    "clv_scenario_grid",
    "cancellation_matching",
    "monthly_segment_snapshots",
]


def _plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def recorded_plans(spark, monkeypatch):
    """Plans of the final result and of every eager checkpoint taken while building it."""
    plans: list[str] = []
    frame = type(spark.range(0))  # the session's own subclass has its own checkpoint()
    original = frame.checkpoint

    def recording(self, eager=True):
        plans.append(_plan(self))
        return original(self, eager)

    monkeypatch.setattr(frame, "checkpoint", recording)
    return plans


@pytest.mark.parametrize("name", CORE_JOBS)
def test_no_single_partition_stage_or_python(spark, small_dir, recorded_plans, name):
    df = getattr(jobs, name)(spark, small_dir)
    plans = recorded_plans + [_plan(df)]
    for plan in plans:
        lines = plan.splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                # Only already aggregated rows (one per group, or one per task for a global total) may meet in one task.
                assert "Aggregate(" in lines[i + 1], "\n".join(lines[i : i + 3])
        assert "EvalPython" not in plan and "MapInPandas" not in plan, plan


def test_scoring_reads_the_ledger_once_for_all_metrics(spark, small_dir, recorded_plans):
    jobs.rfm_scores(spark, small_dir)
    assert len(recorded_plans) >= 2
    assert [plan.count("FileScan parquet") for plan in recorded_plans] == [1] + [0] * (len(recorded_plans) - 1)


def test_sales_filter_and_columns_reach_the_scan(spark, small_dir):
    df = jobs.valid_sales(spark, small_dir)
    text = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    pushed = next(line for line in text.splitlines() if line.startswith("PushedFilters:"))
    schema = next(line for line in text.splitlines() if line.startswith("ReadSchema:"))
    for f in ("IsNotNull(customer_id)", "GreaterThan(quantity,0)", "GreaterThan(unit_price,0"):
        assert f in pushed, pushed
    for unused in ("description", "country", "stock_code", "ingested_at", "source_file"):
        assert unused not in schema, schema


def test_library_names_no_data_folder():
    root = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "rfmkit")
    for folder, _, files in os.walk(root):
        for f in files:
            if f.endswith(".py"):
                with open(os.path.join(folder, f), encoding="utf-8") as fh:
                    assert "testdata" not in fh.read(), f


def test_copies_are_sought_in_small_parts(spark, monkeypatch):
    """Parts follow the number of lines, and no task groups lines before copies are together."""
    monkeypatch.setattr(ledger_plans, "LINES_PER_PART", 100)
    ledger = ledger_rows(spark, [(i // 2, "a", "2024-01-01 10:00:00", 1, "1.00") for i in range(1000)])
    for found, lines in ((ledger_plans.copy_counts(ledger), 500), (ledger_plans.dedup_lines(ledger), 500)):
        first_grouping = _plan(found).rindex("HashAggregate")
        assert "Exchange hashpartitioning" in _plan(found)[first_grouping:]
        assert found.rdd.getNumPartitions() == 11
        assert found.count() == lines


def test_invoices_are_brought_together_once_before_they_are_totalled(spark, monkeypatch):
    """One shuffle into parts that follow the number of lines; no task groups a whole file's lines before it."""
    monkeypatch.setattr(ledger_plans, "LINES_PER_PART", 100)
    when = "2024-01-01 10:00:00"
    big = [(i % 7 or None, "big", when, 1, "0.50", f"P{i % 30}") for i in range(600)]
    odd = [(None, None, when, 5, "1.00"), (None, "C1", None, -1, None), (2, "C1", None, -1, None), (1, "", when, 2, "1.00"), (1, "", when, 2, "1.00")]
    found = ledger_plans.invoice_totals(ledger_rows(spark, big + odd))
    plan = _plan(found)
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange") < plan.index("isnotnull(invoice_no")
    assert found.rdd.getNumPartitions() == 7
    assert sorted((r.invoice_no, r.customer_id, r.invoice_ts, r.kind, r.lines, r.units, r.products, str(r.net_amount)) for r in found.collect()) == [
        ("", 1, ts(when), "sale", 2, 4, 1, "4.0000"),
        ("C1", 2, None, "cancellation", 2, -2, 1, "0.0000"),
        ("big", 1, ts(when), "sale", 600, 600, 30, "300.0000"),
    ]


def test_quality_report_groups_lines_only_when_copies_are_together(spark):
    plan = _plan(ledger_plans.quality_report(ledger_rows(spark, [(1, "a", "2024-01-01 10:00:00", 1, "1.00")])))
    by_line = [line for line in plan.splitlines() if "HashAggregate(keys=[customer_id" in line]
    exchange = next(i for i, line in enumerate(plan.splitlines()) if "REPARTITION_BY_NUM" in line)
    assert by_line and all(plan.splitlines().index(line) < exchange for line in by_line)


def test_only_baskets_and_pair_counts_are_shuffled_for_pairs(spark):
    """Frequent products are few and broadcast; the one join that shuffles meets a basket with itself."""
    when = "2024-01-01 10:00:00"
    baskets = {"1": ["a", "C", "é", "a"], "2": ["C", "a", None, "POST"], "3": ["é", "POST"], "4": ["é", "a", "rare"], "5": [None], "": ["C", "é", "Z"], None: ["a", "C"]}
    ledger = ledger_rows(spark, [(1, invoice, when, 1, "1.00", code) for invoice, codes in baskets.items() for code in codes])
    found, invoices = products.frequent_pairs(ledger)
    plan = _plan(found)
    assert (plan.count("SortMergeJoin"), plan.count("BroadcastHashJoin")) == (1, 4)
    assert invoices == 5
    assert sorted((r.code_a, r.code_b, r.pair_invoices, r.n_a, r.n_b) for r in found.collect()) == [("C", "a", 2, 3, 3), ("C", "é", 2, 3, 4), ("a", "é", 2, 3, 4)]


def test_pairs_shuffle_the_ledger_once(spark, small_dir):
    found, _ = products.frequent_pairs(load_ledger(spark, small_dir))
    found.collect()
    final = _plan(found).split("Initial Plan")[0]
    assert final.count("FileScan parquet") == 1 and "ReusedExchange" in final


def test_refund_audit_compares_only_lines_of_returned_products(spark):
    ledger = ledger_rows(spark, [(1, "a", "2024-01-01 10:00:00", 1, "1.00")])
    plan = refunds.refund_loophole_audit(ledger)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    compared = [i for i, line in enumerate(plan) if "Aggregate [" in line and "source_file" in line.split("]")[0]]
    assert compared and any("LeftSemi" in line for line in plan[compared[-1] :])


def test_lines_are_dealt_out_without_being_held_in_memory(spark, monkeypatch):
    """Spark sorts a task's lines in memory when it writes for more parts than this threshold."""
    monkeypatch.setattr(ledger_plans, "LINES_PER_PART", 1)
    ledger = ledger_rows(spark, [(i // 2, "a", "2024-01-01 10:00:00", 1, "1.00") for i in range(500)])
    found = ledger_plans.copy_counts(ledger)
    assert found.rdd.getNumPartitions() <= int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    assert found.count() == 250
