"""Physical plans: filters reach the scan, the latest version is cut map-side, no Python in the core jobs."""

from __future__ import annotations


from ledgerflow.plans.mart import billing_mart
from ledgerflow.plans.refine import refine_transactions
from ledgerflow.session import read_table
from ledgerflow.sources.landing import scan_folder


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_required_columns_are_pushed_to_the_scan(spark, small_dir):
    plan = plan_text(refine_transactions(read_table(spark, small_dir, "stt_staged"), "2025-12-01T18:00:00Z"))
    assert "PushedFilters: [IsNotNull(number), IsNotNull(date), IsNotNull(client_code), IsNotNull(amount)" in plan
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan


def test_mart_cuts_versions_before_the_shuffle(spark, small_dir):
    plan = plan_text(billing_mart(read_table(spark, small_dir, "stt_refined"), "2025-12-01T18:00:00Z"))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("HashAggregate") >= 2


def test_listing_does_not_read_file_bytes(spark, small_dir):
    plan = plan_text(scan_folder(read_table(spark, small_dir, "stt_file")))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "content" not in scan


def test_mart_shares_one_range_exchange_between_window_and_order(spark, small_dir):
    plan = plan_text(billing_mart(read_table(spark, small_dir, "stt_refined"), "2025-12-01T18:00:00Z"))
    assert plan.count("Exchange rangepartitioning") == 1
    assert plan.count("Exchange hashpartitioning") == 2


def test_superseded_versions_shuffle_once(spark, small_dir):
    from ledgerflow.operators.versions import superseded_versions
    plan = plan_text(superseded_versions(read_table(spark, small_dir, "stt_refined")))
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_refine_reads_only_the_columns_it_uses(spark, small_dir):
    plan = plan_text(refine_transactions(read_table(spark, small_dir, "stt_staged"), "2025-12-01T18:00:00Z"))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "note" not in scan and "weight_kg" not in scan and "source_file" in scan
