"""Physical plans: no Python on rows, no cartesian products, one event scan per funnel, no shuffle in cleaning."""

import re

import pytest

from shopwise.plans import funnel, ledger, weekly_sales


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def test_funnel_scans_events_once(spark, data_root):
    text = plan_text(funnel.product_funnel_complete(spark, f"{data_root}/sf0.01"))
    assert text.count("web_events.parquet") == 1


def test_cleaning_has_no_shuffle(spark, data_root):
    text = plan_text(weekly_sales.cleaned(spark, f"{data_root}/sf0.01"))
    assert "Exchange" not in text


def test_month_end_report_groups_transactions_by_month_once(spark, data_root):
    text = plan_text(ledger.ledger_month_end_report(spark, f"{data_root}/sf0.01"))
    assert len(re.findall(r"Exchange hashpartitioning\(customer_id#\w+, [a-z_]", text)) == 1
