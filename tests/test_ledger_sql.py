"""Allocation and ledger jobs against independent DuckDB statements."""

import pytest

from shopwise.plans import ledger as lg
from sqlcheck import assert_matches_sql

CASES = [
    (lg.unique_nodes, lg.UNIQUE_NODES_SQL),
    (lg.nodes_per_region, lg.NODES_PER_REGION_SQL),
    (lg.customers_per_region, lg.CUSTOMERS_PER_REGION_SQL),
    (lg.avg_reallocation_days, lg.AVG_REALLOCATION_DAYS_SQL),
    (lg.avg_merged_stay_days, lg.AVG_MERGED_STAY_DAYS_SQL),
    (lg.customer_stays, lg.CUSTOMER_STAYS_SQL),
    (lg.reallocation_percentiles, lg.REALLOCATION_PERCENTILES_SQL),
    (lg.node_occupancy, lg.NODE_OCCUPANCY_SQL),
    (lg.transaction_summary, lg.TRANSACTION_SUMMARY_SQL),
    (lg.avg_deposits, lg.AVG_DEPOSITS_SQL),
    (lg.monthly_active_customers, lg.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    (lg.closing_balances, lg.CLOSING_BALANCES_SQL),
    (lg.balance_transitions, lg.BALANCE_TRANSITIONS_SQL),
    (lg.ledger_month_end_report, lg.LEDGER_MONTH_END_REPORT_SQL),
    (lg.region_cash_flow, lg.REGION_CASH_FLOW_SQL),
    (lg.region_moves, lg.REGION_MOVES_SQL),
    (lg.monthly_balance_statements, lg.MONTHLY_BALANCE_STATEMENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    df = job(spark, path)
    assert df.count() > 0
    assert_matches_sql(df, sql, path)
