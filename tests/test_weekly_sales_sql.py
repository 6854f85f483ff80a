"""Weekly sales jobs against independent DuckDB statements."""

import pytest

from shopwise.plans import weekly_sales as ws
from sqlcheck import assert_matches_sql

CASES = [
    (ws.clean_weekly_sales, ws.CLEAN_WEEKLY_SALES_SQL),
    (ws.weekly_sales_preview, ws.WEEKLY_SALES_PREVIEW_SQL),
    (ws.week_days, ws.WEEK_DAYS_SQL),
    (ws.missing_weeks, ws.MISSING_WEEKS_SQL),
    (ws.transactions_by_year, ws.TRANSACTIONS_BY_YEAR_SQL),
    (ws.sales_by_region_month, ws.SALES_BY_REGION_MONTH_SQL),
    (ws.transactions_by_platform, ws.TRANSACTIONS_BY_PLATFORM_SQL),
    (ws.platform_share, ws.PLATFORM_SHARE_SQL),
    (ws.demographic_share, ws.DEMOGRAPHIC_SHARE_SQL),
    (ws.segment_contribution, ws.SEGMENT_CONTRIBUTION_SQL),
    (ws.transaction_size, ws.TRANSACTION_SIZE_SQL),
    (ws.before_after_4w, ws.BEFORE_AFTER_4W_SQL),
    (ws.before_after_12w, ws.BEFORE_AFTER_12W_SQL),
    (ws.prior_years_4w, ws.PRIOR_YEARS_4W_SQL),
    (ws.prior_years_12w, ws.PRIOR_YEARS_12W_SQL),
    (ws.before_after_disjoint, ws.BEFORE_AFTER_DISJOINT_SQL),
    (ws.before_after_by_year, ws.BEFORE_AFTER_BY_YEAR_SQL),
    (ws.before_after_by_dimension, ws.BEFORE_AFTER_BY_DIMENSION_SQL),
    (ws.demographic_share_of_total, ws.DEMOGRAPHIC_SHARE_OF_TOTAL_SQL),
    (ws.platform_totals_by_year, ws.PLATFORM_TOTALS_BY_YEAR_SQL),
    (ws.weekly_sales_yoy, ws.WEEKLY_SALES_YOY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    df = job(spark, path)
    assert df.count() > 0
    assert_matches_sql(df, sql, path)
