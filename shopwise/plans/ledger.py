"""Allocation and ledger jobs over the tables of a folder, each with a DuckDB statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwise.operators import ledger as ops
from shopwise.plans.sqltext import round_sql
from shopwise.sources import read_tables

_OPEN = "DATE '9999-12-31'"

UNIQUE_NODES_SQL = """
SELECT COUNT(DISTINCT node_id) AS node_ids,
       (SELECT COUNT(*) FROM (SELECT DISTINCT region_id, node_id FROM customer_nodes
                              WHERE region_id IS NOT NULL AND node_id IS NOT NULL)) AS region_nodes
FROM customer_nodes"""

NODES_PER_REGION_SQL = """
SELECT r.region_name, COUNT(DISTINCT n.node_id) AS nodes
FROM customer_nodes n JOIN regions r ON n.region_id = r.region_id GROUP BY r.region_name"""

CUSTOMERS_PER_REGION_SQL = """
SELECT r.region_name, COUNT(DISTINCT n.customer_id) AS customers
FROM customer_nodes n JOIN regions r ON n.region_id = r.region_id GROUP BY r.region_name"""

_CLOSED = f"a AS (SELECT DISTINCT * FROM customer_nodes WHERE end_date <> {_OPEN})"

AVG_REALLOCATION_DAYS_SQL = f"""
WITH {_CLOSED}
SELECT {round_sql('SUM(end_date - start_date)', 'COUNT(*)', 2)} AS avg_days FROM a"""

_STAYS = """a AS (SELECT DISTINCT * FROM customer_nodes),
l AS (
  SELECT *, CASE WHEN LAG(region_id) OVER w IS NOT DISTINCT FROM region_id
                  AND LAG(node_id) OVER w IS NOT DISTINCT FROM node_id THEN 0 ELSE 1 END AS brk
  FROM a WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, end_date, region_id, node_id)),
g AS (
  SELECT *, SUM(brk) OVER (PARTITION BY customer_id ORDER BY start_date, end_date, region_id, node_id
                           ROWS UNBOUNDED PRECEDING) AS grp
  FROM l),
s AS (
  SELECT customer_id, MIN(region_id) AS region_id, MIN(node_id) AS node_id,
         MIN(start_date) AS start_date, MAX(end_date) AS end_date, COUNT(*) AS allocations
  FROM g GROUP BY customer_id, grp)"""

CUSTOMER_STAYS_SQL = f"WITH {_STAYS} SELECT * FROM s"

AVG_MERGED_STAY_DAYS_SQL = f"""
WITH {_STAYS}
SELECT {round_sql('SUM(end_date - start_date)', 'COUNT(*)', 2)} AS avg_days FROM s
WHERE end_date <> {_OPEN}"""

REALLOCATION_PERCENTILES_SQL = f"""
WITH {_CLOSED}
SELECT r.region_name,
       round(quantile_cont(a.end_date - a.start_date, 0.5), 2) AS p50,
       round(quantile_cont(a.end_date - a.start_date, 0.8), 2) AS p80,
       round(quantile_cont(a.end_date - a.start_date, 0.95), 2) AS p95
FROM a JOIN regions r ON a.region_id = r.region_id GROUP BY r.region_name"""

NODE_OCCUPANCY_SQL = """
WITH a AS (SELECT DISTINCT * FROM customer_nodes),
me AS (
  SELECT last_day(CAST(unnest(generate_series(
           CAST(date_trunc('month', MIN(start_date)) AS DATE),
           CAST(date_trunc('month', MAX(start_date)) AS DATE), INTERVAL 1 MONTH)) AS DATE)) AS month_end
  FROM a)
SELECT me.month_end, r.region_name, a.node_id, COUNT(DISTINCT a.customer_id) AS customers
FROM me JOIN a ON a.start_date <= me.month_end AND a.end_date >= me.month_end
JOIN regions r ON a.region_id = r.region_id
GROUP BY 1, 2, 3"""

TRANSACTION_SUMMARY_SQL = """
SELECT txn_type, COUNT(*) AS txn_count, CAST(SUM(txn_amount) AS BIGINT) AS total_amount
FROM customer_transactions GROUP BY txn_type"""

AVG_DEPOSITS_SQL = f"""
WITH c AS (SELECT customer_id, COUNT(*) AS n, COALESCE(SUM(txn_amount), 0) AS s
           FROM customer_transactions WHERE txn_type = 'deposit' GROUP BY customer_id)
SELECT {round_sql('SUM(n)', 'COUNT(*)', 2)} AS avg_count,
       {round_sql('SUM(s)', 'COUNT(*)', 2)} AS avg_total FROM c"""

_ACTIVITY = """act AS (
  SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS m,
         COUNT(*) FILTER (WHERE txn_type = 'deposit') AS d,
         COUNT(*) FILTER (WHERE txn_type IN ('purchase', 'withdrawal')) AS o
  FROM customer_transactions GROUP BY 1, 2)"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
WITH {_ACTIVITY}
SELECT m AS month_start, COUNT(*) AS customers FROM act WHERE d >= 2 AND o >= 1 GROUP BY m"""

# Closing balances from a full calendar spine joined to monthly nets: a
# different formulation from the Spark job's gap filling.
_BALANCES = """t AS (
  SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS m,
         CASE WHEN txn_type = 'deposit' THEN 1 ELSE -1 END * COALESCE(txn_amount, 0) AS v
  FROM customer_transactions),
lm AS (SELECT MAX(m) AS last_m FROM t),
f AS (SELECT customer_id, MIN(m) AS first_m FROM t GROUP BY customer_id),
sp AS (
  SELECT customer_id, CAST(unnest(generate_series(first_m, last_m, INTERVAL 1 MONTH)) AS DATE) AS m
  FROM f, lm),
n AS (SELECT customer_id, m, SUM(v) AS net FROM t GROUP BY customer_id, m),
cb AS (
  SELECT sp.customer_id, last_day(sp.m) AS month_end,
         CAST(COALESCE(n.net, 0) AS BIGINT) AS net_change,
         CAST(SUM(COALESCE(n.net, 0)) OVER (PARTITION BY sp.customer_id ORDER BY sp.m) AS BIGINT)
           AS closing_balance
  FROM sp LEFT JOIN n ON sp.customer_id = n.customer_id AND sp.m = n.m)"""

CLOSING_BALANCES_SQL = f"WITH {_BALANCES} SELECT * FROM cb"

_FIRST_TWO = """p AS (
  SELECT customer_id,
         MAX(CASE WHEN rn = 1 THEN closing_balance END) AS b1,
         MAX(CASE WHEN rn = 2 THEN closing_balance END) AS b2
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY month_end) AS rn FROM cb)
  WHERE rn <= 2 GROUP BY customer_id HAVING COUNT(*) = 2)"""


REGION_CASH_FLOW_SQL = """
WITH t AS (SELECT row_number() OVER () AS id, * FROM customer_transactions),
c AS (
  SELECT t.id, n.region_id, row_number() OVER (PARTITION BY t.id ORDER BY n.start_date DESC, n.end_date DESC,
                                               n.region_id DESC) AS place
  FROM t JOIN customer_nodes n ON n.customer_id = t.customer_id AND t.txn_date BETWEEN n.start_date AND n.end_date)
SELECT CAST(date_trunc('month', t.txn_date) AS DATE) AS month_start, c.region_id, r.region_name,
       COUNT(*) AS transactions,
       CAST(COALESCE(SUM(t.txn_amount) FILTER (WHERE txn_type = 'deposit'), 0) AS BIGINT) AS deposits,
       CAST(COALESCE(SUM(t.txn_amount) FILTER (WHERE txn_type = 'purchase'), 0) AS BIGINT) AS purchases,
       CAST(COALESCE(SUM(t.txn_amount) FILTER (WHERE txn_type = 'withdrawal'), 0) AS BIGINT) AS withdrawals
FROM t LEFT JOIN c ON c.id = t.id AND c.place = 1
LEFT JOIN regions r ON r.region_id = c.region_id
GROUP BY 1, 2, 3"""

REGION_MOVES_SQL = """
WITH a AS (SELECT DISTINCT * FROM customer_nodes),
m AS (
  SELECT customer_id, CAST(date_trunc('month', start_date) AS DATE) AS month_start, region_id AS t,
         LAG(region_id) OVER (PARTITION BY customer_id ORDER BY start_date, end_date, region_id, node_id) AS f
  FROM a)
SELECT month_start, m.f AS from_region_id, x.region_name AS from_region, m.t AS to_region_id,
       y.region_name AS to_region, COUNT(DISTINCT customer_id) AS customers
FROM m LEFT JOIN regions x ON x.region_id = m.f LEFT JOIN regions y ON y.region_id = m.t
WHERE m.f <> m.t
GROUP BY 1, 2, 3, 4, 5"""

# Every customer's balance on every calendar day, summed by month.
MONTHLY_BALANCE_STATEMENTS_SQL = """
WITH t AS (
  SELECT customer_id, txn_date AS d,
         SUM(CASE WHEN txn_type = 'deposit' THEN 1 WHEN txn_type IN ('purchase', 'withdrawal') THEN -1 ELSE 0 END
             * COALESCE(txn_amount, 0)) AS v
  FROM customer_transactions GROUP BY 1, 2),
e AS (SELECT last_day(MAX(d)) AS d FROM t),
c AS (
  SELECT customer_id, CAST(unnest(generate_series(date_trunc('month', MIN(t.d)), MIN(e.d), INTERVAL 1 DAY)) AS DATE) AS d
  FROM t, e GROUP BY 1),
b AS (
  SELECT c.customer_id, c.d, COALESCE(t.v, 0) AS v,
         SUM(COALESCE(t.v, 0)) OVER (PARTITION BY c.customer_id ORDER BY c.d) AS b
  FROM c LEFT JOIN t ON t.customer_id = c.customer_id AND t.d = c.d)
SELECT customer_id, CAST(date_trunc('month', d) AS DATE) AS month_start, CAST(arg_min(b - v, d) AS BIGINT) AS opening_balance,
       CAST(arg_max(b, d) AS BIGINT) AS closing_balance, CAST(SUM(b) AS DOUBLE) / COUNT(*) AS average_balance,
       CAST(MIN(b) AS BIGINT) AS lowest_balance, COUNT(*) FILTER (WHERE b < 0) AS overdrawn_days
FROM b GROUP BY 1, 2"""

def _pct(cond: str) -> str:
    return round_sql(f"COUNT(*) FILTER (WHERE {cond})", "COUNT(*)", 2, 100)


BALANCE_TRANSITIONS_SQL = f"""
WITH {_BALANCES}, {_FIRST_TWO}
SELECT COUNT(*) AS customers,
       {_pct('b1 < 0')} AS pct_negative,
       {_pct('b1 > 0')} AS pct_positive,
       {_pct('b1 > 0 AND b2 * 100 > b1 * 105')} AS pct_increase,
       {_pct('b1 > 0 AND b2 * 100 < b1 * 95')} AS pct_reduce,
       {_pct('b1 > 0 AND b2 < 0')} AS pct_to_negative
FROM p"""

LEDGER_MONTH_END_REPORT_SQL = f"""
WITH {_BALANCES}, {_ACTIVITY},
a AS (SELECT last_day(m) AS month_end, COUNT(*) AS active FROM act
      WHERE d >= 2 AND o >= 1 GROUP BY 1)
SELECT cb.month_end, COUNT(*) AS customers, CAST(SUM(closing_balance) AS BIGINT) AS total_balance,
       COUNT(*) FILTER (WHERE closing_balance < 0) AS negative_customers,
       CAST(COALESCE(MAX(a.active), 0) AS BIGINT) AS active_customers
FROM cb LEFT JOIN a ON cb.month_end = a.month_end GROUP BY cb.month_end"""


def unique_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct nodes, as ids and as region-node pairs."""
    (nodes,) = read_tables(spark, folder, "customer_nodes")
    return ops.unique_nodes(nodes)


def nodes_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct nodes per region."""
    nodes, regions = read_tables(spark, folder, "customer_nodes", "regions")
    return ops.nodes_per_region(nodes, regions)


def customers_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers per region."""
    nodes, regions = read_tables(spark, folder, "customer_nodes", "regions")
    return ops.customers_per_region(nodes, regions)


def avg_reallocation_days(spark: SparkSession, folder: str) -> DataFrame:
    """Mean days on a node before reallocation."""
    (nodes,) = read_tables(spark, folder, "customer_nodes")
    return ops.avg_reallocation_days(nodes)


def avg_merged_stay_days(spark: SparkSession, folder: str) -> DataFrame:
    """Mean stay length with same-node runs merged."""
    (nodes,) = read_tables(spark, folder, "customer_nodes")
    return ops.avg_merged_stay_days(nodes)


def customer_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Allocation histories as merged stays."""
    (nodes,) = read_tables(spark, folder, "customer_nodes")
    return ops.customer_stays(nodes)


def reallocation_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact allocation-length percentiles per region."""
    nodes, regions = read_tables(spark, folder, "customer_nodes", "regions")
    return ops.reallocation_percentiles(nodes, regions)


def approx_reallocation_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based allocation-length percentiles per region."""
    nodes, regions = read_tables(spark, folder, "customer_nodes", "regions")
    return ops.approx_reallocation_percentiles(nodes, regions)


def node_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Customers on each region and node at every month end, for capacity planning."""
    nodes, regions = read_tables(spark, folder, "customer_nodes", "regions")
    return ops.node_occupancy(nodes, regions)


def transaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and amounts per transaction type."""
    (txns,) = read_tables(spark, folder, "customer_transactions")
    return ops.transaction_summary(txns)


def avg_deposits(spark: SparkSession, folder: str) -> DataFrame:
    """Mean deposit count and total per depositor."""
    (txns,) = read_tables(spark, folder, "customer_transactions")
    return ops.avg_deposits(txns)


def monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers per month."""
    (txns,) = read_tables(spark, folder, "customer_transactions")
    return ops.monthly_active_customers(txns)


def closing_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Month-end balances per customer, idle months carried."""
    (txns,) = read_tables(spark, folder, "customer_transactions")
    return ops.closing_balances(txns)


def balance_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How balances move from the first month to the second."""
    (txns,) = read_tables(spark, folder, "customer_transactions")
    return ops.balance_transitions(txns)


def ledger_month_end_report(spark: SparkSession, folder: str) -> DataFrame:
    """Month-end report of the whole ledger."""
    (txns,) = read_tables(spark, folder, "customer_transactions")
    return ops.ledger_month_end_report(txns)


def balance_percentiles_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 95th percentile of month-end balances per region and month."""
    txns, nodes, regions = read_tables(spark, folder, "customer_transactions", "customer_nodes", "regions")
    return ops.balance_percentiles_by_region(txns, nodes, regions)


def region_cash_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Money moved per month in the region each customer was allocated to on the day."""
    txns, nodes, regions = read_tables(spark, folder, "customer_transactions", "customer_nodes", "regions")
    return ops.region_cash_flow(txns, nodes, regions)


def region_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who changed region, per month and pair of regions."""
    nodes, regions = read_tables(spark, folder, "customer_nodes", "regions")
    return ops.region_moves(nodes, regions)


def monthly_balance_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's balances and days overdrawn in every month."""
    (txns,) = read_tables(spark, folder, "customer_transactions")
    return ops.monthly_balance_statements(txns)
