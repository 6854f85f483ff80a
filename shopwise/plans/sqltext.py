"""Snippets shared by the DuckDB statements that state each job's result."""

from __future__ import annotations


def round_sql(num: str, den: str, places: int, times: int = 1) -> str:
    """SQL for ``times * num / den`` rounded half away from zero; NULL when den is 0.

    Integer arithmetic on HUGEINT, so no float rounding creeps in.
    """
    n = f"(CAST({num} AS HUGEINT) * {times})"
    d = f"CAST({den} AS HUGEINT)"
    s = 10 ** places
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(sign({n}) * sign({d}) * "
            f"((2 * abs({n}) * {s} + abs({d})) // (2 * abs({d}))) AS DOUBLE) / {s} END)")


def half_even_sql(num: str, den: str) -> str:
    """SQL for ``num / den`` rounded to a whole number, halves to even; NULL when den is 0."""
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    low = f"(abs({n}) // abs({d}))"
    rest = f"(abs({n}) % abs({d}))"
    up = (f"(CASE WHEN 2 * {rest} > abs({d}) OR (2 * {rest} = abs({d}) AND {low} % 2 = 1) "
          f"THEN 1 ELSE 0 END)")
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(sign({n}) * sign({d}) * ({low} + {up}) "
            f"AS DOUBLE) END)")


# Events with their names and page details, as the clickstream jobs see them.
ENRICHED_EVENTS_CTE = """e AS (
  SELECT w.visit_id, w.cookie_id, w.page_id, w.event_type, w.sequence_number, w.event_time,
         i.event_name, p.page_name, p.product_category, p.product_id
  FROM web_events w
  JOIN event_identifier i ON w.event_type = i.event_type
  JOIN page_hierarchy p ON w.page_id = p.page_id)"""

# Visits (non-NULL) that contain a purchase event.
PURCHASING_VISITS_CTE = """b AS (
  SELECT DISTINCT visit_id FROM e WHERE event_name = 'Purchase' AND visit_id IS NOT NULL)"""
