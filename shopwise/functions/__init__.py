"""Column expressions shared by the jobs: rounding, calendar and labels."""

from shopwise.functions.dates import monday_week_number, month_start, parse_dmy_date, weekday_name
from shopwise.functions.labels import age_band, demographic
from shopwise.functions.numeric import half_even_ratio, rounded_ratio, signed_amount

__all__ = [
    "age_band", "demographic", "half_even_ratio", "monday_week_number", "month_start",
    "parse_dmy_date", "rounded_ratio", "signed_amount", "weekday_name",
]
