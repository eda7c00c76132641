"""Column-level functions shared by the jobs.

All of them return Spark ``Column`` expressions, so they stay inside
whole-stage code generation and never move a row into Python.
"""

from aislewise.functions.columns import (
    MONEY,
    day_first_date,
    exact_mean,
    exact_money_sum,
    is_day_first_date,
    net_revenue,
    round_half_up,
    strict_double,
    strict_int,
    strict_long,
    trim_spaces,
    utc_date,
)

__all__ = [
    "MONEY",
    "day_first_date",
    "exact_mean",
    "exact_money_sum",
    "is_day_first_date",
    "net_revenue",
    "round_half_up",
    "strict_double",
    "strict_int",
    "strict_long",
    "trim_spaces",
    "utc_date",
]
