"""Column expressions built only from Spark's built-in functions, so they stay
inside whole-stage code generation."""

from tillwise.functions.numbers import coerce_measure, mean_money, round_money, to_money
from tillwise.functions.times import (
    date_key,
    day_of_week,
    days_between,
    micros_between,
    parse_time,
    week_of_year,
    year_month,
    year_month_of_key,
)

__all__ = [
    "coerce_measure",
    "date_key",
    "day_of_week",
    "days_between",
    "mean_money",
    "micros_between",
    "parse_time",
    "round_money",
    "to_money",
    "week_of_year",
    "year_month",
    "year_month_of_key",
]
