"""Calendar fields and chronological sort keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel day count used when there is no previous order.
NO_PREVIOUS_ORDER_DAYS = 9999

SATURDAY = 5
NULL_DATE_SORT_KEY = 2**31 - 1


def calendar_fields(date_col: str = "order_date") -> dict[str, Column]:
    """Return the month (1-12), weekday (0-6, Monday first) and weekend flag (0 for null dates)."""
    return {
        "order_month": F.month(date_col),
        "order_day_of_week": F.weekday(date_col),
        "is_weekend": F.when(F.weekday(date_col) >= SATURDAY, 1).otherwise(0),
    }


def year_month(date_col: str = "order_date") -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def days_since(start_col: str, end_col: str) -> Column:
    """Return the days between two dates, or ``NO_PREVIOUS_ORDER_DAYS`` if either is null."""
    return F.coalesce(F.datediff(end_col, start_col), F.lit(NO_PREVIOUS_ORDER_DAYS))


def order_sort_keys() -> list[Column]:
    """Return ascending sort keys for orders: date (nulls last), then order ID."""
    return [
        F.coalesce(F.unix_date("order_date"), F.lit(NULL_DATE_SORT_KEY)),
        F.col("order_id"),
    ]
