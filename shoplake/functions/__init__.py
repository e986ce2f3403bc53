"""Column expressions shared by the models; all are built-in Spark expressions."""

from shoplake.functions.columns import (
    cents_to_dollars,
    days_between,
    ratio,
    seconds_between,
    title_case,
)

__all__ = ["cents_to_dollars", "days_between", "ratio", "seconds_between", "title_case"]
