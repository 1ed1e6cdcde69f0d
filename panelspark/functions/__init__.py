"""Column-expression building blocks shared by the operators."""
from panelspark.functions.rowwise import (
    EPS,
    div,
    flag,
    nan_to_null,
    row_count,
    row_max,
    row_mean,
    row_min,
    row_product,
    row_sd,
    row_sum,
)
from panelspark.functions.report import round_doubles

__all__ = [
    "EPS",
    "div",
    "flag",
    "nan_to_null",
    "row_count",
    "row_max",
    "row_mean",
    "row_min",
    "row_product",
    "row_sd",
    "row_sum",
    "round_doubles",
]
