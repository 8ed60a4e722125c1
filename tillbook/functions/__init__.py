"""Scalar column functions with the business rules' exact semantics."""

from tillbook.functions.expressions import (
    blank, completed_years, decimal_2, half_up_percent, month_start, size_text,
    whole_positive_int, uniform, random_int,
)

__all__ = ["blank", "completed_years", "decimal_2", "half_up_percent", "month_start",
           "size_text", "whole_positive_int", "uniform", "random_int"]
