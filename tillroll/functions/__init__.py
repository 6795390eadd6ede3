"""Column expressions shared by the operators; all are built-in Spark functions."""

from tillroll.functions.columns import as_double, full_name, money, percent_label, ratio

__all__ = ["as_double", "full_name", "money", "percent_label", "ratio"]
