"""Column expressions shared by the operators; all are built-in Spark SQL."""

from ludostat.functions.numeric import money_double, pct, ratio_round
from ludostat.functions.text import fold_accents, strict_date, trim_spaces

__all__ = ["money_double", "pct", "ratio_round", "fold_accents", "strict_date", "trim_spaces"]
