"""Column expressions shared by the operators."""

from tallyframe.functions.columns import (
    period_start, ratio, relative_change, round_half_up, season, week_start,
)
