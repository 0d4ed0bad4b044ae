"""Numeric expressions shared by features and metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log1p,
    nanvl,
    rint,
    when,
)


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def double_or_zero(name: str) -> Column:
    """Cast a numeric column to double, replacing null and NaN with 0."""
    return zero_if_null(nanvl(col(name).try_cast("double"), lit(0.0)))


def complexity_score(
    changed_lines: Column | str, changed_files: Column | str
) -> Column:
    """Compute ``ln(1 + changed_lines) * ln(1 + changed_files)``."""
    return log1p(changed_lines) * log1p(changed_files)


def round_for_ranking(value: Column) -> Column:
    """Round to nine decimal places so that floating-point noise does not break ties."""
    return rint(value * 1e9) / 1e9


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def log_loss(log_odds: Column, label: Column) -> Column:
    """Compute the log loss (natural log) for a 0/1 label. Numerically stable for extreme log-odds."""
    return (
        greatest(log_odds, lit(0.0)) - log_odds * label + log1p(exp(-F.abs(log_odds)))
    )


def polarity(negative: Column, neutral: Column, positive: Column) -> Column:
    """Apply softmax to three logits and return P(positive) - P(negative), in [-1, 1]."""
    max_logit = greatest(negative, neutral, positive)
    exp_negative, exp_neutral, exp_positive = (
        exp(logit - max_logit) for logit in (negative, neutral, positive)
    )
    return (exp_positive - exp_negative) / (exp_positive + exp_negative + exp_neutral)
