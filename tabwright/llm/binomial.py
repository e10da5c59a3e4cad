"""Exact binomial probabilities and confidence bounds as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    exp,
    greatest,
    lit,
    log,
    log1p,
    sequence,
    struct,
    when,
)

_BISECTION_STEPS = 40


def binomial_cdf(events: Column, trials: Column, rate: Column) -> Column:
    """Return the probability of at most ``events`` in ``trials``, for 0 < rate < 1. Terms are summed in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc.term + log((trials - k + 1) / k * rate / (1 - rate))
        log_total = greatest(acc.total, log_term) + log1p(
            exp(-F.abs(acc.total - log_term))
        )
        return struct(log_term.alias("term"), log_total.alias("total"))

    log_p0 = trials * log1p(-rate)
    counts = array_remove(sequence(lit(0), events.cast("int")), 0)
    return aggregate(
        counts,
        struct(log_p0.alias("term"), log_p0.alias("total")),
        add_term,
        lambda acc: exp(acc.total),
    )


def clopper_pearson_upper_bound(
    events: Column, trials: Column, alpha: Column
) -> Column:
    """Return the Clopper-Pearson upper bound: the rate at which the binomial CDF of ``events`` equals ``alpha``."""

    def bisect_interval(interval: Column, _: Column) -> Column:
        midpoint = (interval.low + interval.high) / 2
        is_below_bound = binomial_cdf(events, trials, midpoint) > alpha
        return when(is_below_bound, interval.withField("low", midpoint)).otherwise(
            interval.withField("high", midpoint)
        )

    unit_interval = struct(lit(0.0).alias("low"), lit(1.0).alias("high"))
    return aggregate(
        sequence(lit(1), lit(_BISECTION_STEPS)),
        unit_interval,
        bisect_interval,
        lambda interval: interval.high,
    )
