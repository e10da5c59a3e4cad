"""Prediction intervals by split conformal inference (Lei, G'Sell, Rinaldo, Tibshirani and Wasserman, 2018).

The rank of a new row's residual among the calibration residuals is uniformly distributed, so two of their order
statistics bound it with known probability, regardless of the model or error distribution. The order statistics are
computed exactly in a few histogram passes, without sorting a stratum or moving it into a single task.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame

from tabwright.functions import sqltext
from tabwright.operators.bounded import create_small_df
from tabwright.operators.ranking import KeyRankSelector
from tabwright.workspace import materialize

MARGIN_COLUMNS = {
    "calibration_count": "BIGINT",
    "low_margin": "DOUBLE",
    "high_margin": "DOUBLE",
}
# Quantisation step: margins are rounded outwards to multiples of this value.
RESOLUTION = 2.0**-20
# Residuals beyond this many steps are treated as infinite.
_MAX_STEPS = 2**52


def _steps_to_margins(low: int, high: int) -> tuple[float, float]:
    return (
        low * RESOLUTION if low > -_MAX_STEPS else -math.inf,
        (high + 1) * RESOLUTION if high < _MAX_STEPS else math.inf,
    )


def compute_conformal_margins(
    holdout_df: DataFrame, residual: str, stratum: str, coverage: float = 0.9
) -> DataFrame:
    """Compute the offsets that turn a prediction into an interval with ``coverage``, per ``stratum`` (cast to string).

    ``residual`` names the column of label minus prediction; null and NaN rows are dropped. Each tail has a miscoverage
    rate of at most ``(1 - coverage) / 2``. Strata too small to guarantee that (up to 18 rows for 0.9) get null margins.
    """
    if not 0 < coverage < 1:
        raise ValueError("coverage must lie between 0 and 1")
    steps = f"floor(greatest(least({sqltext.name(residual)} / {RESOLUTION!r}D, {_MAX_STEPS}D), -{_MAX_STEPS}D))"
    scored = holdout_df.dropna(subset=[residual])
    keys = materialize(
        scored.selectExpr(
            f"string({sqltext.name(stratum)}) AS stratum", f"{steps} AS key"
        ),
        "residuals",
    )
    selector = KeyRankSelector(keys)
    tail_prob = (1 - Fraction(str(coverage))) / 2
    ranks = {
        group: [k - 1, n - k]
        for group, n in selector.sizes.items()
        if (k := math.floor((n + 1) * tail_prob))
    }
    margins = {
        group: _steps_to_margins(*bounds)
        for group, bounds in selector.keys_at(ranks, ties=True).items()
    }
    rows = (
        (group, size, *margins.get(group, (None, None)))
        for group, size in selector.sizes.items()
    )
    return create_small_df(
        holdout_df.sparkSession, rows, {stratum: "STRING", **MARGIN_COLUMNS}
    )
