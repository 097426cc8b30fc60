"""Column expressions and schemas shared by every operator."""

from crease.functions.formulas import (
    DEATH_OVERS,
    MIDDLE_OVERS,
    PHASE_BOUNDS,
    POWERPLAY,
    Z_THRESHOLD,
    is_outlier,
    legal_delivery,
    match_phase,
    overs_notation,
    percentage,
    runs_per_over,
    strike_rate,
    wicket_flag,
    z_score,
    zero_if_null,
)

__all__ = [
    "DEATH_OVERS",
    "MIDDLE_OVERS",
    "PHASE_BOUNDS",
    "POWERPLAY",
    "Z_THRESHOLD",
    "is_outlier",
    "legal_delivery",
    "match_phase",
    "overs_notation",
    "percentage",
    "runs_per_over",
    "strike_rate",
    "wicket_flag",
    "z_score",
    "zero_if_null",
]
