"""Cricket scoring formulas as Spark column expressions.

Every function returns a ``Column`` built from built-in functions, so the
formulas run inside whole-stage code generation on any DataFrame, batch or
streaming. Rates divide first, then scale, then round half up to two decimals;
keeping that order matters at rounding ties. Divisions use ``try_divide`` so an
empty denominator yields NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phase names and the 0-based over at which each later phase starts.
POWERPLAY = "Powerplay"
MIDDLE_OVERS = "Middle Overs"
DEATH_OVERS = "Death Overs"
PHASE_BOUNDS = (6, 16)

# Outlier cut-off on the absolute z-score.
Z_THRESHOLD = 2.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def legal_delivery(wides: str | Column = "extras_wides",
                   no_balls: str | Column = "extras_no_balls") -> Column:
    """1 when the delivery is neither a wide nor a no-ball, else 0.

    A NULL in either input makes the delivery illegal (0), never NULL.
    """
    return F.when((_col(wides) == 0) & (_col(no_balls) == 0), F.lit(1)).otherwise(F.lit(0))


def wicket_flag() -> Column:
    """Wicket flag of a landed event: always 0.

    Landed delivery events carry no dismissal information, so the flag is a
    constant. Dismissals are available only from match documents
    (see ``crease.sources.documents.document_wickets``).
    """
    return F.lit(0)


def match_phase(over: str | Column = "over", bounds: tuple[int, int] = PHASE_BOUNDS) -> Column:
    """Phase of a 0-based over: Powerplay below ``bounds[0]``, Middle Overs
    below ``bounds[1]``, Death Overs otherwise (a NULL over included)."""
    o = _col(over)
    return (
        F.when(o < bounds[0], F.lit(POWERPLAY))
        .when(o < bounds[1], F.lit(MIDDLE_OVERS))
        .otherwise(F.lit(DEATH_OVERS))
    )


def strike_rate(runs: str | Column, balls: str | Column) -> Column:
    """Runs per 100 balls, rounded half up to 2 decimals; NULL without balls."""
    return F.round(F.try_divide(_col(runs), _col(balls)) * F.lit(100.0), 2)


def runs_per_over(runs: str | Column, legal_balls: str | Column) -> Column:
    """Runs per six legal balls (run rate, economy), rounded half up to 2
    decimals; NULL without legal balls."""
    return F.round(F.try_divide(_col(runs), _col(legal_balls)) * F.lit(6.0), 2)


def percentage(part: str | Column, whole: str | Column) -> Column:
    """``part`` as a percentage of ``whole``, rounded half up to 2 decimals."""
    return F.round(F.try_divide(_col(part), _col(whole)) * F.lit(100.0), 2)


def overs_notation(legal_balls: str | Column) -> Column:
    """Cricket overs notation: whole overs, then leftover balls as tenths.

    15 legal balls give 2.3. This is a label, not a quantity: never sum it or
    divide by it.
    """
    n = _col(legal_balls)
    return (F.floor(n / F.lit(6)) + (n % F.lit(6)) / F.lit(10)).cast("double")


def z_score(value: str | Column, mean: str | Column, sd: str | Column) -> Column:
    """Standard score rounded half up to 2 decimals; NULL when ``sd`` is NULL or 0."""
    return F.round(F.try_divide(_col(value) - _col(mean), _col(sd)), 2)


def is_outlier(z: str | Column, threshold: float = Z_THRESHOLD) -> Column:
    """True when ``abs(z) >= threshold``; false (not NULL) when ``z`` is NULL."""
    return F.coalesce(F.abs(_col(z)) >= F.lit(threshold), F.lit(False))


def zero_if_null(c: str | Column) -> Column:
    """``c``, with NULL replaced by 0."""
    return F.coalesce(_col(c), F.lit(0))
