"""Business parameters and the evaluation clock.

Every job is evaluated at an explicit point in time (``as_of``) instead of
reading the wall clock, so a rerun over the same tables returns the same
result and a past date never sees later rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The moment the nightly extracts stop; jobs default to it.
DEFAULT_AS_OF = dt.datetime(2025, 6, 30, 23, 59, 59)


@dataclass(frozen=True)
class Thresholds:
    """Business thresholds shared by the cleaning rules and analytics."""

    fraud_threshold: float = 0.7
    high_risk_amount: float = 10000.0
    churn_risk_threshold: float = 0.6


THRESHOLDS = Thresholds()


def as_datetime(as_of: dt.datetime | dt.date | str | None) -> dt.datetime:
    """Normalise an ``as_of`` argument to a naive datetime (read as UTC)."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        return dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        return as_of
    return dt.datetime(as_of.year, as_of.month, as_of.day, 23, 59, 59)
