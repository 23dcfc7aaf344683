"""Run parameters shared by every job of one run."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Order statuses that staging keeps; compared exactly (case and white space matter).
VALID_STATUSES = ("delivered", "shipped", "approved")

# Risk categories from most to least severe.
RISK_CATEGORIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW", "VERY_LOW")

DEFAULT_AS_OF = dt.datetime(2024, 1, 1, 0, 0, 0)


@dataclass(frozen=True)
class RunParams:
    """Parameters fixed for a whole run.

    ``as_of`` replaces the wall clock: every "days since" figure is measured
    against it, so a rerun on the same input yields the same tables.
    """

    as_of: dt.datetime = DEFAULT_AS_OF
    valid_statuses: tuple[str, ...] = VALID_STATUSES
    # Customer is active when the last purchase lies at most this many days before as_of.
    active_days: int = 90
    # Number of tiles of each RFM ranking.
    quintiles: int = 5
    # Cap the churn-risk score at 1 (it otherwise grows with inactivity).
    cap_score: bool = False
