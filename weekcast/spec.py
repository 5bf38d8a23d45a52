"""Column roles, calendar and default settings shared by every operator."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Covariates delivered per store-week, in the order the reports use.
COVARIATES = (
    "Temperature",
    "Fuel_Price",
    "MarkDown1",
    "MarkDown2",
    "MarkDown3",
    "MarkDown4",
    "MarkDown5",
    "CPI",
    "Unemployment",
)
MARKDOWNS = ("MarkDown1", "MarkDown2", "MarkDown3", "MarkDown4", "MarkDown5")

# ISO weeks that hold a holiday.
HOLIDAY_WEEKS = (6, 36, 47, 52)

# Store-week columns used as model inputs: the target, the covariates and the holiday flag.
SERIES_COLUMNS = ("Weekly_Sales",) + COVARIATES + ("IsHoliday",)
# The same plus the two store attributes, as used by the correlation and constant-column reports.
STORE_WEEK_COLUMNS = SERIES_COLUMNS + ("Size", "Size_Type")

PANEL_COLUMNS = (
    "Date",
    "key_Store_Dept",
    "Store",
    "Dept",
    "Weekly_Sales",
) + COVARIATES + ("IsHoliday", "Size", "Size_Type")

LEVEL_TOTAL = "Total"
LEVEL_STORE = "Total/Store"
LEVEL_LEAF = "Total/Store/key_Store_Dept"
LEVELS = (LEVEL_TOTAL, LEVEL_STORE, LEVEL_LEAF)


@dataclass(frozen=True)
class ForecastSpec:
    """Settings of one forecasting run."""

    backtest_origin: dt.date = dt.date(2023, 12, 29)
    future_origin: dt.date = dt.date(2024, 2, 23)
    horizon: int = 8
    season_length: int = 52
    n_lags: int = 8
    corr_floor: float = 0.3
    corr_ceiling: float = 0.9
    n_candidates: int = 50
    n_folds: int = 5
    seed: int = 42
    lower_quantile: float = 0.2
    upper_quantile: float = 0.8
    accuracy_floor: float = 0.90
    eligibility_weeks: int = 8
    eligibility_min_rows: int = 8
    learners: tuple = field(default=("LGBM",))


DEFAULT_SPEC = ForecastSpec()


def as_date(value) -> dt.date:
    """Accept a date or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def require_friday(origin) -> dt.date:
    """Weeks end on a Friday; an origin on any other day is refused."""
    d = as_date(origin)
    if d.weekday() != 4:
        raise ValueError(f"origin {d.isoformat()} is not a Friday")
    return d
