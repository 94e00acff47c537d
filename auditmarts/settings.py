"""Defaults shared by several reports; every job also accepts them as arguments."""

from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

# Default as-of date for reports, and the start date of their history.
REPORTING_DAY = date(2024, 6, 30)
HISTORY_START = date(2021, 1, 1)

# Time zone that defines the warehouse's calendar days; it observes daylight saving time.
WAREHOUSE_ZONE = "CET"

# Train/test split date: models are trained on earlier data and evaluated on later data.
LEARNING_CUTOFF = date(2024, 1, 1)


def today(time_zone: str = WAREHOUSE_ZONE) -> date:
    return datetime.now(ZoneInfo(time_zone)).date()


def this_hour() -> str:
    """Return the run id for the current UTC hour."""
    return f"{datetime.now(UTC):%Y-%m-%dT%HZ}"
