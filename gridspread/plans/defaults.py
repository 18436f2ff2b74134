"""Default parameters and store helpers for the predefined queries."""

from datetime import UTC, datetime
from zoneinfo import ZoneInfo

from gridspread.config import MARKET_TIME_ZONE
from gridspread.sources.archive import Archive
from gridspread.sources.datasets import MarketData
from gridspread.sources.scratch import new_location
from gridspread.sources.store import Store

# Queries never read the system clock, so runs are reproducible. The CLI passes the current time instead.
AS_OF = datetime(2026, 4, 13, 12, tzinfo=UTC)
TRIAL_START = datetime(2026, 4, 1, tzinfo=ZoneInfo(MARKET_TIME_ZONE))
TRIAL_END = datetime(2026, 4, 10, tzinfo=ZoneInfo(MARKET_TIME_ZONE))


def open_store(data: MarketData, location: str | None) -> Store:
    """Open the store at ``location``, or a new one in the shared scratch directory."""
    return Store(data.spark, location or new_location(data.spark, "store"))


def open_store_with_history(data: MarketData, location: str | None) -> Store:
    """Like ``open_store``, but seed a new store with the dataset's price history."""
    history = Archive.of_files(data.spark, data.path_of("prices"))
    return Store(
        data.spark, location or new_location(data.spark, "store"), start_from=history
    )
