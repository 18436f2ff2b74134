"""Defaults and tunable settings."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Literal
from zoneinfo import ZoneInfo

# The bidding zones monitored by default, and their pairs in tie-break order.
DEFAULT_ZONES = ("DE_LU", "FR", "NL", "BE", "NO_2")
DEFAULT_PAIRS = (
    ("DE_LU", "FR"),
    ("DE_LU", "NL"),
    ("DE_LU", "BE"),
    ("FR", "BE"),
    ("FR", "NL"),
    ("NO_2", "DE_LU"),
)

# Market time zone, plus the live service's trigger interval and lookback windows.
MARKET_TIME_ZONE = "Europe/Brussels"
HISTORY_START = datetime(2024, 1, 1, tzinfo=ZoneInfo(MARKET_TIME_ZONE))
TICK_INTERVAL = timedelta(minutes=15)
POLL_LOOKBACK = timedelta(hours=2)
REFRESH_LOOKBACK = timedelta(hours=48)

# Thresholds for flagging a wide spread (EUR/MWh) and a fully utilised link (fraction of capacity).
WIDE_SPREAD_THRESHOLD = 20.0
FULL_UTILISATION_THRESHOLD = 0.9


def _require_positive(settings: object, *field_names: str) -> None:
    for name in field_names:
        if getattr(settings, name) < 1:
            raise ValueError(
                f"{name} must be at least 1, got {getattr(settings, name)}"
            )


@dataclass(frozen=True)
class SignalSettings:
    """Thresholds and window sizes for the trading signals.

    Windows are measured in market timestamps, not hours, and include the current one. ``block_rows``
    only controls how a long series is partitioned across tasks; it never affects results.
    """

    spread_threshold: float = WIDE_SPREAD_THRESHOLD
    z_threshold: float = 2.0
    persistence_rows: int = 2
    frame_rows: int = 24
    volatility_rows: int = 24
    spike_rows: int = 24
    spike_multiplier: float = 1.5
    negative_threshold: float = 0.0
    block_rows: int = 1024

    def __post_init__(self) -> None:
        _require_positive(
            self,
            "persistence_rows",
            "frame_rows",
            "volatility_rows",
            "spike_rows",
            "block_rows",
        )

    @property
    def history_rows(self) -> int:
        """Maximum number of preceding timestamps a signal can depend on."""
        return (
            max(
                self.frame_rows + self.persistence_rows - 1,
                self.volatility_rows,
                self.spike_rows,
            )
            - 1
        )


@dataclass(frozen=True)
class ZoneStatsSettings:
    """Calendar settings and window sizes for the per-zone statistics.

    Windows are measured in rows per zone; the defaults cover 4 hours, a day and a week of 15-minute data.
    With ``week_alignment="last_sunday"`` a row reports the week ending on the latest Sunday on or before
    its date; with ``"containing"`` it reports its own week. ``block_rows`` never affects results.
    """

    time_zone: str = "UTC"
    week_alignment: Literal["last_sunday", "containing"] = "last_sunday"
    peak_start_hour: int = 8
    peak_end_hour: int = 20
    momentum_rows: int = 16
    percentile_rows: int = 96
    percentile_min_values: int = 4
    ratio_rows: int = 672
    ratio_min_values: int = 48
    block_rows: int = 16384

    def __post_init__(self) -> None:
        _require_positive(
            self, "momentum_rows", "percentile_rows", "ratio_rows", "block_rows"
        )
        if self.week_alignment not in ("last_sunday", "containing"):
            raise ValueError(f"unknown week_alignment {self.week_alignment!r}")

    @property
    def history_rows(self) -> int:
        """Maximum number of preceding rows per zone a rolling statistic can depend on."""
        return max(self.momentum_rows, self.percentile_rows - 1, self.ratio_rows - 1)
