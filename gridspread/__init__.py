"""Electricity-market analytics on Spark: price ingestion, cross-border spreads and trading signals."""

from gridspread.config import SignalSettings, ZoneStatsSettings
from gridspread.market import Market
from gridspread.session import build_session
from gridspread.sources.datasets import MarketData
from gridspread.sources.store import Store

__all__ = [
    "Market",
    "MarketData",
    "SignalSettings",
    "Store",
    "ZoneStatsSettings",
    "build_session",
]
