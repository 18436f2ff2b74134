"""Pairwise comparison of daily prices across all monitored zones, to find candidate pairs to configure."""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspread.functions.arrays import compare_series
from gridspread.functions.times import DAY, period_number
from gridspread.market import Market
from gridspread.operators.prices import filter_finite_prices
from gridspread.sources.schemas import BIGINT, DOUBLE, PRICE, STRING, schema
from gridspread.sources.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MIN_VARIATION = 1e-9
_COMPARISON_SCHEMA = schema(
    zone_a=STRING,
    zone_b=STRING,
    n_days=BIGINT,
    mean_spread=DOUBLE,
    mean_abs_spread=DOUBLE,
    correlation=DOUBLE,
)


def _daily_series(prices: DataFrame) -> DataFrame:
    """Return one row per zone, with parallel arrays of UTC days and daily mean prices."""
    return (
        filter_finite_prices(prices)
        .groupBy("zone", period_number("timestamp", DAY).alias("day"))
        .agg(F.avg(PRICE).alias("price"))
        .groupBy("zone")
        .agg(F.collect_list(F.struct("day", "price")).alias("series"))
        .select(
            "zone",
            F.col("series.day").alias("days"),
            F.col("series.price").alias("prices"),
        )
    )


def _compare_tiles(pdf: pd.DataFrame, same_tile: bool, min_days: int) -> pd.DataFrame:
    """Compare zones pairwise, either within one tile or across two tiles."""
    days, col_indices = np.unique(
        np.concatenate(pdf["days"].to_numpy()), return_inverse=True
    )
    row_indices = np.repeat(np.arange(len(pdf)), pdf["days"].map(len))
    matrix = np.full((len(pdf), len(days)), np.nan)
    matrix[row_indices, col_indices] = np.concatenate(pdf["prices"].to_numpy())

    zones = pdf["zone"].to_numpy()
    tiles = pdf["tile"].to_numpy()
    has_price = ~np.isnan(matrix)
    results = []
    for index, zone in enumerate(zones):
        n_days = (has_price & has_price[index]).sum(axis=1)
        pair_mask = (
            ((tiles != tiles[index]) | same_tile)
            & (zones > zone)
            & (n_days >= min_days)
        )
        stats = compare_series(matrix[index], matrix[pair_mask], _MIN_VARIATION)
        results.append(
            pd.DataFrame(
                dict(
                    zip(
                        _COMPARISON_SCHEMA.names,
                        (zone, zones[pair_mask], n_days[pair_mask], *stats),
                    )
                )
            )
        )
    return pd.concat(results)


def scan_zone_pairs(
    prices: DataFrame, market: Market, min_days: int = 7, tile_zones: int = 128
) -> DataFrame:
    """Compute mean spread, mean absolute spread and correlation for zone pairs with at least ``min_days`` in common.

    Returns one row per pair without materializing a row per pair and day. As in block matrix
    multiplication, zones are hashed into tiles of about ``tile_zones``, and each task compares two tiles.
    """
    series = materialize(
        _daily_series(market.monitored(prices)).where(F.size("days") >= min_days),
        "daily-prices",
    )
    n_tiles = max(1, math.ceil(series.count() / tile_zones))
    configured_pairs = market.pairs.select(
        F.least("zone_a", "zone_b").alias("zone_a"),
        F.greatest("zone_a", "zone_b").alias("zone_b"),
        F.lit(True).alias("is_configured"),
    )
    return (
        series.withColumn("tile", F.pmod(F.xxhash64("zone"), F.lit(n_tiles)))
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1))))
        .withColumns(
            {
                "low_tile": F.least("tile", "other_tile"),
                "high_tile": F.greatest("tile", "other_tile"),
            }
        )
        # The input is small but compute-heavy, so set the partition count explicitly to prevent AQE coalescing.
        .repartition(math.comb(n_tiles + 1, 2), "low_tile", "high_tile")
        .groupBy("low_tile", "high_tile")
        .applyInPandas(
            lambda tiles, pdf: _compare_tiles(pdf, tiles[0] == tiles[1], min_days),
            _COMPARISON_SCHEMA,
        )
        .join(configured_pairs.distinct(), ["zone_a", "zone_b"], "left")
        .fillna({"is_configured": False})
    )
