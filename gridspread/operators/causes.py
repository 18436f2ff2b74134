"""Join spreads with flow, capacity and generation data to identify their likely causes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspread.config import FULL_UTILISATION_THRESHOLD, WIDE_SPREAD_THRESHOLD
from gridspread.functions.labels import pair_name
from gridspread.functions.numeric import false_if_null, safe_ratio, rolling_median
from gridspread.functions.times import hour_start
from gridspread.market import Market
from gridspread.operators.fundamentals import (
    FLOWS,
    LINK,
    hourly_capacity,
    hourly_generation,
    hourly_utilisation,
)
from gridspread.operators.prices import hourly_prices
from gridspread.operators.series import same_hour
from gridspread.operators.spreads import compute_pair_spreads


@dataclass(frozen=True)
class CauseRules:
    """Thresholds for cause attribution. The baseline ("usual") is the same-hour median over the preceding days."""

    wide_spread: float = WIDE_SPREAD_THRESHOLD
    usual_days: int = 14
    reduced_capacity: float = 0.75
    full_utilisation: float = FULL_UTILISATION_THRESHOLD
    oversupply_share_above_usual: float = 0.15
    scarcity_price_multiple: float = 1.5


def _order_by_zone_price(first_col: str, second_col: str) -> tuple[Column, Column]:
    a_is_cheaper = F.col("price_a") < F.col("price_b")
    first = F.col(first_col)
    second = F.col(second_col)
    return F.when(a_is_cheaper, first).otherwise(second), F.when(
        a_is_cheaper, second
    ).otherwise(first)


def _orient_spreads(spreads: DataFrame) -> DataFrame:
    """Select the timestamp, both prices and the link in the expected flow direction, from low to high price."""
    link_cols = dict(zip(LINK, _order_by_zone_price("zone_a", "zone_b")))
    return spreads.withColumns(link_cols).select(
        "timestamp", "price_a", "price_b", *LINK
    )


def _join_hourly_evidence(
    spreads: DataFrame, evidence: DataFrame, *join_keys: str
) -> DataFrame:
    """Left-join ``evidence`` to the spreads on the hour and ``join_keys``."""
    renamed_evidence = evidence.withColumnsRenamed(
        {key: f"found_{key}" for key in join_keys}
    )
    conditions = [
        F.col("hour_start") == hour_start(),
        *(F.col(key) == F.col(f"found_{key}") for key in join_keys),
    ]
    return spreads.join(renamed_evidence, conditions, "left").drop(
        "hour_start", *(f"found_{key}" for key in join_keys)
    )


def _hourly_drivers(market: Market, links: DataFrame, shares: DataFrame) -> DataFrame:
    """Return each side's ``wind_solar_share`` and outgoing link ``utilisation`` per pair and hour."""
    directions = (
        F.struct(
            F.lit(src).alias("side"),
            F.col(f"zone_{src}").alias("zone"),
            F.col(f"zone_{dst}").alias("to_zone"),
        )
        for src, dst in ("ab", "ba")
    )
    sides = market.pairs.select("pair_order", F.inline(F.array(*directions)))
    outgoing_links = links.withColumnRenamed("from_zone", "zone").join(
        sides, ["zone", "to_zone"]
    )
    pivot_exprs = (
        F.max(F.when(F.col("side") == side, F.col(metric))).alias(f"{metric}_{side}")
        for metric in ("utilisation", "wind_solar_share")
        for side in "ab"
    )
    side_metrics = outgoing_links.unionByName(
        shares.join(sides, "zone"), allowMissingColumns=True
    )
    return side_metrics.groupBy("hour_start", "pair_order").agg(*pivot_exprs)


def spread_drivers(
    prices: DataFrame,
    market: Market,
    flows: DataFrame,
    capacity: DataFrame,
    generation: DataFrame,
) -> DataFrame:
    """Return each spread with link utilisation towards the higher-priced zone and both zones' wind and solar shares.

    Hourly metrics are pre-aggregated per pair so that the much larger spreads DataFrame is joined only once.
    """
    drivers = _hourly_drivers(
        market, hourly_utilisation(flows, capacity), hourly_generation(generation)
    )
    export_utilisation = F.when(
        F.col("spread_value") < 0, F.col("utilisation_a")
    ).otherwise(F.col("utilisation_b"))
    return (
        compute_pair_spreads(prices, market)
        .withColumn("hour_start", hour_start())
        .join(drivers, ["hour_start", "pair_order"], "left")
        .withColumn("utilisation", export_utilisation)
        .select(
            "timestamp",
            "spread_pair",
            "spread_value",
            "utilisation",
            "wind_solar_share_a",
            "wind_solar_share_b",
        )
    )


def _link_evidence(
    flows: DataFrame, capacity: DataFrame, baseline_days: int
) -> DataFrame:
    """Return the capacity, baseline capacity and peak-flow ``utilisation`` per link and hour."""
    join_keys = ["hour_start", *LINK]
    grouped_flows = FLOWS.current_by_hour(flows).groupBy(*join_keys)
    return (
        hourly_capacity(capacity)
        .withColumn(
            "usual_capacity_mw",
            rolling_median("capacity_mw", same_hour(LINK, baseline_days)),
        )
        .join(grouped_flows.agg(F.max("flow_mw").alias("peak")), join_keys, "left")
        .withColumn("utilisation", safe_ratio("peak", "capacity_mw"))
    )


def _cause_conditions(rules: CauseRules) -> dict[str, Column]:
    capacity = F.col("capacity_mw")
    high_price = F.col("dear_price")
    baseline = F.col("usual_dear_price")
    excess_share = F.col("wind_solar_share") - F.col("usual_wind_solar_share")
    surplus_with_negative_price = (excess_share > 0) & (
        F.least("price_a", "price_b") < 0
    )
    return {
        "link_reduced": (capacity <= 0)
        | (capacity < F.col("usual_capacity_mw") * rules.reduced_capacity),
        "scarcity": (high_price > F.abs(baseline) * rules.scarcity_price_multiple)
        & (high_price - baseline >= F.abs("spread_value") / 2),
        "oversupply": (excess_share >= rules.oversupply_share_above_usual)
        | surplus_with_negative_price,
        "link_full": F.col("utilisation") >= rules.full_utilisation,
    }


def attribute_causes(
    prices: DataFrame,
    market: Market,
    flows: DataFrame,
    capacity: DataFrame,
    generation: DataFrame,
    rules: CauseRules = CauseRules(),
) -> DataFrame:
    """Return each wide spread with its likely ``cause``, a flag per condition and the supporting metrics.

    Conditions are evaluated from most to least specific, since a link is nearly always
    congested when prices diverge, regardless of the root cause:

    - ``link_reduced``: the link towards the higher-priced zone is unavailable or well below baseline capacity;
    - ``scarcity``: the higher price is far above its zone's baseline, by at least half the spread;
    - ``oversupply``: the lower-priced zone's wind and solar share is well above baseline, or is above
      baseline while its price is negative;
    - ``link_full``: the link's peak flow in the hour is close to its capacity.

    Otherwise the cause is ``no_link_data`` if the link's utilisation is unknown, else ``unexplained``.
    """
    baseline_window = same_hour(["zone"], rules.usual_days)
    exporter_shares = hourly_generation(generation).select(
        F.col("zone").alias("from_zone"),
        "hour_start",
        "wind_solar_share",
        rolling_median("wind_solar_share", baseline_window).alias(
            "usual_wind_solar_share"
        ),
    )
    importer_baselines = hourly_prices(prices).select(
        F.col("zone").alias("to_zone"),
        "hour_start",
        rolling_median("mean_price", baseline_window).alias("usual_dear_price"),
    )
    conditions = _cause_conditions(rules)
    cause = F.coalesce(
        *(F.when(F.col(name), name) for name in conditions),
        F.when(F.col("utilisation").isNull(), "no_link_data").otherwise("unexplained"),
    )
    # Each join shuffles the spreads, so add columns derived from the prices and link afterwards to reduce shuffle size.
    spreads = _orient_spreads(
        compute_pair_spreads(prices, market).filter(
            F.abs("spread_value") > rules.wide_spread
        )
    )
    spreads = _join_hourly_evidence(spreads, importer_baselines, "to_zone")
    spreads = _join_hourly_evidence(
        spreads, _link_evidence(flows, capacity, rules.usual_days), *LINK
    )
    return (
        _join_hourly_evidence(spreads, exporter_shares, "from_zone")
        .withColumns(dict(zip(("zone_a", "zone_b"), _order_by_zone_price(*LINK))))
        .withColumn("spread_pair", pair_name())
        .withColumn("spread_value", F.col("price_a") - F.col("price_b"))
        .withColumn("dear_price", F.greatest("price_a", "price_b"))
        .withColumns(
            {name: false_if_null(condition) for name, condition in conditions.items()}
        )
        .select(
            "timestamp",
            "spread_pair",
            "spread_value",
            F.col("from_zone").alias("cheap_zone"),
            F.col("to_zone").alias("dear_zone"),
            cause.alias("cause"),
            *conditions,
            "utilisation",
            "capacity_mw",
            "usual_capacity_mw",
            "wind_solar_share",
            "usual_wind_solar_share",
            "dear_price",
            "usual_dear_price",
        )
    )
