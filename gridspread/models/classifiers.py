"""Probabilistic classifiers for market events, scored on held-out days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspread.config import SignalSettings
from gridspread.functions.numeric import false_if_null
from gridspread.functions.times import MINUTE, period_number, utc_day
from gridspread.market import Market
from gridspread.models.training import Cases, time_of_day_features
from gridspread.operators.fundamentals import hourly_generation
from gridspread.operators.prices import hourly_prices
from gridspread.operators.series import same_hour
from gridspread.operators.signals import screen_pairs_by_block
from gridspread.operators.spine import Spine


def score_negative_prices(prices: DataFrame, generation: DataFrame) -> DataFrame:
    """Predict the probability of a negative price for each zone and held-out hour.

    Features are the hour's generation mix, its deviation from the same hour over the past two weeks,
    the prices in those earlier hours, and calendar features. The previous day is excluded because
    the later quarters of its hour are not yet a full day old.
    """
    key_columns = ["zone", "hour_start"]
    lookback_window = same_hour(["zone"], 14, 2)
    hourly = (
        hourly_prices(prices)
        .join(hourly_generation(generation), ["hour_start", "zone"])
        .withColumn("is_negative", F.col("min_price") < 0)
        .withColumns(
            {
                f"usual_{name}": F.avg(F.col(name).cast("double")).over(lookback_window)
                for name in ("wind_solar_share", "total_mw", "min_price", "is_negative")
            }
        )
    )
    features = {
        "wind": F.col("wind_share"),
        "solar": F.col("solar_share"),
        "share_above_usual": F.col("wind_solar_share")
        - F.col("usual_wind_solar_share"),
        "output_above_usual": F.log(F.col("total_mw") / F.col("usual_total_mw")),
        "usual_price": F.asinh(F.col("usual_min_price") / 50),
        "usually_negative": F.col("usual_is_negative"),
        "no_history": F.col("usual_min_price").isNull(),
        "weekend": F.weekday(utc_day("hour_start")) >= 5,
        **time_of_day_features("hour_start"),
    }
    return Cases.split(
        hourly, "hour_start", [*key_columns, "is_negative"], features
    ).predict_probability("is_negative")


def score_signal_persistence(
    prices: DataFrame, market: Market, settings: SignalSettings = SignalSettings()
) -> DataFrame:
    """Predict the probability that each held-out arbitrage candidate persists to the market's next timestamp.

    Features include the candidate's margins over both thresholds, the lagged signal, and whether the
    pair's spread was missing at the previous timestamp.
    """
    spine = Spine(prices, market, settings, lookahead=1)
    window = spine.window("pair_order")
    z = F.col("z_score")

    def lag_column(name: str) -> Column:
        return F.lag(name).over(window)

    signals = screen_pairs_by_block(spine).withColumns(
        {
            "persists": false_if_null(F.lead("arb_candidate").over(window)),
            "previous_spread": lag_column("spread_value"),
            "previous_z": lag_column("z_score"),
            "was_candidate": lag_column("arb_candidate"),
        }
    )
    candidates = spine.settle(
        signals.filter(F.col("arb_candidate") & (F.col("slot") < spine.length - 1))
    )
    features = {
        "z_size": F.abs(z),
        "z_margin": F.log(F.abs(z) - settings.z_threshold + 0.1),
        "spread_margin": F.log1p(F.abs("spread_value") - settings.spread_threshold),
        "widening": z * F.col("spread_value") > 0,
        "earlier_z": F.col("previous_z") * F.signum(z),
        "repeated": F.col("was_candidate"),
        "after_gap": F.col("previous_spread").isNull(),
        "last_quarter": F.pmod(period_number("timestamp", MINUTE), F.lit(60)) >= 45,
        **time_of_day_features("timestamp"),
    }
    output_columns = ["timestamp", "spread_pair", "persists"]
    dataset = Cases.split(
        candidates.join(market.pairs, "pair_order"),
        "timestamp",
        output_columns,
        features,
    )
    return dataset.predict_probability("persists")
