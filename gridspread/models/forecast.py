"""A day-ahead forecast of hourly prices."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspread.functions.numeric import finite_or_null, rolling_median
from gridspread.functions.times import utc_day
from gridspread.models.training import Cases
from gridspread.operators.prices import hourly_prices
from gridspread.operators.series import same_hour


def forecast_prices(prices: DataFrame) -> DataFrame:
    """Forecast each zone's held-out hours from prices at least a day old, alongside a previous-day baseline.

    A single regression across all zones predicts the correction to the baseline, using day-of-week
    indicators and the baseline's differences from same-hour prices on earlier days.
    """
    price = F.col("actual_price")
    baseline = F.col("baseline_price")
    lookback_window = functools.partial(same_hour, ["zone"])
    reference_prices = {
        "two_days_ago": F.max(price).over(lookback_window(2, 2)),
        "a_week_ago": F.max(price).over(lookback_window(7, 7)),
        "week_median": rolling_median(price, lookback_window(7)),
        "week_mean": F.avg(price).over(lookback_window(7)),
        "month_mean": F.avg(price).over(lookback_window(28)),
    }
    hourly = (
        hourly_prices(prices)
        .withColumnRenamed("mean_price", "actual_price")
        .withColumns(
            {
                "baseline_price": F.max(price).over(lookback_window(1)),
                **reference_prices,
            }
        )
        .filter(baseline.isNotNull())
        .withColumn("correction", price - baseline)
    )
    weekday = F.weekday(utc_day("hour_start"))
    features = {
        **{f"towards_{name}": F.col(name) - baseline for name in reference_prices},
        **{f"weekday_{day}": weekday == day for day in range(1, 7)},
    }
    output_columns = ["zone", "hour_start", "actual_price", "baseline_price"]
    predictions = Cases.split(
        hourly, "hour_start", [*output_columns, "correction"], features
    ).predict_value("correction")
    return predictions.select(
        *output_columns,
        F.coalesce(finite_or_null(baseline + F.col("prediction")), baseline).alias(
            "forecast_price"
        ),
    )
