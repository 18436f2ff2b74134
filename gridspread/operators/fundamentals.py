"""Flows, capacity and generation: the physical facts behind the prices."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridspread.config import FULL_UTILISATION_THRESHOLD, WIDE_SPREAD_THRESHOLD
from gridspread.functions.numeric import (
    finite_or_null,
    safe_ratio,
    zero_if_null,
    share_where,
)
from gridspread.functions.times import hour_start, month_start, utc_day
from gridspread.operators.joins import tasks_for
from gridspread.operators.prices import (
    nullify_non_finite_prices,
    hourly_prices,
    filter_finite_prices,
)
from gridspread.sources import schemas
from gridspread.sources.schemas import PRICE

LINK = ("from_zone", "to_zone")
WIND_AND_SOLAR = ("wind", "solar")
TASK_REPORTS = 500_000

# Hourly means of equal prices can differ in their last bits; such a gap is not against the flow.
_ADVERSE_GAP = -0.001
_HIGH_UTILISATION = 0.5


@dataclass(frozen=True)
class Measurement:
    """A dataset of reports that can be revised: the columns naming a series, and the measured value."""

    name: str
    schema: StructType
    series: tuple[str, str]
    value: str

    def current(self, reports: DataFrame) -> DataFrame:
        """Per series and timestamp the report that arrived last, even if its value is null. Runs a job."""
        return self.current_by_hour(reports).drop("hour_start")

    def current_by_hour(self, reports: DataFrame) -> DataFrame:
        """``current`` with its ``hour_start``. Grouping it by zone or link and hour takes no further shuffle.

        Few reports share a key, so merging them while they are read would hold a whole input split in memory.
        They are counted and dealt out first, about ``TASK_REPORTS`` to a task.
        """
        n_tasks = tasks_for(reports, TASK_REPORTS)
        place = (name for name in self.series if name in ("zone", *LINK))
        latest_value = F.max_by(finite_or_null(self.value), "arrival_seq").alias(
            self.value
        )
        return (
            reports.withColumn("hour_start", hour_start())
            .repartition(n_tasks, "hour_start", *place)
            .groupBy("hour_start", "timestamp", *self.series)
            .agg(F.max("arrival_seq").alias("arrival_seq"), latest_value)
        )

    def hourly(self, reports: DataFrame) -> DataFrame:
        """Per series and UTC hour, the mean and the number of its current non-null values."""
        return (
            self.current_by_hour(reports)
            .filter(F.col(self.value).isNotNull())
            .groupBy("hour_start", *self.series)
            .agg(F.count("*").alias("n_values"), F.avg(self.value).alias(self.value))
        )


FLOWS = Measurement("link_flows", schemas.LINK_FLOWS, LINK, "flow_mw")
CAPACITY = Measurement("link_capacity", schemas.LINK_CAPACITY, LINK, "capacity_mw")
GENERATION = Measurement(
    "zone_generation",
    schemas.ZONE_GENERATION,
    ("zone", "production_type"),
    "generation_mw",
)


def hourly_capacity(capacity: DataFrame) -> DataFrame:
    """``(from_zone, to_zone, hour_start, capacity_mw)``. Only a report stamped at an hour's start applies to it."""
    on_the_hour = capacity.filter(F.col("timestamp") == hour_start())
    return CAPACITY.current_by_hour(on_the_hour).select(
        *LINK, "hour_start", "capacity_mw"
    )


def _with_utilisation(flows: DataFrame, capacity: DataFrame) -> DataFrame:
    rated = flows.join(hourly_capacity(capacity), ["hour_start", *LINK], "left")
    return rated.withColumn("utilisation", safe_ratio("flow_mw", "capacity_mw"))


def utilisation(flows: DataFrame, capacity: DataFrame) -> DataFrame:
    """Each flow as a fraction of the same direction's capacity in its hour. It can exceed 1."""
    rated = _with_utilisation(FLOWS.current_by_hour(flows), capacity)
    return rated.select("timestamp", *LINK, "flow_mw", "capacity_mw", "utilisation")


def hourly_utilisation(flows: DataFrame, capacity: DataFrame) -> DataFrame:
    """Each link's mean flow per UTC hour as a fraction of its capacity."""
    return _with_utilisation(FLOWS.hourly(flows), capacity).select(
        *LINK,
        "hour_start",
        F.col("n_values").alias("n_flows"),
        F.col("flow_mw").alias("mean_flow_mw"),
        "capacity_mw",
        "utilisation",
    )


def _non_negative_output() -> Column:
    """Generation with consumption, such as storage being charged, counted as 0."""
    return F.when(F.col("generation_mw") <= 0, 0.0).otherwise(F.col("generation_mw"))


def sum_output(*production_types: str) -> Column:
    """Aggregate: the summed output of these production types."""
    return F.sum(
        F.when(
            F.col("production_type").isin(*production_types), _non_negative_output()
        ).otherwise(0.0)
    )


def generation_mix(generation: DataFrame) -> DataFrame:
    """Each production type's share of its zone's output at each timestamp."""
    total = zero_if_null(
        F.sum(_non_negative_output()).over(Window.partitionBy("timestamp", "zone"))
    )
    mix = (
        GENERATION.current(generation).drop("arrival_seq").withColumn("total_mw", total)
    )
    return mix.withColumn("share", safe_ratio(_non_negative_output(), "total_mw"))


def hourly_generation(generation: DataFrame) -> DataFrame:
    """Per zone and UTC hour with any output: the total, and the shares of wind, of solar and of both."""
    total = F.sum("generation_mw")
    return (
        GENERATION.current_by_hour(generation)
        .filter(F.col("generation_mw") > 0)
        .groupBy("hour_start", "zone")
        .agg(
            total.alias("total_mw"),
            (sum_output("wind") / total).alias("wind_share"),
            (sum_output("solar") / total).alias("solar_share"),
            (sum_output(*WIND_AND_SOLAR) / total).alias("wind_solar_share"),
        )
    )


def _with_price_gap(
    links: DataFrame, prices: DataFrame, time: str, price: str
) -> DataFrame:
    """Keep the link rows with a price at both ends, and add ``gap``: the receiver's minus the sender's."""
    for end in LINK:
        links = links.join(
            prices.select(
                time, F.col("zone").alias(end), F.col(price).alias(f"{end}_price")
            ),
            [time, end],
        )
    return links.withColumn("gap", F.col("to_zone_price") - F.col("from_zone_price"))


def congestion_rent(flows: DataFrame, prices: DataFrame) -> DataFrame:
    """Per link and UTC day: energy carried, its value at the price gap, and energy sent to the cheaper zone."""
    energy = F.col("flow_mw")
    return (
        _with_price_gap(
            FLOWS.hourly(flows), hourly_prices(prices), "hour_start", "mean_price"
        )
        .groupBy(*LINK, utc_day("hour_start").alias("day"))
        .agg(
            F.count("*").alias("n_hours"),
            F.sum(energy).alias("energy_mwh"),
            F.sum(energy * F.col("gap")).alias("rent_eur"),
            F.sum(F.when(F.col("gap") < _ADVERSE_GAP, energy).otherwise(0.0)).alias(
                "adverse_mwh"
            ),
        )
    )


def spread_by_utilisation(
    flows: DataFrame, capacity: DataFrame, prices: DataFrame
) -> DataFrame:
    """How far the prices at a link's ends lie apart while it is idle, lightly used, heavily used or full."""
    load = F.col("utilisation")
    band = (
        F.when(load <= 0, "idle")
        .when(load < _HIGH_UTILISATION, "low")
        .when(load < FULL_UTILISATION_THRESHOLD, "high")
        .otherwise("full")
    )
    return (
        _with_price_gap(
            utilisation(flows, capacity).filter(load.isNotNull()),
            filter_finite_prices(prices),
            "timestamp",
            PRICE,
        )
        .groupBy(*LINK, band.alias("band"))
        .agg(
            F.count("*").alias("n_flows"),
            F.avg("gap").alias("mean_gap"),
            F.max("gap").alias("max_gap"),
            share_where(F.col("gap") == 0).alias("equal_share"),
            share_where(F.abs("gap") > WIDE_SPREAD_THRESHOLD).alias("wide_share"),
        )
    )


def negative_price_oversupply(prices: DataFrame, generation: DataFrame) -> DataFrame:
    """For each zone's months with negative prices, the wind and solar share in those hours and in the others."""
    negative = F.col("min_price") < 0
    share = F.col("wind_solar_share")
    return (
        hourly_prices(prices)
        .join(hourly_generation(generation), ["hour_start", "zone"], "left")
        .groupBy("zone", month_start("hour_start").alias("month_start"))
        .agg(
            F.count("*").alias("n_hours"),
            F.count_if(negative).alias("n_negative_hours"),
            F.min("min_price").alias("min_price"),
            F.avg(F.when(negative, share)).alias("share_when_negative"),
            F.avg(F.when(~negative, share)).alias("share_otherwise"),
        )
        .filter(F.col("n_negative_hours") > 0)
    )


def net_positions(
    flows: DataFrame, generation: DataFrame, prices: DataFrame
) -> DataFrame:
    """Each connected zone's hourly exports, imports and net generation, beside its mean price."""
    key = ["hour_start", "zone"]
    is_export = F.col("end") == 0
    exchanged = (
        FLOWS.hourly(flows)
        .select(
            "hour_start", "flow_mw", F.posexplode(F.array(*LINK)).alias("end", "zone")
        )
        .groupBy(*key)
        .agg(
            F.sum(F.when(is_export, F.col("flow_mw")).otherwise(0.0)).alias(
                "export_mw"
            ),
            F.sum(F.when(~is_export, F.col("flow_mw")).otherwise(0.0)).alias(
                "import_mw"
            ),
        )
        .withColumn("net_export_mw", F.col("export_mw") - F.col("import_mw"))
    )
    generated = (
        GENERATION.hourly(generation)
        .groupBy(*key)
        .agg(F.sum("generation_mw").alias("generation_mw"))
    )
    return (
        exchanged.join(generated, key, "left")
        .join(hourly_prices(prices), key, "left")
        .select(
            "zone",
            "hour_start",
            "export_mw",
            "import_mw",
            "net_export_mw",
            "generation_mw",
            "mean_price",
        )
    )


def intraday_vs_day_ahead(intraday: DataFrame, day_ahead: DataFrame) -> DataFrame:
    """Each intraday price beside the day-ahead price of exactly its timestamp and zone."""
    key = ["timestamp", "zone"]
    return (
        nullify_non_finite_prices(intraday)
        .select(*key, F.col(PRICE).alias("intraday_price"))
        .join(
            nullify_non_finite_prices(day_ahead).select(
                *key, F.col(PRICE).alias("day_ahead_price")
            ),
            key,
            "left",
        )
        .withColumn("difference", F.col("intraday_price") - F.col("day_ahead_price"))
    )
