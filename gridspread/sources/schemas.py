"""Schema definitions for the input datasets and the core tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()

PRICE = "price_eur_mwh"


def schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(base: StructType, **columns: DataType) -> StructType:
    return StructType([*base, *schema(**columns)])


ZONES = schema(zone=STRING, country=STRING, market_area=STRING)
ZONE_PAIRS = schema(pair_order=BIGINT, zone_a=STRING, zone_b=STRING)
PRICES = schema(timestamp=TIMESTAMP, zone=STRING, price_eur_mwh=DOUBLE)
PRICE_FEED = schema(
    arrival_seq=BIGINT,
    request_id=BIGINT,
    received_at=TIMESTAMP,
    zone=STRING,
    delivery_start=STRING,
    price=STRING,
)
FEED_REQUESTS = schema(
    request_id=BIGINT,
    zone=STRING,
    load_kind=STRING,
    range_start=TIMESTAMP,
    range_end=TIMESTAMP,
    requested_at=TIMESTAMP,
    error_text=STRING,
)

_REPORT_BASE = schema(arrival_seq=BIGINT, timestamp=TIMESTAMP)
INTRADAY_PRICES = extend_schema(_REPORT_BASE, zone=STRING, price_eur_mwh=DOUBLE)
LINK_FLOWS = extend_schema(
    _REPORT_BASE, from_zone=STRING, to_zone=STRING, flow_mw=DOUBLE
)
LINK_CAPACITY = extend_schema(
    _REPORT_BASE, from_zone=STRING, to_zone=STRING, capacity_mw=DOUBLE
)
ZONE_GENERATION = extend_schema(
    _REPORT_BASE, zone=STRING, production_type=STRING, generation_mw=DOUBLE
)

SIGNALS = schema(
    timestamp=TIMESTAMP,
    spread_pair=STRING,
    spread_value=DOUBLE,
    roll_mean=DOUBLE,
    roll_std=DOUBLE,
    z_score=DOUBLE,
    arb_candidate=BOOLEAN,
    persistent=BOOLEAN,
    trade_direction=STRING,
    divergence=DOUBLE,
    divergence_z=DOUBLE,
    negative_price_flag=BOOLEAN,
    price_spike_flag=BOOLEAN,
    best_opportunity_pair=STRING,
    best_opportunity_z=DOUBLE,
)
ZONE_STATS = schema(
    timestamp=TIMESTAMP,
    zone=STRING,
    daily_min=DOUBLE,
    daily_max=DOUBLE,
    daily_range=DOUBLE,
    daily_avg_min_7d=DOUBLE,
    daily_avg_max_7d=DOUBLE,
    daily_avg_range_7d=DOUBLE,
    weekly_mean=DOUBLE,
    weekly_std=DOUBLE,
    wow_change=DOUBLE,
    price_momentum_4h=DOUBLE,
    price_percentile_rank=DOUBLE,
    peak_offpeak_ratio=DOUBLE,
)
