"""Read and parse the price source's XML responses, whose points have positions instead of timestamps.

    <Response>
      <request_id>7</request_id><zone>FR</zone>
      <Period>
        <start>2026-04-01T06:00:00Z</start><resolution>PT15M</resolution>
        <Point><position>1</position><price>41.2</price></Point>
      </Period>
    </Response>

A landing folder stores one response per file under ``xml``, or one per line under ``xml_lines``.
"""

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspread.functions.parsing import parse_timestamp
from gridspread.sources import files
from gridspread.sources.landing import UNREADABLE

_RESPONSE_SCHEMA = (
    "request_id long, zone string, "
    "Period array<struct<start: string, resolution: string, Point: array<struct<position: string, price: string>>>>, "
    f"{UNREADABLE} string"
)
_RESOLUTION_MINUTES = {"PT15M": 15, "PT30M": 30, "PT60M": 60, "PT1H": 60}


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw text of each response in a landing folder into a ``document`` column."""
    dfs = [
        spark.read.text(f"{folder}/{subfolder}", wholetext=one_per_file).toDF(
            "document"
        )
        for subfolder, one_per_file in (("xml", True), ("xml_lines", False))
        if files.exists(spark, f"{folder}/{subfolder}")
    ]
    if not dfs:
        raise FileNotFoundError(f"{folder} has neither an xml nor an xml_lines folder")
    return functools.reduce(DataFrame.union, dfs)


def parse_response_points(documents_df: DataFrame) -> DataFrame:
    """Flatten responses to one row of raw values per point: request_id, zone, start, resolution, position and price.

    A document that is malformed, or is missing its request ID or zone, yields a single row with the
    document in ``unreadable_text``.
    """
    options = {
        "ignoreSurroundingSpaces": "false",
        "columnNameOfCorruptRecord": UNREADABLE,
    }
    is_valid = F.isnull(UNREADABLE) & F.isnotnull("request_id") & F.isnotnull("zone")
    corrupt_record = F.when(~is_valid, F.col("document")).alias(UNREADABLE)
    response_cols = "request_id", "zone", UNREADABLE
    return (
        documents_df.select(
            "document",
            F.inline_outer(F.array(F.from_xml("document", _RESPONSE_SCHEMA, options))),
        )
        .select(
            "request_id",
            "zone",
            corrupt_record,
            F.inline_outer(F.when(is_valid, F.col("Period"))),
        )
        .select(
            *response_cols,
            "start",
            "resolution",
            F.explode_outer("Point").alias("found"),
        )
        .filter(F.isnotnull("found") | F.isnotnull(UNREADABLE))
        .select(*response_cols, "start", "resolution", "found.*")
    )


def point_timestamp() -> Column:
    """Return ``start + (position - 1) * resolution`` as a timestamp, or null if any input is malformed."""
    minutes_map = F.create_map(
        *(F.lit(part) for entry in _RESOLUTION_MINUTES.items() for part in entry)
    )
    position = F.when(
        F.col("position").rlike(r"\A[1-9]\d{0,6}\z"), F.col("position").try_cast("long")
    )
    offset_seconds = (
        (position - 1) * F.try_element_at(minutes_map, F.col("resolution")) * 60
    )
    return F.timestamp_seconds(
        F.unix_seconds(parse_timestamp(F.col("start"))) + offset_seconds
    )
