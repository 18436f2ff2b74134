"""Read and write feed landing files: CSV with a header in ``<folder>/csv``, JSON Lines in ``<folder>/json``."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspread.sources import files, schemas

UNREADABLE = "unreadable_text"
FILE_RECORDS = 500_000

_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
_CSV = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"csv": {**_CSV, **_TIMES}, "json": _TIMES}
# Use a nullValue that never occurs in the data, so quoted empty fields stay empty and only unquoted ones become null.
_READ_OPTIONS = {
    "csv": {**_CSV, "multiLine": True, "nullValue": "\0", "enforceSchema": False},
    "json": {},
}


def write_landing_records(feed_df: DataFrame, folder: str, file_format: str) -> None:
    """Append records to a landing folder, preserving quotes, line breaks and surrounding whitespace.

    The output is gzipped. Gzip files are not splittable, so the number of records per file is capped.
    """
    writer = feed_df.select(*schemas.PRICE_FEED.names).write.options(
        **_WRITE_OPTIONS[file_format]
    )
    writer.options(compression="gzip", maxRecordsPerFile=FILE_RECORDS)
    writer.save(f"{folder}/{file_format}", file_format, mode="append")


def read_landing_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records in a landing folder and add a ``source_format`` column.

    Records that do not match the schema do not fail the read; their raw text goes in ``unreadable_text``.
    """
    schema = schemas.extend_schema(schemas.PRICE_FEED, **{UNREADABLE: schemas.STRING})
    dfs = [
        spark.read.options(
            **options, timeZone="UTC", columnNameOfCorruptRecord=UNREADABLE
        )
        .load(f"{folder}/{file_format}", file_format, schema)
        .withColumn("source_format", F.lit(file_format))
        for file_format, options in _READ_OPTIONS.items()
        if files.exists(spark, f"{folder}/{file_format}")
    ]
    if not dfs:
        raise FileNotFoundError(f"{folder} has neither a csv nor a json folder")
    return functools.reduce(DataFrame.unionByName, dfs)
