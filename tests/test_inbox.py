"""Tests for writing files to the streaming source directory."""

from gridspread.sources.schemas import PRICES
from gridspread.streaming import inbox
from tests.support import make_prices_df, count_rows_per_file


def test_deliver_splits_single_partition_into_multiple_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(inbox, "FILE_RECORDS", 4)
    inbox.Inbox(spark, str(tmp_path), PRICES).deliver(
        make_prices_df(spark, FR=[1.0] * 10).coalesce(1)
    )
    assert sorted(count_rows_per_file(spark.read.parquet(str(tmp_path)))) == [2, 4, 4]
