"""Rolling statistics over the last ``n`` rows of a series, including the current row.

Spark re-aggregates a sliding frame from scratch for every row. Here a frame is instead merged from
two frames of half its length, which takes one ``lag`` pass per halving over a single sort order.
Values are never subtracted from a running total, so an outlier leaves no rounding error after it exits the frame.
Nulls count towards the frame length but are excluded from the statistics.
"""

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F


def get_min_periods(frame_rows: int) -> int:
    """Return the minimum number of values a signal's frame needs to report a mean and standard deviation."""
    return max(4, frame_rows // 4)


class _Totals(NamedTuple):
    """SQL expressions for the count and sum of a frame's values."""

    n: str
    total: str

    @classmethod
    def of(cls, value: str) -> "_Totals":
        return cls(f"double({value} IS NOT NULL)", f"coalesce({value}, 0D)")

    @property
    def mean(self) -> str:
        return f"try_divide({self.total}, {self.n})"

    def merge(self, other: "_Totals") -> "_Totals":
        return _Totals(f"({self.n} + {other.n})", f"({self.total} + {other.total})")


class _Moments(NamedTuple):
    """SQL expressions for a frame's count, mean and sum of squared deviations; all zero if it has no values."""

    n: str
    mean: str
    squares: str

    @classmethod
    def of(cls, value: str) -> "_Moments":
        return cls(*_Totals.of(value), "0D")

    def merge(self, other: "_Moments") -> "_Moments":
        """Merge using the pairwise update of Chan, Golub and LeVeque. Equal values keep a variance of exactly 0."""
        n = f"({self.n} + {other.n})"
        delta = f"({other.mean} - {self.mean})"
        mean_shift = f"({delta} * ({other.n} / greatest({n}, 1D)))"
        squares = (
            f"({self.squares} + {other.squares} + {mean_shift} * {self.n} * {delta})"
        )
        return _Moments(n, f"({self.mean} + {mean_shift})", squares)


class MeanFrame:
    """Rolling mean of the column ``value``. Only valid on a DataFrame prepared by ``with_frames``."""

    summary = _Totals

    def __init__(
        self, value: str, rows: int, required_values: int | None = None
    ) -> None:
        self.value = value
        self.rows = rows
        self.required_values = (
            get_min_periods(rows) if required_values is None else required_values
        )
        prefix = f"{self.summary.__name__.lower()}_{value}_{rows}"
        self.columns = self.summary(
            *(f"{prefix}_{field}" for field in self.summary._fields)
        )

    def _given_enough(self, expression: str) -> Column:
        return F.expr(
            f"CASE WHEN {self.columns.n} >= {self.required_values} THEN {expression} END"
        )

    @property
    def mean(self) -> Column:
        return self._given_enough(self.columns.mean)


class StatsFrame(MeanFrame):
    """A ``MeanFrame`` that also provides the sample standard deviation and the z-score."""

    summary = _Moments

    @property
    def _deviation(self) -> str:
        return f"sqrt(try_divide({self.columns.squares}, {self.columns.n} - 1))"

    @property
    def std(self) -> Column:
        return self._given_enough(self._deviation)

    @property
    def z(self) -> Column:
        """The z-score of the current value; null if the frame has zero variance."""
        return self._given_enough(
            f"nanvl(try_divide({self.value} - {self.columns.mean}, {self._deviation}), NULL)"
        )


def with_frames(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: str,
    frames: Iterable[MeanFrame],
) -> DataFrame:
    """Add the intermediate columns for ``frames`` over each series. Frames share window passes and common subframes."""
    window = f"(PARTITION BY {', '.join(partition_by)} ORDER BY {order_by})"
    passes: dict[int, dict[str, str]] = {}

    def lag_summary(frame: MeanFrame, offset: int) -> _Totals | _Moments:
        return frame.summary(
            *(f"lag({name}, {offset}, 0D) OVER {window}" for name in frame.columns)
        )

    def plan_frame(frame: MeanFrame) -> MeanFrame:
        if frame.rows == 1:
            summary = frame.summary.of(frame.value)
        else:
            unit_frame, half_frame = (
                plan_frame(type(frame)(frame.value, length))
                for length in (1, frame.rows // 2)
            )
            summary = half_frame.columns.merge(lag_summary(half_frame, half_frame.rows))
            if frame.rows % 2:
                summary = summary.merge(lag_summary(unit_frame, frame.rows - 1))
        passes.setdefault(frame.rows.bit_length(), {}).update(
            zip(frame.columns, summary)
        )
        return frame

    for frame in frames:
        plan_frame(frame)
    for _, columns in sorted(passes.items()):
        rows = rows.selectExpr(
            "*", *(f"{expression} AS {name}" for name, expression in columns.items())
        )
    return rows


def with_last_values(
    rows: DataFrame, window: WindowSpec, value_col: str, n_rows: int, output_col: str
) -> DataFrame:
    """Add ``output_col``, an array of the last ``n_rows`` values, newest first and including nulls.

    The array is concatenated from chunks of consecutive values, in two passes of about ``sqrt(n_rows)`` lags each.
    """
    chunk_size = math.isqrt(n_rows)
    chunk = F.array(
        *(F.lag(value_col, offset).over(window) for offset in range(chunk_size))
    )
    chunks = (
        F.coalesce(F.lag(output_col, offset).over(window), F.array())
        for offset in range(0, n_rows, chunk_size)
    )
    length = F.least(F.row_number().over(window), F.lit(n_rows))
    return rows.withColumn(output_col, chunk).withColumn(
        output_col, F.slice(F.concat(*chunks), 1, length)
    )
