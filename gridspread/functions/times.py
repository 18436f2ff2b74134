"""Calendar arithmetic in UTC. Nothing here depends on the session's time zone."""

import heapq
import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspread.functions.numeric import ColumnOrName, column

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_MAX_GAPS = 8
_MAX_LOOKBACK_STEP = 150 * WEEK


def to_micros(length: timedelta) -> int:
    return length // MICROSECOND


def epoch_micros(moment: datetime) -> int:
    if moment.tzinfo is None:
        raise ValueError(f"{moment} needs a time zone")
    return to_micros(moment - datetime(1970, 1, 1, tzinfo=UTC))


def period_number(time: ColumnOrName, length: timedelta) -> Column:
    """Which period of this length, counted from the epoch, holds the instant."""
    return F.floor(F.unix_seconds(time) / length.total_seconds())


def period_start(time: ColumnOrName, length: timedelta) -> Column:
    return F.timestamp_seconds(
        period_number(time, length) * int(length.total_seconds())
    )


def shift_timestamp(time: ColumnOrName, by: timedelta) -> Column:
    """The instant an exact length of time later, whatever clock changes lie between."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(by))


def micros_between(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def whole_minutes_between(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    return F.floor(micros_between(earlier, later) / to_micros(MINUTE))


def hour_start(time: ColumnOrName = "timestamp") -> Column:
    return period_start(time, HOUR)


def hour_of_day(time: ColumnOrName = "timestamp") -> Column:
    return F.pmod(period_number(time, HOUR), F.lit(24)).cast("int")


def utc_day(time: ColumnOrName = "timestamp") -> Column:
    return F.date_from_unix_date(period_number(time, DAY).cast("int"))


def minute_of_hour(time: ColumnOrName = "timestamp") -> Column:
    return F.pmod(period_number(time, MINUTE), F.lit(60)).cast("int")


def format_utc_minute(time: ColumnOrName = "timestamp") -> Column:
    """The instant as ``YYYY-MM-DD hh:mm`` in UTC."""
    hour, minute = (
        F.lpad(part.cast("string"), 2, "0")
        for part in (hour_of_day(time), minute_of_hour(time))
    )
    return F.concat(utc_day(time).cast("string"), F.lit(" "), hour, F.lit(":"), minute)


def month_start(time: ColumnOrName = "timestamp") -> Column:
    return F.trunc(utc_day(time), "month")


def week_end(day: ColumnOrName) -> Column:
    """The Sunday that ends the day's Monday-to-Sunday week."""
    return F.date_add(day, 6 - F.weekday(day))


def to_local_time(time: ColumnOrName, time_zone: str) -> Column:
    """The instant moved so that the UTC functions above read the local day and hour from it."""
    return column(time) if time_zone == "UTC" else F.from_utc_timestamp(time, time_zone)


@dataclass(frozen=True)
class Span:
    """A stretch of time in epoch microseconds that excludes its end. ``None`` leaves a side open.

    ``gaps`` are the starts and ends of runs of whole UTC days that are left out.
    """

    start: int | None = None
    end: int | None = None
    gaps: tuple[tuple[int, int], ...] = ()

    @classmethod
    def between(cls, start: datetime, end: datetime) -> "Span":
        return cls(epoch_micros(start), epoch_micros(end))

    @classmethod
    def looking_back(cls, as_of: datetime, lookback: timedelta) -> "Span":
        """From ``lookback`` before ``as_of`` onwards, with no end."""
        return cls(epoch_micros(as_of) - to_micros(lookback))

    @classmethod
    def covering(cls, rows: DataFrame, time: str = "timestamp") -> "Span | None":
        """A tight span that holds every row, or ``None`` if there are no rows. Runs a job.

        The longest runs of empty days are left out, so that one very late row does not make a
        reader scan all the years in between.
        """
        per_day = rows.groupBy(period_number(time, DAY)).agg(
            F.unix_micros(F.min(time)), F.unix_micros(F.max(time))
        )
        days = [cls(first, last + 1) for _, first, last in sorted(per_day.collect())]
        if not days:
            return None
        whole_days = [day.widened_to(DAY) for day in days]
        gaps = [
            (one.end, other.start)
            for one, other in itertools.pairwise(whole_days)
            if one.end < other.start
        ]
        return cls(
            days[0].start,
            days[-1].end,
            tuple(heapq.nlargest(_MAX_GAPS, gaps, lambda gap: gap[1] - gap[0])),
        )

    def through(self, last: datetime) -> "Span":
        """The same start, ending just after ``last``."""
        return Span(self.start, epoch_micros(last) + 1, self.gaps)

    def widened_to(self, period: timedelta) -> "Span":
        """The span extended on both sides to whole periods of a length that divides a day."""
        step = to_micros(period)
        return Span(
            None if self.start is None else self.start - self.start % step,
            None if self.end is None else self.end + -self.end % step,
            self.gaps,
        )

    def overlaps(self, start: int, end: int) -> bool:
        """Whether the span holds any instant from ``start`` up to ``end``."""
        outside = (self.start is not None and end <= self.start) or (
            self.end is not None and self.end <= start
        )
        return not outside and not any(
            first <= start and end <= last for first, last in self.gaps
        )

    def holds(self, time: ColumnOrName = "timestamp") -> Column:
        return self.touches(time, column)

    def touches(
        self, label: ColumnOrName, label_of: Callable[[Column], Column]
    ) -> Column:
        """Whether ``label`` can belong to an instant of the span, given a non-decreasing ``label_of``."""

        def from_start(start: int | None) -> Column:
            return (
                F.lit(True)
                if start is None
                else column(label) >= label_of(F.timestamp_micros(F.lit(start)))
            )

        def up_to_end(end: int | None) -> Column:
            return (
                F.lit(True)
                if end is None
                else column(label) <= label_of(F.timestamp_micros(F.lit(end - 1)))
            )

        condition = from_start(self.start) & up_to_end(self.end)
        for gap_start, gap_end in self.gaps:
            condition &= up_to_end(gap_start) | from_start(gap_end)
        return condition


ALL_TIME = Span()
EMPTY_SPAN = Span(0, 0)


def iter_lookback_spans(end: int, first_step: timedelta) -> Iterator[Span]:
    """Adjoining spans that lead back from ``end``, each four times as long as the one before. The last has no start."""
    step = first_step
    while step < _MAX_LOOKBACK_STEP:
        yield Span(end - to_micros(step), end)
        end, step = end - to_micros(step), 4 * step
    yield Span(end=end)
