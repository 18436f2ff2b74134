"""Aligns all zones on the market's common timestamps, in blocks that tasks can process alone."""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridspread.config import SignalSettings
from gridspread.functions.numeric import zero_if_null
from gridspread.functions.times import WEEK, Span, month_start, iter_lookback_spans
from gridspread.market import Market
from gridspread.operators.joins import size_aware_lookup, broadcast_if_small, tasks_for
from gridspread.operators.prices import nullify_non_finite_prices, get_latest_rows
from gridspread.operators.rolling import MeanFrame, with_frames
from gridspread.sources.schemas import PRICE
from gridspread.sources.scratch import materialize

PART_ROWS = 1_000_000
_PAIR_BUCKETS = 1 << 16


def _materialize_with_monthly_slots(rows: DataFrame) -> DataFrame:
    """The rows in the shared folder, with a ``slot`` counting from 0 in each month."""
    in_month = (
        F.row_number().over(
            Window.partitionBy(F.unix_date(month_start())).orderBy("timestamp")
        )
        - 1
    )
    return materialize(rows.withColumn("slot", in_month.cast("long")), "spine")


def _assign_global_slots(stored: DataFrame) -> tuple[DataFrame, int]:
    """The ``_stored`` timestamps with a ``slot`` counting from 0 in time order, and how many there are.

    Each month is numbered on its own and offset by the sizes of the months before it.
    """
    month = F.unix_date(month_start())
    months, sizes = (
        np.array(sorted(stored.groupBy(month).count().collect()), dtype=np.int64)
        .reshape(-1, 2)
        .T
    )
    offsets = F.map_from_arrays(F.lit(months), F.lit(sizes.cumsum() - sizes))
    return stored.withColumn("slot", F.col("slot") + offsets[month.cast("long")]), int(
        sizes.sum()
    )


def _exclude_duplicate_positions(places: Column) -> Column:
    """Move repeated places out of the block. They arise when the zones of two pairs spell the same name."""
    moved = F.transform(
        places,
        lambda place, i: F.when(F.array_position(places, place) > i, place).otherwise(
            -i
        ),
    )
    return F.when(F.size(F.array_distinct(places)) == F.size(places), places).otherwise(
        moved
    )


def extend_span_with_lookback(
    prices_in: Callable[[Span], DataFrame],
    market: Market,
    span: Span,
    settings: SignalSettings,
) -> Span:
    """The span, extended back over as many of the market's timestamps as its first signals depend on."""
    if span.start is None:
        return span
    found = []
    for step in iter_lookback_spans(span.start, WEEK):
        timestamps = market.monitored(prices_in(step)).select("timestamp").distinct()
        found += (
            get_latest_rows(timestamps, settings.history_rows - len(found))
            .select(F.unix_micros("timestamp"))
            .collect()
        )
        if len(found) == settings.history_rows:
            break
    return Span(min(found)[0], span.end) if found else span


class Spine:
    """Every timestamp at which a monitored zone has a row, numbered in time order as ``slot``.

    Signal frames count slots: a zone's gap takes a place in the frame, while a time at which no
    zone has a row takes none. To keep long series parallel, the slots are cut into blocks. Each block
    also carries the ``settings.history_rows`` slots before it and the ``lookahead`` slots after it,
    so a window over one series and block sees whole frames. ``settle`` drops those copies again.

    A zone's prices travel as one array per block, whose length the settings bound. Pairing two
    zones thus joins a row per block instead of a row per timestamp. The arrays are packed in tasks of
    about ``PART_ROWS`` places each, for which a job counts the zones on first use.

    Building a spine runs a job that stores the numbered timestamps in the shared folder, each with a
    ``checksum`` of its prices. If ``prices`` are an excerpt, ``zones`` are those that have rows in the whole.
    Otherwise ``store_zones`` lets that job store them too, which spares a long history a scan for each use of them.
    """

    def __init__(
        self,
        prices: DataFrame,
        market: Market,
        settings: SignalSettings = SignalSettings(),
        lookahead: int = 0,
        zones: DataFrame | None = None,
        store_zones: bool = False,
    ) -> None:
        self.market = market
        self.settings = settings
        self.prices = nullify_non_finite_prices(market.monitored(prices))
        self._lookahead = lookahead
        self.zones = (self.prices if zones is None else zones).select("zone").distinct()

        figures = (
            F.count(PRICE).alias("n_zones"),
            F.min(PRICE).alias("min_price"),
            F.max(PRICE).alias("max_price"),
            F.bit_xor(F.xxhash64("zone", PRICE)).alias("checksum"),
        )
        if store_zones and zones is None:
            # This drops no row, but a join with the pairs would add it, and then share no scan with the zones' rows.
            self.prices = self.prices.filter(F.isnotnull("zone"))
            both = _materialize_with_monthly_slots(
                self.prices.groupingSets(
                    [["timestamp"], ["zone"]], "timestamp", "zone"
                ).agg(*figures)
            )
            self.zones = both.filter(F.isnotnull("zone")).select("zone")
            per_timestamp = both.filter(F.isnull("zone")).drop("zone")
        else:
            per_timestamp = _materialize_with_monthly_slots(
                self.prices.groupBy("timestamp").agg(*figures)
            )
        self.timestamps, self.length = _assign_global_slots(per_timestamp)
        self._n_blocks = max(1, math.ceil(self.length / settings.block_rows))
        self._block_rows = max(1, math.ceil(self.length / self._n_blocks))
        self._width = settings.history_rows + self._block_rows + lookahead

    @cached_property
    def zones_checksum(self) -> int | None:
        """Changes when a zone gets its first row. Runs a job."""
        return self.zones.agg(F.bit_xor(F.xxhash64("zone"))).first()[0]

    @staticmethod
    def window(*series: str) -> WindowSpec:
        """The window over one block of a series."""
        return Window.partitionBy(*series, "block").orderBy("slot")

    @staticmethod
    def with_frames(
        rows: DataFrame, series: Sequence[str], frames: Iterable[MeanFrame]
    ) -> DataFrame:
        """Prepare rolling frames over each block of a series."""
        return with_frames(rows, [*series, "block"], "slot", frames)

    def per_slot(self, rows: DataFrame) -> DataFrame:
        """Prepare a table with at most one row per slot for joining."""
        return broadcast_if_small(rows, self.length)

    def timestamps_near(self, slots: DataFrame, before: int, after: int) -> DataFrame:
        """The timestamps at most so many slots before or after any of ``slots``, ready for joining."""
        near = slots.select(
            F.explode(F.sequence(F.col("slot") - before, F.col("slot") + after)).alias(
                "slot"
            )
        )
        return self.per_slot(
            self.timestamps.join(self.per_slot(near.distinct()), "slot").select(
                "timestamp"
            )
        )

    def market_rows(self) -> DataFrame:
        """``(block, slot, timestamp, n_zones, min_price, max_price)`` over all zones."""
        return self.timestamps.withColumn("block", self._blocks_of_slot())

    def zone_rows(self, padded: bool = False) -> DataFrame:
        """``(zone, block, slot, price_eur_mwh)`` with a null price wherever the zone has none.

        Blocks without any price of the zone are left out unless ``padded``.
        """
        cells = self._zone_blocks(padded).select(
            "zone", "block", F.posexplode_outer("prices").alias("place", PRICE)
        )
        return cells.select(
            "zone", "block", (self._first_slot() + F.col("place")).alias("slot"), PRICE
        )

    def pair_rows(self, padded: bool = False) -> DataFrame:
        """``(pair_order, block, slot, price_a, price_b, spread_value)`` for pairs whose zones both have rows.

        Blocks without any price on one side are left out unless ``padded``.
        """
        return self._spreads(self._leg_blocks(padded), ["pair_order", "block"])

    def pair_rows_in_parts(self, notes: DataFrame | None = None) -> DataFrame:
        """Padded ``pair_rows``, each task holding one ``part``: about ``PART_ROWS`` rows close in time. Runs a job.

        ``notes`` are rows of ``(timestamp, spread_pair, note)``. Each ``note`` is put on the row of its key, by the
        same shuffle that pairs the zones.
        """
        pieces = self._leg_blocks(padded=True)
        if notes is not None:
            slots = self.timestamps.select("timestamp", "slot")
            cells = (
                size_aware_lookup(notes, slots, "timestamp", self.length, self._n_parts)
                .join(self._live_pairs, "spread_pair")
                .withColumn("block", self._block_of(F.col("slot")))
                .select("pair_order", "block", self._place(), "note")
            )
            pieces = pieces.unionByName(cells, allowMissingColumns=True)
        pieces = pieces.withColumn(
            "part",
            self._part_of(F.pmod(F.xxhash64("pair_order"), F.lit(_PAIR_BUCKETS))),
        )
        return self._spreads(
            pieces.repartitionById(self._n_parts, "part"),
            ["part", "pair_order", "block"],
        )

    def join_in_parts(self, rows: DataFrame, per_slot: DataFrame) -> DataFrame:
        """Join a table with at most one row per slot onto ``pair_rows_in_parts`` whose copies are dropped.

        Each part is sent the slots of its own blocks, so ``rows`` stay in their tasks however long the spine is.
        """
        parts = F.sequence(
            self._part_of(F.lit(0)), self._part_of(F.lit(_PAIR_BUCKETS - 1))
        )
        sent = per_slot.withColumn("block", self._block_of(F.col("slot"))).withColumn(
            "part", F.explode(parts)
        )
        sent = sent.drop("block").repartitionById(self._n_parts, "part")
        return rows.join(sent.hint("shuffle_hash"), ["part", "slot"])

    def drop_copies(self, rows: DataFrame) -> DataFrame:
        """Keep each slot once, in its own block."""
        return rows.filter(F.col("block") == self._block_of(F.col("slot")))

    def settle(self, rows: DataFrame) -> DataFrame:
        """Drop the copies, and give each slot its ``timestamp``."""
        return self.drop_copies(rows).join(
            self.per_slot(self.timestamps.select("slot", "timestamp")), "slot"
        )

    def _block_of(self, slot: Column) -> Column:
        return F.floor(slot / self._block_rows)

    def _part_of(self, bucket: Column) -> Column:
        """The part that holds a bucket of the pairs in the row's ``block``."""
        position = F.col("block") + bucket / _PAIR_BUCKETS
        # Were it nullable, a join on the part would add a filter below the shuffle, which no other pass could share.
        return zero_if_null((position * self._n_parts / self._n_blocks).cast("int"))

    def _first_slot(self) -> Column:
        return F.col("block") * self._block_rows - self.settings.history_rows

    def _blocks_of_slot(self) -> Column:
        first = F.greatest(self._block_of(F.col("slot") - self._lookahead), F.lit(0))
        last = F.least(
            self._block_of(F.col("slot") + self.settings.history_rows),
            F.lit(self._n_blocks - 1),
        )
        return F.explode(F.sequence(first, last))

    def _place(self) -> Column:
        return (F.col("slot") - self._first_slot()).cast("int").alias("place")

    def _laid_out(self, places: Column, values: Column) -> Column:
        """An element for every place in a block: the value given for it, or null."""
        # Zipping keeps the key order of the first map, which lays the values out by place in one pass.
        every_place = F.sequence(F.lit(0), F.lit(self._width - 1))
        maps = F.map_from_arrays(every_place, every_place), F.map_from_arrays(
            places, values
        )
        return F.map_values(F.map_zip_with(*maps, lambda place, _, value: value))

    def _zone_blocks(self, padded: bool) -> DataFrame:
        """``(zone, block, prices)``, where ``prices`` has an element for every place in the block."""
        places = self.market_rows().select("timestamp", "block", self._place())
        known = self.prices.filter(F.col(PRICE).isNotNull())
        placed = size_aware_lookup(
            known, places, "timestamp", self._width * self._n_blocks, self._n_zone_tasks
        )
        cells = placed.select("zone", "block", "place", PRICE)
        if padded:
            every_block = F.explode(
                F.sequence(F.lit(0), F.lit(self._n_blocks - 1).cast("long"))
            )
            cells = cells.unionByName(
                self.zones.withColumn("block", every_block), allowMissingColumns=True
            )
        # Two plain lists are far smaller than one of structs. They stay aligned because both skip the same rows.
        prices = self._laid_out(F.collect_list("place"), F.collect_list(PRICE))
        dealt = cells.repartition(self._n_zone_tasks, "zone", "block")
        return dealt.groupBy("zone", "block").agg(prices.alias("prices"))

    @cached_property
    def _n_zone_tasks(self) -> int:
        return tasks_for(self.zones, PART_ROWS / max(1, self.length))

    @cached_property
    def _n_parts(self) -> int:
        return tasks_for(self._live_pairs, PART_ROWS / max(1, self.length))

    @cached_property
    def _live_pairs(self) -> DataFrame:
        """The pairs whose zones both have rows, ready for joining."""
        pairs = self.market.pairs.filter(F.isnotnull("pair_order"))
        zones = self.market.per_zone(self.zones)
        for end in ("zone_a", "zone_b"):
            pairs = pairs.join(zones.toDF(end), end, "left_semi")
        return self.market.per_pair(pairs)

    def _leg_blocks(self, padded: bool) -> DataFrame:
        """``(pair_order, block, leg, prices)``: the blocks of each pair's first and second zone."""
        legs = self._live_pairs.select(
            "pair_order", F.posexplode(F.array("zone_a", "zone_b")).alias("leg", "zone")
        )
        return self._zone_blocks(padded).join(legs, "zone").drop("zone")

    def _spreads(self, pieces: DataFrame, key: Sequence[str]) -> DataFrame:
        """A row for each place of the blocks that have both legs, with its ``note`` if the pieces include notes."""
        is_leg, notes, note = F.lit(True), [], []
        if "note" in pieces.columns:
            # Using these columns keeps them in the shuffle, so that a pass without the notes can share it.
            is_leg = F.isnull("place") & F.isnull("note")
            notes = [
                self._laid_out(
                    _exclude_duplicate_positions(F.collect_list("place")),
                    F.collect_list("note"),
                ).alias("notes")
            ]
            note = [F.get("notes", "place").alias("note")]

        def leg_prices(leg: int) -> Column:
            return F.first(
                F.when(is_leg & (F.col("leg") == leg), F.col("prices")),
                ignorenulls=True,
            )

        slot = (self._first_slot() + F.col("place")).alias("slot")
        return (
            pieces.groupBy(*key)
            .agg(
                leg_prices(0).alias("prices_a"), leg_prices(1).alias("prices_b"), *notes
            )
            .dropna(subset=["prices_a", "prices_b"])
            .select("*", F.posexplode_outer("prices_a").alias("place", "price_a"))
            .select(
                *key,
                slot,
                "price_a",
                F.get("prices_b", "place").alias("price_b"),
                *note,
            )
            .withColumn("spread_value", F.col("price_a") - F.col("price_b"))
        )
