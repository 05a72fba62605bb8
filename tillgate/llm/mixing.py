"""Mix sources to target weights using proportionate-fair scheduling (Baruah et al., 1996).

The mix is a sequence of slots, each holding one block of documents. Block ``j`` of a source with
share ``w`` is released at slot ``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``. Each
slot is assigned the released block with the earliest deadline. No deadline is ever missed, so after
any number of slots every source is less than one block away from its target share.

The schedule is split into segments that are computed in parallel. Each segment's initial state is
derived without scheduling the preceding slots, so the result matches a sequential pass for any
segment size. The implementation uses only DataFrame expressions.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    asc_nulls_last,
    avg,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    from_json,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillgate.llm.frames import unique_column_name
from tillgate.llm.prefix_sums import with_prefix_sums
from tillgate.operators.joins import join_lookup
from tillgate.session import materialize, get_shuffle_partitions

_SEGMENT_SLOTS = 500


class SourceGroup(NamedTuple):
    """Sources of equal ``weight``, scheduled round-robin as they share releases and deadlines."""

    weight: int
    n_sources: int = 1


@dataclass(frozen=True)
class Recipe:
    """Mixing configuration with explicit source weights.

    Attributes:
        weights: a positive integer per source. The key None pools the null source and all unlisted
            sources. Scheduling cost grows with the sum of the weights.
        block_rows: the number of documents per block.
        n_slots: the length of the mix in blocks. By default the mix ends when the first source is
            exhausted. In a longer mix, the slots of an exhausted source stay empty.
    """

    weights: Mapping[str | None, int]
    block_rows: int = 4
    n_slots: int | None = None

    def __post_init__(self) -> None:
        if min(self.weights.values(), default=0) < 1:
            raise ValueError("weights must be above 0")
        if self.block_rows < 1:
            raise ValueError("a block needs a document at least")

    @property
    def period(self) -> int:
        """The number of slots after which the schedule repeats."""
        return sum(self.weights.values())

    @property
    def streams(self) -> list[SourceGroup]:
        return [SourceGroup(weight) for weight in self.weights.values()]

    def with_lanes(self, keys: DataFrame) -> DataFrame:
        """Add ``lane``: the source's index in ``weights``, or null if it has no weight."""
        lane_by_source = {name: index for index, name in enumerate(self.weights)}
        default_lane = lane_by_source.pop(None, None)
        lane = try_element_at(
            _typed_literal(lane_by_source, "map<string, long>"), col("source")
        )
        return keys.withColumn("lane", coalesce(lane, lit(default_lane)))


@dataclass(frozen=True)
class QuotaRecipe:
    """Single-period mixing configuration with per-source weights for any number of sources.

    Attributes:
        quotas: one row per ``source``, including null, with its ``weight`` in blocks and its
            ``member`` index within the source group of that weight.
        streams: one source group per distinct weight; there are fewer than ``sqrt(2 * period)``.
        block_rows: the number of documents per block.
    """

    quotas: DataFrame
    streams: Sequence[SourceGroup]
    block_rows: int

    @property
    def period(self) -> int:
        return sum(group.weight * group.n_sources for group in self.streams)

    @property
    def n_slots(self) -> int:
        return self.period

    def with_lanes(self, keys: DataFrame) -> DataFrame:
        """Add ``lane``, a source index computed as ``member * len(streams) + stream``."""
        weights = _typed_literal(
            [group.weight for group in self.streams], "array<long>"
        )
        lane = (
            col("member") * len(self.streams)
            + array_position(weights, col("weight"))
            - 1
        )
        return join_lookup(
            keys, self.quotas.select("source", lane.alias("lane")), ["source"]
        )


def build_temperature_recipe(
    docs: DataFrame,
    *,
    source_col: str = "source",
    temperature: float = 2.0,
    block_rows: int = 4,
) -> QuotaRecipe:
    """Build a recipe that keeps small sources in full and downsamples those above the mean size.

    A source of ``k`` times the mean size gets a quota of ``k ** (1 / temperature)`` times the mean.
    Each source, including null, is weighted separately. Sources are ordered by descending size,
    then by name.
    """
    if block_rows < 1:
        raise ValueError("a block needs a document at least")
    source_counts = materialize(
        docs.groupBy(col(source_col).cast("string").alias("source")).count()
    )
    count = col("count")
    mean = source_counts.agg(avg("count")).first()[0] or 1.0
    quota = least(count, mean * (count / mean) ** (1 / temperature))
    weighted = source_counts.withColumn("weight", ceil(quota / block_rows))
    order_by = [desc("count"), asc_nulls_last("source")]
    ranked = with_prefix_sums(weighted, order_by, per="weight", into="before")
    quotas = materialize(
        ranked.select("source", "weight", col("before.rows").alias("member"))
    )
    groups = [SourceGroup(*row) for row in quotas.groupBy("weight").count().collect()]
    return QuotaRecipe(
        quotas, sorted(groups, reverse=True) or [SourceGroup(1)], block_rows
    )


def mix_sources(
    docs: DataFrame,
    recipe: Recipe | QuotaRecipe,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 0,
    into: str = "mix",
) -> DataFrame:
    """Add a struct column ``into`` with each document's placement in the mix.

    Each source is shuffled using ``seed`` and split into blocks. The struct holds the document's
    ``block`` within its source, that block's ``release``, ``deadline`` and ``slot``, the document's
    global ``position``, and ``selected``, which is true if it is placed before the mix ends.

    All rows are returned. Documents from a source with no weight get no slot and are not selected.
    A weighted source with no documents ends a default-length mix at that source's first slot. Rows
    with the same source and id (null-safe) count as one document and share a placement. Deadline
    ties are broken by source order in the recipe. Texts are not read, so they may be null, empty or
    of any length. Empty input produces an empty result.
    """
    source = col(source_col).cast("string")
    keys = docs.select(source.alias("source"), col(id_col).alias("id")).distinct()
    shuffle_order = [xxhash64("id", lit(seed)), "id", "source"]
    ranked = with_prefix_sums(
        recipe.with_lanes(keys), shuffle_order, per="lane", into="before"
    )
    ranked = ranked.withColumn(
        "stream", (col("lane") % len(recipe.streams)).cast("int")
    )

    period, rank = recipe.period, col("before.rows")
    group = _source_groups_literal(recipe)[col("stream")]
    weight = group.weight
    member = _floor_div(col("lane"), len(recipe.streams))
    block = _floor_div(rank, recipe.block_rows)
    schedule = materialize(build_period_schedule(docs.sparkSession, recipe))
    scheduled = ranked.withColumn("turn", block % weight * group.n_sources + member)
    scheduled = join_lookup(scheduled, schedule, ["stream", "turn"])

    slot = _floor_div(block, weight) * period + col("slot")
    n_slots = (
        _find_first_exhausted_slot(ranked, schedule, recipe)
        if recipe.n_slots is None
        else recipe.n_slots
    )
    placement = struct(
        block.alias("block"),
        _release_slot(block, weight, period).alias("release"),
        _deadline_slot(block, weight, period).alias("deadline"),
        slot.alias("slot"),
        (slot * recipe.block_rows + rank % recipe.block_rows).alias("position"),
        coalesce(slot < n_slots, lit(False)).alias("selected"),
    )
    lookup_col = unique_column_name(docs, f"{into}_found")
    placements = scheduled.select(
        struct("source", "id", placement.alias("place")).alias(lookup_col)
    )
    join_cond = source.eqNullSafe(col(lookup_col).source) & col(id_col).eqNullSafe(
        col(lookup_col).id
    )
    return (
        docs.join(placements, join_cond)
        .withColumn(into, col(lookup_col).place)
        .drop(lookup_col)
    )


def build_mixed_corpus(
    docs: DataFrame, recipe: Recipe | QuotaRecipe, **options
) -> DataFrame:
    """Return the rows selected by ``mix_sources``, unchanged and sorted by mix position."""
    mix_col = unique_column_name(docs, "mix")
    mixed = mix_sources(docs, recipe, into=mix_col, **options)
    return (
        mixed.filter(col(mix_col).selected).orderBy(col(mix_col).position).drop(mix_col)
    )


def build_period_schedule(
    spark: SparkSession, recipe: Recipe | QuotaRecipe, segment_slots: int | None = None
) -> DataFrame:
    """Build the earliest-deadline-first schedule for one period, with one row per slot.

    ``stream`` is the index of the source group assigned to ``slot``, and ``turn`` is the number of
    earlier slots assigned to that group. ``segment_slots`` affects parallelism, never the result.
    """
    groups = _source_groups_literal(recipe)
    period = recipe.period
    segment_size = segment_slots or max(_SEGMENT_SLOTS, len(recipe.streams))

    def assign_slot(state: Column, slot: Column) -> Column:
        def deadline_if_released(turn: Column, group: Column) -> Column:
            block = _floor_div(turn, group.n_sources)
            is_released = _release_slot(block, group.weight, period) <= slot
            return when(is_released, _deadline_slot(block, group.weight, period))

        def argmin(deadlines: Column) -> Column:
            return (array_position(deadlines, array_min(deadlines)) - 1).cast("int")

        def record_assignment(state: Column, group_index: Column) -> Column:
            served = transform(
                state.served, lambda turn, i: turn + (i == group_index).cast("long")
            )
            assignment = struct(
                group_index.alias("stream"), state.served[group_index].alias("turn")
            )
            order = concat(state.order, array(assignment))
            return struct(served.alias("served"), order.alias("order"))

        # A single-element array binds the expression to a lambda variable, so it is evaluated once.
        next_group = transform(
            array(zip_with(state.served, groups, deadline_if_released)), argmin
        )
        return aggregate(next_group, state, record_assignment)

    start = col("start")
    empty_order = _typed_literal([], "array<struct<stream: int, turn: long>>")
    state = struct("served", empty_order.alias("order"))
    final_state = aggregate(
        sequence(start, least(start + segment_size, lit(period)) - 1),
        state,
        assign_slot,
    )
    slots = _build_schedule_segments(spark, recipe, segment_size).select(
        start, posexplode_outer(final_state.order)
    )
    return slots.select((start + col("pos")).alias("slot"), "col.stream", "col.turn")


def _build_schedule_segments(
    spark: SparkSession, recipe: Recipe | QuotaRecipe, segment_size: int
) -> DataFrame:
    """Return each segment's ``start`` and ``served``, the count of earlier slots per source group.

    Of the blocks released before a segment starts, only the last one per source can still be
    pending. The number of blocks pending since a given release is bounded by its ``room``, the
    minimum queue length since that release. Within these bounds, earliest-deadline-first leaves the
    blocks with the latest deadlines pending.
    """

    def subtract_pending(state: Column, last_block: Column) -> Column:
        def update_state(state: Column, n_pending: Column) -> Column:
            def update_entry(entry: Column) -> Column:
                capacity = entry.room - when(
                    entry.release >= last_block.release, n_pending
                ).otherwise(0)
                served = entry.served - when(
                    entry.stream == last_block.stream, n_pending
                ).otherwise(0)
                return entry.withField("room", capacity).withField("served", served)

            return transform(state, update_entry)

        capacities = transform(
            state, lambda entry: when(entry.release >= last_block.release, entry.room)
        )
        return aggregate(
            array(least(array_min(capacities), last_block.n_sources)),
            state,
            update_state,
        )

    n_partitions = min(
        math.ceil(recipe.period / segment_size), get_shuffle_partitions(spark)
    )
    starts = spark.range(0, recipe.period, segment_size, n_partitions).toDF("start")
    last_blocks = _last_released_blocks(starts, recipe, segment_size).repartition(
        n_partitions, "start"
    )
    by_deadline = collect_list(struct("deadline", "stream", "release", "n_sources"))
    state = collect_list(
        struct("stream", "release", "room", col("released").alias("served"))
    )
    state = aggregate(
        sort_array(by_deadline, asc=False), sort_array(state), subtract_pending
    )
    return last_blocks.groupBy("start").agg(state.served.alias("served"))


def _last_released_blocks(
    starts: DataFrame, recipe: Recipe | QuotaRecipe, segment_size: int
) -> DataFrame:
    """Return each group's count of blocks ``released`` before each start, and the last one's bounds.

    Every slot consumes one block, so the queue length can be derived from the releases alone.
    """
    groups = _source_groups_literal(recipe)
    period = recipe.period

    def count_released(slot: Column, group: Column) -> Column:
        per_source = _floor_div(
            _widen_type(slot, period) * group.weight + period - 1, period
        )
        return per_source * group.n_sources

    def count_pending(slot: Column) -> Column:
        slot = greatest(slot, lit(0))
        return aggregate(
            groups, -slot, lambda acc, group: acc + count_released(slot, group)
        )

    start = col("start")
    current_group = col("own")
    queue_lengths = starts.withColumn(
        "queue", transform(sequence(start, start - segment_size + 1), count_pending)
    )
    block = (
        _floor_div(count_released(start, current_group), current_group.n_sources) - 1
    )
    release = _release_slot(block, current_group.weight, period)
    lookback = least(start - release, lit(segment_size)).cast("int")
    last_blocks = queue_lengths.select(
        "*", posexplode(groups).alias("stream", "own")
    ).select(
        "start",
        "stream",
        "own.n_sources",
        count_released(start, current_group).alias("released"),
        release.alias("release"),
        _deadline_slot(block, current_group.weight, period).alias("deadline"),
        array_min(F.slice("queue", 1, lookback)).alias("room"),
    )
    block_window = Window.partitionBy("stream", "released").orderBy("start")
    return last_blocks.withColumn("room", F.min("room").over(block_window))


def _release_slot(block: Column, weight: Column, period: int) -> Column:
    return _floor_div(_widen_type(block, period) * period, weight)


def _deadline_slot(block: Column, weight: Column, period: int) -> Column:
    return _floor_div(_widen_type(block + 1, period) * period + weight - 1, weight)


def _widen_type(factor: Column, period: int) -> Column:
    """Cast ``factor``, if needed, to a type that holds ``period`` squared without overflow."""
    return factor if period < 1 << 30 else factor.cast("decimal(19, 0)")


def _source_groups_literal(recipe: Recipe | QuotaRecipe) -> Column:
    groups = [group._asdict() for group in recipe.streams]
    return _typed_literal(groups, "array<struct<weight: long, n_sources: long>>")


def _find_first_exhausted_slot(
    ranked: DataFrame, schedule: DataFrame, recipe: Recipe
) -> int:
    """Return the first slot whose source has no blocks left."""
    group_counts = broadcast(ranked.groupBy("stream").count())
    weight = _typed_literal(list(recipe.weights.values()), "array<long>")[col("stream")]
    n_blocks = ceil(zeroifnull("count") / recipe.block_rows)
    empty_slots = schedule.join(group_counts, "stream", "left").filter(
        col("turn") == n_blocks % weight
    )
    return empty_slots.agg(
        F.min(_floor_div(n_blocks, weight) * recipe.period + col("slot"))
    ).first()[0]


def _floor_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _typed_literal(value: object, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)
