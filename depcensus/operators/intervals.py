"""Derive dependency validity intervals from the events in package documents.

Two rules are available. The interval rule merges and sorts a dependency's events, treating each as
valid until the next. The pairwise rule compares adjacent events in array order; its ranges overlap
and therefore overcount, and it is retained to reproduce results computed with it.

Both return `valid_from` (inclusive) and `valid_to` (exclusive; null if open) in epoch seconds.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depcensus.functions.dates import midnight_epoch_seconds
from depcensus.operators.as_of import rows_as_of
from depcensus.operators.documents import dependency_entries
from depcensus.operators.history import NEW, REMOVED, UPDATED
from depcensus.operators.skew import Groups

# A history is all events for one (package, dependency) key, sorted by EVENT_ORDER.
HISTORY_KEYS = ("package", "dependency")
EVENT_ORDER = ("time", "commit", "event", "version")

_EPOCH_SECONDS = r"^\d{1,10}\z"


def usable_events(documents: DataFrame) -> DataFrame:
    """Return events that have both keys, a type and a time in epoch seconds, keeping duplicates."""
    event = F.col("listed")
    return (
        dependency_entries(documents)
        .select(*HISTORY_KEYS, F.explode("usage").alias("listed"))
        .filter(_is_usable(event))
        .select(*HISTORY_KEYS, "listed.*")
        .withColumn("time", F.col("time").try_cast("bigint"))
    )


def holds() -> Column:
    """Check whether the dependency is active after an event: true for any type but 'removed'."""
    return F.col("event") != REMOVED


def valid_on(day: date) -> Column:
    """Check whether a row's validity interval contains 00:00 on `day`."""
    midnight = midnight_epoch_seconds(day)
    end = F.col("valid_to")
    return (F.col("valid_from") <= midnight) & (end.isNull() | (end > midnight))


def ordered_histories(events: DataFrame) -> DataFrame:
    """Deduplicate events and add `event_no`, `previous_event` and `previous_version`."""
    return Groups.measure(events, *HISTORY_KEYS).in_order(
        events,
        EVENT_ORDER,
        previous=["event", "version"],
        position="event_no",
        distinct=True,
    )


def dependency_intervals(events: DataFrame) -> DataFrame:
    """Apply the interval rule: return non-overlapping intervals, each at one dependency version."""
    return _build_intervals(events, Groups.measure(events, *HISTORY_KEYS))


def document_intervals(documents: DataFrame) -> DataFrame:
    """Compute `dependency_intervals` for documents, detecting hot keys without exploding events."""
    entries = dependency_entries(documents)
    history_groups = Groups.measure(
        entries, *HISTORY_KEYS, weight=F.array_size("usage")
    )
    return _build_intervals(usable_events(documents), history_groups)


def continuous_dependency_intervals(events: DataFrame) -> DataFrame:
    """Return the intervals when a dependency was continuously active, ignoring version changes."""
    history_groups = Groups.measure(events, *HISTORY_KEYS)
    states = _last_event_per_second(events, history_groups).select(
        *HISTORY_KEYS, "time", holds().alias("held")
    )
    transitions = (
        history_groups.in_order(
            history_groups.stored_if_hot(states), ["time"], previous=["held"]
        )
        .filter(~F.col("held").eqNullSafe(F.col("previous_held")))
        .select(*states.columns)
        .transform(history_groups.stored_if_hot)
    )
    return (
        history_groups.in_order(
            transitions, ["time"], previous=["time"], descending=True
        )
        .filter("held")
        .select(*HISTORY_KEYS, "time", "previous_time")
        .toDF(*HISTORY_KEYS, "valid_from", "valid_to")
    )


def active_events_as_of(events: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the events whose intervals are valid on each day (`as_of`)."""
    return rows_as_of(events, HISTORY_KEYS, EVENT_ORDER, days).filter(holds())


def pairwise_ranges(documents: DataFrame) -> DataFrame:
    """Apply the pairwise rule: build ranges from each entry's adjacent events, without a shuffle.

    A single event is paired with itself. An update or removal of an active dependency closes the
    range opened by the earlier event. An update then opens a new range, as does a second removal.
    Any other pair leaves the earlier event's range open. Empty or inverted ranges become [0, 0).
    """
    entries = dependency_entries(documents).withColumn(
        "usage", F.filter("usage", _is_usable)
    )
    event_count = F.array_size("usage")
    pair_count = F.greatest(event_count - 1, F.lit(1))
    adjacent_events = F.arrays_zip(
        F.slice("usage", 1, pair_count).alias("earlier"),
        F.slice("usage", -pair_count, pair_count).alias("later"),
    )
    pairs = entries.select(
        *HISTORY_KEYS, F.posexplode(adjacent_events).alias("pair_no", "pair")
    )

    def make_range(start: Column, end: Column | None = None) -> Column:
        return F.struct(
            start.alias("valid_from"), F.lit(end).cast("bigint").alias("valid_to")
        )

    earlier = F.col("pair.earlier")
    later = F.col("pair.later")
    start = earlier.time.cast("bigint")
    end = later.time.cast("bigint")
    zero = F.lit(0).cast("bigint")
    closed_range = F.when(start < end, make_range(start, end)).otherwise(
        make_range(zero, zero)
    )
    was_active = earlier.event.isin(NEW, UPDATED)
    ranges = (
        F.when(
            was_active & (later.event == UPDATED),
            F.array(closed_range, make_range(end)),
        )
        .when(was_active & (later.event == REMOVED), F.array(closed_range))
        .when(
            (earlier.event == REMOVED) & (later.event == REMOVED),
            F.array(make_range(end)),
        )
        .otherwise(F.array(make_range(start)))
    )
    exploded_df = pairs.select(
        *HISTORY_KEYS, "pair_no", F.posexplode(ranges).alias("range_no", "range")
    )
    return exploded_df.select(*HISTORY_KEYS, "pair_no", "range_no", "range.*")


def sequence_problems(events: DataFrame) -> DataFrame:
    """Find invalid event transitions, which suggest missing commits or merged repositories."""
    event = F.col("event")
    was_active = F.coalesce(F.col("previous_event") != REMOVED, F.lit(False))
    problem = (
        F.when(~event.isin(NEW, UPDATED, REMOVED), "unknown_word")
        .when((event == NEW) & was_active, "new_while_held")
        .when((event != NEW) & ~was_active, F.concat(event, F.lit("_while_absent")))
    )
    return (
        ordered_histories(events)
        .select(
            *HISTORY_KEYS,
            "event_no",
            "event",
            F.col("time").alias("event_time"),
            "previous_event",
            problem.alias("problem"),
        )
        .filter(F.col("problem").isNotNull())
    )


def _is_usable(event: Column) -> Column:
    return event.event.isNotNull() & event.time.rlike(_EPOCH_SECONDS)


def _build_intervals(events: DataFrame, history_groups: Groups) -> DataFrame:
    active_events = _last_event_per_second(events, history_groups).filter(holds())
    return active_events.select(
        *HISTORY_KEYS, F.col("time").alias("valid_from"), "valid_to", "version"
    )


def _last_event_per_second(events: DataFrame, history_groups: Groups) -> DataFrame:
    """Keep each history's last event per second, with the next event's time as `valid_to`."""
    # Duplicates drop out anyway as zero-length intervals, but in bulk cannot be split across tasks.
    events = events if history_groups.is_hot is None else events.distinct()
    return (
        history_groups.in_order(events, EVENT_ORDER, previous=["time"], descending=True)
        .withColumnRenamed("previous_time", "valid_to")
        .filter(~F.col("valid_to").eqNullSafe(F.col("time")))
    )
