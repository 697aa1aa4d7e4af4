"""Array and map operations that are not built into Spark."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from depcensus.functions.binding import let


def array_median(numbers: Column) -> Column:
    """Return the median of the non-null elements, or null if there are none."""

    def compute_median(sorted_array: Column) -> Column:
        size = F.size(sorted_array)
        lower, upper = (
            F.get(sorted_array, (n / 2).cast("int")) for n in (size - 1, size)
        )
        return (lower.cast("double") + upper) / 2

    return let(F.sort_array(F.array_compact(numbers)), compute_median)


def count_below(sorted_array: Column, size: int, value: Column) -> Column:
    """Count elements below `value` by binary search over an ascending array of length `size`."""

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    steps = [2**power for power in reversed(range(size.bit_length() or 1))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def map_from_entries_keep_last(entries: Column) -> Column:
    """Build a map from an array of (key, value) entries, keeping the last value for each key."""

    def deduplicate_keys(sorted_entries: Column) -> Column:
        deduped = F.filter(
            sorted_entries,
            lambda x, i: ~x.key.eqNullSafe(F.get(sorted_entries, i + 1).key),
        )
        return F.map_from_arrays(deduped.key, deduped.value)

    indexed_entries = F.transform(
        entries, lambda x, i: F.struct(x.key.alias("key"), i, x.value.alias("value"))
    )
    return let(F.sort_array(indexed_entries), deduplicate_keys)


def merge_maps(*maps: Column) -> Column:
    """Merge maps, keeping each key's last value. Even a single JSON map can have duplicate keys."""
    keys = F.concat(*map(F.map_keys, maps))
    has_duplicates = let(
        keys, lambda all_keys: F.size(F.array_distinct(all_keys)) < F.size(all_keys)
    )
    deduplicated = map_from_entries_keep_last(F.concat(*map(F.map_entries, maps)))
    return F.when(has_duplicates, deduplicated).otherwise(
        F.map_concat(*maps) if maps[1:] else maps[0]
    )
