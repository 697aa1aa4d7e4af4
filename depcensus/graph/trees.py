"""Aggregate library requirements across whole dependency trees without shuffling the trees.

Trees overlap so much that their total size far exceeds the graph's. Packages are therefore
hash-partitioned into tiles, and each tile receives one copy of the links and requirements reachable
from its packages. Each tile's task then expands its trees in small batches.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depcensus.graph.reach import find_reachable_targets
from depcensus.operators.skew import join_skewed
from depcensus.operators.vertices import ENDPOINT_KEYS
from depcensus.storage import materialize

# Pickle this module by value so that the library need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of direct links per tile.
TILE_LINKS = 250_000
# Maximum number of links and requirements a task expands at once, unless a single tree has more.
_ROWS_AT_ONCE = 500_000
_TREES_PER_BATCH = 512
# Over-partition so that two tiles rarely hash to the same task.
_PARTITIONS_PER_TILE = 4


def find_divergent_requirements(
    links: DataFrame,
    packages: DataFrame,
    unit_links: DataFrame,
    requirements: DataFrame,
) -> DataFrame:
    """Return each `library` required with multiple distinct `ranges` in a package's tree.

    `packages` includes `unit`, and `requirements` is (unit, library, requirers, range). The result
    sums `requirers` and flags whether the package has a `direct` link to the library.
    """
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    num_tiles = max(parallelism, math.ceil(links.count() / TILE_LINKS))
    ranges_type = f"array<{requirements.schema['range'].dataType.simpleString()}>"
    schema = f"package string, library string, requirers bigint, ranges {ranges_type}, direct boolean"
    return (
        _partition_into_tiles(links, packages, unit_links, requirements, num_tiles)
        .repartition(num_tiles * _PARTITIONS_PER_TILE, "tile")
        .groupBy("tile")
        .applyInArrow(_process_tile, schema)
    )


def _partition_into_tiles(
    links: DataFrame,
    packages: DataFrame,
    unit_links: DataFrame,
    requirements: DataFrame,
    num_tiles: int,
) -> DataFrame:
    """Assign each `tile` its packages' direct links and their trees' links and requirements."""
    tile = F.pmod(F.xxhash64("package"), F.lit(num_tiles))
    root_tiles = packages.select(F.col("unit").alias("node_key"), tile.alias("target"))
    reversed_links = unit_links.select(*reversed(ENDPOINT_KEYS)).toDF(*ENDPOINT_KEYS)
    unit_tiles = materialize(
        find_reachable_targets(reversed_links, root_tiles).toDF("unit", "tile")
    )
    unit_rows = unit_links.toDF("unit", "library").unionByName(
        requirements, allowMissingColumns=True
    )
    direct_links = join_skewed(links.toDF("package", "library"), packages, "package")
    return direct_links.withColumn("tile", tile).unionByName(
        join_skewed(unit_rows, unit_tiles, "unit"), allowMissingColumns=True
    )


def _process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the `find_divergent_requirements` results for the packages in one tile."""
    rows = pa.Table.from_batches(batches)
    direct_links = rows.filter(pc.field("package").is_valid())
    requirements = rows.filter(pc.field("requirers").is_valid())
    links = rows.filter(pc.field("package").is_null() & pc.field("requirers").is_null())
    if not (len(direct_links) and len(requirements)):
        return
    name_chunks = (
        direct_links["package"].chunks + rows["unit"].chunks + rows["library"].chunks
    )
    names = pa.chunked_array(name_chunks).unique()
    size = len(names)

    def encode_columns(table: pa.Table, *columns: str) -> np.ndarray:
        strings = pa.chunked_array(
            [c for name in columns for c in table[name].chunks], names.type
        )
        return (
            pc.index_in(strings, names)
            .to_numpy()
            .astype(np.int64)
            .reshape(len(columns), -1)
        )

    package_ids, package_units, direct_library_ids = encode_columns(
        direct_links, "package", "unit", "library"
    )
    src_ids, dst_ids = encode_columns(links, "unit", "library")
    requirer_ids, library_ids = encode_columns(requirements, "unit", "library")
    direct_keys = np.sort(package_ids * size + direct_library_ids)
    roots, first_indices = np.unique(package_ids, return_index=True)
    adjacency = _group_into_lists(src_ids, dst_ids, size)
    unit_requirements = _group_into_lists(
        requirer_ids, np.arange(len(requirements)), size
    )
    requirers = requirements["requirers"].to_numpy()
    ranges = requirements["range"].combine_chunks()
    bounds = np.column_stack(
        [part for bound in ranges.flatten() for part in bound.flatten()]
    )
    range_ids = np.unique(bounds, axis=0, return_inverse=True)[1].ravel()

    for tree_ids, unit_ids in _iter_tree_batches(
        package_units[first_indices], adjacency, unit_requirements
    ):
        root_ids, row_ids = _unnest(roots[tree_ids], unit_requirements.take(unit_ids))
        pair_keys = root_ids * size + library_ids[row_ids]
        order = np.lexsort((range_ids[row_ids], pair_keys))
        pair_keys = pair_keys[order]
        row_ids = row_ids[order]
        is_group_start = np.diff(pair_keys, prepend=-1) != 0
        group_ids = np.cumsum(is_group_start) - 1
        is_new_range = is_group_start | (np.diff(range_ids[row_ids], prepend=-1) != 0)
        range_counts = np.bincount(group_ids[is_new_range])
        is_divergent = range_counts > 1
        pair_keys = pair_keys[is_group_start][is_divergent]
        offsets = pa.array(np.r_[0, np.cumsum(range_counts[is_divergent])], pa.int32())
        divergent_ranges = ranges.take(row_ids[is_new_range & is_divergent[group_ids]])
        yield pa.record_batch(
            {
                "package": names.take(pair_keys // size),
                "library": names.take(pair_keys % size),
                "requirers": np.bincount(group_ids, requirers[row_ids])[
                    is_divergent
                ].astype(np.int64),
                "ranges": pa.ListArray.from_arrays(offsets, divergent_ranges),
                "direct": direct_keys.take(
                    np.searchsorted(direct_keys, pair_keys), mode="clip"
                )
                == pair_keys,
            }
        )


def _iter_tree_batches(
    root_units: np.ndarray, adjacency: pa.ListArray, unit_requirements: pa.ListArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of whole trees as (`root_units` indices, unit ids); halve oversized batches."""
    size = len(adjacency)
    rows_per_unit = (
        adjacency.value_lengths().to_numpy()
        + unit_requirements.value_lengths().to_numpy()
    )
    pending_batches = np.array_split(
        np.arange(len(root_units)), math.ceil(len(root_units) / _TREES_PER_BATCH)
    )
    while pending_batches:
        batch = pending_batches.pop()
        visited = frontier = batch * size + root_units[batch]
        row_count = 0
        while len(frontier):
            tree_ids, unit_ids = np.divmod(frontier, size)
            row_count += rows_per_unit[unit_ids].sum()
            if row_count > _ROWS_AT_ONCE and len(batch) > 1:
                pending_batches += np.array_split(batch, 2)
                break
            tree_ids, unit_ids = _unnest(tree_ids, adjacency.take(unit_ids))
            frontier = np.setdiff1d(
                np.unique(tree_ids * size + unit_ids), visited, assume_unique=True
            )
            visited = np.concatenate([visited, frontier])
        else:
            yield np.divmod(visited, size)


def _group_into_lists(keys: np.ndarray, values: np.ndarray, size: int) -> pa.ListArray:
    """Group `values` into one list per key in `range(size)`."""
    offsets = np.r_[0, np.cumsum(np.bincount(keys, minlength=size))]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values[np.argsort(keys)]
    )


def _unnest(keys: np.ndarray, lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(keys, lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
