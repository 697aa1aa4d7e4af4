"""Cluster near-duplicate documents using MinHash LSH over word shingles.

Documents with identical shingle sets collapse into one node, and nodes that match on a signature
band share an LSH bucket. Two passes avoid expanding a bucket into all of its pairs:

1. Each node is compared only with its bucket's leader (the smallest node ID). This takes linear
   time and merges most of a large duplicate cluster into one connected component.
2. In buckets that still span multiple components, nodes outside the largest component are compared
   with all other nodes, in tiles of bounded size, so no edge between components is missed.

Both passes select candidates by signature, then verify them against the full shingle sets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depcensus.llm.minhash import MinHash
from depcensus.llm.relations import (
    join_skewed_groups,
    locator,
    materialize_lookup_table,
    hash_bucket,
    filter_kept_documents,
)
from depcensus.llm.stars import star_components
from depcensus.llm.tasks import map_tiles, apply_text_udf
from depcensus.operators.skew import join_skewed
from depcensus.storage import materialize

# Target size of each side of a tile, for signature and full-set comparisons respectively.
TILE_SIGNATURES = 512
TILE_SHINGLES = 100_000

# Small enough for a block's hashes to stay in the CPU cache across all hash functions.
_SKETCH_BLOCK_BYTES = 1 << 18
_MAX_RANK = 2**63 - 1


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept, locator) for each input row.

    A component's ID is its smallest `doc_id`, with nulls ordered last, and that row is marked
    `kept`. Text is ASCII-lowercased. A text shorter than the shingle size forms a single shingle;
    a text that is null or has no words never matches. Each row is compared on its own text, even
    if IDs are duplicated.
    """
    sketch_schema = "n_shingles bigint, set_digest binary, signature binary"
    sketch = apply_text_udf(
        documents, minhash.sketch, sketch_schema, _SKETCH_BLOCK_BYTES
    )
    sketches = documents.select(
        "doc_id", locator().alias("locator"), sketch.alias("sketch")
    )
    sketches = materialize(sketches.select("doc_id", "locator", "sketch.*"))
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest", "n_shingles", "signature")
        .agg(
            F.min("doc_id").alias("least_id"),
            F.min("locator").alias("locator"),
            F.count("*").alias("group_size"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    component_ids = _assign_component_ids(
        nodes, _find_components(nodes, documents, minhash)
    )
    component_id = F.coalesce("component_id", "doc_id")
    return join_skewed_groups(sketches, component_ids, "set_digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "locator",
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the rows marked `kept` by `find_near_duplicates`, preserving all input columns."""
    return filter_kept_documents(documents, find_near_duplicates(documents, minhash))


def _find_components(
    nodes: DataFrame, documents: DataFrame, minhash: MinHash
) -> DataFrame:
    """Assign a connected `component` to each `node` that shares an LSH bucket with another."""
    members = materialize(_find_shared_buckets(nodes, minhash))
    shingle_sets = materialize(
        _build_shingle_sets(nodes.join(members, "node", "semi"), documents, minhash)
    )
    sketches = nodes.select("node", "n_shingles", "signature").join(
        shingle_sets, "node", "semi"
    )

    singletons = materialize(sketches).withColumns(
        {"component": F.col("node"), "cell": F.col("node")}
    )
    components = _merge_components(
        singletons, _build_leader_tiles(members, singletons), shingle_sets, minhash
    )
    components = materialize(_split_into_cells(components))
    return _merge_components(
        components, _build_remaining_tiles(members, components), shingle_sets, minhash
    )


def _find_shared_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return (bucket, node, leader, group_size) for LSH buckets with more than one node."""
    band_width = minhash.rows_per_band
    band_starts = F.explode(F.lit(list(range(1, minhash.minima, band_width)))).alias(
        "start"
    )
    bucket = F.xxhash64("start", F.substring("signature", F.col("start"), band_width))
    bands = nodes.select("node", "signature", band_starts).select(
        "node", bucket.alias("bucket")
    )
    buckets = bands.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("group_size")
    )
    return join_skewed_groups(bands, buckets.filter("group_size > 1"), "bucket")


def _build_shingle_sets(
    nodes: DataFrame, documents: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return (node, shingles) for `nodes` only, as shingle sets take more space than the text."""
    node_lookup = materialize_lookup_table(
        nodes.select("locator", "node", "set_digest")
    )
    texts = (
        documents.select(locator().alias("locator"), "text")
        .join(node_lookup, "locator")
        .distinct()
    )
    shingle_set = apply_text_udf(
        texts, minhash.full_sets, "set_digest binary, shingles binary"
    )
    return (
        texts.select("node", "set_digest", shingle_set.alias("found"))
        .filter("found.set_digest = set_digest")
        .select("node", "found.shingles")
    )


def _build_leader_tiles(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Build tiles that compare each node with the leaders of its buckets."""
    non_leaders = members.filter("node != leader").select(
        "node", F.col("leader").alias("cell")
    )
    probes = materialize(non_leaders.distinct())
    assignments = _replicate_cells_to_tiles(
        probes, sketches, F.count("*") / TILE_SIGNATURES
    )
    rank = (~F.col("is_probe")).cast("bigint")
    return join_skewed(assignments, sketches, "node").withColumn("rank", rank)


def _build_remaining_tiles(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Build tiles that compare nodes outside a bucket's largest component with the whole bucket."""
    entries = members.select("bucket", "node").join(sketches, "node")
    largest = F.max(F.struct("count", "component"))
    multi_component_buckets = (
        entries.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("group_size"),
            (F.sum("count") - largest["count"]).alias("outsiders"),
            largest.component.alias("main"),
        )
        .filter("outsiders > 0")
    )
    in_largest = F.col("component") == F.col("main")
    n_rows, n_cols = (
        F.ceil(F.col(size_col) / TILE_SIGNATURES)
        for size_col in ("outsiders", "group_size")
    )

    def assign_tile(row: Column, col: Column, is_probe: bool) -> Column:
        tile = F.xxhash64("bucket", row, col)
        return F.struct(tile.alias("tile"), F.lit(is_probe).alias("is_probe"))

    target_tiles = F.transform(
        _index_range(n_rows),
        lambda row: assign_tile(row, hash_bucket("node", n_cols), False),
    )
    probe_tiles = F.transform(
        _index_range(n_cols),
        lambda col: assign_tile(hash_bucket("node", n_rows), col, True),
    )
    return join_skewed_groups(entries, multi_component_buckets, "bucket").select(
        "node",
        "cell",
        "signature",
        F.when(in_largest, _MAX_RANK).otherwise(F.col("component")).alias("rank"),
        F.inline(
            F.when(in_largest, target_tiles).otherwise(
                F.concat(target_tiles, probe_tiles)
            )
        ),
    )


def _merge_components(
    sketches: DataFrame, tiles: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Merge components connected by a verified match in `tiles` and return the updated sketches."""
    tiles = tiles.select("tile", "is_probe", "node", "cell", "rank", "signature")
    candidates = map_tiles(tiles, minhash.likely_cells, "node", "cell").distinct()
    probes = materialize(candidates.join(sketches.select("node", "n_shingles"), "node"))
    assignments = _replicate_cells_to_tiles(
        probes, sketches, F.sum("n_shingles") / TILE_SHINGLES
    )
    assignments = join_skewed(assignments, sketches.select("node", "component"), "node")
    edges = map_tiles(
        assignments.join(shingle_sets, "node"), minhash.confirmed_links, "a", "b"
    )
    roots = star_components(edges).withColumnRenamed("node", "component")
    merged = join_skewed(sketches, roots, "component", "left")
    return merged.withColumn("component", F.coalesce("root", "component")).drop("root")


def _replicate_cells_to_tiles(
    probes: DataFrame, sketches: DataFrame, load: Column
) -> DataFrame:
    """Salt each cell's probes across ceil(`load`) tiles and replicate the cell to each of them.

    Returns (tile, node, is_probe).
    """
    tile_counts = probes.groupBy("cell").agg(F.ceil(load).alias("tiles"))
    salted_probes = join_skewed(probes, tile_counts, "cell").select(
        "cell",
        "node",
        F.lit(True).alias("is_probe"),
        hash_bucket("node", F.col("tiles")).alias("number"),
    )
    replicated_targets = sketches.join(tile_counts, "cell").select(
        "cell", "node", F.lit(False), F.explode(_index_range(F.col("tiles")))
    )
    tile = F.xxhash64("cell", "number").alias("tile")
    return salted_probes.union(replicated_targets).select(tile, "node", "is_probe")


def _split_into_cells(sketches: DataFrame) -> DataFrame:
    """Hash-partition each component into cells whose shingle sets fill one side of a tile."""
    cell_counts = sketches.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / TILE_SHINGLES).alias("parts")
    )
    cell = F.xxhash64("component", hash_bucket("node", F.col("parts")))
    return (
        join_skewed(sketches, cell_counts, "component")
        .withColumn("cell", cell)
        .drop("parts")
    )


def _assign_component_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return (set_digest, group_size, component_id), omitting single-row sets with no component."""
    clustered_nodes = (
        nodes.join(components.select("node", "component"), "node", "left")
        .filter(F.col("component").isNotNull() | (F.col("group_size") > 1))
        .withColumn("component", F.coalesce("component", "node"))
    )
    component_ids = clustered_nodes.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    labeled_nodes = join_skewed(clustered_nodes, component_ids, "component")
    return labeled_nodes.select("set_digest", "group_size", "component_id")


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), count - 1)
