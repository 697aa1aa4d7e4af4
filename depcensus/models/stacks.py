"""K-means clustering of packages into technology stacks based on their dependencies.

Each package is a unit vector with equal weight on each of its libraries. There is one dimension
per library, so centroids are stored as a table with a row per library, never as dense vectors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depcensus.operators.skew import join_skewed, top_per_group
from depcensus.storage import RollingTable, materialize

# Stop when an iteration reduces the mean squared distance by less than this.
_MIN_IMPROVEMENT = 0.005
# Sum weights as fixed-point integers so that identical packages get identical scores.
_FIXED_POINT_SCALE = 2**20


def cluster_stacks(
    links: DataFrame,
    num_clusters: int = 10,
    min_libraries: int = 3,
    num_top_libraries: int = 5,
) -> DataFrame:
    """Return each package's `cluster_id`, squared centroid `distance` and `top_libraries`."""
    library_count = F.count("*")
    packages = links.groupBy("src_key").agg(
        library_count.cast("int").alias("library_count"),
        F.rint(_FIXED_POINT_SCALE / F.sqrt(library_count))
        .cast("bigint")
        .alias("units"),
        F.pmod(F.bit_xor(F.hash("dst_key")), F.lit(num_clusters)).alias("cluster_id"),
    )
    eligible = packages.filter(F.col("library_count") >= min_libraries)
    assignments = materialize(
        _run_kmeans(materialize(join_skewed(links, eligible, "src_key")), num_clusters)
    )

    weight = 1 / F.sqrt("library_count")
    centroids = materialize(
        assignments.groupBy("cluster_id", "dst_key").agg(
            F.sum(weight).alias("mass"),
            F.sum(weight**2).alias("share"),
            F.count("*").alias("users"),
        )
    )
    dot_products = (
        join_skewed(assignments, centroids, ["cluster_id", "dst_key"])
        .groupBy(F.col("src_key").alias("package_key"), "library_count", "cluster_id")
        .agg(F.sum(weight * F.col("mass")).alias("overlap"))
    )
    cluster_size = F.col("members")
    distance = 1 - 2 * F.col("overlap") / cluster_size + F.col("norm") / cluster_size**2
    return (
        join_skewed(
            dot_products,
            _summarise_clusters(centroids, num_top_libraries),
            "cluster_id",
        )
        .withColumn("distance", F.greatest(distance, F.lit(0.0)))
        .select(
            "package_key", "library_count", "cluster_id", "distance", "top_libraries"
        )
    )


def _run_kmeans(links: DataFrame, num_clusters: int) -> DataFrame:
    """Run Lloyd's algorithm, updating `cluster_id` on each package's links until convergence."""
    agg_exprs, metric_exprs = [], {}
    for n in range(num_clusters):
        is_member = F.col("cluster_id") == n
        agg_exprs.append(
            F.sum(F.when(is_member, F.col("units")).otherwise(0)).alias(f"mass_{n}")
        )
        agg_exprs.append(
            F.sum(F.when(is_member, 1 / F.col("library_count"))).alias(f"share_{n}")
        )
        metric_exprs[f"norm_{n}"] = F.sum(
            F.pow(F.col(f"mass_{n}") / _FIXED_POINT_SCALE, 2)
        )
        metric_exprs[f"members_{n}"] = F.rint(F.sum(f"share_{n}"))

    table = RollingTable()
    assignments = links
    prev_objective = 0.0
    while True:
        centroids, metrics = table.save(
            assignments.groupBy("dst_key").agg(*agg_exprs), **metric_exprs
        )
        sizes = {
            n: metrics[f"members_{n}"]
            for n in range(num_clusters)
            if metrics[f"members_{n}"]
        }
        if not sizes:
            break
        distances = (
            _centroid_distance(n, size, metrics[f"norm_{n}"])
            for n, size in sizes.items()
        )
        nearest = (
            join_skewed(links, centroids, "dst_key")
            .groupBy("src_key", "library_count")
            .agg(F.array_min(F.array(*distances)).cluster_id.alias("cluster_id"))
        )
        assignments = join_skewed(
            links.drop("cluster_id"), nearest.drop("library_count"), "src_key"
        )
        objective = sum(metrics[f"norm_{n}"] / sizes[n] for n in sizes) / sum(
            sizes.values()
        )
        if objective - prev_objective < _MIN_IMPROVEMENT:
            break
        prev_objective = objective
    return assignments


def _centroid_distance(
    cluster_id: int, cluster_size: float, squared_norm: float
) -> Column:
    """Return a (squared distance, cluster id) struct, omitting the package's constant norm of 1."""
    dot_product = F.sum(f"mass_{cluster_id}") / (
        _FIXED_POINT_SCALE * cluster_size * F.sqrt("library_count")
    )
    distance = squared_norm / cluster_size**2 - 2 * dot_product
    return F.struct(distance.alias("distance"), F.lit(cluster_id).alias("cluster_id"))


def _summarise_clusters(centroids: DataFrame, num_top_libraries: int) -> DataFrame:
    """Return each cluster's size (`members`), squared vector-sum `norm` and `top_libraries`."""
    ranking = F.sort_array(F.collect_list(F.struct("place", "dst_key")))
    top_libraries = (
        top_per_group(
            centroids, ["cluster_id"], [F.desc("users"), "dst_key"], num_top_libraries
        )
        .groupBy("cluster_id")
        .agg(ranking.dst_key.alias("top_libraries"))
    )
    totals = centroids.groupBy("cluster_id").agg(
        F.rint(F.sum("share")).alias("members"), F.sum(F.pow("mass", 2)).alias("norm")
    )
    return totals.join(top_libraries, "cluster_id")
