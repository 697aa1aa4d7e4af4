"""Queries on library adoption, versioning and co-occurrence."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from depcensus.analytics import adoption, risks, similarity, together, versioning
from depcensus.operators.intervals import continuous_dependency_intervals
from depcensus.operators.vertices import package_vertices
from depcensus.plans.publish import store_adopter_sketches
from depcensus.queries import inputs
from depcensus.queries.documents import dependency_intervals
from depcensus.queries.inputs import REPORT_DAY
from depcensus.storage import new_work_folder


def dependency_churn_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count additions, updates and removals per library and month."""
    return adoption.compute_monthly_churn(inputs.events(spark, data_dir))


def adoption_cohorts(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Compute retention for each quarterly adoption cohort."""
    return adoption.adoption_cohorts(
        dependency_intervals(spark, data_dir), day + timedelta(days=1)
    )


def dependency_survival(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Estimate dependency survival probability at three months, one year and two years."""
    return adoption.estimate_survival(
        continuous_dependency_intervals(inputs.events(spark, data_dir)), day
    )


def approx_distinct_adopters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store yearly adopter sketches per library and use them to estimate distinct counts."""
    documents = inputs.package_docs(spark, data_dir)
    sketches = store_adopter_sketches(documents, new_work_folder(spark, "adopters"))
    return adoption.estimate_adopters_by_period(sketches)


def approx_version_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lifetime of declared versions for each library."""
    return adoption.estimate_version_lifetimes(dependency_intervals(spark, data_dir))


def version_share(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Break down each library's current usage by declared version range."""
    return versioning.version_share(inputs.events(spark, data_dir), day)


def version_spec_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how strictly packages pin their dependencies, by year."""
    return versioning.count_range_styles(inputs.events(spark, data_dir))


def version_bump_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each library's version changes by bump type."""
    return versioning.count_bump_kinds(inputs.events(spark, data_dir))


def upgrade_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long a library's dependents take to upgrade to each release line."""
    return versioning.upgrade_lag(inputs.events(spark, data_dir))


def outdated_dependencies(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """List the current dependencies whose range excludes the library's latest version."""
    return versioning.find_outdated_dependencies(
        dependency_intervals(spark, data_dir), day
    )


def version_conflicts(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Find libraries for which a package must install multiple versions."""
    return risks.version_conflicts(inputs.events(spark, data_dir), day)


def dormant_libraries(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Find libraries that are still in use but have not changed for over a year."""
    vertices = package_vertices(inputs.package_docs(spark, data_dir))
    return risks.dormant_libraries(inputs.events(spark, data_dir), vertices, day)


def library_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer migrations from commits that remove one library and add another."""
    return together.find_migrations(inputs.events(spark, data_dir))


def co_used_libraries(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """List the top ten co-occurring libraries for each library."""
    return together.find_co_occurring_libraries(inputs.links(spark, data_dir, day))


def frequent_library_sets(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Mine frequent itemsets of libraries that packages use together."""
    return together.find_frequent_itemsets(inputs.links(spark, data_dir, day))


def similar_packages(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Find packages with near-duplicate dependencies: copies and templates that inflate usage."""
    return similarity.find_similar_packages(inputs.links(spark, data_dir, day))
