"""Parse landed snapshot files into validated manifests. None of these operators shuffle.

A snapshot is the state of a repository's manifest at one commit: a JSON envelope whose `content`
is the base64-encoded manifest, in a file whose name contains the commit time and id.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depcensus.functions.arrays import merge_maps
from depcensus.functions.binding import let
from depcensus.functions.encoding import from_base64, to_base64
from depcensus.functions.file_names import parse_snapshot_commit, parse_snapshot_time
from depcensus.functions.json_layout import pretty_json
from depcensus.functions.json_values import (
    allow_duplicate_keys,
    as_integer,
    as_string,
    is_object,
    parse_json_fields,
    get_variant_field,
)
from depcensus.functions.names import UNKNOWN
from depcensus.operators.layout import computed_once

OK = "ok"
DELETED = "deleted"
BAD_NAME = "bad_name"
BAD_JSON = "bad_json"
BAD_SHAPE = "bad_shape"

RUNTIME = "dependencies"
DEVELOPMENT = "devDependencies"
SECTIONS = (RUNTIME, DEVELOPMENT)

# Tombstone body for a commit that deleted the manifest, and placeholder URL for unparseable bodies.
DELETED_BODY = '"{}"'
UNREADABLE_URL = "failed-to-parse-url"

FILE_COLUMNS = ("repo", "file_name", "commit_time", "commit_id")

_VERSION_MAP_TYPE = "map<string,string>"


def with_commit(files: DataFrame) -> DataFrame:
    """Add `commit_time` and `commit_id` from the file name; both are null if it is malformed."""
    return files.withColumns(
        {
            "commit_time": parse_snapshot_time("file_name"),
            "commit_id": parse_snapshot_commit("file_name"),
        }
    )


def decode_file_layers(files: DataFrame, *envelope_fields: str) -> DataFrame:
    """Add a `status` and a column per decoded layer, null if the enclosing layer is invalid.

    The layers are `envelope` (the requested fields, as variants), `encoded` (text), `content`
    (bytes), `manifest` (text) and `fields` (name, version and sections). The status identifies
    the outermost error, or is 'ok'.
    """
    allow_duplicate_keys(files.sparkSession)
    body, fields = F.col("body"), F.col("fields")
    status = (
        F.when(F.col("commit_id").isNull(), BAD_NAME)
        .when(body == "", "empty")
        .when(body == DELETED_BODY, DELETED)
        .when(F.col("encoded").isNull(), "bad_envelope")
        .when(F.col("content").isNull(), "bad_base64")
        .when(fields.isNull(), BAD_JSON)
        .when(fields[RUNTIME].isNull() | fields[DEVELOPMENT].isNull(), BAD_SHAPE)
        .otherwise(OK)
    )
    url = F.coalesce(as_string(F.col("envelope.url")), F.lit(UNREADABLE_URL))
    return (
        with_commit(files)
        .withColumn(
            "envelope", parse_json_fields(body, "content", "url", *envelope_fields)
        )
        .withColumns({"encoded": as_string(F.col("envelope.content")), "url": url})
        .withColumn("content", from_base64(F.col("encoded")))
        .withColumn("manifest", F.try_validate_utf8(F.col("content").cast("string")))
        .withColumn("fields", _manifest_fields())
        .withColumn("status", status)
    )


def filter_by_status(snapshots: DataFrame, *statuses: str) -> DataFrame:
    """Return the snapshots with one of the given statuses."""
    return computed_once(snapshots, "status").filter(F.col("status").isin(*statuses))


def parse_snapshots(files: DataFrame, *, with_version: bool = False) -> DataFrame:
    """Parse each file into one row with only the columns needed to build repository history.

    `runtime` and `development` map the dependency names in those sections to their versions. They
    are empty unless the status is 'ok'. Only invalid files keep their `url`, for the quarantine.
    """
    return decode_file_layers(files, "source").select(
        *FILE_COLUMNS,
        "landed_at",
        "status",
        F.when(F.col("status") != OK, F.col("url")).alias("url"),
        F.coalesce("fields.name", F.lit(UNKNOWN)).alias("package"),
        F.coalesce(as_string(F.col("envelope.source")), F.lit(UNKNOWN)).alias("source"),
        _versions_if_ok(RUNTIME).alias("runtime"),
        _versions_if_ok(DEVELOPMENT).alias("development"),
        *(["fields.version"] if with_version else []),
    )


@cache
def effective_versions(prefix: str = "") -> Column:
    """Merge a parsed snapshot's version maps, with runtime taking precedence over development."""
    return merge_maps(F.col(f"{prefix}development"), F.col(f"{prefix}runtime"))


def validate_snapshots(files: DataFrame) -> DataFrame:
    """Return each file's commit, validation status and source URL."""
    return computed_once(
        decode_file_layers(files).select(*FILE_COLUMNS, "status", "url"), "status"
    )


def invalid_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the files to quarantine: those that are not 'ok', with the reason in `status`."""
    report = computed_once(
        snapshots.select("repo", "file_name", "status", "url"), "status"
    )
    return report.filter(F.col("status") != OK)


def decode_envelopes(files: DataFrame) -> DataFrame:
    """Return the text of each parseable manifest with the typed fields of its envelope."""
    return filter_by_status(
        decode_file_layers(files, "sha", "size", "meta"), OK, BAD_SHAPE
    ).select(
        "repo",
        "file_name",
        as_string(F.col("envelope.sha")).alias("blob_sha"),
        as_integer(F.col("envelope.size")).alias("declared_size"),
        as_string(get_variant_field(F.col("envelope.meta"), "etag")).alias("etag"),
        F.octet_length("content").cast("bigint").alias("decoded_bytes"),
        "manifest",
        F.col("fields.name").alias("manifest_name"),
        F.col("fields.version").alias("manifest_version"),
        F.size(F.array_distinct(F.json_object_keys("manifest"))).alias("field_count"),
    )


def encode_manifests(files: DataFrame) -> DataFrame:
    """Encode each valid manifest as unwrapped base64, in original and pretty-printed form."""
    return filter_by_status(decode_file_layers(files), OK).select(
        "repo",
        "file_name",
        to_base64("content").alias("plain_content"),
        to_base64(pretty_json("manifest")).alias("pretty_content"),
    )


def declared_dependencies(snapshots: DataFrame, *keys: str) -> DataFrame:
    """Return one row per parsed snapshot (identified by `keys`), section and dependency.

    A development declaration is not `effective` if the name is also declared for runtime. A
    non-string version is serialized as compact JSON with normalized numbers, so 1.10 becomes
    1.1. Manifest repair preserves the original digits instead.
    """
    return (
        snapshots.select(
            "*", F.explode(_declarations()).alias("dependency", "declarations")
        )
        .select("*", F.posexplode("declarations").alias("precedence", "declaration"))
        .select(
            *keys,
            "declaration.section",
            "dependency",
            "declaration.version",
            (F.col("precedence") == 0).alias("effective"),
            "commit_time",
            "commit_id",
        )
    )


def dependency_counts(snapshots: DataFrame) -> DataFrame:
    """Count the dependencies each valid manifest declares per section, in both, and in either."""

    def has_version_conflict(declarations: Column) -> Column:
        return F.size(F.array_distinct(declarations.version)) > 1

    runtime_count = F.size("runtime")
    dev_count = F.size("development")
    distinct_count = F.size("by_name")
    return (
        filter_by_status(snapshots, OK)
        .withColumn("by_name", F.map_values(_declarations()))
        .select(
            "repo",
            "file_name",
            runtime_count.alias("runtime_count"),
            dev_count.alias("dev_count"),
            (runtime_count + dev_count - distinct_count).alias("shared_count"),
            F.size(F.filter("by_name", has_version_conflict)).alias("conflict_count"),
            distinct_count.alias("distinct_count"),
        )
    )


@cache
def _versions_if_ok(section: str) -> Column:
    versions = F.when(F.col("status") == OK, F.col("fields")[section])
    return merge_maps(versions.otherwise(F.create_map()))


def _declarations() -> Column:
    """Map each dependency of a parsed snapshot to its (section, version) pairs, runtime first."""

    def tag_with_section(column: str, section: str) -> Column:
        tag = F.lit(section).alias("section")
        return F.transform_values(
            column, lambda _, v: F.struct(tag, v.alias("version"))
        )

    return F.map_zip_with(
        tag_with_section("runtime", RUNTIME),
        tag_with_section("development", DEVELOPMENT),
        lambda _, runtime, development: F.array_compact(F.array(runtime, development)),
    )


@cache
def _manifest_fields() -> Column:
    """Parse the name, version and sections of `manifest`; null unless it is a single JSON object.

    A section maps names to versions, keeping duplicate keys, and is null if it has the wrong type.
    Nearly every manifest is parsed in one pass with a typed schema. The rest fall back to variants.
    """
    manifest = F.col("manifest")

    def build_struct(parsed: Column, get_versions: Callable[[str], Column]) -> Column:
        string_fields = (
            as_string(parsed[name]).alias(name) for name in ("name", "version")
        )
        sections = (get_versions(section).alias(section) for section in SECTIONS)
        return F.when(parsed.isNotNull(), F.struct(*string_fields, *sections))

    def from_typed(parsed: Column) -> Column:
        return build_struct(
            parsed, lambda section: F.coalesce(parsed[section], F.create_map())
        )

    def from_variants(parsed: Column) -> Column:
        def parse_section(section: str) -> Column:
            # Parse from the raw text, since a variant would reorder object keys.
            versions = F.from_json(manifest, f"{section} {_VERSION_MAP_TYPE}")[section]
            is_empty = F.coalesce(F.to_json(parsed[section]), F.lit("null")).isin(
                "null", "[]"
            )
            return F.when(is_object(parsed[section]), versions).when(
                is_empty, F.create_map()
            )

        return build_struct(parsed, parse_section)

    typed_fields = parse_json_fields(
        manifest, "name", "version", **dict.fromkeys(SECTIONS, _VERSION_MAP_TYPE)
    )
    variant_fields = parse_json_fields(manifest, "name", "version", *SECTIONS)
    return F.coalesce(let(typed_fields, from_typed), let(variant_fields, from_variants))
