"""Repair malformed manifests. None of these steps requires a shuffle.

Raw text is modified only if it fails to parse. Parsed manifests are then normalized to the package
manager's conventions. Every change is recorded in `repairs`, and no values are inferred for
truncated files or unreadable sections.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depcensus.functions.arrays import map_from_entries_keep_last
from depcensus.functions.encoding import to_base64
from depcensus.functions.json_values import (
    STRING_LITERAL,
    as_string,
    is_object,
    get_variant_field,
    parse_strictly,
    remove_outside_strings,
    quote_numbers,
)
from depcensus.operators.snapshots import (
    BAD_NAME,
    DELETED,
    SECTIONS,
    decode_file_layers,
)

INTACT = "intact"
HEALED = "healed"
BEYOND_REPAIR = "beyond_repair"

_BYTE_ORDER_MARK = "^\ufeff"
# Matches the base and incoming sides of a merge conflict, or any remaining marker line.
_MERGE_CONFLICT_PATTERN = (
    r"(?ms)^(?:={7}|\|{7}).*?^>{7}[^\n]*+\n?|^(?:<{7}|={7}|>{7})[^\n]*+\n?"
)
_COMMENT = r"//[^\n]*+|(?s:/\*.*?\*/)"
_TRAILING_COMMA = r",(?=\s*+[}\]])"
_VERSION_PREFIX = r"^[=v\s]+(?=\d+\.\d+\.\d)"
# Matches an entry in an array-valued section: a name and an optional version range.
_LISTED_DEPENDENCY = r"^\s*(@?[^@\s<>=~^]+)[@\s]*(.*)"
# A string-valued section counts as a dependency list only if every token is `name@range`.
_DEPENDENCY_LIST_PATTERN = r"^(?:[\s,]*+@?[^@\s,]++@[^@\s,]++)++[\s,]*+\z"
_TRIMMED_STRING = f'(?!" ){STRING_LITERAL}(?<! ")'
# Matches the compact JSON of a section that is empty or has only trimmed names and ranges.
_WELL_FORMED_SECTION = (
    rf"^(?:null|\[]|\{{(?:{_TRIMMED_STRING}:{_TRIMMED_STRING},?)*+}})\z"
)
_ANY_VERSION = "*"


def repair_manifests(files: DataFrame) -> DataFrame:
    """Repair each file, reporting its original `status`, its `outcome` and the `repairs` applied.

    A repaired file has its new manifest both in `healed_manifest` and embedded in `body`, so the
    result is a drop-in replacement for `files` in any job.
    """
    df = _with_corrections(_with_parsed_manifest(decode_file_layers(files)))
    sections = (get_variant_field(F.col("document"), section) for section in SECTIONS)
    outcome = (
        F.when(F.col("status") == DELETED, INTACT)
        .when(
            (F.col("status") == BAD_NAME) | ~is_object(F.col("document")), BEYOND_REPAIR
        )
        .when(F.greatest(*map(_is_unreadable, sections)), BEYOND_REPAIR)
        .when(F.size("repairs") > 0, HEALED)
        .otherwise(INTACT)
    )
    is_repaired = F.col("outcome") == HEALED
    manifest = F.col("healed_manifest")
    body_updates = {
        "content": to_base64(manifest.cast("binary")),
        "size": F.octet_length(manifest),
    }
    new_manifest = _replace_json_members(F.col("document"), F.col("corrections"))
    new_body = _replace_json_members(
        F.try_parse_json("body"), _non_null_members(body_updates)
    )
    return (
        df.withColumn("outcome", outcome)
        .withColumn("healed_manifest", F.when(is_repaired, new_manifest))
        .select(
            "repo",
            "file_name",
            "status",
            "outcome",
            F.when(is_repaired, F.col("repairs")).otherwise(F.array()).alias("repairs"),
            "healed_manifest",
            F.when(is_repaired, new_body).otherwise(F.col("body")).alias("body"),
            "landed_at",
        )
    )


def _with_parsed_manifest(df: DataFrame) -> DataFrame:
    """Repair encoding and syntax errors, then add the parsed manifest as a variant column."""
    df = df.withColumn("repairs", F.array().cast("array<string>"))
    undecoded = F.when(F.col("content").isNull(), F.col("encoded"))
    clean_base64 = F.regexp_replace(
        F.translate(undecoded, "-_", "+/"), "[^A-Za-z0-9+/]", ""
    )
    df = _apply_repair(
        df, "content", "base64", F.try_to_binary(clean_base64, F.lit("base64"))
    )
    df = df.withColumn("manifest", F.try_validate_utf8(F.col("content").cast("string")))
    latin_1 = F.when(F.col("manifest").isNull(), F.decode("content", "ISO-8859-1"))
    df = _apply_repair(df, "manifest", "latin_1", latin_1)

    malformed_text = F.when(F.col("fields").isNull(), F.col("manifest"))
    text_repairs = {
        "byte_order_mark": F.regexp_replace(malformed_text, _BYTE_ORDER_MARK, ""),
        "conflict_markers": F.regexp_replace(
            malformed_text, _MERGE_CONFLICT_PATTERN, ""
        ),
        "comments": remove_outside_strings(malformed_text, _COMMENT),
        "trailing_commas": remove_outside_strings(malformed_text, _TRAILING_COMMA),
    }
    for repair_name, repaired in text_repairs.items():
        df = _apply_repair(
            df, "manifest", repair_name, F.nullif(repaired, F.col("manifest"))
        )
    return df.withColumn("document", parse_strictly(F.col("manifest"), "variant"))


def _with_corrections(df: DataFrame) -> DataFrame:
    """Add `corrections`, mapping each nonconforming field of `document` to its normalized value."""

    def get_string(field: str) -> Column:
        return as_string(get_variant_field(F.col("document"), field))

    def expand_shorthand(field: str, long_form: Column) -> Column:
        return F.when(get_string(field).isNotNull(), F.to_variant_object(long_form))

    name = get_string("name")
    version = get_string("version")
    command = F.substring_index(F.trim(name), "/", -1)
    repository = F.struct(
        F.lit("git").alias("type"), get_string("repository").alias("url")
    )
    corrections = {
        "name": F.nullif(F.trim(name), name),
        "version": F.nullif(
            F.trim(F.regexp_replace(version, _VERSION_PREFIX, "")), version
        ),
        **{section: _corrected_section(section) for section in SECTIONS},
        "keywords": expand_shorthand(
            "keywords", F.split(get_string("keywords"), r",\s*")
        ),
        "repository": expand_shorthand("repository", repository),
        "bugs": expand_shorthand("bugs", F.struct(get_string("bugs").alias("url"))),
        "bin": expand_shorthand(
            "bin", F.when(command != "", F.create_map(command, get_string("bin")))
        ),
        "man": expand_shorthand("man", F.array(get_string("man"))),
    }
    df = df.withColumn("corrections", _non_null_members(corrections))
    return df.withColumn("repairs", F.concat("repairs", F.map_keys("corrections")))


def _is_unreadable(section: Column) -> Column:
    """Check whether a section is present but is not an object, array or dependency list string."""
    is_container = F.to_json(section).rlike(r"^(?:[\[{]|null)")
    return ~is_container & _listed_items(section).isNull()


def _listed_items(section: Column) -> Column:
    """Return the items of an array or dependency list string, or null for any other section."""
    text = as_string(section)
    return F.coalesce(
        F.transform(F.try_variant_get(section, "$", "array<variant>"), as_string),
        F.when(text.rlike(_DEPENDENCY_LIST_PATTERN), F.split(text, r"[\s,]+")),
    )


def _corrected_section(field: str) -> Column:
    """Normalize a section to an object of trimmed names and ranges; null if already well formed."""

    def make_entry(name: Column, version_range: Column) -> Column:
        normalized_range = F.coalesce(F.trim(version_range), F.lit(_ANY_VERSION))
        return F.struct(F.trim(name).alias("key"), normalized_range.alias("value"))

    def parse_member(member: Column) -> Column:
        nested_version = as_string(get_variant_field(member.value, "version"))
        return make_entry(
            member.key, F.coalesce(as_string(member.value), nested_version)
        )

    def parse_item(item: Column) -> Column:
        name, version_range = (
            F.regexp_extract(item, _LISTED_DEPENDENCY, n) for n in (1, 2)
        )
        return make_entry(name, F.when(version_range != "", version_range))

    section = get_variant_field(F.col("document"), field)
    # Quote numbers in the raw text before parsing, because 1.10 and 1.1 are different versions.
    quoted_section = get_variant_field(
        parse_strictly(quote_numbers(F.col("manifest")), "variant"), field
    )
    entries = F.coalesce(
        F.transform(F.map_entries(_variant_to_map(quoted_section)), parse_member),
        F.transform(_listed_items(section), parse_item),
    )
    versions = map_from_entries_keep_last(
        F.filter(entries, lambda entry: entry.key != "")
    )
    return F.when(
        ~F.to_json(section).rlike(_WELL_FORMED_SECTION), F.to_variant_object(versions)
    )


def _apply_repair(
    df: DataFrame, column: str, repair_name: str, repaired: Column
) -> DataFrame:
    """Where `repaired` is not null, write it to `column` and append `repair_name` to `repairs`."""
    updated_repairs = F.when(
        F.col("repaired").isNotNull(), F.array_append("repairs", repair_name)
    )
    return df.withColumn("repaired", repaired).withColumns(
        {
            column: F.coalesce("repaired", column),
            "repairs": F.coalesce(updated_repairs, "repairs"),
        }
    )


def _variant_to_map(json_object: Column) -> Column:
    return F.try_variant_get(json_object, "$", "map<string,variant>")


def _non_null_members(values: Mapping[str, Column]) -> Column:
    variants = F.array(*(value.cast("variant") for value in values.values()))
    members = F.map_from_arrays(F.lit(list(values)), variants)
    return F.map_filter(members, lambda _, value: value.isNotNull())


def _replace_json_members(json_object: Column, updates: Column) -> Column:
    """Merge `updates` into a variant object and serialize the result as JSON."""
    unchanged = F.map_filter(
        _variant_to_map(json_object), lambda key, _: ~F.map_contains_key(updates, key)
    )
    return F.to_json(F.map_concat(unchanged, updates))
