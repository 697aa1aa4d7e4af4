"""Parsing and comparison of semver ranges declared in manifests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from depcensus.functions.binding import let

PARTS = ("major", "minor", "patch")

# One version with at most one operator, such as ^1.2.3.
_PLAIN_VERSION_PATTERN = r"^ *[\^~=v]?(\d{1,9})\.(\d{1,9})\.(\d{1,9}) *\z"

# Patterns for classifying a trimmed range. The first match takes precedence.
_RANGE_STYLE_PATTERNS = (
    ("any", r"^(\*|latest)?\z"),
    ("location", r"[/:]"),
    ("compound", r"\|\|| - "),
    ("caret", r"^\^"),
    ("tilde", r"^~"),
    ("comparison", r"^[<>]"),
    ("pinned", r"^[=v]?\d+\.\d+\.\d+([-+]|\z)"),
    ("wildcard", r"^\d+(\.\d+)?(\.[xX*]){0,2}\z"),
)


def is_plain(version: Column) -> Column:
    """Check whether a range is `major.minor.patch` with an optional ^, ~, = or v prefix."""
    return version.rlike(_PLAIN_VERSION_PATTERN)


def version_triple(version: Column) -> Column:
    """Parse a plain range into a (major, minor, patch) struct that sorts by version; else null."""
    components = [
        F.regexp_extract(version, _PLAIN_VERSION_PATTERN, group)
        .try_cast("int")
        .alias(part)
        for group, part in enumerate(PARTS, start=1)
    ]
    return F.when(is_plain(version), F.struct(*components))


def format_triple(triple: Column) -> Column:
    """Format a version triple as `major.minor.patch`."""
    return F.concat_ws(".", *(triple[part].cast("string") for part in PARTS))


def first_difference(left: Column, right: Column) -> Column:
    """Return the name of the first component that differs between two triples, or null if equal."""
    return F.coalesce(*(F.when(left[part] != right[part], part) for part in PARTS))


def range_accepts(version: Column, base: Column, candidate: Column) -> Column:
    """Check whether `candidate` satisfies a plain range whose version triple is `base`.

    Assumes `candidate >= base`.
    """
    operator = F.left(F.trim(version), F.lit(1))
    same_major = base.major == candidate.major
    same_minor = same_major & (base.minor == candidate.minor)
    within_caret = (same_major & (base.major > 0)) | (same_minor & (base.minor > 0))
    return (
        (base == candidate)
        | ((operator == "~") & same_minor)
        | ((operator == "^") & within_caret)
    )


def range_bounds(version: Column) -> Column:
    """Return a plain range's bounds as triples: `least` (inclusive) and `beyond` (exclusive)."""
    operator = F.left(F.trim(version), F.lit(1))

    def compute_bounds(base: Column) -> Column:
        def make_triple(*components: Column | int) -> Column:
            return F.struct(
                *(
                    F.lit(n).alias(part)
                    for n, part in zip(components, PARTS, strict=True)
                )
            )

        is_caret = operator == "^"
        pins_minor = (operator == "~") | (is_caret & (base.minor > 0))
        upper_bound = (
            F.when(is_caret & (base.major > 0), make_triple(base.major + 1, 0, 0))
            .when(pins_minor, make_triple(base.major, base.minor + 1, 0))
            .otherwise(make_triple(base.major, base.minor, base.patch + 1))
        )
        return F.struct(upper_bound.alias("beyond"), base.alias("least"))

    return let(version_triple(version), compute_bounds)


def min_versions_required(ranges: Column) -> Column:
    """Return the minimum number of versions needed to satisfy an array of `range_bounds` structs.

    Greedily scans the ranges in order of upper bound. A range needs an additional version if it
    starts at or above the upper bound of the last selected range.
    """

    def make_state(version_count: Column, upper_bound: Column) -> Column:
        return F.struct(version_count.alias("versions"), upper_bound.alias("beyond"))

    def update_state(acc: Column, bounds: Column) -> Column:
        is_satisfied = bounds.least < acc.beyond
        return F.when(is_satisfied, acc).otherwise(
            make_state(acc.versions + 1, bounds.beyond)
        )

    initial_state = make_state(F.lit(0), F.get(ranges, -1).beyond)
    return F.aggregate(F.sort_array(ranges), initial_state, update_state).versions


def bump_kind(old: Column, new: Column) -> Column:
    """Classify the change between two triples as major, minor, patch, downgrade, same or unclear."""
    return (
        F.when(old.isNull() | new.isNull(), "unclear")
        .when(new == old, "same")
        .when(new < old, "downgrade")
        .otherwise(first_difference(old, new))
    )


def spec_style(version: Column) -> Column:
    """Classify a version range by constraint style, such as pinned, caret or wildcard."""
    matches = [
        F.when(F.trim(version).rlike(pattern), style)
        for style, pattern in _RANGE_STYLE_PATTERNS
    ]
    return F.coalesce(F.when(version.isNull(), "missing"), *matches, F.lit("other"))
