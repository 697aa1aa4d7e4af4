"""Table-driven tests for column expressions."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from depcensus.functions import (
    arrays,
    dates,
    encoding,
    file_names,
    json_values,
    names,
    versions,
)
from depcensus.functions.json_layout import pretty_json


@pytest.fixture
def apply(table):
    """Return a helper that evaluates a column expression and maps each input to its result."""

    def evaluate(expression, inputs, sql_type="string"):
        df = table([(value,) for value in inputs], f"value {sql_type}")
        return dict(df.select("value", expression(F.col("value"))).collect())

    return evaluate


def test_parse_json_fields_requires_single_valid_object(apply):
    # Synthetic, deliberately malformed inputs.
    invalid = [
        "",
        " ",
        "null",
        "[]",
        '[{"a":"x"}]',
        '"text"',
        '{"a":"x"',
        '{"a":"x",}',
        "{'a':'x'}",
        '{"a":"x"} tail',
        '{"a":"x"}{}',
        '{"a":"x"},{}',
        '{"a":"x"}}',
        '{"a":"x"},"b":{}',
        '{"a":"x","b":NaN}',
        '{"a":"x","b":01}',
        '{"a":"x","b":"\n"}',
        '{"a":"x","b":"\\q"}',
        '{"a":"x","b":[1,]}',
        '{"a":"x"} // note',
        '\ufeff{"a":"x"}',
        '{"a":tru}',
        None,
    ]
    valid = [
        '{"a":"x"}',
        ' \r\n{"b":[{"a":1}], "a":"x"}\n',
        '{"a":"y","a":"x"}',
        '{"a":"\\u0078"}',
    ]
    parsed = apply(
        lambda text: F.to_json(json_values.parse_json_fields(text, "a")),
        invalid + valid,
    )
    assert parsed == dict.fromkeys(invalid) | dict.fromkeys(valid, '{"a":"x"}')


def test_json_type_mismatch_returns_null(apply):
    def parse_as_each_type(text):
        readers = json_values.as_string, json_values.as_integer, json_values.as_boolean
        return F.struct(*(read(F.parse_json(text)) for read in readers))

    expected = {
        '"12"': ("12", None, None),
        "12": (None, 12, None),
        "true": (None, None, True),
    }
    expected |= dict.fromkeys(["12.5", "null", "[12]", "{}"], (None, None, None))
    assert apply(parse_as_each_type, expected) == expected


def test_from_base64_requires_padding_and_ignores_whitespace(apply):
    expected = {
        "": b"",
        "QQ==": b"A",
        "QUJD\nRA==\n": b"ABCD",
        " Q\tUI\r\n=\u00a0": b"AB",
    }
    expected |= dict.fromkeys(
        ["QQ", "QQ=", "QQ  ", "Q", "Q===", "QQ==QQ==", "Q-_Q", "QU!D", None]
    )
    assert apply(encoding.from_base64, expected) == expected


def test_to_base64_does_not_wrap_lines(apply):
    assert apply(encoding.to_base64, [b"abc" * 100], "binary") == {
        b"abc" * 100: "YWJj" * 100
    }


def test_pretty_json_preserves_number_literals_nulls_and_deep_nesting(apply):
    unformatted = '{"a":0,"é":[null,{}],"a":1.10,"n":1e400}'
    nested = "[" * 900 + "]" * 900
    formatted = apply(pretty_json, [unformatted, nested, '"\\ud800"', None])
    expected_lines = [
        "{",
        '  "a": 1.10,',
        '  "é": [',
        "    null,",
        "    {}",
        "  ],",
        '  "n": 1e400',
        "}",
    ]
    assert formatted[unformatted].decode().splitlines() == expected_lines
    assert b"".join(formatted[nested].split()) == nested.encode()
    assert json.loads(formatted['"\\ud800"']) == "\ud800"
    assert formatted[None] is None


def test_node_key_lowercases_and_removes_only_spaces_and_hyphens(apply):
    expected = {
        "Tea-Script": "teascript",
        " tea script ": "teascript",
        "É_a.\t": "é_a.\t",
        "-": "",
    }
    assert apply(names.node_key, expected) == expected


def test_polynomial_hash_uses_utf16_code_units(apply):
    def reference_hash(text):
        data, acc = text.encode("utf-16-be"), 0
        for start in range(0, len(data), 2):
            acc = acc * 31 + int.from_bytes(data[start : start + 2], "big")
        return (acc + 2**31) % 2**32 - 2**31

    texts = ["", "bo", "d1", "naïve", "📦box", "a-rather-long-package-name" * 9]
    assert apply(names.polynomial_hash, texts) == {
        text: reference_hash(text) for text in texts
    }
    assert reference_hash("bo") == reference_hash("d1") == 3149


def test_parses_snapshot_file_names(apply):
    def parse_name(name):
        return F.struct(
            file_names.parse_snapshot_time(name), file_names.parse_snapshot_commit(name)
        )

    invalid = [
        "package_NaN_a.json",
        "package_1_a.json.bak",
        "package_1_a.json\n",
        "package_1_.json",
    ]
    invalid += ["package_12345678901234_a.json", "package_١_a.json"]
    expected = {"package_1999_aB3.json": (1, "aB3")} | dict.fromkeys(
        invalid, (None, None)
    )
    assert apply(parse_name, expected) == expected


def test_snapshot_name_preserves_manifest_directory(apply):
    snapshot_names = apply(
        lambda sha: file_names.format_snapshot_name(F.lit(5), sha, "web/bower.json"),
        ["ab"],
    )
    assert snapshot_names == {"ab": "web/bower_5_ab.json"}


def test_parses_archive_file_names(apply):
    invalid = ["2016-06-01-07.json.gz", "2016-06-01-24.json.gz", "2016-02-30-1.json.gz"]
    expected = dict.fromkeys([*invalid, "2016-06-01-7.json.gz.tmp"])
    expected["2016-06-01-7.json.gz"] = datetime(2016, 6, 1, 7)
    assert apply(file_names.archive_hour, expected) == expected


def test_iso_timestamps_require_time_zone(apply):
    expected = {"1970-01-01T00:00:01Z": 1000, "1970-01-01T05:30:02+05:30": 2000}
    expected |= dict.fromkeys(
        ["1970-01-01T00:00:01", "2015-02-29T00:00:00Z", "soon", None]
    )
    assert apply(dates.iso_millis, expected) == expected


def test_day_span():
    assert dates.DaySpan.ending(date(2016, 3, 1), 2).days == [
        date(2016, 2, 29),
        date(2016, 3, 1),
    ]
    with pytest.raises(ValueError, match="at least one day"):
        dates.DaySpan.ending(date(2016, 3, 1), 0)


def test_classifies_version_specs(apply):
    expected = {
        None: "missing",
        " ": "any",
        "latest": "any",
        "git://x": "location",
        "1 || 2": "compound",
        "^1.2": "caret",
        "~1": "tilde",
        ">=1": "comparison",
        " v1.2.3-rc ": "pinned",
        "1.x.x": "wildcard",
        "1.2": "wildcard",
        "LATEST": "other",
        "1.2.3.4": "other",
    }
    assert apply(versions.spec_style, expected) == expected


def test_range_accepts_only_compatible_versions(apply):
    def satisfies_range(case):
        declared = F.split(case, " ")[0]
        latest = F.split(case, " ")[1]
        return versions.range_accepts(
            declared, *map(versions.version_triple, (declared, latest))
        )

    expected = dict.fromkeys(
        ["^1.2.0 1.9.0", "^0.2.0 0.2.5", "~1.2.0 1.2.9", "1.2.3 1.2.3"], True
    )
    expected |= dict.fromkeys(["^1.2.0 2.0.0", "^0.2.0 0.3.0", "^0.0.1 0.0.2"], False)
    expected |= dict.fromkeys(["~1.2.0 1.3.0", "=1.2.3 1.2.4"], False)
    assert apply(satisfies_range, expected) == expected


def test_binary_search(apply):
    sorted_values = [2, 4, 4, 6, 8]
    counts = apply(
        lambda value: arrays.count_below(F.lit(sorted_values), 5, value),
        range(10),
        "int",
    )
    assert counts == {
        value: sum(n < value for n in sorted_values) for value in range(10)
    }


def test_median_skips_nulls(apply):
    expected = {"[3,null,1,2]": 2, "[4,1]": 2.5, "[null]": None, "[]": None}
    assert (
        apply(lambda v: arrays.array_median(F.from_json(v, "array<int>")), expected)
        == expected
    )
