"""Tests for validating, decoding and repairing snapshot files, using synthetic corrupt data."""

import base64
import json

from depcensus.operators import snapshots
from depcensus.plans import normalise
from depcensus.queries import manifests
from tests.builders import (
    LANDED_AT,
    to_multiset,
    make_snapshot_body,
    collect_multiset,
    make_snapshot,
    make_manifest,
)


def collect_in_file_order(df, *columns):
    """Collect columns by commit time, which is input order for files numbered with `enumerate`."""
    rows = snapshots.with_commit(df).orderBy("commit_time").select(*columns).collect()
    return [tuple(row) for row in rows]


def test_status_reports_outermost_invalid_layer(table):
    cases = [
        ("", "empty"),
        ('"{}"', "deleted"),
        (" ", "bad_envelope"),
        ("{}", "bad_envelope"),
        ('{"content": 1234}', "bad_envelope"),
        (make_snapshot_body({})[:-1], "bad_envelope"),
        ('{"content":"e30="},"end of text":null}} garbage', "bad_envelope"),
        (make_snapshot_body('{},"end of text":null}} garbage'), "bad_json"),
        ('{"content": "e30"}', "bad_base64"),
        ('{"content": ""}', "bad_json"),
        (make_snapshot_body('{"name": "a",}'), "bad_json"),
        (make_snapshot_body("\ufeff{}"), "bad_json"),
        (make_snapshot_body('{"name": "é"}'.encode("latin-1")), "bad_json"),
        (make_snapshot_body('"text"'), "bad_json"),
        (make_snapshot_body('{"dependencies": [1,]}'), "bad_json"),
        (make_snapshot_body({"dependencies": ["a"]}), "bad_shape"),
        (make_snapshot_body({"dependencies": "[]"}), "bad_shape"),
        (make_snapshot_body({"devDependencies": ""}), "bad_shape"),
        (make_snapshot_body('{"dependencies": {}, "dependencies": 1}'), "bad_shape"),
        (make_snapshot_body('{"dependencies": 1, "dependencies": {}}'), "ok"),
        (make_snapshot_body({"dependencies": [], "devDependencies": None}), "ok"),
        ('{"content": 1, "content": "e30="}', "ok"),
    ]
    files_df = table(
        [make_snapshot(n, body) for n, (body, _) in enumerate(cases)], "snapshot_files"
    )
    assert (
        collect_in_file_order(snapshots.decode_file_layers(files_df), "body", "status")
        == cases
    )


def test_quarantines_all_invalid_files_with_their_urls(spark, table, tmp_path):
    files = [
        make_snapshot(1, make_manifest()),
        make_snapshot(2, make_snapshot_body("{", url="http://host.example/2")),
        make_snapshot(3, '{"url": 3}'),
        (
            "ann/app",
            "package_NaN_c4.json",
            make_snapshot_body({}, url="http://host.example/4"),
            LANDED_AT,
        ),
    ]
    assert (
        normalise.validate(table(files, "snapshot_files"), str(tmp_path)).count() == 4
    )
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/quarantine"), "status", "url"
    ) == to_multiset(
        [
            ("bad_json", "http://host.example/2"),
            ("bad_envelope", snapshots.UNREADABLE_URL),
            ("bad_name", "http://host.example/4"),
        ]
    )


def test_parses_runtime_and_dev_dependencies_of_any_json_type(table):
    both_sections = """{"dependencies": {"a": "1", "b": null, "a": " 2 ", "\\u00e9": 2, "c": null},
               "devDependencies": {"a": "3", "b": null, "c": "", "d": {"z": [1, 2], "y": 1.0}}}"""
    dev_only = (
        '{"dependencies": [], "devDependencies": {"d": "1", "d": {"z": 1, "y": 1.0}}}'
    )
    files = [
        make_snapshot(1, make_snapshot_body(both_sections)),
        make_snapshot(2, make_snapshot_body(dev_only)),
        make_snapshot(3, {}),
    ]
    parsed_df = snapshots.parse_snapshots(
        table([*files, make_snapshot(4, "")], "snapshot_files")
    )
    dependencies_df = snapshots.declared_dependencies(parsed_df).drop("commit_id")
    assert collect_multiset(dependencies_df) == to_multiset(
        [
            ("dependencies", "a", " 2 ", True, 1),
            ("dependencies", "b", None, True, 1),
            ("dependencies", "c", None, True, 1),
            ("dependencies", "é", "2", True, 1),
            ("devDependencies", "a", "3", False, 1),
            ("devDependencies", "b", None, False, 1),
            ("devDependencies", "c", "", False, 1),
            ("devDependencies", "d", '{"z":[1,2],"y":1.0}', True, 1),
            ("devDependencies", "d", '{"z":1,"y":1.0}', True, 2),
        ]
    )
    counts_df = snapshots.dependency_counts(parsed_df).drop("repo", "file_name")
    assert collect_multiset(counts_df) == to_multiset(
        [(4, 4, 3, 2, 5), (0, 1, 0, 0, 1), (0, 0, 0, 0, 0)]
    )


def test_numeric_versions_are_normalised_by_value(table):
    file = make_snapshot(
        1, make_snapshot_body('{"dependencies": {"a": 1.10, "b": 1e3, "c": 20}}')
    )
    parsed_df = snapshots.parse_snapshots(table([file], "snapshot_files"))
    assert parsed_df.first().runtime == {"a": "1.1", "b": "1000.0", "c": "20"}


def test_decoding_preserves_text_and_validates_field_types(table):
    manifest = '{"name": " ünï ",\r\n "version": 1, "x": 1, "x": 2}\n'
    body = make_snapshot_body(manifest, sha="abc", size="47", meta={"etag": 'W/"1"'})
    decoded_df = snapshots.decode_envelopes(
        table([make_snapshot(1, body)], "snapshot_files")
    )
    expected = (
        "abc",
        None,
        'W/"1"',
        len(manifest.encode()),
        manifest,
        " ünï ",
        None,
        3,
    )
    assert decoded_df.first()[2:] == expected


def test_manifest_encoding_round_trips(spark, data_dir):
    valid_count = (
        manifests.validate_snapshots(spark, data_dir).filter("status = 'ok'").count()
    )
    decoded_df = manifests.decode_envelopes(spark, data_dir)
    encoded_df = manifests.encode_manifests(spark, data_dir)
    rows = encoded_df.join(decoded_df, ["repo", "file_name"]).collect()
    assert len(rows) == valid_count
    for row in rows:
        assert (
            base64.b64decode(row.plain_content, validate=True).decode() == row.manifest
        )
        pretty_json = base64.b64decode(row.pretty_content, validate=True).decode()
        assert pretty_json == json.dumps(
            json.loads(row.manifest), indent=2, ensure_ascii=False
        )


def test_repair_reports_each_fix_and_writes_valid_files(spark, table, tmp_path):
    merge_conflict = (
        '{\n<<<<<<< HEAD\n"name": "ours"\n=======\n"name": "theirs"\n>>>>>>> topic\n}'
    )
    malformed_ranges = {" a ": " 1 ", "b": 2, "c": None, "d": {"version": "4"}}
    dependency_list = ["a@1", "b 2", "c", " d@4", 5]
    normalised_ranges = {"a": "1", "b": "2", "c": "*", "d": "4"}
    cases = [
        (
            '\ufeff{"a": [",}",],}',
            ["byte_order_mark", "trailing_commas"],
            {"a": [",}"]},
        ),
        ('{"url": "http://x" /* old */} // end', ["comments"], {"url": "http://x"}),
        (merge_conflict, ["conflict_markers"], {"name": "ours"}),
        ('{"name": "é"}'.encode("latin-1"), ["latin_1"], {"name": "é"}),
        (
            {"name": " a ", "bin": "./a"},
            ["name", "bin"],
            {"name": "a", "bin": {"a": "./a"}},
        ),
        (
            {"version": "v1.2.3", "x": None},
            ["version"],
            {"version": "1.2.3", "x": None},
        ),
        ({"keywords": "a, b"}, ["keywords"], {"keywords": ["a", "b"]}),
        (
            {"repository": "a/b"},
            ["repository"],
            {"repository": {"type": "git", "url": "a/b"}},
        ),
        (
            {"dependencies": malformed_ranges},
            ["dependencies"],
            {"dependencies": normalised_ranges},
        ),
        (
            {"dependencies": dependency_list},
            ["dependencies"],
            {"dependencies": normalised_ranges},
        ),
        (
            {"dependencies": "a@1 b@2, c@* d@4"},
            ["dependencies"],
            {"dependencies": normalised_ranges},
        ),
        (
            '{"dependencies": {"a1": 1.10}}',
            ["dependencies"],
            {"dependencies": {"a1": "1.10"}},
        ),
    ]
    bodies = [make_snapshot_body(manifest) for manifest, _, _ in cases] + [
        '{"content": "e30"}'
    ]
    files_df = table(
        [make_snapshot(n, body) for n, body in enumerate(bodies)], "snapshot_files"
    )
    repaired_rows = collect_in_file_order(
        normalise.heal(files_df, f"{tmp_path}/first"), "repairs", "healed_manifest"
    )
    expected = [case[1:] for case in cases] + [(["base64"], {})]
    assert [(repairs, json.loads(text)) for repairs, text in repaired_rows] == expected

    repaired_df = spark.read.parquet(f"{tmp_path}/first/healed.parquet")
    second_pass_df = normalise.heal(repaired_df, f"{tmp_path}/second")
    assert collect_multiset(second_pass_df, "status", "outcome") == {
        ("ok", "intact"): len(bodies)
    }


def test_repair_skips_intact_files_and_quarantines_unrecoverable_files(
    spark, table, tmp_path
):
    bodies = [
        '"{}"',
        make_snapshot_body(make_manifest(a="^1.0.0")),
        "",
        make_snapshot_body('{"name": "cut'),
        make_snapshot_body('"text"'),
    ]
    bodies += [
        make_snapshot_body({"devDependencies": section})
        for section in ("none", "", "a@1 or b", 3)
    ]
    rows = [make_snapshot(n, body) for n, body in enumerate(bodies)]
    files_df = table(rows, "snapshot_files", tmp_path / "snapshot_files.parquet")
    report_df = manifests.heal_manifests(spark, str(tmp_path))
    outcomes = collect_in_file_order(report_df, "outcome", "healed_manifest")
    assert outcomes == [("intact", None)] * 2 + [("beyond_repair", None)] * 7
    normalise.heal(files_df, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 7
