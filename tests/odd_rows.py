"""Synthetic rows for every input table, covering nulls, duplicates, ties and boundary values.

Values are sampled from very small pools to force collisions.
"""

import json
import random
from datetime import date, datetime, timedelta

from depcensus.functions.dates import midnight_epoch_seconds
from tests.builders import make_snapshot_body, make_activity_line

NAMES = [
    "Odd-Lib",
    "odd lib",
    "oddlib",
    "",
    "-",
    "null",
    "NULL",
    "Ünï",
    "📦",
    "ｚ",
    'a,"b"',
]
NAMES += [f"odd{n}" for n in range(5)]
VERSIONS = [
    None,
    "",
    " 1.2.3 ",
    "^0.0.1",
    "^0.1.0",
    "~01.2.4",
    "v2.0.0",
    "1.x",
    "1.2.3\n",
    "*",
]
REPOS = ["odd/hot"] * 4 + ["Odd/Hot", "odd/ünï", "odd/ÜNÏ", "slashless", "odd/a/b", ""]
COMMITS = ["a", "B", "b", "10", "9"]
DAYS = [
    date(2016, 1, 1),
    date(2016, 4, 1),
    date(2016, 6, 1),
    date(2016, 6, 29),
    date(2016, 6, 30),
]
SECONDS = [
    0,
    9_999_999_999,
    *(midnight_epoch_seconds(day) + offset for day in DAYS for offset in (-1, 0, 1)),
]
TIMESTAMPS = [
    datetime(2016, 6, 10) + timedelta(minutes=minutes, microseconds=offset)
    for minutes in (0, 30, 60, 120, 48 * 60)
    for offset in (-1, 0, 1)
]


def generate_edge_case_rows(seed):
    """Return edge-case rows keyed by table name."""
    rng = random.Random(seed)
    return {
        "snapshot_files": _generate_snapshot_files(rng),
        "package_docs": _generate_package_docs(rng),
        "stored_usage": _generate_stored_usage(rng),
        "search_log": _generate_search_log(rng),
        "crawl_requests": _generate_crawl_requests(rng),
        "commit_listings": _generate_commit_listings(rng),
        "content_responses": _generate_content_responses(rng),
        "repo_files": _generate_repo_files(rng),
        "repo_responses": _generate_repo_responses(rng),
        "activity_events": _generate_activity_events(rng),
    }


def _maybe_null(rng, value):
    return value if rng.random() < 0.9 else None


def _generate_snapshot_files(rng):
    def make_dependency_section():
        versions = {
            name: rng.choice([*VERSIONS, 2, {"v": 1}]) for name in rng.sample(NAMES, 4)
        }
        return rng.choices([versions, [], None, "none"], [12, 1, 1, 1])[0]

    def make_body():
        name = rng.choice([*NAMES[:4], None, 7])
        manifest = {
            "name": name,
            "dependencies": make_dependency_section(),
            "devDependencies": make_dependency_section(),
        }
        full_body = make_snapshot_body(
            manifest, source=rng.choice(["x", "y", None, 1]), url="u", size=1
        )
        return rng.choices([full_body, full_body[:-5], "", '"{}"'], [12, 1, 1, 1])[0]

    timestamps = [
        "NaN",
        *(second * 1000 + millis for second in SECONDS for millis in (0, 999)),
    ]
    files = {
        (
            rng.choice(REPOS),
            f"package_{rng.choice(timestamps)}_{rng.choice(COMMITS)}.json",
        ): make_body()
        for _ in range(200)
    }
    return [
        (*file_key, text, rng.choice(TIMESTAMPS)) for file_key, text in files.items()
    ]


def _generate_package_docs(rng):
    def make_nullable_list(make_item, max_length):
        return _maybe_null(
            rng,
            [_maybe_null(rng, make_item()) for _ in range(rng.randint(0, max_length))],
        )

    def make_event():
        event_type = rng.choice(
            ["new", "updated", "removed"] * 3 + ["add", "Removed", "", None]
        )
        time = rng.choice(
            [*map(str, SECONDS), "007", "-1", "1\n", "1467244800000", None]
        )
        return rng.choice(VERSIONS), event_type, time, rng.choice([*COMMITS[:2], None])

    def make_dependency():
        return _maybe_null(rng, rng.choice(NAMES)), make_nullable_list(make_event, 6)

    documents = [
        (
            _maybe_null(rng, rng.choice(NAMES)),
            rng.choice(["x", None]),
            make_nullable_list(make_dependency, 12),
        )
        for _ in range(120)
    ]
    return documents + documents[:20]


def _generate_stored_usage(rng):
    days = [DAYS[-1] - timedelta(days=offset) for offset in range(40)]
    counts = [None, 0, 9, 10, 20, 20, -30, 2**31 - 1]
    keys = [(f"{name}!", day) for name in NAMES for day in rng.sample(days, 34)]
    return [(*key, rng.choice(counts)) for key in keys]


def _generate_search_log(rng):
    terms = [*(f"{name}!" for name in NAMES), "", " ", "\t", " oddlib!\n"]
    texts = [_maybe_null(rng, ",".join(rng.choices(terms, k=n % 4))) for n in range(60)]
    searches = [
        (-n, rng.choice(TIMESTAMPS), text) for n, text in enumerate(texts, start=1)
    ]
    return searches + searches[:9]


def _generate_crawl_requests(rng):
    repos = [*REPOS, " odd/hot ", "odd/ hot", "/", None]
    return [(rng.choice(["x", "y", "", None]), rng.choice(repos)) for _ in range(40)]


def _generate_commit_listings(rng):
    def make_person():
        timestamp = f"{rng.choice(DAYS)}T00:00:00{rng.choice(['Z', 'Z', '-03:30', ''])}"
        email = rng.choice(
            [" Ann@Mail.example ", "ann@mail.example", "é@mail.example", " ", None]
        )
        return _maybe_null(rng, (None, email, _maybe_null(rng, timestamp)))

    return [
        (
            rng.choice(REPOS),
            1,
            rng.choice(COMMITS),
            make_person(),
            make_person(),
            None,
            TIMESTAMPS[0],
        )
        for _ in range(90)
    ]


def _generate_content_responses(rng):
    pools = REPOS, COMMITS, [200, 404, 502, None], ["é", "", None], TIMESTAMPS[:2]
    return [(-n, *map(rng.choice, pools)) for n in range(1, 90)]


def _generate_repo_files(rng):
    def make_body():
        pools = {
            "meta": [{"etag": "e1"}, {"etag": 1}, "e1", None],
            "stargazers_count": [3, 3, "3", 2.5, None],
            "fork": [True, False, "true"],
        }
        text = json.dumps({field: rng.choice(pool) for field, pool in pools.items()})
        return rng.choice([text, text, text, f"[{text}]", f"{text} tail"])

    return [
        (repo, make_body(), rng.choice(TIMESTAMPS))
        for repo in dict.fromkeys(REPOS[:-1])
    ]


def _generate_repo_responses(rng):
    def make_response(n):
        meta = rng.choice(["e1", "e2", None]), None, rng.choice(["200 OK", "304", None])
        details = (
            *[None] * 7,
            rng.choice([4, None]),
            *[None] * 3,
            _maybe_null(rng, meta),
        )
        return -n, rng.choice(REPOS), rng.choice(TIMESTAMPS[:2]), *details

    return [make_response(n) for n in range(1, 40)]


def _generate_activity_events(rng):
    files = [
        f"2016-06-10-{suffix}" for suffix in ("0.json.gz", "1.json.gz", "01.json.gz")
    ]
    files += [
        "2016-07-02-3.json.gz",
        "2016-07-02-1.json.gz.tmp",
        "2016-06-31-0.json.gz",
    ]
    payloads = ['{"head": "a"}', '{"head": "B"}', '{"head": 10}', '{"head": "a"', None]
    event_types = ["PushEvent"] * 5 + ["pushevent", "unknown", None]
    pools = (
        range(-60, 0),
        [*TIMESTAMPS, None],
        [*REPOS, None],
        event_types,
        files,
        payloads,
    )
    return [make_activity_line(*map(rng.choice, pools)) for _ in range(400)]
