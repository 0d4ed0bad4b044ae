"""Small exports for tests. All names, texts and malformed values are synthetic."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import datetime, timedelta, timezone

from mergecast.settings import DEFAULTS

FEW_TREES_SETTINGS = replace(
    DEFAULTS, gb=replace(DEFAULTS.gb, n_trees=6), xgb=replace(DEFAULTS.xgb, n_trees=6)
)

WEIGHTS = [
    ("good", -0.5, 0.0, 1.0),
    ("bad", 1.25, 0.0, -0.25),
    ("meh", 0.0, 1.0, 0.0),
    ("k", 0.125, 0.0, 0.5),
    ("superb", -400.0, 0.0, 900.0),
]
BODIES = [
    *(None, "", " \t\n", "\u00a0\u3000\x1c\x85", "\u200b"),
    *(
        "good",
        "good",
        "good",
        "Good",
        "good ",
        "bad",
        "GOOD-bad_meh",
        "superb superb",
        "nothing known",
    ),
    *("\u212a goodébad", "meh " * 127 + "bad good", "好 🚀"),
]
AGENTS = [
    "big",
    "big",
    "big",
    "Big",
    " padded ",
    'say "hi", ok',
    "Éclair",
    "ｚ",
    "🚀",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "n/a",
        "2025-02-30T10:15:00Z",
        "2025-05-06T24:00:00Z",
        "2025-05-06 10:00:00Z",
    ),
    *("2025-05-06T10:00:00", "2025-05-06T10:00:00Z\n", "2025-05-06T10:00:00.5Z"),
]
_START = datetime(2025, 5, 28, tzinfo=timezone.utc)


def format_iso(timestamp: datetime) -> str:
    return timestamp.isoformat().replace("+00:00", "Z")


def make_edge_case_tables(seed: int = 7, n_prs: int = 90) -> dict[str, list]:
    """Build an export with nulls, orphans, duplicates, ties, invalid values and a third of PRs in one repository."""
    rng = random.Random(seed)
    choice = rng.choice
    pr_ids = rng.sample(range(-20, 500), n_prs)

    def random_ts() -> datetime:
        return _START + timedelta(hours=12 * rng.randrange(16))

    def random_nullable_ts() -> datetime | None:
        return (
            None
            if rng.random() < 0.1
            else random_ts() + timedelta(microseconds=choice([0, 0, -1, 1]))
        )

    def random_ts_string(invalid_rate: float) -> str | None:
        tz = timezone(timedelta(minutes=choice([0, 0, 0, 330, -480])))
        return (
            choice(INVALID_TIMESTAMPS)
            if rng.random() < invalid_rate
            else format_iso(random_ts().astimezone(tz))
        )

    def random_count() -> float | None:
        return choice([None, float("nan"), 0.0, 1.0, 7.0, 120.0, 3e9])

    def random_pr_id() -> int | None:
        return choice(
            [
                pr_ids[0],
                pr_ids[0],
                pr_ids[0],
                None,
                9001,
                9002,
                *rng.sample(pr_ids, min(n_prs, 6)),
            ]
        )

    def make_rows(n: int, row_factory) -> list:
        rows = [row_factory() for _ in range(n)]
        return rows + rng.sample(rows, n // 10)

    titles = [None, "", " ", "Fix it", "a\u00a0b\u200bc", "done ✅", "ship 🚀"]
    states = [
        "APPROVED",
        "CHANGES_REQUESTED",
        "COMMENTED",
        "approved",
        "APPROVED ",
        None,
    ]
    events = [
        "review_requested",
        "review_requested",
        "Review_Requested",
        "labeled",
        None,
    ]
    issues = [
        "12",
        " 012 ",
        "12.0",
        "1.2e+1",
        "12.5",
        "-1",
        "#12",
        "",
        None,
        "9007199254740993",
        "1e30",
    ]
    logins = ["u", "U", None]
    files = ["a.py", "A.py", "a.py ", "b.py", "", None]
    return {
        "pull_request": [
            (
                *(
                    pr_id,
                    choice([10, 10, 10, 11, 12, 13, 404, None, 1000 + pr_id]),
                    choice([1, 1, 2, 3, 404, None]),
                ),
                *(
                    choice(AGENTS),
                    random_ts_string(0.15),
                    random_ts_string(0.45),
                    choice(titles),
                    choice(BODIES),
                    random_ts_string(0.3),
                ),
                choice(["open", "closed", "closed", "Open", None]),
            )
            for pr_id in pr_ids
        ],
        "pr_task_type": [
            *(
                (
                    pr_id,
                    choice(
                        [
                            "fix",
                            "Fix",
                            "ci/cd",
                            "a.b",
                            "type",
                            "it's",
                            "unknown",
                            "",
                            None,
                        ]
                    ),
                )
                for pr_id in pr_ids[5:]
            ),
            (9001, "orphaned"),
        ],
        "repository": [
            (repo_id, random_count(), random_count())
            for repo_id in (10, 11, 12, 13, 14)
        ],
        "user_account": [
            (user_id, random_count(), random_count()) for user_id in (1, 2, 3, 4)
        ],
        "pr_commits": make_rows(150, lambda: (random_pr_id(), choice("abcd"))),
        "pr_commit_details": make_rows(
            300,
            lambda: (
                random_pr_id(),
                random_count(),
                random_count(),
                random_count(),
                choice(files),
                choice("abcd"),
            ),
        ),
        "pr_reviews": make_rows(
            300,
            lambda: (
                rng.randrange(200),
                random_pr_id(),
                choice(logins),
                choice(states),
                random_nullable_ts(),
            ),
        ),
        "pr_comments": make_rows(
            150,
            lambda: (
                rng.randrange(99),
                random_pr_id(),
                choice(BODIES),
                random_nullable_ts(),
            ),
        ),
        "pr_review_comments_v2": make_rows(
            150,
            lambda: (
                rng.randrange(99),
                choice([random_pr_id(), None]),
                choice(BODIES),
                random_nullable_ts(),
                choice([None, *range(9)]),
            ),
        ),
        "pr_timeline": make_rows(
            150, lambda: (random_pr_id(), choice(events), random_nullable_ts())
        ),
        "related_issue": make_rows(60, lambda: (random_pr_id(), choice(issues))),
        "sentiment_weights": WEIGHTS,
    }


def make_separable_tables(seed: int = 3, n_prs: int = 900) -> dict[str, list]:
    """Build an export in which a pull request is merged if and only if it has at most two commits."""
    rng = random.Random(seed)
    tables = {
        name: []
        for name in (
            "pull_request",
            "pr_commits",
            "pr_commit_details",
            "pr_task_type",
            "pr_comments",
        )
    }
    for pr_id in range(n_prs):
        n_commits = rng.randint(0, 4)
        created_at = (
            format_iso(_START + timedelta(hours=rng.randrange(24 * 90)))
            if pr_id % 50
            else "n/a"
        )
        agent = rng.choice(["a", "a", "b", "c", "d", "e", None]) if pr_id else "loner"
        merged_at = format_iso(_START) if n_commits <= 2 else None
        state = rng.choice(["closed", "closed", "closed", "open", None])
        repo_id = rng.choice([None, 1, 1, 1, *range(2, 9)])
        tables["pull_request"].append(
            (
                pr_id,
                repo_id,
                1,
                agent,
                created_at,
                merged_at,
                "t" * (pr_id % 7),
                "b",
                None,
                state,
            )
        )
        tables["pr_commits"] += [(pr_id, "s")] * n_commits
        tables["pr_commit_details"].append(
            (pr_id, rng.randrange(99), 1, rng.randrange(99), "f", "s")
        )
        tables["pr_task_type"].append((pr_id, rng.choice(["feat", "fix", None])))
        tables["pr_comments"].append((pr_id, pr_id, rng.choice(BODIES)))
    return {**tables, "sentiment_weights": WEIGHTS}
