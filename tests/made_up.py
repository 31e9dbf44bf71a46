"""Synthetic input tables for tests. All projects, users and text are fictional, and invalid data is intentional."""

import json
import math
import random
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pullcast.sources.schemas import TABLE_SCHEMAS

Record = dict[str, object]

# Two hours before the daylight saving time gap in New York (02:00 to 03:00).
START = datetime(2024, 3, 10)

EDGE_CASE_TEXTS = [
    None,
    "",
    "N/A",
    "None",
    "null",
    " N/A",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "ends in \\",
    '\\"',
    "one\r\ntwo",
    "one\ntwo\n",
    "bare\rreturn",
    "#hash",
    "tab\t",
    "\U0001f600 e\u0301",
    '{"k": [1]}',
    "x" * 70_000,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2024-03-10T02:30:00Z",
    "2024-03-10 02:30:00",
    "2024-03-12T02:57:04+08:00",
    "2024-03-11T01:00:00.000125-00:30",
    "2024-11-03T05:30:00.5Z",
    "2024-03-11T00:00:00+18:00",
    "2024-03-11T00:00:00+18:01",
    "2025-02-29T00:00:00Z",
    "0000-01-01T00:00:00Z",
    "2024-03-11T24:00:00Z",
    "2024-03-11T23:59:60Z",
    " 2024-03-11T00:00:00Z",
    "2024-03-11T00:00:00Z\n",
    "2024-03-11t00:00:00z",
    "2024-03-11",
]
# Number of pull requests per project. Several names need escaping in partition paths.
PROJECT_SIZES = {
    "big/core": 150,
    "mid/a b=c%2F": 60,
    "all/merged": 12,
    "007/1": 3,
    "two/[rows]": 2,
    "one/row": 1,
}

_MODELS = ("both", "merge", "ttc", "flat")
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def hours_after_start(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def write_parquet_file(path: Path, table: str, records: Iterable[Record]) -> None:
    """Write one Parquet file with the declared schema of ``table``, filling missing fields with null."""
    columns = {
        **TABLE_SCHEMAS[table],
        **({"unnamed_0": "bigint"} if table.startswith("pr_info") else {}),
    }
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


def write_tables(folder: Path, **tables: Iterable[Record]) -> str:
    for name, records in tables.items():
        write_parquet_file(folder / f"{name}.parquet", name, records)
    return str(folder)


def make_response(
    endpoint: str, body: object, pr_number: int | None = None, **fields: object
) -> Record:
    """Build an archived API response. The body is serialized as JSON unless it is a string or None."""
    text = (
        body
        if body is None or isinstance(body, str)
        else json.dumps(body, default=lambda ts: f"{ts:%FT%TZ}")
    )
    defaults = {"project": "big/core", "page": 1, "status": 200, "fetched_at": START}
    return {
        **defaults,
        "endpoint": endpoint,
        "pr_number": pr_number,
        "body": text,
        **fields,
    }


def make_archive(responses: Iterable[Record]) -> list[Record]:
    """Assign each response a sequential ``response_id`` in attempt order."""
    return [
        {**record, "response_id": response_id}
        for response_id, record in enumerate(responses)
    ]


def make_numbered_records(start: int, count: int, **fields: object) -> list[Record]:
    return [{"number": number, **fields} for number in range(start, start + count)]


def make_edge_case_tables() -> dict[str, list[Record]]:
    """Build all input tables with nulls, duplicates, ties, non-finite numbers and malformed responses."""
    rng = random.Random(7)
    prs = [
        _make_pull_request(rng, project, number)
        for project, size in PROJECT_SIZES.items()
        for number in range(size)
    ]
    reviews = [
        _make_activity(rng, rng.choice(prs[: rng.choice([1, len(prs)])]))
        for _ in range(300)
    ]

    def resample(records: list[Record]) -> list[Record]:
        """Randomly drop or duplicate some rows of the larger projects."""
        counts = [
            rng.choice([0, 2] + [1] * 14) if PROJECT_SIZES[row["project"]] > 3 else 1
            for row in records
        ]
        return [row for row, count in zip(records, counts) for _ in range(count)]

    def inject_null_created_at(records: list[Record]) -> list[Record]:
        return [
            {**row, "created_at": None} if rng.random() < 0.03 else row
            for row in records
        ]

    conflicting_prs = [
        {
            **pr,
            "title": "changed",
            "user_login": "ana",
            "created_at": hours_after_start(-5),
        }
        for pr in prs[:40:8]
    ]
    logins = ["ana", "Ana", "bot[bot]", "zoe", None]
    contributors = [
        {"project": project, "login": rng.choice(logins), "contributions": index % 4}
        for project in list(PROJECT_SIZES)[:4]
        for index in range(min(12, PROJECT_SIZES[project]))
    ]
    return {
        "api_responses": resample(make_archive(_responses(rng, prs))),
        "pr_list": resample(prs) + conflicting_prs,
        "pr_details": resample(prs),
        "pr_reviews": resample(reviews),
        "contributors": contributors,
        "pr_info": resample(
            inject_null_created_at(
                [{**pr, "comments": rng.choice([None, 0, 1, 4])} for pr in prs]
            )
        ),
        "pr_info_add_conversation": resample(inject_null_created_at(prs)),
        "pr_features": resample(prs),
        "author_features": resample(prs),
        "pr_comment_info": resample(reviews),
        "model_scores": resample(
            [_make_score(rng, model, pr) for model in _MODELS for pr in prs]
        ),
        "model_weights": list(_generate_network_units(rng)),
    }


def _make_pull_request(rng: random.Random, project: str, number: int) -> Record:
    def sample_count(scale: float) -> int | None:
        return None if rng.random() < 0.05 else int(rng.expovariate(1 / scale))

    is_clean = PROJECT_SIZES[project] <= 12
    created_hours = rng.randrange(60) / 2
    merge_rate = rng.random()
    ttc_hours = math.exp(rng.gauss(4 - 3 * merge_rate, 1))
    if not is_clean and rng.random() < 0.15:
        ttc_hours = rng.choice([None, -0.01, 0, 24, 1000, 1000.01, 20_000])
    closed_at = (
        None if ttc_hours is None else hours_after_start(created_hours + ttc_hours)
    )
    merged = project == "all/merged" or rng.random() < merge_rate
    count_columns = (
        "comments",
        "review_comments",
        "commits",
        "changed_files",
        "files_added",
        "files_updated",
    )
    return {
        "project": project,
        "number": number,
        "unnamed_0": number,
        "project_id": len(project),
        "author_id": sample_count(9),
        "state": (
            "closed"
            if is_clean
            else rng.choice(["closed"] * 20 + ["open", "open", "CLOSED", "closed "])
        ),
        "title": rng.choice(EDGE_CASE_TEXTS[:-1]),
        "body": rng.choice(EDGE_CASE_TEXTS),
        "user_login": rng.choice(
            ["ana", "Ana", "bot[bot]", "bot[bot]", "max", "N/A", "", None]
        ),
        "created_at": hours_after_start(created_hours),
        "updated_at": hours_after_start(
            created_hours + rng.choice([-2, -1, -0.5, 0, 2.25, 30, 700])
        ),
        "closed_at": closed_at,
        "merged_at": closed_at if merged else None,
        "merged": merged if is_clean or rng.random() > 0.03 else None,
        **{name: sample_count(4) for name in count_columns},
        **{
            name: sample_count(80)
            for name in ("additions", "deletions", "title_length", "body_length")
        },
        "files_deleted": 1 if is_clean else rng.randrange(2),
        "changes_per_week": (
            None
            if is_clean
            else rng.choice([math.nan, math.inf, -math.inf, -0.0, rng.random()])
        ),
        "merge_proportion": 0.1 if is_clean else merge_rate,
    }


def _make_activity(rng: random.Random, pr: Record) -> Record:
    number = rng.choice([pr["number"]] * 15 + [999])
    return {
        "id": 2**33 + rng.randrange(250),
        "project": pr["project"],
        "pr_number": number,
        "belong_to_pr": rng.choice([number] * 15 + [None]),
        "user_login": rng.choice(["ana", "zoe", None]),
        "body": rng.choice(EDGE_CASE_TEXTS[:-1]),
        "submitted_at": rng.choice(
            [None, hours_after_start(2.5), hours_after_start(rng.uniform(-20, 900))]
        ),
        "created_at": rng.choice(EDGE_CASE_TIMESTAMPS),
        "updated_at": rng.choice(EDGE_CASE_TIMESTAMPS),
    }


def _responses(rng: random.Random, prs: list[Record]) -> Iterator[Record]:
    def make_pr_payload(pr: Record) -> Record:
        user = rng.choice(
            [{"login": pr["user_login"]}] * 8
            + [None, "ghost", '{"login": "text"}', [{"login": "x"}]]
        )
        repo = rng.choice(
            [
                None,
                "gone",
                {
                    "language": "C",
                    "size": pr["number"],
                    "pushed_at": EDGE_CASE_TIMESTAMPS[5],
                },
            ]
        )
        fields = {
            name: pr[name]
            for name in TABLE_SCHEMAS["pr_details"]
            if rng.random() > 0.03
        }
        return {
            **fields,
            "user": user,
            "base": {"repo": repo},
            "updated_at": rng.choice(EDGE_CASE_TIMESTAMPS),
        }

    def generate_attempts(
        endpoint: str, body: object, **request: object
    ) -> Iterator[Record]:
        valid_response = make_response(endpoint, body, **request)
        failure_overrides = [
            {"status": 502},
            *(
                {"body": text}
                for text in (
                    None,
                    valid_response["body"][:-1],
                    valid_response["body"] + "]",
                    "7",
                )
            ),
        ]
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            yield (
                {**valid_response, **rng.choice(failure_overrides)}
                if request["pr_number"] and rng.random() < 0.2
                else valid_response
            )

    def paginate(endpoint: str, items: list, **request: object) -> Iterator[Record]:
        for offset in range(0, max(1, len(items)), 100):
            yield from generate_attempts(
                endpoint,
                items[offset : offset + 100],
                page=1 + offset // 100,
                **request,
            )

    yield make_response("pulls", [], project="one/row")
    yield make_response(
        "contributors", [{"login": "ana", "contributions": 1}], project="one/row"
    )
    yield make_response("pulls", None, project="two/[rows]", status=500)
    yield make_response("pulls", make_numbered_records(5000, 3), page=9)
    yield make_response("pull", {"title": "no number"})
    for project in list(PROJECT_SIZES)[:3]:
        project_prs = [
            {**pr, "number": pr["number"] + 5} for pr in prs if pr["project"] == project
        ]
        yield from paginate(
            "pulls",
            [make_pr_payload(pr) for pr in project_prs + project_prs[:2]],
            project=project,
            pr_number=None,
        )
        contributors = [
            {"login": login, "contributions": 3}
            for login in ["ana", "ana", None, *map(str, range(len(project_prs)))]
        ]
        yield from paginate(
            "contributors", contributors, project=project, pr_number=None
        )
        for pr in project_prs[:30]:
            request = {"project": project, "pr_number": pr["number"]}
            changed_files = [
                {
                    "filename": "a.c",
                    "patch": rng.choice(EDGE_CASE_TEXTS[:-1]),
                    "changes": 2,
                }
            ]
            reviews = [
                {**_make_activity(rng, pr), "user": {"login": "zoe"}}
                for _ in range(rng.randrange(4))
            ]
            yield from generate_attempts("pull", make_pr_payload(pr), **request)
            yield from paginate(
                "files", changed_files * rng.choice([0, 1, 2, 3, 100, 230]), **request
            )
            yield from paginate("reviews", reviews, **request)


def _make_score(rng: random.Random, model: str, pr: Record) -> Record:
    probability = rng.choice(
        [0.0, 0.5, 1.0, math.nan, 1.5, 0.25, 0.75] + [rng.random()] * 7
    )
    predicted_log_ttc = rng.choice(
        [math.nan, math.inf, -math.inf, -1.0, 0.0] + [rng.uniform(0, 7)] * 15
    )
    return {
        **pr,
        "model": model,
        "scored_at": hours_after_start(rng.uniform(0, 72)),
        "ttc_hours": rng.choice(
            [None, -1.0, math.inf, 0.0, 24.0, 168.0, 720.0] + [rng.uniform(0, 900)] * 9
        ),
        "probability": {"ttc": None, "flat": 0.5}.get(model, probability),
        "predicted_log_ttc": {"merge": None, "flat": 1.0}.get(model, predicted_log_ttc),
    }


def _generate_network_units(rng: random.Random) -> Iterator[Record]:
    layer_shapes = {
        "ttc_head": (1, 12),
        "hidden3": (3, 4),
        "hidden2": (4, 5),
        "hidden1": (5, 9),
        "merge_head": (1, 12),
    }
    for layer, (num_units, input_dim) in layer_shapes.items():
        for unit in reversed(range(num_units)):
            weights = [rng.uniform(-0.5, 0.5) for _ in range(input_dim)]
            yield {
                "layer": layer,
                "unit": unit,
                "bias": rng.uniform(-0.5, 0.5),
                "weights": weights,
            }
