"""Job tests on small synthetic tables, with expected results computed by hand independently of the project's SQL."""

import math

import pytest

from pullcast.cli import JOBS
from pullcast.sources.schemas import TABLE_SCHEMAS
from tests.made_up import make_archive, hours_after_start, make_response, write_tables

PROJECT = "a/b"


def rows(columns: str, *values: tuple) -> list[dict]:
    return [{"project": PROJECT, **dict(zip(columns.split(), row))} for row in values]


def about(value: object) -> object:
    return pytest.approx(value) if isinstance(value, float) else value


@pytest.fixture
def expect(spark, tmp_path):
    """Run a job on the given tables, with all others empty, and compare the selected columns ignoring row order."""

    def assert_job_output(
        job_name: str, columns: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        input_dir = write_tables(tmp_path, **dict.fromkeys(TABLE_SCHEMAS, []) | tables)
        actual = sorted(
            map(
                tuple,
                JOBS[job_name](spark, input_dir).select(columns.split()).collect(),
            ),
            key=repr,
        )
        assert actual == [tuple(map(about, row)) for row in sorted(expected, key=repr)]

    return assert_job_output


def test_curated_pr_features(expect):
    prs = [
        (1, "closed", hours_after_start(0), hours_after_start(1.5)),
        (2, "closed", hours_after_start(2), hours_after_start(1)),
        (3, "Closed"),
        (4, "closed"),
        (5, "closed"),
    ]
    comments = [
        (1, "2024-03-10T05:00:00+02:00"),
        (1, "2024-03-10 02:00:00"),
        (1, "2025-02-30T00:00:00Z"),
        (None, ""),
    ]
    expect(
        "curated_pr_features",
        "number last_pr_update changes_per_week last_comment_update",
        [(1, 1.5, math.inf, 3.0), (2, -1.0, None, None), (2, -1.0, None, None)],
        pr_info_add_conversation=rows("number state created_at updated_at", *prs),
        pr_features=rows("number", (1,), (2,), (2,), (3,), (4,)),
        author_features=rows(
            "number changes_per_week", (1, math.inf), (2,), (3,), (5,)
        ),
        pr_comment_info=rows("belong_to_pr updated_at", *comments),
    )


def test_crawl_resume_plan(expect):
    responses = [
        make_response("pulls", [{"number": 1}, {"number": 2}, {"number": 2}, {}]),
        make_response("pull", {}, 1),
        make_response("pull", "{", 1),
        make_response("files", [{}] * 100, 1),
        make_response("reviews", [], 1),
        make_response("pull", {}, 2, status=404),
        make_response("files", [{}] * 100, 2),
        make_response("files", [], 2, page=2, status=500),
        make_response("files", [], 3, project="no/list"),
    ]
    expected = [
        ("big/core", "contributors", None, 1, "missing"),
        ("big/core", "pull", 1, 1, "unreadable"),
        ("big/core", "files", 1, 2, "unfinished"),
        ("big/core", "pull", 2, 1, "failed"),
        ("big/core", "files", 2, 2, "failed"),
        ("big/core", "reviews", 2, 1, "missing"),
        ("no/list", "pulls", None, 1, "missing"),
    ]
    expect(
        "crawl_resume_plan", "*", expected, api_responses=make_archive(responses) * 2
    )


def test_ingest_repo_metadata(expect):
    repositories = [
        "gone",
        {"size": 5, "created_at": "2024-03-10T03:00:00+01:00"},
        {"size": 6, "language": "C"},
    ]
    items = [
        {"base": None},
        *(
            {"base": {"repo": repo}, "language": "the PR's own"}
            for repo in repositories
        ),
    ]
    responses = make_archive(
        [make_response("pulls", items), make_response("pulls", [{}], project="no/repo")]
    )
    expected = [("big/core", None, hours_after_start(2), 5)]
    expect(
        "ingest_repo_metadata",
        "project language created_at size",
        expected,
        api_responses=responses,
    )


def test_validate_pr_tables(expect):
    expected = [
        ("pr_list", PROJECT, 4, 0, 2, 1, None),
        ("pr_reviews", PROJECT, 3, 0, 1, 0, 2),
        ("contributors", PROJECT, 4, 2, 0, 0, None),
        ("author_features", PROJECT, 2, 0, 1, 0, 2),
    ]
    expect(
        "validate_pr_tables",
        "*",
        expected,
        pr_list=rows("number title", (1,), (1,), (2, "x"), (2,)),
        pr_reviews=rows("id pr_number", (7, 1), (8, 9), (8, 9)),
        contributors=rows("login", ("ana",), ("Ana",), (None,), (None,)),
        author_features=rows("number changes_per_week", (1, math.nan), (1, math.nan)),
    )


def test_restrict_to_listed_prs(expect):
    expect(
        "restrict_to_listed_prs",
        "*",
        [("pr_details", PROJECT, 1, None, "ana", hours_after_start(1))] * 2
        + [("pr_reviews", PROJECT, 1, 7, "zoe", None)],
        pr_list=rows("number project", (1,), (1,), (2, "other/one")),
        pr_details=rows(
            "number user_login updated_at",
            (1, "ana", hours_after_start(1)),
            (1, "ana", hours_after_start(1)),
            (2,),
        ),
        pr_reviews=rows("pr_number id user_login", (1, 7, "zoe"), (2, 8)),
    )


def test_pr_review_lags(expect):
    expect(
        "pr_review_lags",
        "number review_id lag_hours",
        [(1, 7, -0.5), (1, 8, None)] * 2 + [(2, None, None)],
        pr_list=rows(
            "number state created_at",
            *[(1, "closed", hours_after_start(1))] * 2,
            (2, "closed", hours_after_start(1)),
            (3, "open", hours_after_start(1)),
        ),
        pr_reviews=rows(
            "pr_number id submitted_at",
            (1, 7, hours_after_start(0.5)),
            (1, 8),
            (3, 9, hours_after_start(2)),
            (4, 10, hours_after_start(2)),
        ),
    )


def test_upsert_pr_list(expect):
    columns = "number updated_at title"
    existing_prs = rows(
        columns, (1, hours_after_start(1), "a"), (2, hours_after_start(1), "a")
    )
    existing_prs += rows(
        columns,
        (3, hours_after_start(1), "B"),
        (3, hours_after_start(1), "a"),
        (3, hours_after_start(1)),
        (3, hours_after_start(0), "z"),
    )
    crawled_prs = rows(
        columns,
        (1, hours_after_start(1), "z"),
        (2, hours_after_start(2), "new"),
        (4, None, "x"),
        (None, hours_after_start(9), "no number"),
    )
    expected = [
        (1, "a", "kept"),
        (2, "new", "updated"),
        (3, "a", "kept"),
        (4, "x", "inserted"),
    ]
    responses = make_archive([make_response("pulls", crawled_prs, project=PROJECT)])
    expect(
        "upsert_pr_list",
        "number title outcome",
        expected,
        pr_list=existing_prs,
        api_responses=responses,
    )


def test_pr_history_features(expect):
    prs = [
        (
            1,
            "ana",
            "closed",
            hours_after_start(0),
            hours_after_start(2),
            hours_after_start(2),
        ),
        (2, "ana", "closed", hours_after_start(0), hours_after_start(4)),
        (3, "zoe", "open", hours_after_start(1)),
        (4, "ana", "closed", hours_after_start(3), hours_after_start(2)),
        (5, None, "open", hours_after_start(4)),
        (6, "ana", "open", hours_after_start(5)),
    ]
    expected = [
        (1, 0, 0, 0, None, None),
        (2, 0, 0, 0, None, None),
        (3, 2, 0, 0, None, None),
        (4, 2, 2, 1, 1.0, 2.0),
        (5, 2, None, None, None, None),
        (6, 2, 2, 2, 0.5, 3.0),
    ]
    columns = "number open_backlog author_opened author_closed author_merge_share author_mean_hours"
    pr_rows = rows(
        "number user_login state created_at closed_at merged_at", *prs, prs[0]
    )
    expect("pr_history_features", columns, expected, pr_list=pr_rows)


def test_row_funnel(expect):
    close_times = [
        (1, hours_after_start(1000)),
        (2, hours_after_start(1000.01)),
        (3, hours_after_start(-1)),
        (4, None),
        (6, hours_after_start(0)),
    ]
    expect(
        "row_funnel",
        "*",
        [(PROJECT, 6, 7, 5, 4, 3), ("no/times", 1, 1, 0, 0, 0)],
        pr_info=rows(
            "number created_at project",
            *((number, hours_after_start(0)) for number in range(1, 7)),
            (1, None, "no/times"),
        ),
        pr_features=rows("number", (1,), (1,)),
        pr_info_add_conversation=rows("number closed_at", *close_times),
    )


def make_curated_tables(*prs: tuple) -> dict[str, list[dict]]:
    closed_prs = [
        {**row, "state": "closed"}
        for row in rows("number created_at closed_at merged additions project", *prs)
    ]
    return dict.fromkeys(
        ["pr_info_add_conversation", "pr_features", "author_features"], closed_prs
    )


def test_split_summary(expect):
    prs = [
        (number, hours_after_start(hour), hours_after_start(9), True)
        for number, hour in enumerate([5, 1, 2, 3, 3, 0])
    ]
    excluded_prs = [
        (7, hours_after_start(-1), hours_after_start(9), None),
        (8, hours_after_start(-1), hours_after_start(2000), True),
        (1, hours_after_start(0), hours_after_start(1), True, 0, "one/row"),
    ]
    expected = [
        (PROJECT, "train", 4, hours_after_start(0), hours_after_start(3)),
        (PROJECT, "test", 2, hours_after_start(3), hours_after_start(5)),
    ]
    expect("split_summary", "*", expected, **make_curated_tables(*prs, *excluded_prs))


def test_compare_projects(expect):
    prs = [
        (1, hours_after_start(0), hours_after_start(2), True, 10),
        (2, hours_after_start(0), hours_after_start(1000), False, 15),
        (3, hours_after_start(0), hours_after_start(1001), False),
        (4, hours_after_start(0), None),
    ]
    crawled_prs = rows("number state user_login", (1, "closed", "ana"))
    expect(
        "compare_projects",
        "*",
        [
            ("curated", PROJECT, 4, 1 / 3, 0.25, 501.0, 12.5),
            ("crawled", PROJECT, 1, 0.0, 0.0, None, None),
        ],
        pr_list=crawled_prs,
        pr_details=crawled_prs,
        pr_comment_info=rows("belong_to_pr updated_at", (1, "2024-03-11T00:00:00Z")),
        **make_curated_tables(*prs),
    )


def make_scores(*values: tuple) -> list[dict]:
    return rows(
        "model merged probability ttc_hours predicted_log_ttc scored_at", *values
    )


def test_classification_report(expect):
    scores = make_scores(
        ("m", True, 0.9), ("m", True, 0.6), ("m", True, 0.5), ("m", False, 0.1)
    )
    scores += make_scores(("m", None, 1), ("m", True, 2))
    expected = [
        ("not_merged", 0.5, 1.0, 2 / 3, 1, 0.75),
        ("merged", 1.0, 2 / 3, 0.8, 3, 0.75),
        ("macro_avg", 0.75, 5 / 6, 11 / 15, 4, 0.75),
        ("weighted_avg", 0.875, 0.75, 23 / 30, 4, 0.75),
    ]
    columns = "entry precision_score recall_score f1_score support accuracy"
    expect("classification_report", columns, expected, model_scores=scores)


def test_multitask_metrics(expect):
    scores = make_scores(
        ("m", True, 0.9, 3, 0),
        ("m", False, 0.7, 0, math.log(2)),
        ("m", True, 0.9, -1, 0),
        ("other", True, 1),
    )
    merge_metrics = {
        "tn": 0,
        "fp": 1,
        "fn": 0,
        "tp": 1,
        "accuracy": 0.5,
        "precision": 0.5,
        "recall": 1,
        "f1": 2 / 3,
    }
    expected = [("merge", name, float(value)) for name, value in merge_metrics.items()]
    expected += [("ttc", "mae", 2.0), ("ttc", "mse", 5.0)]
    expect(
        "multitask_metrics", "task metric metric_value", expected, model_scores=scores
    )


def test_compare_models(expect):
    scores = make_scores(
        ("a", True, 0.9, 2, 0),
        ("a", False, 0.1, 6, 0),
        ("B", True, 0.8),
        ("c", True, 0.5, 1, 0),
    )
    expected = [
        ("merge", "B", 1, 1.0, 1.0, 1),
        ("merge", "a", 2, 1.0, 0.5, 2),
        ("merge", "c", 1, 0.0, 1.0, 3),
        ("ttc", "c", 1, 1.0, 0.0, 1),
        ("ttc", "a", 2, 4.0, 2.0, 2),
    ]
    expect(
        "compare_models",
        "task model row_count score baseline model_rank",
        expected,
        model_scores=scores,
    )


def test_roc_curve_drops_intermediate_points_between_equal_steps(expect):
    outcomes = [
        (True, 0.9),
        (True, 0.8),
        (True, 0.7),
        (False, 0.6),
        (False, 0.5),
        (True, 0.4),
        (False, 0.4),
    ]
    expected = [
        (0, None, 0, 0),
        (1, 0.9, 0, 1),
        (2, 0.7, 0, 3),
        (3, 0.5, 2, 3),
        (4, 0.4, 3, 4),
    ]
    scores = make_scores(*(("m", *outcome) for outcome in outcomes))
    expect(
        "roc_curve",
        "point_rank threshold false_positives true_positives",
        expected,
        model_scores=scores,
    )


def test_choose_merge_threshold(expect):
    """Thresholds 0.4 and 0.2 tie on the tuning set, both with an F1 score of 2/3."""
    tuning_outcomes = [(True, 0.4), (False, 0.3), (False, 0.3), (True, 0.2)] * 3
    outcomes = [*tuning_outcomes, (True, 0.4), (True, 0.9), (False, 0.45)]
    scores = make_scores(
        *(
            ("m", *outcome, None, None, hours_after_start(hour))
            for hour, outcome in enumerate(outcomes)
        )
    )
    scores += make_scores(("tied", True, 0.7, None, None, hours_after_start(0))) * 5
    expected = [
        ("m", hours_after_start(11), 12, 3, 0.4, 2 / 3, 2 / 3, 1.0, 0.8, 2 / 3),
        ("tied", hours_after_start(0), 5, 0, 0.7, 1.0, 0.0, 0.0, 0.0, 0.0),
    ]
    expect("choose_merge_threshold", "*", expected, model_scores=scores)
