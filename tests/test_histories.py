"""Tests for reviewer history and changed-file features, with hand-computed expected results."""

from pullcast.plans import features
from pullcast.sources.reports import read_reports
from tests.made_up import make_archive, hours_after_start, make_response, write_tables


def test_reviewer_history_and_workload_use_only_strictly_earlier_events(
    spark, tmp_path
):
    def make_pr(number, author, state, closed_hour):
        timestamps = {
            "created_at": hours_after_start(0),
            "updated_at": hours_after_start(0),
            "closed_at": closed_hour and hours_after_start(closed_hour),
        }
        return {
            "project": "a/b",
            "number": number,
            "user_login": author,
            "state": state,
            **timestamps,
        }

    def make_review(review_id, pr_number, submitted_at, login="zoe"):
        return {
            "project": "a/b",
            "id": review_id,
            "pr_number": pr_number,
            "user_login": login,
            "submitted_at": submitted_at,
        }

    prs = [
        make_pr(1, "ana", "closed", 4),
        make_pr(2, "ana", "open", None),
        make_pr(3, None, "closed", 3),
    ]
    prs += [make_pr(4, "ana", "closed", None), make_pr(5, "ana", "closed", 50)]
    reviews = [
        make_review(1, 1, hours_after_start(2)),
        make_review(1, 1, hours_after_start(2)),
        make_review(2, 1, hours_after_start(9)),
        make_review(3, 2, hours_after_start(2)),
        make_review(4, 3, hours_after_start(4)),
    ]
    reviews += [
        make_review(5, 4, hours_after_start(8)),
        make_review(6, 5, hours_after_start(10)),
        make_review(7, 5, None),
        make_review(8, 5, hours_after_start(1), "ana"),
    ]
    reviews += [
        make_review(9, 5, hours_after_start(1), None),
        make_review(10, 99, hours_after_start(1)),
        make_review(11, 5, hours_after_start(-1), "Zoe"),
    ]
    actual_df = features.reviewer_history_features(
        spark, write_tables(tmp_path, pr_list=prs * 2, pr_reviews=reviews)
    )
    assert sorted(row[1:] for row in actual_df.collect()) == [
        (1, "zoe", 2, hours_after_start(2), 2.0, 0, None, 0, 0),
        (2, "zoe", 1, hours_after_start(2), 2.0, 0, None, 0, 0),
        (3, "zoe", 1, hours_after_start(4), 4.0, 2, 2.0, None, 2),
        (4, "zoe", 1, hours_after_start(8), 8.0, 3, 8 / 3, 2, 1),
        (5, "Zoe", 1, hours_after_start(-1), -1.0, 0, None, 0, 0),
        (5, "zoe", 1, hours_after_start(10), 10.0, 4, 4.0, 3, 1),
    ]


def test_file_features_deduplicate_files_and_count_types_directories_and_prior_changes(
    spark, tmp_path
):
    def make_files_response(pr_number, *changes, **fields):
        return make_response(
            "files",
            [
                {"filename": filename, "changes": changed_lines}
                for filename, changed_lines in changes
            ],
            pr_number,
            **fields
        )

    listed_prs = [
        {"number": number, "created_at": hours_after_start(hours)}
        for number, hours in [(1, 9), (1, 1), (2, 1), (3, 2), (4, 3)]
    ]
    responses = [
        make_response(
            "pulls",
            [
                *listed_prs,
                {"number": 5, "created_at": hours_after_start(4)},
                {"number": 6},
                {"created_at": hours_after_start(0)},
            ],
        ),
        make_files_response(
            1,
            ("src/a.PY", 2),
            ("src/a.PY", 5),
            ("src/b.py", 1),
            ("v1.2/README", 6),
            (None, 70),
        ),
        make_files_response(2, ("src/a.PY", None), (".É", None)),
        make_files_response(3, ("src/a.PY", 1), ("/top.tar.gz", 3), ("top.", 2)),
        make_files_response(4, ("src/a.PY", 1), status=502),
        make_files_response(6, ("src/a.PY", 1)),
    ]
    data_dir = write_tables(tmp_path, api_responses=make_archive(responses) * 2)
    assert sorted(
        row[1:]
        for row in features.pr_file_features(spark, data_dir, output=data_dir).collect()
    ) == [
        (1, hours_after_start(1), 3, 12, 2, 2, "", 0, 3),
        (2, hours_after_start(1), 2, 0, 2, 2, "py", 0, 2),
        (3, hours_after_start(2), 3, 6, 2, 3, "gz", 2, 2),
        (4, hours_after_start(3), 0, 0, 0, 0, None, 0, 0),
        (5, hours_after_start(4), 0, 0, 0, 0, None, 0, 0),
    ]
    incomplete_df = read_reports(spark, data_dir)["incomplete_file_listings"]
    assert sorted(row[1:] for row in incomplete_df.collect()) == [
        (4, "failed", 1, 0),
        (5, "missing", None, 0),
    ]
