"""Table schemas. Timestamps have no time zone and hold UTC values."""

from pullcast.functions.payloads import Fields
from pullcast.functions.text import quoted

PR_KEY = ("project", "number")

# The fields extracted from each type of API object.
PR_LIST_FIELDS = {
    "number": "bigint",
    "state": "string",
    "title": "string",
    "user.login": "string",
    "body": "string",
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
    "closed_at": "timestamp_ntz",
    "merged_at": "timestamp_ntz",
}
PR_DETAIL_FIELDS = {
    **PR_LIST_FIELDS,
    "merged": "boolean",
    "comments": "bigint",
    "review_comments": "bigint",
    "commits": "bigint",
    "additions": "bigint",
    "deletions": "bigint",
    "changed_files": "bigint",
}
FILE_FIELDS = {
    "sha": "string",
    "filename": "string",
    "additions": "bigint",
    "deletions": "bigint",
    "changes": "bigint",
    "patch": "string",
}
REVIEW_FIELDS = {
    "id": "bigint",
    "user.login": "string",
    "body": "string",
    "submitted_at": "timestamp_ntz",
}
CONTRIBUTOR_FIELDS = {"login": "string", "contributions": "bigint"}
REPOSITORY_FIELDS = {
    "description": "string",
    "language": "string",
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
    "pushed_at": "timestamp_ntz",
    "size": "bigint",
    "stargazers_count": "bigint",
    "open_issues_count": "bigint",
}

FEATURE_TABLE = "pr_extracted_features"


def _flatten_fields(fields: Fields) -> dict[str, str]:
    return {
        "project": "string",
        **{path.replace(".", "_"): dtype for path, dtype in fields.items()},
    }


def _bigint_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


_PR_KEY_COLUMNS = {"project": "string", "number": "bigint"}
_PR_TIMESTAMP_COLUMNS = dict.fromkeys(
    ("created_at", "updated_at", "merged_at", "closed_at"), "timestamp_ntz"
)

# The required columns of each table. Extra columns are allowed and passed through.
TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "api_responses": {
        "response_id": "bigint",
        "project": "string",
        "endpoint": "string",
        "pr_number": "bigint",
        "page": "int",
        "status": "int",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "pr_list": _flatten_fields(PR_LIST_FIELDS),
    "pr_details": _flatten_fields(PR_DETAIL_FIELDS),
    "pr_files": {**_flatten_fields(FILE_FIELDS), "pr_number": "bigint"},
    "pr_reviews": {**_flatten_fields(REVIEW_FIELDS), "pr_number": "bigint"},
    "contributors": _flatten_fields(CONTRIBUTOR_FIELDS),
    "pr_info": {
        **_PR_KEY_COLUMNS,
        **_bigint_columns("project_id", "author_id"),
        "created_at": "timestamp_ntz",
        **_bigint_columns("comments", "commits"),
    },
    "pr_info_add_conversation": {
        **_PR_KEY_COLUMNS,
        "state": "string",
        **_PR_TIMESTAMP_COLUMNS,
        "merged": "boolean",
        **_bigint_columns("comments", "additions", "deletions"),
    },
    "pr_features": {
        **_PR_KEY_COLUMNS,
        **_bigint_columns(
            "title_length",
            "body_length",
            "files_added",
            "files_deleted",
            "files_updated",
        ),
    },
    "author_features": {
        **_PR_KEY_COLUMNS,
        "changes_per_week": "double",
        "merge_proportion": "double",
    },
    "pr_comment_info": {
        "id": "bigint",
        "project": "string",
        "belong_to_pr": "bigint",
        "created_at": "string",
        "updated_at": "string",
    },
    FEATURE_TABLE: {
        **_PR_KEY_COLUMNS,
        **_PR_TIMESTAMP_COLUMNS,
        "merged": "boolean",
        "last_pr_update": "double",
        "last_comment_update": "double",
    },
    "model_scores": {
        "model": "string",
        **_PR_KEY_COLUMNS,
        "scored_at": "timestamp_ntz",
        "merged": "boolean",
        "ttc_hours": "double",
        "probability": "double",
        "predicted_log_ttc": "double",
    },
    "model_weights": {
        "layer": "string",
        "unit": "int",
        "bias": "float",
        "weights": "array<float>",
    },
}


def to_ddl(columns: Fields) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark's readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())
