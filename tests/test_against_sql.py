"""Each job compared with an independently written DuckDB statement over the same tables."""

import pytest

from issue_mart import jobs
from issue_mart.plans.checks import check_sql
from tests.helpers import assert_same_rows, data_dir, duck

STANDARD_TIMES = {
    "issue_state_as_of": {"as_of": "TIMESTAMP '2024-01-01 00:00:00'"},
    "time_in_status": {"as_of": "TIMESTAMP '2027-01-01 00:00:00'"},
}
CHECKED = [
    "source_integrity_report", "project_filter", "user_roles", "issue_constant_lookup",
    "collect_labels", "collect_comments", "collect_custom_fields", "collect_changelog", "custom_field_values",
    "near_duplicate_issues", "status_transitions",
    "time_in_status", "issue_state_as_of", "field_value_timeline", "user_activity", "label_usage",
    "custom_field_coverage", "comment_thread_stats", "resolution_times", "link_clusters", "split_type_conflicts",
    "project_summary", "change_events", "comment_rows", "field_option_match", "custom_value_text",
    "unnest_labels", "unnest_comments", "unnest_custom_fields", "unnest_changelog",
    "query_source", "custom_field_pivot", "source_snapshot",
    "cumulative_flow", "workflow_paths", "first_response_times", "error_hotspots", "issue_sla_breaches",
]


@pytest.fixture(scope="module")
def con():
    return duck(data_dir("sf0.01"))


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql(spark, con, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.01"))
    assert_same_rows(df, con, check_sql(name, project_key="HUB", **STANDARD_TIMES.get(name, {})))
