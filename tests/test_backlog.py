from datetime import date

from issueclock import schemas
from issueclock.operators import backlog
from tests.support import create_df, issue, values


def test_backlog_carries_forward_through_inactive_months_and_counts_undated_issues(
    spark,
):
    items = [
        issue(1, repo_id=1, state="open", created_at="2024-01-09"),
        issue(2, repo_id=1, created_at="2024-01-20", closed_at="2024-03-02"),
        issue(3, repo_id=2, created_at="2024-04-01", closed_at="2024-04-01"),
        issue(4, repo_id=1, created_at="junk"),
        issue(5, repo_id=1, created_at="2024-02-02", closed_at="2024-02-01"),
    ]
    issues = backlog.issue_lifetimes(create_df(spark, schemas.API_ISSUES, items))
    repositories = create_df(spark, schemas.REPOSITORIES, [{"id": 1, "language": "Go"}])
    monthly_df = backlog.monthly_backlog(issues, repositories).filter("language = 'Go'")
    assert values(
        monthly_df, "month", "opened", "closed", "open_at_end", "undated"
    ) == [
        (None, 0, 0, 0, 2),
        (date(2024, 1, 1), 2, 0, 2, 0),
        (date(2024, 2, 1), 0, 0, 2, 0),
        (date(2024, 3, 1), 0, 1, 1, 0),
        (date(2024, 4, 1), 0, 0, 1, 0),
    ]
    survival_df = backlog.survival_by_language(issues, repositories).filter(
        "language = 'Go'"
    )
    assert values(survival_df, "days", "share_open", "undated") == [
        (None, None, 2),
        (42, 0.5, 0),
    ]
