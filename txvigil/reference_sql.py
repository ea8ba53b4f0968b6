"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each statement lives in a ``.sql`` file beside the code of its job, is named
for what it computes, and runs over the landed tables registered as views
under their table names.  The test suite compares the jobs with them.
"""

from __future__ import annotations

from importlib import resources

# Statement name -> package holding its file.
LOCATIONS = {
    "live_registry": "txvigil.operators",
    "live_settings": "txvigil.operators",
    "first_report_copies": "txvigil.operators",
    "delimited_users": "txvigil.operators",
    "landing_directory_freshness": "txvigil.sources",
    "topic_redelivery": "txvigil.plans",
}


def reference_sql(name: str) -> str:
    """The text of the named reference statement."""
    return resources.files(LOCATIONS[name]).joinpath(f"{name}.sql").read_text(encoding="utf-8")
