"""The search request log.

A request_id repeated in the log is one request logged twice, identical in
every column. A line is late when it reached the log more than an hour after
the search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LATE_AFTER = "INTERVAL 1 HOUR"

SEARCH_LOG_COLUMNS = ["request_id", "requested_at", "logged_at", "search_kind",
                      "query_text", "session"]


def is_late() -> Column:
    return F.col("logged_at") > F.col("requested_at") + F.expr(LATE_AFTER)


def clean_search_log(search_requests: DataFrame) -> DataFrame:
    """One row per request_id with an ``is_late`` flag."""
    return (search_requests.dropDuplicates(["request_id"])
            .select(*SEARCH_LOG_COLUMNS, is_late().alias("is_late")))
