"""Reference SQL (DuckDB dialect) for the final tables of the search-log streams."""

ON_TIME_CTE = r"""
on_time AS (
  SELECT DISTINCT request_id, requested_at, search_kind, session
  FROM search_requests WHERE NOT (logged_at > requested_at + INTERVAL 1 HOUR)
)"""

STREAMING_SEARCH_COUNTS_SQL = f"""
WITH {ON_TIME_CTE},
bucketed AS (
  SELECT make_timestamp((epoch_us(requested_at) // 600000000) * 600000000) AS window_start,
         search_kind, request_id FROM on_time
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, search_kind,
       count(DISTINCT request_id) AS n_requests
FROM bucketed GROUP BY window_start, search_kind
"""

STREAMING_SESSION_ACTIVITY_SQL = f"""
WITH {ON_TIME_CTE},
gaps AS (
  SELECT *, CASE WHEN lag(requested_at) OVER w IS NULL
                   OR requested_at - lag(requested_at) OVER w > INTERVAL 30 MINUTE
            THEN 1 ELSE 0 END AS new_visit
  FROM on_time WINDOW w AS (PARTITION BY session ORDER BY requested_at, request_id)
),
visits AS (
  SELECT *, sum(new_visit) OVER (PARTITION BY session ORDER BY requested_at, request_id
                                 ROWS UNBOUNDED PRECEDING) AS visit
  FROM gaps
)
SELECT session, min(requested_at) AS visit_start, max(requested_at) AS visit_end,
       count(DISTINCT request_id) AS n_requests, list(DISTINCT search_kind ORDER BY search_kind) AS kinds
FROM visits GROUP BY session, visit
"""
