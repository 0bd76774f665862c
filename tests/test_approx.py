"""Approximate reports stay within their stated error bounds of the exact values."""

from tonal.plans import analysis, reports, reports_sql

from .compare import duckdb_rows
from .conftest import tables

FOLDER = tables("sf0.01")


def test_distinct_sessions_per_day_within_5_percent(spark):
    _, exact = duckdb_rows(FOLDER, """
        SELECT CAST(timezone('UTC', requested_at) AS DATE), count(DISTINCT session)
        FROM search_requests GROUP BY 1""")
    got = {r["day"]: r["n_sessions"] for r in reports.approx_distinct_sessions_per_day(spark, FOLDER).collect()}
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n


def test_top_queries_bounds(spark):
    _, exact = duckdb_rows(FOLDER, """
        SELECT query_text, count(DISTINCT request_id) FROM search_requests
        WHERE query_text IS NOT NULL GROUP BY 1 ORDER BY 2 DESC""")
    _, total = duckdb_rows(FOLDER, "SELECT count(DISTINCT request_id) FROM search_requests")
    n = total[0][0]
    counts = dict(exact)
    got = {r["query_text"]: r["n_requests"] for r in reports.approx_top_queries(spark, FOLDER).collect()}
    assert len(got) <= 10
    for text, c in got.items():
        assert abs(c - counts[text]) <= 0.01 * n
    tenth = exact[9][1]
    for text, c in exact:
        if c > tenth + 0.02 * n:
            assert text in got


def test_duration_quantiles_ranks(spark):
    notes = reports.approx_duration_quantiles(spark, FOLDER).collect()
    durations = (analysis.read_note_files(spark, FOLDER)
                 .selectExpr("note_value", "end_time - start_time AS d").where("d IS NOT NULL")
                 .toPandas())
    for row in notes:
        group = durations[durations.note_value.isna()] if row["note_value"] is None else \
            durations[durations.note_value == row["note_value"]]
        values = sorted(group.d)
        n = len(values)
        for q, name in [(0.5, "q50"), (0.9, "q90"), (0.99, "q99")]:
            v = row[name]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert v in values
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_distinct_chords_per_composer(spark):
    sql = f"""{reports_sql._NOTES}
        SELECT {reports_sql.COMPOSER_KEY.replace('composer', 'c.composer')} AS k,
               count(DISTINCT ch.chord_value), count(*)
        FROM catalog c JOIN chords ch USING (id) WHERE c.composer IS NOT NULL GROUP BY 1"""
    _, exact = duckdb_rows(FOLDER, sql)
    got = {r["composer_key"]: (r["n_chords"], r["n_measures"])
           for r in reports.approx_distinct_chords_per_composer(spark, FOLDER).collect()}
    assert set(got) == {k for k, _, _ in exact}
    for key, distinct, measures in exact:
        assert got[key][1] == measures
        assert abs(got[key][0] - distinct) <= 0.05 * distinct
