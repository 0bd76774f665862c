"""Reference SQL (DuckDB dialect) for the catalog, search-log and corpus reports."""

from tonal.plans.analysis_sql import (KEY_CTE, MEASURE_CTE, PROFILE_CTE,
                                      TYPED_NOTES_CTE, VOCABULARY_CTE)
from tonal.plans.search_sql import CATALOG_CTE

_NOTES = f"WITH RECURSIVE {TYPED_NOTES_CTE}, {PROFILE_CTE}, {KEY_CTE}, {VOCABULARY_CTE}, {MEASURE_CTE}, {CATALOG_CTE}"

COMPOSER_KEY = r"lower(trim(regexp_replace(nfc_normalize(composer), '\s+', ' ', 'g')))"

CLEAN_LOG_CTE = r"""
clean_log AS (
  SELECT request_id, requested_at, logged_at, search_kind, query_text, session,
         logged_at > requested_at + INTERVAL 1 HOUR AS is_late
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS copy_no FROM search_requests)
  WHERE copy_no = 1
)"""

LOAD_CATALOG_SQL = f"""WITH {CATALOG_CTE}
SELECT id, composer, composition, movement, ensemble, source, transcriber, catalog_name, seconds FROM catalog
"""

CATALOG_QUALITY_REPORT_SQL = r"""
WITH first_seen AS (SELECT id, min(delivered_at) AS first_at FROM catalog_rows WHERE id IS NOT NULL GROUP BY id)
SELECT d.delivery, min(d.delivered_at) AS delivered_at, count(*) AS n_lines,
       count(*) - count(DISTINCT d.line_no) AS n_repeated,
       count(*) FILTER (WHERE d.id IS NULL) AS n_null_id,
       count(DISTINCT d.id) AS n_ids,
       count(DISTINCT d.id) FILTER (WHERE f.first_at < d.delivered_at) AS n_corrections
FROM catalog_rows d LEFT JOIN first_seen f ON f.id = d.id
GROUP BY d.delivery
"""

COMPOSER_NAME_VARIANTS_SQL = f"""
SELECT {COMPOSER_KEY} AS composer_key, list(DISTINCT composer ORDER BY composer) AS variants,
       count(DISTINCT composer) AS n_variants, count(*) AS n_rows
FROM catalog_rows WHERE composer IS NOT NULL GROUP BY 1
"""

CLEAN_SEARCH_LOG_SQL = f"""WITH {CLEAN_LOG_CTE}
SELECT * FROM clean_log
"""

SEARCH_VOLUME_BY_HOUR_SQL = f"""WITH {CLEAN_LOG_CTE}
SELECT search_kind, date_trunc('hour', timezone('UTC', requested_at)) AS hour,
       count(DISTINCT request_id) AS n_requests, count(DISTINCT session) AS n_sessions
FROM clean_log GROUP BY 1, 2
"""

POPULAR_SEARCHES_SQL = f"""WITH {CLEAN_LOG_CTE},
texts AS (SELECT search_kind, trim(nfc_normalize(query_text), ' ') AS query_text, request_id FROM clean_log),
counted AS (
  SELECT search_kind, query_text, count(DISTINCT request_id) AS n_requests FROM texts
  WHERE query_text IS NOT NULL AND query_text <> '' GROUP BY 1, 2
)
SELECT search_kind, CAST(rank AS INTEGER) AS rank, query_text, n_requests FROM (
  SELECT *, row_number() OVER (PARTITION BY search_kind ORDER BY n_requests DESC, query_text) AS rank
  FROM counted) WHERE rank <= 10
"""

KEY_DISTRIBUTION_BY_COMPOSER_SQL = f"""{_NOTES}
SELECT {COMPOSER_KEY.replace('composer', 'c.composer')} AS composer_key, k.song_key, count(*) AS n_recordings
FROM catalog c JOIN keys k USING (id) WHERE c.composer IS NOT NULL GROUP BY 1, 2
"""

CHORD_USAGE_BY_KEY_SQL = f"""{_NOTES}
SELECT song_key, chord_value, count(*) AS n_measures,
       count(*) / sum(count(*)) OVER (PARTITION BY song_key) AS share
FROM chords JOIN keys USING (id) GROUP BY 1, 2
"""

COMPOSER_PITCH_PROFILES_SQL = f"""{_NOTES},
members AS (
  SELECT c.id, {COMPOSER_KEY.replace('composer', 'c.composer')} AS composer_key
  FROM catalog c WHERE c.composer IS NOT NULL AND c.id IN (SELECT id FROM profile)
),
per_class AS (
  SELECT m.composer_key, p.p, sum(p.w) AS w FROM members m JOIN profile p USING (id) GROUP BY 1, 2
),
totals AS (SELECT composer_key, sum(w) AS total FROM per_class GROUP BY 1),
counts AS (SELECT composer_key, count(*) AS n_recordings FROM members GROUP BY 1)
SELECT pc.composer_key,
       CASE WHEN t.total <> 0 THEN list(pc.w / t.total ORDER BY pc.p) END AS shares,
       any_value(n.n_recordings) AS n_recordings
FROM per_class pc JOIN totals t USING (composer_key) JOIN counts n USING (composer_key)
GROUP BY pc.composer_key, t.total
"""

MINOR_SHARE_BY_ENSEMBLE_SQL = f"""{_NOTES}
SELECT ensemble, count(*) AS n_recordings, count(*) FILTER (WHERE song_key LIKE '% Minor') AS n_minor,
       count(*) FILTER (WHERE song_key LIKE '% Minor') / count(*) AS minor_share
FROM catalog JOIN keys USING (id) WHERE ensemble IS NOT NULL GROUP BY ensemble
"""

RECORDING_STATS_SQL = f"""{_NOTES}
SELECT n.id, count(*) AS n_notes, count(DISTINCT n.measure) AS n_measures,
       min(n.start_time) AS first_start, max(n.end_time) AS last_end,
       max(n.end_time) - min(n.start_time) AS span, any_value(c.seconds) AS seconds,
       any_value(c.composer) AS composer
FROM notes n LEFT JOIN catalog c USING (id) GROUP BY n.id
"""

ORPHAN_REPORT_SQL = f"""{_NOTES}
SELECT id, 'no_notes' AS problem FROM catalog WHERE id NOT IN (SELECT id FROM notes)
UNION ALL
SELECT DISTINCT id, 'no_catalog' AS problem FROM notes WHERE id NOT IN (SELECT id FROM catalog)
"""

RELATED_SEARCHES_SQL = r"""
WITH made AS (
  SELECT DISTINCT session, search_kind AS k, trim(nfc_normalize(query_text), ' ') AS t FROM search_requests
  WHERE trim(nfc_normalize(query_text), ' ') <> ''
),
pairs AS (
  SELECT a.k, a.t, b.k AS ok, b.t AS ot, count(*) AS n FROM made a JOIN made b USING (session)
  WHERE (a.k, a.t) <> (b.k, b.t) GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY k, t ORDER BY n DESC, ok, ot) AS place FROM pairs)
SELECT k AS search_kind, t AS query_text, CAST(place AS INTEGER) AS rank, ok AS other_kind, ot AS other_text, n AS n_sessions
FROM ranked WHERE place <= 5
"""

# Tables that a job writes; compared with the job in tests/test_written_reports.py.
CATALOG_VERSIONS = f"""
WITH stated AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, delivery ORDER BY line_no DESC) AS pick
                 FROM catalog_rows WHERE id IS NOT NULL) WHERE pick = 1
),
marked AS (
  SELECT *, row(composer, composition, movement, ensemble, source, transcriber, catalog_name, seconds) AS f FROM stated
),
changed AS (
  SELECT * FROM (SELECT *, lag(f) OVER w IS NULL OR f IS DISTINCT FROM lag(f) OVER w AS is_new
                 FROM marked WINDOW w AS (PARTITION BY id ORDER BY delivered_at, delivery)) WHERE is_new
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, delivered_at AS valid_from,
       lead(delivered_at) OVER w AS valid_to, composer, composition, movement, ensemble, source, transcriber,
       catalog_name, seconds
FROM changed WINDOW w AS (PARTITION BY id ORDER BY delivered_at, delivery)
"""

SEARCH_PAGES = f"""
WITH {CATALOG_CTE},
texts AS (SELECT DISTINCT search_kind AS k, coalesce(query_text, '') AS t FROM search_requests),
stored AS (
  SELECT id, chord_value AS v, row_number() OVER (PARTITION BY id ORDER BY CAST(measure AS HUGEINT), chord_id) AS place
  FROM saved_chords WHERE id IS NOT NULL AND regexp_full_match(measure, '[0-9]+')
),
vals AS (
  SELECT 'key' AS k, song_key AS v, id FROM saved_keys UNION ALL SELECT 'chord', v, id FROM stored
  UNION ALL SELECT 'composer', composer, id FROM catalog WHERE id IN (SELECT id FROM saved_keys)
  UNION ALL SELECT 'title', composition || ' ' || movement, id FROM catalog WHERE id IN (SELECT id FROM saved_keys)
),
elements AS (
  SELECT t, len(names) AS n, unnest(names) AS name, generate_subscripts(names, 1) AS j
  FROM (SELECT t, list_filter(string_split(t, ' '), lambda x: x <> '') AS names FROM texts WHERE k = 'chord' AND contains(t, ' '))
),
runs AS (
  SELECT e.t, s.id, s.place - e.j AS start FROM elements e JOIN stored s ON s.v = e.name
  GROUP BY e.t, e.n, s.id, s.place - e.j HAVING count(*) = e.n
)
SELECT texts.k AS search_kind, t AS query_text, id, count(*) AS n_hits
FROM texts JOIN vals ON vals.k = texts.k AND (t = '*' OR vals.v = t)
WHERE NOT (texts.k = 'chord' AND contains(t, ' ')) GROUP BY ALL
UNION ALL SELECT 'chord', t, id, count(*) FROM runs GROUP BY t, id
"""

_WORDS = r"list_distinct(regexp_extract_all(lower(nfc_normalize({})), '[\p{{L}}\p{{M}}\p{{N}}]+'))"

SEARCH_BY_WORDS_SQL = f"""
WITH {CATALOG_CTE},
held AS (SELECT id, unnest({_WORDS.format("concat_ws(' ', composer, composition, movement, catalog_name)")}) AS word FROM catalog),
weights AS (
  SELECT word, CAST(round(1000 * ln((SELECT count(*) FROM catalog) / count(*))) AS BIGINT) AS weight FROM held GROUP BY word
),
asked AS (
  SELECT t, unnest({_WORDS.format('t')}) AS word
  FROM (SELECT DISTINCT query_text AS t FROM search_requests WHERE search_kind IN ('composer', 'title') AND query_text IS NOT NULL)
),
scores AS (
  SELECT t, id, sum(weight) AS score FROM asked JOIN weights USING (word) JOIN held USING (word) GROUP BY t, id HAVING sum(weight) > 0
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY t ORDER BY score DESC, id) AS place FROM scores)
SELECT t AS query_text, CAST(place AS INTEGER) AS rank, id, CAST(score AS BIGINT) AS score FROM ranked WHERE place <= 10
"""
