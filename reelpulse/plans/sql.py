"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is a complete query over the captured tables registered as
views named ``view_records``, ``like_records``, ``catalog_lines`` and
``api_requests``.  They restate the rules independently of the Spark code
(DuckDB's own JSON reader, window functions instead of aggregates) and serve
as test oracles; timestamps are returned as UTC ``TIMESTAMP``.
DuckDB's reader accepts NaN and Infinity, which strict JSON forbids, so
those tokens are rejected by pattern.
"""

from __future__ import annotations


def _decoded(table: str, checks: str, fields: str) -> str:
    return f"""
rec AS (
  SELECT DISTINCT ON (partition, seq) key, value, timezone('UTC', ts) AS ts, partition, seq
  FROM {table} WHERE value IS NOT NULL
),
dec AS (
  SELECT *,
    CASE
      WHEN NOT json_valid(value)
        OR regexp_matches(value, '[:\\[,]\\s*-?(NaN|Infinity)\\s*[,}}\\]]') THEN 'malformed'
      WHEN json_type(value) <> 'OBJECT' THEN 'not_object'
      {checks}
    END AS reason
  FROM rec
),
accepted AS (
  SELECT key, ts, partition, seq, {fields} FROM dec WHERE reason IS NULL
)"""


def _int_ok(path: str) -> str:
    return (f"(json_type(value, '{path}') = 'BIGINT' OR (json_type(value, '{path}') = 'UBIGINT' "
            f"AND TRY_CAST(json_extract_string(value, '{path}') AS BIGINT) IS NOT NULL))")


def _absent(path: str) -> str:
    return f"coalesce(json_type(value, '{path}'), 'NULL') = 'NULL'"


VIEW_CHECKS = (
    f"WHEN {_absent('$._id')} OR {_absent('$.title')} OR {_absent('$.view_category')} "
    "THEN 'missing'\n"
    f"      WHEN NOT {_int_ok('$._id')} OR json_type(value, '$.title') <> 'VARCHAR' "
    "OR json_type(value, '$.view_category') <> 'VARCHAR' THEN 'type'")

LIKE_CHECKS = (
    f"WHEN {_absent('$._id')} OR {_absent('$.score')} THEN 'missing'\n"
    f"      WHEN NOT {_int_ok('$._id')} "
    "OR json_type(value, '$.score') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'type'")

VIEW_FIELDS = ("CAST(json_extract_string(value, '$._id') AS BIGINT) AS _id, "
               "json_extract_string(value, '$.title') AS title, "
               "json_extract_string(value, '$.view_category') AS view_category")

LIKE_FIELDS = ("CAST(json_extract_string(value, '$._id') AS BIGINT) AS _id, "
               "CAST(json_extract(value, '$.score') AS DOUBLE) AS score")

# Accepted, distinct views as CTEs rec, dec, accepted.
VIEWS_CTE = _decoded("view_records", VIEW_CHECKS, VIEW_FIELDS)
# Accepted, distinct likes as CTEs rec, dec, accepted.
LIKES_CTE = _decoded("like_records", LIKE_CHECKS, LIKE_FIELDS)

VIEWS_SOURCE_SQL = f"WITH {VIEWS_CTE}\nSELECT * FROM accepted"

LIKES_SOURCE_SQL = f"WITH {LIKES_CTE}\nSELECT * FROM accepted"

VIEW_REJECTS_SQL = f"""WITH {VIEWS_CTE}
SELECT partition, seq, key, value, ts, reason FROM dec WHERE reason IS NOT NULL"""

LIKE_REJECTS_SQL = f"""WITH {LIKES_CTE}
SELECT partition, seq, key, value, ts, reason FROM dec WHERE reason IS NOT NULL"""

CATALOG_CTE = f"""
dec AS (
  SELECT line_no, line,
    CASE
      WHEN NOT json_valid(line) OR line = ''
        OR regexp_matches(line, '[:\\[,]\\s*-?(NaN|Infinity)\\s*[,}}\\]]') THEN 'malformed'
      WHEN json_type(line) <> 'OBJECT' THEN 'not_object'
      WHEN coalesce(json_type(line, '$.id'), 'NULL') = 'NULL'
        OR coalesce(json_type(line, '$.original_title'), 'NULL') = 'NULL'
        OR coalesce(json_type(line, '$.adult'), 'NULL') = 'NULL' THEN 'missing'
      WHEN NOT (json_type(line, '$.id') = 'BIGINT' OR (json_type(line, '$.id') = 'UBIGINT'
               AND TRY_CAST(json_extract_string(line, '$.id') AS BIGINT) IS NOT NULL))
        OR json_type(line, '$.original_title') <> 'VARCHAR'
        OR json_type(line, '$.adult') <> 'BOOLEAN' THEN 'type'
    END AS reason
  FROM catalog_lines
),
movies AS (
  SELECT line_no, CAST(json_extract_string(line, '$.id') AS BIGINT) AS _id,
         json_extract_string(line, '$.original_title') AS title,
         CAST(json_extract(line, '$.adult') AS BOOLEAN) AS adult
  FROM dec WHERE reason IS NULL
)"""

CATALOG_SCAN_SQL = f"WITH {CATALOG_CTE}\nSELECT * FROM movies"

CATALOG_REJECTS_SQL = f"WITH {CATALOG_CTE}\nSELECT line_no, line, reason FROM dec WHERE reason IS NOT NULL"

CATALOG_HEAD_SQL = f"WITH {CATALOG_CTE}\nSELECT * FROM movies ORDER BY line_no LIMIT 400"


def _windows_sql(size: int, source: str = "accepted") -> str:
    return f"""
win AS (
  SELECT *, make_timestamp(epoch_us(ts) - ((epoch_us(ts) % {size * 1_000_000}) + {size * 1_000_000}) % {size * 1_000_000}) AS window_start
  FROM {source}
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY _id, window_start
                               ORDER BY ts DESC, partition DESC, seq DESC) AS rn
  FROM win
),
stats AS (
  SELECT _id, window_start, window_start + INTERVAL {size} SECOND AS window_end,
         max(CASE WHEN rn = 1 THEN title END) AS title,
         CAST(count(*) FILTER (WHERE view_category = 'start_only') AS BIGINT) AS start_only,
         CAST(count(*) FILTER (WHERE view_category = 'half') AS BIGINT) AS half,
         CAST(count(*) FILTER (WHERE view_category = 'full') AS BIGINT) AS "full"
  FROM ranked GROUP BY _id, window_start
)"""


TUMBLING_1M_STATS_SQL = f"""WITH {VIEWS_CTE}, {_windows_sql(60)}
SELECT _id, window_start, window_end, title, start_only, half, "full",
       start_only + half + "full" AS total FROM stats"""

TUMBLING_5M_STATS_SQL = f"""WITH {VIEWS_CTE}, {_windows_sql(300)}
SELECT _id, window_start, window_end, title, start_only, half, "full",
       start_only + half + "full" AS total FROM stats"""

VIEW_CATEGORY_COUNTS_SQL = f"""WITH {VIEWS_CTE}
SELECT _id,
       CAST(count(*) FILTER (WHERE view_category = 'start_only') AS BIGINT) AS start_only,
       CAST(count(*) FILTER (WHERE view_category = 'half') AS BIGINT) AS half,
       CAST(count(*) FILTER (WHERE view_category = 'full') AS BIGINT) AS "full",
       CAST(count(*) FILTER (WHERE view_category IN ('start_only', 'half', 'full')) AS BIGINT) AS total
FROM accepted GROUP BY _id"""

LATEST_TITLE_SQL = f"""WITH {VIEWS_CTE}
SELECT _id, title FROM (
  SELECT _id, title, row_number() OVER (PARTITION BY _id ORDER BY ts DESC, partition DESC, seq DESC) AS rn
  FROM accepted) WHERE rn = 1"""

COMPLETION_RATES_SQL = f"""WITH {VIEWS_CTE},
latest AS (
  SELECT _id, title FROM (
    SELECT _id, title,
           row_number() OVER (PARTITION BY _id ORDER BY ts DESC, partition DESC, seq DESC) AS rn
    FROM accepted) WHERE rn = 1
),
counts AS (
  SELECT _id, count(*) FILTER (WHERE view_category = 'start_only') AS s,
         count(*) FILTER (WHERE view_category = 'half') AS h,
         count(*) FILTER (WHERE view_category = 'full') AS f
  FROM accepted GROUP BY _id
)
SELECT c._id, l.title, CAST(s + h + f AS BIGINT) AS total,
       CASE WHEN s + h + f > 0 THEN (h + f) / (s + h + f) END AS half_or_more,
       CASE WHEN s + h + f > 0 THEN f / (s + h + f) END AS full_share
FROM counts c JOIN latest l ON c._id = l._id"""

VIEWS_PER_TITLE_SQL = f"""WITH {VIEWS_CTE}
SELECT title, CAST(count(*) AS BIGINT) AS views FROM accepted GROUP BY title"""

BEST_BY_VIEWS_SQL = f"""WITH {VIEWS_CTE},
per_title AS (SELECT title, CAST(count(*) AS BIGINT) AS views FROM accepted GROUP BY title)
SELECT CAST(row_number() OVER (ORDER BY views DESC, title) AS INTEGER) AS rank, title, views
FROM per_title ORDER BY views DESC, title LIMIT 10"""

WORST_BY_VIEWS_SQL = f"""WITH {VIEWS_CTE},
per_title AS (SELECT title, CAST(count(*) AS BIGINT) AS views FROM accepted GROUP BY title)
SELECT CAST(row_number() OVER (ORDER BY views, title) AS INTEGER) AS rank, title, views
FROM per_title ORDER BY views, title LIMIT 10"""

PAIRS_CTE = f"""views AS (
  WITH {VIEWS_CTE}
  SELECT * FROM accepted
),
likes AS (
  WITH {LIKES_CTE}
  SELECT * FROM accepted
),
pairs AS (
  SELECT v.partition AS view_partition, v.seq AS view_seq, l.partition AS like_partition,
         l.seq AS like_seq, v._id, v.title, v.view_category, l.score,
         v.ts AS view_ts, l.ts AS like_ts
  FROM views v JOIN likes l
    ON v.key = l.key AND abs(epoch_us(v.ts) - epoch_us(l.ts)) <= 30000000
)"""

VIEWS_LIKES_INTERVAL_JOIN_SQL = f"WITH {PAIRS_CTE}\nSELECT * FROM pairs"

MEAN_SCORE_PER_TITLE_SQL = f"""WITH {PAIRS_CTE}
SELECT title, fsum(score) AS score_sum, CAST(count(*) AS BIGINT) AS score_count,
       fsum(score) / count(*) AS score
FROM pairs GROUP BY title"""

BEST_BY_SCORE_SQL = f"""WITH {PAIRS_CTE},
scores AS (SELECT title, fsum(score) / count(*) AS score FROM pairs GROUP BY title)
SELECT CAST(row_number() OVER (ORDER BY score DESC, title) AS INTEGER) AS rank, title, score
FROM scores ORDER BY score DESC, title LIMIT 10"""

WORST_BY_SCORE_SQL = f"""WITH {PAIRS_CTE},
scores AS (SELECT title, fsum(score) / count(*) AS score FROM pairs GROUP BY title)
SELECT CAST(row_number() OVER (ORDER BY score, title) AS INTEGER) AS rank, title, score
FROM scores ORDER BY score, title LIMIT 10"""

LIKE_MATCH_COUNTS_SQL = f"""WITH {PAIRS_CTE}
SELECT l.partition, l.seq, l.key, l._id, l.ts, l.score,
       CAST((SELECT count(*) FROM pairs p
             WHERE p.like_partition = l.partition AND p.like_seq = l.seq) AS BIGINT) AS matches
FROM likes l"""

RENAMED_MOVIES_SQL = f"""WITH {VIEWS_CTE},
ordered AS (
  SELECT _id, title,
         row_number() OVER (PARTITION BY _id ORDER BY ts, partition, seq) AS first_rn,
         row_number() OVER (PARTITION BY _id ORDER BY ts DESC, partition DESC, seq DESC) AS last_rn
  FROM accepted)
SELECT _id, CAST(count(DISTINCT title) AS BIGINT) AS titles,
       max(CASE WHEN first_rn = 1 THEN title END) AS first_title,
       max(CASE WHEN last_rn = 1 THEN title END) AS last_title
FROM ordered GROUP BY _id HAVING count(DISTINCT title) >= 2"""

SHARED_TITLES_SQL = f"""WITH {VIEWS_CTE}
SELECT title, CAST(count(DISTINCT _id) AS BIGINT) AS ids, CAST(count(*) AS BIGINT) AS views
FROM accepted GROUP BY title HAVING count(DISTINCT _id) >= 2"""

STREAM_TIME_CTE = """timed AS (
  SELECT *, max(ts) OVER (PARTITION BY partition ORDER BY seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time
  FROM accepted
),
flags AS (
  SELECT *,
    epoch_us(stream_time) >= epoch_us(ts) - ((epoch_us(ts) % 60000000) + 60000000) % 60000000 + 60000000 AS late_1m,
    epoch_us(stream_time) >= epoch_us(ts) - ((epoch_us(ts) % 300000000) + 300000000) % 300000000 + 300000000 AS late_5m
  FROM timed
)"""

LATE_EVENT_DROP_SQL = f"""WITH {VIEWS_CTE}, {STREAM_TIME_CTE}
SELECT partition, seq, _id, ts, late_1m, late_5m FROM flags"""

EXACT_REPLAY_1M_STATS_SQL = f"""WITH {VIEWS_CTE}, {STREAM_TIME_CTE},
on_time AS (SELECT * FROM flags WHERE NOT late_1m), {_windows_sql(60, "on_time")}
SELECT _id, window_start, window_end, title, start_only, half, "full",
       start_only + half + "full" AS total FROM stats"""

EXACT_REPLAY_5M_STATS_SQL = f"""WITH {VIEWS_CTE}, {STREAM_TIME_CTE},
on_time AS (SELECT * FROM flags WHERE NOT late_5m), {_windows_sql(300, "on_time")}
SELECT _id, window_start, window_end, title, start_only, half, "full",
       start_only + half + "full" AS total FROM stats"""

LATE_VIEW_COUNTS_SQL = f"""WITH {VIEWS_CTE}, {STREAM_TIME_CTE},
late AS (
  SELECT 60 AS size_seconds, _id, stream_time, ts FROM flags WHERE late_1m
  UNION ALL
  SELECT 300 AS size_seconds, _id, stream_time, ts FROM flags WHERE late_5m)
SELECT CAST(size_seconds AS INTEGER) AS size_seconds, _id, CAST(count(*) AS BIGINT) AS late_views,
       CAST(max((epoch_us(stream_time) - epoch_us(ts)) // 1000) AS BIGINT) AS max_delay_ms
FROM late GROUP BY size_seconds, _id"""

REPORT_CTE = f"""{VIEWS_CTE},
cutoff AS (SELECT max(ts) AS cut_ts FROM accepted),
upto AS (SELECT accepted.* FROM accepted, cutoff WHERE ts <= cut_ts), {_windows_sql(60, "upto")},
recent5 AS (
  SELECT _id,
         count(*) FILTER (WHERE view_category = 'start_only') AS start_only,
         count(*) FILTER (WHERE view_category = 'half') AS half,
         count(*) FILTER (WHERE view_category = 'full') AS "full"
  FROM upto, cutoff
  WHERE make_timestamp(epoch_us(ts) - ((epoch_us(ts) % 300000000) + 300000000) % 300000000)
        >= cut_ts - INTERVAL 300 SECOND
  GROUP BY _id
),
per_movie AS (
  SELECT s._id, arg_min(s.title, s.window_start) AS title,
         CAST(sum(s.start_only) AS BIGINT) AS p_start_only, CAST(sum(s.half) AS BIGINT) AS p_half,
         CAST(sum(s."full") AS BIGINT) AS p_full,
         CAST(sum(CASE WHEN s.window_start BETWEEN c.cut_ts - INTERVAL 60 SECOND AND c.cut_ts
                  THEN s.start_only ELSE 0 END) AS BIGINT) AS m_start_only,
         CAST(sum(CASE WHEN s.window_start BETWEEN c.cut_ts - INTERVAL 60 SECOND AND c.cut_ts
                  THEN s.half ELSE 0 END) AS BIGINT) AS m_half,
         CAST(sum(CASE WHEN s.window_start BETWEEN c.cut_ts - INTERVAL 60 SECOND AND c.cut_ts
                  THEN s."full" ELSE 0 END) AS BIGINT) AS m_full
  FROM stats s, cutoff c GROUP BY s._id
),
report AS (
  SELECT p.*, CAST(coalesce(r.start_only, 0) AS BIGINT) AS f_start_only,
         CAST(coalesce(r.half, 0) AS BIGINT) AS f_half, CAST(coalesce(r."full", 0) AS BIGINT) AS f_full
  FROM per_movie p LEFT JOIN recent5 r ON p._id = r._id
)"""

PAST_ROLLUP_SQL = f"""WITH {REPORT_CTE}
SELECT _id, p_start_only AS start_only, p_half AS half, p_full AS "full" FROM report"""

LAST_MINUTE_STATS_SQL = f"""WITH {REPORT_CTE}
SELECT _id, m_start_only AS start_only, m_half AS half, m_full AS "full" FROM report"""

LAST_FIVE_MINUTES_STATS_SQL = f"""WITH {REPORT_CTE}
SELECT _id, f_start_only AS start_only, f_half AS half, f_full AS "full" FROM report"""

REPORT_TITLE_SQL = f"""WITH {REPORT_CTE}
SELECT _id, title FROM report"""

MOVIE_REPORT_FLAT_SQL = f"""WITH {REPORT_CTE}
SELECT _id, title, p_start_only + p_half + p_full AS view_count,
       p_start_only, p_half, p_full, m_start_only, m_half, m_full,
       f_start_only, f_half, f_full FROM report"""


def _digits_sql() -> tuple[str, str]:
    from reelpulse.functions.ids import _decimal_digits
    src, dst = _decimal_digits()
    return src.replace("'", "''"), dst


_SRC, _DST = _digits_sql()

REQUESTS_CTE = f"""
req AS (
  SELECT request_id, timezone('UTC', received_at) AS t, path,
         regexp_matches(path, '^/movies/[^/]+$') AS is_movie,
         regexp_extract(path, '^/movies/([^/]+)$', 1) AS segment
  FROM api_requests
),
parsed AS (
  SELECT *, regexp_matches(translate(segment, '{_SRC}', '{_DST}'), '^[0-9]+$') AS is_digits,
         CASE WHEN regexp_matches(translate(segment, '{_SRC}', '{_DST}'), '^[0-9]+$')
              THEN TRY_CAST(translate(segment, '{_SRC}', '{_DST}') AS BIGINT) END AS id
  FROM req
)"""

REQUEST_STATUS_SQL = f"""WITH {VIEWS_CTE}, {REQUESTS_CTE},
first_seen AS (SELECT _id, min(ts) AS first_ts FROM accepted GROUP BY _id)
SELECT p.request_id,
       CASE WHEN p.is_movie THEN 'movie'
            WHEN p.path IN ('/stats/ten/best/score', '/stats/ten/best/views',
                            '/stats/ten/worst/score', '/stats/ten/worst/views') THEN 'leaderboard'
            ELSE 'none' END AS route,
       CAST(CASE WHEN p.is_movie THEN
              CASE WHEN NOT p.is_digits THEN 404
                   WHEN p.id IS NULL THEN 500
                   WHEN f.first_ts <= p.t THEN 200 ELSE 500 END
            WHEN p.path IN ('/stats/ten/best/score', '/stats/ten/best/views',
                            '/stats/ten/worst/score', '/stats/ten/worst/views') THEN 200
            ELSE 404 END AS INTEGER) AS status
FROM parsed p LEFT JOIN first_seen f ON p.is_digits AND p.id = f._id"""

ANSWER_MOVIE_REQUESTS_FLAT_SQL = f"""WITH {VIEWS_CTE}, {REQUESTS_CTE},
movie_req AS (SELECT * FROM parsed WHERE is_movie),
hits AS (
  SELECT r.request_id, v.*,
         make_timestamp(epoch_us(v.ts) - epoch_us(v.ts) % 60000000) AS w1,
         make_timestamp(epoch_us(v.ts) - epoch_us(v.ts) % 300000000) AS w5, r.t
  FROM movie_req r JOIN accepted v ON r.is_digits AND v._id = r.id AND v.ts <= r.t
),
firstwin AS (SELECT request_id, min(w1) AS w0 FROM hits GROUP BY request_id),
titled AS (
  SELECT h.request_id, h.title,
         row_number() OVER (PARTITION BY h.request_id ORDER BY h.ts DESC, h.partition DESC, h.seq DESC) AS rn
  FROM hits h JOIN firstwin f ON h.request_id = f.request_id AND h.w1 = f.w0
),
agg AS (
  SELECT request_id,
    count(*) FILTER (WHERE view_category = 'start_only') AS p_s, count(*) FILTER (WHERE view_category = 'half') AS p_h,
    count(*) FILTER (WHERE view_category = 'full') AS p_f,
    count(*) FILTER (WHERE view_category = 'start_only' AND w1 >= t - INTERVAL 60 SECOND) AS m_s,
    count(*) FILTER (WHERE view_category = 'half' AND w1 >= t - INTERVAL 60 SECOND) AS m_h,
    count(*) FILTER (WHERE view_category = 'full' AND w1 >= t - INTERVAL 60 SECOND) AS m_f,
    count(*) FILTER (WHERE view_category = 'start_only' AND w5 >= t - INTERVAL 300 SECOND) AS f_s,
    count(*) FILTER (WHERE view_category = 'half' AND w5 >= t - INTERVAL 300 SECOND) AS f_h,
    count(*) FILTER (WHERE view_category = 'full' AND w5 >= t - INTERVAL 300 SECOND) AS f_f
  FROM hits GROUP BY request_id
)
SELECT r.request_id,
       CAST(CASE WHEN NOT r.is_digits THEN 404 WHEN r.id IS NULL THEN 500
                 WHEN a.request_id IS NULL THEN 500 ELSE 200 END AS INTEGER) AS status,
       r.id AS _id, ti.title, CAST(a.p_s + a.p_h + a.p_f AS BIGINT) AS view_count,
       CAST(a.p_s AS BIGINT), CAST(a.p_h AS BIGINT), CAST(a.p_f AS BIGINT),
       CAST(a.m_s AS BIGINT), CAST(a.m_h AS BIGINT), CAST(a.m_f AS BIGINT),
       CAST(a.f_s AS BIGINT), CAST(a.f_h AS BIGINT), CAST(a.f_f AS BIGINT)
FROM movie_req r LEFT JOIN agg a ON r.request_id = a.request_id
LEFT JOIN titled ti ON ti.request_id = r.request_id AND ti.rn = 1"""

ANSWER_LEADERBOARD_REQUESTS_SQL = f"""WITH {PAIRS_CTE},
req AS (
  SELECT request_id, timezone('UTC', received_at) AS t, substr(path, 12) AS board
  FROM api_requests
  WHERE path IN ('/stats/ten/best/score', '/stats/ten/best/views',
                 '/stats/ten/worst/score', '/stats/ten/worst/views')
),
view_values AS (
  SELECT r.request_id, r.board, v.title, count(*) AS n, CAST(NULL AS DOUBLE) AS s
  FROM req r JOIN views v ON v.ts <= r.t WHERE r.board LIKE '%views' GROUP BY ALL
),
score_values AS (
  SELECT r.request_id, r.board, p.title, count(*) AS n, fsum(p.score) AS s
  FROM req r JOIN pairs p ON greatest(p.view_ts, p.like_ts) <= r.t
  WHERE r.board LIKE '%score' GROUP BY ALL
),
vals AS (
  SELECT *, CASE WHEN board LIKE '%views' THEN CAST(n AS DOUBLE)
                 ELSE s / n END AS value
  FROM (SELECT * FROM view_values UNION ALL SELECT * FROM score_values)
),
ranked AS (
  SELECT *, CASE WHEN board LIKE 'best%'
                 THEN row_number() OVER (PARTITION BY request_id ORDER BY value DESC, title)
                 ELSE row_number() OVER (PARTITION BY request_id ORDER BY value, title) END AS rank
  FROM vals
)
SELECT request_id, board, CAST(rank AS INTEGER) AS rank, title,
       CASE WHEN board LIKE '%score' THEN value END AS score,
       CASE WHEN board LIKE '%views' THEN CAST(n AS BIGINT) END AS views
FROM ranked WHERE rank <= 10"""


def _quality_sql(topic: str, table: str, cte: str) -> str:
    return f"""(WITH {cte}
SELECT '{topic}' AS topic,
  (SELECT CAST(count(*) AS BIGINT) FROM {table}) AS stored_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT partition, seq FROM {table})) AS records,
  (SELECT CAST(count(*) AS BIGINT) FROM {table})
    - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT partition, seq FROM {table})) AS redelivered_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT partition, seq FROM {table} WHERE value IS NULL)) AS tombstones,
  (SELECT CAST(count(*) AS BIGINT) FROM dec WHERE reason IS NULL) AS accepted,
  (SELECT CAST(count(*) AS BIGINT) FROM dec WHERE reason IS NOT NULL) AS rejected,
  (SELECT CAST(count(*) AS BIGINT) FROM dec a WHERE reason IS NULL AND EXISTS (
     SELECT 1 FROM rec b WHERE b.partition = a.partition AND b.value = a.value AND b.seq < a.seq
       AND b.key IS NOT DISTINCT FROM a.key AND abs(epoch_us(b.ts) - epoch_us(a.ts)) < 50000)) AS resent)"""


INPUT_QUALITY_SUMMARY_SQL = (_quality_sql("views", "view_records", VIEWS_CTE) + "\nUNION ALL\n"
                             + _quality_sql("likes", "like_records", LIKES_CTE))


RESULT_TABLE_COMPACTION_SQL = """
WITH counting AS (SELECT * FROM window_log WHERE batch_id IN (SELECT batch_id FROM window_batches)),
newest AS (SELECT *, row_number() OVER (PARTITION BY _id, window_start ORDER BY batch_id DESC) AS n,
                  count(*) OVER (PARTITION BY _id, window_start) AS log_rows FROM counting)
SELECT _id, window_start, batch_id, title, start_only, half, "full", log_rows FROM newest WHERE n = 1"""

MOVIE_AUDIENCE_TABLE_SQL = f"""WITH movies_ AS (WITH {CATALOG_CTE} SELECT * FROM movies),
pairs_ AS (WITH {PAIRS_CTE} SELECT * FROM pairs),
views_ AS (WITH {VIEWS_CTE} SELECT * FROM accepted),
likes_ AS (WITH {LIKES_CTE} SELECT * FROM accepted),
ids AS (SELECT _id FROM movies_ UNION SELECT _id FROM views_ UNION SELECT _id FROM likes_)
SELECT _id,
  (SELECT title FROM movies_ m WHERE m._id = ids._id ORDER BY line_no DESC LIMIT 1) AS catalog_title,
  (SELECT adult FROM movies_ m WHERE m._id = ids._id ORDER BY line_no DESC LIMIT 1) AS adult,
  (SELECT title FROM views_ v WHERE v._id = ids._id ORDER BY ts DESC, partition DESC, seq DESC LIMIT 1) AS viewed_title,
  (SELECT count(*) FROM views_ v WHERE v._id = ids._id) AS views,
  (SELECT count(*) FROM views_ v WHERE v._id = ids._id AND view_category = 'full') AS full_views,
  (SELECT count(*) FROM likes_ l WHERE l._id = ids._id) AS likes,
  (SELECT count(*) FROM pairs_ p WHERE p._id = ids._id) AS pairs,
  (SELECT avg(score) FROM pairs_ p WHERE p._id = ids._id) AS score
FROM ids"""


INCREMENTAL_WINDOW_REFRESH_SQL = f"""WITH kept AS ({RESULT_TABLE_COMPACTION_SQL}),
added AS ({TUMBLING_1M_STATS_SQL}),
both_ AS (
  SELECT coalesce(a._id, k._id) AS _id, coalesce(a.window_start, timezone('UTC', k.window_start)) AS window_start,
         coalesce(a.title, k.title) AS title,
         coalesce(a.start_only, 0) + coalesce(k.start_only, 0) AS start_only,
         coalesce(a.half, 0) + coalesce(k.half, 0) AS half, coalesce(a."full", 0) + coalesce(k."full", 0) AS "full"
  FROM added a FULL JOIN kept k ON a._id = k._id AND a.window_start = timezone('UTC', k.window_start))
SELECT _id, window_start, window_start + INTERVAL 60 SECOND AS window_end, title, start_only, half, "full",
       start_only + half + "full" AS total FROM both_"""

LATE_VIEW_REPAIR_SQL = "\nUNION ALL\n".join(
    f"""(SELECT CAST({size} AS INTEGER) AS size_seconds, f.* FROM ({whole}) f LEFT JOIN ({live}) l USING (_id, window_start)
WHERE l._id IS NULL OR (f.title, f.start_only, f.half, f."full") <> (l.title, l.start_only, l.half, l."full"))"""
    for size, whole, live in ((60, TUMBLING_1M_STATS_SQL, EXACT_REPLAY_1M_STATS_SQL),
                              (300, TUMBLING_5M_STATS_SQL, EXACT_REPLAY_5M_STATS_SQL)))

TOPIC_ARCHIVE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{topic}' AS topic, CAST(timezone('UTC', ts) AS DATE) AS day, partition,
       count(DISTINCT seq) AS records, min(seq) AS first_seq, max(seq) AS last_seq
FROM {topic[:-1]}_records GROUP BY ALL""" for topic in ("views", "likes"))

VIEW_REJECT_RECOVERY_SQL = f"""WITH rejects AS ({VIEW_REJECTS_SQL}),
movies_ AS ({CATALOG_SCAN_SQL}),
whole AS (SELECT *, CASE WHEN {_int_ok('$._id')} THEN CAST(json_extract_string(value, '$._id') AS BIGINT)
                         WHEN CAST(TRY_CAST(key AS BIGINT) AS VARCHAR) = key THEN CAST(key AS BIGINT) END AS _id
          FROM rejects WHERE reason IN ('missing', 'type') AND json_type(value, '$.view_category') = 'VARCHAR'),
found AS (SELECT key, ts, partition, seq, _id,
                 CASE WHEN json_type(value, '$.title') = 'VARCHAR' THEN json_extract_string(value, '$.title')
                      ELSE (SELECT title FROM movies_ m WHERE m._id = whole._id ORDER BY line_no DESC LIMIT 1) END AS title,
                 json_extract_string(value, '$.view_category') AS view_category FROM whole)
SELECT * FROM found WHERE _id IS NOT NULL AND title IS NOT NULL"""


VIEW_CHARTS_SQL = f"""WITH {VIEWS_CTE},
counts AS (SELECT time_bucket(INTERVAL 1 HOUR, ts, TIMESTAMP '1970-01-01') AS period_start, title, count(*) AS views
           FROM accepted GROUP BY ALL),
chart AS (SELECT *, row_number() OVER (PARTITION BY period_start ORDER BY views DESC, title) AS rank FROM counts
          QUALIFY rank <= 10)
SELECT period_start, CAST(rank AS INTEGER) AS rank, title, views,
  (SELECT CAST(rank AS INTEGER) FROM chart p WHERE p.title = c.title AND p.period_start = c.period_start - INTERVAL 1 HOUR)
    AS previous_rank,
  (SELECT CAST(min(rank) AS INTEGER) FROM chart p WHERE p.title = c.title AND p.period_start <= c.period_start) AS best_rank,
  (SELECT CAST(count(*) AS INTEGER) FROM chart p WHERE p.title = c.title AND p.period_start <= c.period_start) AS charts
FROM chart c"""

SCORE_BY_VIEW_CATEGORY_SQL = f"""WITH {PAIRS_CTE}
SELECT title, view_category, count(*) AS likes, fsum(score) / count(*) AS score FROM (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY like_partition, like_seq ORDER BY
    abs(epoch_us(view_ts) - epoch_us(like_ts)), view_ts DESC, view_partition DESC, view_seq DESC) = 1) GROUP BY ALL"""


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL, for the queries SQL can state exactly."""
    return {
        "views_source": VIEWS_SOURCE_SQL,
        "likes_source": LIKES_SOURCE_SQL,
        "view_rejects": VIEW_REJECTS_SQL,
        "like_rejects": LIKE_REJECTS_SQL,
        "catalog_scan": CATALOG_SCAN_SQL,
        "catalog_rejects": CATALOG_REJECTS_SQL,
        "catalog_head": CATALOG_HEAD_SQL,
        "tumbling_1m_stats": TUMBLING_1M_STATS_SQL,
        "tumbling_5m_stats": TUMBLING_5M_STATS_SQL,
        "view_category_counts": VIEW_CATEGORY_COUNTS_SQL,
        "latest_title": LATEST_TITLE_SQL,
        "completion_rates": COMPLETION_RATES_SQL,
        "views_per_title": VIEWS_PER_TITLE_SQL,
        "best_by_views": BEST_BY_VIEWS_SQL,
        "worst_by_views": WORST_BY_VIEWS_SQL,
        "views_likes_interval_join": VIEWS_LIKES_INTERVAL_JOIN_SQL,
        "mean_score_per_title": MEAN_SCORE_PER_TITLE_SQL,
        "best_by_score": BEST_BY_SCORE_SQL,
        "worst_by_score": WORST_BY_SCORE_SQL,
        "like_match_counts": LIKE_MATCH_COUNTS_SQL,
        "renamed_movies": RENAMED_MOVIES_SQL,
        "shared_titles": SHARED_TITLES_SQL,
        "late_event_drop": LATE_EVENT_DROP_SQL,
        "exact_replay_1m_stats": EXACT_REPLAY_1M_STATS_SQL,
        "exact_replay_5m_stats": EXACT_REPLAY_5M_STATS_SQL,
        "late_view_counts": LATE_VIEW_COUNTS_SQL,
        "past_rollup": PAST_ROLLUP_SQL,
        "last_minute_stats": LAST_MINUTE_STATS_SQL,
        "last_five_minutes_stats": LAST_FIVE_MINUTES_STATS_SQL,
        "report_title": REPORT_TITLE_SQL,
        "request_status": REQUEST_STATUS_SQL,
        "input_quality_summary": INPUT_QUALITY_SUMMARY_SQL,
        "answer_leaderboard_requests": ANSWER_LEADERBOARD_REQUESTS_SQL,
        "result_table_compaction": RESULT_TABLE_COMPACTION_SQL,
        "movie_audience_table": MOVIE_AUDIENCE_TABLE_SQL,
        "incremental_window_refresh": INCREMENTAL_WINDOW_REFRESH_SQL,
        "late_view_repair": LATE_VIEW_REPAIR_SQL,
        "topic_archive": TOPIC_ARCHIVE_SQL,
        "view_charts": VIEW_CHARTS_SQL,
        "score_by_view_category": SCORE_BY_VIEW_CATEGORY_SQL,
        "view_reject_recovery": VIEW_REJECT_RECOVERY_SQL,
    }
