"""DuckDB SQL stating what the table jobs return, over the stored tables as views
(post_feed, feed_messages, vocab_seed, us_states).  Tests run each against its Spark job.

Stem-dependent jobs (terms, categories, learning) have no SQL here: DuckDB has no stemmer.
Timestamps are produced as UTC ``TIMESTAMP`` values built from epoch microseconds.
"""

# Flattened posts with resolved event time, and the admitted subset.
POSTS_CTE = r"""
WITH posts AS (
  SELECT id, id_str AS post_id,
         CASE WHEN regexp_full_match(timestamp_ms, '[0-9]+')
                   AND TRY_CAST(timestamp_ms AS BIGINT) > 0
              THEN make_timestamp(TRY_CAST(timestamp_ms AS BIGINT) * 1000)
              ELSE make_timestamp(epoch_us(received_at)) END AS event_time,
         "user".screen_name AS author, text, lang, place.country_code AS country_code,
         geo.coordinates AS coordinates, make_timestamp(epoch_us(received_at)) AS received_at
  FROM post_feed
), admitted AS (
  SELECT * FROM posts
  WHERE country_code = 'US' AND lang = 'en'
    AND regexp_matches(text, '(?i)(^|[^A-Za-z0-9_])job([^A-Za-z0-9_]|$)')
), buckets AS (
  SELECT epoch_us(event_time) // 5000000 AS b, count(*) AS n FROM admitted GROUP BY 1
), lagged AS (
  SELECT t.b, d.lag, coalesce(s.n, 0) AS n
  FROM buckets t CROSS JOIN range(0, 20) d(lag)
  LEFT JOIN buckets s ON s.b = t.b - d.lag
), baseline AS (
  SELECT b, max(n) FILTER (WHERE lag = 0) AS c0,
         sum(n) FILTER (WHERE lag > 0) AS s,
         list(n ORDER BY lag) AS c
  FROM lagged GROUP BY b
), prior AS (
  SELECT b, c0 AS n, s / 19.0 AS mean,
         CAST(len(list_filter(c[2:], lambda x: 19 * x > s)) AS INTEGER) AS k,
         CAST(CASE WHEN 19 * c0 > s THEN 1 ELSE 0 END AS INTEGER) AS cur
  FROM baseline
), beta AS (
  SELECT *, CASE WHEN k = 0 THEN 25.0 ELSE 15.0 * k / 19.0 END AS alpha,
            CASE WHEN k = 0 THEN 25.0 ELSE 15.0 * (1 - k / 19.0) END AS beta
  FROM prior
), posterior AS (
  SELECT make_timestamp(b * 5000000) AS bucket_start, n,
         (beta + 1 - cur) / (alpha + beta + 1) AS probability,
         sqrt((alpha + cur) * (beta + 1 - cur)
              / ((alpha + beta + 1) * (alpha + beta + 1) * (alpha + beta + 2))) AS sd,
         CAST(CASE WHEN (beta + 1 - cur) / (alpha + beta + 1) >= 0.5 THEN 1 ELSE 0 END
              AS INTEGER) AS up
  FROM beta
)
"""

FLATTENED_POSTS_SQL = POSTS_CTE + "SELECT * FROM posts"

KEYWORD_POSTS_SQL = r"""
SELECT id, make_timestamp(epoch_us(received_at)) AS received_at, text FROM post_feed
WHERE regexp_matches(text, '(?i)(^|[^A-Za-z0-9_])job([^A-Za-z0-9_]|$)')
"""

US_ENGLISH_POSTS_SQL = r"""
SELECT id, make_timestamp(epoch_us(received_at)) AS received_at, lang,
       place.country_code AS country_code
FROM post_feed WHERE place.country_code = 'US' AND lang = 'en'
"""

MAP_POINTS_SQL = POSTS_CTE + r"""
SELECT coalesce(post_id, '0') AS post_id, received_at, coordinates[1] AS lat,
       coordinates[2] AS lng
FROM admitted
WHERE len(coordinates) >= 2 AND coordinates[1] IS NOT NULL AND coordinates[2] IS NOT NULL
"""

ADMITTED_TOTAL_SQL = POSTS_CTE + "SELECT count(*) AS n FROM admitted"

POST_STATES_SQL = r"""
WITH codes AS (SELECT list(code) AS codes FROM us_states WHERE kind = 'state')
SELECT id, make_timestamp(epoch_us(received_at)) AS received_at,
       list_filter(string_split_regex(text, '[^A-Za-z0-9_]+'),
                   lambda t: list_contains(codes, t))[-1] AS state
FROM post_feed, codes
"""

URL_FREE_TEXT_SQL = r"""
SELECT id, make_timestamp(epoch_us(received_at)) AS received_at,
       regexp_replace(text, 'http[^ ]*', '', 'g') AS clean_text
FROM post_feed
"""

_LOCATION_FREE = r"""
regexp_replace(regexp_replace(text, 'http[^ ]*', '', 'g'),
               '[A-Za-z0-9_]+, (' || (SELECT string_agg(code, '|') FROM us_states
                                      WHERE kind = 'state') || ')([^A-Za-z0-9_]|$)',
               '\2', 'g')
"""

LOCATION_FREE_TEXT_SQL = r"""
SELECT id, make_timestamp(epoch_us(received_at)) AS received_at,
       """ + _LOCATION_FREE + r""" AS clean_text
FROM post_feed
"""

POST_HASHTAGS_SQL = r"""
SELECT id, make_timestamp(epoch_us(received_at)) AS received_at,
       coalesce(list_filter(
         list_transform(
           list_filter(string_split_regex(""" + _LOCATION_FREE + r""",
                                          '[\s\x0b\x1c-\x1f\x85\p{Z}]+'),
                       lambda t: starts_with(t, '#')),
           lambda t: lower(regexp_replace(t, '[^A-Za-z0-9_]', '', 'g'))),
         lambda t: t <> ''), []) AS tags
FROM post_feed
"""

BUCKET_COUNTS_SQL = POSTS_CTE + """
SELECT make_timestamp(b * 5000000) AS bucket_start, n FROM buckets
"""

TRAILING_COUNTS_SQL = POSTS_CTE + """
SELECT make_timestamp(t.b * 5000000) AS bucket_start, CAST(h.h AS INTEGER) AS horizon,
       CAST((SELECT coalesce(sum(s.n), 0) FROM buckets s
             WHERE s.b BETWEEN t.b - h.h AND t.b) AS BIGINT) AS n
FROM buckets t CROSS JOIN range(0, 20) h(h)
"""

HORIZON_DELTAS_SQL = POSTS_CTE + """
SELECT make_timestamp(b * 5000000) AS bucket_start, CAST(lag AS INTEGER) AS lag,
       CAST(n AS BIGINT) AS n
FROM lagged
"""

HORIZON_VECTOR_SQL = POSTS_CTE + """
SELECT make_timestamp(b * 5000000) AS bucket_start,
""" + ",\n".join(
    f"  CAST(sum(n) FILTER (WHERE lag <= {h}) AS BIGINT) AS h{h}" for h in range(20)) + """
FROM lagged GROUP BY b
"""

TREND_BASELINE_SQL = POSTS_CTE + """
SELECT make_timestamp(b * 5000000) AS bucket_start, n, mean, k, cur FROM prior
"""

TREND_PRIOR_SQL = POSTS_CTE + """
SELECT make_timestamp(b * 5000000) AS bucket_start, n, mean, k, cur, alpha, beta FROM beta
"""

TREND_POSTERIOR_SQL = POSTS_CTE + "SELECT * FROM posterior"

TREND_MESSAGES_SQL = POSTS_CTE + """
SELECT bucket_start, 'probability: ' || printf('%.12g', probability) || 'current count:'
       || CAST(n AS VARCHAR) AS message
FROM posterior
"""

TREND_BACKTEST_SQL = POSTS_CTE + """
SELECT CAST(floor(10 * p.probability) AS INTEGER) AS band, count(*) AS buckets,
       count(*) FILTER (coalesce(a.n, 0) > p.n) AS rose, avg(p.probability) AS mean_probability,
       count(*) FILTER (coalesce(a.n, 0) > p.n) / count(*) AS rose_share
FROM posterior p LEFT JOIN posterior a ON a.bucket_start = p.bucket_start + INTERVAL 5 SECONDS
WHERE p.bucket_start < (SELECT max(bucket_start) FROM posterior)
GROUP BY band
"""

STATE_TREND_BOARD_SQL = POSTS_CTE + """
, latest AS (SELECT arg_max(probability, bucket_start) AS p FROM posterior)
SELECT code AS state, CAST(floor(100 * p) AS INTEGER) AS pct,
       255.0 - 255.0 * floor(100 * p) / 100.0 AS red, 255.0 * floor(100 * p) / 100.0 AS green,
       0.0 AS blue
FROM us_states, latest WHERE kind = 'state'
"""

COUNT_REPORT_SQL = POSTS_CTE + """
SELECT make_timestamp(b * 5000000) AS bucket_start, 'batch' AS label, n FROM buckets
UNION ALL
SELECT make_timestamp(t.b * 5000000), 'minute',
       (SELECT sum(s.n) FROM buckets s WHERE s.b BETWEEN t.b - 11 AND t.b)
FROM buckets t
"""

AUTHOR_COUNTS_SQL = POSTS_CTE + """
SELECT make_timestamp((epoch_us(event_time) // 5000000) * 5000000) AS bucket_start, author,
       count(*) AS n
FROM admitted GROUP BY 1, 2
"""

_TOP_AUTHORS = POSTS_CTE + """
, counts AS (
  SELECT epoch_us(event_time) // 5000000 AS b, author, count(*) AS n
  FROM admitted WHERE author IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT make_timestamp(b * 5000000) AS bucket_start,
         CAST(row_number() OVER (PARTITION BY b ORDER BY n DESC, author) AS INTEGER) AS rank,
         author, n
  FROM counts
)
"""

TOP_AUTHORS_SQL = _TOP_AUTHORS + "SELECT * FROM ranked WHERE rank <= 5"

AUTHOR_MESSAGES_SQL = _TOP_AUTHORS + """
SELECT bucket_start, rank,
       'Author counts this batch:' || chr(9) || 'Value ' || author || chr(9) || 'Count '
       || CAST(n AS VARCHAR) AS message
FROM ranked WHERE rank <= 5
"""

ROLLING_AUTHOR_COUNTS_SQL = POSTS_CTE + """
, per_bucket AS (
  SELECT epoch_us(event_time) // 5000000 AS b, author, count(*) AS n
  FROM admitted WHERE author IS NOT NULL GROUP BY 1, 2
)
SELECT make_timestamp((b + j) * 5000000) AS window_end, author, CAST(sum(n) AS BIGINT) AS n
FROM per_bucket CROSS JOIN range(1, 13) w(j)
GROUP BY 1, 2
"""

SEED_VOCABULARY_SQL = """
SELECT DISTINCT cluster, term, TIMESTAMP '1970-01-01 00:00:00' AS valid_from
FROM (SELECT cluster, unnest(terms) AS term FROM vocab_seed) WHERE term IS NOT NULL
"""

SEED_TERMS_SQL = """
SELECT term FROM (SELECT unnest(terms) AS term FROM vocab_seed) WHERE term IS NOT NULL
"""

VOCABULARY_JSON_SQL = """
WITH per AS (
  SELECT cluster, list_sort(list_distinct(list(term))) AS terms
  FROM (SELECT cluster, unnest(terms) AS term FROM vocab_seed) WHERE term IS NOT NULL
  GROUP BY cluster
)
SELECT '{' || string_agg(to_json(cluster) || ':' || to_json(terms), ',' ORDER BY cluster) || '}'
       AS vocab_json
FROM per
"""
