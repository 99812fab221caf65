"""DuckDB statements of the post analyses, for checking them over ``post_lines``."""

# Every post line with its ';'-separated fields (DuckDB lists are 1-based,
# so field 0 is f[1]) and its time when field 0 is digits that fit BIGINT.
POSTS_CTE = r"""
posts AS (
    SELECT line_id, file_name, line_no, line, string_split(line, ';') AS f,
           CASE WHEN regexp_full_match(string_split(line, ';')[1], '[0-9]+')
                THEN TRY_CAST(string_split(line, ';')[1] AS BIGINT) END AS epoch_ms
    FROM post_lines
)"""

LOAD_POSTS_SQL = "WITH" + POSTS_CTE + """
SELECT line_id, epoch_ms, f[2] AS post_id, f[3] AS text, len(f)::INT AS n_fields FROM posts"""

POSTS_PER_HOUR_SQL = "WITH" + POSTS_CTE + """
SELECT (epoch_ms // 3600000 % 24)::INT AS hour, count(*)::BIGINT AS n
FROM posts WHERE epoch_ms IS NOT NULL GROUP BY 1 ORDER BY n DESC, hour"""

MEAN_POST_LENGTH_SQL = "WITH" + POSTS_CTE + """
SELECT avg(length(f[3]))::DOUBLE AS mean_length FROM posts WHERE len(f) >= 4
HAVING count(*) > 0"""

POST_LINE_REJECTS_SQL = "WITH" + POSTS_CTE + """
SELECT line_id, file_name, line_no, epoch_ms IS NULL AS bad_time, len(f) < 4 AS few_fields
FROM posts WHERE epoch_ms IS NULL OR len(f) < 4"""

POSTS_PER_DAY_SQL = "WITH" + POSTS_CTE + """
SELECT CAST(make_timestamp(epoch_ms * 1000) AS DATE) AS day, count(*)::BIGINT AS n
FROM posts WHERE epoch_ms IS NOT NULL GROUP BY 1"""

HOURLY_POST_WINDOWS_SQL = "WITH" + POSTS_CTE + """
SELECT make_timestamp((epoch_ms // 3600000) * 3600000 * 1000) AS window_start,
       count(*)::BIGINT AS n
FROM posts WHERE epoch_ms IS NOT NULL GROUP BY 1"""

POST_LENGTH_HISTOGRAM_SQL = "WITH" + POSTS_CTE + """
SELECT (length(f[3]) // 10 * 10)::INT AS bucket_start, count(*)::BIGINT AS n
FROM posts WHERE len(f) >= 4 GROUP BY 1"""

POSTS_BY_CLIENT_SQL = "WITH" + POSTS_CTE + """
SELECT CASE WHEN regexp_matches(f[4], '^[^>]*>(?s:.*?)</a>')
            THEN regexp_extract(f[4], '^[^>]*>((?s:.*?))</a>', 1) END AS client,
       count(*)::BIGINT AS n
FROM posts WHERE len(f) >= 4 GROUP BY 1"""

DUPLICATE_POSTS_SQL = "WITH" + POSTS_CTE + """
SELECT f[2] AS post_id, count(*)::BIGINT AS n_lines, count(DISTINCT line)::BIGINT AS n_variants
FROM posts WHERE len(f) >= 2 AND regexp_full_match(f[2], '[0-9]+')
GROUP BY 1 HAVING count(*) >= 2"""

DISTINCT_POSTS_SQL = "WITH" + POSTS_CTE + """
SELECT count(*)::BIGINT AS n_lines, count(DISTINCT f[2])::BIGINT AS n_posts
FROM posts WHERE len(f) >= 2 AND regexp_full_match(f[2], '[0-9]+')"""

TOP_POST_WORDS_SQL = "WITH" + POSTS_CTE + r""",
words AS (SELECT unnest(regexp_extract_all(f[3], '[\p{L}\p{N}_]+')) AS word
          FROM posts WHERE len(f) >= 3)
SELECT lower(replace(word, chr(304), 'i' || chr(775))) AS word, count(*)::BIGINT AS n FROM words WHERE length(word) >= 6
GROUP BY 1 ORDER BY n DESC, word LIMIT 20"""

TOP_HASHTAGS_SQL = "WITH" + POSTS_CTE + r""",
tags AS (SELECT unnest(regexp_extract_all(f[3], '#([\p{L}\p{N}_]+)', 1)) AS tag
         FROM posts WHERE len(f) >= 3)
SELECT lower(replace(tag, chr(304), 'i' || chr(775))) AS hashtag, count(*)::BIGINT AS n FROM tags
GROUP BY 1 ORDER BY n DESC, hashtag LIMIT 20"""

# The first-arriving (lowest line_id) line of each post id.
DEDUP_POSTS_SQL = "WITH" + POSTS_CTE + """
SELECT post_id, line_id, epoch_ms, text FROM (
    SELECT f[2] AS post_id, line_id, epoch_ms, f[3] AS text,
           row_number() OVER (PARTITION BY f[2] ORDER BY line_id) AS rn
    FROM posts WHERE len(f) >= 2 AND regexp_full_match(f[2], '[0-9]+'))
WHERE rn = 1"""

POST_ARRIVAL_DELAYS_SQL = "WITH" + POSTS_CTE + r""",
arrived AS (
    SELECT epoch_ms,
           (CAST(regexp_extract(file_name, 'stream-([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2})', 1)
                 AS DATE) - DATE '1970-01-01') * 24
           + CAST(regexp_extract(file_name, 'stream-([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2})', 2)
                  AS INT) AS arrival_hour
    FROM posts
    WHERE epoch_ms IS NOT NULL
      AND regexp_matches(file_name, 'stream-[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}')
)
SELECT (arrival_hour - epoch_ms // 3600000)::BIGINT AS delay_hours, count(*)::BIGINT AS n
FROM arrived GROUP BY 1"""

CLIENT_HOUR_PROFILE_SQL = "WITH" + POSTS_CTE + """
SELECT CASE WHEN regexp_matches(f[4], '^[^>]*>(?s:.*?)</a>')
            THEN regexp_extract(f[4], '^[^>]*>((?s:.*?))</a>', 1) END AS client,
       (epoch_ms // 3600000 % 24)::INT AS hour, count(*)::BIGINT AS n
FROM posts WHERE len(f) >= 4 AND epoch_ms IS NOT NULL GROUP BY 1, 2"""

TRENDING_HASHTAGS_SQL = "WITH" + POSTS_CTE + r""",
dated AS (SELECT CAST(make_timestamp(epoch_ms * 1000) AS DATE) AS day, f[3] AS text
          FROM posts WHERE len(f) >= 3 AND epoch_ms <= 253402300799999),
tags AS (SELECT day, unnest(regexp_extract_all(text, '#([\p{L}\p{N}_]+)', 1)) AS tag FROM dated),
used AS (SELECT day, lower(replace(tag, chr(304), 'i' || chr(775))) AS hashtag, count(*)::BIGINT AS n
         FROM tags GROUP BY 1, 2),
days AS (SELECT DISTINCT day FROM dated),
levels AS (
    SELECT u.day, u.hashtag, u.n,
           coalesce((SELECT sum(e.n) FROM used e WHERE e.hashtag = u.hashtag
                     AND e.day BETWEEN u.day - 7 AND u.day - 1), 0)
           / nullif((SELECT count(*) FROM days d WHERE d.day BETWEEN u.day - 7 AND u.day - 1), 0) AS usual
    FROM used u),
ranked AS (SELECT *, round(n - usual, 6) AS rise,
                  row_number() OVER (PARTITION BY day ORDER BY round(n - usual, 6) DESC, hashtag) AS rank
           FROM levels WHERE round(n - usual, 6) > 0)
SELECT day, rank::INT AS rank, hashtag, n, usual::DOUBLE AS usual, rise::DOUBLE AS rise FROM ranked WHERE rank <= 10"""
