"""DuckDB statements of the per-file book analyses and the fetch-log analyses."""

from quillstat.plans.corpus_sql import CORPUS_CTE

BOOK_METADATA_SQL = "WITH" + CORPUS_CTE + """,
starts AS (SELECT file_path, min(line_no) AS start FROM corpus
           WHERE starts_with(line, '*** START OF') GROUP BY file_path),
header AS (SELECT c.file_path, c.line_no, c.line FROM corpus c LEFT JOIN starts s USING (file_path)
           WHERE s.start IS NULL OR c.line_no < s.start),
files AS (SELECT DISTINCT file_path FROM corpus)
SELECT f.file_path, regexp_extract(f.file_path, '[^/]*$') AS source,
       first(trim(substring(h.line, 7)) ORDER BY h.line_no)
           FILTER (WHERE starts_with(h.line, 'Title:')) AS title,
       first(trim(substring(h.line, 8)) ORDER BY h.line_no)
           FILTER (WHERE starts_with(h.line, 'Author:')) AS first_author,
       count(*) FILTER (WHERE starts_with(h.line, 'Author:'))::INT AS n_authors,
       first(trim(substring(h.line, 10)) ORDER BY h.line_no)
           FILTER (WHERE starts_with(h.line, 'Language:')) AS language,
       bool_or(s.start IS NOT NULL) AS has_body
FROM files f LEFT JOIN header h USING (file_path) LEFT JOIN starts s ON s.file_path = f.file_path
GROUP BY f.file_path"""

BOOK_BODY_WORD_COUNTS_SQL = "WITH" + CORPUS_CTE + r""",
starts AS (SELECT file_path, min(line_no) AS start FROM corpus
           WHERE starts_with(line, '*** START OF') GROUP BY file_path),
ends AS (SELECT c.file_path, min(c.line_no) AS end_no FROM corpus c JOIN starts s USING (file_path)
         WHERE starts_with(c.line, '*** END OF') AND c.line_no > s.start GROUP BY c.file_path)
SELECT s.file_path,
       coalesce(sum(len(regexp_extract_all(c.line, '[\p{L}\p{N}_]+'))), 0)::BIGINT AS n_body_words,
       count(c.line_no)::BIGINT AS n_body_lines
FROM starts s
LEFT JOIN ends e ON e.file_path = s.file_path
LEFT JOIN corpus c ON c.file_path = s.file_path AND c.line_no > s.start
                  AND (e.end_no IS NULL OR c.line_no < e.end_no)
GROUP BY s.file_path"""

DUPLICATE_BOOKS_SQL = "WITH" + CORPUS_CTE + """,
content AS (SELECT file_path, count(*) AS n, string_agg(line, chr(10) ORDER BY line_no) AS text
            FROM corpus GROUP BY file_path),
grouped AS (SELECT file_path,
                   min(file_path) OVER (PARTITION BY n, text) AS group_path,
                   count(*) OVER (PARTITION BY n, text)::BIGINT AS group_size
            FROM content)
SELECT file_path, group_path, group_size FROM grouped WHERE group_size >= 2"""

FAILED_FETCHES_SQL = """
SELECT url, last_status, n_fetches, n_ok FROM (
    SELECT url,
           first(status ORDER BY fetched_at DESC, fetch_id DESC) AS last_status,
           count(*)::BIGINT AS n_fetches,
           count(*) FILTER (WHERE status = 200)::BIGINT AS n_ok
    FROM page_fetches GROUP BY url)
WHERE last_status IS NULL OR last_status <> 200"""

CORPUS_FROM_FETCHES_SQL = """
WITH latest AS (
    SELECT regexp_extract(url, '[^/]*$') AS source,
           first(body ORDER BY fetched_at DESC, fetch_id DESC) AS body
    FROM page_fetches WHERE body IS NOT NULL GROUP BY 1
),
split AS (
    SELECT source,
           string_split(CASE WHEN ends_with(body, chr(10)) THEN substring(body, 1, length(body) - 1)
                             ELSE body END, chr(10)) AS ls
    FROM latest WHERE length(body) > 0
),
numbered AS (
    SELECT source, i AS line_no,
           CASE WHEN ends_with(ls[i], chr(13)) THEN substring(ls[i], 1, length(ls[i]) - 1)
                ELSE ls[i] END AS l1
    FROM split, range(1, len(ls) + 1) AS r(i)
)
SELECT source, line_no::INT AS line_no,
       CASE WHEN line_no = 1 AND starts_with(l1, chr(65279)) THEN substring(l1, 2) ELSE l1 END
           AS line
FROM numbered"""

BOOK_LIBRARY_SQL = "WITH" + CORPUS_CTE + """,
starts AS (SELECT file_path, min(line_no) AS start FROM corpus WHERE starts_with(line, '*** START OF') GROUP BY 1),
books AS (SELECT c.source, c.file_path, count(*)::BIGINT AS n_lines,
                 bool_or(c.line_no > s.start AND starts_with(c.line, '*** END OF')) AS complete
          FROM corpus c JOIN starts s USING (file_path) GROUP BY 1, 2),
ranked AS (SELECT *, count(*) OVER (PARTITION BY source)::BIGINT AS n_copies,
                  row_number() OVER (PARTITION BY source ORDER BY complete DESC, n_lines DESC, file_path) AS rn
           FROM books)
SELECT source, file_path, complete, n_lines, n_copies FROM ranked WHERE rn = 1"""

CORPUS_REFRESH_SQL = "WITH" + CORPUS_CTE + r""",
files AS (SELECT source, string_agg(line, chr(10) ORDER BY line_no) AS text FROM corpus GROUP BY source, file_path),
latest AS (SELECT regexp_extract(url, '[^/]*$') AS source, max_by(fetch_id, (fetched_at, fetch_id)) AS fetch_id,
                  max_by(body, (fetched_at, fetch_id)) AS body
           FROM page_fetches WHERE status = 200 AND length(body) > 0 GROUP BY 1),
bodies AS (SELECT source, fetch_id,
                  regexp_replace(regexp_replace(regexp_replace(ltrim(body, chr(65279)), '\n$', ''),
                                                '\r\n', chr(10), 'g'), '\r$', '') AS text FROM latest)
SELECT b.source, b.fetch_id,
       CASE WHEN count(f.text) = 0 THEN 'new' WHEN bool_and(f.text = b.text) THEN 'unchanged' ELSE 'changed' END
           AS action,
       (length(b.text) - length(replace(b.text, chr(10), '')) + 1)::BIGINT AS n_lines
FROM bodies b LEFT JOIN files f USING (source) GROUP BY b.source, b.fetch_id, b.text"""
