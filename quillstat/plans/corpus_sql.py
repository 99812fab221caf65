"""DuckDB statements of the corpus analyses, for checking them over the raw tables.

Each constant is a complete query over ``book_lines`` (and ``post_lines``
where stated) registered as views. The SQL states each result directly
from its definition: it joins, explodes and ranks raw rows, without the
shortcuts the Spark plans take.

DuckDB lower-cases the dotted capital I to a plain 'i'; full Unicode
rules give 'i' followed by a combining dot above, so the statements spell
that mapping out before lower-casing.
"""

# Book lines with one trailing CR removed, a line-1 BOM removed, and the
# base name of their file as the source.
CORPUS_CTE = r"""
corpus AS (
    SELECT line_id, file_path, line_no,
           regexp_extract(file_path, '[^/]*$') AS source,
           CASE WHEN line_no = 1 AND starts_with(l1, chr(65279)) THEN substring(l1, 2)
                ELSE l1 END AS line
    FROM (SELECT *, CASE WHEN ends_with(line, chr(13)) THEN substring(line, 1, length(line) - 1)
                         ELSE line END AS l1
          FROM book_lines)
),
tokens AS (
    SELECT source, unnest(regexp_extract_all(line, '[\p{L}\p{N}_]+')) AS word FROM corpus
)"""

READ_CORPUS_SQL = "WITH" + CORPUS_CTE + """
SELECT line_id, source, line FROM corpus"""

TOKENS_PER_SOURCE_SQL = "WITH" + CORPUS_CTE + """
SELECT source, count(*)::BIGINT AS n_tokens FROM tokens GROUP BY source ORDER BY source"""

WORD_COUNTS_PER_SOURCE_SQL = "WITH" + CORPUS_CTE + """
SELECT source, lower(replace(word, chr(304), 'i' || chr(775))) AS word, count(*)::BIGINT AS n FROM tokens GROUP BY 1, 2"""

LONG_WORD_COUNTS_SQL = "WITH" + CORPUS_CTE + """
SELECT source, lower(replace(word, chr(304), 'i' || chr(775))) AS word, count(*)::BIGINT AS n
FROM tokens WHERE length(word) >= 6 GROUP BY 1, 2"""

TOP_WORDS_SQL = "WITH" + CORPUS_CTE + """
SELECT source, lower(replace(word, chr(304), 'i' || chr(775))) AS word, count(*)::BIGINT AS n
FROM tokens WHERE length(word) >= 6 GROUP BY 1, 2
ORDER BY n DESC, source, word LIMIT 20"""

TOP_WORDS_PER_SOURCE_SQL = "WITH" + CORPUS_CTE + """,
counts AS (SELECT source, lower(replace(word, chr(304), 'i' || chr(775))) AS word, count(*)::BIGINT AS n
           FROM tokens WHERE length(word) >= 6 GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY n DESC, word) AS rank
           FROM counts)
SELECT source, rank::INT AS rank, word, n FROM ranked WHERE rank <= 3 ORDER BY source, rank"""

TOP_WORDS_OVERALL_SQL = "WITH" + CORPUS_CTE + """
SELECT lower(replace(word, chr(304), 'i' || chr(775))) AS word, count(*)::BIGINT AS n
FROM tokens WHERE length(word) >= 6 GROUP BY 1
ORDER BY n DESC, word LIMIT 20"""

VOCABULARY_PER_SOURCE_SQL = "WITH" + CORPUS_CTE + """
SELECT source, count(DISTINCT lower(replace(word, chr(304), 'i' || chr(775))))::BIGINT AS n_words, count(*)::BIGINT AS n_tokens
FROM tokens GROUP BY source"""

WORD_SOURCE_FREQUENCY_SQL = "WITH" + CORPUS_CTE + """
SELECT lower(replace(word, chr(304), 'i' || chr(775))) AS word, count(DISTINCT source)::BIGINT AS n_sources, count(*)::BIGINT AS n
FROM tokens GROUP BY 1"""

TOKENIZE_CORPUS_SQL = "WITH" + CORPUS_CTE + r""",
arrays AS (SELECT line_id, source, regexp_extract_all(line, '[\p{L}\p{N}_]+') AS ws FROM corpus)
SELECT line_id, i::INT AS position, source, ws[i] AS word
FROM arrays, range(1, len(ws) + 1) AS r(i)"""

TOP_WORDS_BOOKS_AND_POSTS_SQL = r"""
WITH raw AS (
    SELECT line_id, file_path AS path, line_no, line FROM book_lines
    UNION ALL
    SELECT line_id, file_name AS path, line_no, line FROM post_lines
),
corpus AS (
    SELECT regexp_extract(path, '[^/]*$') AS source,
           CASE WHEN line_no = 1 AND starts_with(l1, chr(65279)) THEN substring(l1, 2)
                ELSE l1 END AS line
    FROM (SELECT *, CASE WHEN ends_with(line, chr(13)) THEN substring(line, 1, length(line) - 1)
                         ELSE line END AS l1
          FROM raw)
),
tokens AS (
    SELECT source, unnest(regexp_extract_all(line, '[\p{L}\p{N}_]+')) AS word FROM corpus
)
SELECT source, lower(replace(word, chr(304), 'i' || chr(775))) AS word, count(*)::BIGINT AS n
FROM tokens WHERE length(word) >= 6 GROUP BY 1, 2
ORDER BY n DESC, source, word LIMIT 20"""

# Lines without one trailing CR, split on single spaces; the value is the
# tokens after the first joined again.
AUTHOR_LINES_CTE = r"""
lines AS (
    SELECT line_id, file_path, regexp_extract(file_path, '[^/]*$') AS source,
           string_split(CASE WHEN ends_with(line, chr(13))
                             THEN substring(line, 1, length(line) - 1) ELSE line END, ' ') AS parts
    FROM book_lines
),
marked AS (
    SELECT line_id, file_path, source,
           array_to_string(parts[2:], ' ') AS author,
           len(list_filter(parts, lambda t: t = 'Author:'))::INT AS hits
    FROM lines
    WHERE len(list_filter(parts, lambda t: t = 'Author:')) > 0
)"""

AUTHOR_MARKER_LINES_SQL = "WITH" + AUTHOR_LINES_CTE + """
SELECT line_id, source, author, hits FROM marked"""

TOP_AUTHORS_SQL = "WITH" + AUTHOR_LINES_CTE + """
SELECT author, sum(hits)::BIGINT AS n FROM marked GROUP BY author
ORDER BY n DESC, author LIMIT 20"""

BOOKS_PER_AUTHOR_SQL = "WITH" + AUTHOR_LINES_CTE + """
SELECT author, count(DISTINCT file_path)::BIGINT AS n_books, sum(hits)::BIGINT AS n_markers
FROM marked WHERE author <> '' GROUP BY author
ORDER BY n_books DESC, author"""

# Name keys: full Unicode lower-casing, white space runs (Unicode white
# space and the ASCII separator controls) collapsed to one space, trimmed,
# and one leading title dropped.
AUTHOR_NAME_GROUPS_SQL = "WITH" + AUTHOR_LINES_CTE + r""",
per_value AS (SELECT author, sum(hits)::BIGINT AS n FROM marked GROUP BY author),
keyed AS (
    SELECT author, n,
           regexp_replace(
               trim(regexp_replace(lower(replace(author, chr(304), 'i' || chr(775))),
                                   '[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+', ' ', 'g')),
               '^(dr|mr|mrs|prof) ', '') AS name_key
    FROM per_value
)
SELECT author, name_key, sum(n) OVER (PARTITION BY name_key)::BIGINT AS n
FROM keyed WHERE name_key <> ''"""

KEYED_REPORT_EXPORT_SQL = "WITH" + CORPUS_CTE + """,
top AS (SELECT source, lower(replace(word, chr(304), 'i' || chr(775))) AS word, count(*)::BIGINT AS n
        FROM tokens WHERE length(word) >= 6 GROUP BY 1, 2
        ORDER BY n DESC, source, word LIMIT 20)
SELECT '[' || to_json(source) || ', ' || to_json(word) || ']' || chr(9) || n::VARCHAR AS line
FROM top ORDER BY n DESC, source, word"""

TOP_WORD_PAIRS_SQL = "WITH" + CORPUS_CTE + r""",
arrays AS (SELECT source, regexp_extract_all(line, '[\p{L}\p{N}_]+') AS ws FROM corpus),
pairs AS (SELECT source, ws[i] AS a, ws[i + 1] AS b FROM arrays, range(1, len(ws)) AS r(i))
SELECT source, lower(replace(a, chr(304), 'i' || chr(775))) AS first,
       lower(replace(b, chr(304), 'i' || chr(775))) AS second, count(*)::BIGINT AS n
FROM pairs WHERE length(a) >= 6 AND length(b) >= 6
GROUP BY 1, 2, 3
QUALIFY row_number() OVER (PARTITION BY source ORDER BY n DESC, first, second) <= 20"""

DISTINCTIVE_WORDS_SQL = "WITH" + CORPUS_CTE + """,
counts AS (SELECT source, lower(replace(word, chr(304), 'i' || chr(775))) AS word, count(*)::BIGINT AS n
           FROM tokens WHERE length(word) >= 6 GROUP BY 1, 2),
scored AS (SELECT *, count(*) OVER (PARTITION BY word)::BIGINT AS n_sources,
                  round(n * ln((SELECT count(DISTINCT source) FROM counts)
                               / count(*) OVER (PARTITION BY word)), 6) AS score FROM counts),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY score DESC, word) AS rank
           FROM scored WHERE score > 0)
SELECT source, rank::INT AS rank, word, n, n_sources, score FROM ranked WHERE rank <= 10"""

WORD_INDEX_SQL = "WITH" + CORPUS_CTE + r""",
found AS (SELECT file_path, line_no, unnest(regexp_extract_all(line, '[\p{L}\p{N}_]+')) AS word FROM corpus)
SELECT lower(replace(word, chr(304), 'i' || chr(775))) AS word, file_path,
       list_sort(list(DISTINCT line_no)) AS line_nos, count(*)::BIGINT AS n
FROM found GROUP BY 1, 2"""
