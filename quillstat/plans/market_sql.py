"""DuckDB statements of the market analyses, over ``quote_lines`` and ``company_lines``.

The statements join raw quote lines to raw company lines, as the
definitions read; the Spark plans aggregate first and must agree.
"""

# Quote lines without a header keyword, split on ',' (DuckDB lists are
# 1-based: field 1 is f[2]); company lines split on tab.
MARKET_CTE = r"""
q AS (
    SELECT line_id, string_split(line, ',') AS f FROM quote_lines
    WHERE NOT contains(lower(line), 'symbol')
),
quotes AS (
    SELECT line_id, f[2] AS symbol, f[3] AS trade_date, split_part(f[3], '-', 1) AS year,
           CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END
               AS volume,
           CASE WHEN isfinite(TRY_CAST(regexp_extract(f[9], '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') AS DOUBLE)) THEN TRY_CAST(regexp_extract(f[9], '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') AS DOUBLE) END
               AS adj_close
    FROM q WHERE len(f) >= 8
),
prices AS (
    SELECT line_id, f[2] AS symbol, f[3] AS trade_date, split_part(f[3], '-', 1) AS year,
           TRY_CAST(regexp_extract(f[9], '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') AS DOUBLE) AS price
    FROM q WHERE len(f) >= 9 AND isfinite(TRY_CAST(regexp_extract(f[9], '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') AS DOUBLE))
),
c AS (
    SELECT line_id, string_split(line, chr(9)) AS f FROM company_lines
    WHERE NOT contains(lower(line), 'symbol')
),
companies AS (
    SELECT line_id, f[1] AS symbol, f[2] AS name, f[4] AS sector FROM c WHERE len(f) >= 4
),
sector_year AS (
    SELECT year, sector, sum(volume)::BIGINT AS total_volume, count(*)::BIGINT AS n_quotes
    FROM quotes JOIN companies USING (symbol)
    WHERE volume IS NOT NULL
    GROUP BY year, sector
),
ends AS (
    SELECT symbol, year,
           min(trade_date) AS first_date,
           first(price ORDER BY trade_date, price DESC) AS first_price,
           max(trade_date) AS last_date,
           last(price ORDER BY trade_date, price) AS last_price
    FROM prices GROUP BY symbol, year
),
growth AS (
    SELECT e.symbol, e.year, s.sector,
           CASE WHEN first_price = 0 THEN 0
                ELSE trunc((last_price - first_price) * 100 / first_price)::BIGINT END
               AS growth_pct
    FROM ends e JOIN (SELECT symbol, min(sector) AS sector FROM companies GROUP BY symbol) s
         USING (symbol)
)"""

LOAD_QUOTES_SQL = "WITH" + MARKET_CTE + """
SELECT line_id, symbol, trade_date, year, volume, adj_close FROM quotes"""

LOAD_COMPANIES_SQL = "WITH" + MARKET_CTE + """
SELECT line_id, symbol, sector FROM companies"""

QUOTE_LINE_REJECTS_SQL = r"""
WITH s AS (SELECT line_id, file_name, line_no, line, string_split(line, ',') AS f
           FROM quote_lines)
SELECT line_id, file_name, line_no,
       CASE WHEN contains(lower(line), 'symbol') THEN 'header'
            WHEN len(f) < 8 THEN 'short'
            WHEN NOT regexp_full_match(f[8], '[+-]?[0-9]+') OR TRY_CAST(f[8] AS BIGINT) IS NULL
                THEN 'bad_volume'
            WHEN len(f) < 9 THEN 'no_price'
            WHEN NOT coalesce(isfinite(TRY_CAST(regexp_extract(f[9], '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') AS DOUBLE)), false) THEN 'bad_price'
       END AS reason
FROM s
WHERE contains(lower(line), 'symbol') OR len(f) < 9
   OR NOT regexp_full_match(f[8], '[+-]?[0-9]+') OR TRY_CAST(f[8] AS BIGINT) IS NULL
   OR NOT coalesce(isfinite(TRY_CAST(regexp_extract(f[9], '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') AS DOUBLE)), false)"""

COMPANY_LINE_REJECTS_SQL = r"""
SELECT line_id, file_name, line_no,
       CASE WHEN contains(lower(line), 'symbol') THEN 'header' ELSE 'short' END AS reason
FROM company_lines
WHERE contains(lower(line), 'symbol') OR len(string_split(line, chr(9))) < 4"""

INPUT_PRESENCE_CHECK_SQL = """
SELECT 'quotes' AS input, count(*)::BIGINT AS n_lines FROM quote_lines
UNION ALL
SELECT 'companies' AS input, count(*)::BIGINT AS n_lines FROM company_lines"""

QUOTES_WITH_SECTOR_SQL = "WITH" + MARKET_CTE + """
SELECT q.line_id AS quote_line_id, c.line_id AS company_line_id, q.symbol, trade_date, year,
       volume, adj_close, sector
FROM quotes q JOIN companies c USING (symbol)"""

SECTOR_YEAR_VOLUME_SQL = "WITH" + MARKET_CTE + """
SELECT year, sector, total_volume, n_quotes FROM sector_year"""

TOP_SECTOR_PER_YEAR_SQL = "WITH" + MARKET_CTE + """
SELECT sector, year, total_volume
FROM (SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_volume DESC, sector) AS rn
      FROM sector_year)
WHERE rn = 1 ORDER BY year"""

SECTOR_RANK_PER_YEAR_SQL = "WITH" + MARKET_CTE + """
SELECT year, sector,
       row_number() OVER (PARTITION BY year ORDER BY total_volume DESC, sector)::INT AS rank,
       total_volume
FROM sector_year"""

SECTOR_VOLUME_SHARE_SQL = "WITH" + MARKET_CTE + """
SELECT year, sector, total_volume,
       total_volume / nullif(sum(total_volume) OVER (PARTITION BY year), 0) AS share
FROM sector_year"""

SYMBOL_YEAR_VOLUME_SQL = "WITH" + MARKET_CTE + """
SELECT symbol, year, sum(volume)::BIGINT AS total_volume, count(*)::BIGINT AS n_quotes
FROM quotes WHERE volume IS NOT NULL GROUP BY symbol, year"""

TOP_SYMBOLS_BY_VOLUME_PER_YEAR_SQL = "WITH" + MARKET_CTE + """,
per_symbol AS (SELECT year, symbol, sum(volume)::BIGINT AS total_volume
               FROM quotes WHERE volume IS NOT NULL GROUP BY year, symbol),
ranked AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_volume DESC, symbol)
                  AS rank FROM per_symbol)
SELECT year, rank::INT AS rank, symbol, total_volume FROM ranked WHERE rank <= 5
ORDER BY year, rank"""

SYMBOL_YEAR_ENDPOINTS_SQL = "WITH" + MARKET_CTE + """
SELECT symbol, year, first_date, first_price, last_date, last_price FROM ends"""

SYMBOL_YEAR_GROWTH_SQL = "WITH" + MARKET_CTE + """
SELECT symbol, year, sector, growth_pct FROM growth"""

TOP_GROWTH_PER_SECTOR_YEAR_SQL = "WITH" + MARKET_CTE + """
SELECT sector, year, symbol, growth_pct
FROM (SELECT *, row_number() OVER (PARTITION BY sector, year
                                   ORDER BY growth_pct DESC, symbol) AS rn
      FROM growth)
WHERE rn = 1 ORDER BY sector, year"""

TOP3_GROWTH_PER_SECTOR_YEAR_SQL = "WITH" + MARKET_CTE + """
SELECT sector, year, rn::INT AS rank, symbol, growth_pct
FROM (SELECT *, row_number() OVER (PARTITION BY sector, year
                                   ORDER BY growth_pct DESC, symbol) AS rn
      FROM growth)
WHERE rn <= 3 ORDER BY sector, year, rank"""

DELIMITED_REPORT_EXPORT_SQL = "WITH" + MARKET_CTE + """
SELECT sector || ',' || year || ',' || symbol || ',' || growth_pct::VARCHAR AS line
FROM (SELECT *, row_number() OVER (PARTITION BY sector, year
                                   ORDER BY growth_pct DESC, symbol) AS rn
      FROM growth)
WHERE rn = 1 ORDER BY sector, year"""

DAILY_RETURNS_SQL = "WITH" + MARKET_CTE + """,
daily AS (SELECT symbol, trade_date, max(price) AS adj_close FROM prices
          GROUP BY symbol, trade_date)
SELECT symbol, trade_date, adj_close,
       lag(trade_date) OVER w AS prev_date,
       adj_close / nullif(lag(adj_close) OVER w, 0) - 1 AS daily_return
FROM daily WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)"""

CONFLICTING_QUOTES_SQL = "WITH" + MARKET_CTE + """
SELECT symbol, trade_date, count(*)::BIGINT AS n_lines, min(price) AS min_price,
       max(price) AS max_price
FROM prices GROUP BY symbol, trade_date
HAVING count(*) >= 2 AND count(DISTINCT price) >= 2"""

UNLISTED_SYMBOLS_SQL = "WITH" + MARKET_CTE + """
SELECT symbol, count(*)::BIGINT AS n_lines FROM quotes
WHERE symbol NOT IN (SELECT symbol FROM companies) GROUP BY symbol"""

COMPANIES_WITHOUT_QUOTES_SQL = "WITH" + MARKET_CTE + """
SELECT symbol, count(*)::BIGINT AS n_listings FROM companies
WHERE symbol NOT IN (SELECT symbol FROM quotes) GROUP BY symbol"""

MULTI_SECTOR_SYMBOLS_SQL = "WITH" + MARKET_CTE + """
SELECT symbol, count(DISTINCT sector)::INT AS n_sectors, list_sort(list_distinct(list(sector)))
       AS sectors
FROM companies GROUP BY symbol HAVING count(DISTINCT sector) >= 2"""

COMPANY_MASTER_SQL = "WITH" + MARKET_CTE + """,
best AS (SELECT symbol, min(sector) AS sector, count(*)::BIGINT AS n_listings
         FROM companies GROUP BY symbol)
SELECT b.symbol, b.sector, min(c.name) AS name, b.n_listings
FROM best b JOIN companies c ON c.symbol = b.symbol AND c.sector = b.sector
GROUP BY b.symbol, b.sector, b.n_listings"""

# Usable lines (nine fields, integer volume, finite price) applied in
# (file_name, line_no) order: the last line of each key wins.
QUOTE_CORRECTIONS_MERGE_SQL = r"""
WITH s AS (SELECT line_id, file_name, line_no, string_split(line, ',') AS f FROM quote_lines
           WHERE NOT contains(lower(line), 'symbol')),
usable AS (SELECT line_id, file_name, line_no, f[2] AS symbol, f[3] AS trade_date,
                  TRY_CAST(f[8] AS BIGINT) AS volume, TRY_CAST(regexp_extract(f[9], '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') AS DOUBLE) AS adj_close
           FROM s
           WHERE len(f) >= 9 AND regexp_full_match(f[8], '[+-]?[0-9]+')
             AND TRY_CAST(f[8] AS BIGINT) IS NOT NULL AND isfinite(TRY_CAST(regexp_extract(f[9], '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') AS DOUBLE)))
SELECT symbol, trade_date, volume, adj_close, line_id FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
                                 ORDER BY file_name DESC, line_no DESC) AS rn
    FROM usable)
WHERE rn = 1"""

COMPANY_LIST_MERGE_SQL = r"""
WITH s AS (SELECT line_id, file_name, line_no, string_split(line, chr(9)) AS f FROM company_lines
           WHERE NOT contains(lower(line), 'symbol'))
SELECT symbol, name, sector, line_id FROM (
    SELECT line_id, f[1] AS symbol, f[2] AS name, f[4] AS sector,
           row_number() OVER (PARTITION BY f[1] ORDER BY file_name DESC, line_no DESC) AS rn
    FROM s WHERE len(f) >= 4)
WHERE rn = 1"""

MONTHLY_PRICE_BARS_SQL = r"""
WITH q AS (SELECT string_split(line, ',') AS f FROM quote_lines
           WHERE NOT contains(lower(line), 'symbol')),
numbers AS (SELECT f[2] AS symbol, f[3] AS day,
                   list_transform(f[4:7], lambda x: CASE WHEN regexp_full_match(
                       x, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                       THEN TRY_CAST(x AS DOUBLE) END) AS p,
                   CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS volume
            FROM q WHERE len(f) >= 8),
bars AS (SELECT *, array_to_string(string_split(day, '-')[1:2], '-') AS month FROM numbers
         WHERE volume IS NOT NULL AND isfinite(p[1]) AND isfinite(p[2]) AND isfinite(p[3]) AND isfinite(p[4])),
ends AS (SELECT *, min(day) OVER m AS first_day, max(day) OVER m AS last_day
         FROM bars WINDOW m AS (PARTITION BY symbol, month))
SELECT symbol, month, max(p[1]) FILTER (WHERE day = first_day) AS open, max(p[2]) AS high,
       min(p[3]) AS low, max(p[4]) FILTER (WHERE day = last_day) AS close,
       sum(volume)::BIGINT AS total_volume, count(DISTINCT day)::BIGINT AS n_days
FROM ends GROUP BY symbol, month"""

SYMBOL_YEAR_VOLATILITY_SQL = "WITH" + MARKET_CTE + """,
daily AS (SELECT symbol, trade_date, max(price) AS adj_close FROM prices
          GROUP BY symbol, trade_date),
returns AS (SELECT symbol, trade_date,
                   adj_close / nullif(lag(adj_close) OVER w, 0) - 1 AS r
            FROM daily WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
SELECT symbol, split_part(trade_date, '-', 1) AS year, count(*)::BIGINT AS n_returns,
       avg(r) AS mean_return, stddev_samp(r) AS volatility
FROM returns WHERE r IS NOT NULL GROUP BY 1, 2"""

SECTOR_GROWTH_SUMMARY_SQL = "WITH" + MARKET_CTE + """
SELECT sector, year, count(*)::BIGINT AS n_symbols, avg(growth_pct)::DOUBLE AS mean_growth_pct,
       median(growth_pct)::DOUBLE AS median_growth_pct,
       count(*) FILTER (WHERE growth_pct > 0)::BIGINT AS n_rising
FROM growth GROUP BY sector, year"""

MARKET_BETA_SQL = "WITH" + MARKET_CTE + """,
daily AS (SELECT symbol, trade_date, max(price) AS adj_close FROM prices GROUP BY symbol, trade_date),
moves AS (SELECT symbol, trade_date, adj_close / nullif(lag(adj_close) OVER w, 0) - 1 AS own
          FROM daily WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
paired AS (SELECT symbol, own, avg(own) OVER (PARTITION BY trade_date) AS market FROM moves WHERE own IS NOT NULL)
SELECT symbol, count(*)::BIGINT AS n_days,
       CASE WHEN max(market) - min(market) > 1e-12 THEN regr_slope(own, market) END AS beta,
       CASE WHEN max(market) - min(market) > 1e-12 AND max(own) - min(own) > 1e-12 THEN corr(own, market) END
           AS correlation
FROM paired GROUP BY symbol HAVING count(*) >= 2"""

SECTOR_WINNER_NEXT_YEAR_SQL = "WITH" + MARKET_CTE + """,
years AS (SELECT * FROM growth WHERE regexp_full_match(year, '[0-9]{4}')),
winners AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sector, year
                                                        ORDER BY growth_pct DESC, symbol) AS rn FROM years)
            WHERE rn = 1)
SELECT w.sector, w.year, w.symbol, w.growth_pct,
       (SELECT growth_pct FROM years n WHERE n.symbol = w.symbol AND n.year::INT = w.year::INT + 1)
           AS next_growth_pct,
       (SELECT median(growth_pct) FROM years n WHERE n.sector = w.sector AND n.year::INT = w.year::INT + 1)
           AS next_sector_median
FROM winners w"""
