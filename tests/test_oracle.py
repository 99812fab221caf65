"""Each analysis against its DuckDB statement over the same raw tables."""

from __future__ import annotations

import os

import pytest

from quillstat import analyses
from quillstat.plans import books_sql, corpus_sql, market_sql, posts_sql
from tests.compare import rows_match
from tests.conftest import data_root, duck_connection

CASES = {
    "read_corpus": corpus_sql.READ_CORPUS_SQL,
    "tokenize_corpus": corpus_sql.TOKENIZE_CORPUS_SQL,
    "tokens_per_source": corpus_sql.TOKENS_PER_SOURCE_SQL,
    "word_counts_per_source": corpus_sql.WORD_COUNTS_PER_SOURCE_SQL,
    "long_word_counts": corpus_sql.LONG_WORD_COUNTS_SQL,
    "top_words": corpus_sql.TOP_WORDS_SQL,
    "top_words_per_source": corpus_sql.TOP_WORDS_PER_SOURCE_SQL,
    "top_words_overall": corpus_sql.TOP_WORDS_OVERALL_SQL,
    "vocabulary_per_source": corpus_sql.VOCABULARY_PER_SOURCE_SQL,
    "word_source_frequency": corpus_sql.WORD_SOURCE_FREQUENCY_SQL,
    "top_words_books_and_posts": corpus_sql.TOP_WORDS_BOOKS_AND_POSTS_SQL,
    "author_marker_lines": corpus_sql.AUTHOR_MARKER_LINES_SQL,
    "top_authors": corpus_sql.TOP_AUTHORS_SQL,
    "book_metadata": books_sql.BOOK_METADATA_SQL,
    "book_body_word_counts": books_sql.BOOK_BODY_WORD_COUNTS_SQL,
    "duplicate_books": books_sql.DUPLICATE_BOOKS_SQL,
    "failed_fetches": books_sql.FAILED_FETCHES_SQL,
    "corpus_from_fetches": books_sql.CORPUS_FROM_FETCHES_SQL,
    "load_posts": posts_sql.LOAD_POSTS_SQL,
    "posts_per_hour": posts_sql.POSTS_PER_HOUR_SQL,
    "mean_post_length": posts_sql.MEAN_POST_LENGTH_SQL,
    "post_line_rejects": posts_sql.POST_LINE_REJECTS_SQL,
    "posts_per_day": posts_sql.POSTS_PER_DAY_SQL,
    "hourly_post_windows": posts_sql.HOURLY_POST_WINDOWS_SQL,
    "post_length_histogram": posts_sql.POST_LENGTH_HISTOGRAM_SQL,
    "posts_by_client": posts_sql.POSTS_BY_CLIENT_SQL,
    "duplicate_posts": posts_sql.DUPLICATE_POSTS_SQL,
    "distinct_posts": posts_sql.DISTINCT_POSTS_SQL,
    "top_post_words": posts_sql.TOP_POST_WORDS_SQL,
    "top_hashtags": posts_sql.TOP_HASHTAGS_SQL,
    "load_quotes": market_sql.LOAD_QUOTES_SQL,
    "load_companies": market_sql.LOAD_COMPANIES_SQL,
    "quote_line_rejects": market_sql.QUOTE_LINE_REJECTS_SQL,
    "company_line_rejects": market_sql.COMPANY_LINE_REJECTS_SQL,
    "input_presence_check": market_sql.INPUT_PRESENCE_CHECK_SQL,
    "quotes_with_sector": market_sql.QUOTES_WITH_SECTOR_SQL,
    "sector_year_volume": market_sql.SECTOR_YEAR_VOLUME_SQL,
    "top_sector_per_year": market_sql.TOP_SECTOR_PER_YEAR_SQL,
    "sector_rank_per_year": market_sql.SECTOR_RANK_PER_YEAR_SQL,
    "sector_volume_share": market_sql.SECTOR_VOLUME_SHARE_SQL,
    "symbol_year_volume": market_sql.SYMBOL_YEAR_VOLUME_SQL,
    "top_symbols_by_volume_per_year": market_sql.TOP_SYMBOLS_BY_VOLUME_PER_YEAR_SQL,
    "symbol_year_endpoints": market_sql.SYMBOL_YEAR_ENDPOINTS_SQL,
    "symbol_year_growth": market_sql.SYMBOL_YEAR_GROWTH_SQL,
    "top_growth_per_sector_year": market_sql.TOP_GROWTH_PER_SECTOR_YEAR_SQL,
    "top3_growth_per_sector_year": market_sql.TOP3_GROWTH_PER_SECTOR_YEAR_SQL,
    "delimited_report_export": market_sql.DELIMITED_REPORT_EXPORT_SQL,
    "daily_returns": market_sql.DAILY_RETURNS_SQL,
    "conflicting_quotes": market_sql.CONFLICTING_QUOTES_SQL,
    "unlisted_symbols": market_sql.UNLISTED_SYMBOLS_SQL,
    "companies_without_quotes": market_sql.COMPANIES_WITHOUT_QUOTES_SQL,
    "multi_sector_symbols": market_sql.MULTI_SECTOR_SYMBOLS_SQL,
    "company_master": market_sql.COMPANY_MASTER_SQL,
    "stream_posts_per_hour": posts_sql.POSTS_PER_HOUR_SQL,
    "stream_mean_post_length": posts_sql.MEAN_POST_LENGTH_SQL,
    "stream_hourly_post_windows": posts_sql.HOURLY_POST_WINDOWS_SQL,
    "stream_dedup_posts": posts_sql.DEDUP_POSTS_SQL,
    "stream_quote_ingest": market_sql.LOAD_QUOTES_SQL,
    "stream_book_word_counts": corpus_sql.LONG_WORD_COUNTS_SQL,
    "stream_sector_year_volume": market_sql.SECTOR_YEAR_VOLUME_SQL,
    "stream_top_sector_per_year": market_sql.TOP_SECTOR_PER_YEAR_SQL,
    "company_list_merge": market_sql.COMPANY_LIST_MERGE_SQL,
    "quote_corrections_merge": market_sql.QUOTE_CORRECTIONS_MERGE_SQL,
    "incremental_word_counts": corpus_sql.LONG_WORD_COUNTS_SQL,
    "post_arrival_delays": posts_sql.POST_ARRIVAL_DELAYS_SQL,
    "books_per_author": corpus_sql.BOOKS_PER_AUTHOR_SQL,
    "author_name_groups": corpus_sql.AUTHOR_NAME_GROUPS_SQL,
    "keyed_report_export": corpus_sql.KEYED_REPORT_EXPORT_SQL,
    "top_word_pairs": corpus_sql.TOP_WORD_PAIRS_SQL,
    "sector_growth_summary": market_sql.SECTOR_GROWTH_SUMMARY_SQL,
    "client_hour_profile": posts_sql.CLIENT_HOUR_PROFILE_SQL,
    "monthly_price_bars": market_sql.MONTHLY_PRICE_BARS_SQL,
    "symbol_year_volatility": market_sql.SYMBOL_YEAR_VOLATILITY_SQL,
    "word_index": corpus_sql.WORD_INDEX_SQL,
    "corpus_refresh": books_sql.CORPUS_REFRESH_SQL,
    "market_beta": market_sql.MARKET_BETA_SQL,
    "trending_hashtags": posts_sql.TRENDING_HASHTAGS_SQL,
    "distinctive_words": corpus_sql.DISTINCTIVE_WORDS_SQL,
    "sector_winner_next_year": market_sql.SECTOR_WINNER_NEXT_YEAR_SQL,
    "book_library": books_sql.BOOK_LIBRARY_SQL,
}

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    sql = CASES[name]
    got = getattr(analyses, name)(spark, data_dir).collect()
    want = duck_connection(data_dir).sql(sql).fetchall()
    ordered = "ORDER BY" in sql.rsplit(")", 1)[-1]
    ok, why = rows_match([tuple(r) for r in got], want, ordered)
    assert ok, f"{name} on {folder}: {why}"
    if folder == "sf0.01" and name not in {"multi_sector_symbols", "companies_without_quotes"}:
        assert got, f"{name} returned no rows"
