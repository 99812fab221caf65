"""Every analysis as an entry point over a folder of raw line tables.

Each function takes ``(spark, data_dir)``, reads the raw tables it needs
from ``data_dir`` (``book_lines``, ``post_lines``, ``quote_lines``,
``company_lines``, ``page_fetches``, one Parquet table each) and returns
the result as a lazy DataFrame; the caller picks the action or sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillstat.plans import books, corpus, learning, market, posts, reports, similarity, upkeep
from quillstat.plans import word_index as index_plans
from quillstat.session import new_work_dir
from quillstat.sources import corpus as corpus_sources
from quillstat.sources import market as market_sources
from quillstat.sources import posts as post_sources
from quillstat.sources.market import require_rows
from quillstat.streaming import books as streaming_books
from quillstat.streaming import market as streaming_market
from quillstat.streaming import merges
from quillstat.streaming import posts as streaming_posts
from quillstat.streaming import tables as streaming_tables
from quillstat.sources.tables import (
    BOOK_LINES,
    COMPANY_LINES,
    PAGE_FETCHES,
    POST_LINES,
    QUOTE_LINES,
    read_table,
    table_path,
)


def _books(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BOOK_LINES)


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, POST_LINES)


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, QUOTE_LINES)


def _companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COMPANY_LINES)


def _fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAGE_FETCHES)


# ------------------------------------------------------------------ corpus

def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_sources.read_corpus(_books(spark, data_dir))


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.tokenize_corpus(_books(spark, data_dir))


def tokens_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.tokens_per_source(_books(spark, data_dir))


def word_counts_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.word_counts_per_source(_books(spark, data_dir))


def long_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.long_word_counts(_books(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.top_words(_books(spark, data_dir))


def top_words_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.top_words_per_source(_books(spark, data_dir))


def top_words_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.top_words_overall(_books(spark, data_dir))


def vocabulary_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.vocabulary_per_source(_books(spark, data_dir))


def word_source_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.word_source_frequency(_books(spark, data_dir))


def top_words_books_and_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.top_words_books_and_posts(_books(spark, data_dir), _posts(spark, data_dir))


def author_marker_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.author_marker_lines(_books(spark, data_dir))


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.top_authors(_books(spark, data_dir))


def author_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.author_name_groups(_books(spark, data_dir))


def approx_distinct_words_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.approx_distinct_words_per_source(_books(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.approx_top_words(_books(spark, data_dir))


def keyed_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.keyed_report_export(_books(spark, data_dir))


# ------------------------------------------------------------------- books

def book_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return books.book_metadata(_books(spark, data_dir))


def book_body_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return books.book_body_word_counts(_books(spark, data_dir))


def duplicate_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return books.duplicate_books(_books(spark, data_dir))


def failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return books.failed_fetches(_fetches(spark, data_dir))


def corpus_from_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_sources.corpus_from_fetches(_fetches(spark, data_dir))


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the index, then read it back whole."""
    path = new_work_dir(spark, "word_index")
    index_plans.write_word_index(_books(spark, data_dir), path)
    return index_plans.read_word_index(spark, path)


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.distinctive_words(_books(spark, data_dir))


def corpus_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the delivered books as a corpus and refresh it from the fetch log."""
    path = new_work_dir(spark, "corpus_refresh")
    upkeep.store_corpus(_books(spark, data_dir), path)
    return upkeep.refresh_corpus(path, _fetches(spark, data_dir))


def book_library(spark: SparkSession, data_dir: str) -> DataFrame:
    return upkeep.build_library(_books(spark, data_dir), new_work_dir(spark, "book_library"))


def book_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.book_topics(_books(spark, data_dir))


# ------------------------------------------------------------------- posts

def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_sources.load_posts(_posts(spark, data_dir))


def posts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.posts_per_hour(_posts(spark, data_dir))


def mean_post_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.mean_post_length(_posts(spark, data_dir))


def post_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.post_line_rejects(_posts(spark, data_dir))


def posts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.posts_per_day(_posts(spark, data_dir))


def hourly_post_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.hourly_post_windows(_posts(spark, data_dir))


def post_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.post_length_histogram(_posts(spark, data_dir))


def posts_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.posts_by_client(_posts(spark, data_dir))


def duplicate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.duplicate_posts(_posts(spark, data_dir))


def distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.distinct_posts(_posts(spark, data_dir))


def approx_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.approx_distinct_posts(_posts(spark, data_dir))


def top_post_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.top_post_words(_posts(spark, data_dir))


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.top_hashtags(_posts(spark, data_dir))


def approx_post_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.approx_post_length_quantiles(_posts(spark, data_dir))


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.trending_hashtags(_posts(spark, data_dir))


# ------------------------------------------------------------------ market

def load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_sources.load_quotes(_quotes(spark, data_dir))


def load_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_sources.load_companies(_companies(spark, data_dir)).drop("name")


def quote_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.quote_line_rejects(_quotes(spark, data_dir))


def company_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.company_line_rejects(_companies(spark, data_dir))


def input_presence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.input_presence_check(_quotes(spark, data_dir), _companies(spark, data_dir))


def stage_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.stage_preview(_quotes(spark, data_dir))


def quotes_with_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.quotes_with_sector(_quotes(spark, data_dir), _companies(spark, data_dir))


def sector_year_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.sector_year_volume(_quotes(spark, data_dir), _companies(spark, data_dir))


def top_sector_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.top_sector_per_year(require_rows(_quotes(spark, data_dir), QUOTE_LINES),
                                      require_rows(_companies(spark, data_dir), COMPANY_LINES))


def sector_rank_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.sector_rank_per_year(_quotes(spark, data_dir), _companies(spark, data_dir))


def sector_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.sector_volume_share(_quotes(spark, data_dir), _companies(spark, data_dir))


def symbol_year_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.symbol_year_volume(_quotes(spark, data_dir))


def top_symbols_by_volume_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.top_symbols_by_volume_per_year(_quotes(spark, data_dir))


def symbol_year_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.symbol_year_endpoints(_quotes(spark, data_dir))


def symbol_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.symbol_year_growth(_quotes(spark, data_dir), _companies(spark, data_dir))


def top_growth_per_sector_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.top_growth_per_sector_year(
        require_rows(_quotes(spark, data_dir), QUOTE_LINES),
        require_rows(_companies(spark, data_dir), COMPANY_LINES))


def top3_growth_per_sector_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.top3_growth_per_sector_year(_quotes(spark, data_dir),
                                              _companies(spark, data_dir))


def delimited_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delimited_report_export(_quotes(spark, data_dir), _companies(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.daily_returns(_quotes(spark, data_dir))


def conflicting_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.conflicting_quotes(_quotes(spark, data_dir))


def unlisted_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.unlisted_symbols(_quotes(spark, data_dir), _companies(spark, data_dir))


def companies_without_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.companies_without_quotes(_quotes(spark, data_dir), _companies(spark, data_dir))


def multi_sector_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.multi_sector_symbols(_companies(spark, data_dir))


def company_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.company_master(_companies(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.market_beta(_quotes(spark, data_dir))


def sector_winner_next_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.sector_winner_next_year(_quotes(spark, data_dir), _companies(spark, data_dir))


# --------------------------------------------------------------- streaming
#
# The streaming analyses treat the data folder as a landing folder: the
# stream picks up the table's files as they appear, runs until it has
# processed everything available and returns the table it maintains. Each
# run keeps its checkpoint and output in a fresh folder under the
# session's shared checkpoint directory.

def _stream_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    # The pattern matches a table stored as one file and a folder of part files.
    return streaming_tables.line_stream(spark, table_path(data_dir, table) + "*", table)


def stream_posts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_posts_per_hour")
    streaming_tables.run_to_end(streaming_posts.start_posts_per_hour(
        _stream_lines(spark, data_dir, POST_LINES), f"{work}/checkpoint", f"{work}/out"))
    return streaming_posts.read_posts_per_hour(spark, f"{work}/out")


def stream_mean_post_length(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_mean_post_length")
    streaming_tables.run_to_end(streaming_posts.start_mean_post_length(
        _stream_lines(spark, data_dir, POST_LINES), f"{work}/checkpoint", f"{work}/out"))
    return streaming_posts.read_mean_post_length(spark, f"{work}/out")


def stream_hourly_post_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_hourly_post_windows")
    streaming_tables.run_to_end(streaming_posts.start_hourly_post_windows(
        _stream_lines(spark, data_dir, POST_LINES), f"{work}/checkpoint", f"{work}/out"))
    return streaming_posts.read_hourly_post_windows(spark, f"{work}/out")


def stream_dedup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_dedup_posts")
    streaming_tables.run_to_end(streaming_posts.start_dedup_posts(
        _stream_lines(spark, data_dir, POST_LINES), f"{work}/checkpoint", f"{work}/out"))
    return streaming_posts.read_dedup_posts(spark, f"{work}/out")


def stream_quote_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_quote_ingest")
    streaming_tables.run_to_end(streaming_market.start_quote_ingest(
        _stream_lines(spark, data_dir, QUOTE_LINES), f"{work}/checkpoint", f"{work}/quotes",
        f"{work}/quarantine"))
    return streaming_market.read_ingested_quotes(spark, f"{work}/quotes")


def stream_book_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_book_word_counts")
    streaming_tables.run_to_end(streaming_books.start_book_word_counts(
        _stream_lines(spark, data_dir, BOOK_LINES), f"{work}/checkpoint", f"{work}/out"))
    return streaming_books.read_book_word_counts(spark, f"{work}/out")


def stream_sector_year_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_sector_year_volume")
    streaming_tables.run_to_end(streaming_market.start_sector_year_volume(
        _stream_lines(spark, data_dir, QUOTE_LINES), _companies(spark, data_dir),
        f"{work}/checkpoint", f"{work}/totals"))
    return streaming_market.read_sector_year_volume(spark, f"{work}/totals")


def stream_top_sector_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_top_sector_per_year")
    streaming_tables.run_to_end(streaming_market.start_sector_year_volume(
        _stream_lines(spark, data_dir, QUOTE_LINES), _companies(spark, data_dir),
        f"{work}/checkpoint", f"{work}/totals", f"{work}/top"))
    return streaming_market.read_top_sector_per_year(spark, f"{work}/top")


# ------------------------------------------------------------------ merges

def company_list_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    table = merges.write_merged(merges.merge_company_lists, _companies(spark, data_dir),
                                new_work_dir(spark, "company_list_merge"))
    return table.select("symbol", "name", "sector", "line_id")


def quote_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    table = merges.write_merged(merges.merge_quote_corrections, _quotes(spark, data_dir),
                                new_work_dir(spark, "quote_corrections_merge"))
    return table.select("symbol", "trade_date", "volume", "adj_close", "line_id")


def incremental_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return merges.counts_per_source(merges.write_merged(
        merges.merge_word_counts, _books(spark, data_dir),
        new_work_dir(spark, "incremental_word_counts")))


# ----------------------------------------------------- similarity and models

def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.coauthor_components(_books(spark, data_dir))


def near_duplicate_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.near_duplicate_books(_books(spark, data_dir))


def book_language_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.book_language_detector(_books(spark, data_dir))


def sector_from_name_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.sector_from_name_classifier(_companies(spark, data_dir))


def stock_return_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.stock_return_clusters(_quotes(spark, data_dir), _companies(spark, data_dir))


def post_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.post_volume_forecast(_posts(spark, data_dir))


def post_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.post_arrival_delays(_posts(spark, data_dir))


def books_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.books_per_author(_books(spark, data_dir))


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.monthly_price_bars(_quotes(spark, data_dir))


def symbol_year_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.symbol_year_volatility(_quotes(spark, data_dir))


def top_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.top_word_pairs(_books(spark, data_dir))


def sector_growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.sector_growth_summary(_quotes(spark, data_dir), _companies(spark, data_dir))


def client_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.client_hour_profile(_posts(spark, data_dir))
