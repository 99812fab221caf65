"""Command line for running one analysis and writing its result.

    python -m quillstat ANALYSIS --data DATA_DIR [--out OUTPUT] [--format ...]
    python -m quillstat ANALYSIS --text --data FILES [--companies FILES] [--out OUTPUT]
    python -m quillstat STREAM_ANALYSIS --data LANDING --out OUTPUT --checkpoint CKPT \\
        (--once | --follow)
    python -m quillstat MERGE_ANALYSIS --data DATA_DIR --into NEW_TABLE [--stored TABLE]

``DATA_DIR`` holds the raw line tables (``book_lines.parquet``,
``post_lines.parquet``, ...). With ``--text`` the book, post and market
analyses read raw text files instead (a file, folder or glob; market
analyses take price files in ``--data`` and company lists in
``--companies``).

Each analysis has a default output format: word, author and post reports
are keyed text reports (JSON key, tab, JSON value), market winners are
comma-joined part files, rendered report lines are plain text, fetched
pages become one text file set per source, and everything else is a
Parquet table. Without ``--out`` the result is printed. Market reports
first check that both raw inputs hold lines, and no output folder that
holds an input, or that is not an earlier job output, is replaced.

Streaming analyses run over a landing folder of arriving line files,
``--once`` (process what has arrived, then stop; rerun with the same
checkpoint to continue) or ``--follow`` (keep running, one trigger a
minute). Merges add the data folder's lines to the table in ``--stored``, if
given, and write the result as a new table.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from quillstat import analyses
from quillstat.session import build_session
from quillstat.sources import sinks
from quillstat.sources.market import require_rows
from quillstat.sources.tables import (
    BOOK_LINES,
    COMPANY_LINES,
    POST_LINES,
    QUOTE_LINES,
    read_table,
    table_path,
    SCHEMAS,
)
from quillstat.sources.corpus import read_corpus, read_text_line_table, read_text_rows
from quillstat.streaming.tables import line_stream, run_to_end

# Analyses written as keyed reports: key columns and the value column.
KEYED = {
    "tokens_per_source": (["source"], "n_tokens"),
    "top_words": (["source", "word"], "n"),
    "top_words_per_source": (["source", "word"], "n"),
    "top_words_overall": (["word"], "n"),
    "top_words_books_and_posts": (["source", "word"], "n"),
    "top_authors": (["author"], "n"),
    "posts_per_hour": (["hour"], "n"),
    "mean_post_length": ([], "mean_length"),
    "top_post_words": (["word"], "n"),
    "top_hashtags": (["hashtag"], "n"),
}

# Analyses written as comma-joined part files, in this column order.
DELIMITED = {
    "top_sector_per_year": ["sector", "year", "total_volume"],
    "top_growth_per_sector_year": ["sector", "year", "symbol", "growth_pct"],
    "top3_growth_per_sector_year": ["sector", "year", "rank", "symbol", "growth_pct"],
}

MARKET_REPORTS = set(DELIMITED) | {"input_presence_check"}

# Analyses whose rows are already report lines, written as plain text.
TEXT = {"keyed_report_export", "delimited_report_export"}


def _stream_jobs():
    from quillstat.streaming import books, market, posts
    return {
        "stream_posts_per_hour": (POST_LINES, posts.start_posts_per_hour),
        "stream_mean_post_length": (POST_LINES, posts.start_mean_post_length),
        "stream_hourly_post_windows": (POST_LINES, posts.start_hourly_post_windows),
        "stream_dedup_posts": (POST_LINES, posts.start_dedup_posts),
        "stream_book_word_counts": (BOOK_LINES, books.start_book_word_counts),
        "stream_quote_ingest": (QUOTE_LINES, lambda lines, ck, out, available_now:
                                market.start_quote_ingest(lines, ck, f"{out}/quotes",
                                                          f"{out}/quarantine", available_now)),
    }


def _sector_stream(companies: DataFrame):
    from quillstat.streaming import market

    def start(lines: DataFrame, checkpoint: str, out: str, available_now: bool):
        return market.start_sector_year_volume(lines, companies, checkpoint, f"{out}/totals",
                                               f"{out}/top", available_now)
    return start


def run_stream(spark: SparkSession, name: str, landing: str, out: str, checkpoint: str,
               once: bool, file_glob: str = "*.parquet", companies: str | None = None) -> None:
    """Run a streaming analysis over a landing folder until it is caught up or stopped."""
    if name in ("stream_sector_year_volume", "stream_top_sector_per_year"):
        if not companies:
            raise ValueError(f"{name} needs a data folder with company lists in --companies")
        table, start = QUOTE_LINES, _sector_stream(read_table(spark, companies, COMPANY_LINES))
    else:
        table, start = _stream_jobs()[name]
    lines = line_stream(spark, landing, table, file_glob=file_glob)
    query = start(lines, checkpoint, out, available_now=once)
    run_to_end(query)


def _merge_jobs():
    from quillstat.streaming import merges
    return {
        "company_list_merge": (COMPANY_LINES, merges.merge_company_lists),
        "quote_corrections_merge": (QUOTE_LINES, merges.merge_quote_corrections),
        "incremental_word_counts": (BOOK_LINES, merges.merge_word_counts),
    }


def run_merge(spark: SparkSession, name: str, data_dir: str, new_table: str,
              stored_table: str | None = None) -> None:
    """Merge the lines of ``data_dir`` into a stored table, written as ``new_table``."""
    from quillstat.streaming.merges import write_merged
    table, merge = _merge_jobs()[name]
    write_merged(merge, read_table(spark, data_dir, table), new_table, stored_table)


def _book_analyses():
    from quillstat.plans import books, corpus, learning, reports, similarity
    return {
        "read_corpus": read_corpus,
        "tokenize_corpus": corpus.tokenize_corpus,
        "tokens_per_source": corpus.tokens_per_source,
        "word_counts_per_source": corpus.word_counts_per_source,
        "long_word_counts": corpus.long_word_counts,
        "top_words": corpus.top_words,
        "top_words_per_source": corpus.top_words_per_source,
        "top_words_overall": corpus.top_words_overall,
        "top_word_pairs": corpus.top_word_pairs,
        "vocabulary_per_source": corpus.vocabulary_per_source,
        "word_source_frequency": corpus.word_source_frequency,
        "author_marker_lines": corpus.author_marker_lines,
        "top_authors": corpus.top_authors,
        "books_per_author": corpus.books_per_author,
        "author_name_groups": corpus.author_name_groups,
        "approx_distinct_words_per_source": corpus.approx_distinct_words_per_source,
        "approx_top_words": corpus.approx_top_words,
        "keyed_report_export": reports.keyed_report_export,
        "book_metadata": books.book_metadata,
        "book_body_word_counts": books.book_body_word_counts,
        "duplicate_books": books.duplicate_books,
        "near_duplicate_books": similarity.near_duplicate_books,
        "coauthor_components": similarity.coauthor_components,
        "book_language_detector": learning.book_language_detector,
    }


def _post_analyses():
    from quillstat.plans import learning, posts
    from quillstat.sources.posts import load_posts
    names = ["posts_per_hour", "mean_post_length", "post_line_rejects", "posts_per_day",
             "hourly_post_windows", "post_length_histogram", "posts_by_client",
             "duplicate_posts", "distinct_posts", "approx_distinct_posts", "top_post_words",
             "top_hashtags", "approx_post_length_quantiles", "post_arrival_delays",
             "client_hour_profile"]
    table = {name: getattr(posts, name) for name in names}
    table["load_posts"] = load_posts
    table["post_volume_forecast"] = learning.post_volume_forecast
    return table


def _market_analyses():
    from quillstat.plans import market
    from quillstat.sources.market import load_companies, load_quotes
    both = ["quotes_with_sector", "sector_year_volume", "top_sector_per_year",
            "sector_rank_per_year", "sector_volume_share", "symbol_year_growth",
            "sector_growth_summary",
            "top_growth_per_sector_year", "top3_growth_per_sector_year", "unlisted_symbols",
            "companies_without_quotes"]
    quotes_only = ["symbol_year_volume", "top_symbols_by_volume_per_year",
                   "symbol_year_endpoints", "daily_returns", "conflicting_quotes",
                   "symbol_year_volatility", "quote_line_rejects",
                   "monthly_price_bars"]
    companies_only = ["company_master", "multi_sector_symbols", "company_line_rejects"]
    table = {name: ("both", getattr(market, name)) for name in both}
    table.update({name: ("quotes", getattr(market, name)) for name in quotes_only})
    table.update({name: ("companies", getattr(market, name)) for name in companies_only})
    table["load_quotes"] = ("quotes", load_quotes)
    table["load_companies"] = ("companies", lambda c: load_companies(c).drop("name"))
    return table


def _market_from_text(spark: SparkSession, name: str, quotes: str | None,
                      companies: str | None):
    kind, fn = _market_analyses()[name]
    if kind in ("both", "quotes") and not quotes:
        raise ValueError(f"{name} needs price files in --data")
    if kind in ("both", "companies") and not companies:
        raise ValueError(f"{name} needs company lists in --companies")
    q = read_text_rows(spark, quotes) if quotes else None
    c = read_text_rows(spark, companies) if companies else None
    if kind == "both":
        return fn(q, c)
    return fn(q) if kind == "quotes" else fn(c)


def available() -> list[str]:
    """Names of every analysis the command line can run."""
    return sorted(name for name in dir(analyses)
                  if not name.startswith("_") and callable(getattr(analyses, name))
                  and getattr(analyses, name).__module__ == analyses.__name__)


def run(spark: SparkSession, name: str, data_dir: str | list[str], out: str | None,
        fmt: str | None = None, replace: bool = True, text: bool = False,
        companies: str | None = None, posts: str | None = None) -> None:
    """Run analysis ``name`` over ``data_dir`` and write it to ``out`` in ``fmt``.

    With ``replace`` an earlier output of a job in ``out`` is replaced; a
    folder that is not a completed job output is never replaced. With
    ``text`` a book analysis reads raw text files (a file, folder or glob)
    instead of a line table.
    """
    if name in MARKET_REPORTS and not text:
        require_rows(read_table(spark, data_dir, QUOTE_LINES), "quotes")
        require_rows(read_table(spark, data_dir, COMPANY_LINES), "companies")
    elif name in MARKET_REPORTS:
        require_rows(read_text_rows(spark, data_dir), "quotes")
        require_rows(read_text_rows(spark, companies), "companies")
    if out:
        folders = [data_dir] if isinstance(data_dir, str) else list(data_dir)
        tables = [] if text else [table_path(f, t) for f in folders for t in SCHEMAS]
        sinks.check_output_path(out, [*folders, *tables, *filter(None, [companies, posts])])
    if text and name in _market_analyses():
        result = _market_from_text(spark, name, data_dir, companies)
    elif text and name == "top_words_books_and_posts":
        if not posts:
            raise ValueError(f"{name} needs post dumps in --posts")
        from quillstat.plans import corpus
        result = corpus.top_words_books_and_posts(read_text_line_table(spark, data_dir),
                                                  read_text_rows(spark, posts))
    elif text and name in _post_analyses():
        result = _post_analyses()[name](read_text_rows(spark, data_dir))
    elif text:
        result = _book_analyses()[name](read_text_line_table(spark, data_dir))
    else:
        result = getattr(analyses, name)(spark, data_dir)
    fmt = fmt or ("keyed" if name in KEYED else "delimited" if name in DELIMITED
                  else "text" if name in TEXT else "corpus" if name == "corpus_from_fetches"
                  else "parquet")
    if fmt == "show" or not out:
        print("\t".join(result.columns))
        for row in result.toLocalIterator():
            print("\t".join("" if v is None else str(v) for v in row))
    elif fmt == "keyed":
        keys, value = KEYED[name]
        sinks.write_keyed_report(result, keys, value, out, replace)
    elif fmt == "delimited":
        sinks.write_delimited_report(result, DELIMITED.get(name, result.columns), out, replace)
    elif fmt == "text":
        sinks.write_lines(result.select("line"), out, replace)
    elif fmt == "corpus":
        sinks.write_corpus_files(result, out)
    elif fmt == "parquet":
        sinks.write_table(result, out, replace)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quillstat", description=__doc__.splitlines()[0])
    parser.add_argument("analysis", choices=available(), metavar="ANALYSIS",
                        help="one of: " + ", ".join(available()))
    parser.add_argument("--data", required=True, nargs="+",
                        help="folder holding the raw line tables; with --text, any number of files")
    parser.add_argument("--posts", help="top_words_books_and_posts with --text: post dump files")
    parser.add_argument("--companies", help="market analyses with --text: company list files")
    parser.add_argument("--text", action="store_true",
                        help="--data names raw text files (file, folder or glob)")
    parser.add_argument("--out", help="output folder; omitted prints the result")
    parser.add_argument("--checkpoint", help="checkpoint folder of a streaming analysis")
    mode = parser.add_mutually_exclusive_group()
    mode.add_argument("--once", action="store_true",
                      help="stream: process the files that have arrived, then stop")
    mode.add_argument("--follow", action="store_true",
                      help="stream: keep processing files as they arrive")
    parser.add_argument("--glob", default="*.parquet", help="stream: landing file pattern")
    parser.add_argument("--into", help="merge: folder of the new table")
    parser.add_argument("--stored", help="merge: table that the data's lines are merged with")
    parser.add_argument("--keep", action="store_true",
                        help="fail instead of replacing an earlier output in --out")
    parser.add_argument("--format",
                        choices=["keyed", "delimited", "text", "corpus", "parquet", "show"])
    args = parser.parse_args(argv)
    if len(args.data) == 1:
        args.data = args.data[0]
    elif not args.text:
        parser.error("several --data paths need --text")
    spark = build_session(f"quillstat-{args.analysis}")
    if args.once or args.follow:
        if not args.analysis.startswith("stream_") or not (args.out and args.checkpoint):
            parser.error("--once/--follow need a stream_* analysis, --out and --checkpoint")
        run_stream(spark, args.analysis, args.data, args.out, args.checkpoint, args.once,
                   args.glob, args.companies)
        return 0
    if args.into:
        if args.analysis not in _merge_jobs():
            parser.error("--into needs one of " + ", ".join(sorted(_merge_jobs())))
        run_merge(spark, args.analysis, args.data, args.into, args.stored)
        return 0
    if args.text and args.analysis not in {**_book_analyses(), **_post_analyses(),
                                           **_market_analyses(), "top_words_books_and_posts": None}:
        parser.error("--text works with the book, post and market analyses")
    run(spark, args.analysis, args.data, args.out, args.format, replace=not args.keep,
        text=args.text, companies=args.companies, posts=args.posts)
    return 0


if __name__ == "__main__":
    sys.exit(main())
