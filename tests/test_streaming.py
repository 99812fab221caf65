"""Streams and merges restart from their checkpoint without losing or repeating lines."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quillstat.plans import corpus, market, posts
from quillstat.streaming import books as sbooks
from quillstat.streaming import market as smarket
from quillstat.streaming import merges
from quillstat.streaming import posts as sposts
from quillstat.sources.market import load_quotes
from quillstat.streaming.tables import line_stream, run_to_end, write_batch_partition
from tests.compare import rows_match
from tests.lines import line_table


def land(spark, folder, table, files, first_id, name):
    """Write one delivery of raw lines as a Parquet file into the landing folder."""
    df = line_table(spark, table, files, first_id=first_id)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "staging", name))
    staged = os.path.join(folder, "staging", name)
    part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    os.rename(os.path.join(staged, part), os.path.join(folder, "landing", f"{name}.parquet"))
    return df


def same(a, b):
    ok, why = rows_match([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()], False)
    assert ok, why


def new_dirs():
    root = tempfile.mkdtemp(prefix="quillstat-stream-")
    os.makedirs(os.path.join(root, "landing"))
    return root


# Made-up first delivery: a header, two posts and a short line.
FIRST_POSTS = {"posts/stream-1.txt": [
    "timestamp;id;text;source", "1470183620498;760000000000000001;hello #Go;<a>web</a>",
    "1470187741667;760000000000000002;second post;<a>app</a>", "short;line"]}
# Made-up later delivery: a copy of post 1, a late post and a fresh one.
SECOND_POSTS = {"posts/stream-2.txt": [
    "1470183620498;760000000000000001;hello #Go;<a>web</a>",
    "1470100000000;760000000000000003;late post;<a>web</a>",
    "1470190000000;760000000000000004;another;<a>web</a>"]}


def run_posts_jobs(spark, root):
    folder = os.path.join(root, "landing")
    stream = line_stream(spark, folder, "post_lines", max_files_per_trigger=1)
    run_to_end(sposts.start_posts_per_hour(stream, f"{root}/ck_hour", f"{root}/hour"))
    run_to_end(sposts.start_mean_post_length(stream, f"{root}/ck_mean", f"{root}/mean"))
    run_to_end(sposts.start_hourly_post_windows(stream, f"{root}/ck_win", f"{root}/win"))
    run_to_end(sposts.start_dedup_posts(stream, f"{root}/ck_dedup", f"{root}/dedup"))


def test_post_streams_resume_after_new_files(spark):
    root = new_dirs()
    first = land(spark, root, "post_lines", FIRST_POSTS, 0, "d1")
    run_posts_jobs(spark, root)
    second = land(spark, root, "post_lines", SECOND_POSTS, 100, "d2")
    run_posts_jobs(spark, root)
    run_posts_jobs(spark, root)  # nothing new: results must not change
    everything = first.unionByName(second)
    same(sposts.read_posts_per_hour(spark, f"{root}/hour"), posts.posts_per_hour(everything))
    same(sposts.read_mean_post_length(spark, f"{root}/mean"), posts.mean_post_length(everything))
    same(sposts.read_hourly_post_windows(spark, f"{root}/win"),
         posts.hourly_post_windows(everything))
    dedup = {r.post_id: r.line_id for r in sposts.read_dedup_posts(spark, f"{root}/dedup")
             .collect()}
    assert dedup == {"760000000000000001": 1, "760000000000000002": 2,
                     "760000000000000003": 101, "760000000000000004": 102}


def test_replayed_batch_does_not_duplicate(spark):
    root = tempfile.mkdtemp(prefix="quillstat-replay-")
    batch = line_table(spark, "post_lines", FIRST_POSTS)
    out = f"{root}/dedup"
    sink_stream = sposts.post_keys(batch)
    write_batch_partition(sink_stream.select("post_id", "line_id", "epoch_ms", "text"), out, 0)
    write_batch_partition(sink_stream.select("post_id", "line_id", "epoch_ms", "text"), out, 0)
    assert sposts.read_dedup_posts(spark, out).count() == 2


def test_book_and_quote_streams(spark):
    root = new_dirs()
    folder = os.path.join(root, "landing")
    b1 = land(spark, root, "book_lines", {"a/x.txt": ["Harbour lights shining", "Author: Ann"]},
              0, "b1")
    b2 = land(spark, root, "book_lines", {"b/x.txt": ["harbour harbour"], "b/y.txt": ["lights!"]},
              10, "b2")
    stream = line_stream(spark, folder, "book_lines", max_files_per_trigger=1)
    run_to_end(sbooks.start_book_word_counts(stream, f"{root}/ck", f"{root}/out"))
    same(sbooks.read_book_word_counts(spark, f"{root}/out"),
         corpus.long_word_counts(b1.unionByName(b2)))


# Made-up price files and company list.
QUOTES = {"NASDAQ/q.csv": ["exchange,stock_symbol,date,open,high,low,close,volume,adj_close",
                           "X,AAA,2001-01-02,0,0,0,0,100,10", "X,BBB,2001-01-03,0,0,0,0,7,nan",
                           "X,AAA,2002-01-02,0,0,0,0,1.5,11", "X,AAA"]}
MORE_QUOTES = {"NASDAQ/r.csv": ["X,BBB,2001-02-01,0,0,0,0,50,5", "X,CCC,2001-02-01,0,0,0,0,9,1"]}
COMPANIES = {"c.tsv": ["Symbol\tName\tYear\tSector", "AAA\tA\t1\tTech", "BBB\tB\t1\tEnergy",
                       "BBB\tB\t1\tEnergy"]}


def test_quote_ingest_and_sector_volume_streams(spark):
    root = new_dirs()
    folder = os.path.join(root, "landing")
    early = land(spark, root, "quote_lines", QUOTES, 0, "early")
    companies = line_table(spark, "company_lines", COMPANIES)
    stream = line_stream(spark, folder, "quote_lines", max_files_per_trigger=1)
    run_to_end(smarket.start_quote_ingest(stream, f"{root}/ck_i", f"{root}/q", f"{root}/bad"))
    run_to_end(smarket.start_sector_year_volume(stream, companies, f"{root}/ck_v", f"{root}/tot",
                                                f"{root}/top"))
    late = land(spark, root, "quote_lines", MORE_QUOTES, 10, "late")
    run_to_end(smarket.start_quote_ingest(stream, f"{root}/ck_i", f"{root}/q", f"{root}/bad"))
    run_to_end(smarket.start_sector_year_volume(stream, companies, f"{root}/ck_v", f"{root}/tot",
                                                f"{root}/top"))
    everything = early.unionByName(late)
    same(smarket.read_ingested_quotes(spark, f"{root}/q"), load_quotes(everything))
    same(smarket.read_quarantine(spark, f"{root}/bad"), market.quote_line_rejects(everything))
    same(smarket.read_sector_year_volume(spark, f"{root}/tot"),
         market.sector_year_volume(everything, companies))
    assert [tuple(r) for r in smarket.read_top_sector_per_year(spark, f"{root}/top").collect()] \
        == [("Energy", "2001", 114)]


def merge_all(merge, deliveries):
    """The table after merging the deliveries one after another, each into a new table."""
    folder, stored = tempfile.mkdtemp(prefix="quillstat-merge-"), None
    for number, lines in enumerate(deliveries):
        path = os.path.join(folder, str(number))
        table, stored = merges.write_merged(merge, lines, path, stored), path
    return table


def test_company_merge_later_lines_win_and_is_idempotent(spark):
    first = line_table(spark, "company_lines", {"lists/a.tsv": [
        "Symbol\tName\tYear\tSector", "AAA\tAlpha\t1\tTech", "BBB\tBeta\t1\tRetail"]})
    later = line_table(spark, "company_lines", {"lists/b.tsv": [
        "AAA\tAlpha Two\t1\tEnergy", "CCC\tGamma\t1\tn/a"]}, first_id=10)
    # An earlier file arriving late, or twice, changes nothing.
    table = merge_all(merges.merge_company_lists, [later, first, first])
    got = sorted(tuple(r) for r in table.select("symbol", "name", "sector", "line_id").collect())
    assert got == [("AAA", "Alpha Two", "Energy", 10), ("BBB", "Beta", "Retail", 2),
                   ("CCC", "Gamma", "n/a", 11)]


def test_quote_corrections_restated_rows_replace(spark):
    daily = line_table(spark, "quote_lines", {"NASDAQ/NASDAQ_daily_prices_A.csv": [
        "X,AAA,2001-01-02,0,0,0,0,100,10", "X,AAA,2001-01-03,0,0,0,0,100,11"]})
    restated = line_table(spark, "quote_lines", {"NASDAQ/NASDAQ_daily_prices_restated.csv": [
        "X,AAA,2001-01-02,0,0,0,0,100,9.5", "X,AAA,2001-01-04,0,0,0,0,N/A,12"]}, first_id=5)
    table = merge_all(merges.merge_quote_corrections, [restated, daily, restated])
    got = sorted(tuple(r) for r in table.select("symbol", "trade_date", "volume", "adj_close",
                                                "line_id").collect())
    assert got == [("AAA", "2001-01-02", 100, 9.5, 5), ("AAA", "2001-01-03", 100, 11.0, 1)]


def test_incremental_word_counts_count_each_file_once(spark):
    files = {"a/x.txt": ["harbour lights"], "b/x.txt": ["Harbour"], "c/y.txt": ["lights lights"],
             "d/short.txt": ["a b"]}
    lines = line_table(spark, "book_lines", files)
    table = merge_all(merges.merge_word_counts, [
        lines.where("file_path = 'a/x.txt'"), lines.where("file_path != 'c/y.txt'"), lines, lines])
    same(merges.counts_per_source(table), corpus.long_word_counts(lines))


def test_stopped_merge_leaves_the_stored_table(spark):
    folder = tempfile.mkdtemp(prefix="quillstat-merge-")
    lines = line_table(spark, "book_lines", {"a/x.txt": ["harbour lights"], "b/y.txt": ["shining"]})
    merges.write_merged(merges.merge_word_counts, lines.where("file_path = 'a/x.txt'"), f"{folder}/1")
    broken = lines.withColumn("line", F.expr("raise_error('stopped')").cast("string"))
    with pytest.raises(Exception, match="stopped"):
        merges.write_merged(merges.merge_word_counts, broken, f"{folder}/2", f"{folder}/1")
    table = merges.write_merged(merges.merge_word_counts, lines, f"{folder}/3", f"{folder}/1")
    same(merges.counts_per_source(table), corpus.long_word_counts(lines))
