"""Reports written to files read back to the analysis rows, in order."""

from __future__ import annotations

import glob
import json
import os
import tempfile

import pytest

from quillstat import cli
from quillstat.streaming import posts as stream_posts
from quillstat.plans import corpus, market
from quillstat.sources import sinks
from tests.conftest import data_root
from tests.test_edge_cases import BOOKS, COMPANIES, QUOTES
from tests.lines import line_table


def read_parts(path):
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    return lines


def test_keyed_report_round_trip(spark):
    books = line_table(spark, "book_lines", BOOKS)
    out = os.path.join(tempfile.mkdtemp(prefix="quillstat-report-"), "top_words")
    top = corpus.top_words(books, k=4)
    sinks.write_keyed_report(top.coalesce(1), ["source", "word"], "n", out)
    parsed = []
    for line in read_parts(out):
        key, value = line.split("\t")
        parsed.append((*json.loads(key), json.loads(value)))
    assert parsed == [tuple(r) for r in top.collect()]


def test_keyed_report_scalar_and_null_keys(spark):
    df = spark.createDataFrame([("Ada Quill", 2, 3.5)], "author STRING, n BIGINT, m DOUBLE")
    one = sinks.keyed_report_lines(df, ["author"], "n").first().line
    none = sinks.keyed_report_lines(df, [], "m").first().line
    assert one == '"Ada Quill"\t2' and none == "null\t3.5"


def test_delimited_report_keeps_order_across_part_files(spark):
    quotes = line_table(spark, "quote_lines", QUOTES)
    companies = line_table(spark, "company_lines", COMPANIES)
    out = os.path.join(tempfile.mkdtemp(prefix="quillstat-report-"), "growth")
    best = market.top_growth_per_sector_year(quotes, companies)
    sinks.write_delimited_report(best, ["sector", "year", "symbol", "growth_pct"], out)
    sinks.write_delimited_report(best, ["sector", "year", "symbol", "growth_pct"], out,
                                 replace=True)
    assert read_parts(out) == ["Energy,2002,DDD,0", "Tech,2001,AAA,20", "Tech,2002,BBB,0",
                               "n/a,2001,CCC,-5"]


def test_only_earlier_job_outputs_are_replaced(spark):
    root = tempfile.mkdtemp(prefix="quillstat-report-")
    handmade = os.path.join(root, "notes")
    os.makedirs(handmade)
    with open(os.path.join(handmade, "keep.txt"), "w") as fh:
        fh.write("not a job output")
    lines = spark.createDataFrame([("x",)], "line STRING")
    with pytest.raises(ValueError):
        sinks.write_lines(lines, handmade, replace=True)
    assert os.path.exists(os.path.join(handmade, "keep.txt"))
    out = os.path.join(root, "report")
    sinks.write_lines(lines, out)
    with pytest.raises(Exception):
        sinks.write_lines(lines, out)
    sinks.write_lines(spark.createDataFrame([("y",)], "line STRING"), out, replace=True)
    assert read_parts(out) == ["y"]


def test_output_folder_holding_an_input_is_refused():
    with pytest.raises(ValueError):
        sinks.check_output_path("/data", ["/data/sf1/quote_lines.parquet"])
    sinks.check_output_path("/reports/top_sector", ["/data/sf1"])


def test_cli_writes_market_report(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    out = os.path.join(tempfile.mkdtemp(prefix="quillstat-cli-"), "top_sector")
    cli.run(spark, "top_sector_per_year", data_dir, out)
    lines = read_parts(out)
    expected = [",".join(str(v) for v in r) for r in
                cli.analyses.top_sector_per_year(spark, data_dir).collect()]
    assert lines == expected and lines


def test_cli_writes_keyed_report(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    out = os.path.join(tempfile.mkdtemp(prefix="quillstat-cli-"), "hours")
    cli.run(spark, "posts_per_hour", data_dir, out)
    got = [tuple(json.loads(x) for x in line.split("\t")) for line in read_parts(out)]
    assert got == [tuple(r) for r in cli.analyses.posts_per_hour(spark, data_dir).collect()]


def test_corpus_files_replace_only_refetched_sources(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="quillstat-corpus-"), "corpus")
    first = spark.createDataFrame([("a.txt", 1, "one"), ("a.txt", 2, "two"), ("b.txt", 1, "bee")],
                                  "source STRING, line_no INT, line STRING")
    sinks.write_corpus_files(first, folder)
    again = spark.createDataFrame([("a.txt", 1, "new")], "source STRING, line_no INT, line STRING")
    sinks.write_corpus_files(again, folder)
    assert read_parts(os.path.join(folder, "source=a.txt")) == ["new"]
    assert read_parts(os.path.join(folder, "source=b.txt")) == ["bee"]


def test_cli_writes_fetched_corpus(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    out = os.path.join(tempfile.mkdtemp(prefix="quillstat-cli-"), "corpus")
    cli.run(spark, "corpus_from_fetches", data_dir, out)
    rows = cli.analyses.corpus_from_fetches(spark, data_dir).where("source = 'pg4745.txt'")
    want = [r.line for r in rows.orderBy("line_no").collect()]
    assert read_parts(os.path.join(out, "source=pg4745.txt")) == want and want


def test_cli_main_parses_arguments(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    out = os.path.join(tempfile.mkdtemp(prefix="quillstat-cli-"), "master")
    assert cli.main(["company_master", "--data", data_dir, "--out", out]) == 0
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted(tuple(r) for r in cli.analyses.company_master(spark, data_dir).collect())
    with pytest.raises(Exception):
        cli.main(["company_master", "--data", data_dir, "--out", out, "--keep"])


def _land(spark, landing, name, rows):
    """Write one delivery of post lines as a single Parquet file in the landing folder."""
    staging = os.path.join(os.path.dirname(landing), "staging", name)
    (spark.createDataFrame(rows, "line_id BIGINT, file_name STRING, line_no INT, line STRING")
     .coalesce(1).write.parquet(staging))
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.rename(os.path.join(staging, part), os.path.join(landing, f"{name}.parquet"))


def test_cli_stream_once_resumes_from_its_checkpoint(spark):
    root = tempfile.mkdtemp(prefix="quillstat-cli-stream-")
    landing, out, ck = (os.path.join(root, x) for x in ("landing", "out", "ck"))
    os.makedirs(landing)
    args = ["stream_posts_per_hour", "--data", landing, "--out", out, "--checkpoint", ck, "--once"]
    # Made-up post deliveries, one file each.
    _land(spark, landing, "d1", [(0, "p/a.txt", 1, "3600000;1;x;c"), (1, "p/a.txt", 2, "0;2;y;c")])
    assert cli.main(args) == 0
    assert sorted(map(tuple, stream_posts.read_posts_per_hour(spark, out).collect())) == \
        [(0, 1), (1, 1)]
    _land(spark, landing, "d2", [(2, "p/b.txt", 1, "3600001;3;z;c")])
    assert cli.main(args) == 0
    assert sorted(map(tuple, stream_posts.read_posts_per_hour(spark, out).collect())) == \
        [(0, 1), (1, 2)]


def test_cli_merges_into_a_new_table(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    root = tempfile.mkdtemp(prefix="quillstat-cli-merge-")
    args = ["company_list_merge", "--data", data_dir, "--into"]
    assert cli.main(args + [f"{root}/1"]) == 0
    assert cli.main(args + [f"{root}/2", "--stored", f"{root}/1"]) == 0
    got = spark.read.parquet(f"{root}/2").select("symbol", "name", "sector", "line_id")
    assert sorted(map(tuple, got.collect())) == sorted(
        map(tuple, cli.analyses.company_list_merge(spark, data_dir).collect()))


def test_cli_reads_raw_text_books(spark):
    root = tempfile.mkdtemp(prefix="quillstat-cli-text-")
    books_dir = os.path.join(root, "input")
    os.makedirs(books_dir)
    # Made-up book files.
    with open(os.path.join(books_dir, "pg1.txt"), "wb") as fh:
        fh.write("Author: Ada\r\nharbour lights lights\r\n".encode())
    with open(os.path.join(books_dir, "pg2.txt"), "wb") as fh:
        fh.write(b"Author: Ada\nAuthor: Bo\n")
    out = os.path.join(root, "authors")
    assert cli.main(["top_authors", "--text", "--data", books_dir, "--out", out]) == 0
    assert read_parts(out) == ['"Ada"\t2', '"Bo"\t1']
    out2 = os.path.join(root, "tokens")
    assert cli.main(["tokens_per_source", "--text", "--data", books_dir, "--out", out2]) == 0
    assert read_parts(out2) == ['"pg1.txt"\t5', '"pg2.txt"\t4']


def test_cli_reads_raw_post_dump(spark):
    root = tempfile.mkdtemp(prefix="quillstat-cli-text-")
    dump = os.path.join(root, "posts.test")
    # Made-up post dump, as delivered.
    with open(dump, "w", encoding="utf-8") as fh:
        fh.write("timestamp;id;text;source\n0;1;hello;web\n3599999;2;a😀;web\n"
                 "3600000;3;x &amp; y;web\n90000000;4;cut\nshort;web\n-5;5;neg;web\n86399999;6;;\n")
    hours = os.path.join(root, "hours")
    assert cli.main(["posts_per_hour", "--text", "--data", dump, "--out", hours]) == 0
    assert read_parts(hours) == ["0\t2", "1\t2", "23\t1"]
    mean = os.path.join(root, "mean")
    assert cli.main(["mean_post_length", "--text", "--data", dump, "--out", mean]) == 0
    assert read_parts(mean) == ["null\t3.3333333333333335"]


def test_cli_reads_raw_market_files(spark):
    from tests.test_edge_cases import COMPANIES, QUOTES
    root = tempfile.mkdtemp(prefix="quillstat-cli-text-")
    quotes = os.path.join(root, "NASDAQ_daily_prices_A.csv")
    companies = os.path.join(root, "companylist.tsv")
    with open(quotes, "w") as fh:
        fh.write("\n".join(QUOTES["NASDAQ/q.csv"]) + "\n")
    with open(companies, "w") as fh:
        fh.write("\n".join(COMPANIES["companies/list.tsv"]) + "\n")
    out = os.path.join(root, "top_sector")
    assert cli.main(["top_sector_per_year", "--text", "--data", quotes, "--companies", companies,
                     "--out", out]) == 0
    assert read_parts(out) == ["Tech,2001,4000000200", "Energy,2002,120", "Tech,2003,70"]
    out2 = os.path.join(root, "growth")
    assert cli.main(["top_growth_per_sector_year", "--text", "--data", quotes,
                     "--companies", companies, "--out", out2]) == 0
    assert read_parts(out2) == ["Energy,2002,DDD,0", "Tech,2001,AAA,20", "Tech,2002,BBB,0",
                                "n/a,2001,CCC,-5"]


def test_module_runs_as_a_program(tmp_path):
    import subprocess
    import sys
    repo = os.path.dirname(os.path.dirname(os.path.abspath(cli.__file__)))
    out = tmp_path / "hours"
    env = {**os.environ, "PYTHONPATH": repo}
    done = subprocess.run(
        [sys.executable, "-m", "quillstat", "posts_per_hour",
         "--data", os.path.join(data_root(), "sf0.001"), "--out", str(out)],
        cwd=str(tmp_path), env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert len(read_parts(str(out))) == 24
