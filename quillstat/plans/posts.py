"""Analyses of the semicolon post dump.

Inputs are raw ``post_lines`` tables. Fields are split on ';' without
quoting, so a ';' inside the text cuts it. Different analyses accept
different lines: time-based ones need field 0 to be ASCII digits that fit
BIGINT (field count unchecked); length- and client-based ones need four
fields (time unchecked). Repeated lines count each time.

Hours are computed with integer arithmetic on epoch milliseconds, so the
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstat.functions.fields import (
    MAX_CALENDAR_MS,
    MAX_TIMESTAMP_MS,
    field_at,
    hour_window_start,
    is_digits,
    parse_unsigned_bigint,
    utc_day,
    utc_hour,
)
from quillstat.functions.text import hashtags, words
from quillstat.operators.aggregates import global_mean
from quillstat.operators.ranking import sort_bounded, top_k, top_k_per_group
from quillstat.session import checkpoint_root
from quillstat.sources.posts import complete_posts, post_fields, timed_posts

MIN_LENGTH = 6


def posts_per_hour(post_lines: DataFrame) -> DataFrame:
    """Posts per UTC hour of day, all days folded, busiest hour first."""
    counts = (timed_posts(post_lines).select(utc_hour("epoch_ms").alias("hour"))
              .groupBy("hour").agg(F.count(F.lit(1)).alias("n")))
    return sort_bounded(counts, [F.desc("n"), "hour"])


def mean_post_length(post_lines: DataFrame) -> DataFrame:
    """Mean text length in code points over lines with four or more fields.

    Empty input gives no row. The mean is a partial sum and count per
    task, so the final step merges one row per task.
    """
    lengths = complete_posts(post_lines).select(F.length("text").alias("length"))
    return global_mean(lengths, "length", "mean_length")


def post_line_rejects(post_lines: DataFrame) -> DataFrame:
    """Lines without a usable time or with fewer than four fields."""
    fields = post_fields()
    flagged = post_lines.select(
        "line_id", "file_name", "line_no",
        parse_unsigned_bigint(F.substring_index("line", ";", 1)).isNull().alias("bad_time"),
        (F.size(fields) < 4).alias("few_fields"))
    return flagged.where(F.col("bad_time") | F.col("few_fields"))


def posts_per_day(post_lines: DataFrame) -> DataFrame:
    """Posts per UTC calendar day of their time (late lines count on their own day)."""
    return (timed_posts(post_lines).select(utc_day("epoch_ms").alias("day"))
            .groupBy("day").agg(F.count(F.lit(1)).alias("n")))


def hourly_post_windows(post_lines: DataFrame) -> DataFrame:
    """Posts per one-hour UTC window, days kept apart.

    Times that no timestamp can hold are left out, as in the streaming job.
    """
    return (timed_posts(post_lines).where(F.col("epoch_ms") <= MAX_TIMESTAMP_MS)
            .select(hour_window_start("epoch_ms").alias("window_start"))
            .groupBy("window_start").agg(F.count(F.lit(1)).alias("n")))


def post_length_histogram(post_lines: DataFrame, width: int = 10) -> DataFrame:
    """Text lengths in buckets of ``width`` characters, over the lines the mean uses."""
    bucket = (F.floor(F.length("text") / F.lit(width)) * width).cast("int")
    return (complete_posts(post_lines).select(bucket.alias("bucket_start"))
            .groupBy("bucket_start").agg(F.count(F.lit(1)).alias("n")))


def client_name(link) -> F.Column:
    """Text between the first '>' of the link and the following '</a>', else NULL."""
    start = F.instr(link, ">")
    rest = link.substr(start + 1, F.length(link))
    end = F.instr(rest, "</a>")
    return F.when((start > 0) & (end > 0), rest.substr(F.lit(1), end - 1))


def posts_by_client(post_lines: DataFrame) -> DataFrame:
    """Post lines per client app named in the link field; no client is one NULL group."""
    return (complete_posts(post_lines).select(client_name(F.col("client")).alias("client"))
            .groupBy("client").agg(F.count(F.lit(1)).alias("n")))


def _post_ids(post_lines: DataFrame) -> DataFrame:
    """Lines whose field 1 is ASCII digits, as ``line_id, post_id, line``."""
    fields = post_fields()
    return (post_lines.select("line_id", "line", field_at(fields, 1).alias("post_id"))
            .where(F.col("post_id").isNotNull() & is_digits("post_id")))


def duplicate_posts(post_lines: DataFrame) -> DataFrame:
    """Post ids on two or more lines, with the number of distinct line texts.

    Texts are compared by a 256-bit digest, so that they never cross a shuffle.
    """
    return (_post_ids(post_lines).groupBy("post_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct(F.unhex(F.sha2("line", 256))).alias("n_variants"))
            .where("n_lines >= 2"))


def distinct_posts(post_lines: DataFrame) -> DataFrame:
    """Exact number of post lines and of distinct post ids."""
    return _post_ids(post_lines).agg(F.count(F.lit(1)).alias("n_lines"),
                                     F.count_distinct("post_id").alias("n_posts"))


def approx_distinct_posts(post_lines: DataFrame, lg_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct post ids.

    Each task folds its ids into one compact sketch of 2^16 slots (relative
    standard error about 0.4%, so the 2% bound sits five errors away), and
    only sketches are merged, never the ids themselves.
    """
    return _post_ids(post_lines).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("post_id", lg_k)).cast("double")
        .alias("n_posts_est"))


def _post_texts(post_lines: DataFrame) -> DataFrame:
    fields = post_fields()
    return (post_lines.select(fields.alias("_f")).where(F.size("_f") >= 3)
            .select(field_at("_f", 2).alias("text")))


def top_post_words(post_lines: DataFrame, k: int = 20, min_length: int = MIN_LENGTH) -> DataFrame:
    """The ``k`` most frequent lower-cased long words in post texts; ties by word."""
    occ = _post_texts(post_lines).select(F.explode(words("text")).alias("word"))
    counts = (occ.where(F.length("word") >= min_length)
              .select(F.lower("word").alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    return top_k(counts, "n", k, ["word"])


def top_hashtags(post_lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most used hashtags, case folded; ties by hashtag."""
    occ = _post_texts(post_lines).select(F.explode(hashtags("text")).alias("tag"))
    counts = (occ.select(F.lower("tag").alias("hashtag"))
              .groupBy("hashtag").agg(F.count(F.lit(1)).alias("n")))
    return top_k(counts, "n", k, ["hashtag"])


QUANTILES = [0.5, 0.9, 0.99]


def approx_post_length_quantiles(post_lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of text length.

    ``percentile_approx`` keeps a mergeable summary per task with rank error
    about 1/accuracy, far inside the 1% allowed; each result is an
    observed length. No kept line gives no rows.
    """
    lengths = complete_posts(post_lines).select(F.length("text").alias("length"))
    summary = lengths.agg(
        F.percentile_approx("length", QUANTILES, accuracy).alias("_v"),
        F.count(F.lit(1)).alias("_m"))
    return (summary.where("_m > 0")
            .select(F.posexplode("_v").alias("_i", "length"))
            .select(F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("_i") + 1)
                    .alias("q"),
                    F.col("length").cast("int").alias("length")))


# Delivery files are named by their arrival hour: stream-YYYY-MM-DDTHH.txt.
ARRIVAL_PATTERN = r"stream-([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2})"


def arrival_hour(file_name) -> F.Column:
    """Hours since the epoch of the delivery file's arrival hour, NULL if unnamed."""
    day = F.to_date(F.regexp_extract(file_name, ARRIVAL_PATTERN, 1), "yyyy-MM-dd")
    hour = F.regexp_extract(file_name, ARRIVAL_PATTERN, 2).try_cast("int")
    days = F.datediff(day, F.lit("1970-01-01").cast("date"))
    return F.when(F.regexp_extract(file_name, ARRIVAL_PATTERN, 1) != "",
                  days.cast("bigint") * 24 + hour)


def post_arrival_delays(post_lines: DataFrame) -> DataFrame:
    """How many whole hours after its own hour each timed post line was delivered.

    delay_hours is the delivery file's arrival hour minus the hour of the
    post's time; 0 means the line arrived within its hour. The
    distribution shows how long a stream must wait for late posts.
    Returns ``delay_hours, n``; lines in files without an arrival hour in
    their name are left out.
    """
    epoch = F.substring_index("line", ";", 1)
    timed = (post_lines.select(arrival_hour(F.col("file_name")).alias("arrived"),
                               F.when(is_digits(epoch), epoch.try_cast("bigint")).alias("epoch_ms"))
             .where(F.col("arrived").isNotNull() & F.col("epoch_ms").isNotNull()))
    delay = F.col("arrived") - F.floor(F.col("epoch_ms") / F.lit(3_600_000))
    return (timed.select(delay.cast("bigint").alias("delay_hours"))
            .groupBy("delay_hours").agg(F.count(F.lit(1)).alias("n")))


def client_hour_profile(post_lines: DataFrame) -> DataFrame:
    """Posts per client app and UTC hour of day, for lines with a time and four fields.

    The client is read as in ``posts_by_client`` (NULL when the link names
    none) and the hour as in ``posts_per_hour``; comparing rows shows when
    automated and hand-posted clients are active. Returns ``client, hour,
    n``.
    """
    fields = post_fields()
    rows = (post_lines.select(fields.alias("_f"))
            .where(F.size("_f") >= 4)
            .select(parse_unsigned_bigint(field_at("_f", 0)).alias("epoch_ms"),
                    client_name(field_at("_f", 3)).alias("client"))
            .where(F.col("epoch_ms").isNotNull()))
    return (rows.select("client", utc_hour("epoch_ms").alias("hour"))
            .groupBy("client", "hour").agg(F.count(F.lit(1)).alias("n")))


def trending_hashtags(post_lines: DataFrame, k: int = 10, window_days: int = 7) -> DataFrame:
    """For each day, the ``k`` hashtags used most above their level of the week before.

    ``usual`` is a hashtag's occurrences in the seven calendar days before,
    divided by those of these days that have posts: a day on which nobody used
    the hashtag counts, a day missing from the data doesn't. Days without any such day before them give no
    rows. ``rise`` is ``n - usual``, rounded to six decimals; only rises above
    0 count, ties by hashtag. Times after the year 9999 are left out. Returns
    ``day, rank, hashtag, n, usual, rise``.
    """
    checkpoint_root(post_lines.sparkSession)
    fields = post_fields()
    posts = (post_lines.select(fields.alias("_f")).where(F.size("_f") >= 3)
             .select(parse_unsigned_bigint(field_at("_f", 0)).alias("epoch_ms"),
                     hashtags(field_at("_f", 2)).alias("tags"))
             .where(F.col("epoch_ms") <= MAX_CALENDAR_MS)
             .select(F.unix_date(utc_day("epoch_ms")).alias("day"), "tags"))
    # One row without a hashtag per post keeps days on which nobody used any.
    used = (posts.select("day", F.explode(F.array_append("tags", F.lit(None).cast("string"))).alias("tag"))
            .groupBy("day", F.lower("tag").alias("hashtag")).agg(F.count(F.lit(1)).alias("n")).checkpoint())
    # The calendar bounds the number of days, so one task can number them.
    before = Window.orderBy("day").rangeBetween(-window_days, -1)
    days = used.select("day").distinct().withColumn("days_before", F.count(F.lit(1)).over(before))
    own = Window.partitionBy("hashtag").orderBy("day").rangeBetween(-window_days, -1)
    levels = (used.where(F.col("hashtag").isNotNull())
              .withColumn("_earlier", F.coalesce(F.sum("n").over(own), F.lit(0)))
              .join(days.where("days_before > 0"), "day")
              .withColumn("usual", F.col("_earlier") / F.col("days_before"))
              .withColumn("rise", F.round(F.col("n") - F.col("usual"), 6)).where("rise > 0"))
    ranked = top_k_per_group(levels, ["day"], "rise", k, ["hashtag"], rank_col="rank")
    return ranked.select(F.date_from_unix_date("day").alias("day"), F.col("rank").cast("int").alias("rank"),
                         "hashtag", "n", "usual", "rise")
