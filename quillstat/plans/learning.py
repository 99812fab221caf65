"""Learned analyses: language of book files, sectors from company names, clusters of
stocks that move alike and a forecast of hourly post volume.

Models are fitted with distributed DataFrame aggregations (naive Bayes) or
Spark MLlib (k-means); only scalars and per-class constants ever reach the
driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.functions.text import clean_line, long_words, words
from quillstat.operators import naive_bayes
from quillstat.operators.ranking import sort_bounded
from quillstat.plans.books import body_lines, body_starts, marker_lines
from quillstat.plans.market import symbol_year_growth
from quillstat.plans.posts import hourly_post_windows
from quillstat.session import checkpoint_root
from quillstat.sources.market import load_companies

LANGUAGE_PREFIX = "Language: "
UNLISTED_SECTOR = "n/a"


def _term_counts(docs: DataFrame, text: str) -> DataFrame:
    """``doc, term, n`` from a ``doc`` column and a text column, lower-cased words."""
    return (docs.select("doc", F.explode(words(text)).alias("term"))
            .select("doc", F.lower("term").alias("term"))
            .groupBy("doc", "term").agg(F.count(F.lit(1)).alias("n")))


def stated_languages(book_lines: DataFrame) -> DataFrame:
    """``file_path, language``: trimmed value of the first header line 'Language: ...'."""
    lines = (book_lines.where(F.col("line").contains(LANGUAGE_PREFIX))
             .select("file_path", "line_no", clean_line("line", "line_no").alias("line")))
    starts = body_starts(marker_lines(book_lines))
    stated = (lines.where(F.col("line").startswith(LANGUAGE_PREFIX))
              .select("file_path", "line_no",
                      F.trim(F.col("line").substr(F.lit(len(LANGUAGE_PREFIX) + 1),
                                                  F.length("line"))).alias("language")))
    header = (stated.join(starts, "file_path", "left")
              .where(F.col("start").isNull() | (F.col("line_no") < F.col("start"))))
    return (header.groupBy("file_path").agg(F.min_by("language", "line_no").alias("language"))
            .where(F.length("language") > 0))


def book_language_detector(book_lines: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Predicted language of every file with a start line, from its body words only.

    Files whose header states a language train a multinomial naive Bayes
    model over body word counts; the header itself is never a feature.
    """
    checkpoint_root(book_lines.sparkSession)
    # The text is scanned twice: for the few lines with markers and languages, and for its words.
    marked = (book_lines.where(F.col("line").contains("*** ") | F.col("line").contains(LANGUAGE_PREFIX))
              .select("file_path", "line_no", "line").checkpoint())
    body = body_lines(book_lines, marked).withColumnRenamed("file_path", "doc")
    # Training statistics and scoring each read the term counts; they are
    # materialized once instead of re-deriving them from the raw lines.
    terms = _term_counts(body, "line").checkpoint()
    labels = stated_languages(marked).select(F.col("file_path").alias("doc"),
                                                 F.col("language").alias("label"))
    model = naive_bayes.train(terms, labels, alpha)
    files = body_starts(marker_lines(marked)).select(F.col("file_path").alias("doc"))
    return (naive_bayes.predict(model, terms, files)
            .select(F.col("doc").alias("file_path"), F.col("label").alias("language")))


def sector_from_name_classifier(company_lines: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Suggested sector for every company listed as 'n/a', learned from name words.

    Each distinct (symbol, name) listing is one document. Listings with a
    real sector train a naive Bayes model over lower-cased name words, and
    each listing whose sector is 'n/a' gets the best class; a symbol also
    listed elsewhere with a real sector keeps that listing as evidence.
    Returns ``symbol, name, suggested_sector, score``.
    """
    listed = (load_companies(company_lines).select("symbol", "name", F.trim("sector").alias("sector"))
              .distinct()
              .withColumn("doc", F.struct("symbol", "name")))
    docs = listed.select("doc", "name").distinct()
    terms = _term_counts(docs.where(F.col("name").isNotNull()), "name")
    labels = (listed.where(F.col("sector") != UNLISTED_SECTOR)
              .select("doc", F.col("sector").alias("label")).distinct())
    unlisted = listed.where(F.col("sector") == UNLISTED_SECTOR).select("doc").distinct()
    model = naive_bayes.train(terms, labels, alpha)
    return (naive_bayes.predict(model, terms, unlisted)
            .select(F.col("doc.symbol").alias("symbol"), F.col("doc.name").alias("name"),
                    F.col("label").alias("suggested_sector"), "score"))


def _signed_log(c):
    return F.signum(c) * F.log1p(F.abs(c))


def stock_return_clusters(quote_lines: DataFrame, company_lines: DataFrame, k: int = 4,
                          seed: int = 7) -> DataFrame:
    """K-means clusters of listed symbols over their yearly growth profiles.

    A symbol's profile has one value per calendar year: its within-year
    growth on a signed log scale (so a 10,000% outlier does not swamp every
    other year) less that year's mean over all symbols, so that 0, used for
    years it was not quoted, is neutral. Returns ``symbol, sector,
    cluster, n_years, mean_growth_pct``.
    """
    checkpoint_root(quote_lines.sparkSession)
    growth = (symbol_year_growth(quote_lines, company_lines)
              .where(F.col("year").rlike(r"^[0-9]{4}\z")).checkpoint())
    years = sorted(r.year for r in growth.select("year").distinct().collect())
    scaled = growth.withColumn("_g", _signed_log(F.col("growth_pct").cast("double")))
    scaled = scaled.join(scaled.groupBy("year").agg(F.avg("_g").alias("_mean")), "year")
    profiles = (scaled.groupBy("symbol", "sector")
                .pivot("year", years).agg(F.first(F.col("_g") - F.col("_mean")))
                .fillna(0.0, subset=years))
    summary = growth.groupBy("symbol").agg(F.count(F.lit(1)).cast("int").alias("n_years"),
                                           F.avg("growth_pct").alias("mean_growth_pct"))
    n_symbols = profiles.count()
    if n_symbols == 0:
        return profiles.select("symbol", "sector", F.lit(0).alias("cluster")).join(
            summary, "symbol")
    features = (VectorAssembler(inputCols=years, outputCol="features").transform(profiles)
                .select("symbol", "sector", "features").persist())
    try:
        model = KMeans(k=max(1, min(k, n_symbols)), seed=seed, featuresCol="features",
                       predictionCol="cluster").fit(features)
        clusters = model.transform(features).select("symbol", "sector", "cluster").checkpoint()
    finally:
        features.unpersist()
    return (clusters.join(summary, "symbol", "inner")
            .select("symbol", "sector", F.col("cluster").cast("int").alias("cluster"),
                    "n_years", "mean_growth_pct"))


def post_volume_forecast(post_lines: DataFrame) -> DataFrame:
    """Posts expected in each UTC hour of the day after the data ends.

    The forecast for an hour is its mean count over all days with posts (a
    day without posts in that hour counts as 0), the usual seasonal-average
    baseline for traffic with a strong daily cycle. Days with under a
    twentieth of the median day's posts are stray dates and don't count.
    Returns ``window_start, hour, forecast_n, days_used``.
    """
    checkpoint_root(post_lines.sparkSession)
    hourly = (hourly_post_windows(post_lines).where(F.col("window_start").isNotNull())
              .select(F.to_date("window_start").alias("day"),
                      F.hour("window_start").alias("hour"), "n").checkpoint())
    days = hourly.groupBy("day").agg(F.sum("n").alias("_posts"))
    typical = days.select(F.percentile("_posts", F.lit(0.5))).scalar()
    used = days.where(F.col("_posts") * 20 >= typical).select("day").checkpoint()
    last, n_days = (used.select(c).scalar() for c in (F.max("day"), F.count(F.lit(1)).cast("int")))
    per_hour = hourly.join(used, "day").groupBy("hour").agg(F.sum("n").alias("_total"))
    hours = post_lines.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    next_day = last.cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
    forecast = (hours.join(per_hour, "hour", "left")
                .select(F.timestamp_add("HOUR", F.col("hour"), next_day).alias("window_start"), "hour",
                        (F.coalesce("_total", F.lit(0)) / F.nullif(n_days, F.lit(0))).alias("forecast_n"),
                        n_days.alias("days_used"))
                .where("days_used > 0"))
    return sort_bounded(forecast, ["hour"])


def book_topics(book_lines: DataFrame, k: int = 10, vocabulary_size: int = 2000, n_words: int = 10,
                min_length: int = 6, seed: int = 7) -> DataFrame:
    """The topics that run through the books, and the main one of each.

    A topic model (latent Dirichlet allocation) is fitted to the bodies of all
    book files. It sees the ``vocabulary_size`` most frequent long words that
    at least two files, but no more than half of them, use: others tell
    nothing about a topic. Returns ``file_path, topic, weight, topic_words``,
    the topic's share of the book and its ``n_words`` heaviest words. Files
    without a body or any of these words have no topic and give no row.
    """
    checkpoint_root(book_lines.sparkSession)
    counts = (body_lines(book_lines).select("file_path", F.explode(long_words("line", min_length)).alias("word"))
              .groupBy("file_path", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("n")).checkpoint())
    n_files = counts.select(F.count_distinct("file_path")).scalar()
    chosen = (counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"), F.sum("n").alias("n"))
              .where((F.col("n_files") >= 2) & (F.col("n_files") * 2 <= n_files))
              .orderBy(F.desc("n"), "word").limit(vocabulary_size))
    # The vocabulary is bounded, so the driver may hold it.
    vocabulary = [r.word for r in chosen.select("word").collect()]
    if not vocabulary:
        return book_lines.sparkSession.createDataFrame(
            [], "file_path STRING, topic INT, weight DOUBLE, topic_words ARRAY<STRING>")
    words_table = book_lines.sparkSession.createDataFrame(list(enumerate(vocabulary)), "i INT, word STRING")
    entries = F.map_from_entries(F.collect_list(F.struct("i", F.col("n").cast("double"))))
    dense = F.transform(F.sequence(F.lit(0), F.lit(len(vocabulary) - 1)),
                        lambda i: F.coalesce(F.try_element_at("m", i), F.lit(0.0)))
    books = (counts.join(words_table, "word").groupBy("file_path").agg(entries.alias("m"))
             .select("file_path", array_to_vector(dense).alias("features")).checkpoint())
    model = LDA(k=k, maxIter=30, seed=seed, optimizer="em").fit(books)
    heaviest = [[vocabulary[i] for i in r.termIndices] for r in
                model.describeTopics(n_words).orderBy("topic").collect()]
    shares = model.transform(books).select("file_path", vector_to_array("topicDistribution").alias("_t"))
    weight = F.array_max("_t")
    topic = (F.array_position("_t", weight) - 1).cast("int")
    names = F.array(*[F.array(*[F.lit(w) for w in ws]) for ws in heaviest])
    return (shares.select("file_path", topic.alias("topic"), weight.alias("weight"))
            .withColumn("topic_words", F.get(names, F.col("topic"))))
