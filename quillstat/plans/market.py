"""Market analyses over daily price files and company lists.

Inputs are raw ``quote_lines`` and ``company_lines`` tables. Volume
analyses need an integer volume in field 7; price analyses need a finite
price in field 8; each filters only on the measure it uses, so they accept
different lines.

Scale notes. Quotes are the large side and one symbol can hold a large
share of them. Every analysis therefore aggregates quotes to
(symbol, year) or (symbol, date) *before* joining company lists: the
two-phase aggregate collapses a hot symbol to one row per task and key,
the join then sees at most one row per symbol and year, and no join key
carries raw-row skew. Joins carry no broadcast hint; the planner
broadcasts a side only when its size estimate, or adaptive execution's
measured shuffle size, is under the configured threshold, and uses a
sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstat.functions.fields import growth_pct
from quillstat.operators.ranking import (
    best_per_group,
    rank_within,
    sort_bounded,
    top_k_per_group,
)
from quillstat.session import checkpoint_root
from quillstat.sources.market import (
    bar_rows,
    company_reject_reason,
    load_companies,
    load_quotes,
    price_rows,
    quote_reject_reason,
    require_rows,
    volume_rows,
)


# ---------------------------------------------------------------- companies

def listings(company_lines: DataFrame) -> DataFrame:
    """Distinct (symbol, sector) listings with how many company lines give each."""
    return (load_companies(company_lines)
            .groupBy("symbol", "sector").agg(F.count(F.lit(1)).alias("n_listed")))


def symbol_sector(company_lines: DataFrame) -> DataFrame:
    """One sector per listed symbol: its smallest sector in code-point order."""
    return load_companies(company_lines).groupBy("symbol").agg(F.min("sector").alias("sector"))


def company_master(company_lines: DataFrame) -> DataFrame:
    """One row per symbol: smallest sector, smallest name with that sector, line count."""
    best = F.min(F.struct("sector", "name"))
    return (load_companies(company_lines).groupBy("symbol")
            .agg(best.alias("_b"), F.count(F.lit(1)).alias("n_listings"))
            .select("symbol", F.col("_b.sector").alias("sector"), F.col("_b.name").alias("name"),
                    "n_listings"))


def multi_sector_symbols(company_lines: DataFrame) -> DataFrame:
    """Symbols listed in two or more distinct sectors, with the sorted sectors."""
    return (load_companies(company_lines).groupBy("symbol")
            .agg(F.array_sort(F.collect_set("sector")).alias("sectors"))
            .select("symbol", F.size("sectors").cast("int").alias("n_sectors"), "sectors")
            .where("n_sectors >= 2"))


def company_line_rejects(company_lines: DataFrame) -> DataFrame:
    """Company lines the loader drops, with the reason ('header' or 'short')."""
    return (company_lines.select("line_id", "file_name", "line_no",
                                 company_reject_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


# ------------------------------------------------------------------- quotes

def quote_line_rejects(quote_lines: DataFrame) -> DataFrame:
    """Quote lines failing a check, with the first failing check as the reason."""
    return (quote_lines.select("line_id", "file_name", "line_no",
                               quote_reject_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def input_presence_check(quote_lines: DataFrame, company_lines: DataFrame) -> DataFrame:
    """Raw line counts per market input; raises ``ValueError`` when one is empty.

    The emptiness test reads at most one row of each input.
    """
    require_rows(quote_lines, "quotes")
    require_rows(company_lines, "companies")
    return (quote_lines.select(F.lit("quotes").alias("input"))
            .unionByName(company_lines.select(F.lit("companies").alias("input")))
            .groupBy("input").agg(F.count(F.lit(1)).alias("n_lines")))


def stage_preview(quote_lines: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of the typed quotes, for checking the loader."""
    return load_quotes(quote_lines).limit(n)


def quotes_with_sector(quote_lines: DataFrame, company_lines: DataFrame) -> DataFrame:
    """Every typed quote paired with every company line of its exact symbol."""
    quotes = load_quotes(quote_lines).withColumnRenamed("line_id", "quote_line_id")
    companies = (load_companies(company_lines)
                 .select(F.col("line_id").alias("company_line_id"), "symbol", "sector"))
    return (quotes.join(companies, "symbol", "inner")
            .select("quote_line_id", "company_line_id", "symbol", "trade_date", "year",
                    "volume", "adj_close", "sector"))


def symbol_year_volume(quote_lines: DataFrame) -> DataFrame:
    """Total volume and quote lines per (symbol, year), listed or not."""
    return (volume_rows(quote_lines).groupBy("symbol", "year")
            .agg(F.sum("volume").alias("total_volume"), F.count("volume").alias("n_quotes"))
            .where("n_quotes > 0"))


def sector_year_volume(quote_lines: DataFrame, company_lines: DataFrame) -> DataFrame:
    """Total volume and matched pairs per (year, sector).

    Each quote matches every company line of its symbol, so a symbol
    listed twice in a sector counts twice. Quotes are summed per
    (symbol, year) first and the listing multiplicity is applied after the
    join, which gives the same sums as joining raw lines.
    """
    per_symbol = symbol_year_volume(quote_lines)
    joined = per_symbol.join(listings(company_lines), "symbol", "inner")
    return (joined.groupBy("year", "sector")
            .agg(F.sum(F.col("total_volume") * F.col("n_listed")).alias("total_volume"),
                 F.sum(F.col("n_quotes") * F.col("n_listed")).alias("n_quotes")))


def top_sector_per_year(quote_lines: DataFrame, company_lines: DataFrame) -> DataFrame:
    """The sector with the largest listed volume of each year; ties by sector."""
    best = best_per_group(sector_year_volume(quote_lines, company_lines), ["year"],
                          "total_volume", ["sector"])
    return sort_bounded(best.select("sector", "year", "total_volume"), ["year"])


def sector_rank_per_year(quote_lines: DataFrame, company_lines: DataFrame) -> DataFrame:
    """Every sector ranked 1, 2, 3, ... by volume within its year."""
    ranked = rank_within(sector_year_volume(quote_lines, company_lines), ["year"],
                         "total_volume", ["sector"])
    return ranked.select("year", "sector", F.col("rank").cast("int").alias("rank"),
                         "total_volume")


def sector_volume_share(quote_lines: DataFrame, company_lines: DataFrame) -> DataFrame:
    """Each sector's share of the listed volume of its year."""
    totals = sector_year_volume(quote_lines, company_lines)
    year_volume = F.sum("total_volume").over(Window.partitionBy("year"))
    return (totals.select("year", "sector", "total_volume", year_volume.alias("_yv"))
            .select("year", "sector", "total_volume",
                    F.when(F.col("_yv") != 0, F.col("total_volume") / F.col("_yv"))
                    .cast("double").alias("share")))


def top_symbols_by_volume_per_year(quote_lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most traded symbols of each year, ranked; ties by symbol."""
    ranked = top_k_per_group(symbol_year_volume(quote_lines), ["year"], "total_volume", k,
                             ["symbol"], rank_col="rank")
    return sort_bounded(ranked.select("year", F.col("rank").cast("int").alias("rank"), "symbol",
                                      "total_volume"), ["year", "rank"])


# ------------------------------------------------------------------- prices

def symbol_year_endpoints(quote_lines: DataFrame) -> DataFrame:
    """First and last quote of each (symbol, year), dates compared as text.

    One aggregate finds both ends: the smallest (date, -price) pair gives
    the first date at its highest price, and the largest (date, price)
    pair the last date at its highest price, so a date quoted several
    times gives the same price at both ends. Lines without a usable price
    contribute NULL, which the aggregates skip.
    """
    usable = F.col("price").isNotNull()
    first = F.when(usable, F.struct("trade_date", (-F.col("price")).alias("neg")))
    last = F.when(usable, F.struct("trade_date", "price"))
    ends = (price_rows(quote_lines).groupBy("symbol", "year")
            .agg(F.min(first).alias("_f"), F.max(last).alias("_l"))
            .where(F.col("_f").isNotNull()))
    return ends.select("symbol", "year",
                       F.col("_f.trade_date").alias("first_date"),
                       (-F.col("_f.neg")).alias("first_price"),
                       F.col("_l.trade_date").alias("last_date"),
                       F.col("_l.price").alias("last_price"))


def symbol_year_growth(quote_lines: DataFrame, company_lines: DataFrame) -> DataFrame:
    """Within-year growth of each listed symbol, with its smallest sector."""
    ends = symbol_year_endpoints(quote_lines)
    return (ends.join(symbol_sector(company_lines), "symbol", "inner")
            .select("symbol", "year", "sector",
                    growth_pct("first_price", "last_price").alias("growth_pct")))


def top_growth_per_sector_year(quote_lines: DataFrame, company_lines: DataFrame) -> DataFrame:
    """The fastest-growing listed symbol of each (sector, year); ties by symbol."""
    best = best_per_group(symbol_year_growth(quote_lines, company_lines), ["sector", "year"],
                          "growth_pct", ["symbol"])
    return sort_bounded(best.select("sector", "year", "symbol", "growth_pct"), ["sector", "year"])


def top3_growth_per_sector_year(quote_lines: DataFrame, company_lines: DataFrame,
                                k: int = 3) -> DataFrame:
    """The ``k`` fastest-growing listed symbols of each (sector, year), ranked."""
    ranked = top_k_per_group(symbol_year_growth(quote_lines, company_lines), ["sector", "year"],
                             "growth_pct", k, ["symbol"], rank_col="rank")
    return sort_bounded(ranked.select("sector", "year", F.col("rank").cast("int").alias("rank"),
                                      "symbol", "growth_pct"), ["sector", "year", "rank"])


def daily_prices(quote_lines: DataFrame) -> DataFrame:
    """The highest usable price per (symbol, trade_date)."""
    return (price_rows(quote_lines).groupBy("symbol", "trade_date")
            .agg(F.max("price").alias("adj_close"))
            .where(F.col("adj_close").isNotNull()))


def daily_returns(quote_lines: DataFrame) -> DataFrame:
    """Day-over-day change of each symbol's price, across year ends, gaps unfilled.

    The window is partitioned by symbol after prices are reduced to one
    row per date, so a symbol's partition is bounded by its number of
    trading days however many feeds quote it.
    """
    w = Window.partitionBy("symbol").orderBy("trade_date")
    prev_price = F.lag("adj_close").over(w)
    return (daily_prices(quote_lines)
            .select("symbol", "trade_date", "adj_close",
                    F.lag("trade_date").over(w).alias("prev_date"), prev_price.alias("_pp"))
            .select("symbol", "trade_date", "adj_close", "prev_date",
                    F.when(F.col("_pp") != 0, F.col("adj_close") / F.col("_pp") - 1)
                    .alias("daily_return")))


def conflicting_quotes(quote_lines: DataFrame) -> DataFrame:
    """Symbol-days with two or more usable lines and at least two distinct prices."""
    return (price_rows(quote_lines).groupBy("symbol", "trade_date")
            .agg(F.count("price").alias("n_lines"), F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"))
            .where((F.col("n_lines") >= 2) & (F.col("min_price") < F.col("max_price"))))


# ------------------------------------------------------------ reconciliation

def _quoted_symbols(quote_lines: DataFrame) -> DataFrame:
    return (load_quotes(quote_lines).groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n_lines")))


def unlisted_symbols(quote_lines: DataFrame, company_lines: DataFrame) -> DataFrame:
    """Quoted symbols that no company line names, with their quote line counts."""
    listed = load_companies(company_lines).select("symbol")
    return _quoted_symbols(quote_lines).join(listed, "symbol", "left_anti")


def companies_without_quotes(quote_lines: DataFrame, company_lines: DataFrame) -> DataFrame:
    """Listed symbols with no quote line, with their number of company lines."""
    listed = (load_companies(company_lines).groupBy("symbol")
              .agg(F.count(F.lit(1)).alias("n_listings")))
    quoted = _quoted_symbols(quote_lines).select("symbol")
    return listed.join(quoted, "symbol", "left_anti")


def monthly_price_bars(quote_lines: DataFrame) -> DataFrame:
    """Open, high, low, close and volume of each (symbol, month), listed or not.

    Lines are reduced to one row per day first; where a day is quoted
    several times, its highest open and close count. Prices are unadjusted.
    """
    days = (bar_rows(quote_lines).groupBy("symbol", "trade_date")
            .agg(*[F.max(f"bar.{n}").alias(n) for n in ("open", "high", "close")],
                 F.min("bar.low").alias("low"), F.sum("bar.volume").alias("volume"))
            .where("volume is not null"))
    month = F.substring_index("trade_date", "-", 2).alias("month")
    return (days.groupBy("symbol", month)
            .agg(F.min_by("open", "trade_date").alias("open"), F.max("high").alias("high"),
                 F.min("low").alias("low"), F.max_by("close", "trade_date").alias("close"),
                 F.sum("volume").alias("total_volume"), F.count(F.lit(1)).alias("n_days")))


def symbol_year_volatility(quote_lines: DataFrame) -> DataFrame:
    """Spread of each symbol's daily returns within each year.

    Returns ``symbol, year, n_returns, mean_return, volatility`` where
    volatility is the sample standard deviation of the day-over-day
    returns whose day falls in the year (NULL with fewer than two). The
    daily returns come from ``daily_returns``; the statistics are a
    two-phase aggregation per (symbol, year).
    """
    returns = (daily_returns(quote_lines).where(F.col("daily_return").isNotNull())
               .withColumn("year", F.substring_index("trade_date", "-", 1)))
    return (returns.groupBy("symbol", "year")
            .agg(F.count(F.lit(1)).alias("n_returns"),
                 F.avg("daily_return").alias("mean_return"),
                 F.stddev_samp("daily_return").alias("volatility")))


def sector_growth_summary(quote_lines: DataFrame, company_lines: DataFrame) -> DataFrame:
    """How the listed symbols of each sector grew within each year.

    Returns ``sector, year, n_symbols, mean_growth_pct, median_growth_pct,
    n_rising``, from the same per-symbol growth as the winners, so a
    sector's winner can be compared with its typical member. The median
    interpolates between the two middle values of an even count.
    """
    growth = symbol_year_growth(quote_lines, company_lines)
    return (growth.groupBy("sector", "year")
            .agg(F.count(F.lit(1)).alias("n_symbols"),
                 F.avg("growth_pct").alias("mean_growth_pct"),
                 F.median("growth_pct").cast("double").alias("median_growth_pct"),
                 F.count_if(F.col("growth_pct") > 0).alias("n_rising")))


# Returns are near 0.01, so sums of them in another order differ by less.
SAME_RETURN = 1e-12


def market_beta(quote_lines: DataFrame) -> DataFrame:
    """How strongly each stock follows the daily moves of the whole market.

    The market's return on a date is the plain mean of all symbols' returns,
    the stock itself included. Returns ``symbol, n_days, beta, correlation``
    for symbols with two or more returns: the slope of their returns against
    the market's on the same dates, and the Pearson correlation. Both are NULL
    when the market's return never changes on these dates; the correlation
    also when the stock's own never does.
    """
    returns = (daily_returns(quote_lines).where(F.col("daily_return").isNotNull())
               .select("symbol", "trade_date", "daily_return"))
    market = returns.groupBy("trade_date").agg(F.avg("daily_return").alias("market_return"))
    own, whole = "daily_return", "market_return"
    own_moves, whole_moves = (F.max(c) - F.min(c) > SAME_RETURN for c in (own, whole))
    # Aggregates run also where nothing moves, so the divisions must not fail.
    together = F.covar_pop(own, whole)
    slope = F.try_divide(together, F.var_pop(whole))
    correlation = F.try_divide(together, F.stddev_pop(own) * F.stddev_pop(whole))
    return (returns.join(market, "trade_date").groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n_days"), F.when(whole_moves, slope).alias("beta"),
                 F.when(whole_moves & own_moves, correlation).alias("correlation"))
            .where("n_days >= 2"))


def pair_with_next_year(growth: DataFrame) -> DataFrame:
    """Each symbol's growth of a year beside that of the next, as a full outer join.

    Returns ``sector, symbol, year, growth_pct, next_growth_pct`` with ``year``
    as a number. A symbol quoted in only one of the two years has NULL for the
    other. Years that are not four digits take no part.
    """
    years = (growth.where(F.col("year").rlike(r"^[0-9]{4}\z"))
             .select("sector", "symbol", F.col("year").cast("int").alias("year"), "growth_pct"))
    following = years.select("sector", "symbol", (F.col("year") - 1).alias("year"),
                             F.col("growth_pct").alias("next_growth_pct"))
    return years.join(following, ["sector", "symbol", "year"], "full_outer")


def sector_winner_next_year(quote_lines: DataFrame, company_lines: DataFrame) -> DataFrame:
    """Each sector's fastest-growing company of a year, and how it did in the next.

    Returns ``sector, year, symbol, growth_pct, next_growth_pct`` and
    ``next_sector_median``, the median growth of all symbols of the sector in
    the next year, those not quoted before included. The last two are NULL
    where nothing was quoted. Winners are those of
    ``top_growth_per_sector_year``.
    """
    checkpoint_root(quote_lines.sparkSession)
    pairs = pair_with_next_year(symbol_year_growth(quote_lines, company_lines).checkpoint())
    winner = F.min(F.when(F.col("growth_pct").isNotNull(),
                          F.struct((-F.col("growth_pct")).alias("_g"), "symbol", "next_growth_pct")))
    return (pairs.groupBy("sector", "year")
            .agg(winner.alias("w"), F.median("next_growth_pct").cast("double").alias("next_sector_median"))
            .where("w is not null")
            .select("sector", F.lpad(F.col("year").cast("string"), 4, "0").alias("year"),
                    F.col("w.symbol").alias("symbol"), (-F.col("w._g")).alias("growth_pct"),
                    F.col("w.next_growth_pct").alias("next_growth_pct"), "next_sector_median"))
