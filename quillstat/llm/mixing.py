"""Mixing sources to target weights with a low-discrepancy schedule.

Every source gets a share of the words of the whole mix by its weight, but
repeats its documents at most ``max_repeats`` times. The mix is a sequence
of slots of equal size. Slot i maps the golden-ratio point frac(i * phi)
through the cumulative shares of the sources, which spreads each source's
slots as evenly as can be: any stretch of the mix holds the sources in
nearly their target proportions. The r-th slot of a source takes the r-th
equal-sized block of its shuffled documents, starting over at the end.

A source that would end up a few blocks over or short of its target is cut
there, or gets the missing blocks at the end of the schedule.

Ranks and running sums are taken in two levels, within buckets and then
over them, so that a source holding most of the rows is spread over many
tasks. Everything is derived from hashes and counts: a rerun gives the
same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillstat.session import numbered_rows

BLOCK_WORDS = 1024
MAX_REPEATS = 3
GOLDEN = 0.6180339887498949
GRID = 4096


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...],
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, rows, source_size, target``, one row per source.

    Sources take the weights in turn, in code point order with null last.
    A target stops at ``max_repeats`` times the source's size; the excess
    goes to the others by weight until none is above. With a common level L
    every target is min(cap, weight * L), and L follows from how many of the
    sources with the lowest cap per weight are capped.
    """
    sources = sized.groupBy("source").agg(F.count(F.lit(1)).alias("rows"),
                                          F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    choices = F.array(*[F.lit(float(w)) for w in weights])
    weighted = (sources.withColumn("weight", F.get(choices, (place - 1) % len(weights)))
                .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats))))
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    # The level if exactly the sources before this one are capped. The right
    # one is the highest at which a source stays below its own cap.
    levels = weighted.withColumn(
        "level", (F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / F.sum("weight").over(onward))
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(every)
    return levels.select("source", "rows", "source_size",
                         F.least("cap", F.coalesce(F.col("weight") * level, F.col("cap")))
                         .alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3),
                block_words: int = BLOCK_WORDS, max_repeats: int = MAX_REPEATS,
                doc_id: str = "doc_id", text: str = "text", source: str = "source",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, size, source, source_size, target, taken``, one row per document.

    The columns of ``keep`` follow, and tell rows apart that share an id.

    ``taken`` is how many of a document's words the mix takes, repeats
    counted: at most ``max_repeats`` times its size, and 0 for null or
    empty texts. Rows that share an id are separate documents.
    """
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                        count_words(F.col(text)).alias("size"),
                        F.xxhash64(F.col(doc_id).cast("string"), F.lit(7)).alias("_h"), *keep)
    # Every later step reads these few numbers per document, not the texts.
    sized = sized.checkpoint()
    targets = source_targets(sized, weights, max_repeats).checkpoint()

    # Documents of a source in shuffled order, with the words before each:
    # buckets of about the square root of the source's rows, then rows.
    same = F.col("d.source").eqNullSafe(F.col("t.source"))
    placed = (sized.alias("d").join(targets.alias("t"), same)
              .select("d.*", "t.source_size", "t.target",
                      F.pmod(F.col("_h"), F.ceil(F.sqrt("t.rows"))).alias("_bucket")))
    buckets = placed.groupBy("source", "_bucket").agg(F.sum("size").alias("_n"))
    buckets = buckets.select("source", "_bucket", (F.sum("_n").over(
        Window.partitionBy("source").orderBy("_bucket")) - F.col("_n")).alias("_before"))
    order = Window.partitionBy("source", "_bucket").orderBy("_h", "doc_id", "size", *keep)
    rows = (placed.withColumn("_row", F.row_number().over(order))
            .withColumn("_within", F.sum("size").over(
                order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")))
    rows = (rows.alias("r").join(buckets.alias("b"), F.col("r.source").eqNullSafe(F.col("b.source"))
                                 & (F.col("r._bucket") == F.col("b._bucket")))
            .select("r.*", (F.col("_before") + F.col("_within")).alias("_start")))

    # Each document's part of every block it lies in.
    last = F.greatest(F.col("_start"), F.col("_start") + F.col("size") - 1)
    parts = (rows.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("_start") / block_words), F.floor(last / block_words))))
        .withColumn("_from", F.greatest(F.lit(0), F.col("_start") - F.col("block") * block_words))
        .withColumn("_to", F.least(F.lit(block_words), F.col("_start") + F.col("size")
                                   - F.col("block") * block_words)))
    slots = schedule(targets, block_words)
    taken = F.when(F.col("s.words") > F.col("_from"), F.least("_to", "s.words") - F.col("_from"))
    return (parts.alias("p").join(
        slots.alias("s"), F.col("p.source").eqNullSafe(F.col("s.source"))
        & (F.col("p.block") == F.col("s.block")), "left")
        .groupBy("p.source", "p._bucket", "p._row", "p.doc_id", "p.size", "p.source_size", "p.target",
                 *[f"p.{c}" for c in keep])
        .agg(F.coalesce(F.sum(taken), F.lit(0)).cast("long").alias("taken"))
        .select("doc_id", "size", "source", "source_size", "target", "taken", *keep))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``slot, source, block, words``: which block each slot of the mix takes.

    ``words`` is how many words from the start of the block are taken: all
    of them, but for the last slot of each source, which ends at its target.
    ``slot`` is null for blocks added after the regular schedule.
    """
    spark = targets.sparkSession
    cumulative = F.sum("target").over(Window.orderBy(F.col("source").asc_nulls_last()))
    total = F.sum("target").over(Window.partitionBy())
    shares = targets.where("target > 0").select(
        "source", "source_size", F.floor("target").alias("goal"),
        ((cumulative - F.col("target")) / total).alias("low"),
        F.when(F.row_number().over(Window.orderBy(F.col("source").desc_nulls_first())) == 1,
               F.lit(1.0)).otherwise(cumulative / total).alias("high"))
    words = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    count = -(-words // block_words)
    chunk = max(1, int(count ** 0.5))

    points = spark.range(count).select(
        F.col("id").alias("slot"), F.floor(F.col("id") / chunk).alias("chunk"),
        (F.col("id") * F.lit(GOLDEN) % 1.0).alias("point"))
    # Points find their source through a grid, so this is a join on equal cells.
    cells = shares.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * GRID), F.least(F.floor(F.col("high") * GRID), F.lit(GRID - 1)))))
    owned = (points.withColumn("cell", F.floor(F.col("point") * GRID)).join(cells, "cell")
             .where("point >= low and point < high").select("slot", "chunk", "source"))
    counts = owned.groupBy("source", "chunk").agg(F.count(F.lit(1)).alias("n"))
    before = counts.select("source", "chunk", (F.sum("n").over(
        Window.partitionBy("source").orderBy("chunk")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("source", "chunk").orderBy("slot")) - 1
    ranked = (owned.withColumn("_w", within).alias("o").join(
        before.alias("b"), F.col("o.source").eqNullSafe(F.col("b.source"))
        & (F.col("o.chunk") == F.col("b.chunk")))
        .select("o.source", "o.slot", (F.col("_w") + F.col("before")).alias("rank")))

    # Blocks still missing when a source's slots are used up.
    given = counts.groupBy("source").agg(F.sum("n").alias("given"))
    blocks = F.ceil(F.col("source_size") / block_words)
    whole = F.floor(F.col("goal") / F.col("source_size"))
    needed = whole * blocks + F.ceil(F.pmod("goal", "source_size") / block_words)
    short = (shares.alias("t").join(given.alias("g"),
                                    F.col("t.source").eqNullSafe(F.col("g.source")), "left")
             .select("t.source", F.coalesce("given", F.lit(0)).alias("first"), needed.alias("end"))
             .where("first < end")
             .select("source", F.lit(None).cast("long").alias("slot"),
                     F.explode(F.sequence("first", F.col("end") - 1)).alias("rank")))

    size, rank = F.col("t.source_size"), F.col("r.rank")
    start = F.floor(rank / blocks) * size + F.pmod(rank, blocks) * block_words
    length = F.least(F.lit(block_words), size - F.pmod(rank, blocks) * block_words)
    return (ranked.unionByName(short).alias("r").join(
        shares.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select("slot", "r.source", F.pmod(rank, blocks).alias("block"),
                F.least(length, F.col("goal") - start).alias("words"))
        .where("words > 0"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: each row as often as the mix takes it, rounded up.

    Rows that the mix takes nothing of are left out. Ids may be null or shared.
    """
    rows = numbered_rows(docs)
    taken = mix_sources(rows, **options, keep=("_number",)).where("taken > 0").select(
        "_number", F.ceil(F.col("taken") / F.col("size")).alias("_times"))
    return (rows.join(taken, "_number")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
            .select(docs.columns))
