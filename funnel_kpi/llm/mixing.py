"""Mix text sources to target shares of words by entropy balancing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnel_kpi.llm.numbering import running_total
from funnel_kpi.llm.text import WORD_PATTERN, unused_name
from funnel_kpi.sources.tables import stored

MAX_ROUNDS = 40
CLOSE = 1e-4
MICRO = 1_000_000
BANDS_PER_DOUBLING = 4
CELLS = 64


def cyclic_weights(sources: DataFrame, pattern: tuple[int, ...]) -> DataFrame:
    """``(source, weight)``: the pattern dealt over the sources by code point, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, pattern)), (place % len(pattern) + 1).cast("int"))
    return sources.select("source").distinct().withColumn("weight", weight.cast("double"))


def share_targets(sizes: DataFrame, max_repeats: float) -> DataFrame:
    """Append ``target`` to ``(source, source_size, weight)``: all words shared by weight.

    A source gets ``max_repeats`` times its own size at most; what it can't take is shared
    among the others by weight. In the order of that limit per weight, a source is full while
    the even level of all words left lies above its limit.
    """
    limit = F.col("source_size") * max_repeats
    order = Window.orderBy(F.col("_limit") / F.col("weight"), F.col("source").asc_nulls_first())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    return (
        sizes.withColumn("_limit", limit)
        .withColumn(
            "_level",
            (F.sum("source_size").over(every) - F.coalesce(F.sum("_limit").over(before), F.lit(0)))
            / F.sum("weight").over(onward),
        )
        .withColumn("_open", F.col("_limit") > F.col("_level") * F.col("weight"))
        .withColumn("_level", F.min(F.when(F.col("_open"), F.struct(F.col("_limit") / F.col("weight"), "_level"))).over(every)["_level"])
        .withColumn(
            "target", F.least("_limit", F.coalesce(F.col("_level") * F.col("weight"), "_limit"))
        )
        .drop("_limit", "_level", "_open")
    )


def _rate(max_repeats: float) -> Column:
    """Copies of a document before rounding: its tilt grows with its share of words in its cost."""
    return F.least(F.lit(float(max_repeats)), F.exp(F.col("tilt") * F.col("pull")))


def _solve_tilts(
    spark: SparkSession, cells: DataFrame, sources: DataFrame, max_repeats: float, reach: float
) -> DataFrame:
    """Newton's method on the convex dual: one multiplier per source meets its word target.

    Every round sums, over all documents, the words taken at the current multipliers and their
    slope. A step that leaves the interval known to hold the solution is replaced by its middle.
    """
    state = stored(
        spark,
        sources.select(
            "key", "target", F.lit(0.0).alias("tilt"), F.lit(-reach).alias("low"), F.lit(reach).alias("high")
        ),
    )
    for _ in range(MAX_ROUNDS):
        words = F.col("texts") * F.col("size")
        rate = _rate(max_repeats)
        sums = (
            cells.join(state.select("key", "tilt"), "key")
            .groupBy("key")
            .agg(
                F.sum(words * rate).alias("taken"),
                F.sum(F.when(rate < max_repeats, words * rate * F.col("pull")).otherwise(0.0)).alias("slope"),
            )
        )
        off = F.col("taken") - F.col("target")
        newton = F.col("tilt") - F.try_divide(F.log(F.col("taken") / F.col("target")) * F.col("taken"), "slope")
        middle = (F.col("low") + F.col("high")) / 2
        state = stored(
            spark,
            state.join(sums, "key")
            .withColumn("done", (F.col("target") <= 0) | (F.abs(off) <= CLOSE * F.col("target")))
            .withColumn("low", F.when(off < 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(off > 0, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("next", F.when((newton > F.col("low")) & (newton < F.col("high")), newton).otherwise(middle))
            .withColumn("tilt", F.when(F.col("done"), F.col("tilt")).otherwise(F.col("next")))
            .select("key", "target", "tilt", "low", "high", "done"),
        )
        if state.where(~F.col("done")).isEmpty():
            break
    return state.select("key", "tilt")


def mixing_plan(
    spark: SparkSession,
    docs: DataFrame,
    pattern: tuple[int, ...] = (5, 2, 1),
    max_repeats: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often each document goes into a mix whose sources have target shares of the words.

    The mix holds as many words as ``docs``. Sources, by code point with NULL last, weigh as
    ``pattern`` repeats; none takes more than ``max_repeats`` times its own words. Among all
    rates that meet the targets, the plan takes those nearest to one copy of each document in
    relative entropy, where a change costs a document's words plus those of an average one:
    rates are exponential tilts, and long documents are tilted most. Rates are rounded to whole
    copies, evenly over document lengths, and a last pass closes the gap that is left.

    Returns one row per distinct ``(id, source, size)`` with ``n_rows`` (equal rows share their
    copies), ``source_size``, ``target``, ``rate`` and ``copies``. Missing ids and sources are
    values like others; texts without words are taken once. Reruns agree.
    """
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    units = stored(
        spark,
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"))
        .groupBy("id", "source", "size")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("key", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))),
    )
    cells = units.groupBy("key", "source", "size").agg(F.sum("n_rows").alias("texts"))
    sizes = cells.groupBy("key", "source").agg(F.sum(F.col("texts") * F.col("size")).alias("source_size"))
    sizes = stored(spark, sizes)
    weights = cyclic_weights(sizes, pattern).withColumnRenamed("source", "_s")
    weighed = sizes.join(weights, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    sources = stored(spark, share_targets(weighed, max_repeats))

    words, texts = units.agg(F.sum(F.col("size") * F.col("n_rows")), F.sum("n_rows")).first()
    average = max(1.0, (words or 0) / (texts or 1))
    pull = F.col("size") / (F.col("size") + average)
    tilts = _solve_tilts(
        spark,
        stored(spark, cells.select("key", "size", "texts").withColumn("pull", pull)),
        sources,
        max_repeats,
        reach=2.0 * (average + 1),
    )
    rated = (
        units.join(sources.select("key", "source_size", "target"), "key")
        .join(tilts, "key")
        .withColumn("pull", pull)
        .withColumn("rate", _rate(max_repeats))
        .withColumn("part", F.round((F.col("rate") - F.floor("rate")) * MICRO).cast("long"))
        .withColumn("h", F.xxhash64("id", "size"))
        .drop("tilt", "pull")
    )
    band = F.floor(F.log2(F.col("size") + 1) * BANDS_PER_DOUBLING) * CELLS + F.pmod("h", F.lit(CELLS))
    spread = running_total(stored(spark, rated), ["key"], band, ["h", "id"], "part", "sum")
    start = F.col("sum") + MICRO // 2
    rounded = stored(
        spark,
        spread.withColumn(
            "copies",
            (F.floor("rate") + F.floor((start + F.col("part")) / MICRO) - F.floor(start / MICRO)).cast("long"),
        ).drop("sum", "part"),
    )
    return _close_gaps(spark, rounded, max_repeats).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col),
        "size", "n_rows", "source_size", "target", "rate", "copies",
    )


def _close_gaps(spark: SparkSession, plan: DataFrame, max_repeats: int) -> DataFrame:
    """Add or remove one copy of documents, up to the words a source still lacks or exceeds."""
    words = F.col("size") * F.col("n_rows")
    gaps = plan.groupBy("key").agg(
        F.round(F.first("target") - F.sum(F.col("copies") * words)).cast("long").alias("gap")
    )
    room = F.when(F.col("gap") > 0, F.col("copies") < max_repeats).otherwise(F.col("copies") > 0)
    fits = room & (words > 0) & (words * 2 <= F.abs("gap"))
    # Stored, so that the running total deals a busy source out by cells and not by source.
    offered = stored(spark, plan.join(gaps, "key").withColumn("step", F.when(fits, words).otherwise(0)))
    cell = F.pmod(F.shiftright("h", 8), F.lit(CELLS))
    summed = running_total(offered, ["key"], cell, ["h", "id"], "step", "sum")
    moved = (F.col("step") > 0) & (F.col("sum") + F.col("step") <= F.abs("gap"))
    return summed.withColumn("copies", F.col("copies") + F.when(moved, F.signum("gap")).otherwise(0).cast("long"))


def mix_documents(
    spark: SparkSession,
    docs: DataFrame,
    pattern: tuple[int, ...] = (5, 2, 1),
    max_repeats: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mixed corpus of :func:`mixing_plan`: each document as often as planned, same columns."""
    own = ("planned id", "planned source", "planned size", "copies", "copy")
    key, source, words, copies, copy = (unused_name(docs, name) for name in own)
    plan = mixing_plan(spark, docs, pattern, max_repeats, id_col, text_col, source_col).select(
        F.col(id_col).alias(key),
        F.col(source_col).alias(source),
        F.col("size").alias(words),
        F.col("copies").alias(copies),
    )
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    same = (
        F.col(id_col).eqNullSafe(F.col(key))
        & F.col(source_col).eqNullSafe(F.col(source))
        & (size == F.col(words))
    )
    repeated = docs.join(plan.where(F.col(copies) > 0), same).withColumn(
        copy, F.explode(F.sequence(F.lit(1), F.col(copies)))
    )
    return repeated.select(*docs.columns)
