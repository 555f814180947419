"""Mixing documents of several sources to target weights."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keepwell.session import scratch_path
from keepwell.sources.tables import read_table, write_table

WORD = r"[^\x20\x09-\x0D]+"
# Weights that sources take in turn, words to draw as a share of all words, and how
# often a source may be repeated.
WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
# Documents of one block, the unit that is dealt out, and output shards (a power of 2).
BLOCK_DOCUMENTS = 1000
SHARDS = 16
# Words of a shard when their number follows from the corpus.
SHARD_WORDS = 1 << 24


def chance(seed: int, *keys: Column | str) -> Column:
    """A number between 0 and 1 that depends on the keys only."""
    return (F.xxhash64(F.lit(seed), *keys).bitwiseAND(F.lit((1 << 52) - 1)) + F.lit(0.5)) / F.lit(float(1 << 52))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` stated once however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def hypergeometric(total: Column, marked: Column, drawn: Column, u: Column) -> Column:
    """How many of ``drawn`` items, taken without return from ``total`` of which
    ``marked`` are marked, are marked, for a uniform chance ``u``.

    Walks from the likeliest count up and then down; each probability follows from its
    neighbour, relative to the likeliest, so nothing overflows.
    """
    none = F.expr("CAST(array() AS array<bigint>)")

    def rise(v: Column, x: Column) -> Column:
        return (v["marked"] - x + 1) * (v["drawn"] - x + 1) / (x * (v["rest"] + x)).cast("double")

    def fall(v: Column, x: Column) -> Column:
        return (x + 1) * (v["rest"] + x + 1) / ((v["marked"] - x) * (v["drawn"] - x)).cast("double")

    def weigh(values: Column, v: Column, ratio: Callable[[Column, Column], Column]) -> Column:
        start = F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("sum"))

        def step(s: Column, x: Column) -> Column:
            return bound(s["p"] * ratio(v, x), lambda p: F.struct(p.alias("p"), (s["sum"] + p).alias("sum")))

        return F.aggregate(values, start, step, lambda s: s["sum"])

    def seek(values: Column, v: Column, ratio: Callable[[Column, Column], Column], left: Column) -> Column:
        start = F.struct(F.lit(1.0).alias("p"), left.alias("left"), F.lit(-1).cast("long").alias("at"))

        def step(s: Column, x: Column) -> Column:
            found = lambda p: F.when((s["at"] < 0) & (s["left"] < p), x).otherwise(s["at"])
            return bound(s["p"] * ratio(v, x), lambda p: F.struct(p.alias("p"), (s["left"] - p).alias("left"), found(p).alias("at")))

        return F.aggregate(values, start, step, lambda s: s["at"])

    def limits(v: Column) -> Column:
        low, high = F.greatest(F.lit(0).cast("long"), -v["rest"]), F.least(v["marked"], v["drawn"])
        peak = F.least(high, F.greatest(low, F.floor((v["drawn"] + 1) * (v["marked"] + 1) / (v["total"] + 2))))
        return F.struct(low.alias("low"), high.alias("high"), peak.alias("peak"))

    def draw(v: Column, at: Column) -> Column:
        up = F.when(at["high"] > at["peak"], F.sequence(at["peak"] + 1, at["high"])).otherwise(none)
        down = F.when(at["low"] < at["peak"], F.sequence(at["peak"] - 1, at["low"], F.lit(-1).cast("long"))).otherwise(none)

        def choose(above: Column) -> Column:
            goal = v["u"] * (above + weigh(down, v, fall) + 1)
            return bound(goal, lambda g: F.when(g < 1, at["peak"]).when(g < 1 + above, seek(up, v, rise, g - 1)).otherwise(seek(down, v, fall, g - 1 - above)))

        return bound(bound(weigh(up, v, rise), choose), lambda found: F.when(found < 0, at["peak"]).otherwise(found))

    given = F.struct(total.alias("total"), marked.alias("marked"), drawn.alias("drawn"), (total - marked - drawn).alias("rest"), u.alias("u"))
    return bound(given, lambda v: bound(limits(v), lambda at: draw(v, at)))


def source_targets(sizes: DataFrame) -> DataFrame:
    """The words to take from each source: ``source, source_size, target`` and its rank.

    Sources by code point, NULL last, take the weights in turn and share the total.
    No target exceeds ``MAX_REPEATS`` times its source's size; what is cut off goes to
    the others by weight until none is above. In order of room per weight, the sources
    that fill up come first, so one pass of running sums gives the final level.
    """
    summed = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    ranked = summed.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weights = F.array(*map(F.lit, WEIGHTS))
    ranked = ranked.withColumn("weight", F.element_at(weights, (F.col("place") - 1) % len(WEIGHTS) + 1)).withColumn("room", F.lit(MAX_REPEATS) * F.col("source_size"))
    order = Window.orderBy(F.col("room") / F.col("weight"), "place")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) * F.lit(TOTAL_SHARE) - F.coalesce(F.sum("room").over(before), F.lit(0))
    levels = ranked.withColumn("level", left / F.sum("weight").over(after))
    open_source = F.struct((F.col("room") / F.col("weight")).alias("fill"), "place", "level")
    final = F.min(F.when(F.col("room") > F.col("level") * F.col("weight"), open_source)).over(every)["level"]
    target = F.least(F.col("room").cast("double"), F.coalesce(final * F.col("weight"), F.col("room")))
    return levels.withColumn("target", target).select("source", "place", "source_size", "documents", "target")


def shard_quotas(draws: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deals each source's block draws out to the shards: ``place, shard, first, last``,
    a range of the source's draws in permuted order.

    A tree splits the shards in halves. Each half gets as many draws as the other, and
    how many of each source follows the multivariate hypergeometric distribution: one
    draw after another from what is left, so every quota is used exactly.
    """
    node = draws.agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "draws"))), lambda x: x["draws"]).alias("quotas"), F.sort_array(F.collect_list("place")).alias("places"))
    node = node.select(F.lit(0).alias("low"), F.lit(shards).alias("wide"), "quotas", "places")
    while shards > 1:
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, x: a + x)

        def deal(state: Column, x: Column) -> Column:
            share = hypergeometric(state["total"], x, state["open"], chance(seed, "low", "wide", F.size(state["taken"])))
            left = lambda n: F.struct((state["total"] - x).alias("total"), (state["open"] - n).alias("open"), F.concat(state["taken"], F.array(n)).alias("taken"))
            return bound(share, left)

        start = F.struct(total.alias("total"), F.floor(total / 2).alias("open"), F.expr("CAST(array() AS array<bigint>)").alias("taken"))
        half = node.withColumn("taken", F.aggregate("quotas", start, deal, lambda s: s["taken"]))
        width = F.expr("CAST(wide / 2 AS int)")
        first = F.struct(F.col("low").alias("low"), width.alias("wide"), F.col("taken").alias("quotas"))
        second = F.struct((F.col("low") + width).alias("low"), width.alias("wide"), F.zip_with("quotas", "taken", lambda a, b: a - b).alias("quotas"))
        node = half.select("places", F.inline(F.array(first, second))).select("low", "wide", "quotas", "places")
        shards //= 2
    parts = node.select(F.col("low").alias("shard"), F.inline(F.arrays_zip(F.col("places").alias("place"), F.col("quotas").alias("quota"))))
    last = F.sum("quota").over(Window.partitionBy("place").orderBy("shard"))
    return parts.withColumn("last", last).select("place", "shard", (F.col("last") - F.col("quota")).alias("first"), "last")


def mix_sources(docs: DataFrame, seed: int = 0, shards: int | None = SHARDS, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Which documents the mix takes, how often, and where they go.

    Returns one row per document and copy: ``doc_id, size, source_size, target, copy,
    shard, position``. ``copy`` is NULL for a document that is not taken. Sort a shard by
    ``position`` to read it shuffled. ``size`` is the number of words (0 for NULL).
    The same rows and seed give the same mix. Rows with the same id are taken together.
    ``shards`` is a power of 2; None takes as many as hold about ``SHARD_WORDS`` each.

    Each source is cut into blocks of about ``BLOCK_DOCUMENTS`` by a hash of the id.
    Whole passes over a source take every block; the rest of its target takes blocks in
    permuted order and, from the one that would exceed it, single documents.
    """
    base = scratch_path(docs.sparkSession, "mixing")
    sizes = docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).cast("string").alias("source"), F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    )
    sizes = write_table(sizes, f"{base}/sizes")
    if shards is None:
        words = sizes.agg(F.sum("size")).first()[0] or 0
        shards = 1 << int(TOTAL_SHARE * words / SHARD_WORDS).bit_length()
    targets = write_table(source_targets(sizes), f"{base}/targets")
    blocks = F.ceil(F.col("documents") / F.lit(BLOCK_DOCUMENTS))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = targets.select("*", blocks.alias("blocks"), passes.alias("passes")).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    placed = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).select(
        "doc_id", "size", "source_size", "target", "place", "passes", "rest", F.floor(chance(seed, "doc_id") * F.col("blocks")).alias("block")
    )
    placed = write_table(placed, f"{base}/placed")

    # blocks of the last, partial pass: those before the target is reached, and the one there
    order = Window.partitionBy("place").orderBy(chance(seed + 1, "place", "block"), "block")
    sums = placed.groupBy("place", "block").agg(F.sum("size").alias("words"), F.first("passes").alias("passes"), F.first("rest").alias("rest"))
    sums = sums.withColumn("before", F.sum("words").over(order) - F.col("words"))
    sums = write_table(sums.withColumn("open", F.greatest(F.lit(0.0), F.col("rest") - F.col("before"))), f"{base}/blocks")

    # within that one: documents while they fit, the largest first, so what is left is small
    edge = sums.where("open > 0 AND open < words").select("place", "block", "open")
    inside = placed.select("doc_id", "size", "place", "block").join(edge, ["place", "block"]).distinct()
    pick = inside.groupBy("place", "block", "open").agg(F.sort_array(F.collect_list(F.struct("size", "doc_id")), asc=False).alias("docs"))
    fits = F.aggregate(
        "docs",
        F.struct(F.col("open").alias("open"), F.filter("docs", lambda x: F.lit(False)).alias("taken")),
        lambda s, x: F.when(x["size"] <= s["open"], F.struct((s["open"] - x["size"]).alias("open"), F.concat(s["taken"], F.array(x)).alias("taken"))).otherwise(s),
        lambda s: s["taken"],
    )
    single = pick.select("place", "block", F.explode(fits).alias("one")).select("place", "block", F.col("one.doc_id").alias("doc_id"), F.lit(True).alias("single"))

    # every draw of a block gets a place in its source's permuted order, and so a shard
    copies = F.col("passes") + F.when(F.col("open") > 0, 1).otherwise(0)
    drawn = sums.where(copies > 0).select("place", "block", "words", "open", "passes", F.explode(F.sequence(F.lit(1).cast("long"), copies.cast("long"))).alias("copy"))
    drawn = drawn.withColumn("draw", F.row_number().over(Window.partitionBy("place").orderBy(chance(seed + 2, "place", "block", "copy"), "block", "copy")) - 1)
    drawn = write_table(drawn, f"{base}/draws")
    quotas = shard_quotas(drawn.groupBy("place").agg(F.count("*").alias("draws")), shards, seed + 3)
    dealt = drawn.join(quotas, "place").where("draw >= first AND draw < last").select("place", "block", "copy", "shard", ((F.col("copy") > F.col("passes")) & (F.col("open") < F.col("words"))).alias("partly"))
    held = dealt.groupBy("place", "block").agg(F.collect_list(F.struct("copy", "shard", "partly")).alias("draws"))

    joined = placed.join(held, ["place", "block"], "left").join(single, ["place", "block", "doc_id"], "left")
    own = F.filter("draws", lambda x: ~x["partly"] | F.coalesce("single", F.lit(False)))
    return joined.select("doc_id", "size", "source_size", "target", F.inline_outer(own)).select(
        "doc_id", "size", "source_size", "target", "copy", "shard", F.when(F.col("copy").isNotNull(), F.xxhash64(F.lit(seed + 4), "doc_id", "copy")).alias("position")
    )


def run_mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """The words that the mix takes of each document, repeats counted."""
    mixed = mix_sources(read_table(spark, root, "documents"))
    taken = F.sum(F.when(F.col("copy").isNotNull(), F.col("size")).otherwise(0)).alias("taken")
    return mixed.groupBy("doc_id").agg(F.first("size").alias("size"), F.first("source_size").alias("source_size"), F.first("target").alias("target"), taken)
