"""Mixing sources to target weights with exact quotas, by a multivariate-hypergeometric splitting tree.

Every source is dealt by hash into blocks of documents.  Its target says how
many passes over all its blocks the mix takes, and which permuted blocks a last
partial pass adds.  The exact number of blocks of each source is then split
between the two halves of the output shards, and each half again, with
multivariate-hypergeometric draws: the shards get the same mix as a full random
shuffle of all blocks would give them, while only counts are drawn.  Each shard
takes the next blocks of each source's permutation and shuffles its rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.llm.words import WORD

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCKS = 4096
SHARDS = 256


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``sources`` (part, source, source_size; one row each) with ``target``.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the total size.  A target stops at ``most_repeats`` times its source's size
    and the excess goes to the others by weight.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    weighed = sources.withColumn("turn", (F.row_number().over(ordered) - 1) % len(weights)).withColumn(
        "weight", F.array(*(F.lit(float(w)) for w in weights))[F.col("turn")]).withColumn(
        "most", most_repeats * F.col("source_size").cast("double"))
    filled = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    total = F.sum(F.col("source_size").cast("double")).over(Window.partitionBy())
    full = F.coalesce(F.sum("most").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    level = (total - full) / open_weight
    capped = F.col("most") <= F.col("level") * F.col("weight")
    shared = F.max(F.when(~capped, F.col("level"))).over(Window.partitionBy())
    return (weighed.withColumn("level", level)
            .withColumn("target", F.when(capped, F.col("most")).otherwise(shared * F.col("weight")))
            .select("part", "source_size", "target"))


def hypergeometric(total: Column, marked: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``marked`` out of ``total`` items are among ``drawn`` ones, for a uniform number in [0, 1).

    Inverts the distribution function.  The support ends ten standard
    deviations from the mean, where double precision ends too.
    """
    share = marked / total
    mean = drawn * share
    spread = 10 * F.sqrt(mean * (1 - share) * (total - drawn) / F.greatest(total - 1, F.lit(1))) + 1
    low = F.greatest(F.lit(0), drawn + marked - total, F.floor(mean - spread)).cast("long")
    high = F.least(marked, drawn, F.ceil(mean + spread)).cast("long")

    def next_weight(weight: Column, x: Column) -> Column:
        return weight * ((marked - x) / (x + 1)) * ((drawn - x) / (total - marked - drawn + x + 1))

    one = F.lit(1.0)
    mass = F.aggregate(F.sequence(low, high), F.struct(one.alias("w"), F.lit(0.0).alias("sum")),
                       lambda s, x: F.struct(next_weight(s.w, x).alias("w"), (s.sum + s.w).alias("sum")),
                       lambda s: s.sum)
    start = F.struct(one.alias("w"), (uniform * mass).alias("rest"), F.lit(None).cast("long").alias("x"))
    return F.aggregate(
        F.sequence(low, high), start,
        lambda s, x: F.struct(next_weight(s.w, x).alias("w"), (s.rest - s.w).alias("rest"),
                              F.coalesce(s.x, F.when(s.rest < s.w, x)).alias("x")),
        lambda s: F.coalesce(s.x, high))


def _draw(level: int, seed: int) -> Callable[[Column, Column], Column]:
    """One step over a node's sources: the left half's share of source ``k``, given what is drawn already."""
    def step(state: Column, k: Column) -> Column:
        count = F.get("counts", k)
        uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(level), "node", k), 11) / float(2**53)
        nothing = (state.all == 0) | (count == 0) | (state.room == 0)
        x = F.when(nothing, F.lit(0).cast("long")).otherwise(hypergeometric(state.all, count, state.room, uniform))
        return F.transform(F.array(x), lambda n: F.struct(
            (state.all - count).alias("all"), (state.room - n).alias("room"),
            F.array_append(state.left, n).alias("left")))[0]

    return step


def split_quotas(quotas: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Deal ``quotas`` (part, quota) among ``shards`` (a power of two): part, shard, start, taken.

    The tree's rows hold one count per source.  ``start`` counts the source's
    blocks in earlier shards.
    """
    ranked = quotas.withColumn("place", F.row_number().over(Window.orderBy("part")) - 1)
    nodes = (ranked.agg(F.sort_array(F.collect_list(F.struct("place", "quota"))).alias("all"))
             .where(F.size("all") > 0)
             .select(F.lit(0).cast("long").alias("node"), F.col("all.quota").alias("counts")))
    for level in range(shards.bit_length() - 1):
        total = F.aggregate("counts", F.lit(0).cast("long"), lambda s, x: s + x)
        begin = F.struct(total.alias("all"), F.floor((total + 1) / 2).cast("long").alias("room"),
                         F.array().cast("array<long>").alias("left"))

        left = F.aggregate(F.sequence(F.lit(0), F.size("counts") - 1), begin, _draw(level, seed), lambda s: s.left)
        nodes = nodes.select("node", "counts", left.alias("left")).select(F.inline(F.array(
            F.struct((2 * F.col("node")).alias("node"), F.col("left").alias("counts")),
            F.struct((2 * F.col("node") + 1).alias("node"),
                     F.zip_with("counts", "left", lambda a, b: a - b).alias("counts")))))
    dealt = nodes.select(F.col("node").alias("shard"), F.posexplode("counts").alias("place", "taken"))
    before = Window.partitionBy("place").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn("start", F.coalesce(F.sum("taken").over(before), F.lit(0)))
            .join(ranked.select("part", "place"), "place").select("part", "shard", "start", "taken"))


def _part(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _order(id_column: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.lit("order"), id_column)


def _block(id_column: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.lit("block"), id_column), F.lit(BLOCKS))


def plan_mix(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS,
             shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """The mix of ``sizes`` (id, source, size), one row per source and block.

    Columns: part, block, source_size, target, ``shards`` (where the whole
    block goes, once per pass), ``cut_shard`` and ``cut``: there, the documents
    of the block whose order value is at most ``cut`` go once more, so that the
    source's taken words come within half a document of its target.
    """
    rows = sizes.select("source", _part(F.col("source")).alias("part"), "size",
                        _block(F.col("id"), seed).alias("block"), _order(F.col("id"), seed).alias("at"))
    blocks = rows.groupBy("part", "source", "block").agg(F.sum("size").alias("words"))
    targets = source_targets(blocks.groupBy("part", "source").agg(F.sum("words").alias("source_size")),
                             weights, most_repeats)

    shuffled = F.xxhash64(F.lit(seed), "part", "block")
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    ordered = F.sort_array(F.collect_list(F.struct(shuffled.alias("at"), "block", "words")))
    filled = (blocks.groupBy("part").agg(ordered.alias("blocks")).join(targets, "part")
              .withColumn("passes", passes)
              .withColumn("extra", F.col("target") - F.col("passes") * F.col("source_size")))
    empty = F.struct(F.col("extra").alias("gap"),
                     F.array().cast("array<struct<block:bigint,words:bigint,whole:boolean>>").alias("blocks"))

    def fill(state: Column, entry: Column) -> Column:
        fits = (entry.words <= state.gap) & (state.gap > 0)
        return F.struct((state.gap - F.when(fits, entry.words).otherwise(0)).alias("gap"), F.array_append(
            state.blocks, F.struct(entry.block.alias("block"), entry.words.alias("words"), fits.alias("whole")))
            .alias("blocks"))

    planned = (filled.withColumn("filled", F.aggregate("blocks", empty, fill))
               .select("part", "source_size", "target", "passes", "filled.gap", F.inline("filled.blocks")))
    nearest = F.row_number().over(Window.partitionBy("part", "whole")
                                  .orderBy(F.abs(F.col("words") - F.col("gap")), shuffled, "block"))
    planned = (planned.withColumn("partial", ~F.col("whole") & (F.col("gap") > 0) & (nearest == 1)))

    earlier = Window.partitionBy("part").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (rows.join(planned.where("partial").select("part", "block", "gap"), ["part", "block"])
            .withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
            .where(F.col("before") + F.col("size") / 2 <= F.col("gap"))
            .groupBy("part", "block").agg(F.max("at").alias("cut")))

    times = F.col("passes") + F.col("whole").cast("int")
    last = F.when(F.col("partial"), F.array(F.lit(0))).otherwise(F.array().cast("array<int>"))
    every = F.when(times > 0, F.sequence(F.lit(1), times)).otherwise(F.array().cast("array<int>"))
    taken = planned.select("part", "block", F.explode(F.concat(last, every)).alias("time"))
    turn = Window.partitionBy("part").orderBy(F.xxhash64(F.lit(seed), "part", "block", "time"), "block", "time")
    taken = taken.withColumn("turn", F.row_number().over(turn).cast("long"))
    dealt = (split_quotas(taken.groupBy("part").agg(F.count("*").alias("quota")), shards, seed)
             .where("taken > 0")
             .select("part", "shard", F.explode(F.sequence(F.col("start") + 1, F.col("start") + F.col("taken")))
                     .alias("turn")))
    placed = taken.join(dealt, ["part", "turn"]).groupBy("part", "block").agg(
        F.sort_array(F.collect_list(F.when(F.col("time") > 0, F.col("shard")))).alias("shards"),
        F.max(F.when(F.col("time") == 0, F.col("shard"))).alias("cut_shard"))
    return (planned.select("part", "block", "source_size", "target")
            .join(placed, ["part", "block"], "left").join(cuts, ["part", "block"], "left")
            .select("part", "block", "source_size", "target",
                    F.coalesce("shards", F.array().cast("array<long>")).alias("shards"), "cut_shard", "cut"))


def placements(docs: DataFrame, plan: DataFrame, id_column: str = "doc_id", source_column: str = "source",
               seed: int = 0) -> DataFrame:
    """Each row of ``docs`` as ``doc`` with source_size, target and the list of ``shards`` it goes to."""
    keyed = docs.select(F.struct("*").alias("doc"), _part(F.col(source_column)).alias("part"),
                        _block(F.col(id_column), seed).alias("block"), _order(F.col(id_column), seed).alias("at"))
    once_more = F.when(F.col("at") <= F.col("cut"), F.array("cut_shard")).otherwise(F.array().cast("array<long>"))
    return (keyed.join(plan, ["part", "block"])
            .select("doc", "source_size", "target", F.concat("shards", once_more).alias("shards"), "at"))


def document_sizes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   source_column: str = "source") -> DataFrame:
    """id, source and size in words (0 for null texts)."""
    return docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                       F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def mixed(docs: DataFrame, plan: DataFrame, id_column: str = "doc_id", source_column: str = "source",
          seed: int = 0, place_column: str | None = None) -> DataFrame:
    """The mix itself: rows of ``docs``, once per time taken, shard by shard in random order.

    Ids may repeat or be null; such rows go where their id's hash says.  An
    empty table gives an empty mix.  Tables do not keep the order of their rows:
    ``place_column`` names a column to add that holds it, as struct of the
    ``shard`` and the sort value ``at`` in it.
    """
    place = F.struct(F.col("shard").cast("int").alias("shard"), F.xxhash64("at", "copy", "shard").alias("at"))
    return (placements(docs, plan, id_column, source_column, seed)
            .select("doc", "at", F.posexplode("shards").alias("copy", "shard"))
            .select("doc", "shard", place.alias("place"))
            .repartition("shard")
            .sortWithinPartitions("place")
            .select("doc.*", *([] if place_column is None else [F.col("place").alias(place_column)])))
