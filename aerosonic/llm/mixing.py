"""Mixing sources to target weights with a splitting tree over output shards.

Each source's documents are dealt by hash into blocks of about equal size, in
random order.  How many blocks of each source a shard receives is drawn by
splitting the exact quotas in two again and again, each time from the
multivariate hypergeometric distribution, so every shard is an unbiased sample
of the whole mix.  A shard then draws its own blocks and shuffles their documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosonic.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """One row per source: ``source``, ``source_no``, ``source_size`` and ``target``.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, null last,
    take the weights in turn.  Together they aim at ``share`` times all sizes; a
    target stops at ``most`` times its source's size and the excess goes to the
    others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    totals = totals.withColumn("source_no", number)
    totals = materialize(totals.withColumn("weight", cycle[F.col("source_no") % len(weights)]), "sources")
    everything = totals.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        # The level is the target per unit of weight; sources it lifts over their limit keep the limit.
        full = most * F.col("source_size") <= F.col("weight") * level
        row = totals.agg(
            F.sum(F.when(full, most * F.col("source_size")).otherwise(0.0)).alias("fixed"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("free"),
        ).first()
        if not row.free:
            break
        raised = (share * everything - row.fixed) / row.free
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    target = F.least(most * F.col("source_size"), F.col("weight") * level)
    return totals.select("source", "source_no", "source_size", target.cast("double").alias("target"))


def mixing_plan(
    documents: DataFrame,
    id_column: str = "doc_id",
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 1 << 17,
    shard_words: int = 1 << 22,
    seed: int = 0,
) -> DataFrame:
    """One row per distinct (id, source, size) of ``documents``.

    Columns: ``id``, ``source``, ``size`` (words of the text; null: 0), ``rows``
    (documents sharing the three), ``source_size``, ``target`` and ``places``, an
    array with the ``shard`` and shuffled ``position`` of every copy the mix
    takes.  A source is taken whole as often as its target allows, then once
    more in random order up to the document nearest the target.  Documents
    without words are never taken.  The plan depends on the rows and ``seed`` alone.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = documents.select(F.col(id_column).alias("id"), "source", words.alias("size"))
    rows = materialize(rows.groupBy("id", "source", "size").agg(F.count("*").alias("rows")), "sizes")
    sources = source_targets(rows.select("source", (F.col("size") * F.col("rows")).alias("size")), weights, share, most)
    sources = sources.withColumnsRenamed({"source": "name"})
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)) + 1e-9)
    sources = sources.withColumn("passes", passes).withColumn("rest", F.col("target") - passes * F.col("source_size"))
    sources = materialize(
        sources.withColumn("blocks", F.greatest(F.ceil(F.col("source_size") / block_words), F.lit(1))), "quotas"
    )
    draw = F.xxhash64(F.lit(seed), "id", "size")
    dealt = rows.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    dealt = dealt.withColumn("block", F.pmod(draw, F.col("blocks"))).withColumn("draw", F.xxhash64(F.lit(seed + 1), "id", "size"))
    weight = F.col("size") * F.col("rows")

    order = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed), "source_no", "block"), "block")
    blocks = dealt.groupBy("source_no", "block", "blocks", "passes", "rest").agg(F.sum(weight).alias("words"))
    blocks = blocks.withColumn("rank", F.row_number().over(order) - 1)
    blocks = materialize(blocks.withColumn("before", F.sum("words").over(order) - F.col("words")), "blocks")
    turns = F.col("passes") + (F.col("before") < F.col("rest")).cast("long")
    drawn = blocks.where(turns > 0).select("source_no", "block", "rank", F.explode(F.sequence(F.lit(0), turns - 1)).alias("turn"))
    # Ranks run through every full pass over the blocks, then through the last, partial one.
    drawn = drawn.join(blocks.groupBy("source_no").agg(F.count("*").alias("held")), "source_no")
    drawn = drawn.withColumn("rank", F.col("turn") * F.col("held") + F.col("rank"))
    shards = _shard_of_rank(drawn, sources, shard_words, seed)
    placed = drawn.join(shards, ["source_no", "rank"]).groupBy("source_no", "block")
    placed = placed.agg(F.sort_array(F.collect_list(F.struct("turn", "shard"))).alias("turns"))
    placed = blocks.select("source_no", "block", "before").join(placed, ["source_no", "block"], "left")

    inside = Window.partitionBy("source_no", "block").orderBy("draw", "id", "size")
    chosen = dealt.withColumn("ahead", F.sum(weight).over(inside) - weight).join(placed, ["source_no", "block"])
    again = F.col("before") + F.col("ahead") + weight / 2 <= F.col("rest")
    taken = F.filter("turns", lambda t: (F.col("size") > 0) & ((t["turn"] < F.col("passes")) | again))
    places = F.transform(
        F.coalesce(taken, F.array()),
        lambda t: F.struct(t["shard"].alias("shard"), F.xxhash64(F.lit(seed), "id", t["turn"]).alias("position")),
    )
    return chosen.select("id", "source", "size", "rows", "source_size", "target", places.alias("places"))


def _log_factorial(x: Column) -> Column:
    """Stirling's series; exact to 1e-3 at one and far better beyond."""
    y = F.greatest(x.cast("double"), F.lit(1.0))
    return F.when(x < 2, 0.0).otherwise(y * F.log(y) - y + F.log(2 * math.pi * y) / 2 + 1 / (12 * y) - 1 / (360 * y * y * y))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _hypergeometric(total: Column, marked: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``drawn`` items out of ``total`` are among the ``marked``, for a uniform number.

    Inverts the distribution over eight standard deviations around its mean.
    """
    n = F.greatest(total, F.lit(1)).cast("double")
    mean = drawn * marked / n
    spread = F.ceil(8 * F.sqrt(mean * (1 - marked / n) * (total - drawn) / n) + 2)
    low = F.greatest(F.lit(0), drawn + marked - total, F.floor(mean - spread)).cast("long")
    high = F.least(drawn, marked, F.ceil(mean + spread)).cast("long")
    centre = F.least(F.greatest(F.round(mean).cast("long"), low), high)

    def log_weight(x: Column) -> Column:
        return -(_log_factorial(x) + _log_factorial(marked - x) + _log_factorial(drawn - x) + _log_factorial(total - marked - drawn + x))

    def chosen(r: Column) -> Column:
        weights = F.transform(F.sequence(r["low"], r["high"]), lambda x: F.exp(log_weight(x) - r["peak"]))
        return _bound(weights, lambda w: F.least(r["low"] + below(w), r["high"]))

    def below(weights: Column) -> Column:
        level = uniform * F.aggregate(weights, F.lit(0.0), lambda a, w: a + w)
        start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("below"))

        def step(a: Column, w: Column, limit: Column) -> Column:
            passed = a["sum"] + w
            return F.struct(passed.alias("sum"), (a["below"] + (passed <= limit).cast("long")).alias("below"))

        return _bound(level, lambda limit: F.aggregate(weights, start, lambda a, w: step(a, w, limit))["below"])

    return _bound(F.struct(low.alias("low"), high.alias("high"), log_weight(centre).alias("peak")), chosen)


def _shard_of_rank(drawn: DataFrame, sources: DataFrame, shard_words: int, seed: int) -> DataFrame:
    """The shard of every drawn block: (``source_no``, ``rank``, ``shard``)."""
    total = sources.agg(F.sum("target")).first()[0] or 0
    shards = max(1, math.ceil(total / shard_words))
    quotas = drawn.groupBy("source_no").agg(F.count("*").alias("quota"))
    node = quotas.agg(F.sort_array(F.collect_list(F.struct("source_no", "quota"))).alias("quotas"))
    node = node.select(F.lit(0).alias("first"), F.lit(shards).alias("width"), "quotas")
    for depth in range(math.ceil(math.log2(shards))):
        drawn_left = node.withColumn("left_width", F.ceil(F.col("width") / 2).cast("int")).withColumn("left", _left_quotas(depth, seed))
        node = materialize(drawn_left.select(F.explode(_halves()).alias("half")).select("half.*"), "splits")
    shares = node.select(F.col("first").alias("shard"), F.explode("quotas").alias("q")).select("shard", "q.*")
    order = Window.partitionBy("source_no").orderBy("shard")
    upto = shares.withColumn("upto", F.sum("quota").over(order)).where("quota > 0")
    ranks = F.explode(F.sequence(F.col("upto") - F.col("quota"), F.col("upto") - 1))
    return upto.select("source_no", "shard", ranks.alias("rank"))


def _left_quotas(depth: int, seed: int) -> Column:
    """How many blocks of every source the left half of a node's shards receives."""
    count = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q["quota"])
    room = F.round(count * F.col("left_width") / F.col("width")).cast("long")
    none = F.array().cast("array<struct<source_no:int,quota:bigint>>")
    start = F.struct(count.alias("total"), room.alias("room"), none.alias("left"))

    def step(a: Column, q: Column) -> Column:
        uniform = F.pmod(F.xxhash64(F.lit(seed), F.lit(depth), F.col("first"), q["source_no"]), F.lit(1 << 40)) / float(1 << 40)

        def drawn(share: Column) -> Column:
            own = F.struct(q["source_no"].alias("source_no"), share.alias("quota"))
            left = F.concat(a["left"], F.array(own))
            return F.struct((a["total"] - q["quota"]).alias("total"), (a["room"] - share).alias("room"), left.alias("left"))

        return _bound(_hypergeometric(a["total"], q["quota"], a["room"], uniform), drawn)

    return F.aggregate("quotas", start, step)["left"]


def _halves() -> Column:
    """A node's shards cut in two, each half with its exact quota of every source's blocks."""
    right = F.zip_with(
        "quotas", "left", lambda q, x: F.struct(q["source_no"].alias("source_no"), (q["quota"] - x["quota"]).alias("quota"))
    )
    one = F.struct("first", F.col("left_width").alias("width"), F.col("left").alias("quotas"))
    other = F.struct(
        (F.col("first") + F.col("left_width")).alias("first"),
        (F.col("width") - F.col("left_width")).alias("width"),
        right.alias("quotas"),
    )
    return F.when(F.col("width") > 1, F.array(one, other)).otherwise(F.array(F.struct("first", "width", "quotas")))


def mix_sources(documents: DataFrame, plan: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The mix itself: a row for every copy taken, with its ``mix_shard``, shuffled within the shard."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    plan = plan.where(F.size("places") > 0).select(
        F.col("id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), "places"
    )
    same = documents[id_column].eqNullSafe(plan["_id"]) & documents["source"].eqNullSafe(plan["_source"])
    copies = documents.join(plan, same & (words == plan["_size"])).withColumn("_place", F.explode("places"))
    columns = [documents[c] for c in documents.columns]
    placed = copies.select(*columns, F.col("_place.shard").alias("mix_shard"), F.col("_place.position").alias("mix_position"))
    return placed.repartition("mix_shard").sortWithinPartitions("mix_shard", "mix_position")
