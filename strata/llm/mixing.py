"""Mixing document sources to target weights, with Spark expressions.

Documents are the leaves' content in a tree, such as domain, language, source. A token budget is handed down from the root: every node
shares its budget among its children by weight, but none gets more than its documents hold in the allowed number of epochs. What
a short child can't take goes to its siblings first; only what a whole branch can't take was never given to it, and went to the
branches beside it. A leaf's budget is then whole epochs of its documents and, from one more epoch, the documents that come first in
a seeded order as long as their tokens fit.

Tokens are words separated by white space unless a column with counts, or a function that counts them, is given. Null tree values form a branch of their own, nodes without a given weight weigh
1, and documents without tokens follow their place in the order. Rows with one key are taken together. Other columns pass unchanged; an input column called epoch is replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.components import stored

SLICES = 256
SLICE_ROWS = 10_000  # a larger slice is cut again


def _place(seed: int, epoch: Column, key: Column) -> Column:
    """A document's place in an epoch's order, from 0 to 2^62."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch.cast("bigint"), key), 2)


def _shared_out(nodes: DataFrame, path: list[str], weights: Mapping[tuple[str, ...], float]) -> DataFrame:
    """Add `budget` to the nodes of one level, from their parents' `parent_budget`, by weight and up to `capacity`."""
    given = [(k, float(w)) for k, w in weights.items() if len(k) == len(path)]
    weight = F.lit(1.0)
    for values, value in given:
        same = F.lit(True)
        for column, name in zip(path, values, strict=True):
            same = same & ((F.col(column) == name) if name != "*" else F.lit(True))
        weight = F.when(same, F.lit(value)).otherwise(weight)
    nodes = nodes.withColumn("weight", weight)
    siblings = Window.partitionBy(*path[:-1]) if path[:-1] else Window.partitionBy(F.lit(0))
    order = siblings.orderBy((F.col("capacity") / F.nullif("weight", F.lit(0.0))).asc_nulls_last(), F.col(path[-1]))
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    # in the order of capacity by weight, a node is full if its share of what is left exceeds its capacity
    nodes = nodes.withColumn("full", (F.col("weight") > 0) & (F.col("capacity") * left <= F.col("weight") * (F.col("parent_budget") - before)))
    taken = F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(siblings), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings)
    part = F.coalesce(F.col("weight") * (F.col("parent_budget") - taken) / F.nullif(open_weight, F.lit(0.0)), F.lit(0.0))
    return nodes.withColumn("budget", F.when(F.col("full"), F.col("capacity")).otherwise(F.greatest(F.lit(0.0), F.least(part, F.col("capacity"))))).drop("weight", "full")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: Mapping[tuple[str, ...], float], total: float | None, max_epochs: int) -> DataFrame:
    """Leaves (the level columns and `tokens`) with the token budget of each. A total of None stands for all tokens there are."""
    leaves = leaves.withColumn("capacity", F.col("tokens") * F.lit(float(max_epochs)))
    root = leaves.agg(F.sum("tokens").cast("double").alias("tokens"), F.sum("capacity").alias("capacity"))
    above = root.select(F.least(F.lit(total).cast("double") if total is not None else F.col("tokens"), F.col("capacity")).alias("parent_budget"))
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.join(above, path[:-1]) if depth > 1 else nodes.join(above)  # one row
        above = _shared_out(nodes, path, weights).select(*path, F.col("budget").alias("parent_budget"))
    return leaves.select(*levels, "tokens").join(above.withColumnRenamed("parent_budget", "budget"), levels)


def _last_places(ordered: DataFrame, names: list[str]) -> DataFrame:
    """Where each leaf's budget for its last epoch (`rest`) ends in the order of places: the first place, `stop`, that doesn't fit.

    Sums over slices of the order lead to the slice where the budget ends. It is cut again while it is large, and only its
    rows are put in order."""
    cut = ordered.select(*names, F.lit(0).cast("bigint").alias("low"), F.lit(0).cast("bigint").alias("before")).distinct()
    width = 2**62
    while True:
        width //= SLICES
        inside = ordered.join(cut, names).where((F.col("place") >= F.col("low")) & (F.col("place") - F.col("low") < width * SLICES))
        inside = inside.withColumn("low", F.col("low") + F.floor((F.col("place") - F.col("low")) / width) * width)
        so_far = Window.partitionBy(*names).orderBy("low")
        slices = inside.groupBy(*names, "low", "rest", "before").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
        slices = slices.withColumn("end", F.col("before") + F.sum("tokens").over(so_far))
        last = slices.where("end > rest").groupBy(*names).agg(F.min(F.struct("low", (F.col("end") - F.col("tokens")).alias("before"), "rows")).alias("last"))
        cut = stored(last.select(*names, "last.*"), "slices")
        if width < SLICES or (cut.agg(F.max("rows")).first()[0] or 0) <= SLICE_ROWS:
            break
        cut = cut.drop("rows")
    in_order = Window.partitionBy(*names).orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    edge = ordered.join(cut, names).where((F.col("place") >= F.col("low")) & (F.col("place") - F.col("low") < width))
    edge = edge.withColumn("end", F.col("before") + F.sum("tokens").over(in_order))
    return edge.where("end > rest").groupBy(*names).agg(F.min("place").alias("stop"))


def mix_sources(
    df: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[tuple[str, ...], float],
    *,
    key: str = "doc_id",
    text: str = "text",
    tokens: str | Callable[[DataFrame], DataFrame] | None = None,
    total: float | None = None,
    max_epochs: int = 4,
    seed: int = 1,
) -> DataFrame:
    """The documents of the mix, one row for each epoch (from 1) that holds them; the input's columns and `epoch`.

    `levels` names the tree's levels from the top with their expressions; `weights` gives the weight among siblings by path, with
    `*` for any value of a level. `tokens` names a column with each document's tokens, or is a function that replaces the text column of a
    table by their number in a column `tokens`."""
    names = [f"__{name}" for name in levels]
    placed = df.drop("epoch").withColumns({name: F.coalesce(value.cast("string"), F.lit("")) for name, value in zip(names, levels.values(), strict=True)})
    placed = placed.withColumn("__key", F.coalesce(F.col(f"`{key}`").cast("string"), F.lit("")))
    if callable(tokens):
        counted = tokens(placed.select(*names, "__key", F.col(f"`{text}`").alias("text")))
    else:
        words = F.size(F.array_remove(F.split(F.coalesce(F.col(f"`{text}`"), F.lit("")), r"[ \t-\r]+"), ""))
        counted = placed.select(*names, "__key", (F.coalesce(F.col(f"`{tokens}`"), F.lit(0)) if tokens else words).alias("tokens"))
    counted = stored(counted.select(*names, "__key", F.col("tokens").cast("bigint")), "tokens")
    leaves = counted.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    plan = leaf_budgets(leaves, names, weights, total, max_epochs)
    whole = F.floor(F.coalesce(F.col("budget") / F.nullif("tokens", F.lit(0)), F.lit(0.0)) + 1e-9)
    plan = stored(plan.select(*names, whole.alias("epochs"), (F.col("budget") - whole * F.col("tokens")).alias("rest")), "mix")
    edge = _last_places(counted.join(plan, names).withColumn("place", _place(seed, F.col("epochs"), F.col("__key"))), names)
    limits = plan.join(edge, names, "left").select(*names, F.col("epochs").alias("__epochs"), F.coalesce("stop", F.lit(2**62)).alias("__stop"), F.col("rest").alias("__rest"))
    limits = stored(limits, "mix")
    chosen = placed.join(limits, names)
    extra = (F.col("__rest") > 0) & (_place(seed, F.col("__epochs"), F.col("__key")) < F.col("__stop"))
    copies = (F.col("__epochs") + extra.cast("int")).cast("int")
    return chosen.where(copies > 0).withColumn("epoch", F.explode(F.sequence(F.lit(1), copies))).select(*(f"`{c}`" for c in df.columns if c != "epoch"), "epoch")
