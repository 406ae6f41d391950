"""Mixing sources to target weights by budgets that flow down a tree.

The tree's levels are columns, such as domain, language and source; its leaves hold documents. A
token budget is shared among the children of each node in proportion to their weights. A child that
cannot use its share (all its documents, repeated as often as allowed) takes what it can, and the
shortage goes to its siblings first; only what a whole branch cannot use reaches the branch's own
siblings. Each leaf fills its budget with whole passes over its documents and the beginning of one
more pass, in an order drawn from a seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardy.llm.staging import staged, unused

LEVELS = ("domain", "lang", "source")
MAX_EPOCHS = 4
#: A node without a target weight weighs its tokens to this power: between equal (0) and natural (1) shares.
SMOOTHING = 0.7
SEED = 42


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def _join(left: DataFrame, right: DataFrame, names: tuple[str, ...], how: str = "inner") -> DataFrame:
    """Joins on columns that may be null, keeping the left copy of them."""
    own = {c: unused(left, f"r_{c}") for c in names}
    right = right.withColumnsRenamed(own)
    on = F.lit(True)
    for c, r in own.items():
        on = on & left[c].eqNullSafe(right[r])
    return left.join(right, on, how).drop(*own.values())


def leaf_budgets(leaves: DataFrame, levels: tuple[str, ...] = LEVELS, budget: int | None = None,
                 max_epochs: int = MAX_EPOCHS, weights: dict[str, DataFrame] | None = None,
                 smoothing: float = SMOOTHING) -> DataFrame:
    """The level columns, ``tokens`` and ``budget`` (double) of each leaf.

    ``leaves`` has one row per leaf with its ``tokens``. ``budget`` defaults to all tokens there are.
    ``weights`` may give, by level, a table with that level's and all higher columns and a ``weight``.
    """
    whole = leaves.agg(F.sum("tokens")).first()[0] or 0 if budget is None else budget
    given = None
    for n, name in enumerate(levels):
        above, own = levels[:n], levels[:n + 1]
        nodes = leaves.groupBy(*own).agg(F.sum("tokens").alias("has"))
        nodes = _join(nodes, weights[name].select(*own, "weight"), own, "left") if weights and name in weights \
            else nodes.withColumn("weight", F.lit(None).cast("double"))
        nodes = nodes.select(*own, (F.col("has") * max_epochs).cast("double").alias("room"),
                             F.greatest(F.coalesce(F.col("weight").cast("double"), F.pow("has", F.lit(smoothing))), F.lit(0.0)).alias("weight"))
        nodes = nodes.withColumn("share", F.lit(float(whole))) if given is None else _join(nodes, given, above)
        # The children that are full soonest come first; the first that stays unfilled sets the rate of the rest.
        siblings = Window.partitionBy(*above)
        fullness = F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(F.lit(float("inf")))
        ranked = siblings.orderBy(fullness, *own)
        taken = F.coalesce(F.sum("room").over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        weight = F.sum("weight").over(ranked.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        nodes = nodes.withColumn("rate", F.when(weight > 0, F.greatest((F.col("share") - taken) / weight, F.lit(0.0))).otherwise(0.0))
        full = F.col("room") <= F.col("rate") * F.col("weight")
        rate = F.min_by("rate", F.when(~full, F.struct(fullness, *own))).over(siblings)
        given = nodes.select(*own, F.when(full, F.col("room")).otherwise(rate * F.col("weight")).alias("share"))
    return _join(leaves, given, levels).select(*levels, "tokens", F.col("share").alias("budget"))


def mixed(docs: DataFrame, levels: tuple[str, ...] = LEVELS, id_col: str = "doc_id", text_col: str = "text",
          budget: int | None = None, max_epochs: int = MAX_EPOCHS, weights: dict[str, DataFrame] | None = None,
          smoothing: float = SMOOTHING, seed: int = SEED, epoch_col: str = "epoch") -> DataFrame:
    """The chosen rows of ``docs``, once for every pass that takes them, numbered from 1 in ``epoch_col``.

    A leaf's last pass ends with the document that reaches its budget. Tokens are words; texts without
    any are free and come with every whole pass. Null levels are nodes like any other. Rows that share
    an id follow each other. An existing ``epoch_col`` is replaced.
    """
    docs = docs.drop(epoch_col)
    sized = staged(docs.select(*levels, F.col(id_col).alias("id"), word_count(F.col(text_col)).alias("tokens")))
    leaves = staged(sized.groupBy(*levels).agg(F.sum("tokens").alias("tokens")))
    plan = leaf_budgets(leaves, levels, budget, max_epochs, weights, smoothing)
    plan = staged(plan.select(
        *levels, F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(1).cast("int").alias("passes"),
        F.when(F.col("tokens") > 0, F.col("budget") % F.col("tokens")).otherwise(0.0).alias("rest")))

    # A pass is cut into slots by its order, so that only the slot where the budget ends is put in order.
    def place(of: Column, passes: Column) -> Column:
        return F.xxhash64(F.lit(seed), passes, of)

    def slot(order: Column) -> Column:
        return F.shiftrightunsigned(order, 48)

    order = place(F.col("id"), F.col("passes"))
    slots = _join(sized, plan, levels).groupBy(*levels, "rest", slot(order).alias("slot")).agg(F.sum("tokens").alias("tokens"))
    upto = F.sum("tokens").over(Window.partitionBy(*levels).orderBy("slot")) - F.col("tokens")
    ends = (slots.withColumn("before", upto).where("before < rest").groupBy(*levels)
            .agg(F.max("slot").alias("last"), F.max("before").alias("before")))
    names = {c: unused(docs, c) for c in ("passes", "rest", "last", "before", "place", "start")}
    plan = staged(_join(plan, ends, levels, "left")).withColumnsRenamed(names)
    passes, rest, last, before, at, start = (F.col(c) for c in names.values())
    found = _join(docs, plan, levels).withColumn(names["place"], place(F.col(id_col), passes))
    split = found.where(slot(at) == last)
    w = Window.partitionBy(*levels).orderBy(at, id_col).rowsBetween(Window.unboundedPreceding, -1)
    split = split.withColumn(names["start"], before + F.coalesce(F.sum(word_count(F.col(text_col))).over(w), F.lit(0)))
    whole = found.where(~F.coalesce(slot(at) == last, F.lit(False))).withColumn(
        names["start"], F.when(slot(at) < last, F.lit(0)).cast("long"))
    times = passes + F.coalesce(start < rest, F.lit(False)).cast("int")
    return (whole.unionByName(split).where(times > 0)
            .withColumn(epoch_col, F.explode(F.sequence(F.lit(1), times))).select(*docs.columns, epoch_col))
