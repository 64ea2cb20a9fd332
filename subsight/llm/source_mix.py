"""Mixing sources to target weights under a token budget.

Documents are the leaves' content of a tree, for example domain, language,
source. The budget runs down the tree: the children of a node share its budget by
their weights, and a child gets no more than it can give in the allowed number of
epochs. What a child can't use goes to its siblings; since a node is never given
more than its children hold together, a shortage reaches an ancestor's siblings
only when its own siblings are used up.

Within a leaf every epoch has its own seeded order. Whole epochs are taken first,
then the beginning of the next one as far as the budget reaches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subsight.session import checkpoint_root

UNKNOWN = "unknown"
#: Leaves up to this number are sent to all executors (some 100 bytes each).
BROADCAST_LEAVES = 100_000
#: A leaf's order is cut in 2**10 ranges; only the range where its budget ends is sorted.
RANGE_BITS = 10


def word_count(text: Column) -> Column:
    """White-space separated words; at least one, also for a null text."""
    return F.greatest(F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)), F.lit(1)).cast("long")


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    found = F.lit(1.0)
    for value, given in weights.get(level, {}).items():
        found = F.when(F.col(level) == str(value), float(given)).otherwise(found)
    return found


def budget_for_all(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]]) -> float:
    """The smallest budget that gives each leaf its ``words`` at least once.
    leaves: as for ``leaf_budgets``, with ``words``."""
    for level in levels:
        leaves = leaves.where(_weight(level, weights) > 0)
    nodes = leaves.select(*levels, "capacity", F.col("words").alias("need"))
    for depth in reversed(range(len(levels))):
        above, weight = levels[:depth], _weight(levels[depth], weights)
        unit = F.max(F.col("need") / weight).over(Window.partitionBy(*above))
        nodes = (nodes.withColumn("need", F.least("capacity", weight * unit)).groupBy(*above)
                 .agg(F.sum("capacity").alias("capacity"), F.sum("need").alias("need")))
    return nodes.first()["need"] or 0.0


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: float) -> DataFrame:
    """leaves: one row per leaf with ``capacity``, the most that it can give.
    Adds ``budget``. A value that ``weights`` doesn't list for its level weighs 1."""
    weight = lambda level: _weight(level, weights)
    parents = None
    for level in levels:
        leaves = leaves.where(weight(level) > 0)  # what is left out must not count as its parents' capacity
    for depth, level in enumerate(levels):
        above, own = levels[:depth], levels[:depth + 1]
        nodes = leaves.groupBy(*own).agg(F.sum("capacity").alias("capacity")).withColumn("weight", weight(level))
        nodes = nodes.join(parents, above) if above else nodes.withColumn("budget", F.lit(float(total)))
        siblings = Window.partitionBy(*above)
        filled = siblings.orderBy(F.col("capacity") / F.col("weight"), level)
        before = F.coalesce(F.sum("capacity").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
        # What a unit of weight gets if exactly the siblings before this one are exhausted; the true case gives the most.
        nodes = nodes.withColumn("unit", (F.col("budget") - before) / rest).withColumn("unit", F.max("unit").over(siblings))
        parents = nodes.select(*own, F.least("capacity", F.col("weight") * F.col("unit")).alias("budget"))
    return parents


def mix_sources(docs: DataFrame, doc_id: str, text: str, levels: dict[str, Column],
                weights: dict[str, dict[str, float]], total_share: float | None = 1.0, epochs: int = 1, seed: int = 0) -> DataFrame:
    """The documents of the mix with all their columns and ``repeats``, how often
    each is taken (1 to ``epochs``).

    levels: the tree from its top, as names and expressions over ``docs``; nulls
    count as "unknown". weights: for each level the weight of its values among
    siblings; unlisted ones weigh 1, and 0 leaves a value out. The budget is
    ``total_share`` of all words of ``docs``; None gives the smallest budget by
    which each document that isn't left out is taken at least once. A leaf's words stay within its
    budget and miss it by less than one document. Null and empty texts count one
    word. Rows that are equal in id and text are taken or left together."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    names = list(levels)
    keys = [F.coalesce(levels[name].cast("string"), F.lit(UNKNOWN)).alias(name) for name in names]
    row_key = F.xxhash64(F.col(doc_id), F.col(text))
    slim = docs.select(*keys, row_key.alias("row_key"), word_count(F.col(text)).alias("words")).checkpoint()
    leaves = slim.groupBy(*names).agg(F.sum("words").cast("double").alias("words")).withColumn("capacity", F.col("words") * epochs)
    if total_share is None:
        total = budget_for_all(leaves, names, weights)
    else:
        total = total_share * (leaves.agg(F.sum("words")).first()[0] or 0)
    budgets = (leaf_budgets(leaves, names, weights, total).join(leaves, names)
               .withColumn("full", F.floor(F.col("budget") / F.col("words") + 1e-9).cast("int"))
               .withColumn("open", F.col("budget") - F.col("full") * F.col("words")).select(*names, "full", "open").checkpoint())
    few = budgets.count() <= BROADCAST_LEAVES
    on_all = F.broadcast if few else lambda df: df
    place = lambda epoch, key: F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, key), 1)

    drawn = slim.join(on_all(budgets.where("open >= 1")), names).select(*names, "open", "words", place(F.col("full"), F.col("row_key")).alias("place"))
    drawn = drawn.withColumn("range", F.shiftright("place", 63 - RANGE_BITS))
    ranges = drawn.groupBy(*names, "range").agg(F.sum("words").alias("words"), F.max("open").alias("open"))
    up_to = F.sum("words").over(Window.partitionBy(*names).orderBy("range"))
    ends = (ranges.withColumn("before", up_to - F.col("words"))
            .where((F.col("before") <= F.col("open")) & (F.col("before") + F.col("words") > F.col("open")))
            .select(*names, "range", "before"))
    at_end = drawn.join(on_all(ends), [*names, "range"])
    so_far = F.col("before") + F.sum("words").over(Window.partitionBy(*names).orderBy("place"))
    cuts = (at_end.withColumn("inside", so_far <= F.col("open")).groupBy(*names)
            .agg(F.coalesce(F.max(F.when(F.col("inside"), F.col("place"))),
                            F.shiftleft(F.max("range").cast("long"), 63 - RANGE_BITS) - 1).alias("cut")))
    plan = budgets.join(cuts, names, "left").select(F.struct(*names).alias("_leaf"), "full", "cut").checkpoint()

    kept = [c for c in docs.columns if c != "repeats"]
    partly = F.coalesce(place(F.col("_plan.full"), row_key) <= F.col("_plan.cut"), F.lit(False)).cast("int")
    return (docs.withColumn("_leaf", F.struct(*keys))
            .join(on_all(plan.select("_leaf", F.struct("full", "cut").alias("_plan"))), "_leaf")
            .withColumn("repeats", F.col("_plan.full") + partly).where("repeats > 0").select(*kept, "repeats"))
