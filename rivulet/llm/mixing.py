"""Mix sources to target weights over a tree of domains, languages and sources.

Each node passes its token budget to its children by weight.  A child that
cannot fill its share leaves the shortage to its siblings; only when a whole
subtree is short does the next level up share out the rest.  Every leaf then
takes the first tokens of its documents in a seeded order, epoch by epoch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import new_run_dir

BINS = 1 << 12


def word_count(text: Column) -> Column:
    """Tokens of a text, counted as words; at least one per document."""
    return F.greatest(F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(1)).cast("long")


def _share(parents: DataFrame, nodes: DataFrame, above: Sequence[str]) -> DataFrame:
    """Split each parent's ``budget`` among its child ``nodes`` by weight,
    none above its ``capacity``.

    Children are filled in order of capacity per weight: one is full when its
    capacity lies below the level that the rest could reach with what is left.
    """
    order = Window.partitionBy(*above).orderBy(F.col("capacity") / F.col("weight"), "name")
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy(*above)
    filled = nodes.join(parents, list(above)).withColumns({
        "used": F.coalesce(F.sum("capacity").over(before), F.lit(0)), "open": F.sum("weight").over(rest),
    }).withColumn("full", F.col("capacity") / F.col("weight") * F.col("open") + F.col("used") <= F.col("budget"))
    level = (F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(all_rows), F.lit(0))) / F.sum(
        F.when(~F.col("full"), F.col("weight"))).over(all_rows)
    return filled.withColumn("share", F.when(F.col("full"), F.col("capacity")).otherwise(
        F.least("capacity", F.floor(F.col("weight") * level)))).select(
        *above, "name", F.col("share").cast("long").alias("budget"))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                 total_tokens: Column, max_epochs: int) -> DataFrame:
    """``budget`` in tokens of every leaf of the tree.

    ``leaves`` holds the level columns and ``tokens``.  A value without a
    weight in its level's table weighs 1.  ``total_tokens`` is computed from
    ``tokens``, the sum over all leaves.
    """
    leaves = leaves.withColumn("root", F.lit(0))
    budgets = leaves.groupBy("root").agg(F.sum("tokens").alias("tokens")).select(
        "root", F.least(total_tokens.cast("long"), F.col("tokens") * max_epochs).alias("budget"))
    above = ["root"]
    for level in levels:
        given = F.create_map(*[F.lit(x) for pair in weights.get(level, {"": 1.0}).items() for x in pair])
        nodes = leaves.groupBy(*above, F.col(level).alias("name")).agg(
            (F.sum("tokens") * max_epochs).alias("capacity")).withColumn(
            "weight", F.coalesce(F.try_element_at(given, F.col("name")), F.lit(1.0)))
        budgets = _share(budgets, nodes, above).withColumnRenamed("name", level)
        above.append(level)
    return budgets.drop("root")


def mix_sources(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
                total_tokens: Column, max_epochs: int = 1, seed: int = 0, tokens: Column | None = None,
                id_col: str = "doc_id") -> DataFrame:
    """The chosen documents: the id, the level columns, ``tokens`` and
    ``epoch`` (from 0), one row per time a document is used.

    ``levels`` names the tree's levels from the top and gives each one's
    value per document; null values form a node named by the empty text.
    Weights must be positive.  Each leaf takes whole epochs while its budget
    holds them, then the documents of the next epoch's order that fit before
    the budget is used up.  An empty table gives an empty result; rows that
    repeat an id are drawn together, and other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "mixing")
    names = list(levels)
    tokens = word_count(F.col("text")) if tokens is None else tokens
    docs.select(
        F.col(id_col).alias("id"), *[F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in levels.items()],
        tokens.alias("tokens"),
    ).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    leaves = rows.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    leaf_budgets(leaves, names, weights, total_tokens, max_epochs).join(leaves, names).select(
        *names, F.floor(F.col("budget") / F.col("tokens")).cast("int").alias("epochs"),
        (F.col("budget") % F.col("tokens")).alias("rest")).write.parquet(f"{folder}/budgets")
    budgets = spark.read.parquet(f"{folder}/budgets")

    # The next epoch's order, in bins of hash values: whole bins are taken or
    # left, and only the bin where a leaf's budget ends is looked at by row.
    drawn = rows.join(budgets, names).withColumn("place", F.xxhash64("id", F.lit(seed), "epochs")).withColumn(
        "bin", F.pmod("place", F.lit(BINS)))
    bins = drawn.groupBy(*names, "bin").agg(F.sum("tokens").alias("in_bin"))
    running = Window.partitionBy(*names).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("before", F.coalesce(F.sum("in_bin").over(running), F.lit(0)))
    cuts = bins.join(budgets, names).where("before <= rest and before + in_bin > rest").select(
        *names, F.col("bin").alias("cut"), (F.col("rest") - F.col("before")).alias("left"))
    placed = drawn.join(cuts, names)
    inside = Window.partitionBy(*names).orderBy("place", "id").rowsBetween(Window.unboundedPreceding, 0)
    ends = placed.where("bin = cut").withColumn("taken", F.sum("tokens").over(inside)).withColumn(
        "extra", (F.col("taken") <= F.col("left")).cast("int"))
    others = placed.where("bin != cut").withColumn("extra", (F.col("bin") < F.col("cut")).cast("int"))
    chosen = ends.drop("taken").unionByName(others).withColumn("times", F.col("epochs") + F.col("extra"))
    return chosen.where("times > 0").select(
        F.col("id").alias(id_col), *names, "tokens", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch"))
