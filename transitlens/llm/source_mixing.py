"""Mixing sources to target weights by budgets over a tree of domains, languages and sources.

The token budget flows from the root to the leaves by weight.  A node that has
too few tokens for its share passes the shortage to its siblings, and only when
they are exhausted to its parent's siblings.  Each leaf then takes a prefix of
its documents in a seeded order, in as many epochs as its budget needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.llm.running_totals import running_totals
from transitlens.llm.work_tables import WorkFolder, with_address


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def node_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: float,
                 epochs: int) -> DataFrame:
    """Budgets in tokens for the ``leaves`` (levels, tokens): columns levels, tokens, budget.

    ``weights`` gives names' weights for each level; others have 1, and a node of
    weight 0 or less has no budget.  A parent's budget fills its children like
    vessels: each gets the same level times its weight, up to its room.  The
    level is the greatest of those that result from filling children one by one
    by rising room for their weight.
    """
    room = leaves.withColumn("room", F.col("tokens") * F.lit(float(epochs)))
    for depth, level in enumerate(levels):
        given = weights.get(level)
        if given:
            known = F.create_map(*[F.lit(x) for pair in given.items() for x in pair])
            weight = F.coalesce(F.try_element_at(known, F.col(level).cast("string")), F.lit(1.0))
        else:
            weight = F.lit(1.0)
        room = room.withColumn(f"weight{depth}", weight.cast("double")).where(F.col(f"weight{depth}") > 0)
    parents = None
    for depth in range(len(levels)):
        above, key = levels[:depth], levels[: depth + 1]
        nodes = room.groupBy(*key).agg(F.sum("room").alias("room"), F.max(f"weight{depth}").alias("weight"))
        if parents is None:
            nodes = nodes.withColumn("parent_budget", F.lit(float(total)))
        else:
            named = parents.select(*[F.col(c).alias(f"{c}_") for c in above], F.col("budget").alias("parent_budget"))
            nodes = nodes.join(named, [F.equal_null(F.col(c), F.col(f"{c}_")) for c in above]).drop(*[f"{c}_" for c in above])
        siblings = Window.partitionBy(*above)
        order = siblings.orderBy(F.col("room") / F.col("weight"), levels[depth])
        filled = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        heavy = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        parents = (
            nodes.withColumn("level", (F.col("parent_budget") - filled) / heavy)
            .withColumn("budget", F.least("room", F.greatest(F.lit(0.0), F.max("level").over(siblings)) * F.col("weight")))
            .select(*key, "budget")
        )
    named = parents.select(*[F.col(c).alias(f"{c}_") for c in levels], "budget")
    return leaves.join(named, [F.equal_null(F.col(c), F.col(f"{c}_")) for c in levels], "left").select(
        *levels, "tokens", F.coalesce("budget", F.lit(0.0)).alias("budget"))


def copies(docs: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], *, share: float, epochs: int,
           seed: int, work: WorkFolder) -> DataFrame:
    """``address, doc_id``, the levels, ``tokens`` and ``copies`` (0 to ``epochs``) for every row of ``docs``.

    The budget is ``share`` of all tokens (words).  A leaf takes all its rows in
    its first epochs, and in the last one those that start before its budget
    ends, in an order that hangs on ``seed``, the epoch, and each row's id and
    text, not on where the rows are stored.  Null names of a level form a node of
    their own; rows without words go with full epochs.
    """
    # A leaf is named by all its levels; the name is never null.
    rows = work.save("mix-rows", docs.select(
        "address", "doc_id", *levels, word_count(docs["text"]).alias("tokens"), F.xxhash64(docs["text"]).alias("content"),
        F.to_json(F.struct(*levels), {"ignoreNullFields": "false"}).alias("leaf")))
    leaves = work.save("leaves", rows.groupBy(*levels, "leaf").agg(F.sum("tokens").alias("tokens")))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    spent = node_budgets(leaves.drop("leaf"), levels, weights, share * total, epochs)
    plan = work.save("budgets", spent.select(
        F.to_json(F.struct(*levels), {"ignoreNullFields": "false"}).alias("leaf"), "budget",
        F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(F.lit(epochs)).alias("whole"),
        F.col("tokens").alias("leaf_tokens")))
    ordered = work.save("ordered", rows.join(plan, "leaf").select(
        *rows.columns, "whole", (F.col("budget") - F.col("whole") * F.col("leaf_tokens")).alias("rest"),
        F.xxhash64(F.lit(seed), "whole", "doc_id", "content").alias("order")))
    return running_totals(ordered, "leaf", "order", ["tokens"], work, "leaf-ranges").select(
        "address", "doc_id", *levels, "tokens",
        (F.col("whole") + (F.col("tokens_before") < F.col("rest")).cast("int")).cast("int").alias("copies"))


def mixing_plan(docs: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], share: float = 1.0,
                epochs: int = 4, seed: int = 0) -> DataFrame:
    """How often each row of ``docs`` enters the mix: doc_id, levels, tokens, copies.  Dropped rows have 0 copies."""
    work = WorkFolder(docs.sparkSession, "mixing")
    placed = with_address(docs, ["doc_id", "text", *levels], work)
    return copies(placed, levels, weights, share=share, epochs=epochs, seed=seed, work=work).drop("address")


def mixed(docs: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], share: float = 1.0, epochs: int = 4,
          seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that enter the mix, each as often as it does."""
    work = WorkFolder(docs.sparkSession, "mix")
    placed = with_address(docs, ["doc_id", "text", *levels], work)
    plan = copies(placed, levels, weights, share=share, epochs=epochs, seed=seed, work=work)
    taken = work.save("taken", plan.where("copies > 0").select("address", F.sequence(F.lit(1), "copies").alias("epochs")))
    joined = placed.select("doc", "address").join(taken.hint("merge"), "address")
    return joined.select("doc", F.explode("epochs").alias("epoch")).select("doc.*")
