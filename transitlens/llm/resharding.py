"""Moving documents between shards so that shards have equal sizes and the fewest bytes move."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.running_totals import running_totals
from transitlens.llm.work_tables import WorkFolder, with_address


def transfers(sizes: list[int], capacities: list[int]) -> list[tuple[int, int, int]]:
    """Transfers (from, to, bytes) of a minimum-cost flow from shard ``sizes`` to ``capacities``.

    Keeping a byte costs nothing and moving it costs one, wherever it goes.  So
    each shard keeps what it can, a lower bound for every flow, and what is over
    goes in order to the shards with room, which meets that bound.  Shards
    missing on one side have size or capacity 0; capacities must suffice.
    """
    if sum(capacities) < sum(sizes):
        raise ValueError("capacities are below the total size")
    n = max(len(sizes), len(capacities))
    excess = [s - c for s, c in zip(sizes + [0] * (n - len(sizes)), capacities + [0] * (n - len(capacities)), strict=True)]
    room = [(i, -e) for i, e in enumerate(excess) if e < 0]
    found, at = [], 0
    for source, over in ((i, e) for i, e in enumerate(excess) if e > 0):
        while over:
            target, free = room[at]
            moved = min(over, free)
            found.append((source, target, moved))
            over -= moved
            room[at] = (target, free - moved)
            at += moved == free
    return found


def equal_capacities(total: int, shards: int) -> list[int]:
    return [total // shards + (i < total % shards) for i in range(shards)]


def with_file_number(docs: DataFrame, work: WorkFolder) -> DataFrame:
    """``text``, ``doc`` and ``address`` of ``docs``, and ``old_shard``: the number of a row's file, in the order of the files' names."""
    placed = with_address(docs, ["text"], work)
    # One name for each file, from Spark's own listing.
    names = sorted(r.file for r in placed.select("address.file").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(names)), "old_shard int, file string")
    return placed.join(F.broadcast(numbers), F.col("address.file") == F.col("file")).drop("file")


def new_shards(rows: DataFrame, shards: int, work: WorkFolder) -> list[tuple[int, int, int]]:
    """``(old shard, least order, new shard)`` of the stretches that rows of ``size``, ``old_shard`` and ``order`` are cut into."""
    # One number for each shard, not for each document.
    old = {r.old_shard: r.size for r in rows.groupBy("old_shard").agg(F.sum("size").alias("size")).collect()}
    sizes = [old.get(i, 0) for i in range(max(old, default=-1) + 1)]
    moves: dict[int, list[tuple[int, int]]] = {}
    for source, target, moved in transfers(sizes, equal_capacities(sum(sizes), shards)):
        moves.setdefault(source, []).append((target, moved))
    # For each old shard, the new shards along its line and where each one's stretch starts.
    stretches = []
    for shard, size in enumerate(sizes):
        kept = size - sum(m for _, m in moves.get(shard, []))
        parts = [(shard, kept)] * (kept > 0) + moves.get(shard, [])
        starts = [0, *accumulate(m for _, m in parts)]
        stretches += [(shard, start, start + m, target) for start, (target, m) in zip(starts, parts, strict=False)]
    # The plan has fewer rows than old and new shards together.
    plan = rows.sparkSession.createDataFrame(stretches, "old_shard int, starts long, ends long, shard int")
    stretch = plan.groupBy("old_shard").agg(F.sort_array(F.collect_list(F.struct("starts", "ends", "shard"))).alias("line"))
    lined = running_totals(rows, "old_shard", "order", ["size"], work, "old-ranges")
    middle = F.col("size_before") + F.floor(F.col("size") / 2)
    placed = lined.join(F.broadcast(stretch), "old_shard").select(
        "old_shard", "order", F.filter("line", lambda s: (s["starts"] <= middle) & (middle < s["ends"]))[0]["shard"].alias("shard"))
    return [tuple(r) for r in placed.groupBy("old_shard", "shard").agg(F.min("order").alias("least"))
            .select("old_shard", "least", "shard").collect()]


def reshard(docs: DataFrame, shards: int, old_shard: Column | None = None) -> DataFrame:
    """The rows of ``docs`` in ``shards`` shards of nearly equal bytes, each shard a Parquet file with all their columns.

    The files are written to the shared folder; the result reads them, and its
    ``inputFiles()`` names them.  Added columns are ``old_shard``, ``shard``,
    ``slot`` (a row's number in its shard's file, from 0), ``size`` (the text's
    UTF-8 bytes plus 8; a null text has none) and ``text_crc32``.

    ``old_shard`` numbers today's shards from 0; by default, each file is one, and
    a file that neither gives nor takes rows stays as it is.  Each shard's rows are
    lined up by hash; a shard keeps its head and gives its tail to others, so sizes
    miss their capacity by less than a row for each shard that gives to them.
    """
    work = WorkFolder(docs.sparkSession, "resharding")
    if old_shard is None:
        placed = with_file_number(docs, work)
    else:
        placed = with_address(docs.withColumn("old_shard", old_shard.cast("int")), ["text", "old_shard"], work)
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long")
    placed = placed.withColumn("order", F.xxhash64("address"))
    rows = work.save("sizes", placed.select("old_shard", "order", size.alias("size"), F.col("address.row").alias("row")))
    cuts = new_shards(rows, shards, work)
    staying: set[int] = set()
    if old_shard is None:
        # Where the input leaves out rows of a file, the file isn't the shard.
        whole = rows.groupBy("old_shard").agg(F.max("row").alias("last"), F.count(F.lit(1)).alias("n")).where("last = n - 1")
        staying = {r.old_shard for r in whole.collect()} - {s for old, _, new in cuts if old != new for s in (old, new)}
    lines = docs.sparkSession.createDataFrame(cuts, "old_shard int, least long, shard int").groupBy("old_shard").agg(
        F.sort_array(F.collect_list(F.struct("least", "shard"))).alias("line"))
    own = lambda *replaced: [F.col("doc")[c].alias(c) for c in docs.columns if c not in replaced]
    reached = F.filter("line", lambda s: s["least"] <= F.col("order"))
    moved = placed.where(~F.col("old_shard").isin(staying)).join(F.broadcast(lines), "old_shard").select(
        *own("old_shard", "shard"), "old_shard", F.element_at(reached, -1)["shard"].alias("shard"))
    written = work.save("shards", moved.repartitionById(shards, "shard"))
    found = written.withColumn("slot", written.metadataColumn("_metadata")["row_index"])
    if staying:
        found = found.unionByName(placed.where(F.col("old_shard").isin(staying)).select(
            *own("old_shard", "shard", "slot"), "old_shard", F.col("old_shard").alias("shard"), F.col("address.row").alias("slot")))
    return found.withColumns({"size": size, "text_crc32": F.crc32(F.coalesce("text", F.lit("")))})
