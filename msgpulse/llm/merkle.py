"""Merkle manifest of a table: one digest for the whole, one for each group, and a proof for every row.

The rows of a group are the leaves of its tree, and the groups' roots are the
leaves of one more tree.  Trees are built from the bottom, a block of neighbouring
nodes at a time.  Each node then knows one step: its sibling, on the way to its
parent.  Joining the table of steps with itself doubles the way that every node
knows; after as many joins as the logarithm of the height, each leaf's steps reach
the root.  A proof lets anyone who holds the root check a single row.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, functions as F

from msgpulse.session import new_work_dir

#: Levels built at once: a block has at most 2 ** LEVELS nodes at its base.
LEVELS = 10
#: Rows up to which a table of upper nodes or groups is sent to every task. Each holds a digest or a part of a proof, at
#: most 64 steps. A larger table is joined by a shuffle, where a node serves a small part of the rows only.
FEW = 1 << 13
STEPS = "array<struct<left:string,right:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values, each written as its byte count, a colon and its text, or - if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def numbered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """Stores the rows and adds ``place``, their number from 0 in the given order.

    Rows are dealt by ranges of the order, so no task holds more than its share.
    Only the number of rows of each task passes through the driver."""
    spark = rows.sparkSession
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path).withColumn("_task", F.shiftright("_at", 33))
    sizes = sorted(map(tuple, stored.groupBy("_task").count().collect()))
    before = accumulate((n for _, n in sizes), initial=0)
    starts = spark.createDataFrame([(task, start) for (task, _), start in zip(sizes, before, strict=False)], "_task long, _start long")
    return (stored.join(F.broadcast(starts), "_task").withColumn("place", F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1))
            .drop("_at", "_task", "_start"))


def small(table: DataFrame) -> DataFrame:
    """Marks a table of at most FEW rows to be sent to every task."""
    return F.broadcast(table) if table.count() <= FEW else table


def levels(nodes: Column, up: Column) -> Column:
    """The nodes of a block and those of ``up`` levels above them, as an array for each level."""
    def parents(row: Column) -> Column:
        pairs = F.sequence(F.lit(0), F.floor((F.size(row) - 1) / 2).cast("int"))
        return F.transform(pairs, lambda i: F.sha2(F.concat(F.get(row, 2 * i), F.coalesce(F.get(row, 2 * i + 1), F.lit(""))), 256))

    turns = F.slice(F.array(*map(F.lit, range(LEVELS))), F.lit(1), up)
    return F.aggregate(turns, F.array(nodes), lambda done, _: F.concat(done, F.array(parents(F.element_at(done, -1)))))


def build(leaves: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """All nodes of all trees with their step to the parent, and the greatest height.

    ``leaves`` has ``tree``, its ``size``, ``pos`` in it from 0, and ``digest``.  A
    tree's root has no step."""
    spark = leaves.sparkSession
    height = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    nodes = leaves.select("tree", height.alias("height"), "pos", "digest")
    tallest = nodes.agg(F.max("height")).first()[0] or 0
    for level in range(0, max(tallest, 1), LEVELS):
        up = F.least(F.lit(LEVELS), F.col("height") - level)
        blocks = (nodes.groupBy("tree", "height", F.shiftright("pos", LEVELS).alias("block"))
                  .agg(F.sort_array(F.collect_list(F.struct("pos", "digest"))).alias("base"))
                  .select("tree", "height", "block", up.alias("up"), levels(F.col("base.digest"), up).alias("levels")))

        def steps(row: Column, above: Column) -> Column:
            def step(node: Column, i: Column) -> Column:
                left = F.when(i % 2 == 1, F.get(row, i - 1)).otherwise("")
                return F.struct(above.alias("above"), i.cast("long").alias("i"), node.alias("digest"), left.alias("left"),
                                F.when(i % 2 == 0, F.get(row, i + 1)).alias("right"))
            return F.transform(row, step)

        found = blocks.select("tree", "height", "block", "up", F.inline(F.flatten(F.transform("levels", steps))))
        one = F.array(F.struct("left", F.coalesce("right", F.lit("")).alias("right")))
        (found.select("tree", "height", (F.lit(level) + F.col("above")).alias("level"), (F.expr(f"shiftleft(block, {LEVELS} - above)") + F.col("i")).alias("pos"),
                      "digest", F.when(F.col("above") < F.col("up"), one).otherwise(F.array().cast(STEPS)).alias("steps"), (F.col("above") == F.col("up")).alias("top"))
         .write.parquet(f"{folder}/base={level}"))
        nodes = spark.read.parquet(f"{folder}/base={level}").where("top and level < height").select("tree", "height", "pos", "digest")
    return spark.read.parquet(folder).where("not top or level = height").select("tree", "level", "height", "pos", "digest", "steps"), tallest


def climb(leaves: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Proofs of all leaves, and the roots.

    ``leaves`` has ``tree``, ``size``, ``pos``, ``digest`` and ``row``, which is carried along.  Returns (tree, row, steps) and (tree, digest)."""
    spark = leaves.sparkSession
    nodes, tallest = build(leaves, f"{folder}/nodes")
    roots = nodes.where("level = height").select("tree", "digest")
    known = nodes.select("tree", "level", "pos", "steps")
    way = known.where("level > 0").withColumn("row", F.lit(None).cast(leaves.schema["row"].dataType)).unionByName(
        known.where("level = 0").join(leaves.select("tree", "pos", "row"), ["tree", "pos"]))
    distance, shuffled = 1, True
    while distance < tallest:
        if shuffled:
            way.write.parquet(f"{folder}/way={distance}")
            way = spark.read.parquet(f"{folder}/way={distance}")
        upper = (way.where(F.col("level") % (2 * distance) == distance)
                 .select("tree", (F.col("level") - distance).alias("level"), F.col("pos").alias("_up"), F.col("steps").alias("_more")))
        few = upper.count() <= FEW
        way = (way.where(F.col("level") % (2 * distance) == 0).withColumn("_up", F.shiftright("pos", distance))
               .join(F.broadcast(upper) if few else upper, ["tree", "level", "_up"], "left")
               .withColumn("steps", F.concat("steps", F.coalesce("_more", F.array().cast(STEPS)))).drop("_up", "_more"))
        distance, shuffled = 2 * distance, not few
    return way.where("level = 0").select("tree", "row", "steps"), roots


def manifest(rows: DataFrame, leaf_col: str = "leaf", group_col: str = "lang", order_col: str = "doc_id") -> DataFrame:
    """Adds ``subroot`` (the group's digest), ``root`` (the table's) and ``proof`` to every row.

    ``leaf_col`` holds the rows' digests; ``row_digest`` makes them.  Leaves stand in
    the order of ``order_col`` within their group, and groups in their own order, nulls
    first.  Every two neighbouring nodes become their parent; a last one without a
    partner becomes a parent alone.  ``proof`` is an array of (left, right): what stands
    beside the node on each level, up to ``root``.

    All columns of ``rows`` are carried along, so drop long ones first; existing ones
    named subroot, root or proof are replaced.  Rows equal in group and order stand by
    their digest; repeated rows are leaves of their own.  An empty table gives an
    empty result."""
    spark, folder = rows.sparkSession, new_work_dir(rows.sparkSession, "manifest")
    packed = rows.select(F.struct("*").alias("row"), F.col(group_col).alias("grp"), F.col(order_col).alias("at"), F.col(leaf_col).alias("digest"))
    placed = numbered(packed, ["grp", "at", "digest"], f"{folder}/rows")
    groups = placed.groupBy("grp").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    groups = numbered(groups, ["grp"], f"{folder}/groups").withColumnRenamed("place", "tree").withColumnRenamed("grp", "_grp")
    leaves = (placed.join(small(groups), F.col("grp").eqNullSafe(F.col("_grp")))
              .select("tree", "size", (F.col("place") - F.col("first")).alias("pos"), "digest", "row"))
    proofs, roots = climb(leaves, f"{folder}/leaves")
    tops = roots.select(F.lit(0).cast("long").alias("tree"), F.lit(roots.count()).alias("size"), F.col("tree").alias("pos"), "digest",
                        F.struct(F.col("tree").alias("group"), "digest").alias("row"))
    ends, top = climb(tops, f"{folder}/groups-tree")
    whole = top.first()
    ends = ends.select(F.col("row.group").alias("tree"), F.col("row.digest").alias("subroot"), F.col("steps").alias("_rest"))
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "proof")]
    return (proofs.join(small(ends), "tree")
            .select(*kept, "subroot", F.lit(whole.digest if whole else None).cast("string").alias("root"), F.concat("steps", "_rest").alias("proof")))
