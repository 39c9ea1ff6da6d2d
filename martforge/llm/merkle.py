"""A Merkle tree over a dataset: one digest for all rows, and a short proof for each.

The rows of a group (a source of documents) are leaves in a fixed order. Every run of 16 neighbours
is hashed to one parent, level by level, until one node stays; the nodes that the groups end in
are hashed on in the same way, to one root. Whoever holds the root can check a single row with its
siblings on the way up, without the other rows.

On each level, lag and lead columns with fixed offsets fetch a node's siblings, as far as its slot
and the length of its run allow, and the first child of each run hashes the parent. A window holds
one run, so no task depends on how many rows a group has.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.frames import stored

FAN_OUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*texts: Column) -> Column:
    """SHA-256 of the joined texts, as lowercase hex."""
    return F.sha2(F.concat(*texts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of one row. Each value is written after its length in bytes, so that no two rows read alike."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``position`` in their ``tree``, counted from 0, and the tree's ``size``.

    Rows are dealt over tasks by ranges of (tree, order) and counted per range, so a tree with a large
    part of all rows is numbered by many tasks.
    """
    ranged = rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id())
    ranged = stored(ranged, "merkle-ranges")  # both steps below must see the same ranges
    sizes = ranged.groupBy("tree", "range").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("tree", "range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"),
                          F.sum("rows").over(Window.partitionBy("tree")).alias("size"))
    place = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order))
    return ranged.join(starts, ["tree", "range"]).withColumn("position", F.col("start") + place - 1).drop("range", "start")


def with_siblings(nodes: DataFrame) -> DataFrame:
    """Each node with its ``run`` (-1 for the last node of a tree) and the digests ``before`` and ``after`` it there."""
    nodes = nodes.withColumn("run", F.when(F.col("size") > 1, F.floor(F.col("position") / FAN_OUT)).otherwise(-1))
    slot = F.col("position") % FAN_OUT
    length = F.least(F.lit(FAN_OUT), F.col("size") - F.col("position") + slot)
    run = Window.partitionBy("tree", "run").orderBy("position")
    offsets = range(1, FAN_OUT)
    before = [F.when(slot >= by, F.lag("node", by).over(run)) for by in reversed(offsets)]
    after = [F.when(slot + by < length, F.lead("node", by).over(run)) for by in offsets]
    return nodes.withColumns({"before": F.concat_ws("", *before), "after": F.concat_ws("", *after)})


def levels_of(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees level by level, from the leaves up to the last node of the largest tree."""
    levels, largest = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        firsts = with_siblings(levels[-1].where("size > 1")).where(F.col("position") % FAN_OUT == 0)
        parents = firsts.select("tree", F.col("run").alias("position"), F.ceil(F.col("size") / FAN_OUT).alias("size"),
                                digest(F.col("node"), F.col("after")).alias("node"))
        levels.append(stored(parents, "merkle-level"))
        largest = -(-largest // FAN_OUT)
    return levels


def last_nodes(levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``node`` where each tree ends."""
    ends = [level.where("size = 1").select("tree", "node") for level in levels]
    return stored(reduce(DataFrame.unionByName, ends), "merkle-ends")


def proofs(levels: list[DataFrame], ends: DataFrame) -> DataFrame:
    """The leaves with the ``steps`` up from them: the digests before and after each node on the way.

    ``ends`` says for each ``tree`` what comes after its last node: further ``steps``, and any values
    (``end``) that all its leaves get.
    """
    ends = ends.select("tree", F.lit(-1).cast("long").alias("run"), "steps", "end")
    above = ends
    for level in reversed(levels):
        step = F.when(F.col("run") >= 0, F.array(F.struct("before", "after"))).otherwise(F.array())
        nodes = (with_siblings(level).join(above, ["tree", "run"])
                 .withColumn("steps", F.concat(step, "steps")).drop("before", "after", "run"))
        above = nodes.select("tree", F.col("position").alias("run"), "steps", "end").unionByName(ends)
    return nodes


def folded(steps: Column, leaf: Column) -> Column:
    """The root that a leaf leads to with its proof."""
    return F.aggregate(steps, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def dataset_proofs(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot`` of its source, ``root`` and proof (``steps``) of every document.

    Leaves cover all of ``FIELDS``. They ascend by ``doc_id`` within a source (NULL ids first, equal
    ids by digest), and sources by their bytes (NULL first). Repeated rows are leaves of their own.
    NULL differs from an empty value. Texts count whole. No documents give no rows. ``keep`` names
    other columns to return; all others are ignored, whatever their names.
    """
    no_steps = F.array().cast("array<struct<before:string,after:string>>")
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = stored(docs.select("doc_id", tree.alias("tree"), row_digest(*map(F.col, FIELDS)).alias("node"), *keep),
                    "merkle-leaves")
    levels = levels_of(stored(in_order(leaves, "doc_id", "node"), "merkle-leaves"))
    subroots = last_nodes(levels)

    sources = in_order(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node"), "source")
    source_levels = levels_of(stored(sources, "merkle-sources"))
    root = last_nodes(source_levels).select("tree", no_steps.alias("steps"), F.col("node").alias("end"))
    ends = proofs(source_levels, root).select(
        F.col("source").alias("tree"), "steps", F.struct(F.col("node").alias("subroot"), F.col("end").alias("root")).alias("end"))
    return proofs(levels, stored(ends, "merkle-ends")).select(
        "doc_id", F.col("node").alias("leaf"), "end.subroot", "end.root", "steps", *keep)
