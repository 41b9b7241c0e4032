"""A Merkle manifest of a table: one hash for the whole table, and for every row a proof that it belongs to it.

Rows are the leaves of a tree for each group, such as a language, in the order of their keys. Every FAN consecutive nodes become the hash of their parent until one is left, the
group's root; the roots of the groups, in the groups' order, are joined in the same way. Built levels are stored as node rows that name their own parent.
A recursive query then climbs from every leaf to the root: at each step it looks up the parent's children, appends the siblings to the proof, and folds the hash of the row as
it was received with them. The row is verified if it arrives at the table's root. Leaves with one parent climb in one row, as they share all siblings above it.

Hashes are SHA-256, written in lower-case hexadecimal digits, of the concatenated inputs; a field is `-` if null, else its length in bytes, a colon and its value. Null groups come
first, then groups in the order of their bytes; null keys come first in their group and rows with one key are ordered by their hashes. A table of one row has that row's hash as
its root and an empty proof; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.components import stored

FAN = 8
LEVEL_BITS = 55  # a node's id is its level above so many bits, and the number of the first row below it
GROUP_LEVELS = 31  # levels above these belong to the tree over the groups


def nothing() -> Column:
    return F.lit("").cast("binary")


def row_hash(fields: Sequence[Column]) -> Column:
    """Digest of a row's fields, in binary form."""
    written = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.unhex(F.sha2(F.concat(*written), 256))


def _joint(digests: Column) -> Column:
    return F.unhex(F.sha2(F.lower(F.hex(digests)), 256))


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add `place` (from 0, in the order of tree, key and hash), `start` (the place of the tree's first leaf) and `size` (of the tree).

    The sorted leaves are stored with their task's number, and only counts by task and tree are put in one order."""
    order = ["tree", "key", "hash"]
    ordered = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()), "leaves")
    counts = stored(ordered.groupBy("part", "tree").agg(F.count("*").alias("n"), F.min("at").alias("first")), "leaf-counts")
    tasks = counts.groupBy("part").agg(F.sum("n").alias("n"), F.min("first").alias("task_first"))  # one row for each task
    tasks = tasks.withColumn("before", F.sum("n").over(Window.orderBy("part")) - F.col("n")).drop("n")
    counts = counts.join(F.broadcast(tasks), "part")
    trees = counts.groupBy("tree").agg(F.min(F.col("before") + F.col("first") - F.col("task_first")).alias("start"), F.sum("n").alias("size"))
    offsets = counts.join(trees, "tree").select("part", "tree", (F.col("before") - F.col("task_first")).alias("shift"), "start", "size")
    return ordered.join(offsets, ["part", "tree"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _with_parent(nodes: DataFrame, level: int, base: int) -> DataFrame:
    """Add `parent` (the id of the parent, null for a root) and `child` (the number among its children) to the nodes of one level."""
    first = F.col("start") + F.floor(F.col("slot") / FAN) * F.lit(FAN ** (level + 1))
    parent = F.shiftleft(F.lit(base + level + 1).cast("bigint"), LEVEL_BITS) + first
    return nodes.withColumn("parent", F.when(F.col("size") > FAN**level, parent)).withColumn("child", (F.col("slot") % FAN).cast("int"))


def _levels(rows: DataFrame, base: int) -> tuple[DataFrame, DataFrame]:
    """The trees over numbered rows: the leaves with their parents, and all nodes above them with their children's digests in `parts`."""
    leaves = _with_parent(rows.withColumn("slot", F.col("place") - F.col("start")), 0, base)
    largest = leaves.agg(F.max("size")).first()[0] or 0
    below, level = leaves, 0
    nodes = leaves.where("false").select(F.col("parent").alias("node"), "tree", "start", "size", "slot", F.col("hash").alias("parts"), "hash", "parent", "child")
    while FAN**level < largest:
        level += 1
        joined = below.where("parent is not null").groupBy(F.col("parent").alias("node"), "tree", "start", "size", F.floor(F.col("slot") / FAN).alias("slot"))
        joined = joined.agg(F.array_sort(F.collect_list(F.struct("child", "hash"))).alias("children"))
        parts = F.aggregate("children", nothing(), lambda done, c: F.concat(done, c["hash"]))
        joined = joined.withColumn("parts", parts).withColumn("hash", _joint(F.col("parts"))).drop("children")
        below = stored(_with_parent(joined, level, base), "nodes")
        nodes = nodes.unionByName(below)
    return leaves, nodes


# The first step is made before the recursion: each leaf's received hash is folded with its siblings.
CLIMB = """
WITH RECURSIVE climb (leaves, parts, above, subroot, root, parent, child) AS (
  SELECT leaves, parts, above, subroot, root, parent, child FROM runs
  UNION ALL
  SELECT
    transform(c.leaves, l -> named_struct('key', l.key, 'child', l.child, 'folded',
      unhex(sha2(lower(hex(concat(substring(n.parts, 1, 32 * c.child), l.folded, substring(n.parts, 32 * c.child + 33)))), 256)))),
    c.parts,
    concat(c.above, substring(n.parts, 1, 32 * c.child), substring(n.parts, 32 * c.child + 33)),
    coalesce(c.subroot, n.subroot), n.hash, n.parent, n.child
  FROM climb c JOIN nodes n ON n.node = c.parent
)
SELECT leaves, parts, above, subroot, root FROM climb WHERE parent IS NULL
"""


def _own_session(spark: SparkSession) -> SparkSession:
    """A session with the same settings, but without the limit to a million rows for recursive queries."""
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if name.startswith("spark.sql.") and own.conf.isModifiable(name):
            own.conf.set(name, value)
    own.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    return own


def _others(parts: Column, child: Column) -> tuple[Column, Column]:
    """The digests before and after one child's."""
    return F.substring(parts, F.lit(1), 32 * child), F.substring(parts, 32 * child + 33, F.lit(32 * FAN))


def _climbed(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Leaf, folded hash and proof of all leaves that have a parent."""
    spark = leaves.sparkSession
    own = _own_session(spark)
    runs = leaves.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.collect_list(F.struct("key", "child", "received")).alias("leaves"))

    def fold(leaf: Column) -> Column:
        before, after = _others(F.col("parts"), leaf["child"])
        return F.struct(leaf["key"].alias("key"), leaf["child"].alias("child"), _joint(F.concat(before, leaf["received"], after)).alias("folded"))

    runs = runs.join(nodes, "node").select(F.transform("leaves", fold).alias("leaves"), "parts", nothing().alias("above"), "subroot", F.col("hash").alias("root"), "parent", "child")
    stored(runs, "runs", own).createOrReplaceTempView("runs")
    stored(nodes, "nodes", own).createOrReplaceTempView("nodes")
    top = stored(own.sql(CLIMB), "proofs", spark).withColumn("l", F.explode("leaves"))
    leaf = F.substring("parts", 32 * F.col("l.child") + 1, F.lit(32))
    # a group of one row is its own root
    return top.select(F.col("l.key").alias("key"), leaf.alias("leaf"), F.coalesce("subroot", leaf).alias("subroot"), "root", F.concat(*_others(F.col("parts"), F.col("l.child")), "above").alias("proof"), F.col("l.folded").alias("folded"))


def verified_rows(df: DataFrame, fields: Sequence[str], received: Mapping[str, Column] | None = None, *, key: str = "doc_id", group: str = "lang") -> DataFrame:
    """Key, leaf, subroot, root, proof_sha256, folded_root and verified of each row.

    `received` gives fields as they came back from elsewhere, as expressions over the row; they are what is verified."""
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    own = {name: F.col(f"`{name}`") for name in fields}
    hashes = row_hash(list(own.values())), row_hash(list((own | dict(received or {})).values()))
    rows = df.select(tree.alias("tree"), F.col(f"`{key}`").alias("key"), hashes[0].alias("hash"), hashes[1].alias("received"))
    leaves, nodes = _levels(stored(_numbered(rows), "leaves"), 0)
    # the groups' roots are the leaves of the tree above
    roots = nodes.where("parent is null").select("tree", "hash").unionByName(leaves.where("parent is null").select("tree", "hash"))
    roots, upper = _levels(stored(_numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "hash")), "roots"), GROUP_LEVELS)
    links = roots.select(F.col("key").alias("tree"), F.col("parent").alias("up"), F.col("child").alias("at"))

    def linked(table: DataFrame) -> DataFrame:
        open_ends = table.where("parent is null").drop("parent", "child").join(links, "tree").withColumnsRenamed({"up": "parent", "at": "child"})
        return table.where("parent is not null").unionByName(open_ends)

    nodes = linked(nodes.withColumn("subroot", F.when(F.col("parent").isNull(), F.col("hash")))).unionByName(upper.withColumn("subroot", F.lit(None).cast("binary")))
    leaves = linked(leaves)
    single = leaves.where("parent is null").select("key", F.col("hash").alias("leaf"), F.col("hash").alias("subroot"), F.col("hash").alias("root"), nothing().alias("proof"), F.col("received").alias("folded"))
    proofs = _climbed(leaves, nodes.select("node", "parts", "hash", "subroot", "parent", "child")).unionByName(single)
    text = lambda name: F.lower(F.hex(name))
    return proofs.select(
        F.col("key").alias(key), text("leaf").alias("leaf"), text("subroot").alias("subroot"), text("root").alias("root"),
        F.sha2(text("proof"), 256).alias("proof_sha256"), text("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"),
    )
