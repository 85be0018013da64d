"""Merkle manifest of a table: one digest for all rows, and for each row a proof against it.

Every row has a digest, its leaf. The leaves of a group (such as a source), in order, form a
tree: 16 consecutive nodes, as one string, are hashed to their parent until one node is left,
and the groups' last nodes form a tree of the same kind up to the root. Two manifests with the
same root describe the same rows, and a row can be checked against the root with its proof
alone: the siblings on its way up.

The tree is built in blocks of 256 consecutive nodes. A block keeps each of its levels as one
string of hex digests. Substrings of fixed width are hashed to the next level, and what stands
beside a node's own digest are its siblings. The blocks' last nodes are the nodes of the next
pass, so n rows take log256(n) passes, each over a 256th of the rows, and no task holds more
than some blocks, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultforge.llm.texts import written
from vaultforge.operators.ordering import ordered_positions

# Nodes that are hashed to one parent, and hex digits of a digest.
RUN, DIGITS = 16, 64
# Nodes of a block: two levels are hashed to a single node.
BLOCK = RUN * RUN


def leaf(*columns: str | Column) -> Column:
    """The digest of a row: SHA-256 over its columns, each as ``-`` if null, otherwise as the
    number of its UTF-8 bytes, a colon and its text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def _parents(level: Column) -> Column:
    """The next level: each run of digests is hashed as one string."""
    width = RUN * DIGITS
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / width).cast("int"))
    hashed = F.transform(runs, lambda i: F.sha2(F.substring(level, i * width + 1, F.lit(width)), 256))
    return F.array_join(hashed, "").cast("binary")


def _siblings(level: Column, i: Column) -> Column:
    """What stands before and after node ``i`` in its run."""
    start, own = F.floor(i / RUN).cast("int") * (RUN * DIGITS), (i % RUN) * DIGITS
    return F.struct(
        F.substring(level, start + 1, own).cast("string").alias("left"),
        F.substring(level, start + own + DIGITS + 1, F.lit((RUN - 1) * DIGITS) - own).cast("string").alias("right"),
    )


def _tree(nodes: DataFrame) -> DataFrame:
    """The blocks of each group's tree.

    ``nodes`` has ``grp``, ``at`` (from 0), ``digest`` and ``row``. A block has the ``rows`` of its
    nodes, its levels, ``above`` (the siblings from its last node up) and the group's ``top``.
    """
    members = F.sort_array(F.collect_list(F.struct("at", "digest", "row")))
    found = nodes.groupBy("grp", F.floor(F.col("at") / BLOCK).alias("block")).agg(members.alias("m"))
    found = found.select(
        "grp", "block", F.col("m.row").alias("rows"), F.array_join("m.digest", "").cast("binary").alias("level0")
    )
    # A group whose only node is left ends there; in a larger group every block has all levels.
    found = found.withColumn("steps", F.expr(f"CASE WHEN block > 0 OR size(rows) > {RUN} THEN 2 WHEN size(rows) > 1 THEN 1 ELSE 0 END"))
    found = found.withColumn("level1", F.when(F.col("steps") > 0, _parents(F.col("level0"))))
    found = found.withColumn("top", F.when(F.col("steps") > 1, _parents(F.col("level1"))))
    found = found.withColumn("top", F.coalesce("top", "level1", "level0").cast("string"))
    blocks = written(found, "merkle")
    if blocks.filter("block > 0").isEmpty():
        return blocks.withColumn("above", F.expr("CAST(array() AS ARRAY<STRUCT<left: STRING, right: STRING>>)"))
    higher = blocks.select("grp", F.col("block").alias("at"), F.col("top").alias("digest"), F.struct("block").alias("row"))
    higher = _paths(_tree(higher)).select(F.col("grp").alias("g"), F.col("row.block").alias("b"), F.col("path").alias("above"), "top")
    return blocks.drop("top").join(higher, F.col("grp").eqNullSafe(F.col("g")) & (F.col("block") == F.col("b"))).drop("g", "b")


def _paths(blocks: DataFrame, *more: str) -> DataFrame:
    """Each node's ``row`` with the siblings on its way up (``path``), its group and the group's top."""

    def path(row: Column, i: Column) -> Column:
        steps = F.array(_siblings(F.col("level0"), i), _siblings(F.col("level1"), F.floor(i / RUN).cast("int")))
        return F.struct(row.alias("row"), F.concat(F.slice(steps, 1, F.col("steps")), F.col("above")).alias("path"))

    return blocks.select("grp", "top", *more, F.inline(F.transform("rows", path)))


def manifest(rows: DataFrame, group: str, order: str, digest: str = "leaf") -> DataFrame:
    """Add each row's place in the tree: ``subroot``, ``root`` and ``proof``.

    ``digest`` names the rows' digests, as ``leaf`` makes them. Leaves stand in ascending
    ``order`` within their ``group``, and groups in ascending order, nulls first in both. Rows of
    equal order stand in the order of their digests, so repeated rows, which are all kept, always
    give the same root. ``proof`` lists, from the leaf up, the siblings before and after the node.
    Columns called ``subroot``, ``root`` or ``proof`` are replaced. An empty table gives an empty one.

    All columns of ``rows`` travel with the leaves, so leave out long texts.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    leaves = rows.select(
        F.col(group).alias("grp"), F.col(order).alias("key"), F.col(digest).alias("digest"), F.struct(*kept).alias("row")
    )
    leaves = _tree(_placed(leaves, ["grp"], ["key", "digest"]))
    groups = leaves.filter("block = 0").select(F.lit(0).alias("grp"), F.col("top").alias("digest"), F.struct("grp").alias("row"))
    groups = _paths(_tree(_placed(groups, ["grp"], ["row"])))
    groups = groups.select(F.col("row.grp").alias("g"), F.col("path").alias("last"), F.col("top").alias("root"))
    leaves = leaves.join(groups, F.col("grp").eqNullSafe(F.col("g"))).withColumn("above", F.concat("above", "last"))
    return _paths(leaves, "root").select("row.*", F.col("top").alias("subroot"), "root", F.col("path").alias("proof"))


def _placed(nodes: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    return ordered_positions(nodes, group, order, "at").withColumn("at", F.col("at") - 1)


def fold(leaf: str | Column, proof: str | Column = "proof") -> Column:
    """The root that a leaf and its siblings give. It is the manifest's root if, and only if, the
    row is the one that the manifest describes."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def proof_digest(proof: str | Column = "proof") -> Column:
    """One digest for a proof: SHA-256 over all siblings, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)
