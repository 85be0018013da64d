import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from vaultforge.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """The last node of a tree, and for each node its siblings from the bottom up."""
    paths, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for k in spans[i]:
                    paths[k].append(("".join(nodes[run[0] : i]), "".join(nodes[i + 1 : run[-1] + 1])))
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
        spans = [[k for i in run for k in spans[i]] for run in runs]
    return nodes[0], paths


def brute_force(rows):
    """(group, order, leaf) rows with subroot, root and proof."""
    groups = sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for g in groups}
    trees = [climb([r[2] for r in members[g]]) for g in groups]
    root, upper = climb([t[0] for t in trees])
    return Counter(
        (*r, subroot, root, tuple(path + above))
        for g, (subroot, paths), above in zip(groups, trees, upper)
        for r, path in zip(members[g], paths)
    )


def test_trees_of_all_sizes(spark):
    """Group sizes around the widths of runs and blocks, more than 256 groups, null groups."""
    draw = random.Random(1)
    sizes = {None: 3, "": 1, "é": 2, "z": 15, "a": 16, "b": 17, "c": 255, "d": 256, "e": 257, "f": 4097}
    sizes |= {f"host{i}": 1 for i in range(280)}
    rows = [(g, draw.randrange(10**6), sha(f"{g} {i}")) for g, n in sizes.items() for i in range(n)]
    rows += [("a", None, sha("without an order")), *rows[:5]]
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, k long, leaf string").repartition(7)
    found = merkle.manifest(df, "g", "k").withColumn("folded", merkle.fold("leaf")).collect()
    assert Counter((r.g, r.k, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in found) == brute_force(rows)
    assert all(r.folded == r.root for r in found)


def test_a_changed_row_no_longer_fits(spark):
    rows = spark.range(40).select("id", F.lit("s").alias("g"), merkle.leaf("id").alias("leaf"))
    found = merkle.manifest(rows, "g", "id").select("id", (merkle.fold(merkle.leaf(F.col("id") * 2)) == F.col("root")).alias("same"))
    assert [r.id for r in found.collect() if r.same] == [0]


def test_leaf_and_proof_digest(spark):
    row = spark.createDataFrame([(7, None, "é\n", [("ab", ""), ("c", "d")])], "a long, b string, c string, p array<struct<left string, right string>>")
    found = row.select(merkle.leaf("a", "b", "c").alias("leaf"), merkle.proof_digest("p").alias("proof")).first()
    assert tuple(found) == (sha("1:7-3:é\n"), sha("abcd"))


def test_odd_documents(odd_documents, no_documents):
    """Columns of the documents may have the names that the tree uses."""
    leaves = odd_documents.withColumn("leaf", merkle.leaf(*odd_documents.columns)).withColumnRenamed("score", "root").drop("text")
    found = merkle.manifest(leaves, "source", "doc_id").collect()
    assert len(found) == 11 and len({r.root for r in found}) == 1
    assert {r.grp for r in found} == {"g", None}
    assert merkle.manifest(no_documents.withColumn("leaf", F.lit("x")), "source", "doc_id").count() == 0
