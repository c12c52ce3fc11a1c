"""A Merkle manifest of a table: one digest for all rows, and a proof for each row.

The rows of a group are the leaves of a binary hash tree, and the roots of all
groups are the leaves of the tree above them.  Every node is labelled with the
interval of leaf ranks that it covers.  Intervals nest, so a node is an
ancestor of a leaf if its interval holds the leaf's rank, and what a parent's
interval has beyond a node's own belongs to the node's sibling.  Nodes of one
level cover equally long intervals, so that both questions are joins on a level
and a bucket of ranks.

Trees are built a storey of 8 levels at a time, from blocks of 256 nodes: no
task ever holds a whole tree, and the paths within the upper storeys are made
once for a block and not once for a leaf.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylens.llm.text import read
from surveylens.session import stored

STOREY = 8


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values, each as its length in bytes, a colon and the value; ``-`` for null."""
    return F.sha2(F.concat(*[_field(c) for c in columns]), 256)


def _field(column: Column) -> Column:
    text = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, the rank of each row in its ``tree`` from 0, and ``n``, the tree's size.

    Rows are dealt by ranges of (tree, order) and sorted within them.  A rank is the place in the
    range plus the tree's rows in earlier ranges, so a tree of any size needs no task of its own.
    """
    keys = ["tree", *order]
    dealt = stored(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn("row", F.monotonically_increasing_id())
                   .withColumn("part", F.shiftright("row", 33)))
    in_tree = Window.partitionBy("tree")
    counted = (dealt.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("rows"), F.min("row").alias("first_row"))
               .select("tree", "part", (F.sum("rows").over(in_tree.orderBy("part")) - F.col("rows")
                                        - F.col("first_row")).alias("shift"), F.sum("rows").over(in_tree).alias("n")))
    return (dealt.join(counted, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift"))
            .drop("row", "part", "shift"))


def _levels(n: Column) -> Column:
    """Levels above ``n`` nodes, in the storey."""
    return F.when(n > 1, F.least(F.length(F.bin(n - 1)), F.lit(STOREY))).otherwise(0)


def _parents(row: Column) -> Column:
    """The digests above a row of nodes: of every two together, of a last single one alone."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(row) - 1) / 2).cast("int")), lambda i: F.sha2(
        F.concat(F.get(row, 2 * i), F.coalesce(F.get(row, 2 * i + 1), F.lit(""))), 256))


def label_storey(nodes: DataFrame) -> DataFrame:
    """The nodes of a storey over (tree, place, n, digest), each with the interval [first, past) that it covers."""
    blocks = (nodes.groupBy("tree", "n", F.shiftright("place", STOREY).alias("block"))
              .agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda x: x["digest"]).alias("row")))
    rising = F.aggregate(F.sequence(F.lit(1), _levels(F.col("n"))), F.array("row"),
                         lambda rows, _: F.concat(rows, F.array(_parents(F.element_at(rows, -1)))))
    rows = F.when(F.col("n") > 1, rising).otherwise(F.array("row"))
    width = F.expr("shiftleft(1L, level)")
    return (blocks.select("tree", "n", "block", F.posexplode(rows).alias("level", "row"))
            .select("tree", "n", "block", "level", F.posexplode("row").alias("i", "digest"))
            .withColumn("first", F.expr(f"shiftleft(block, {STOREY})") + F.col("i") * width)
            .select("tree", "n", "level", "first", F.least(F.col("first") + width, "n").alias("past"), "digest"))


def with_siblings(nodes: DataFrame) -> DataFrame:
    """Add to every node below a storey's top the digest to its ``left`` or ``right`` under the same parent."""
    width = F.expr("shiftleft(2L, level)")
    below = (nodes.filter(F.col("level") < _levels(F.col("n")))
             .withColumn("parent_first", F.col("first") - F.pmod("first", width))
             .withColumn("parent_past", F.least(F.col("parent_first") + width, "n")))
    # What the parent covers and the node doesn't lies on one side of the node, or nowhere.
    is_right = F.col("parent_first") < F.col("first")
    rest = below.select("tree", "level", "first", "past",
                        F.when(is_right, F.col("parent_first")).otherwise(F.col("past")).alias("rest_first"),
                        F.when(is_right, F.col("first")).otherwise(F.col("parent_past")).alias("rest_past"))
    others = nodes.select("tree", "level", F.col("first").alias("rest_first"), F.col("past").alias("rest_past"),
                          F.col("digest").alias("other"))
    on_left = F.col("rest_first") < F.col("first")
    return rest.join(others, ["tree", "level", "rest_first", "rest_past"], "left").select(
        "tree", "level", "first", "past", F.when(on_left, F.col("other")).alias("left"),
        F.when(~on_left, F.col("other")).alias("right"))


def tree_paths(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Paths from the leaves (tree, place, n, digest) to their roots.

    Returns (tree, place, path) and (tree, root).  A path lists, from the leaf up, what stands to the
    ``left`` and to the ``right`` of the leaf's ancestor under their common parent; both are null for a
    node without a sibling.  The path of a lone leaf is empty, and the leaf is the root.
    """
    storeys, nodes = [], leaves.select("tree", "place", "n", "digest")
    most = leaves.agg(F.max("n")).first()[0] or 0
    while True:
        labelled = stored(label_storey(nodes))
        storeys.append((nodes.select("tree", "place", "n"), labelled))
        tops = labelled.filter(F.col("level") == _levels(F.col("n")))
        nodes = tops.select("tree", F.shiftright("first", STOREY).alias("place"),
                            F.ceil(F.col("n") / (1 << STOREY)).alias("n"), "digest")
        if most <= 1 << STOREY:
            break
        most = -(-most >> STOREY)
    upper = None
    for members, labelled in reversed(storeys):
        # Buckets of a level are as long as its intervals, so an ancestor lies in the leaf's own bucket.
        ancestors = with_siblings(labelled).withColumn("bucket", F.expr("shiftright(first, level)"))
        places = (members.filter("n > 1")
                  .withColumn("level", F.explode(F.sequence(F.lit(0), _levels(F.col("n")) - 1)))
                  .withColumn("bucket", F.expr("shiftright(place, level)")))
        steps = (places.drop("n").join(ancestors, ["tree", "level", "bucket"])
                 .filter("first <= place and place < past").groupBy("tree", "place")
                 .agg(F.array_sort(F.collect_list(F.struct("level", "left", "right"))).alias("steps")))
        steps = steps.select("tree", "place", F.transform("steps", lambda s: F.struct(s["left"], s["right"])).alias("path"))
        none = F.array().cast("array<struct<left:string,right:string>>")
        found = members.drop("n").join(steps, ["tree", "place"], "left").withColumn("path", F.coalesce("path", none))
        if upper is not None:
            above = upper.select("tree", F.col("place").alias("block"), F.col("path").alias("above"))
            found = (found.withColumn("block", F.shiftright("place", STOREY)).join(above, ["tree", "block"])
                     .select("tree", "place", F.concat("path", "above").alias("path")))
        upper = found
    return upper, nodes.select("tree", F.col("digest").alias("root"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(
        F.concat(F.coalesce(step["left"], F.lit("")), node, F.coalesce(step["right"], F.lit(""))), 256))


def manifest(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """Add to rows with a ``digest`` their group's ``subroot``, the table's ``root`` and the ``path`` to it.

    Leaves of a group ascend by ``order``, nulls first, and then by digest; groups ascend by ``group``,
    null first, text by its bytes.  Equal rows are leaves of their own.  An empty table gives an empty
    result.  Columns of ``leaves`` named like those added are left out.
    """
    own = [c for c in leaves.columns if c not in ("digest", "subroot", "root", "path")]
    placed = stored(ranked(leaves.select(
        _field(F.col(group)).alias("tree"), F.col(group).alias("group"), F.col(order).alias("key"), "digest",
        F.struct(*[F.col(f"`{c}`") for c in own]).alias("own")), ["key", "digest"]))
    paths, subroots = tree_paths(placed)
    groups = placed.select("tree", "group").distinct().join(subroots, "tree")
    tops = stored(ranked(groups.select(F.lit("all").alias("tree"), F.col("tree").alias("below"), "group",
                                       F.col("root").alias("digest")), ["group"]))
    top_paths, roots = tree_paths(tops)
    tops = tops.join(top_paths, ["tree", "place"]).join(roots, "tree").select(
        F.col("below").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("path").alias("above"))
    return placed.join(paths, ["tree", "place"]).join(tops, "tree").select(
        "own.*", "digest", "subroot", "root", F.concat("path", "above").alias("path"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """A manifest of all documents by language, and which proofs fail if some documents' n_chars grow by 1."""
    docs = read(spark, folder, "documents")
    n_chars = F.col("n_chars").cast("long")

    def digest(size: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), size, F.col("text"))

    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = docs.select("doc_id", "lang", digest(n_chars).alias("digest"),
                         F.when(tampered, digest(n_chars + 1)).alias("tampered"))
    siblings = F.flatten(F.transform("path", lambda s: F.array(s["left"], s["right"])))
    return manifest(leaves, "lang", "doc_id").select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        fold(F.coalesce("tampered", "digest"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
