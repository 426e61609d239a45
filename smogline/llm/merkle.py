"""A Merkle tree over a corpus, with a version of it for every changed document."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.sources.tables import broadcast_if_small, output_dir, read_table, write_parquet

LEVELS = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# A shared node beside a copied one: the digest to its left or to its right. Both are null for an only child.
PATH = "array<struct<left:string,right:string>>"
BLOCK = f"tree string, place bigint, key bigint, leaf string, root string, changed_root string, path {PATH}"


def digest_of(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(**changes: Column) -> Column:
    """Digest of a document row: every field as its length in bytes and its value, or a dash if null."""
    parts = []
    for name in FIELDS:
        value = changes.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return digest_of(*parts)


def _parent(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _grow(table: pa.Table, levels: int) -> pa.Table:
    """The tree over one block of leaves, and one version of it per leaf.

    A version copies only the ancestors of its leaf. All other nodes are those of
    the tree, which the version's path names. A block that is one of several grows
    by all levels, so that its root has the height of its neighbours' roots.
    """
    rows = table.sort_by("place").to_pydict()
    height = levels if max(rows["size"]) > 1 << levels else max(0, len(rows["leaf"]) - 1).bit_length()
    nodes, versions, paths = rows["leaf"], rows["changed"], [[] for _ in rows["leaf"]]
    for level in range(height):
        for k, path in enumerate(paths):
            node = k >> level
            left, right = (nodes[node - 1], None) if node & 1 else (None, nodes[node + 1] if node + 1 < len(nodes) else None)
            path.append({"left": left, "right": right})
            versions[k] = _parent([left or "", versions[k], right or ""])
        nodes = [_parent(nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    columns = [rows["tree"], rows["place"], rows["key"], rows["leaf"], nodes * len(paths), versions, paths]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["tree", "place", "key", "leaf", "root", "changed_root", "path"])


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add the place of each row in its tree, from 0, and the tree's size.

    Sampled splitters deal the rows out in order; places are counted within the
    resulting parts, so that no task holds a whole tree.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(parts, "tree", *order).withColumn("part", F.spark_partition_id())
    dealt = write_parquet(dealt, output_dir(spark, "merkle-order"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = dealt.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.select("tree", "part", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(tree).alias("size"))
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    return dealt.withColumn("within", within).join(sizes, ["tree", "part"]).withColumn("place", F.col("before") + F.col("within") - 1)


def _trees(leaves: DataFrame, levels: int) -> DataFrame:
    """Per leaf: the root of its tree, the root of its version, and its path to there.

    ``leaves`` has tree, place, size, key, leaf and changed. Blocks of leaves grow
    apart; the trees over their roots, fewer by 2 ** levels, grow in the same way
    and continue the versions.
    """
    spark = leaves.sparkSession
    blocks = leaves.withColumn("block", F.shiftright("place", levels)).select("tree", "block", "place", "size", "key", "leaf", "changed")
    grown = blocks.groupBy("tree", "block").applyInArrow(lambda table: _grow(table, levels), BLOCK)
    grown = write_parquet(grown, output_dir(spark, "merkle-blocks"))
    block = F.shiftright("place", levels)
    roots = grown.groupBy("tree", block.alias("place")).agg(F.first("root").alias("leaf"))
    roots = roots.select("tree", "place", F.count(F.lit(1)).over(Window.partitionBy("tree")).alias("size"), F.col("place").alias("key"), "leaf", F.col("leaf").alias("changed"))
    if not roots.where("size > 1").limit(1).count():
        return grown
    upper = _trees(roots, levels).select("tree", F.col("place").alias("block"), F.col("root").alias("top"), F.col("path").alias("rest"))
    return _continued(grown.withColumn("block", block), upper, ["tree", "block"])


def _continued(grown: DataFrame, upper: DataFrame, keys: list[str]) -> DataFrame:
    """Continue every version through the nodes above its block: columns top and rest of ``upper``."""

    def copy(node: Column, beside: Column) -> Column:
        return digest_of(F.coalesce(beside["left"], F.lit("")), node, F.coalesce(beside["right"], F.lit("")))

    joined = grown.join(broadcast_if_small(upper, 10_000), keys)
    changed = F.aggregate("rest", F.col("changed_root"), copy)
    return joined.withColumns({"root": F.col("top"), "changed_root": changed, "path": F.concat("path", "rest")}).drop("top", "rest", "block")


def merkle_versions(documents: DataFrame, changed: Column, levels: int = LEVELS) -> DataFrame:
    """A Merkle tree per language, one over their roots, and a version of it for each changed document.

    ``changed`` is the digest of a row after its change, see ``leaf_digest``; an
    unchanged row's version is the tree itself. Returns one row per input row:
    doc_id, leaf, subroot (of its language), root, path (the nodes its version shares
    with the tree, from the leaf up) and changed_root, the root of its version.

    Leaves stand in the order of doc_id, languages in that of their UTF-8 bytes.
    Two neighbours have one parent, a last single one has its own. Digests are
    SHA-256 of the digests below, as hexadecimal text.

    Null fields count as such, so a null text differs from an empty one. A null
    doc_id or lang comes first. Repeated rows are leaves of their own. An empty
    table gives an empty result; other columns are ignored.
    """
    # The mark keeps a null language apart from an empty one, and first in order.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    leaves = documents.select(
        tree.alias("tree"), F.col("doc_id").cast("long").alias("key"), leaf_digest().alias("leaf"), changed.alias("changed"), F.monotonically_increasing_id().alias("row")
    )
    below = write_parquet(_trees(_placed(leaves, ["key", "leaf", "row"]), levels), output_dir(documents.sparkSession, "merkle-trees"))
    roots = below.groupBy("tree").agg(F.first("root").alias("leaf"))
    roots = roots.select(F.lit("").alias("tree"), F.lit(0).cast("long").alias("key"), "leaf", F.col("leaf").alias("changed"), F.col("tree").alias("name"))
    roots = write_parquet(_placed(roots, ["name"]), output_dir(documents.sparkSession, "merkle-languages"))
    upper = roots.select("place", "name").join(_trees(roots, levels), "place")
    upper = upper.select(F.col("name").alias("tree"), F.col("root").alias("top"), F.col("path").alias("rest"))
    found = _continued(below.withColumn("subroot", F.col("root")), upper, ["tree"])
    return found.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", "path", "changed_root")


def merkle_report(spark, data_dir: str) -> DataFrame:
    """Whether the tree's root reveals a character count that is off by one, in one of seven documents."""
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    count = F.when(changed, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    found = merkle_versions(read_table(spark, data_dir, "documents"), leaf_digest(n_chars=count))
    beside = F.transform("path", lambda p: F.coalesce(p["left"], p["right"], F.lit("")))
    return found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"),
        F.col("changed_root").alias("folded_root"),
        (F.col("changed_root") == F.col("root")).alias("verified"),
    )
