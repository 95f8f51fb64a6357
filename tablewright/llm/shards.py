"""Shard placement by a hierarchical weighted hash tree.

A document descends from region to rack to shard. At each level every child draws a number from
a hash of the document's key and the child's name, scaled by the child's weight, and the smallest
draw wins. A changed weight therefore only moves documents into or out of the subtree that holds
it; documents elsewhere keep their place. No state is needed to find a document again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.common import stored
from tablewright.sources.tables import read_table

# region -> rack -> shard number -> weight
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]


def shard_tree(shards: int) -> Tree:
    """A tree of ``shards`` equal shards, numbered from 0.

    The first eight form two regions of two racks of two shards. Every later shard opens a
    region of its own, so that adding one changes no other subtree: documents move into the new
    shard only.
    """
    tree: dict = {}
    for n in range(shards):
        region, rack = (f"r{n // 4}", f"k{n // 2 % 2}") if n < 8 else (f"r{n - 6}", "k0")
        tree.setdefault(region, {}).setdefault(rack, {})[n] = 1.0
    return tree


def _children(tree: Tree) -> dict[str, list[tuple[str, float]]]:
    """Every inner node's children with their weights (a subtree weighs what its shards do)."""
    out: dict[str, list[tuple[str, float]]] = {"": []}
    for region, racks in tree.items():
        out[region] = []
        for rack, shards in racks.items():
            path = f"{region}/{rack}"
            out[path] = [(f"{path}/{n}", float(w)) for n, w in shards.items() if w > 0]
            out[region].append((path, sum(w for _, w in out[path])))
        out[""].append((region, sum(w for _, w in out[region])))
    return {node: [c for c in children if c[1] > 0] for node, children in out.items()}


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard number for ``key``. A NULL key is placed like any other value."""
    pairs = []
    for node, children in _children(tree).items():
        if children:
            pairs += [F.lit(node), F.array(*(F.struct(F.lit(name).alias("name"),
                                                      F.lit(weight).alias("weight"))
                                             for name, weight in children))]
    nodes = F.create_map(*pairs)
    place = F.lit("")
    for _ in range(3):
        draws = F.transform(F.element_at(nodes, place), lambda child: F.struct(
            (-F.log((F.pmod(F.xxhash64(key, child["name"]), F.lit(1 << 52)) + 0.5)
                    / float(1 << 52)) / child["weight"]).alias("draw"), child["name"].alias("name")))
        place = F.array_min(draws)["name"]
    return F.element_at(F.split(place, "/"), -1).cast("int")


def number_rows(df: DataFrame, group: str, number: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, whatever the group's size.

    The rows are written once with their partition and place. They are counted per partition and
    group, and a row's number is its place among them plus the counts of earlier partitions; no
    task holds more of a group than one partition had.
    """
    rows = stored(df.withColumns({"_part": F.spark_partition_id(),
                                  "_place": F.monotonically_increasing_id()}), "numbered")
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, "_part").count().select(
        group, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy("_place"))
    return (rows.withColumn("_row", within).join(starts, [group, "_part"])
            .withColumn(number, F.col("_start") + F.col("_row") - 1)
            .drop("_part", "_place", "_row", "_start"))


def place_documents(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Place every document by its doc_id and number it within its shard.

    ``size`` is the text's UTF-8 length plus one (a missing text has none), ``text_crc32`` its
    checksum (NULL for a missing text), ``grown_shard`` the place with one more shard.
    """
    text, doc = F.col("text"), F.col("doc_id")
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(doc, shard_tree(shards)).alias("shard"),
        shard_of(doc, shard_tree(shards + 1)).alias("grown_shard"))
    return number_rows(rows, "shard", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
