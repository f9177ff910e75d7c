"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.session import new_run_folder


def _two_links(first: tuple[str, str], second: tuple[str, str]) -> Column:
    """Two links from every row, so that its source is read once."""
    return F.inline(F.array(*(F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in (first, second))))


def contract(links: DataFrame) -> DataFrame:
    """One round: every node hands its larger neighbours, then its smaller ones, to its smallest neighbour.

    Each step reads its input twice, for the smallest neighbours and for the links
    themselves, so the plan stays small: the links are read four times in all.
    """
    both = links.select(_two_links(("a", "b"), ("b", "a")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    return large.join(least, "a").select(_two_links(("b", "m"), ("a", "m"))).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two id columns); the component is its smallest node.

    Repeats ``contract`` until nothing changes. Links end as stars around the
    smallest nodes. Each round is written to the shared folder.
    """
    spark = links.sparkSession
    folder = new_run_folder(spark, "components")
    links = links.toDF("a", "b").where("a != b")
    seen, turn = None, 0
    while True:
        links = contract(links)
        links.write.parquet(f"{folder}/{turn}")
        links = spark.read.schema(links.schema).parquet(f"{folder}/{turn}")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.toDF("node", "component").unionByName(links.select("b", "b").distinct().toDF("node", "component"))
        seen, turn = state, turn + 1
