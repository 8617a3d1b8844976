"""Connected components of a link table, by contraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshape.plans._runtime import fresh_folder


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its least node.

    In each round every node moves to its least neighbour and links between what is left carry
    over, so long chains shrink as fast as stars. Links of a node to itself are harmless.
    """
    def saved(df: DataFrame) -> DataFrame:
        folder = fresh_folder(spark, "components")
        df.write.parquet(folder)
        return spark.read.parquet(folder)

    members = None
    links = saved(links.select("a", "b").distinct())
    while True:
        both = links.union(links.select("b", "a"))
        moves = saved(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("to")))
        members = moves.select("node", F.col("to").alias("component")) if members is None else (
            members.join(moves, members["component"] == moves["node"], "left")
            .select(members["node"], F.coalesce("to", "component").alias("component")))
        links = saved(links.join(moves.toDF("a", "to_a"), "a").join(moves.toDF("b", "to_b"), "b")
                      .where("to_a <> to_b")
                      .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                      .distinct())
        members = saved(members)
        if links.isEmpty():
            return members
