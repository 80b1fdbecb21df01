"""Connected components of an edge table, by min-label propagation.

Every node starts with its own id as label; each round a node takes the
smallest label among itself and its neighbours, then jumps to its label's
label.  Rounds are joins and grouped minima; the label table is written to the
shared folder every round (:class:`cuadro.operators.tables.Rounds`), so lineage
stays short and a lost executor only recomputes one round.  Components end up labelled by their smallest id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadro.operators.tables import Rounds


def connected_components(edges: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """(group..., node, component) for every node of ``edges`` (src, dst).

    ``group`` columns split the graph into independent graphs.  Self-loops add
    isolated nodes."""
    spark = edges.sparkSession
    g = list(group)
    rounds = Rounds(spark, "components")
    edges = Rounds(spark, "component_edges").save(edges.select(*g, "src", "dst"))
    sym = edges.unionByName(edges.select(*g, F.col("dst").alias("src"), F.col("src").alias("dst")))
    sym = Rounds(spark, "component_links").save(sym.where(F.col("src") != F.col("dst")).distinct())
    nodes = edges.select(*g, F.col("src").alias("node")).unionByName(edges.select(*g, F.col("dst").alias("node"))).distinct()
    labels = rounds.save(nodes.withColumn("label", F.col("node")))
    while True:
        offers = (sym.join(labels.withColumnRenamed("node", "src"), [*g, "src"])
                  .groupBy(*g, F.col("dst").alias("node")).agg(F.min("label").alias("offer")))
        stepped = (labels.join(offers, [*g, "node"], "left")
                   .select(*g, "node", F.least("label", F.coalesce("offer", "label")).alias("label")))
        jumped = (stepped.alias("a")
                  .join(stepped.select(*g, F.col("node").alias("label"), F.col("label").alias("hop")), [*g, "label"], "left")
                  .select(*g, "node", F.least("label", F.coalesce("hop", "label")).alias("label")))
        jumped = rounds.save(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), [*g, "node"]).where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
