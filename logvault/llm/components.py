"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logvault.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, its smallest reachable id, for each id in ``links`` (``a``, ``b``).

    Every round each id takes the smallest label among its neighbours, then the label of that
    label, so long chains shorten quickly. Only minima are shuffled, never lists of neighbours.
    """
    both = saved(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
                 "components-links")
    labels = saved(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "components-labels")
    while True:
        near = (both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near")))
        lower = labels.join(near, labels["id"] == near["a"]).select("id", "component", F.least("component", "near").alias("lower"))
        top = labels.select(F.col("id").alias("of"), F.col("component").alias("top"))
        new = saved(lower.join(top, lower["lower"] == top["of"])
                    .select("id", F.least("lower", "top").alias("component"), (F.col("component") != F.least("lower", "top")).alias("moved")),
                    "components-labels")
        labels = new.select("id", "component")
        if new.where("moved").isEmpty():
            return labels
