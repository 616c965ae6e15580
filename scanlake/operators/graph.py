"""Connected components of a graph given by its edges.

Two steps take turns until nothing changes: every vertex links its larger
neighbours to its smallest one, then links its smaller neighbours to the
smallest. Each pair of steps about halves the way to the component's smallest
vertex, so long chains take a logarithmic number of rounds, and in the end
every vertex has one edge to that vertex. Minima are taken before the joins,
and Spark splits the joins' skewed keys at run time. Each round is written to
the shared folder and deleted once the next one is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.operators.storage import discard, keep, reliable_checkpoint


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with u > v; the same graph, larger neighbours moved."""
    both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = edges.join(low, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.unionAll(low.select("u", F.col("low").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` has two columns of one orderable type. Returns ``id`` and
    ``component``, the smallest vertex it is connected to, for every vertex
    that has an edge to another one."""
    a, b = (F.col(c) for c in edges.columns)
    current = keep(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before, after = None, _fingerprint(current)
    while before != after:
        last, current = current, keep(_small_star(_large_star(current)))
        discard(last)
        before, after = after, _fingerprint(current)
    roots = current.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("id"), F.col("v").alias("component")).unionAll(roots)


def clusters(addresses: DataFrame, edges: DataFrame) -> DataFrame:
    """Per address: cluster_id, number of addresses and names in its cluster.

    ``addresses``: distinct ``ip``; ``edges``: distinct (ip, name). Addresses
    that share a name are linked to the smallest of them.
    """
    first = edges.groupBy("name").agg(F.min("ip").alias("first"))
    links = edges.join(first, "name").select("ip", "first")
    found = reliable_checkpoint(connected_components(links))
    labels = (addresses.join(found.withColumnRenamed("id", "ip"), "ip", "left")
              .select("ip", F.coalesce("component", "ip").alias("cluster_id")))
    names = (first.join(found, F.col("first") == F.col("id"), "left")
             .groupBy(F.coalesce("component", "first").alias("cluster_id")).agg(F.count(F.lit(1)).alias("cluster_names")))
    ips = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_ips"))
    return (labels.join(ips, "cluster_id").join(names, "cluster_id", "left")
            .select("ip", "cluster_id", "cluster_ips", F.coalesce("cluster_names", F.lit(0)).cast("bigint").alias("cluster_names")))
