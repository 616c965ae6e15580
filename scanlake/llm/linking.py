"""Groups of similar items from buckets of likely matches.

Comparing all members of a bucket with each other grows with the square of its
size. Here a few members of each bucket lead it in turn and are compared with
the members that are not connected to them yet. A group of copies is connected
after one comparison for each copy; every pair that could still join two
groups is compared in a later round, so no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.operators.graph import connected_components
from scanlake.operators.storage import discard, keep

# Leaders of a bucket grow by this factor from round to round.
GROWTH = 64
# All members of a bucket up to this size lead it at once.
SMALL = 4
# If comparing all that is left takes no more pairs than this for each member
# of a bucket, one round does it.
FEW_PAIRS = 4


def shared_buckets(members: DataFrame) -> DataFrame:
    """``bucket``, ``id`` and ``weight`` for buckets of at least two members.

    The weight counts the neighbours of an item over all its buckets; in a
    group of variants the original has the most. Other columns stay."""
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = keep(members.join(sizes, "bucket"))
    weights = shared.groupBy("id").agg(F.sum("size").alias("weight"))
    weighted = keep(shared.join(weights, "id").select(*members.columns, "weight"))
    discard(shared)
    return weighted


def no_labels(shared: DataFrame) -> DataFrame:
    kind = shared.schema["id"].dataType.simpleString()
    return shared.sparkSession.createDataFrame([], f"id {kind}, component {kind}")


def unsettled(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of buckets that still hold several components, with their
    ``component``, the bucket's ``size`` and its ``top``, the heaviest member."""
    labelled = members.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    buckets = (labelled.groupBy("bucket")
               .agg(F.count(F.lit(1)).alias("size"), F.max(F.struct("weight", "id")).alias("top"),
                    F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low != high").select("bucket", "size", F.col("top.id").alias("top")))
    return keep(labelled.join(buckets, "bucket"))


def led_pairs(members: DataFrame, leads: Column, near: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """Pairs (``a`` < ``b``) of a leader and a member of another component in
    the same bucket. ``near`` rules out pairs by their ``mark`` columns."""
    marks = ["mark"] if near else []
    leading = members.where(leads).select("bucket", *(F.col(c).alias(f"leader_{c}") for c in ("id", "component", *marks)))
    pairs = members.join(leading, "bucket").where("component != leader_component")
    if near:
        pairs = pairs.where(near(F.col("mark"), F.col("leader_mark")))
    return pairs.select(F.least("id", "leader_id").alias("a"), F.greatest("id", "leader_id").alias("b")).distinct()


def link(shared: DataFrame, verify: Callable[[DataFrame], DataFrame], near: Callable[[Column, Column], Column] | None = None,
         known: DataFrame | None = None) -> DataFrame:
    """``id`` and ``component`` of all items that are linked to another one.

    ``shared`` comes from :func:`shared_buckets`; ``verify`` takes pairs
    (``a`` < ``b``) and returns those that match. ``near`` rules out pairs
    beforehand by the column ``mark`` of both. ``known``, an earlier result,
    is added to.
    """
    links, checked, labels = None, None, no_labels(shared)
    if known is not None:
        links, labels = known.where("id != component").select(F.col("component").alias("a"), F.col("id").alias("b")), known
    members, table, leaders = shared, None, 1
    while True:
        last_table, table = table, unsettled(members, labels)
        discard(last_table)
        members = table
        buckets = members.where("id = top").agg(F.sum("size"), F.sum(F.col("size").cast("double") * F.col("size")))
        left, every_pair = buckets.first()
        if not left:
            return labels
        last = leaders > 1 and every_pair <= FEW_PAIRS * left
        leads = F.lit(True) if last else (F.col("size") <= SMALL) | (F.col("id") == F.col("top")) | (
            F.pmod(F.xxhash64("id", "bucket", F.lit(leaders)), F.col("size")) < leaders - 1)
        pairs = led_pairs(members, leads, near)
        pairs = keep(pairs.join(checked, ["a", "b"], "left_anti") if checked else pairs)
        found = keep(verify(pairs))
        if not found.isEmpty():
            links = links.unionAll(found) if links else found
            last_labels, labels = labels, keep(connected_components(links))
            if last_labels is not known:  # its links are still read
                discard(last_labels)
        if last:
            return labels
        checked = checked.unionAll(pairs) if checked else pairs
        members = members.where(~leads).select(*shared.columns)
        leaders *= GROWTH
