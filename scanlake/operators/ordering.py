"""Row positions and load order without single-partition windows.

Positions in file order, ranks by first appearance and the arrival order of
deliveries all need a running count. A window over a whole delivery would
put that delivery (possibly a third of all rows) in one task, and a window
without a partition would put the table in one task. Two tools avoid that:

* :func:`prefix_sum` for integer sort keys (``line_no``): a window inside
  fixed-size blocks of the key plus a running sum over block totals.
* :func:`number_rows` for any sort order: a range-partitioned sort, then
  per-partition row counts turned into offsets. The counts table has one
  row per partition, so joining it back is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanlake.operators.storage import reliable_checkpoint

BLOCK = 1 << 16
_ROW_BITS = 33


def prefix_sum(df: DataFrame, by: list[str], order: str, weight: str, out: str,
               block: int = BLOCK, materialize: bool = False) -> DataFrame:
    """Add ``out`` = sum of ``weight`` over rows of the same ``by`` group
    with a smaller integer ``order`` (rows must be unique on by + order).

    Each window holds at most ``block`` rows; block totals are summed in a
    second, much smaller window per group. The input is read by both steps;
    ``materialize`` checkpoints it first so an expensive input is computed
    once.
    """
    if materialize:
        df = reliable_checkpoint(df)
    blk = "_blk"
    with_blk = df.withColumn(blk, F.floor(F.col(order) / block))
    w_in = Window.partitionBy(*by, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    w_blk_all = Window.partitionBy(*by, blk)
    inner = with_blk.withColumns({"_in": F.coalesce(F.sum(weight).over(w_in), F.lit(0)),
                                  "_bt": F.sum(weight).over(w_blk_all)})
    # Totals come from the windowed rows, so both branches share one
    # exchange and the input is read once.
    totals = inner.groupBy(*by, blk).agg(F.max("_bt").alias("_total"))
    w_blk = Window.partitionBy(*by).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_bo", F.coalesce(F.sum("_total").over(w_blk), F.lit(0))).drop("_total")
    return (inner.join(offsets, [*by, blk])
            .withColumn(out, (F.col("_bo") + F.col("_in")).cast("bigint"))
            .drop(blk, "_in", "_bo", "_bt"))


def rank_by_integer(df: DataFrame, by: list[str], order: str, out: str = "position",
                    block: int = BLOCK, materialize: bool = False) -> DataFrame:
    """1-based rank by an integer key that is unique within each group."""
    ranked = prefix_sum(df.withColumn("_one", F.lit(1)), by, order, "_one", "_before", block, materialize)
    return ranked.withColumn(out, (F.col("_before") + 1).cast("int")).drop("_one", "_before")


def number_rows(df: DataFrame, order: list, out: str = "row_no") -> DataFrame:
    """Number all rows 1..n in ``order`` (a list of columns or names).

    Rows equal on every order column receive consecutive numbers in an
    unspecified order, so the order must be total or ties interchangeable.
    The sorted, tagged frame is checkpointed so the counts and the rows come
    from one evaluation.
    """
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    tagged = reliable_checkpoint(tagged)
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (tagged.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_off") + local + 1).cast("bigint"))
            .drop("_mid", "_part", "_off"))


def load_order(scan_files: DataFrame, dialect: str | None = None,
               out: str = "load_order") -> DataFrame:
    """Deliveries numbered 1..n by arrival (arrived_at, then delivery_id).

    ``dialect`` limits the numbering to that dialect's deliveries. Returns
    delivery_id, file_name, folder, dialect, scan_date, arrived_at and ``out``.
    """
    d = scan_files.select("delivery_id", "file_name", "folder", "dialect", "scan_date", "arrived_at")
    if dialect is not None:
        d = d.where(F.col("dialect") == dialect)
    return number_rows(d, [F.col("arrived_at").asc(), F.col("delivery_id").asc()], out)


def scan_order(scan_files: DataFrame, out: str = "scan_order") -> DataFrame:
    """Deliveries numbered by scan date (null first), arrival, delivery id."""
    d = scan_files.select("delivery_id", "scan_date", "arrived_at")
    return number_rows(d, [F.col("scan_date").asc_nulls_first(), F.col("arrived_at").asc(),
                           F.col("delivery_id").asc()], out)


def delivery_places(scan_files: DataFrame) -> DataFrame:
    """``scan_order`` and ``load_order`` of each delivery as values that do not
    depend on the other deliveries, so runs over different files compare."""
    return scan_files.select("delivery_id", F.struct("scan_date", "arrived_at", "delivery_id").alias("scan_order"),
                             F.struct("arrived_at", "delivery_id").alias("load_order"))


def last_delivery(ordered: DataFrame, order_col: str = "load_order") -> DataFrame:
    """Flag ``is_last`` on the delivery with the highest order number."""
    top = ordered.agg(F.max(order_col).alias("_top"))
    return (ordered.join(F.broadcast(top), F.col(order_col) == F.col("_top"), "left")
            .withColumn("is_last", F.col("_top").isNotNull()).drop("_top"))
