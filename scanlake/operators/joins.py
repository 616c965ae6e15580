"""Joining findings to a table with one row per delivery (or other key).

Such a table grows with the number of files, not with the findings, so it
is broadcast when a count shows it is small. Beyond that bound the join
is salted: fact rows get a hash salt and the small side is repeated once
per salt, so a key holding a third of all rows spreads over many tasks
instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.operators.storage import reliable_checkpoint

# Largest row count of a side that is broadcast. The sides joined this way
# carry a few narrow columns, so this also bounds the broadcast in bytes;
# call sites with wide rows pass a lower bound.
BROADCAST_ROWS = 100_000
# Bound for sides whose rows hold arrays or maps (a header per file).
WIDE_BROADCAST_ROWS = 10_000
# Salts per key when the small side is too large to broadcast.
SALTS = 32


def dimension_join(facts: DataFrame, dim: DataFrame, on: list[str] | str, how: str = "inner",
                   max_rows: int | None = None, salts: int = SALTS, materialize: bool = False,
                   wide: bool = False) -> DataFrame:
    """``facts`` joined to ``dim`` (unique on ``on``), broadcasting ``dim``
    only after its size is checked, else salting the join.

    ``max_rows`` overrides the broadcast bound; ``wide`` selects the lower
    bound for sides whose rows hold arrays or maps. ``materialize``
    checkpoints ``dim`` first; use it when ``dim`` is derived from the facts,
    so counting it does not compute that lineage twice."""
    if max_rows is None:
        max_rows = WIDE_BROADCAST_ROWS if wide else BROADCAST_ROWS
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    if materialize:
        dim = reliable_checkpoint(dim)
    if dim.count() <= max_rows:
        return facts.join(F.broadcast(dim), keys, how)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.lit(salts)).cast("int")
    salted_facts = facts.withColumn("_salt", salt)
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_facts.join(salted_dim, [*keys, "_salt"], how).drop("_salt")
