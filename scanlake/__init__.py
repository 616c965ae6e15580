"""scanlake: load and analyse vulnerability-scan exports with Spark.

Scanner exports (two dialects, "qid" and "r7") arrive as files. The library
tracks every file in a load ledger, keeps raw and archived findings per load,
maintains asset and vulnerability masters of first-seen items, builds lookup
tables, rolls flat database inventories up into hierarchies, splits tables
into evenly sized CSV pieces and reports on exposure, all with DataFrame and
SQL operations that Catalyst plans and that scale out with the data.

Sub-packages:

* ``functions``: column expressions (missing-value tokens, dates, formats).
* ``sources``: table readers and the CSV text parser for raw export files.
* ``operators``: DataFrame to DataFrame building blocks.
* ``plans``: jobs of ``(spark, folder)`` that read the landing tables from a
  folder and return a result DataFrame, writing tables where the job does.
* ``streaming``: Structured Streaming jobs over delivery notices.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
