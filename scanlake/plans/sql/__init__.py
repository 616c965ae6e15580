"""DuckDB SQL stating the result of queries whose output SQL can state.

Each ``<name>.sql`` file reads the landing tables as views under their table
names and returns what the job of the same name in ``scanlake.plans``
returns with its default parameters. The tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    from scanlake.plans.analytics import LEDGER_FINDINGS_SQL
    out = {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
    out["sql_source"] = LEDGER_FINDINGS_SQL
    return out
