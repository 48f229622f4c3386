"""DuckDB SQL stating what each query returns, for testing the Spark jobs.

`_base.sql` types the staging rows as a common table expression; each
`<query>.sql` is one SELECT over it and the tables, registered under their own
names. `oracle_queries()` joins the two into runnable statements.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    out = {}
    for path in sorted(_HERE.glob("*.sql")):
        if path.name.startswith("_"):
            continue
    return out
