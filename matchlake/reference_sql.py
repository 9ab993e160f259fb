"""DuckDB SQL that states, independently of the Spark code, what a query returns.

Each ``<query>.sql`` file sits beside the code of its query.  The statements
read the tables as views under their own names and are written over flat,
unnested rows, so they share none of the array logic of the Spark operators;
the tests run both and compare.
"""

from __future__ import annotations

import os

PACKAGE_DIR = os.path.dirname(__file__)
SQL_FOLDERS = ("operators", "plans", "sources")


def reference_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, from every ``.sql`` file beside the code."""
    out = {}
    for folder in SQL_FOLDERS:
        d = os.path.join(PACKAGE_DIR, folder)
        for name in sorted(os.listdir(d)):
            if name.endswith(".sql"):
                with open(os.path.join(d, name), encoding="utf-8") as f:
                    out[name[:-4]] = f.read()
    return out
