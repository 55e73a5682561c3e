"""SQL statements (DuckDB dialect) of what queries return, over the input tables
registered as views under their names. Tests compare each query with its statement."""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


def load_oracles() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(HERE, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
