"""Comparison of query results with DuckDB over the same tables."""

from __future__ import annotations

import glob
import os

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canonical(rows) -> list[tuple]:
    """Rows as sortable tuples: floats rounded, NaN and dates made comparable."""
    import math

    def norm(v):
        if isinstance(v, float):
            return "NaN" if math.isnan(v) else round(v, 9)
        if hasattr(v, "isoformat"):
            return v.isoformat()
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        return v

    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(got, want, rel: float = 1e-9) -> None:
    """Equal row multisets; floats equal up to a relative error (sums may add up in another order)."""
    import math

    def raw(v):
        if isinstance(v, float) and math.isnan(v):
            return "NaN"
        return v.isoformat() if hasattr(v, "isoformat") else v

    def order(rows):
        keyed = [(repr(c), tuple(raw(v) for v in r)) for c, r in zip(canonical_each(rows), rows)]
        return [r for _, r in sorted(keyed, key=lambda t: t[0])]

    a, b = order(list(got)), order(list(want))
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for p, q in zip(x, y):
            if isinstance(p, float) and isinstance(q, float):
                assert math.isclose(p, q, rel_tol=rel, abs_tol=1e-12), (x, y)
            else:
                assert p == q, (x, y)


def canonical_each(rows) -> list[tuple]:
    """Each row as a tuple with floats rounded to 6 places (a sort key)."""
    import math

    def norm(v):
        if isinstance(v, float):
            return "NaN" if math.isnan(v) else round(v, 6)
        return v.isoformat() if hasattr(v, "isoformat") else v
    return [tuple(norm(x) for x in r) for r in rows]
