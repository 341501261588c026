"""Row comparison helpers for query results."""

import math


def norm(v, digits=7):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if hasattr(v, "isoformat"):
        return v.isoformat()[:19].replace("T", " ")
    return v


def _order(r):
    return tuple((x is None, str(type(x)), str(x)) for x in r)


def rows_of(rows, digits=6):
    """Rows as a sorted multiset of tuples; floats rounded only for ordering."""
    return sorted((tuple(norm(v, 17) for v in r) for r in rows),
                  key=lambda r: _order(tuple(norm(v, digits) for v in r)))


def close(a, b, rel=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(got, expected, rel=1e-9):
    """Equal multisets of rows, floats equal within a relative tolerance."""
    g, e = rows_of(got), rows_of(expected)
    assert len(g) == len(e)
    for a, b in zip(g, e):
        assert len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b)), (a, b)
