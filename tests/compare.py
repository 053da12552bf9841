"""Multiset comparison of query results with a floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb

SOURCE_TABLES = ("transaction_lines", "products", "competitor_quotes")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL over the source tables of ``data_dir``."""
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row: tuple):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((1, str(v)))
        elif isinstance(v, float):
            out.append((2, f"{v:.6e}"))
        elif isinstance(v, tuple):
            out.append((3, repr(tuple(f"{x:.6e}" if isinstance(x, float) else x for x in v))))
        else:
            out.append((4, str(v)))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _display_number(text: str) -> float | None:
    body = text[1:] if text.startswith("$") else text[:-1] if text.endswith("%") else None
    try:
        return float(body) if body is not None else None
    except ValueError:
        return None


def either_text_is_right(a, b, row: Sequence) -> bool:
    """Two display texts one hundredth apart, with a value of the row halfway between them."""
    if not (isinstance(a, str) and isinstance(b, str)) or (a[:1] == "$") != (b[:1] == "$"):
        return False
    x, y = _display_number(a), _display_number(b)
    if x is None or y is None or abs(x - y) > 0.01 + 1e-9:
        return False
    scale = 1 if a.startswith("$") else 100
    return any(isinstance(v, float) and abs(v * scale - (x + y) / 2) < 1e-4 for v in row)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], rel: float = 1e-9, abs_: float = 1e-9, ordered: bool = False
) -> None:
    """Both inputs hold the same rows, in any order unless ``ordered``."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a.sort(key=_sort_key)
        e.sort(key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: width {len(x)} != {len(y)}"
        assert all(_close(p, q, rel, abs_) or either_text_is_right(p, q, y) for p, q in zip(x, y)), f"row {i}: {x} != {y}"
