"""Composing the reference SQL that tests compare jobs with.

Reference SQL is written for DuckDB over views named after the input tables;
a job's SQL names the relations it builds on (``silver``, ``gold`` ...) as
common table expressions, and :func:`with_ctes` stitches them together.
"""

from __future__ import annotations

# Rounds a double to cents the way Spark does: halves away from zero on the
# shortest decimal text of the double (exact below 1e17, where cents matter).
ROUND2 = ("(CASE WHEN abs({x}) < 1e17 THEN round(({x})::VARCHAR::DECIMAL(38,20), 2)::DOUBLE "
          "ELSE round({x}, 2) END)")


def round2(expr: str) -> str:
    return ROUND2.format(x=expr)


def with_ctes(body: str, ctes: list[tuple[str, str]]) -> str:
    """``WITH name AS (sql), ... body`` for the given (name, sql) pairs."""
    if not ctes:
        return body
    seen: dict[str, str] = {}
    for name, sql in ctes:
        seen.setdefault(name, sql)
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in seen.items())
    stripped = body.lstrip()
    if stripped[:15].upper() == "WITH RECURSIVE ":
        return f"WITH RECURSIVE {parts},\n{stripped[15:]}"
    if stripped[:5].upper() == "WITH ":
        return f"WITH {parts},\n{stripped[5:]}"
    return f"WITH {parts}\n{body}"
