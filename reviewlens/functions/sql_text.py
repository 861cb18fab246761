"""Pieces of SQL (DuckDB dialect) that restate the reports, used to check them.

Each report's definition is restated in plain SQL over the raw tables,
independent of the DataFrame code. DuckDB rounds doubles
differently from Spark on ties, so rounding goes through the shortest
decimal text of the double, which is what "half up" means here.
"""

from __future__ import annotations


def half_up(expr: str, places: int) -> str:
    """SQL for ``expr`` rounded half up on its shortest decimal form."""
    return f"CAST(ROUND(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18)), {places}) AS DOUBLE)"


def ratio_mean(ratio: str = "helpfulness_ratio", places: int | None = 3) -> str:
    """SQL mean of 3-decimal ratios summed as whole thousandths."""
    mean = (
        f"CASE WHEN COUNT({ratio}) > 0 THEN "
        f"CAST(SUM(CAST(ROUND({ratio} * 1000) AS BIGINT)) AS DOUBLE) / (COUNT({ratio}) * 1000.0) END"
    )
    return mean if places is None else half_up(mean, places)


INT_RE = r"^\s*([+-]?[0-9]+)\s*$"
DATE_RE = r"^\s*([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?\s*$"


def int_of(text: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({text}, '{INT_RE}', 1), '') AS INTEGER)"


def date_of(text: str) -> str:
    def part(i: int) -> str:
        return f"regexp_extract({text}, '{DATE_RE}', {i})"

    def two(i: int) -> str:
        return f"lpad(COALESCE(NULLIF({part(i)}, ''), '1'), 2, '0')"

    return f"TRY_CAST(NULLIF({part(1)}, '') || '-' || {two(2)} || '-' || {two(3)} AS DATE)"
