"""Rule and lookup tables turned into column expressions.

Both tables are small configuration lists (a handful of category rules, at
most 125 score codes).  Their size is checked before they are read on the
driver, and they become a CASE chain or a map literal inside the plan, which
keeps the classification inside whole-stage code generation with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RULES = 1000
MAX_CODES = 10000

DEFAULT_CATEGORY = "Product"
DEFAULT_SEGMENT = "Others"


def _bounded_rows(df: DataFrame, limit: int, what: str):
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is meant to be a small rule list")
    return rows


def category_expression(rules: DataFrame, code="StockCode", default: str = DEFAULT_CATEGORY) -> Column:
    """Category of a stock code: the first rule by ``rule_order`` whose
    case-sensitive test matches (``prefix``: code starts with the pattern,
    ``contains``: the pattern occurs in it, ``otherwise``: always).  A NULL
    code only meets ``otherwise``; with no ``otherwise`` rule the default
    applies."""
    rows = _bounded_rows(
        rules.select("rule_order", "match_kind", "pattern", "category"), MAX_RULES, "category rules"
    )
    rows = sorted(rows, key=lambda r: r["rule_order"])
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    fallback = default
    for r in rows:
        kind = r["match_kind"]
        if kind == "otherwise":
            fallback = r["category"]
            break
        if kind == "prefix":
            test = c.startswith(F.lit(r["pattern"]))
        elif kind == "contains":
            test = c.contains(F.lit(r["pattern"]))
        else:
            raise ValueError(f"unknown match_kind {kind!r}")
        expr = F.when(test, F.lit(r["category"])) if expr is None else expr.when(test, F.lit(r["category"]))
    if expr is None:
        return F.lit(fallback)
    return expr.otherwise(F.lit(fallback))


def segment_expression(codes: DataFrame, code="RFM_Score", default: str = DEFAULT_SEGMENT) -> Column:
    """Segment of a three-digit score code looked up in the code list;
    unlisted codes get the default."""
    rows = _bounded_rows(codes.select("rfm_code", "segment"), MAX_CODES, "segment codes")
    c = F.col(code) if isinstance(code, str) else code
    if not rows:
        return F.lit(default)
    pairs = []
    for r in rows:
        pairs += [F.lit(r["rfm_code"]), F.lit(r["segment"])]
    return F.coalesce(F.create_map(*pairs)[c], F.lit(default))
