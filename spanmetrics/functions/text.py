"""Column expressions that normalise the dirty text of the extracts.

All of them are native Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanmetrics.config import DAY_FIRST_DATE, ISO_DATE, MARKETS


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lower_trim(col: str | Column) -> Column:
    """Trimmed, lower-case text (status, channel, category codes)."""
    return F.lower(F.trim(_c(col)))


def title_words(col: str | Column) -> Column:
    """Trimmed text with each space-separated word capitalised, the rest lower-case."""
    return F.initcap(F.trim(_c(col)))


def blank_to_null(col: str | Column) -> Column:
    """Trimmed text, with empty strings turned into NULL."""
    t = F.trim(_c(col))
    return F.when(t != "", t)


def placeholder_to(col: str | Column, placeholders: Iterable[str], fill: str | None) -> Column:
    """Map NULL and placeholder texts (trimmed, any case) to ``fill``."""
    t = F.trim(_c(col))
    is_placeholder = t.isNull() | F.lower(t).isin(list(placeholders))
    return F.when(is_placeholder, F.lit(fill)).otherwise(t)


def parse_money(col: str | Column) -> Column:
    """Read '79.20', '79,20', '79.20 EUR' or '79,20 EUR' as DECIMAL(12,2); NULL if unreadable."""
    t = F.regexp_replace(F.trim(_c(col)), " EUR$", "")
    return F.regexp_replace(t, ",", ".").try_cast("decimal(12,2)")


def parse_iso_date(col: str | Column) -> Column:
    """yyyy-MM-dd with strict calendar checks; impossible dates give NULL."""
    return F.try_to_date(_c(col), ISO_DATE)


def parse_mixed_date(col: str | Column) -> Column:
    """yyyy-MM-dd, else dd/MM/yyyy; NULL when neither reads."""
    c = _c(col)
    return F.coalesce(F.try_to_date(c, ISO_DATE), F.try_to_date(c, DAY_FIRST_DATE))


def lookup(key: Column, mapping: Mapping[str, str], default: Column | str | None = None) -> Column:
    """CASE expression over a small fixed mapping (no join, no broadcast)."""
    expr = None
    for k, v in mapping.items():
        expr = (F.when(key == k, F.lit(v))) if expr is None else expr.when(key == k, F.lit(v))
    fallback = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(fallback)


def market_code(col: str | Column) -> Column:
    """Market code from a code or country name in any case and padding; 'UNMAPPED' otherwise."""
    key = F.lower(F.trim(_c(col)))
    mapping = {}
    for code, name in MARKETS.items():
        mapping[code.lower()] = code
        mapping[name.lower()] = code
    return lookup(key, mapping, "UNMAPPED")


def market_name(code: str | Column) -> Column:
    """Country name of a market code; NULL for anything else."""
    return lookup(_c(code), MARKETS, None)
