"""Label and value helpers that reproduce the source system's string rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_label(*parts, sep: str = " ") -> Column:
    """Join parts with ``sep``; a NULL part counts as empty and the separator stays.

    ``concat_label(first, last)`` gives ``'Rui '`` for a NULL last name, which
    is what the source database's CONCAT produced.  (Spark's ``concat`` would
    give NULL and ``concat_ws`` would drop the separator.)
    """
    cols = [F.coalesce(p if isinstance(p, Column) else F.col(p), F.lit("")) for p in parts]
    return F.concat_ws(sep, *cols)


def coalesce_zero(c, dtype: str = "decimal(18,2)") -> Column:
    """A NULL measure shown as zero of the given type."""
    col = c if isinstance(c, Column) else F.col(c)
    return F.coalesce(col, F.lit(0).cast(dtype)).cast(dtype)


def detect_changes(pairs: list[tuple[Column, Column]], collation: str | None = None) -> Column:
    """True when any tracked attribute differs.

    Comparison is binary and NULL-safe by default; with a collation name (for
    example ``UNICODE_CI_RTRIM``) both sides are compared under it.
    """
    out = F.lit(False)
    for a, b in pairs:
        if collation:
            a, b = F.collate(a, collation), F.collate(b, collation)
        out = out | ~a.eqNullSafe(b)
    return out
