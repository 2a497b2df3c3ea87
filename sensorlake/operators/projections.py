"""Column-level operators: name folding, prefixing and ordered projection."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def fold_column_names(df: DataFrame) -> DataFrame:
    """Lower-case and strip every column name.

    Raises ``ValueError`` when two names become equal, instead of silently
    producing an ambiguous table.
    """
    folded = [c.strip().lower() for c in df.columns]
    seen: dict[str, str] = {}
    for raw, f in zip(df.columns, folded):
        if f in seen:
            raise ValueError(f"columns {seen[f]!r} and {raw!r} both fold to {f!r}")
        seen[f] = raw
    return df.toDF(*folded)


def prefix_columns(df: DataFrame, prefix: str, keep: Iterable[str] = ()) -> DataFrame:
    """Prefix every column except those in ``keep`` (one projection)."""
    keep = set(keep)
    return df.withColumnsRenamed({c: prefix + c for c in df.columns if c not in keep})


def require_columns(df: DataFrame, columns: Iterable[str], what: str) -> None:
    """Fail early when an input lacks a column.

    ``F.col("user")`` on a table without ``user`` would otherwise resolve to
    the current OS user in some contexts; a clear error is better.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks columns {missing}; has {df.columns}")
