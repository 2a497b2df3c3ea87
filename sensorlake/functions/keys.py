"""Key normalisation, the consent test and the survivor ordering.

All three are plain Catalyst expressions, so they stay inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.schemas import CUSTOMER_COLUMNS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Join-key normalisation: strip leading and trailing spaces, then lower-case.

    Only U+0020 is stripped (Spark's ``trim``); a tab stays part of the key, and
    null stays null.  A blank key becomes the empty string, which matches other
    blank keys.
    """
    return F.lower(F.trim(_col(c)))


def consents(c: str | Column = "sharewithresearchasofdate") -> Column:
    """True where the research-consent marker is a positive time.

    Null, 0 and -1 all mean "no consent".  ``null > 0`` is null, which a
    filter drops, so the null test is implicit; ``coalesce`` makes the result
    a proper boolean for reporting.
    """
    return F.coalesce(_col(c) > F.lit(0), F.lit(False))


def survivor_order(columns: Sequence[str] = CUSTOMER_COLUMNS) -> list[Column]:
    """Total order that picks the one surviving record of a group.

    Greatest ``lastupdatedate`` first, then every column ascending in table
    order; nulls last throughout.  Strings compare by code point (Spark's
    binary UTF-8 order), so the pick is deterministic and independent of input
    order or partitioning.
    """
    return [F.col("lastupdatedate").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in columns
    ]
