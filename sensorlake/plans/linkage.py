"""People registered twice, under another email and another device.

Two customer records are taken for one person's if their names are at most two
edits apart and the last ten digits of their phones differ in one place at
most.  One of the number's halves is then equal, and of three equal parts of
the shorter name one stands unchanged in the longer, moved by no more than the
edits allow.  Records are compared only where both agree, so a number typed in
by many people does not make all of them meet, and no match is missed.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.operators.components import connected_components
from sensorlake.plans.models import identity_graph, identity_node
from sensorlake.session import checkpoint_root
from sensorlake.sources.tables import read_table

MOST_EDITS = 2
PARTS = MOST_EDITS + 1
DIGITS = 10


@F.pandas_udf(T.StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Texts in composed Unicode form (NFC)."""
    return texts.str.normalize("NFC")


def people_of(customers: DataFrame) -> DataFrame:
    """``name`` and ``number`` as they are compared, beside the columns of ``customers``.

    Records with a null or blank name or fewer than ten digits are left out.
    """
    digits = F.regexp_replace("phone", "[^0-9]", "")
    known = customers.where((F.length(digits) >= DIGITS) & F.col("customername").rlike("[^ \t]"))
    name = F.trim(F.regexp_replace(F.lower(composed("customername")), "[ \t]+", " "))
    return known.withColumns({"name": name, "number": F.right(digits, F.lit(DIGITS))})


def _part(length: Column, number: int, moved: int = 0) -> Column:
    """Hash of the part ``number`` that a name of ``length`` has, read from ``name`` ``moved`` places on."""
    start, end = (F.floor(length * n / PARTS).cast("int") for n in (number, number + 1))
    inside = (length > 0) & (start + moved >= 0) & (end + moved <= F.length("name"))
    return F.when(inside, F.xxhash64(length, F.lit(number), F.substring("name", start + moved + 1, end - start)))


def _keyed(people: DataFrame, parts: list[Column], side: str) -> DataFrame:
    """One row for each half of a person's number and each of ``parts``."""
    half = DIGITS // 2
    halves = F.array(F.xxhash64(F.lit(0), F.substring("number", 1, half)), F.xxhash64(F.lit(1), F.substring("number", half + 1, half)))
    rows = people.select("name", "number", F.explode(F.array_distinct(F.array(*parts))).alias("part"), halves.alias("halves"))
    rows = rows.where("part is not null").select(F.struct("name", "number").alias(side), "part", F.explode("halves").alias("half"))
    return rows


def matching_people(people: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of (``name``, ``number``) that may be one person, each pair once.

    Everyone is paired with themselves too.  Work grows with the number of
    different people that share half a number and part of a name.
    """
    people = people.select("name", "number").distinct()
    length = F.length("name")
    kept = [_part(length, n) for n in range(PARTS)]
    # where part n of a name can stand in one that is longer by ``more``: neither the
    # edits before it nor those after it can be more than the other parts leave over
    sought = [
        _part(length - more, n, moved)
        for more in range(MOST_EDITS + 1)
        for n in range(PARTS)
        for moved in range(max(-n, more - (MOST_EDITS - n)), min(n, more + MOST_EDITS - n) + 1)
    ]
    met = _keyed(people, kept, "a").join(_keyed(people, sought, "b"), ["part", "half"])
    places = reduce(add, ((F.substring("a.number", i, 1) != F.substring("b.number", i, 1)).cast("int") for i in range(1, DIGITS + 1)))
    once = (F.length("a.name") < F.length("b.name")) | (F.col("a") <= F.col("b"))
    near = F.levenshtein("a.name", "b.name", MOST_EDITS) >= 0
    return met.where(once & (places <= 1) & near).select("a", "b").distinct()


def linked_clusters(customers: DataFrame) -> DataFrame:
    """``cluster_a``, ``cluster_b`` and ``same_number`` for identity clusters that may belong to one person.

    Clusters are those of shared emails and devices.  Records with neither an
    email nor a device belong to none.
    """
    checkpoint_root(customers.sparkSession)
    clusters = connected_components(*identity_graph(customers))
    node = F.coalesce(identity_node("email", "email"), identity_node("serial", "serialnumber"))
    placed = people_of(customers).select(node.alias("node"), F.struct("name", "number").alias("person")).dropna(subset="node")
    placed = placed.distinct().join(clusters, "node").select("person", "label").distinct().checkpoint()
    pairs = matching_people(placed.select("person.*"))
    for side in ("a", "b"):
        pairs = pairs.join(placed.select(F.col("person").alias(side), F.col("label").alias(f"in_{side}")), side)
    return (
        pairs.where("in_a <> in_b")
        .groupBy(F.least("in_a", "in_b").alias("cluster_a"), F.greatest("in_a", "in_b").alias("cluster_b"))
        .agg(F.max(F.col("a.number") == F.col("b.number")).alias("same_number"))
    )


def customer_record_linkage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity clusters over all customer deliveries that may belong to one person."""
    first, *later = (read_table(spark, tables_dir, f"customer_landing{d}") for d in ("", "_delta", "_delta_2"))
    return linked_clusters(reduce(DataFrame.unionByName, later, first))
