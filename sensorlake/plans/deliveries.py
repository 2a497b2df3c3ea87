"""A lake at a lasting place, built from folders of raw JSON files and refreshed with each delivery.

``folder`` holds files of JSON Lines as ``<entity>/landing/<delivery>/<file>``.
``root`` keeps everything else, as tables of one store that later runs find:
the typed landing rows, which only grow, the lines that could not be read, the
five zones, and the zones' row counts after each delivery.  Each table notes
the deliveries that it holds, so a run that is repeated, or stopped and started
again, takes in nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.plans.incremental import refresh_lake
from sensorlake.plans.lake import Lake
from sensorlake.schemas import ENTITY_SCHEMAS, ZONE_TABLES
from sensorlake.sources import raw_lines as R
from sensorlake.sources.zones import ZoneStore

TABLES = {
    "quarantine": T.StructType().add("file_path", "string").add("line_no", "long").add("entity", "string").add("reason", "string"),
    "row_counts": T.StructType().add("delivery", "string").add("table_name", "string").add("row_count", "long"),
}


def lasting_store(spark: SparkSession, root: str) -> ZoneStore:
    """The store of the lake at ``root``, new or from earlier runs."""
    return ZoneStore(spark, root, schemas=TABLES)


def _append_once(store: ZoneStore, table: str, rows: DataFrame, delivery: str) -> None:
    """Add a delivery's rows to a stored table, unless it holds them already."""
    number, current = store.next_number(table), store.current(table)
    known = current.info["deliveries"] if current else []
    if delivery in known:
        return
    info = {"deliveries": [*known, delivery]}
    if current:
        store.update(table, rows, [], info, current)
    else:
        store.write(table, rows, info, seq=number)


def take_in_files(store: ZoneStore, folder: str, delivery: str) -> None:
    """Add a delivery's lines to the typed landing tables, and those that can't be read to ``quarantine``."""
    lines = R.classify(R.read_landing_files(store.spark, folder, f"*/landing/{delivery}/*"))
    _append_once(store, "quarantine", R.quarantine(lines), delivery)
    for entity in ENTITY_SCHEMAS:
        _append_once(store, f"{entity}_landing", R.typed_rows(lines, entity).drop("file_path", "line_no"), delivery)


def take_delivery(store: ZoneStore, folder: str, delivery: str) -> None:
    """Take in a delivery's files, build the five zones or refresh them, and note their row counts.

    Deliveries are taken one after another; an empty one changes nothing.
    """
    take_in_files(store, folder, delivery)
    lake = Lake(store, {})
    if not all(store.exists(name) for name in ZONE_TABLES):
        lake.run("first build")
    refresh_lake(lake)
    counts = lake.row_counts().select(F.lit(delivery).alias("delivery"), "table_name", "row_count")
    _append_once(store, "row_counts", counts, delivery)
