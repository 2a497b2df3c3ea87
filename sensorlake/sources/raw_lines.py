"""Raw landing lines: classification, typed rows, quarantine and audits.

Input is a table of raw JSON Lines, one row per line, with ``file_path``
(``<entity>/landing/<date>/<file>``), ``line_no``, ``line`` and
``file_modified``.  Each line gets a status:

* ``skipped``     - empty after trimming white space;
* ``quarantined`` - not exactly one JSON value (``not_json``), a value that
  is not an object (``not_object``), or an object with two keys equal after
  folding (``key_collision``);
* ``loaded``      - becomes one typed row of its entity, keys folded to the
  canonical lower-case columns, other keys ignored.

Everything is a column expression over the line, so a line is parsed where
it is read, with no shuffle, and bad lines never reach a zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions import json_values as J
from sensorlake.schemas import CUSTOMER_TIME_COLUMNS, ENTITY_SCHEMAS

STATUS_COLUMNS = ["file_path", "line_no", "entity", "status"]
QUARANTINE_COLUMNS = ["file_path", "line_no", "entity", "reason"]


def entity_of(file_path) -> F.Column:
    """First segment of a landing file path."""
    return F.substring_index(file_path, "/", 1)


def classify(lines: DataFrame) -> DataFrame:
    """Lines with ``entity``, ``text`` (stripped), ``keys``, ``reason`` and ``status`` added.

    Turns ``spark.sql.variant.allowDuplicateKeys`` on for the session: Spark
    otherwise refuses a whole line for a key repeated in a nested object,
    which no landing column reads.  Repeated top-level keys are found here.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = J.strip_line(F.col("line"))
    keys = J.object_keys(F.col("text"))
    reason = (
        F.when(F.col("text") == "", F.lit(None))
        .when(~J.single_json_value(F.col("text")), "not_json")
        .when(F.col("keys").isNull(), "not_object")
        .when(J.keys_collide(F.col("keys")), "key_collision")
    )
    status = (
        F.when(F.col("text") == "", "skipped").when(F.col("reason").isNotNull(), "quarantined").otherwise("loaded")
    )
    return (
        lines.withColumn("entity", entity_of(F.col("file_path")))
        .withColumn("text", text)
        .withColumn("keys", keys)
        .withColumn("reason", reason)
        .withColumn("status", status)
    )


def _convert(field: T.StructField, entity: str) -> F.Column:
    """The typed value of one canonical column, from its projected value, kind and text."""
    v, kind, text = F.col(f"{field.name}__v"), F.col(f"{field.name}__k"), F.col(f"{field.name}__t")
    if entity == "customer" and field.name in CUSTOMER_TIME_COLUMNS:
        return J.as_epoch_millis(v, kind, text)
    if isinstance(field.dataType, T.LongType):
        return J.as_bigint(v, kind, text)
    if isinstance(field.dataType, T.DoubleType):
        return J.as_double(v, kind, text)
    if isinstance(field.dataType, T.DateType):
        return J.as_date(v, kind, text)
    return J.as_string(v, kind)


def _field_values(good: DataFrame, entity: str, keep: list[str]) -> DataFrame:
    """Good lines with value, JSON kind and trimmed text of each canonical column."""
    fields = good.select(*keep, J.folded_fields(F.col("text"), F.col("keys")).alias("__f"))
    cols = []
    for field in ENTITY_SCHEMAS[entity].fields:
        cols.append(F.col("__f")[field.name].alias(f"{field.name}__v"))
    with_values = fields.select(*keep, *cols)
    kinds = [J.kind_of(F.col(f"{f.name}__v")).alias(f"{f.name}__k") for f in ENTITY_SCHEMAS[entity].fields]
    with_kinds = with_values.select("*", *kinds)
    texts = [
        J.text_of(F.col(f"{f.name}__v"), F.col(f"{f.name}__k")).alias(f"{f.name}__t")
        for f in ENTITY_SCHEMAS[entity].fields
    ]
    return with_kinds.select("*", *texts)


def typed_rows(classified: DataFrame, entity: str) -> DataFrame:
    """Loaded lines of ``entity`` as typed rows keyed by ``file_path`` and ``line_no``."""
    schema = ENTITY_SCHEMAS[entity]
    good = classified.where((F.col("status") == "loaded") & (F.col("entity") == entity))
    values = _field_values(good, entity, ["file_path", "line_no"])
    return values.select(
        "file_path",
        "line_no",
        *[_convert(f, entity).cast(f.dataType).alias(f.name) for f in schema.fields],
    )


def quarantine(classified: DataFrame) -> DataFrame:
    """Bad lines with their reason."""
    return classified.where(F.col("status") == "quarantined").select(*QUARANTINE_COLUMNS)


def store_quarantine(classified: DataFrame, folder: str) -> DataFrame:
    """Write the bad lines as a table, and their number per entity as another beside it; returns the first."""
    spark = classified.sparkSession
    quarantine(classified).write.parquet(f"{folder}/quarantine")
    stored = spark.read.parquet(f"{folder}/quarantine")
    stored.groupBy("entity").agg(F.count("*").alias("lines")).write.parquet(f"{folder}/quarantine_counts")
    return stored


def statuses(classified: DataFrame) -> DataFrame:
    return classified.select(*STATUS_COLUMNS)


def cast_failures(classified: DataFrame) -> DataFrame:
    """Per entity and canonical column: values present in good lines, and those that failed to convert."""
    parts = []
    for entity, schema in ENTITY_SCHEMAS.items():
        good = classified.where((F.col("status") == "loaded") & (F.col("entity") == entity))
        values = _field_values(good, entity, [])
        aggs = []
        for field in schema.fields:
            is_present = J.present(F.col(f"{field.name}__v"), F.col(f"{field.name}__k"))
            failed = is_present & _convert(field, entity).isNull()
            aggs.append(F.sum(is_present.cast("long")).alias(f"{field.name}__present"))
            aggs.append(F.sum(failed.cast("long")).alias(f"{field.name}__failures"))
        stats = values.agg(*aggs)
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(field.name).alias("column_name"),
                        F.coalesce(F.col(f"{field.name}__present"), F.lit(0)).cast("bigint").alias("present"),
                        F.coalesce(F.col(f"{field.name}__failures"), F.lit(0)).cast("bigint").alias("failures"),
                    )
                    for field in schema.fields
                ]
            )
        )
        parts.append(
            stats.select(rows.alias("r")).select(F.lit(entity).alias("entity"), "r.column_name", "r.present", "r.failures")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_spellings(classified: DataFrame) -> DataFrame:
    """Every raw key spelling in good lines, its canonical column and whether the schema knows it."""
    good = classified.where(F.col("status") == "loaded")
    keys = good.select("entity", F.explode("keys").alias("raw_key"))
    counts = keys.groupBy("entity", "raw_key").agg(F.count(F.lit(1)).alias("lines"))
    known = F.lit(False)
    for entity, schema in ENTITY_SCHEMAS.items():
        names = [f.name for f in schema.fields]
        known = known | ((F.col("entity") == entity) & J.fold_key(F.col("raw_key")).isin(*names))
    return counts.select(
        "entity", "raw_key", J.fold_key(F.col("raw_key")).alias("canonical"), known.alias("known"), "lines"
    )


def inferred_schema(classified: DataFrame) -> DataFrame:
    """Per entity and raw key: the type that Spark's JSON reader infers from all good lines.

    Keys are taken as written and types are merged across lines; the
    aggregation is partial per task, so only one row per key and task is
    shuffled.  As in the reader, numbers with a fraction are ``double``, and
    values without a common type, or all null, are ``string``.
    """
    merged = F.schema_of_variant_agg("v")
    for pattern, name in (("DECIMAL\\(\\d+,[1-9]\\d*\\)", "DOUBLE"), ("VARIANT|VOID", "STRING"), ("OBJECT<", "STRUCT<")):
        merged = F.regexp_replace(merged, pattern, name)
    objects = classified.where(F.col("reason").isNull() & (F.col("status") == "loaded"))
    fields = objects.select(
        "entity", F.explode(F.variant_get(F.try_parse_json(F.col("text")), "$", "map<string,variant>")).alias("k", "v")
    )
    return fields.groupBy("entity", F.col("k").alias("column_name")).agg(
        F.lower(merged).alias("inferred_type"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(J.present(F.col("v"), J.kind_of(F.col("v"))).cast("long")).alias("non_null_lines"),
    )


def read_landing_files(spark, root: str, pattern: str = "*/landing/*/*.json") -> DataFrame:
    """Raw JSON Lines files under ``root`` as ``(file_path, line_no, line, file_modified)``.

    ``file_path`` is relative to ``root`` (``<entity>/landing/<date>/<file>``),
    so the entity is its first segment, as in a stored ``landing_lines``
    table.  Lines are numbered from 1 within each file, in file order: the
    text reader's row ids grow with the position in a file (splits of one
    file come in offset order), so a window per file orders them without a
    sort of the whole input.
    """
    from pyspark.sql import Window

    base = root.rstrip("/")
    raw = spark.read.text(f"{base}/{pattern}").select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("abs_path"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        F.monotonically_increasing_id().alias("__pos"),
    )
    rel = F.regexp_extract(F.col("abs_path"), r"([^/]+/landing/[^/]+/[^/]+)$", 1)
    line_no = F.row_number().over(Window.partitionBy("abs_path").orderBy("__pos"))
    return raw.select(
        rel.alias("file_path"), line_no.cast("bigint").alias("line_no"), "line", "file_modified"
    )
