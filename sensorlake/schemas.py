"""Table schemas of the lake.

Every zone is typed: numeric times are epoch milliseconds (``bigint``),
``birthday`` is a ``date`` and column names are lower case.  A JSON round
trip loses types (and drops all-null columns), so zones are always read back
with these schemas rather than inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customername", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("birthday", T.DateType()),
        T.StructField("serialnumber", T.StringType()),
        T.StructField("registrationdate", T.LongType()),
        T.StructField("lastupdatedate", T.LongType()),
        T.StructField("sharewithresearchasofdate", T.LongType()),
        T.StructField("sharewithpublicasofdate", T.LongType()),
    ]
)

ACCELEROMETER_SCHEMA = T.StructType(
    [
        T.StructField("user", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ]
)

STEP_TRAINER_SCHEMA = T.StructType(
    [
        T.StructField("sensorreadingtime", T.LongType()),
        T.StructField("serialnumber", T.StringType()),
        T.StructField("distancefromobject", T.DoubleType()),
    ]
)

MACHINE_LEARNING_SCHEMA = T.StructType(
    [
        T.StructField("sensorreadingtime", T.StringType()),
        T.StructField("serialnumber", T.StringType()),
        T.StructField("distancefromobject", T.DoubleType()),
        T.StructField("join_email", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("accel_x", T.DoubleType()),
        T.StructField("accel_y", T.DoubleType()),
        T.StructField("accel_z", T.DoubleType()),
    ]
)

CUSTOMER_COLUMNS = [f.name for f in CUSTOMER_SCHEMA.fields]
ACCELEROMETER_COLUMNS = [f.name for f in ACCELEROMETER_SCHEMA.fields]
STEP_TRAINER_COLUMNS = [f.name for f in STEP_TRAINER_SCHEMA.fields]
MACHINE_LEARNING_COLUMNS = [f.name for f in MACHINE_LEARNING_SCHEMA.fields]

# Customer columns that hold a record time; raw JSON may write them as an ISO
# date or timestamp, which ingest converts to epoch milliseconds.
CUSTOMER_TIME_COLUMNS = (
    "registrationdate",
    "lastupdatedate",
    "sharewithresearchasofdate",
    "sharewithpublicasofdate",
)

# Entity (first segment of a landing file path) -> typed schema of its rows.
ENTITY_SCHEMAS = {
    "customer": CUSTOMER_SCHEMA,
    "accelerometer": ACCELEROMETER_SCHEMA,
    "step_trainer": STEP_TRAINER_SCHEMA,
}

# Lake table name -> schema, for the three landing tables and the five zones.
TABLE_SCHEMAS = {
    "customer_landing": CUSTOMER_SCHEMA,
    "accelerometer_landing": ACCELEROMETER_SCHEMA,
    "step_trainer_landing": STEP_TRAINER_SCHEMA,
    "customer_trusted": CUSTOMER_SCHEMA,
    "accelerometer_trusted": ACCELEROMETER_SCHEMA,
    "customer_curated": CUSTOMER_SCHEMA,
    "step_trainer_trusted": STEP_TRAINER_SCHEMA,
    "machine_learning_curated": MACHINE_LEARNING_SCHEMA,
}

LANDING_TABLES = ("customer_landing", "accelerometer_landing", "step_trainer_landing")
ZONE_TABLES = (
    "customer_trusted",
    "accelerometer_trusted",
    "customer_curated",
    "step_trainer_trusted",
    "machine_learning_curated",
)


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL, e.g. ``user STRING, timestamp BIGINT``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
