"""sensorlake: a consent-aware sensor data lake on Apache Spark.

Customer, accelerometer and step-trainer records move from a landing zone
through a trusted zone to a curated, time-paired training table.  Only the
data of customers who agreed to research use travels past the landing zone.

Layout:

* ``functions``  - column expressions (key normalisation, consent, typed JSON values)
* ``operators``  - reusable DataFrame operators (dedup, semi joins, time join, audits, sketches)
* ``sources``    - reading landing tables, parsing raw JSON lines, zone storage, catalog
* ``plans``      - the zone jobs, the lake runs and the analysis reports
* ``streaming``  - the same jobs as Structured Streaming queries
"""

from sensorlake.schemas import (
    ACCELEROMETER_COLUMNS,
    CUSTOMER_COLUMNS,
    STEP_TRAINER_COLUMNS,
)

__all__ = ["ACCELEROMETER_COLUMNS", "CUSTOMER_COLUMNS", "STEP_TRAINER_COLUMNS"]
