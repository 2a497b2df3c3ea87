"""Analysis reports over the lake, as callables of ``(spark, tables_dir)``.

Each report declares one plan over the landing tables and the zones derived
from them in memory (:func:`sensorlake.plans.jobs.zone_frames`).  Facts are
aggregated to one row per key before they meet another table, so hot owners
and busy instants are cut down map-side and no report materialises the
m x n pairs of the time join just to count them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.keys import consents, norm, survivor_order
from sensorlake.operators.dedup import count_copies, distinct_rows, keep_survivor
from sensorlake.operators.joins import anti_join, lookup_join
from sensorlake.operators.sketches import approx_distinct_count, approx_quantiles, heavy_hitters
from sensorlake.plans import zones as Z
from sensorlake.plans.jobs import zone_frames
from sensorlake.schemas import CUSTOMER_COLUMNS
from sensorlake.session import scratch_dir
from sensorlake.sources.tables import read_table
from sensorlake.sources.zones import ZoneStore

ROWS_PER_TASK = 500_000


def _rows():
    """``count(*)`` as a column expression."""
    return F.count(F.lit(1))


def _zero_if_null(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- readings -----------------------------------------------------------------


def top_reading_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` owners with the most landing readings (ties by owner).

    Counts are aggregated map-side; ``orderBy(...).limit(k)`` plans as a
    per-partition top-k, so only ``k`` rows per task reach the final merge.
    """
    a = read_table(spark, tables_dir, "accelerometer_landing")
    counts = (
        a.select(norm("user").alias("user"))
        .where(F.col("user").isNotNull())
        .groupBy("user")
        .agg(_rows().alias("readings"))
    )
    top = counts.orderBy(F.col("readings").desc(), F.col("user").asc()).limit(k)
    # rank the k rows: sort them as one small array (most readings first, then
    # user) and number its elements
    ordered = top.agg(F.sort_array(F.collect_list(F.struct((-F.col("readings")).alias("neg"), "user"))).alias("a"))
    ranked = ordered.select(F.posexplode("a").alias("i", "r"))
    return ranked.select(
        (F.col("i") + 1).cast("int").alias("rank"), F.col("r.user").alias("user"), (-F.col("r.neg")).alias("readings")
    )


def distinct_reading_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every normalised owner of the landing readings (null as its own row) with its row count."""
    a = read_table(spark, tables_dir, "accelerometer_landing")
    return a.groupBy(norm("user").alias("user")).agg(_rows().alias("readings"))


def reading_user_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct owners, raw and normalised; null counts as one value when present."""
    a = read_table(spark, tables_dir, "accelerometer_landing")
    n = norm("user")
    return a.agg(
        (F.count_distinct("user") + F.max(F.col("user").isNull().cast("long"))).alias("raw_users"),
        (F.count_distinct(n) + F.max(n.isNull().cast("long"))).alias("normalised_users"),
    ).select(
        F.coalesce("raw_users", F.lit(0)).cast("bigint").alias("raw_users"),
        F.coalesce("normalised_users", F.lit(0)).cast("bigint").alias("normalised_users"),
    )


def accelerometer_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing readings with exact duplicate rows removed (null equals null)."""
    return distinct_rows(read_table(spark, tables_dir, "accelerometer_landing"))


def duplicate_reading_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings delivered more than once, per table, with their number of copies."""
    a = read_table(spark, tables_dir, "accelerometer_landing")
    s = read_table(spark, tables_dir, "step_trainer_landing")
    acc = (
        count_copies(a, ["user", "timestamp", "x", "y", "z"])
        .where(F.col("copies") >= 2)
        .select(
            F.lit("accelerometer_landing").alias("table_name"),
            F.col("user").alias("owner"),
            F.col("timestamp").alias("reading_time"),
            "copies",
        )
    )
    step = (
        count_copies(s, ["sensorreadingtime", "serialnumber", "distancefromobject"])
        .where(F.col("copies") >= 2)
        .select(
            F.lit("step_trainer_landing").alias("table_name"),
            F.col("serialnumber").alias("owner"),
            F.col("sensorreadingtime").alias("reading_time"),
            "copies",
        )
    )
    return acc.unionByName(step)


def approx_distinct_reading_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct normalised owners (HyperLogLog++, 0.5% standard error)."""
    a = read_table(spark, tables_dir, "accelerometer_landing")
    return a.agg(
        approx_distinct_count(norm("user")).alias("estimated_users"),
        F.count("user").cast("bigint").alias("exact_rows"),
    )


def approx_heavy_reading_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owners with at least 1% of the non-null readings, from one frequent-items sketch."""
    a = read_table(spark, tables_dir, "accelerometer_landing")
    return heavy_hitters(a, norm("user"), share=0.01).select(
        F.col("value").alias("user"), F.col("estimate").alias("estimated_readings")
    )


# --- customers ----------------------------------------------------------------


def customer_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current record of each device (normalised serial), whatever its consent."""
    c = read_table(spark, tables_dir, "customer_landing")
    return latest_version(c)


def latest_version(customers: DataFrame) -> DataFrame:
    """One row per normalised serial (nulls one group), survivor rule on raw values."""
    keyed = customers.withColumn("__serial", norm("serialnumber"))
    return keep_survivor(keyed, ["__serial"], survivor_order()).select(
        *[F.col("__serial").alias(c) if c == "serialnumber" else F.col(c) for c in CUSTOMER_COLUMNS]
    )


def customer_latest_by_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently updated record per normalised email, whatever its consent."""
    c = read_table(spark, tables_dir, "customer_landing").withColumn("email", norm("email"))
    return keep_survivor(c, ["email"], survivor_order())


def serial_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised serials that survive the trusted dedup in several raw spellings."""
    ct = zone_frames(spark, tables_dir)["customer_trusted"]
    return (
        ct.select(norm("serialnumber").alias("serialnumber"))
        .where(F.col("serialnumber").isNotNull())
        .groupBy("serialnumber")
        .agg(_rows().alias("spellings"))
        .where(F.col("spellings") >= 2)
    )


def email_normalization_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised emails written in two or more raw ways, with spellings and records."""
    c = read_table(spark, tables_dir, "customer_landing")
    per_raw = (
        c.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(_rows().alias("records"))
        .withColumn("norm_email", norm("email"))
    )
    return (
        per_raw.groupBy("norm_email")
        .agg(_rows().alias("spellings"), F.sum("records").alias("records"))
        .where(F.col("spellings") >= 2)
        .select(F.col("norm_email").alias("email"), "spellings", F.col("records").cast("bigint").alias("records"))
    )


def newer_row_without_consent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted records outdated by a newer landing record without consent."""
    c = read_table(spark, tables_dir, "customer_landing")
    trusted = Z.customer_trusted(c)
    latest_refusal = (
        c.where(~consents())
        .groupBy("serialnumber")
        .agg(F.max("lastupdatedate").alias("latest_update"))
        .withColumnRenamed("serialnumber", "__serial")
    )
    j = trusted.join(latest_refusal, trusted["serialnumber"].eqNullSafe(latest_refusal["__serial"]), "inner")
    return j.where(F.col("latest_update") > F.col("lastupdatedate")).select(
        "serialnumber", F.col("lastupdatedate").alias("trusted_update"), "latest_update"
    )


def customers_without_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted customers whose normalised email owns no landing reading."""
    t = zone_frames(spark, tables_dir)
    ct = t["customer_trusted"]
    owners = t["accelerometer_landing"].select(norm("user").alias("owner"))
    return anti_join(ct, norm(ct["email"]), owners)


def readings_before_consent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per curated customer: trusted readings, and those taken before the consent time."""
    t = zone_frames(spark, tables_dir)
    cc = t["customer_curated"].select("email", F.col("sharewithresearchasofdate").alias("consent_time"))
    at = _curated_owner_readings(t)
    j = at.join(cc, at["user"] == cc["email"], "inner")
    per = j.groupBy("email").agg(
        _rows().alias("readings"),
        F.sum((F.col("timestamp") < F.col("consent_time")).cast("long")).alias("readings_before"),
    )
    return cc.join(per, "email", "left").select(
        "email",
        "consent_time",
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        F.coalesce("readings_before", F.lit(0)).cast("bigint").alias("readings_before"),
    )


def second_device_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices of curated customers whose step readings are dropped because another record survived."""
    t = zone_frames(spark, tables_dir)
    cc = t["customer_curated"].select(
        F.col("email").alias("cur_email"), norm("serialnumber").alias("cur_serial")
    )
    devices = (
        t["customer_trusted"]
        .select(norm("email").alias("email"), norm("serialnumber").alias("serialnumber"))
        .where(F.col("serialnumber").isNotNull() & F.col("email").isNotNull())
        .distinct()
    )
    lost = devices.join(cc, devices["email"] == cc["cur_email"], "inner").where(
        ~F.col("serialnumber").eqNullSafe(F.col("cur_serial"))
    )
    step_counts = (
        t["step_trainer_landing"]
        .select(norm("serialnumber").alias("s"))
        .where(F.col("s").isNotNull())
        .groupBy("s")
        .agg(_rows().alias("lost_readings"))
    )
    return lost.join(step_counts, lost["serialnumber"] == step_counts["s"], "inner").select(
        "email", "serialnumber", "lost_readings"
    )


# --- rejects and coverage -----------------------------------------------------


def _rejected_store(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    store = ZoneStore(spark, scratch_dir(spark, name), fmt="parquet")
    store.write(name, df)
    return spark.read.parquet(store.current_path(name))


def accelerometer_rejected_rows(t: dict[str, DataFrame]) -> DataFrame:
    """Landing readings the trusted job drops, with the reason, values unchanged."""
    a = t["accelerometer_landing"]
    known = t["customer_landing"].select(norm("email").alias("k")).where(F.col("k").isNotNull()).distinct()
    trusted = Z.trusted_email_keys(t["customer_trusted"]).select(
        F.col("email").alias("tk"), F.lit(True).alias("trusted")
    ).where(F.col("tk").isNotNull())
    keys = known.join(trusted, known["k"] == trusted["tk"], "left").select(
        "k", F.coalesce("trusted", F.lit(False)).alias("trusted")
    )
    j = a.join(keys, norm(a["user"]) == keys["k"], "left")
    reason = (
        F.when(F.col("user").isNull(), "null_user")
        .when(F.col("k").isNull(), "unknown_user")
        .when(~F.col("trusted"), "not_trusted")
    )
    return j.select("user", "timestamp", "x", "y", "z", reason.alias("reason")).where(F.col("reason").isNotNull())


def accelerometer_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropped landing readings with reasons, stored as their own table."""
    return _rejected_store(spark, "accelerometer_rejected", accelerometer_rejected_rows(zone_frames(spark, tables_dir)))


def step_trainer_rejected_rows(t: dict[str, DataFrame]) -> DataFrame:
    """Landing step readings the trusted job drops, with the reason, values unchanged."""
    s = t["step_trainer_landing"]
    known = t["customer_landing"].select(norm("serialnumber").alias("k")).where(F.col("k").isNotNull()).distinct()
    curated = (
        t["customer_curated"]
        .select(norm("serialnumber").alias("ck"))
        .where(F.col("ck").isNotNull())
        .distinct()
        .withColumn("curated", F.lit(True))
    )
    keys = known.join(curated, known["k"] == curated["ck"], "left").select(
        "k", F.coalesce("curated", F.lit(False)).alias("curated")
    )
    j = s.join(keys, norm(s["serialnumber"]) == keys["k"], "left")
    reason = (
        F.when(F.col("serialnumber").isNull(), "null_serial")
        .when(F.col("k").isNull(), "unknown_serial")
        .when(~F.col("curated"), "not_curated")
    )
    return j.select("sensorreadingtime", "serialnumber", "distancefromobject", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def step_trainer_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropped landing step readings with reasons, stored as their own table."""
    return _rejected_store(spark, "step_trainer_rejected", step_trainer_rejected_rows(zone_frames(spark, tables_dir)))


def consent_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct non-null owners at every table of the lake."""
    t = zone_frames(spark, tables_dir)
    owner = {
        "customer_landing": norm("email"),
        "customer_trusted": norm("email"),
        "customer_curated": norm("email"),
        "accelerometer_landing": norm("user"),
        "accelerometer_trusted": norm("user"),
        "step_trainer_landing": norm("serialnumber"),
        "step_trainer_trusted": norm("serialnumber"),
        "machine_learning_curated": F.col("join_email"),
    }
    parts = []
    for name, o in owner.items():
        if name == "machine_learning_curated":
            parts.append(_training_table_funnel(t))
            continue
        parts.append(
            t[name].agg(_rows().alias("rows"), F.count_distinct(o).alias("owners")).select(
                F.lit(name).alias("table_name"), F.col("rows").cast("bigint"), F.col("owners").cast("bigint")
            )
        )
    return _union(parts)


def _curated_owner_readings(t: dict[str, DataFrame]) -> DataFrame:
    """Readings of curated customers, owner normalised.

    Curated emails are trusted emails, so filtering the landing readings by
    them gives exactly the trusted readings of curated customers.
    """
    return Z.curated_readings(t["accelerometer_landing"], t["customer_curated"])


def _fanout_inputs(t: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Curated readings A and trusted step rows S, as the training table joins them."""
    a = _curated_owner_readings(t)
    s = t["step_trainer_trusted"]
    return a, s


def _per_owner_pairs(t: dict[str, DataFrame]) -> DataFrame:
    """Training-table rows per owner email, from per-key counts (no pairs materialised)."""
    a, s = _fanout_inputs(t)
    a_counts = a.where(F.col("timestamp").isNotNull()).groupBy("user", "timestamp").agg(_rows().alias("m"))
    s_counts = (
        s.where(F.col("sensorreadingtime").isNotNull())
        .groupBy(F.col("sensorreadingtime").alias("t"))
        .agg(_rows().alias("n"))
    )
    j = a_counts.join(s_counts, a_counts["timestamp"] == s_counts["t"], "inner")
    return j.groupBy("user").agg(F.sum(F.col("m") * F.col("n")).alias("pairs"))


def _training_table_funnel(t: dict[str, DataFrame]) -> DataFrame:
    per_owner = _per_owner_pairs(t)
    return per_owner.agg(
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("rows"),
        F.count_distinct("user").cast("bigint").alias("owners"),
    ).select(F.lit("machine_learning_curated").alias("table_name"), "rows", "owners")


def time_join_fanout_rows(t: dict[str, DataFrame]) -> DataFrame:
    a, s = _fanout_inputs(t)
    a_counts = (
        a.where(F.col("timestamp").isNotNull())
        .groupBy(F.col("timestamp").alias("t"))
        .agg(_rows().alias("accel_rows"))
    )
    s_counts = (
        s.where(F.col("sensorreadingtime").isNotNull())
        .groupBy(F.col("sensorreadingtime").alias("t"))
        .agg(_rows().alias("step_rows"))
    )
    return a_counts.join(s_counts, "t", "inner").select(
        "t", "accel_rows", "step_rows", (F.col("accel_rows") * F.col("step_rows")).alias("pairs")
    )


def time_join_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instant: readings and step rows meeting in the time join, and the pairs they make."""
    return time_join_fanout_rows(zone_frames(spark, tables_dir))


def approx_time_join_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the training table before building it, from per-instant counts.

    Each side is reduced to one count per instant map-side, and the counts
    are joined; the product sum is the join size, computed without forming a
    single pair.
    """
    t = zone_frames(spark, tables_dir)
    a, s = _fanout_inputs(t)
    pairs = time_join_fanout_rows(t).agg(F.coalesce(F.sum("pairs"), F.lit(0)).cast("double").alias("estimated_pairs"))
    na = a.agg(_rows().cast("bigint").alias("accel_rows"))
    ns = s.agg(_rows().cast("bigint").alias("step_rows"))
    return _one_row(pairs, na, ns)


def _one_row(*parts: DataFrame) -> DataFrame:
    """Put several one-row aggregates with distinct columns side by side.

    The rows are stacked (each filling only its own columns) and folded with
    one aggregate, so no join, and no cross join, is needed.
    """
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    cols = [c for p in parts for c in p.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def same_owner_sensor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows where the device and the accelerometer belong to the same curated customer."""
    t = zone_frames(spark, tables_dir)
    return Z.machine_learning_curated(
        t["step_trainer_trusted"], t["accelerometer_trusted"], t["customer_curated"], same_owner=True
    )


def cross_owner_pair_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the training table pairs one customer's device with another's readings."""
    t = zone_frames(spark, tables_dir)
    total = time_join_fanout_rows(t).agg(F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("total_pairs"))
    same = Z.machine_learning_curated(
        t["step_trainer_trusted"], t["accelerometer_trusted"], t["customer_curated"], same_owner=True
    ).agg(_rows().cast("bigint").alias("same_owner_pairs"))
    out = _one_row(total, same)
    cross = F.col("total_pairs") - F.col("same_owner_pairs")
    return out.select(
        "total_pairs",
        "same_owner_pairs",
        cross.alias("cross_owner_pairs"),
        F.when(F.col("total_pairs") > 0, cross / F.col("total_pairs")).cast("double").alias("cross_owner_share"),
    )


def _tasks_for(spark: SparkSession, *tables: DataFrame) -> int:
    """Enough tasks to give each ``ROWS_PER_TASK`` rows of the tables at most, if they are dealt evenly."""
    rows = sum(table.count() for table in tables)
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def curated_customer_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per curated customer: trusted readings, trusted step rows, training rows and same-owner rows.

    Readings and step rows, the latter under the owner of their device, are
    brought together by instant and counted there, so no pair is formed.  Only
    the sums per owner meet the customers.  The number of tasks follows the
    number of rows, so a task holds no more of them in a larger lake.
    """
    t = zone_frames(spark, tables_dir)
    cc = t["customer_curated"].select("email", norm("serialnumber").alias("serialnumber"))
    devices = cc.where(F.col("serialnumber").isNotNull()).groupBy("serialnumber").agg(F.collect_list("email").alias("owners"))
    s = t["step_trainer_trusted"]
    owned = lookup_join(s, s["serialnumber"], devices, "serialnumber", spread=s["sensorreadingtime"])
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    # A device registered under several emails gives a row for each, but is one step row of its instant.
    steps = owned.select(F.col("sensorreadingtime").alias("t"), F.posexplode("owners").alias("place", "user")).select(
        "t", "user", none.alias("m"), one.alias("own"), F.when(F.col("place") == 0, one).otherwise(none).alias("n")
    )
    landing = t["accelerometer_landing"]
    readings = landing.select(
        F.col("timestamp").alias("t"), norm("user").alias("user"), one.alias("m"), none.alias("own"), none.alias("n")
    ).where(F.col("user").isNotNull())

    # Rows without a time meet no others; they are dealt by owner.
    instant = ["t", "untimed"]
    rows = readings.union(steps).withColumn("untimed", F.when(F.col("t").isNull(), F.col("user")))
    rows = rows.repartition(_tasks_for(spark, landing, t["step_trainer_landing"]), *instant)
    counts = rows.groupBy(*instant, "user").agg(*(F.sum(c).alias(c) for c in ("m", "own", "n")))
    counts = counts.withColumn("n", F.sum("n").over(Window.partitionBy(*instant)))
    timed = F.col("t").isNotNull()
    per_owner = counts.groupBy("user").agg(
        F.sum("m").alias("accel_rows"),
        F.sum("own").alias("step_rows"),
        F.sum(F.when(timed, F.col("m") * F.col("n"))).alias("paired_rows"),
        F.sum(F.when(timed, F.col("m") * F.col("own"))).alias("same_owner_rows"),
    )
    figures = ["accel_rows", "step_rows", "paired_rows", "same_owner_rows"]
    curated = Z.curated_readings(per_owner, t["customer_curated"], figures).withColumnRenamed("user", "email")
    return cc.join(curated, "email", "left").select("email", "serialnumber", *(_zero_if_null(c).alias(c) for c in figures))


# --- audits -------------------------------------------------------------------


def null_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, blank and padded values of every join key in the landing tables."""
    keys = {
        "customer_landing": [("email", True), ("serialnumber", True)],
        "accelerometer_landing": [("user", True), ("timestamp", False)],
        "step_trainer_landing": [("serialnumber", True), ("sensorreadingtime", False)],
    }
    parts = []
    for table, cols in keys.items():
        df = read_table(spark, tables_dir, table)
        aggs = [_rows().alias("rows")]
        for c, is_string in cols:
            col = F.col(c)
            aggs.append(F.sum(col.isNull().cast("long")).alias(f"{c}__null"))
            if is_string:
                aggs.append(F.sum((F.trim(col) == "").cast("long")).alias(f"{c}__blank"))
                aggs.append(F.sum((norm(col) != col).cast("long")).alias(f"{c}__changed"))
            else:
                aggs.append(F.lit(0).cast("long").alias(f"{c}__blank"))
                aggs.append(F.lit(0).cast("long").alias(f"{c}__changed"))
        stats = df.agg(*aggs)
        for c, _ in cols:
            parts.append(
                stats.select(
                    F.lit(table).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.col("rows").cast("bigint").alias("rows"),
                    _zero_if_null(f"{c}__null").alias("null_rows"),
                    _zero_if_null(f"{c}__blank").alias("blank_rows"),
                    _zero_if_null(f"{c}__changed").alias("changed_by_norm"),
                )
            )
    return _union(parts)


# --- sampling and distributions ----------------------------------------------


def trusted_reading_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each trusted reading with probability ``fraction``; the same seed picks the same rows.

    A row is picked by a hash of its place in the landing files, before the
    owner check, so neither partitioning nor the join plan changes the sample.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    picked = read_table(spark, tables_dir, "accelerometer_landing").where(
        F.pmod(place, F.lit(1 << 40)) < F.lit(int(fraction * (1 << 40)))
    )
    return Z.accelerometer_trusted(picked, zone_frames(spark, tables_dir)["customer_trusted"])


QUANTILE_POINTS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def distance_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of distance-to-object over trusted step readings."""
    st = zone_frames(spark, tables_dir)["step_trainer_trusted"]
    return approx_quantiles(st, F.col("distancefromobject"), QUANTILE_POINTS)
