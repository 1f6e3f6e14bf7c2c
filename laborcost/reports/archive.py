"""Raw archive audits: duplicate keys, late-arriving rows, and row reconciliation for a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborcost.functions.months import truncate_to_month, year_and_month
from laborcost.functions.shifts import is_employed_on
from laborcost.operators.dedup import deduplicate_latest
from laborcost.operators.hours import join_employees, with_minutes
from laborcost.operators.skew import PREVIOUS, repartition_and_apply, with_previous_row
from laborcost.schemas import ARCHIVE_ORDER, EMPLOYEES, TIMESHEETS, TableSpec
from laborcost.sources.inputs import read_archive, read_input


def find_duplicate_keys(archive: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the ids that occur more than once in an archive. `versions` is 1 if their values are identical."""
    (key,) = spec.key
    agg_funcs = {
        "copies": F.sum,
        "first_ingest_date": F.min,
        "last_ingest_date": F.max,
        "kept_arrival_no": F.max,
    }
    rows = archive.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("id"),
        *spec.values,
        F.lit(1).alias("copies"),
        F.col("ingest_date").alias("first_ingest_date"),
        F.col("ingest_date").alias("last_ingest_date"),
        F.col("arrival_no").alias("kept_arrival_no"),
    )
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]

    def aggregate_by_id(df: DataFrame) -> DataFrame:
        versions = df.groupBy("id", *spec.values).agg(*agg_exprs)
        return versions.groupBy("id").agg(F.count("*").alias("versions"), *agg_exprs)

    id_stats = repartition_and_apply(rows, "id", then=aggregate_by_id)
    return id_stats.filter(F.col("copies") > 1).select(
        F.lit(spec.name).alias("target"),
        "id",
        "copies",
        "versions",
        "first_ingest_date",
        "last_ingest_date",
        "kept_arrival_no",
    )


def reconcile_staging(
    employee_archive: DataFrame, timesheet_archive: DataFrame
) -> DataFrame:
    """Compute control totals for a full rebuild: row count and minutes per ingest month and outcome (`fate`).

    A raw timesheet row is 'counted', 'excluded', 'superseded' by a later row, or has 'no_id'. To avoid looking up
    superseded rows, all rows with an id start in that total, and signed adjustments then reclassify the latest ones.
    """
    rows = with_minutes(timesheet_archive).withColumn(
        "ingest_month", truncate_to_month("ingest_date")
    )
    default_outcome = F.when(F.col("timesheet_id").isNull(), "no_id").otherwise(
        "superseded"
    )
    is_counted = is_employed_on(F.col("work_date")) & F.col("branch_id").isNotNull()
    latest = join_employees(
        deduplicate_latest(
            rows.drop("ingest_date", "span"), TIMESHEETS.key, ARCHIVE_ORDER
        ),
        deduplicate_latest(employee_archive, EMPLOYEES.key, ARCHIVE_ORDER).select(
            *EMPLOYEES.columns
        ),
        how="left",
        profile=timesheet_archive,
    )
    agg_exprs = [
        F.count("*").alias("row_count"),
        F.sum("minutes").alias("total_minutes"),
    ]
    raw_totals = (
        rows.groupBy("ingest_month", default_outcome.alias("fate"))
        .agg(*agg_exprs)
        .withColumn("sign", F.lit(1))
    )
    latest_totals = latest.groupBy(
        "ingest_month", F.when(is_counted, "counted").otherwise("excluded").alias("won")
    ).agg(*agg_exprs)
    adjustments = latest_totals.select(
        "*", F.expr("stack(2, won, 1, 'superseded', -1) AS (fate, sign)")
    ).drop("won")
    return (
        raw_totals.unionByName(adjustments)
        .groupBy("ingest_month", "fate")
        .agg(
            *[
                F.sum(F.col("sign") * F.col(name)).alias(name)
                for name in ("row_count", "total_minutes")
            ]
        )
        .filter(F.col("row_count") > 0)
    )


def profile_late_arrivals(timesheet_archive: DataFrame) -> DataFrame:
    """Profile the ingest delay of new, corrected and duplicate rows per work month, to show when its cost is final."""
    keyed = timesheet_archive.filter(F.col("timesheet_id").isNotNull())
    rows = with_previous_row(keyed, "timesheet_id", ARCHIVE_ORDER, TIMESHEETS.values)
    arrival_type = (
        F.when(F.col(PREVIOUS).isNull(), "first")
        .when(F.col(PREVIOUS).eqNullSafe(F.struct(*TIMESHEETS.values)), "repeat")
        .otherwise("correction")
    )
    delay_days = F.datediff("ingest_date", "work_date")
    return (
        rows.filter(F.col("work_date").isNotNull())
        .groupBy(*year_and_month("work_date"), arrival_type.alias("kind"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(delay_days > 1).alias("over_1_day"),
            F.count_if(delay_days > 7).alias("over_7_days"),
            F.count_if(delay_days > 30).alias("over_30_days"),
            F.count_if(F.col("ingest_date") > F.last_day("work_date")).alias(
                "after_month_end"
            ),
            F.max(delay_days).alias("max_delay_days"),
        )
    )


def run_duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids in the employee and timesheet archives."""
    employees, timesheets = read_archive(spark, data_dir)
    return find_duplicate_keys(employees, EMPLOYEES).union(
        find_duplicate_keys(timesheets, TIMESHEETS)
    )


def run_staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report control totals by outcome for the timesheet archive."""
    return reconcile_staging(*read_archive(spark, data_dir))


def run_late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingest delays in the timesheet archive."""
    return profile_late_arrivals(read_input(spark, data_dir, "timesheets_staging"))


def run_latest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate `lineitem` on a composite key, keeping the row with the latest ship date for each order line."""
    key_cols = ["l_orderkey", "l_linenumber"]
    value_cols = ["l_partkey", "l_suppkey", "l_quantity"]
    lines = read_input(spark, data_dir, "lineitem").select(
        *key_cols, "l_shipdate", *value_cols
    )
    return deduplicate_latest(
        lines, key_cols, ["l_shipdate", *value_cols], count_as="copies"
    ).drop("l_shipdate")
