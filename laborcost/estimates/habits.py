"""Learn per-employee baselines to impute missing shift lengths and detect timesheet recording errors.

Baselines are exact medians and quartiles of whole minutes. Spark computes these from a count per distinct value, so
each group needs at most a few thousand counters regardless of its row count, and the result is deterministic.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, Row, SparkSession, Window
from pyspark.sql import functions as F

from laborcost.functions.clock import is_malformed
from laborcost.functions.columns import add_pushdown_barrier
from laborcost.functions.shifts import MINUTES_PER_DAY, STANDARD_DAY_MINUTES
from laborcost.operators.hours import join_employees, with_minutes, parse_time_columns
from laborcost.operators.skew import repartition_with_salt, join_lookup
from laborcost.sources.folders import materialize
from laborcost.sources.inputs import read_stored

log = logging.getLogger(__name__)

# Day types with distinct shift patterns, as weekday numbers (Monday = 0).
DAY_TYPES = {"monday_to_thursday": (0, 1, 2, 3), "friday": (4,), "weekend": (5, 6)}

# Minimum number of timesheets needed to estimate an employee's median and interquartile range (IQR), respectively.
_MIN_SHEETS_FOR_BASELINE = 3
_MIN_SHEETS_FOR_SPREAD = 10

# Lower bound on the IQR: a 15-minute deviation is normal even for the most punctual employee.
_MIN_SPREAD = 15

# Shift length determines pay, and an unusual length is stronger evidence of an error than an unusual time of day.
SIGNAL_WEIGHTS = {"length": 1.0, "checkin": 0.25, "checkout": 0.25}
_TIME_SIGNALS = ("checkin", "checkout")

# About 5% of timesheets have a missing time. Per-employee rates are smoothed with this prior and pseudo-count.
_PRIOR_OMISSION_RATE = 0.05
_OMISSION_PRIOR_SHEETS = 20

# An unparseable time is always an error, so it gets this penalty on top of the missing-time score.
_MALFORMED_SCORE = 20.0


def predict_missing_minutes(
    employees: DataFrame, timesheets: DataFrame, train_cutoff: date
) -> DataFrame:
    """Predict shift length for timesheets with a missing time ('fill') and for a holdout of later ones ('check').

    Trains only on measured timesheets dated before `train_cutoff`. The prediction is the employee's median for the
    day type, falling back to their overall median, then the branch baseline, then a standard day.
    """
    sheets = add_pushdown_barrier(with_minutes(timesheets), "span")
    span = F.col("span")
    is_past = F.col("work_date") < train_cutoff
    lengths = {
        day_type: F.when(condition, span)
        for day_type, condition in _day_type_conditions().items()
    }
    baselines = materialize(
        _group_by_employee(sheets.filter((span > 0) & is_past), timesheets)
        .agg(
            *[
                F.when(F.count(v) >= _MIN_SHEETS_FOR_BASELINE, F.median(v)).alias(
                    day_type
                )
                for day_type, v in lengths.items()
            ]
        )
        .withColumns(
            {day_type: F.coalesce(day_type, "any_day") for day_type in DAY_TYPES}
        )
    )
    role = F.when(span.isNull(), "fill").when((span > 0) & ~is_past, "check")
    to_predict = sheets.withColumn("role", role).filter(F.col("role").isNotNull())
    return join_employees(
        to_predict, _impute_from_branch(baselines, employees), how="left"
    ).select(
        "timesheet_id",
        "role",
        span.alias("actual_minutes"),
        F.coalesce(_select_by_day_type("{}"), F.lit(float(STANDARD_DAY_MINUTES))).alias(
            "predicted_minutes"
        ),
    )


def compute_holdout_error(predictions: DataFrame) -> Row:
    """Return the holdout size (`sheets`) and the mean absolute error of the `model` and the constant `default`."""
    actual = F.col("actual_minutes")
    return predictions.agg(
        F.count(actual).alias("sheets"),
        F.avg(F.abs(actual - F.col("predicted_minutes"))).alias("model"),
        F.avg(F.abs(actual - STANDARD_DAY_MINUTES)).alias("default"),
    ).first()


def score_unusual_sheets(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Score each timesheet by its deviation from the employee's baseline, ranking the most likely errors first.

    Length, check-in and check-out are compared with the employee's median for the day type and scaled by the IQR, so
    regular night shifts and short Saturdays are not anomalies. With too few timesheets for a day type, the baseline
    falls back to all of the employee's days, then to the branch. The `*_off` columns hold each deviation in minutes,
    and `score` is their weighted sum. A missing time adds its surprisal for that employee, in bits, and a
    malformed time adds a further penalty. Tied scores share a `review_rank`.
    """
    parsed = parse_time_columns(
        timesheets.withColumn("as_sent", F.struct(*_TIME_SIGNALS))
    )
    span = F.col("checkout") - F.col("checkin")
    sheets = parsed.withColumn(
        "length", F.when(span < 0, span + MINUTES_PER_DAY).otherwise(span)
    )

    deviations = {
        f"{signal}_off": _deviation_minutes(signal) for signal in SIGNAL_WEIGHTS
    }
    score = _omission_score() + sum(map(_deviation_score, SIGNAL_WEIGHTS))
    with_baselines = join_employees(
        sheets,
        _compute_employee_baselines(sheets, employees, timesheets),
        how="left",
        profile=timesheets,
    )
    output_cols = ["timesheet_id", "employee_id", "work_date", "as_sent.*", *deviations]
    return _add_review_rank(
        materialize(
            with_baselines.withColumns(deviations).select(
                *output_cols, (F.floor(score * 100) / 100).alias("score")
            )
        )
    )


def run_predict_missing_minutes(
    spark: SparkSession, data_dir: str, train_cutoff: date = date(2024, 12, 1)
) -> DataFrame:
    """Predict shift lengths for the stored timesheets and log the holdout error against the eight-hour default."""
    predictions = materialize(
        predict_missing_minutes(*read_stored(spark, data_dir), train_cutoff)
    )
    log.info(
        "mean absolute error in minutes on held-out sheets: %s",
        compute_holdout_error(predictions).asDict(),
    )
    return predictions


def run_score_unusual_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored timesheet with its anomaly score and review rank."""
    return score_unusual_sheets(*read_stored(spark, data_dir))


def _group_by_employee(sheets: DataFrame, timesheets: DataFrame) -> GroupedData:
    with_employee_id = sheets.filter(F.col("employee_id").isNotNull())
    return repartition_with_salt(
        with_employee_id, "employee_id", spread_by="timesheet_id", profile=timesheets
    ).groupBy("employee_id")


def _day_type_conditions() -> dict[str, Column]:
    """Return a predicate for each of the `DAY_TYPES`, followed by the catch-all 'any_day'."""
    return {
        **{
            day_type: F.weekday("work_date").isin(*days)
            for day_type, days in DAY_TYPES.items()
        },
        "any_day": F.lit(True),
    }


def _select_by_day_type(name_template: str) -> Column:
    """Select the `name_template` column for the row's day type, falling back to the 'any_day' column if null."""
    return F.coalesce(
        *[
            F.when(condition, F.col(name_template.format(day_type)))
            for day_type, condition in _day_type_conditions().items()
        ]
    )


def _compute_employee_baselines(
    sheets: DataFrame, employees: DataFrame, timesheets: DataFrame
) -> DataFrame:
    """Compute each employee's `omission_rate`, and their median and IQR per signal and day type."""
    baseline_aggs = {
        f"{signal}_{day_type}": _baseline_stats(
            F.when(condition, F.col(signal)), is_time=signal in _TIME_SIGNALS
        )
        for signal in SIGNAL_WEIGHTS
        for day_type, condition in _day_type_conditions().items()
    }
    omissions = (
        F.count_if(F.col("length").isNull())
        + _PRIOR_OMISSION_RATE * _OMISSION_PRIOR_SHEETS
    )
    omission_rate = (omissions / (F.count("*") + _OMISSION_PRIOR_SHEETS)).alias(
        "omission_rate"
    )
    baselines = _group_by_employee(sheets, timesheets).agg(
        omission_rate, *[expr.alias(name) for name, expr in baseline_aggs.items()]
    )
    stat_cols = [
        F.col(name)[stat].alias(f"{stat}_{name}")
        for name in baseline_aggs
        for stat in ("usual", "spread")
    ]
    time_cols = [
        f"usual_{name}" for name in baseline_aggs if name.startswith(_TIME_SIGNALS)
    ]
    return _impute_from_branch(
        materialize(baselines.select("employee_id", "omission_rate", *stat_cols)),
        employees,
        time_cols,
    )


def _impute_from_branch(
    baselines: DataFrame, employees: DataFrame, time_cols: Collection[str] = ()
) -> DataFrame:
    """Return baselines for every `employee_id` in either input, imputing missing values with the branch mean.

    Columns in `time_cols` hold times of day and use a circular mean.
    """
    baseline_cols = baselines.drop("employee_id").columns
    all_employees = baselines.join(
        employees.select("employee_id", "branch_id"), "employee_id", "full"
    )
    mean_aggs = [
        (_circular_mean_time(name) if name in time_cols else F.avg(name)).alias(
            f"branch_{name}"
        )
        for name in baseline_cols
    ]
    branch_means = all_employees.groupBy("branch_id").agg(*mean_aggs)
    joined = join_lookup(
        all_employees,
        branch_means,
        "branch_id",
        spread_by="employee_id",
        how="left",
        profile=employees,
    )
    return materialize(
        joined.select(
            "employee_id",
            *[F.coalesce(name, f"branch_{name}").alias(name) for name in baseline_cols],
        )
    )


def _circular_mean_time(col_name: str) -> Column:
    """Aggregate a minute-of-day column to its circular mean, so that 23:50 and 00:10 average to midnight."""
    angle = F.col(col_name) * math.tau / MINUTES_PER_DAY
    mean = (
        F.atan2(F.avg(F.sin(angle)), F.avg(F.cos(angle))) * MINUTES_PER_DAY / math.tau
    )
    return F.pmod(F.round(mean, 3), MINUTES_PER_DAY)


def _baseline_stats(minutes: Column, is_time: bool) -> Column:
    """Aggregate a duration or time of day to its median (`usual`) and IQR (`spread`), each null with too few values.

    Times on both sides of midnight inflate the IQR, so the statistics are also computed with the day starting at
    noon, and the result with the smaller IQR is used.
    """

    def quartile_stats(values: Column, offset: int) -> Column:
        quartiles = F.percentile(values, [0.25, 0.5, 0.75])
        return F.struct(
            (quartiles[2] - quartiles[0]).alias("spread"),
            (quartiles[1] + offset).alias("usual"),
        )

    stats = quartile_stats(minutes, 0)
    noon = MINUTES_PER_DAY // 2
    if is_time:
        stats = F.least(
            stats, quartile_stats(F.pmod(minutes - noon, MINUTES_PER_DAY), noon)
        )
    return F.struct(
        F.when(F.count(minutes) >= _MIN_SHEETS_FOR_BASELINE, stats["usual"]).alias(
            "usual"
        ),
        F.when(F.count(minutes) >= _MIN_SHEETS_FOR_SPREAD, stats["spread"]).alias(
            "spread"
        ),
    )


def _deviation_minutes(signal: str) -> Column:
    """Return the signed deviation from the baseline in minutes. Times of day use the shortest circular difference."""
    deviation = F.col(signal) - _select_by_day_type(f"usual_{signal}_{{}}").cast("int")
    half_day = MINUTES_PER_DAY // 2
    return (
        F.pmod(deviation + half_day, MINUTES_PER_DAY) - half_day
        if signal in _TIME_SIGNALS
        else deviation
    )


def _deviation_score(signal: str) -> Column:
    spread = F.greatest(
        _select_by_day_type(f"spread_{signal}_{{}}"), F.lit(_MIN_SPREAD)
    )
    return (
        F.coalesce(F.abs(f"{signal}_off"), F.lit(0)) * SIGNAL_WEIGHTS[signal] / spread
    )


def _omission_score() -> Column:
    surprisal = -F.log2(F.coalesce("omission_rate", F.lit(_PRIOR_OMISSION_RATE)))
    has_malformed_time = is_malformed(F.col("as_sent.checkin")) | is_malformed(
        F.col("as_sent.checkout")
    )
    return F.when(
        F.col("length").isNull(),
        surprisal + has_malformed_time.cast("int") * _MALFORMED_SCORE,
    ).otherwise(0.0)


def _add_review_rank(scored: DataFrame) -> DataFrame:
    """Add `review_rank` from the row count per score, avoiding a global sort of the timesheets.

    Scores have two decimals and are at most 120 (a deviation of one day in length and half a day in each time, at the
    minimum spread), so the window and the broadcast hold at most 12,001 rows.
    """
    rank = F.sum("count").over(Window.orderBy(F.desc("score"))) - F.col("count") + 1
    ranks = scored.groupBy("score").count().select("score", rank.alias("review_rank"))
    return scored.join(F.broadcast(ranks), "score").select(
        *scored.columns, "review_rank"
    )
