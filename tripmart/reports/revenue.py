"""Reports on fare and mileage totals by dimension and period, revenue trends and refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.labels import (
    day_type,
    distance_category,
    first_match,
    time_of_day,
)
from tripmart.functions.numbers import is_finite
from tripmart.functions.times import DAY, MINUTE, DAYS_PER_WEEK, month_start
from tripmart.functions.totals import TOTAL_COLUMNS, sum_columns, trip_totals
from tripmart.functions.trips import (
    cost_per_mile,
    duration_minutes,
    has_pickup_time,
    has_valid_amounts,
    pickup_date,
)
from tripmart.schemas import DISTANCE, FARE, PICKUP, ROUTE, TIME_COLUMNS
from tripmart.sources.dataset import raw_trips


def totals_by_labels(raw_df: DataFrame) -> DataFrame:
    """Cube totals by time of day, day type and distance category, labelling subtotals ``all``.

    Trips are pre-aggregated at the finest grain, so the cube expands 40 rows instead of every trip.
    """
    dimensions = {
        "time_of_day": time_of_day(F.col(PICKUP)),
        "day_type": day_type(F.col(PICKUP)),
        "distance_category": distance_category(F.col(DISTANCE)),
    }
    return (
        raw_df.filter(has_pickup_time() & has_valid_amounts())
        .groupBy(*[expr.alias(name) for name, expr in dimensions.items()])
        .agg(*trip_totals(), F.sum(cost_per_mile()).alias("costs"))
        .cube(*dimensions)
        .agg(
            *sum_columns(*TOTAL_COLUMNS),
            (F.sum("costs") / F.sum("trips")).alias("avg_cost_per_mile"),
        )
        .fillna("all", list(dimensions))
    )


def totals_by_calendar(raw_df: DataFrame) -> DataFrame:
    """Compute daily, monthly, yearly and grand totals, along with the mean trip duration.

    The mean includes only durations between zero and one day.
    """
    minutes = duration_minutes()
    valid_minutes = F.when(minutes.between(0, DAY / MINUTE), minutes)
    periods = {"day": "pickup_date", "month": "month", "year": "year"}
    grain = first_match(
        ((name, F.col(c).isNotNull()) for name, c in periods.items()), "total"
    )
    mean_minutes = F.try_divide(F.sum("minutes"), F.sum("timed")).alias(
        "avg_duration_minutes"
    )
    # Spark's rollup returns no grand total for empty input, so always include a zero-trip row.
    placeholder_df = raw_df.sparkSession.range(1, numPartitions=1).toDF("trips")
    return (
        raw_df.filter(has_pickup_time() & has_valid_amounts())
        .groupBy(pickup_date())
        .agg(
            *trip_totals(),
            F.sum(valid_minutes).alias("minutes"),
            F.count(valid_minutes).alias("timed"),
        )
        .unionByName(placeholder_df, allowMissingColumns=True)
        .withColumns({"year": F.year("pickup_date"), "month": F.month("pickup_date")})
        .rollup("year", "month", "pickup_date")
        .agg(
            *sum_columns(*TOTAL_COLUMNS),
            mean_minutes,
            F.grouping("year").alias("is_total"),
        )
        .filter("trips > 0 OR is_total = 1")
        .select(grain.alias("grain"), "*")
        .drop("is_total")
    )


def revenue_trend(raw_df: DataFrame) -> DataFrame:
    """Compute daily fares with a 7-day moving average, month-to-date sum and week-over-week ratio.

    Windows are partitioned by month. The last week of each month is replicated to the next month's
    partition to cover lookbacks across the month boundary.
    """
    day = F.col("pickup_date")
    fare_sum = F.sum("total_fare")
    partition_months = F.array_distinct(
        F.array(month_start(day), month_start(F.date_add(day, DAYS_PER_WEEK)))
    )
    is_pickup_month = F.col("month") == month_start(day)
    month_window = Window.partitionBy("month").orderBy(F.unix_date(day))
    prior_week_fare = fare_sum.over(
        month_window.rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )
    return (
        raw_df.filter(has_pickup_time() & has_valid_amounts())
        .groupBy(pickup_date())
        .agg(F.count("*").alias("trips"), F.sum(FARE).alias("total_fare"))
        .withColumn("month", F.explode(partition_months))
        .withColumns(
            {
                "avg_fare_7d": fare_sum.over(
                    month_window.rangeBetween(1 - DAYS_PER_WEEK, 0)
                )
                / DAYS_PER_WEEK,
                "month_to_date_fare": F.sum(
                    F.when(is_pickup_month, F.col("total_fare"))
                ).over(month_window),
                "week_ratio": F.try_divide("total_fare", prior_week_fare),
            }
        )
        .filter(is_pickup_month)
        .drop("month")
    )


def revenue_after_refunds(raw_df: DataFrame) -> DataFrame:
    """Compute daily gross and net fares, matching refunds one-to-one with the charges they cancel.

    To avoid a join, charges and refunds are counted per trip and amount. The smaller count is the
    number of matched pairs.
    """
    fare = F.col(FARE)
    amount = F.col("amount")
    charges = F.col("charges")
    matched_pairs = F.least(charges, F.col("refunds"))
    return (
        raw_df.filter(has_pickup_time() & is_finite(fare) & (fare != 0))
        .groupBy("vendor_id", *TIME_COLUMNS, *ROUTE, F.abs(fare).alias("amount"))
        .agg(
            F.count_if(fare > 0).alias("charges"), F.count_if(fare < 0).alias("refunds")
        )
        .groupBy(pickup_date())
        .agg(
            *sum_columns("charges", "refunds"),
            F.sum(matched_pairs).alias("cancelled_pairs"),
            F.sum(charges * amount).alias("gross_fare"),
            F.sum((charges - matched_pairs) * amount).alias("net_fare"),
        )
    )


def fare_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, fares and miles by time of day, day type and distance, with all subtotals.

    Subtotal rows have the label ``all`` in each rolled-up dimension.
    """
    return totals_by_labels(raw_trips(spark, data_dir))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips, fares, miles and mean duration from day to month, year and grand total.

    ``grain`` identifies each row's aggregation level. Columns finer than that level are null.
    """
    return totals_by_calendar(raw_trips(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily fare revenue with weekly trends and month-to-date totals.

    Returns one row per date with trips. Missing dates count as zero in the 7-day moving average.
    """
    return revenue_trend(raw_trips(spark, data_dir))


def net_of_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue net of refunds. Simply dropping negative fares would overstate it.

    Each refund cancels one charge with the same trip and amount. Unmatched refunds do not reduce
    revenue.
    """
    return revenue_after_refunds(raw_trips(spark, data_dir))
