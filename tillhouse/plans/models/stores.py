"""Store-level daily revenue forecasting and sales volume anomaly detection."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    datediff,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    median,
    percentile_approx,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    weekday,
    when,
)

from tillhouse.functions.dates import in_calendar, utc_day
from tillhouse.functions.money import zero_if_null
from tillhouse.jobs import job
from tillhouse.operators.series import expand_date_range, fill_missing_days
from tillhouse.plans.sales.revenue import revenue_by_day
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.extracts import Extracts
from tillhouse.warehouse.orders import completed_orders

# Quantile of a store's daily revenue that defines a peak day.
PEAK_DAY_QUANTILE = 0.98
# Half-life of the exponential decay used to weight store and weekday revenue shares.
HALF_LIFE_WEEKS = 13
LEVEL_WINDOW_DAYS = 28
# Exactly 52 weeks, so year-over-year comparisons align on weekday.
YEAR_DAYS = 364

# Maximum and minimum sample size for a day's baseline, drawn from the nearest same-weekday dates with sales.
NEIGHBOUR_WEEKS = 12
MIN_NEIGHBOURS = 2
# Volumes are compared on a square-root scale, where random noise is about this large regardless of store size.
MIN_SPREAD = 1.0
# Converts the median absolute deviation (MAD) to a standard deviation estimate.
MAD_SCALE_FACTOR = 1.4826


def _build_training_history(
    daily_revenue: DataFrame, first_day: date, freak_factor: float
) -> DataFrame:
    """Return daily store revenue before ``first_day`` with ``age``, ``weekday`` and an outlier-capped ``amount``."""
    revenue = greatest(col("revenue").cast("double"), lit(0.0))
    peak_revenue = percentile_approx(revenue, PEAK_DAY_QUANTILE).over(
        Window.partitionBy("store_id")
    )
    return daily_revenue.filter(col("day") < first_day).withColumns(
        {
            "age": datediff(lit(first_day), "day"),
            "weekday": weekday("day"),
            "amount": least(revenue, freak_factor * peak_revenue),
        }
    )


def _compute_weighted_revenue_share(history: DataFrame, key: str) -> DataFrame:
    """Compute each key's recency-weighted revenue share as ``<key>_share``. The global window has one row per key."""
    weighted_amount = col("amount") * F.pow(
        0.5, floor((col("age") - 1) / 7) / HALF_LIFE_WEEKS
    )
    weights = history.groupBy(key).agg(F.sum(weighted_amount).alias("weight"))
    return weights.select(
        key,
        try_divide("weight", F.sum("weight").over(Window.partitionBy())).alias(
            f"{key}_share"
        ),
    )


def _estimate_weekly_revenue(
    history: DataFrame, horizon_days: int, season_limit: float
) -> float:
    """Estimate chain-wide weekly revenue from the last four weeks, adjusted for last year's seasonality."""

    def daily_mean(min_age: int, days: int) -> Column:
        return (
            zero_if_null(
                F.sum(
                    when(col("age").between(min_age, min_age + days - 1), col("amount"))
                )
            )
            / days
        )

    recent_mean, prior_base, prior_horizon, max_age = history.agg(
        daily_mean(1, LEVEL_WINDOW_DAYS),
        daily_mean(YEAR_DAYS + 1, LEVEL_WINDOW_DAYS),
        daily_mean(YEAR_DAYS + 1 - horizon_days, horizon_days),
        zero_if_null(F.max("age")),
    ).first()
    seasonality = (
        prior_horizon / prior_base
        if max_age >= YEAR_DAYS + LEVEL_WINDOW_DAYS and prior_base > 0
        else 1
    )
    observed_days = min(max(max_age, 7), LEVEL_WINDOW_DAYS)
    return (
        7
        * recent_mean
        * LEVEL_WINDOW_DAYS
        / observed_days
        * min(max(seasonality, 1 / season_limit), season_limit)
    )


@job
def store_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2025, 11, 3),
    days: int = 28,
    freak_factor: float = 1.5,
    season_limit: float = 2.0,
) -> DataFrame:
    """Forecast daily store revenue from ``first_day``, alongside actuals and a baseline that repeats the last week.

    Store-level data is noisy, so the level and weekly seasonality are estimated chain-wide, and only the
    revenue share is estimated per store. Data from ``first_day`` onward is excluded from training.

    Outlier orders do not recur, so daily training revenue is capped at ``freak_factor`` times the store's
    peak-day revenue. Last year's seasonality scales the level up or down by at most a factor of ``season_limit``.
    Set either parameter to infinity to disable its cap, or ``season_limit`` to 1 to disable yearly seasonality.
    The seasonal factor also defaults to 1 when the history does not cover the same four weeks a year earlier.
    """
    data = Extracts(spark, data_dir)
    stores = data.stores.select("store_id")
    daily = materialize(
        revenue_by_day(completed_orders(data.orders, data.lines), "store_id").join(
            stores, "store_id"
        )
    )
    history = _build_training_history(daily, first_day, freak_factor)
    last_week = history.filter("age <= 7").selectExpr(
        "store_id", "weekday", "revenue AS last_week"
    )
    forecast = (
        _estimate_weekly_revenue(history, days, season_limit)
        * col("store_id_share")
        * col("weekday_share")
    )
    return (
        expand_date_range(stores, first_day, first_day + timedelta(days=days - 1))
        .withColumn("weekday", weekday("day"))
        .join(daily, ["store_id", "day"], "left")
        .join(last_week, ["store_id", "weekday"], "left")
        .join(_compute_weighted_revenue_share(history, "store_id"), "store_id", "left")
        .join(_compute_weighted_revenue_share(history, "weekday"), "weekday", "left")
        .select(
            "store_id",
            "day",
            zero_if_null("revenue").alias("actual_revenue"),
            zero_if_null("last_week").alias("baseline_revenue"),
            zero_if_null(forecast).alias("forecast_revenue"),
        )
    )


def _with_baseline_volume(days: DataFrame) -> DataFrame:
    """Add ``usual_volume``, the median volume of the nearest other days with sales for the same store and weekday.

    The baseline is 0 before the store's first sale and on weekdays with too few observations. Days without
    sales are excluded from the median, so it stays stable through an outage of any length.
    """
    observation = when(col("volume") > 0, struct("day", "volume"))
    history_columns = {
        "opened": F.min(observation["day"]).over(Window.partitionBy("store_id")),
        "same_weekday": collect_list(observation).over(
            Window.partitionBy("store_id", weekday("day"))
        ),
    }
    candidates = F.filter("same_weekday", lambda obs: obs["day"] != col("day"))
    with_distance = transform(
        candidates, lambda obs: array(F.abs(datediff(obs["day"], "day")), obs["volume"])
    )
    volumes = sort_array(
        transform(
            F.slice(sort_array(with_distance), 1, NEIGHBOUR_WEEKS), lambda pair: pair[1]
        )
    )
    baseline_sql = f"IF(day >= opened AND size(volumes) >= {MIN_NEIGHBOURS}, volumes[int((size(volumes) - 1) / 2)], 0)"
    with_neighbours = days.withColumns(history_columns).withColumn("volumes", volumes)
    return with_neighbours.selectExpr(*days.columns, f"{baseline_sql} AS usual_volume")


@job
def store_sales_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 4.0,
    last_day: date | None = None,
    reporting_copy: bool = False,
) -> DataFrame:
    """Score each store's daily volume against its baseline and flag likely missing or duplicate loads.

    ``volume`` is the completed order count times the geometric mean of lines per order. It doubles if orders
    or lines were loaded twice, but is robust to a single very large order. ``usual_volume`` is the median for
    the same weekday in the nearest other weeks with sales, and ``score`` is a per-store robust z-score against
    that baseline. When the absolute score reaches ``threshold``, ``finding`` is ``missing`` if volume is at
    most half the baseline and ``doubled`` if it is at least 1.7 times the baseline.

    The date range ends at the later of the chain's last sale and ``last_day``, which can reveal a missing
    final load. Set ``reporting_copy`` to check ``loaded_orders`` instead of the source orders.
    """
    data = Extracts(spark, data_dir)
    orders = (data.loaded_orders if reporting_copy else data.orders).withColumn(
        "day", utc_day("order_ts")
    )
    geometric_mean_lines = exp(avg(log("line_count")))
    daily = (
        completed_orders(orders.filter(in_calendar(col("day"))), data.lines)
        .groupBy("store_id", "day")
        .agg(
            count("*").alias("orders"),
            F.round(count("*") * geometric_mean_lines, 2).alias("volume"),
        )
    )
    volume = col("volume")
    baseline = col("usual_volume")
    score = col("score")
    median_abs_deviation = median(when(volume > 0, F.abs("distance"))).over(
        Window.partitionBy("store_id")
    )
    robust_stddev = greatest(median_abs_deviation * MAD_SCALE_FACTOR, lit(MIN_SPREAD))
    is_missing = (score <= -threshold) & (volume <= 0.5 * baseline)
    is_doubled = (score >= threshold) & (volume >= 1.7 * baseline) & (baseline > 0)
    return (
        fill_missing_days(daily, data.stores.select("store_id"), "store_id", last_day)
        .fillna(0, ["orders", "volume"])
        .transform(_with_baseline_volume)
        .withColumn("distance", sqrt(volume) - sqrt(baseline))
        .withColumn("score", F.round(col("distance") / robust_stddev, 2))
        .withColumn("finding", when(is_missing, "missing").when(is_doubled, "doubled"))
        .drop("distance")
    )
