"""Buyer segments and sales forecasts.

Features and fits are Spark jobs: per-buyer and per-month aggregates are
grouped and shuffled like any report, the clustering is Spark ML's
distributed k-means, and the trend lines are ``regr_slope`` /
``regr_intercept`` aggregates, so nothing is pulled to the driver beyond a
handful of model coefficients.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.analytics import lines_per_date_uuid, sale_calendar, timed_lines
from tillroll.plans.star import Star
from tillroll.session import cut_lineage

# Number of buyer segments and the seed that makes them repeatable.
SEGMENTS = 4
SEGMENT_SEED = 7


def rfm_features(star: Star) -> DataFrame:
    """Per known user who bought: days since their last purchase (as of the last of all), fact rows and revenue."""
    rows = timed_lines(star, "user_uuid")
    per_buyer = rows.groupBy("user_uuid").agg(
        F.max("sale_date").alias("last_date"),
        F.sum("sales").cast("long").alias("frequency"),
        F.sum("revenue").alias("revenue"),
    )
    per_buyer = cut_lineage(per_buyer.join(star.users.select("user_uuid"), "user_uuid", "left_semi"))
    as_of = per_buyer.agg(F.max("last_date")).scalar()
    return per_buyer.select(
        "user_uuid",
        F.datediff(as_of, "last_date").alias("recency_days"),
        "frequency",
        F.round(F.coalesce(F.col("revenue"), F.lit(0)), 2).cast("double").alias("monetary"),
    )


def customer_segments(star: Star, k: int = SEGMENTS, seed: int = SEGMENT_SEED) -> DataFrame:
    """Clusters buyers by recency, frequency and spend with k-means on scaled log features.

    Segments are numbered by mean spend, 0 being the highest-spending one, so
    the numbering is stable across runs with the same data.
    """
    features = rfm_features(star).withColumns(
        {
            "_r": F.log1p(F.coalesce(F.col("recency_days"), F.lit(0)).cast("double")),
            "_f": F.log1p(F.col("frequency").cast("double")),
            "_m": F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))),
        }
    )
    assembled = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw").transform(features)
    cached = assembled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scaler = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True).fit(cached)
        model = KMeans(k=k, seed=seed, featuresCol="_x", predictionCol="_cluster").fit(scaler.transform(cached))
    finally:
        cached.unpersist()
    clustered = model.transform(scaler.transform(assembled)).select(
        "user_uuid", "recency_days", "frequency", "monetary", "_cluster"
    )
    spend = clustered.groupBy("_cluster").agg(F.avg("monetary").alias("_spend"))
    numbered = spend.select(
        "_cluster", (F.row_number().over(Window.orderBy(F.desc("_spend"), "_cluster")) - 1).cast("int").alias("segment")
    )
    return clustered.join(F.broadcast(numbered), "_cluster").select(
        "user_uuid", "recency_days", "frequency", "monetary", "segment"
    )


def monthly_revenue(star: Star) -> DataFrame:
    """Exact revenue per calendar month (year and month as numbers) with a running month index."""
    per_date = lines_per_date_uuid(star).select("date_uuid", "revenue")
    cal = sale_calendar(star).select("date_uuid", "year_num", "month_num")
    return (
        per_date.join(cal, "date_uuid")
        .filter(F.col("year_num").isNotNull() & F.col("month_num").between(1, 12))
        .groupBy(F.col("year_num").alias("year"), F.col("month_num").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("t", F.col("year") * 12 + F.col("month") - 1)
    )


def monthly_revenue_forecast(star: Star, horizon: int = 12) -> DataFrame:
    """Revenue forecast for the ``horizon`` calendar months after the last month with sales.

    A straight trend through monthly revenue, times a seasonal factor per
    calendar month: the mean ratio of actual revenue to trend in that month.
    """
    months = cut_lineage(monthly_revenue(star).withColumn("y", F.col("revenue").cast("double")))
    slope = months.agg(F.regr_slope("y", "t")).scalar()
    intercept = months.agg(F.regr_intercept("y", "t")).scalar()
    trend = intercept + slope * F.col("t")
    seasonal = (
        months.withColumn("ratio", F.when(trend > 0, F.col("y") / trend))
        .groupBy("month")
        .agg(F.avg("ratio").alias("seasonal_factor"))
    )
    last = months.agg(F.max("t").alias("last_t"))
    future = last.select(F.explode(F.sequence(F.col("last_t") + 1, F.col("last_t") + horizon)).alias("t")).withColumn(
        "month", (F.col("t") % 12 + 1).cast("int")
    )
    return (
        future.join(F.broadcast(seasonal), "month", "left")
        .select(
            (F.floor(F.col("t") / 12)).cast("int").alias("year"),
            "month",
            F.round(trend, 2).alias("trend"),
            F.round(F.coalesce(F.col("seasonal_factor"), F.lit(1.0)), 4).alias("seasonal_factor"),
            F.round(F.greatest(trend * F.coalesce(F.col("seasonal_factor"), F.lit(1.0)), F.lit(0.0)), 2).alias(
                "forecast_sales"
            ),
        )
    )


def product_demand_forecast(star: Star, window_months: int | None = None) -> DataFrame:
    """Units per product forecast for the month after the last month with sales.

    A least-squares line through each product's monthly units since its first
    sale (months without sales count as zero), extended one month and floored at
    zero; ``window_months`` looks at that many last months instead. The zero
    months enter the sums in closed form, so no product-by-month grid is built.
    """
    monthly = (
        timed_lines(star, "product_code", priced=False)
        .filter(F.col("year_num").isNotNull() & F.col("month_num").between(1, 12))
        .groupBy("product_code", (F.col("year_num") * 12 + F.col("month_num") - 1).alias("t"))
        .agg(F.sum("units").alias("units"))
    )
    monthly = cut_lineage(monthly)
    last_t = monthly.agg(F.max("t")).scalar()
    start = F.lit(None).cast("long") if window_months is None else last_t - window_months + 1
    inside = F.coalesce(F.col("t") >= F.col("start"), F.lit(True))
    sums = (
        monthly.withColumns({"last_t": last_t, "start": start})
        .groupBy("product_code", "last_t", "start")
        .agg(
            F.min("t").alias("first_t"),
            F.sum(F.when(inside, F.col("units")).otherwise(0)).alias("sy"),
            F.sum(F.when(inside, F.col("t") * F.col("units")).otherwise(0)).alias("sty"),
        )
        .withColumn("first_t", F.coalesce("start", "first_t"))
        .withColumn("n", (F.col("last_t") - F.col("first_t") + 1).cast("double"))
        .withColumn("sxy", F.col("sty") - F.col("first_t") * F.col("sy"))
    )
    n = F.col("n")
    sx, sxx = n * (n - 1) / 2, (n - 1) * n * (2 * n - 1) / 6
    # One month alone has no trend.
    slope = F.when(n > 1, (n * F.col("sxy") - sx * F.col("sy")) / (n * sxx - sx * sx)).otherwise(0.0)
    intercept = (F.col("sy") - slope * sx) / n
    target = F.col("last_t") + 1
    return sums.select(
        "product_code",
        F.floor(target / 12).cast("int").alias("year"),
        (target % 12 + 1).cast("int").alias("month"),
        F.col("sy").cast("long").alias("window_units"),
        F.round(F.greatest(intercept + slope * n, F.lit(0.0)), 2).alias("forecast_units"),
    )
