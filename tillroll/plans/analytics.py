"""Sales analytics over the typed star, beyond the nine standard reports.

Conventions are those of ``tillroll.plans.reports``: inner equi-joins of the
fact with a dimension on its key, every fact row counted (repeats included),
revenue summed exactly in decimals and rounded half up to cents at the end.

Plan shape. Products and stores are catalogues whose size is bounded by the
business, not by sales, so Spark's size estimate broadcasts them
(``spark.sql.autoBroadcastJoinThreshold`` is the check; past it the join falls
back to sort-merge). Sale times, users and cards grow with the fact. Where a
report needs nothing finer, the fact is first aggregated to one row per
``date_uuid`` or per card and buyer, and the join reuses the aggregate's hash
partitioning. Nearly every line has a sale time of its own, so reports by
buyer, product or country join the lines to their sale times as they are and
group once, by the key they report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import dates, measures, text
from tillroll.operators.components import connected_components, link_through
from tillroll.plans.reports import priced_lines
from tillroll.plans.star import Star
from tillroll.session import stored

# Exact money while summing; rounded only for display.
SUM_TYPE = "decimal(38,2)"

#: Pairs of products are counted in as many slices, by the first product of a pair.
PAIR_SLICES = 8


def _money_sum(col: str = "revenue") -> Column:
    return F.sum(col).cast(SUM_TYPE)


def sale_calendar(star: Star) -> DataFrame:
    """Sale times keyed by canonical ``date_uuid`` with numeric and typed calendar fields.

    ``year_num`` and ``month_num`` are the texts read as numbers; ``sale_date``
    is the calendar date (null when it does not exist); ``sale_at`` the
    zone-free instant; ``hour`` the hour of the timestamp text (0-23).
    """
    d = star.date_times
    hour = F.get(F.split(F.col("timestamp"), ":"), 0).try_cast("int")
    return d.select(
        "date_uuid",
        "year",
        "month",
        "time_period",
        F.col("year").try_cast("int").alias("year_num"),
        F.col("month").try_cast("int").alias("month_num"),
        dates.sale_date("year", "month", "day").alias("sale_date"),
        dates.sale_instant("year", "month", "day", "timestamp").alias("sale_at"),
        F.when(hour.between(0, 23), hour).alias("hour"),
    )


def lines_per_date_uuid(star: Star, *keys: str, priced: bool = True) -> DataFrame:
    """Fact rows reduced to one row per (``date_uuid``, ``keys``) with sales, units and revenue."""
    base = priced_lines(star) if priced else star.orders.withColumn("revenue", F.lit(None).cast(SUM_TYPE))
    return base.groupBy("date_uuid", *keys).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("product_quantity").alias("units"),
        F.sum("revenue").alias("revenue"),
    )


def timed_lines(star: Star, *keys: str, priced: bool = True, lines: DataFrame | None = None) -> DataFrame:
    """Fact rows with their ``keys`` and sale calendar; ``sales`` is 1, and they have units and revenue.

    ``lines`` are fact rows, with ``revenue`` where ``priced``; by default all.
    """
    if lines is None:
        lines = priced_lines(star) if priced else star.orders
    revenue = F.col("revenue") if priced else F.lit(None).cast(SUM_TYPE)
    rows = lines.select(
        "date_uuid", *keys, F.lit(1).cast("long").alias("sales"), F.col("product_quantity").alias("units"), revenue.alias("revenue")
    )
    return rows.join(sale_calendar(star), "date_uuid")


def _totals(sales: str = "sales", units: str = "units", revenue: str = "revenue") -> list[Column]:
    return [
        F.sum(sales).cast("long").alias("sales"),
        F.sum(units).cast("long").alias("units"),
        _money_sum(revenue).alias("revenue"),
    ]


def sales_mart(star: Star) -> DataFrame:
    """Every fact row with its buyer, card, store, product and sale time; what finds no match is null.

    A key that several rows of a dimension hold gives one row for each.
    """
    users = star.users.select("user_uuid", F.col("country_code").alias("user_country"))
    cards = star.cards.select("card_number", "card_provider")
    stores = star.stores.select("store_code", "store_type", F.col("country_code").alias("store_country"))
    products = star.products.select("product_code", "category", "product_price")
    rows = star.orders.join(stores, "store_code", "left").join(products, "product_code", "left")
    rows = rows.join(sale_calendar(star).select("date_uuid", "sale_at"), "date_uuid", "left")
    rows = rows.join(users, "user_uuid", "left").join(cards, "card_number", "left")
    return rows.select(
        "index", "sale_at", "user_uuid", "user_country", "card_number", "card_provider", "store_code", "store_type",
        "store_country", "product_code", "category", "product_quantity", "product_price",
        measures.money(measures.line_revenue(F.col("product_quantity"), F.col("product_price"))).alias("revenue"),
    )


# ------------------------------------------------------------ by product


def price_band(price: Column | str) -> Column:
    """Band of a product price; each band includes its lower bound."""
    p = F.col(price) if isinstance(price, str) else price
    return (
        F.when(p < 5, "under 5")
        .when(p < 20, "5-20")
        .when(p < 50, "20-50")
        .when(p < 100, "50-100")
        .when(p >= 100, "100+")
    )


def _by_product_attribute(star: Star, attribute: Column, name: str) -> DataFrame:
    per_product = star.orders.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("product_quantity").alias("units")
    )
    products = star.products.select("product_code", "product_price", attribute.alias(name))
    joined = per_product.join(products, "product_code").withColumn(
        "revenue", measures.line_revenue(F.col("units"), F.col("product_price"))
    )
    return joined.groupBy(name).agg(*_totals())


def price_band_sales(star: Star) -> DataFrame:
    """Units and revenue by product price band (under 5, 5-20, 20-50, 50-100, 100+)."""
    agg = _by_product_attribute(star, price_band("product_price"), "price_band")
    return agg.select("price_band", "units", measures.money("revenue").alias("total_sales"))


def revenue_by_category(star: Star) -> DataFrame:
    """Revenue, units and revenue share per product category.

    The share divides a category's rounded total by the sum of all rounded totals.
    """
    agg = _by_product_attribute(star, F.col("category"), "category").withColumn(
        "total", F.round("revenue", 2)
    )
    # One row per category: the grand total is a window over these few rows,
    # so the fact is aggregated once.
    grand = F.sum("total").over(Window.partitionBy())
    return agg.select(
        "category",
        "sales",
        "units",
        F.col("total").cast("double").alias("total_sales"),
        measures.percentage("total", grand).alias("share_pct"),
    )


def revenue_by_weight_class(star: Star) -> DataFrame:
    """Revenue and units per weight class; products without a usable weight form the null class."""
    agg = _by_product_attribute(star, F.col("weight_class"), "weight_class")
    return agg.select("weight_class", "sales", "units", measures.money("revenue").alias("total_sales"))


def top_products_by_revenue(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue; ties by product code."""
    per_product = star.orders.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("product_quantity").alias("units")
    )
    products = star.products.select("product_code", "product_name", "product_price")
    joined = per_product.join(products, "product_code").withColumn(
        "revenue", measures.line_revenue(F.col("units"), F.col("product_price"))
    )
    return (
        joined.groupBy("product_code")
        .agg(F.min("product_name").alias("product_name"), *_totals())
        .select("product_code", "product_name", "sales", "units", measures.money("revenue").alias("total_sales"))
        .orderBy(F.desc("total_sales"), F.asc_nulls_last("product_code"))
        .limit(k)
    )


def removed_product_sales(star: Star) -> DataFrame:
    """Sales of products flagged as no longer available, with the last sale date."""
    removed = star.products.filter(F.col("still_available") == F.lit(False)).select("product_code", "product_price")
    lines = star.orders.join(removed, "product_code").withColumn(
        "revenue", measures.line_revenue(F.col("product_quantity"), F.col("product_price"))
    )
    return (
        timed_lines(star, "product_code", lines=lines)
        .groupBy("product_code")
        .agg(*_totals(), F.max("sale_date").alias("last_sale_date"))
        .select("product_code", "sales", "units", measures.money("revenue").alias("total_sales"), "last_sale_date")
    )


# ------------------------------------------------------------ by store


def _revenue_per_store_code(star: Star) -> DataFrame:
    return priced_lines(star).groupBy("store_code").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("product_quantity").alias("units"), F.sum("revenue").alias("revenue")
    )


def store_sales_summary(star: Star) -> DataFrame:
    """Sales, units and revenue for every store row; stores without sales show zeros."""
    per_store = _revenue_per_store_code(star)
    return star.stores.select("store_code", "store_type", "country_code").join(
        per_store, "store_code", "left"
    ).select(
        "store_code",
        "store_type",
        "country_code",
        F.coalesce(F.col("sales"), F.lit(0)).cast("long").alias("sales"),
        F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("units"),
        measures.money(F.coalesce(F.col("revenue"), F.lit(0).cast(SUM_TYPE))).alias("total_sales"),
    )


def revenue_per_staff(star: Star) -> DataFrame:
    """Revenue per staff member of every store with a positive staff count."""
    per_store = _revenue_per_store_code(star).select("store_code", "revenue")
    stores = star.stores.filter(F.col("staff_numbers") > 0).select("store_code", "staff_numbers")
    total = F.round(F.coalesce(F.col("revenue"), F.lit(0).cast(SUM_TYPE)), 2)
    return stores.join(per_store, "store_code", "left").select(
        "store_code",
        "staff_numbers",
        total.cast("double").alias("total_sales"),
        F.round(total / F.col("staff_numbers").cast("decimal(5,0)"), 2).cast("double").alias("sales_per_staff"),
    )


def store_rank_in_country(star: Star) -> DataFrame:
    """Stores with sales ranked by revenue within their country; ties share a rank.

    The window is partitioned by country over one row per store, so each task
    holds at most one country's stores.
    """
    per_store = _revenue_per_store_code(star).select("store_code", "revenue")
    joined = per_store.join(star.stores.select("store_code", "country_code"), "store_code")
    totals = joined.groupBy("country_code", "store_code").agg(measures.money(_money_sum()).alias("total_sales"))
    w = Window.partitionBy("country_code").orderBy(F.desc("total_sales"))
    return totals.select("country_code", "store_code", "total_sales", F.rank().over(w).cast("int").alias("sales_rank"))


def store_opening_cohorts(star: Star) -> DataFrame:
    """Stores and their revenue grouped by opening decade; a null opening date is a group."""
    per_store = _revenue_per_store_code(star).select("store_code", "revenue")
    decade = (F.floor(F.year("opening_date") / 10) * 10).cast("int")
    return (
        star.stores.select("store_code", decade.alias("decade"))
        .join(per_store, "store_code", "left")
        .groupBy("decade")
        .agg(
            F.count(F.lit(1)).alias("stores"),
            measures.money(F.coalesce(_money_sum(), F.lit(0).cast(SUM_TYPE))).alias("total_sales"),
        )
    )


def sales_rollup_country_type(star: Star) -> DataFrame:
    """Revenue per country and store type, with country subtotals and a grand total.

    ``level`` tells detail rows from subtotals, so a null key in a detail row
    is the store's own null and not a rollup marker.
    """
    per_store = _revenue_per_store_code(star).select("store_code", "revenue")
    joined = per_store.join(star.stores.select("store_code", "country_code", "store_type"), "store_code")
    rolled = joined.rollup("country_code", "store_type").agg(
        _money_sum().alias("revenue"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, "detail").when(F.col("gid") == 1, "country").otherwise("all")
    return rolled.select(
        level.alias("level"), "country_code", "store_type", measures.money("revenue").alias("total_sales")
    )


# ------------------------------------------------------------ by time


def _by_calendar(star: Star, keys: list[Column], priced: bool = True) -> DataFrame:
    per_date = lines_per_date_uuid(star, priced=priced)
    cal = sale_calendar(star)
    return per_date.join(cal, "date_uuid").groupBy(*keys).agg(*_totals())


def monthly_revenue_growth(star: Star) -> DataFrame:
    """Revenue per calendar month and its change in percent from the month before.

    The month table has one row per calendar month with sales, so the previous
    row comes from a window over it; it counts as the previous month only when
    it is exactly one month earlier. The fact is aggregated once.
    """
    months = _by_calendar(star, [F.col("year_num").alias("year"), F.col("month_num").alias("month")]).select(
        "year", "month", F.round("revenue", 2).alias("total"), (F.col("year") * 12 + F.col("month") - 1).alias("_idx")
    )
    before = F.lag(F.struct("_idx", "total")).over(Window.orderBy(F.asc_nulls_last("_idx")))
    prev = F.when(before.getField("_idx") == F.col("_idx") - 1, before.getField("total"))
    joined = months.withColumn("prev", prev)
    growth = measures.percentage(F.col("total") - F.col("prev"), "prev")
    return joined.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("total").cast("double").alias("total_sales"),
        F.col("prev").cast("double").alias("prev_sales"),
        growth.alias("growth_pct"),
    )


def daily_revenue_running_total(star: Star) -> DataFrame:
    """Revenue per sale date and the running total within its calendar year.

    The running sum runs over exact daily sums in a window partitioned by
    year, so a task holds at most one year of dates.
    """
    days = _by_calendar(star, [F.col("sale_date")]).filter(F.col("sale_date").isNotNull())
    w = Window.partitionBy(F.year("sale_date")).orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "sale_date",
        measures.money("revenue").alias("total_sales"),
        measures.money(F.sum("revenue").over(w)).alias("year_to_date"),
    )


def sales_by_weekday(star: Star) -> DataFrame:
    """Sales and revenue per ISO day of the week (1 Monday to 7 Sunday)."""
    agg = _by_calendar(star, [(F.weekday("sale_date") + 1).alias("weekday")])
    return agg.select(F.col("weekday").cast("int").alias("weekday"), "sales", measures.money("revenue").alias("total_sales"))


def sales_by_time_period(star: Star) -> DataFrame:
    """Sales, units and revenue per time-of-day period label, as stored."""
    agg = _by_calendar(star, [F.col("time_period")])
    return agg.select("time_period", "sales", "units", measures.money("revenue").alias("total_sales"))


def sales_by_hour_of_day(star: Star) -> DataFrame:
    """Sales and units per hour of the day, all dates pooled."""
    agg = _by_calendar(star, [F.col("hour")], priced=False)
    return agg.select(F.col("hour").cast("int").alias("hour"), "sales", "units")


def revenue_by_country_month(star: Star) -> DataFrame:
    """Revenue and units per store country and calendar month; a null country is a group."""
    stores = star.stores.select("store_code", "country_code")
    return (
        timed_lines(star, "country_code", lines=priced_lines(star).join(stores, "store_code"))
        .groupBy("country_code", F.col("year_num").alias("year"), F.col("month_num").alias("month"))
        .agg(*_totals())
        .select(
            "country_code",
            F.col("year").cast("int").alias("year"),
            F.col("month").cast("int").alias("month"),
            "sales",
            "units",
            measures.money("revenue").alias("total_sales"),
        )
    )


# ------------------------------------------------------------ by buyer


def new_buyers_by_month(star: Star) -> DataFrame:
    """Buyers whose first purchase falls in each calendar month."""
    rows = timed_lines(star, "user_uuid", priced=False).filter(
        F.col("user_uuid").isNotNull() & F.col("year_num").isNotNull() & F.col("month_num").isNotNull()
    )
    first = rows.groupBy("user_uuid").agg(F.min(F.struct("year_num", "month_num")).alias("first"))
    return (
        first.groupBy(F.col("first.year_num").alias("year"), F.col("first.month_num").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_buyers"))
        .select(F.col("year").cast("int"), F.col("month").cast("int"), "new_buyers")
    )


def repeat_buyers_by_year(star: Star) -> DataFrame:
    """Per year: distinct buyers, buyers with two or more fact rows, and their share."""
    rows = timed_lines(star, "user_uuid", priced=False).filter(F.col("user_uuid").isNotNull())
    per_buyer = rows.groupBy("year_num", "user_uuid").agg(F.sum("sales").alias("n"))
    per_year = per_buyer.groupBy(F.col("year_num").alias("year")).agg(
        F.count(F.lit(1)).alias("buyers"), F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_buyers")
    )
    return per_year.select(
        F.col("year").cast("int").alias("year"),
        "buyers",
        "repeat_buyers",
        measures.percentage("repeat_buyers", "buyers").alias("repeat_share"),
    )


def join_to_first_purchase(star: Star) -> DataFrame:
    """Average days from joining to first purchase, per buyer country."""
    rows = timed_lines(star, "user_uuid", priced=False).filter(F.col("user_uuid").isNotNull())
    first = rows.groupBy("user_uuid").agg(F.min("sale_date").alias("first_date"))
    users = star.users.select("user_uuid", "country_code", "join_date")
    days = F.datediff("first_date", "join_date")
    joined = first.join(users, "user_uuid").withColumn("days", days)
    mean = F.sum("days").cast("decimal(38,0)") / F.count("days").cast("decimal(20,0)")
    return joined.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.when(F.count("days") > 0, F.round(mean, 2)).cast("double").alias("avg_days"),
    )


def customer_lifetime_value(star: Star) -> DataFrame:
    """Per buyer: purchases, units, revenue and first and last purchase instants."""
    rows = timed_lines(star, "user_uuid").filter(F.col("user_uuid").isNotNull())
    per_buyer = rows.groupBy("user_uuid").agg(
        *_totals(), F.min("sale_at").alias("first_sale"), F.max("sale_at").alias("last_sale")
    )
    users = star.users.select("user_uuid", "country_code")
    return per_buyer.join(users, "user_uuid").select(
        "user_uuid",
        "country_code",
        "sales",
        "units",
        measures.money("revenue").alias("total_sales"),
        "first_sale",
        "last_sale",
    )


def age_band(years: Column) -> Column:
    """Age band text of a whole number of years; null for negative or null ages."""
    return (
        F.when(years < 0, F.lit(None).cast("string"))
        .when(years <= 17, "0-17")
        .when(years <= 24, "18-24")
        .when(years <= 34, "25-34")
        .when(years <= 44, "35-44")
        .when(years <= 54, "45-54")
        .when(years <= 64, "55-64")
        .when(years >= 65, "65+")
    )


def whole_years(start: Column, end: Column) -> Column:
    """Completed years from ``start`` to ``end``: the year difference, less one before the anniversary."""
    before = (F.month(end) < F.month(start)) | ((F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start)))
    return F.year(end) - F.year(start) - F.when(before, 1).otherwise(0)


def sales_by_age_band(star: Star) -> DataFrame:
    """Sales and revenue by the buyer's age band on the sale date."""
    rows = timed_lines(star, "user_uuid")
    users = star.users.select("user_uuid", "date_of_birth")
    joined = rows.join(users, "user_uuid")
    band = age_band(whole_years(F.col("date_of_birth"), F.col("sale_date")))
    return joined.groupBy(band.alias("age_band")).agg(*_totals()).select(
        "age_band", "sales", measures.money("revenue").alias("total_sales")
    )


def users_by_country_join_year(star: Star) -> DataFrame:
    """Number of users per country code and year of joining."""
    return star.users.groupBy("country_code", F.year("join_date").alias("join_year")).agg(
        F.count(F.lit(1)).alias("users")
    ).select("country_code", F.col("join_year").cast("int"), "users")


# ------------------------------------------------------------ by card


def card_provider_mix(star: Star) -> DataFrame:
    """Sales, distinct buyers and revenue per card provider.

    The fact is first reduced to one row per (card, buyer), which is close to
    the number of cards, before it meets the card table.
    """
    per_card_buyer = priced_lines(star).groupBy("card_number", "user_uuid").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("revenue").alias("revenue")
    )
    cards = star.cards.select("card_number", "card_provider")
    return (
        per_card_buyer.join(cards, "card_number")
        .groupBy("card_provider")
        .agg(
            F.sum("sales").cast("long").alias("sales"),
            F.count_distinct("user_uuid").alias("buyers"),
            _money_sum().alias("revenue"),
        )
        .select("card_provider", "sales", "buyers", measures.money("revenue").alias("total_sales"))
    )


def expiry_end(expiry: Column | str) -> Column:
    """Last day of the month an ``MM/YY`` expiry names (year 2000 + YY); null if malformed."""
    e = F.col(expiry) if isinstance(expiry, str) else expiry
    ok = e.rlike(r"\A(0[1-9]|1[0-2])/[0-9]{2}\z")
    month = F.substring(e, 1, 2).try_cast("int")
    year = F.substring(e, 4, 2).try_cast("int") + 2000
    return F.when(ok, F.last_day(F.make_date(year, month, F.lit(1))))


def expired_card_sales(star: Star) -> DataFrame:
    """Sales paid with a card whose expiry month had ended before the sale date, per sale year."""
    cards = star.cards.select("card_number", expiry_end("expiry_date").alias("expires"))
    joined = timed_lines(star, "card_number").join(cards, "card_number").filter(F.col("sale_date") > F.col("expires"))
    return joined.groupBy(F.year("sale_date").alias("year")).agg(
        F.sum("sales").cast("long").alias("sales"), _money_sum().alias("revenue")
    ).select(F.col("year").cast("int"), "sales", measures.money("revenue").alias("total_sales"))


def store_type_mix_by_country(star: Star) -> DataFrame:
    """Stores and staff per country and store type, the web store included; null keys are groups."""
    return star.stores.groupBy("country_code", "store_type").agg(
        F.count(F.lit(1)).alias("stores"), F.sum("staff_numbers").cast("long").alias("staff")
    )


def basket_size_by_channel(star: Star) -> DataFrame:
    """Baskets (fact rows sharing a sale id) per sales channel, with lines and units per basket.

    The fact is first reduced to one row per (channel, sale id), so the final
    grouping sees baskets, not lines.
    """
    stores = star.stores.select("store_code", measures.sales_channel("store_type").alias("location"))
    baskets = (
        star.orders.join(stores, "store_code")
        .groupBy("location", "date_uuid")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("product_quantity").alias("units"))
    )
    per_channel = baskets.groupBy("location").agg(
        F.count(F.lit(1)).alias("baskets"), F.sum("lines").alias("lines"), F.sum("units").alias("units")
    )

    def per_basket(total: str):
        return F.round(F.col(total).cast("decimal(38,6)") / F.col("baskets").cast("decimal(20,0)"), 2).cast("double")

    return per_channel.select(
        "location",
        "baskets",
        F.col("lines").cast("long").alias("lines"),
        F.col("units").cast("long").alias("units"),
        per_basket("lines").alias("lines_per_basket"),
        per_basket("units").alias("units_per_basket"),
    )


# Report name -> function of a Star, for the reports in this module.
ANALYTICS = {
    "price_band_sales": price_band_sales,
    "revenue_by_category": revenue_by_category,
    "revenue_by_weight_class": revenue_by_weight_class,
    "top_products_by_revenue": top_products_by_revenue,
    "removed_product_sales": removed_product_sales,
    "store_sales_summary": store_sales_summary,
    "revenue_per_staff": revenue_per_staff,
    "store_rank_in_country": store_rank_in_country,
    "store_opening_cohorts": store_opening_cohorts,
    "sales_rollup_country_type": sales_rollup_country_type,
    "monthly_revenue_growth": monthly_revenue_growth,
    "daily_revenue_running_total": daily_revenue_running_total,
    "sales_by_weekday": sales_by_weekday,
    "sales_by_time_period": sales_by_time_period,
    "sales_by_hour_of_day": sales_by_hour_of_day,
    "revenue_by_country_month": revenue_by_country_month,
    "new_buyers_by_month": new_buyers_by_month,
    "repeat_buyers_by_year": repeat_buyers_by_year,
    "join_to_first_purchase": join_to_first_purchase,
    "customer_lifetime_value": customer_lifetime_value,
    "sales_by_age_band": sales_by_age_band,
    "users_by_country_join_year": users_by_country_join_year,
    "card_provider_mix": card_provider_mix,
    "expired_card_sales": expired_card_sales,
    "store_type_mix_by_country": store_type_mix_by_country,
    "basket_size_by_channel": basket_size_by_channel,
}


def store_revenue_trend(star: Star) -> DataFrame:
    """Revenue per store and sale year, and its change from the store's previous year with sales."""
    years = sale_calendar(star).select("date_uuid", F.col("year_num").cast("int").alias("year")).filter(F.col("year").isNotNull())
    per_year = (
        star.orders.join(star.products.select("product_code", "product_price"), "product_code")
        .join(star.stores.select("store_code"), "store_code")
        .join(years, "date_uuid")
        .groupBy("store_code", "year")
        .agg(F.round(F.sum(measures.line_revenue("product_quantity", "product_price")), 2).alias("total"))
    )
    before = Window.partitionBy("store_code").orderBy("year")
    return (
        per_year.withColumn("prev_year", F.lag("year").over(before))
        .withColumn("prev", F.lag("total").over(before))
        .select(
            "store_code",
            "year",
            F.col("total").cast("double").alias("total_sales"),
            "prev_year",
            F.col("prev").cast("double").alias("prev_sales"),
            (F.col("total") - F.col("prev")).cast("double").alias("change"),
        )
    )


def card_reuse_by_buyer(star: Star) -> DataFrame:
    """Per buyer country: buyers who paid with several cards, and cards that several buyers used."""
    users = star.users.select("user_uuid", "country_code").filter(F.col("user_uuid").isNotNull()).distinct()
    pairs = star.orders.select("user_uuid", "card_number").dropna().distinct().join(users, "user_uuid", "left_semi")
    buyers = pairs.groupBy("user_uuid").agg((F.count(F.lit(1)) > 1).alias("several"))
    shared = pairs.groupBy("card_number").agg(F.count(F.lit(1)).alias("buyers")).filter("buyers > 1").select("card_number")
    multi = buyers.join(users, "user_uuid").groupBy("country_code").agg(F.count_if("several").alias("multi_card_buyers"))
    used = pairs.join(shared, "card_number").join(users, "user_uuid").select("country_code", "card_number").distinct()
    cards = used.groupBy("country_code").agg(F.count(F.lit(1)).alias("shared_cards")).withColumnRenamed("country_code", "_country")
    return multi.join(cards, F.col("country_code").eqNullSafe(F.col("_country")), "left").select(
        "country_code", "multi_card_buyers", F.coalesce("shared_cards", F.lit(0)).alias("shared_cards")
    )


def products_bought_together(star: Star, k: int = 10) -> DataFrame:
    """For each product, the ``k`` products that most of its buyers also bought.

    Pairs are counted one way round and within the task that joins them, so
    what is shuffled is counts, and a buyer adds at most one row for each pair
    of the catalogue. A task counts the pairs of one slice of the products only, but for
    more buyers: it holds fewer pairs, and more buyers of a pair meet before the shuffle. Products go
    by numbers in the order of their codes, which are quicker to count and compare.
    """
    lines = star.orders.select("user_uuid", "product_code").dropna()
    codes = lines.select("product_code").distinct().orderBy("product_code")
    codes = stored(codes.withColumn("product", F.monotonically_increasing_id()), "product-numbers")
    bought = stored(lines.distinct().join(codes, "product_code").select("user_uuid", "product"), "bought-products")
    other = bought.withColumnRenamed("product", "companion")
    # Over all slices, twice as many tasks as the session has shuffle partitions.
    tasks = max(1, 2 * int(bought.sparkSession.conf.get("spark.sql.shuffle.partitions")) // PAIR_SLICES)
    pairs = []
    for i in range(PAIR_SLICES):
        both = bought.filter(F.col("product") % PAIR_SLICES == i).join(other, "user_uuid").filter(F.col("product") < F.col("companion"))
        pairs.append(both.select("product", "companion").coalesce(tasks))
    counted = reduce(DataFrame.unionByName, pairs).groupBy("product", "companion").agg(F.count(F.lit(1)).alias("shared_buyers"))
    # Each pair counts for both of its products.
    ends = F.array(F.struct("product", "companion"), F.struct(F.col("companion").alias("product"), F.col("product").alias("companion")))
    most_shared = Window.partitionBy("product").orderBy(F.desc("shared_buyers"), "companion")
    ranked = counted.select(F.inline(ends), "shared_buyers").withColumn("companion_rank", F.row_number().over(most_shared))
    companions = codes.select(F.col("product").alias("companion"), F.col("product_code").alias("companion_code"))
    named = ranked.filter(F.col("companion_rank") <= k).join(codes, "product").join(companions, "companion")
    return named.select("product_code", "companion_code", "shared_buyers", "companion_rank")


def buyer_retention_by_cohort(star: Star) -> DataFrame:
    """How many buyers of each first-purchase year bought again in each later year, and their share.

    A buyer is reduced to the set of years in which they bought, which the calendar bounds.
    """
    times = sale_calendar(star).select("date_uuid", F.col("year_num").alias("year")).dropna().distinct()
    bought = star.orders.select("user_uuid", "date_uuid").dropna().join(times, "date_uuid")
    buyers = bought.groupBy("user_uuid").agg(F.collect_set("year").alias("years"))
    cohorts = buyers.select(F.array_min("years").alias("cohort_year"), F.explode("years").alias("year"))
    counts = cohorts.groupBy("cohort_year", (F.col("year") - F.col("cohort_year")).alias("years_since")).agg(F.count(F.lit(1)).alias("buyers"))
    everyone = F.max(F.when(F.col("years_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_year"))
    return counts.select("*", measures.percentage("buyers", everyone).alias("retention_pct"))


def card_fraud_screen(star: Star, within_hours: int = 24) -> DataFrame:
    """Cards used in offline shops of different countries at most ``within_hours`` apart.

    Two sales conflict however many others lie between them. One row for each card
    with a conflict, over all its conflicting sales: their number, their countries, and the first and last of them.

    A card's sales are compared within weeks; one near the edge of its week is seen
    from the next week, too. So a card with a large part of all sales is spread over as many tasks as it has weeks.
    """
    reach = within_hours * 3600
    week = max(7 * 86400, reach)
    shops = star.stores.where(F.col("store_type").isin(*measures.OFFLINE_STORE_TYPES)).select("store_code", "country_code").dropna().distinct()
    times = sale_calendar(star).select("date_uuid", "sale_at").dropna()
    lines = star.orders.select("card_number", "index", "store_code", "date_uuid").dropna().join(shops, "store_code").join(times, "date_uuid")
    # A line that was delivered twice counts once.
    sales = lines.select("card_number", "index", "country_code", "sale_at").distinct()

    second = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("sale_at"))
    in_week = lambda t: F.floor(t / week)
    seen = F.array_distinct(F.array(*[in_week(F.col("second") + d) for d in (0, -reach, reach)]))
    spread = sales.withColumn("second", second).select("*", F.explode(seen).alias("week"))
    near = lambda *same: F.count(F.lit(1)).over(Window.partitionBy("card_number", "week", *same).orderBy("second").rangeBetween(-reach, reach))
    # Sales of another country and another line: all, less those that share either.
    others = near() - near("country_code") - near("index") + near("country_code", "index")
    flagged = spread.withColumn("others", others).where((F.col("others") > 0) & (F.col("week") == in_week(F.col("second"))))
    return flagged.groupBy("card_number").agg(
        F.count_distinct("index").alias("flagged_sales"),
        F.count_distinct("country_code").alias("countries"),
        F.min("sale_at").alias("first_at"),
        F.max("sale_at").alias("last_at"),
    )


def same_person_groups(star: Star) -> DataFrame:
    """User records linked, directly or through others, by an equal email address or phone number.

    Emails are compared in lower case without outer white space, phone numbers as they are. One
    row for each record in a group of two or more, with the group's smallest ``index`` and size.
    """
    email, phone = F.lower(text.trim_whitespace("email_address")), F.col("phone_number")
    keys = F.array(*[F.when(text.trim_whitespace(c) != "", F.struct(F.lit(kind).alias("kind"), c.alias("value"))) for kind, c in (("email", email), ("phone", phone))])
    users = stored(star.users.select("index", "user_uuid", keys.alias("keys")), "user-contacts")
    contacts = users.select("index", F.explode("keys").alias("contact"))
    groups = stored(connected_components(link_through(contacts, "index", "contact")), "person-groups")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    members = groups.join(sizes, "component").select(F.col("id").alias("index"), F.col("component").alias("group_id"), "group_size")
    return users.join(members, "index").select("index", "user_uuid", "group_id", "group_size")
