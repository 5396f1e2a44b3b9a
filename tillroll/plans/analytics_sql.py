"""SQL (DuckDB dialect) stating the results of the sales analytics, used to test the Spark plans.

Each constant types the tables it needs the plain way (the same rules as the
cleaning and typing jobs, written as CTEs over the raw views), joins the fact
row by row and aggregates once, with money summed exactly as decimals.
"""

from __future__ import annotations

from tillroll.plans.load_sql import _CARDS, _PRODUCTS, _STORES, _USERS, CONFORM_ORDERS, _DATE_TIMES
from tillroll.plans.lookups_sql import duck_canonical_uuid, duck_parse_date

_SALE_DATE = (
    "CASE WHEN regexp_full_match(year, '[0-9]+') AND regexp_full_match(month, '[0-9]+') AND regexp_full_match(day, '[0-9]+') "
    "THEN CAST(try_strptime(year || '-' || month || '-' || day, '%Y-%m-%d') AS DATE) END"
)
_SALE_AT = (
    "CASE WHEN regexp_full_match(\"timestamp\", '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') "
    "AND regexp_full_match(year || '-' || month || '-' || day, '[0-9]+-[0-9]+-[0-9]+') "
    "THEN try_strptime(year || '-' || month || '-' || day || ' ' || \"timestamp\", '%Y-%m-%d %H:%M:%S') END"
)

# Typed tables, reduced to the columns the analytics read.
TYPED = f"""
{_USERS},
{_CARDS},
{_STORES},
{_PRODUCTS},
{_DATE_TIMES},
fact AS ({CONFORM_ORDERS}),
users_t AS (
    SELECT {duck_canonical_uuid('user_uuid')} AS user_uuid, country_code,
           CAST(date_of_birth AS DATE) AS date_of_birth, CAST(join_date AS DATE) AS join_date
    FROM users_clean WHERE date_of_birth IS NOT NULL AND join_date IS NOT NULL AND phone_number IS NOT NULL
),
cards_t AS (
    SELECT card_number, expiry_date, card_provider FROM cards_clean WHERE date_payment_confirmed IS NOT NULL
),
stores_t AS (
    SELECT store_code, store_type, country_code, CAST(staff_numbers AS SMALLINT) AS staff_numbers,
           {duck_parse_date('opening_date')} AS opening_date
    FROM stores_clean
),
products_t AS (
    SELECT product_code, product_name, category, CAST(trim(replace(product_price, '£', '')) AS DOUBLE) AS product_price,
           CASE WHEN lower(removed) = 'still_avaliable' THEN true WHEN lower(removed) = 'removed' THEN false END AS still_available,
           CASE WHEN round(CAST(replace(weight, ' kg', '') AS DECIMAL(20, 6)), 2) < 2 THEN 'Light'
                WHEN round(CAST(replace(weight, ' kg', '') AS DECIMAL(20, 6)), 2) < 40 THEN 'Mid_Sized'
                WHEN round(CAST(replace(weight, ' kg', '') AS DECIMAL(20, 6)), 2) < 140 THEN 'Heavy'
                WHEN round(CAST(replace(weight, ' kg', '') AS DECIMAL(20, 6)), 2) >= 140 THEN 'Truck_Required' END AS weight_class
    FROM products_clean
),
dates_t AS (
    SELECT {duck_canonical_uuid('date_uuid')} AS date_uuid, year, month, time_period,
           TRY_CAST(year AS INTEGER) AS year_num, TRY_CAST(month AS INTEGER) AS month_num,
           {_SALE_DATE} AS sale_date, {_SALE_AT} AS sale_at,
           CASE WHEN TRY_CAST(split_part("timestamp", ':', 1) AS INTEGER) BETWEEN 0 AND 23
                THEN TRY_CAST(split_part("timestamp", ':', 1) AS INTEGER) END AS hour
    FROM date_times_clean
),
lines AS (
    SELECT f.*, p.product_price, p.product_name, p.category, p.weight_class, p.still_available,
           f.product_quantity * CAST(p.product_price AS DECIMAL(12, 2)) AS revenue
    FROM fact f JOIN products_t p ON f.product_code = p.product_code
)
"""


def _q(body: str) -> str:
    return f"WITH {TYPED}\n{body}"


def _money(x: str) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(38, 2)), 2) AS DOUBLE)"


def _pct(part: str, whole: str) -> str:
    return (
        f"CASE WHEN {whole} <> 0 THEN CAST(round(CAST({part} AS DECIMAL(38, 6)) * 100 / "
        f"CAST({whole} AS DECIMAL(38, 6)), 2) AS DOUBLE) END"
    )


_BAND = (
    "CASE WHEN product_price < 5 THEN 'under 5' WHEN product_price < 20 THEN '5-20' WHEN product_price < 50 THEN '20-50' "
    "WHEN product_price < 100 THEN '50-100' WHEN product_price >= 100 THEN '100+' END"
)

PRICE_BAND_SALES = _q(f"""
SELECT {_BAND} AS price_band, CAST(sum(product_quantity) AS BIGINT) AS units, {_money('sum(revenue)')} AS total_sales
FROM lines GROUP BY 1
""")

REVENUE_BY_CATEGORY = _q(f"""
, per AS (
    SELECT category, count(*) AS sales, sum(product_quantity) AS units, round(sum(revenue), 2) AS total FROM lines GROUP BY category
)
SELECT category, CAST(sales AS BIGINT) AS sales, CAST(units AS BIGINT) AS units, CAST(total AS DOUBLE) AS total_sales,
       {_pct('total', '(SELECT sum(total) FROM per)')} AS share_pct
FROM per
""")

REVENUE_BY_WEIGHT_CLASS = _q(f"""
SELECT weight_class, CAST(count(*) AS BIGINT) AS sales, CAST(sum(product_quantity) AS BIGINT) AS units,
       {_money('sum(revenue)')} AS total_sales
FROM lines GROUP BY weight_class
""")

TOP_PRODUCTS_BY_REVENUE = _q(f"""
SELECT product_code, min(product_name) AS product_name, CAST(count(*) AS BIGINT) AS sales,
       CAST(sum(product_quantity) AS BIGINT) AS units, {_money('sum(revenue)')} AS total_sales
FROM lines GROUP BY product_code ORDER BY total_sales DESC, product_code ASC LIMIT 10
""")

REMOVED_PRODUCT_SALES = _q(f"""
SELECT l.product_code, CAST(count(*) AS BIGINT) AS sales, CAST(sum(l.product_quantity) AS BIGINT) AS units,
       {_money('sum(l.revenue)')} AS total_sales, max(d.sale_date) AS last_sale_date
FROM lines l JOIN dates_t d ON l.date_uuid = d.date_uuid
WHERE l.still_available = false
GROUP BY l.product_code
""")

_PER_STORE = """
per_store AS (
    SELECT store_code, count(*) AS sales, sum(product_quantity) AS units, sum(revenue) AS revenue FROM lines GROUP BY store_code
)
"""

STORE_SALES_SUMMARY = _q(f"""
, {_PER_STORE}
SELECT s.store_code, s.store_type, s.country_code, CAST(coalesce(p.sales, 0) AS BIGINT) AS sales,
       CAST(coalesce(p.units, 0) AS BIGINT) AS units, {_money('coalesce(p.revenue, 0)')} AS total_sales
FROM stores_t s LEFT JOIN per_store p ON s.store_code = p.store_code
""")

REVENUE_PER_STAFF = _q(f"""
, {_PER_STORE}
SELECT s.store_code, s.staff_numbers, {_money('coalesce(p.revenue, 0)')} AS total_sales,
       CAST(round(round(CAST(coalesce(p.revenue, 0) AS DECIMAL(38, 2)), 2) / s.staff_numbers, 2) AS DOUBLE) AS sales_per_staff
FROM stores_t s LEFT JOIN per_store p ON s.store_code = p.store_code
WHERE s.staff_numbers > 0
""")

STORE_RANK_IN_COUNTRY = _q(f"""
, ranked AS (
    SELECT s.country_code, l.store_code, {_money('sum(l.revenue)')} AS total_sales
    FROM lines l JOIN stores_t s ON l.store_code = s.store_code GROUP BY s.country_code, l.store_code
)
SELECT country_code, store_code, total_sales,
       CAST(rank() OVER (PARTITION BY country_code ORDER BY total_sales DESC) AS INTEGER) AS sales_rank
FROM ranked
""")

STORE_OPENING_COHORTS = _q(f"""
, {_PER_STORE}
SELECT CAST(floor(year(s.opening_date) / 10) * 10 AS INTEGER) AS decade, CAST(count(*) AS BIGINT) AS stores,
       {_money('coalesce(sum(p.revenue), 0)')} AS total_sales
FROM stores_t s LEFT JOIN per_store p ON s.store_code = p.store_code
GROUP BY 1
""")

SALES_ROLLUP_COUNTRY_TYPE = _q(f"""
, joined AS (
    SELECT s.country_code, s.store_type, l.revenue FROM lines l JOIN stores_t s ON l.store_code = s.store_code
)
SELECT 'detail' AS level, country_code, store_type, {_money('sum(revenue)')} AS total_sales FROM joined GROUP BY country_code, store_type
UNION ALL
SELECT 'country', country_code, NULL, {_money('sum(revenue)')} FROM joined GROUP BY country_code
UNION ALL
SELECT 'all', NULL, NULL, {_money('sum(revenue)')} FROM joined
""")

_MONTHS = """
months AS (
    SELECT d.year_num AS year, d.month_num AS month, round(sum(l.revenue), 2) AS total
    FROM lines l JOIN dates_t d ON l.date_uuid = d.date_uuid GROUP BY 1, 2
)
"""

MONTHLY_REVENUE_GROWTH = _q(f"""
, {_MONTHS}
SELECT CAST(m.year AS INTEGER) AS year, CAST(m.month AS INTEGER) AS month, CAST(m.total AS DOUBLE) AS total_sales,
       CAST(p.total AS DOUBLE) AS prev_sales,
       CASE WHEN p.total IS NOT NULL AND p.total <> 0
            THEN CAST(round((CAST(m.total AS DECIMAL(38, 6)) - p.total) * 100 / CAST(p.total AS DECIMAL(38, 6)), 2) AS DOUBLE) END
           AS growth_pct
FROM months m LEFT JOIN months p ON p.year * 12 + p.month = m.year * 12 + m.month - 1
""")

DAILY_REVENUE_RUNNING_TOTAL = _q(f"""
, days AS (
    SELECT d.sale_date, sum(l.revenue) AS revenue FROM lines l JOIN dates_t d ON l.date_uuid = d.date_uuid
    WHERE d.sale_date IS NOT NULL GROUP BY d.sale_date
)
SELECT sale_date, {_money('revenue')} AS total_sales,
       {_money('sum(revenue) OVER (PARTITION BY year(sale_date) ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')}
           AS year_to_date
FROM days
""")

SALES_BY_WEEKDAY = _q(f"""
SELECT CAST(isodow(d.sale_date) AS INTEGER) AS weekday, CAST(count(*) AS BIGINT) AS sales, {_money('sum(l.revenue)')} AS total_sales
FROM lines l JOIN dates_t d ON l.date_uuid = d.date_uuid GROUP BY 1
""")

SALES_BY_TIME_PERIOD = _q(f"""
SELECT d.time_period, CAST(count(*) AS BIGINT) AS sales, CAST(sum(l.product_quantity) AS BIGINT) AS units,
       {_money('sum(l.revenue)')} AS total_sales
FROM lines l JOIN dates_t d ON l.date_uuid = d.date_uuid GROUP BY d.time_period
""")

SALES_BY_HOUR_OF_DAY = _q("""
SELECT d.hour, CAST(count(*) AS BIGINT) AS sales, CAST(sum(f.product_quantity) AS BIGINT) AS units
FROM fact f JOIN dates_t d ON f.date_uuid = d.date_uuid GROUP BY d.hour
""")

REVENUE_BY_COUNTRY_MONTH = _q(f"""
SELECT s.country_code, CAST(d.year_num AS INTEGER) AS year, CAST(d.month_num AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS sales, CAST(sum(l.product_quantity) AS BIGINT) AS units, {_money('sum(l.revenue)')} AS total_sales
FROM lines l JOIN stores_t s ON l.store_code = s.store_code JOIN dates_t d ON l.date_uuid = d.date_uuid
GROUP BY 1, 2, 3
""")

NEW_BUYERS_BY_MONTH = _q("""
, firsts AS (
    SELECT f.user_uuid, min(d.year_num * 100 + d.month_num) AS ym
    FROM fact f JOIN dates_t d ON f.date_uuid = d.date_uuid
    WHERE f.user_uuid IS NOT NULL AND d.year_num IS NOT NULL AND d.month_num IS NOT NULL
    GROUP BY f.user_uuid
)
SELECT CAST(ym // 100 AS INTEGER) AS year, CAST(ym % 100 AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS new_buyers
FROM firsts GROUP BY ym
""")

REPEAT_BUYERS_BY_YEAR = _q(f"""
, per AS (
    SELECT d.year_num AS year, f.user_uuid, count(*) AS n
    FROM fact f JOIN dates_t d ON f.date_uuid = d.date_uuid WHERE f.user_uuid IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(year AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_buyers,
       {_pct('count(*) FILTER (WHERE n >= 2)', 'count(*)')} AS repeat_share
FROM per GROUP BY year
""")

JOIN_TO_FIRST_PURCHASE = _q("""
, firsts AS (
    SELECT f.user_uuid, min(d.sale_date) AS first_date
    FROM fact f JOIN dates_t d ON f.date_uuid = d.date_uuid WHERE f.user_uuid IS NOT NULL GROUP BY f.user_uuid
)
SELECT u.country_code, CAST(count(*) AS BIGINT) AS buyers,
       CASE WHEN count(first_date - u.join_date) > 0 THEN CAST(round(CAST(sum(first_date - u.join_date) AS DECIMAL(38, 0))
           / CAST(count(first_date - u.join_date) AS DECIMAL(20, 0)), 2) AS DOUBLE) END AS avg_days
FROM firsts x JOIN users_t u ON x.user_uuid = u.user_uuid GROUP BY u.country_code
""")

CUSTOMER_LIFETIME_VALUE = _q(f"""
, per AS (
    SELECT l.user_uuid, count(*) AS sales, sum(l.product_quantity) AS units, sum(l.revenue) AS revenue,
           min(d.sale_at) AS first_sale, max(d.sale_at) AS last_sale
    FROM lines l JOIN dates_t d ON l.date_uuid = d.date_uuid WHERE l.user_uuid IS NOT NULL GROUP BY l.user_uuid
)
SELECT p.user_uuid, u.country_code, CAST(p.sales AS BIGINT) AS sales, CAST(p.units AS BIGINT) AS units,
       {_money('p.revenue')} AS total_sales, p.first_sale, p.last_sale
FROM per p JOIN users_t u ON p.user_uuid = u.user_uuid
""")

_AGE = (
    "(year(d.sale_date) - year(u.date_of_birth) - CASE WHEN month(d.sale_date) < month(u.date_of_birth) OR "
    "(month(d.sale_date) = month(u.date_of_birth) AND day(d.sale_date) < day(u.date_of_birth)) THEN 1 ELSE 0 END)"
)

SALES_BY_AGE_BAND = _q(f"""
SELECT CASE WHEN {_AGE} < 0 THEN NULL WHEN {_AGE} <= 17 THEN '0-17' WHEN {_AGE} <= 24 THEN '18-24'
            WHEN {_AGE} <= 34 THEN '25-34' WHEN {_AGE} <= 44 THEN '35-44' WHEN {_AGE} <= 54 THEN '45-54'
            WHEN {_AGE} <= 64 THEN '55-64' WHEN {_AGE} >= 65 THEN '65+' END AS age_band,
       CAST(count(*) AS BIGINT) AS sales, {_money('sum(l.revenue)')} AS total_sales
FROM lines l JOIN dates_t d ON l.date_uuid = d.date_uuid JOIN users_t u ON l.user_uuid = u.user_uuid
GROUP BY 1
""")

USERS_BY_COUNTRY_JOIN_YEAR = _q("""
SELECT country_code, CAST(year(join_date) AS INTEGER) AS join_year, CAST(count(*) AS BIGINT) AS users
FROM users_t GROUP BY 1, 2
""")

CARD_PROVIDER_MIX = _q(f"""
SELECT c.card_provider, CAST(count(*) AS BIGINT) AS sales, CAST(count(DISTINCT l.user_uuid) AS BIGINT) AS buyers,
       {_money('sum(l.revenue)')} AS total_sales
FROM lines l JOIN cards_t c ON l.card_number = c.card_number GROUP BY c.card_provider
""")

EXPIRED_CARD_SALES = _q(f"""
, x AS (
    SELECT d.sale_date, l.revenue,
           last_day(make_date(2000 + CAST(substr(c.expiry_date, 4, 2) AS INTEGER), CAST(substr(c.expiry_date, 1, 2) AS INTEGER), 1)) AS expires
    FROM lines l JOIN cards_t c ON l.card_number = c.card_number JOIN dates_t d ON l.date_uuid = d.date_uuid
)
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS sales, {_money('sum(revenue)')} AS total_sales
FROM x WHERE sale_date > expires GROUP BY 1
""")

STORE_TYPE_MIX_BY_COUNTRY = _q("""
SELECT country_code, store_type, CAST(count(*) AS BIGINT) AS stores, CAST(sum(staff_numbers) AS BIGINT) AS staff
FROM stores_t GROUP BY country_code, store_type
""")

BASKET_SIZE_BY_CHANNEL = _q("""
, baskets AS (
    SELECT CASE WHEN s.store_type = 'Web Portal' THEN 'Web'
                WHEN s.store_type IN ('Mall Kiosk', 'Super Store', 'Local', 'Outlet') THEN 'offline' END AS location,
           f.date_uuid, count(*) AS lines, sum(f.product_quantity) AS units
    FROM fact f JOIN stores_t s ON f.store_code = s.store_code
    GROUP BY 1, 2
)
SELECT location, CAST(count(*) AS BIGINT) AS baskets, CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(units) AS BIGINT) AS units,
       CAST(round(CAST(sum(lines) AS DECIMAL(38, 6)) / count(*), 2) AS DOUBLE) AS lines_per_basket,
       CAST(round(CAST(sum(units) AS DECIMAL(38, 6)) / count(*), 2) AS DOUBLE) AS units_per_basket
FROM baskets GROUP BY location
""")

BUYER_RETENTION_BY_COHORT = _q("""
, bought AS (
    SELECT DISTINCT user_uuid, year_num AS y FROM fact JOIN dates_t USING (date_uuid) WHERE user_uuid IS NOT NULL AND year_num IS NOT NULL
), cohorts AS (SELECT user_uuid, min(y) AS c FROM bought GROUP BY user_uuid),
counts AS (SELECT c, y - c AS since, count(*) AS n FROM bought JOIN cohorts USING (user_uuid) GROUP BY ALL)
SELECT c AS cohort_year, since AS years_since, n AS buyers,
       CAST(round(CAST(n AS DECIMAL(18, 0)) * 100 / (SELECT n FROM counts f WHERE f.c = counts.c AND f.since = 0), 2) AS DOUBLE) AS retention_pct
FROM counts
""")

CARD_FRAUD_SCREEN = _q("""
, sales AS (
    SELECT DISTINCT f.card_number, f."index" AS line, s.country_code, d.sale_at
    FROM fact f JOIN stores_t s ON f.store_code = s.store_code JOIN dates_t d ON f.date_uuid = d.date_uuid
    WHERE s.store_type IN ('Mall Kiosk', 'Super Store', 'Local', 'Outlet')
      AND f.card_number IS NOT NULL AND s.country_code IS NOT NULL AND d.sale_at IS NOT NULL
)
SELECT a.card_number, count(DISTINCT a.line) AS flagged_sales, count(DISTINCT a.country_code) AS countries,
       min(a.sale_at) AS first_at, max(a.sale_at) AS last_at
FROM sales a JOIN sales b ON a.card_number = b.card_number AND a.line <> b.line AND a.country_code <> b.country_code
     AND b.sale_at BETWEEN a.sale_at - INTERVAL 24 HOURS AND a.sale_at + INTERVAL 24 HOURS
GROUP BY a.card_number
""")

# Query name -> SQL stating its result, for the analytics in this package.
SALES_MART = _q(f"""
SELECT f."index", d.sale_at, f.user_uuid, u.country_code AS user_country, f.card_number, c.card_provider, f.store_code,
       s.store_type, s.country_code AS store_country, f.product_code, p.category, f.product_quantity, p.product_price,
       {_money('f.product_quantity * CAST(p.product_price AS DECIMAL(12, 2))')} AS revenue
FROM fact f
LEFT JOIN dates_t d ON f.date_uuid = d.date_uuid
LEFT JOIN users_t u ON f.user_uuid = u.user_uuid
LEFT JOIN cards_t c ON f.card_number = c.card_number
LEFT JOIN stores_t s ON f.store_code = s.store_code
LEFT JOIN products_t p ON f.product_code = p.product_code
""")

REPAIRED_TABLES = _q("""
, counts AS (
    SELECT 'orders_table' AS table_name, count(*) AS loaded_rows, count(*) FILTER (
        (date_uuid IS NULL OR date_uuid IN (SELECT date_uuid FROM dates_t WHERE date_uuid IS NOT NULL))
        AND (user_uuid IS NULL OR user_uuid IN (SELECT user_uuid FROM users_t WHERE user_uuid IS NOT NULL))
        AND (card_number IS NULL OR card_number IN (SELECT card_number FROM cards_t WHERE card_number IS NOT NULL))
        AND (store_code IS NULL OR store_code IN (SELECT store_code FROM stores_t WHERE store_code IS NOT NULL))
        AND (product_code IS NULL OR product_code IN (SELECT product_code FROM products_t WHERE product_code IS NOT NULL))
    ) AS published_rows FROM fact
    UNION ALL SELECT 'dim_users', count(*), count(DISTINCT user_uuid) FROM users_t
    UNION ALL SELECT 'dim_card_details', count(*), count(DISTINCT card_number) FROM cards_t
    UNION ALL SELECT 'dim_store_details', count(*), count(DISTINCT store_code) FROM stores_t
    UNION ALL SELECT 'dim_products', count(*), count(DISTINCT product_code) FROM products_t
    UNION ALL SELECT 'dim_date_times', count(*), count(DISTINCT date_uuid) FROM dates_t
)
SELECT table_name, loaded_rows, published_rows, loaded_rows - published_rows AS set_aside_rows FROM counts
""")

PRODUCTS_BOUGHT_TOGETHER = _q("""
, bought AS (SELECT DISTINCT user_uuid, product_code FROM fact WHERE user_uuid IS NOT NULL AND product_code IS NOT NULL),
shared AS (
    SELECT a.product_code, b.product_code AS companion_code, count(*) AS shared_buyers
    FROM bought a JOIN bought b ON a.user_uuid = b.user_uuid AND a.product_code <> b.product_code
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY shared_buyers DESC, companion_code) AS companion_rank
FROM shared QUALIFY companion_rank <= 10
""")

ANALYTICS_SQL = {
    "card_fraud_screen": CARD_FRAUD_SCREEN,
    "buyer_retention_by_cohort": BUYER_RETENTION_BY_COHORT,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
    "build_sales_mart": SALES_MART,
    "repair_and_publish_warehouse": REPAIRED_TABLES,
    "price_band_sales": PRICE_BAND_SALES,
    "revenue_by_category": REVENUE_BY_CATEGORY,
    "revenue_by_weight_class": REVENUE_BY_WEIGHT_CLASS,
    "top_products_by_revenue": TOP_PRODUCTS_BY_REVENUE,
    "removed_product_sales": REMOVED_PRODUCT_SALES,
    "store_sales_summary": STORE_SALES_SUMMARY,
    "revenue_per_staff": REVENUE_PER_STAFF,
    "store_rank_in_country": STORE_RANK_IN_COUNTRY,
    "store_opening_cohorts": STORE_OPENING_COHORTS,
    "sales_rollup_country_type": SALES_ROLLUP_COUNTRY_TYPE,
    "monthly_revenue_growth": MONTHLY_REVENUE_GROWTH,
    "daily_revenue_running_total": DAILY_REVENUE_RUNNING_TOTAL,
    "sales_by_weekday": SALES_BY_WEEKDAY,
    "sales_by_time_period": SALES_BY_TIME_PERIOD,
    "sales_by_hour_of_day": SALES_BY_HOUR_OF_DAY,
    "revenue_by_country_month": REVENUE_BY_COUNTRY_MONTH,
    "new_buyers_by_month": NEW_BUYERS_BY_MONTH,
    "repeat_buyers_by_year": REPEAT_BUYERS_BY_YEAR,
    "join_to_first_purchase": JOIN_TO_FIRST_PURCHASE,
    "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE,
    "sales_by_age_band": SALES_BY_AGE_BAND,
    "users_by_country_join_year": USERS_BY_COUNTRY_JOIN_YEAR,
    "card_provider_mix": CARD_PROVIDER_MIX,
    "expired_card_sales": EXPIRED_CARD_SALES,
    "store_type_mix_by_country": STORE_TYPE_MIX_BY_COUNTRY,
    "basket_size_by_channel": BASKET_SIZE_BY_CHANNEL,
}
