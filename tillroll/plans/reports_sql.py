"""SQL (DuckDB dialect) stating the results of the sales reports, used to test the Spark plans.

Each constant reads the six raw tables registered as views under their own
names, repeats the cleaning and typing rules the reports depend on, and
computes one report the plain way: a single global window for the sale gaps,
no bucketing, no pre-aggregation. Money is summed exactly as decimals.
"""

from __future__ import annotations


def _uuid_hex(x: str) -> str:
    return f"replace(regexp_replace(regexp_replace({x}, 'urn:|uuid:', '', 'g'), '^[{{}}]+|[{{}}]+$', '', 'g'), '-', '')"


def _canonical_uuid(x: str) -> str:
    h = _uuid_hex(x)
    return (
        f"CASE WHEN regexp_full_match({h}, '[0-9a-fA-F]{{32}}') THEN lower("
        f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' || "
        f"substr({h}, 17, 4) || '-' || substr({h}, 21, 12)) END"
    )


def _token_null(x: str) -> str:
    tokens = "'', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>'"
    return f"CASE WHEN {x} IN ({tokens}) THEN NULL ELSE {x} END"


def _trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


_PRODUCT_TEXT = ("product_name", "product_price", "weight", "category", "EAN", "date_added", "uuid", "removed", "product_code")

# Typed star tables, reduced to the columns the reports read.
STAR_VIEWS = f"""
fact AS (
    SELECT {_canonical_uuid('date_uuid')} AS date_uuid,
           {_canonical_uuid('user_uuid')} AS user_uuid,
           card_number, store_code, product_code,
           CAST(product_quantity AS SMALLINT) AS product_quantity
    FROM orders_table
),
products_nulled AS (
    SELECT "index", {', '.join(f'{_token_null(c)} AS {c}' for c in _PRODUCT_TEXT)}
    FROM products
),
products_t AS (
    SELECT {_trim_ws('product_code')} AS product_code,
           CAST(replace({_trim_ws('product_price')}, '£', '') AS DOUBLE) AS product_price
    FROM products_nulled
    WHERE "index" IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL' for c in _PRODUCT_TEXT)}
      AND removed IN ('Still_avaliable', 'Removed')
),
stores_t AS (
    SELECT store_code, store_type, country_code, locality,
           CAST(regexp_replace(staff_numbers, '[^0-9]', '', 'g') AS SMALLINT) AS staff_numbers
    FROM store_details
    WHERE regexp_full_match(longitude, '([0-9]+(\\.[0-9]+)?|N/A)')
),
dates_t AS (
    SELECT "timestamp", month, year, day, time_period, {_canonical_uuid('date_uuid')} AS date_uuid
    FROM date_times
    WHERE "timestamp" IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL AND day IS NOT NULL
      AND time_period IS NOT NULL AND date_uuid IS NOT NULL
      AND regexp_full_match({_uuid_hex('date_uuid')}, '[0-9a-fA-F]{{32}}')
),
lines AS (
    SELECT f.*, f.product_quantity * CAST(p.product_price AS DECIMAL(12, 2)) AS revenue
    FROM fact f JOIN products_t p ON f.product_code = p.product_code
)
"""

STORES_BY_COUNTRY = f"""
WITH {STAR_VIEWS}
SELECT country_code AS country, CAST(count(*) AS BIGINT) AS total_no_stores
FROM stores_t GROUP BY country_code
ORDER BY total_no_stores DESC, country ASC NULLS LAST LIMIT 3
"""

STORES_BY_LOCALITY = f"""
WITH {STAR_VIEWS}
SELECT locality, CAST(count(*) AS BIGINT) AS total_no_stores
FROM stores_t GROUP BY locality
ORDER BY total_no_stores DESC, locality ASC NULLS LAST LIMIT 7
"""

SALES_BY_MONTH = f"""
WITH {STAR_VIEWS}
SELECT CAST(round(sum(l.revenue), 2) AS DOUBLE) AS total_sales, d.month
FROM lines l JOIN dates_t d ON l.date_uuid = d.date_uuid
GROUP BY d.month ORDER BY total_sales DESC, d.month ASC LIMIT 6
"""

SALES_BY_CHANNEL = f"""
WITH {STAR_VIEWS}
SELECT CAST(count(*) AS BIGINT) AS numbers_of_sales,
       CAST(sum(f.product_quantity) AS BIGINT) AS product_quantity_count,
       CASE WHEN s.store_type = 'Web Portal' THEN 'Web'
            WHEN s.store_type IN ('Mall Kiosk', 'Super Store', 'Local', 'Outlet') THEN 'offline' END AS location
FROM fact f JOIN stores_t s ON f.store_code = s.store_code
GROUP BY location ORDER BY lower(location) DESC NULLS FIRST
"""

SALES_SHARE_BY_STORE_TYPE = f"""
WITH {STAR_VIEWS},
per_type AS (
    SELECT s.store_type, round(sum(l.revenue), 2) AS total
    FROM lines l JOIN stores_t s ON l.store_code = s.store_code GROUP BY s.store_type
)
SELECT store_type, CAST(total AS DOUBLE) AS total_sales,
       CAST(round(CAST(total AS DECIMAL(38, 6)) * 100 / (SELECT sum(total) FROM per_type), 2) AS DOUBLE) AS percentage_total
FROM per_type ORDER BY total_sales DESC, store_type ASC NULLS LAST
"""

SALES_BY_YEAR_MONTH = f"""
WITH {STAR_VIEWS}
SELECT CAST(round(sum(l.revenue), 2) AS DOUBLE) AS total_sales, d.year, d.month
FROM lines l JOIN dates_t d ON l.date_uuid = d.date_uuid
GROUP BY d.year, d.month ORDER BY total_sales DESC, d.year ASC, d.month ASC LIMIT 10
"""

STAFF_BY_COUNTRY = f"""
WITH {STAR_VIEWS}
SELECT CAST(sum(staff_numbers) AS BIGINT) AS total_staff_numbers, country_code
FROM stores_t GROUP BY country_code ORDER BY total_staff_numbers DESC NULLS LAST, country_code ASC NULLS LAST
"""

COUNTRY_SALES_BY_STORE_TYPE = f"""
WITH {STAR_VIEWS}
SELECT CAST(round(sum(l.revenue), 2) AS DOUBLE) AS total_sales, s.store_type, s.country_code
FROM lines l JOIN stores_t s ON l.store_code = s.store_code
WHERE s.country_code = 'DE'
GROUP BY s.store_type, s.country_code ORDER BY total_sales ASC, s.store_type ASC NULLS LAST
"""


def _gap_report(order_by: str) -> str:
    # Mean in microseconds, rounded half up from the exact integer sum and count.
    return f"""
WITH {STAR_VIEWS},
joined AS (
    SELECT d.year, d.month, d.day, d."timestamp",
           CASE WHEN regexp_full_match(d."timestamp", '[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
                 AND regexp_full_match(d.year || '-' || d.month || '-' || d.day, '[0-9]+-[0-9]+-[0-9]+')
                THEN try_strptime(d.year || '-' || d.month || '-' || d.day || ' ' || d."timestamp",
                                  '%Y-%m-%d %H:%M:%S') END AS t
    FROM fact f JOIN dates_t d ON f.date_uuid = d.date_uuid
),
gaps AS (
    SELECT year, date_diff('second', t, lead(t) OVER (ORDER BY {order_by})) AS gap FROM joined
),
per_year AS (
    SELECT year, CAST(sum(gap) AS HUGEINT) AS s, count(gap) AS n FROM gaps GROUP BY year
),
means AS (
    SELECT year, CASE WHEN n > 0 THEN (2 * s * 1000000 + n) // (2 * n) END AS micro FROM per_year
)
SELECT year,
       '"hours": ' || coalesce(CAST(micro // 3600000000 AS VARCHAR), '') ||
       ', "minutes": ' || coalesce(CAST((micro % 3600000000) // 60000000 AS VARCHAR), '') ||
       ', "seconds": ' || coalesce(CAST((micro % 60000000) // 1000000 AS VARCHAR), '') ||
       ', "milliseconds": ' || coalesce(CAST(((micro % 1000000) + 500) // 1000 AS VARCHAR), '') AS formatted_averages
FROM means ORDER BY micro DESC NULLS FIRST, year ASC
"""


SALE_GAP_BY_YEAR = _gap_report('year, month, day, "timestamp"')
SALE_GAP_BY_YEAR_CHRONOLOGICAL = _gap_report("t, year")

# Report name -> SQL stating its result.
REPORT_SQL = {
    "stores_by_country": STORES_BY_COUNTRY,
    "stores_by_locality": STORES_BY_LOCALITY,
    "sales_by_month": SALES_BY_MONTH,
    "sales_by_channel": SALES_BY_CHANNEL,
    "sales_share_by_store_type": SALES_SHARE_BY_STORE_TYPE,
    "sales_by_year_month": SALES_BY_YEAR_MONTH,
    "staff_by_country": STAFF_BY_COUNTRY,
    "country_sales_by_store_type": COUNTRY_SALES_BY_STORE_TYPE,
    "sale_gap_by_year": SALE_GAP_BY_YEAR,
    "sale_gap_by_year_chronological": SALE_GAP_BY_YEAR_CHRONOLOGICAL,
}
