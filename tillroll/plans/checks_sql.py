"""SQL (DuckDB dialect) stating the results of the key checks, reject counts, repeated rows and profiling."""

from __future__ import annotations

from tillroll.plans.analytics_sql import TYPED
from tillroll.plans.load_sql import _iso
from tillroll.plans.lookups_sql import duck_uuid_hex
from tillroll.sources.schemas import RAW_SCHEMAS

CHECK_PRIMARY_KEYS = f"""
WITH {TYPED},
dims AS (
    SELECT 'dim_users' AS t, user_uuid AS k FROM users_t
    UNION ALL SELECT 'dim_card_details', card_number FROM cards_t
    UNION ALL SELECT 'dim_store_details', store_code FROM stores_t
    UNION ALL SELECT 'dim_products', product_code FROM products_t
    UNION ALL SELECT 'dim_date_times', date_uuid FROM dates_t
)
SELECT t AS table_name, k AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM dims GROUP BY t, k HAVING k IS NULL OR count(*) > 1
"""

CHECK_FOREIGN_KEYS = f"""
WITH {TYPED},
refs AS (
    SELECT 'date_uuid' AS c, date_uuid AS v FROM fact
    UNION ALL SELECT 'user_uuid', user_uuid FROM fact
    UNION ALL SELECT 'card_number', card_number FROM fact
    UNION ALL SELECT 'store_code', store_code FROM fact
    UNION ALL SELECT 'product_code', product_code FROM fact
),
keys AS (
    SELECT 'date_uuid' AS c, date_uuid AS k FROM dates_t
    UNION ALL SELECT 'user_uuid', user_uuid FROM users_t
    UNION ALL SELECT 'card_number', card_number FROM cards_t
    UNION ALL SELECT 'store_code', store_code FROM stores_t
    UNION ALL SELECT 'product_code', product_code FROM products_t
)
SELECT c AS fk_column, v AS key_value, CAST(count(*) AS BIGINT) AS fact_rows
FROM refs r
WHERE v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM keys k WHERE k.c = r.c AND k.k = r.v)
GROUP BY c, v
"""

RECONCILE_ORDER_LINES = f"""
WITH {TYPED}
SELECT user_uuid IS NOT NULL AND user_uuid IN (SELECT user_uuid FROM users_t WHERE user_uuid IS NOT NULL) AS user_found,
       card_number IS NOT NULL AND card_number IN (SELECT card_number FROM cards_t WHERE card_number IS NOT NULL) AS card_found,
       store_code IS NOT NULL AND store_code IN (SELECT store_code FROM stores_t WHERE store_code IS NOT NULL) AS store_found,
       product_code IS NOT NULL AND product_code IN (SELECT product_code FROM products_t WHERE product_code IS NOT NULL) AS product_found,
       date_uuid IS NOT NULL AND date_uuid IN (SELECT date_uuid FROM dates_t WHERE date_uuid IS NOT NULL) AS date_found,
       count(*) AS order_lines, CAST(coalesce(sum(product_quantity), 0) AS BIGINT) AS units
FROM fact GROUP BY ALL
"""

_PRODUCT_TEXT = ("product_name", "product_price", "weight", "category", "EAN", "date_added", "uuid", "removed", "product_code")
_TOKENS = "'', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>'"
_DT_COLUMNS = ("\"timestamp\"", "month", "year", "day", "time_period", "date_uuid")

QUARANTINE_REJECTS = f"""
WITH reasons AS (
    SELECT 'legacy_users' AS table_name,
           CASE WHEN country NOT IN ('Germany', 'United Kingdom', 'United States') OR country IS NULL THEN 'country'
                WHEN {_iso('date_of_birth')} IS NULL THEN 'date_of_birth'
                WHEN {_iso('join_date')} IS NULL THEN 'join_date'
                WHEN phone_number IS NULL THEN 'phone_number' END AS reason
    FROM legacy_users
    UNION ALL
    SELECT 'card_details',
           CASE WHEN NOT coalesce(regexp_full_match(expiry_date, '(0[1-9]|1[0-2])/[0-9]{{2}}'), false) THEN 'expiry_date'
                WHEN {_iso('date_payment_confirmed')} IS NULL THEN 'date_payment_confirmed' END
    FROM card_details
    UNION ALL
    SELECT 'store_details',
           CASE WHEN NOT coalesce(regexp_full_match(longitude, '([0-9]+(\\.[0-9]+)?|N/A)'), false) THEN 'longitude' END
    FROM store_details
    UNION ALL
    SELECT 'products',
           CASE WHEN "index" IS NULL OR {' OR '.join(f'{c} IS NULL OR {c} IN ({_TOKENS})' for c in _PRODUCT_TEXT)} THEN 'null_column'
                WHEN removed NOT IN ('Still_avaliable', 'Removed') THEN 'removed' END
    FROM products
    UNION ALL
    SELECT 'date_times',
           CASE WHEN {' OR '.join(f'{c} IS NULL' for c in _DT_COLUMNS)} THEN 'null_column'
                WHEN NOT regexp_full_match({duck_uuid_hex('date_uuid')}, '[0-9a-fA-F]{{32}}') THEN 'date_uuid' END
    FROM date_times
)
SELECT table_name, reason, CAST(count(*) AS BIGINT) AS rows FROM reasons WHERE reason IS NOT NULL GROUP BY table_name, reason
"""

_ORDER_COLUMNS = ", ".join(f'"{f.name}"' for f in RAW_SCHEMAS["orders_table"].fields)

REPEATED_ORDER_ROWS = f"""
WITH variants AS (
    SELECT "index", count(*) AS n FROM (SELECT {_ORDER_COLUMNS}, count(*) AS c FROM orders_table GROUP BY ALL) GROUP BY "index"
)
SELECT o."index", CAST(count(*) AS BIGINT) AS copies, any_value(v.n) = 1 AS identical
FROM orders_table o JOIN variants v ON o."index" = v."index"
GROUP BY o."index" HAVING count(*) > 1
"""


def _profile_sql() -> str:
    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for f in schema.fields:
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
                f"CAST(max(length(CAST(\"{f.name}\" AS VARCHAR))) AS INTEGER) AS max_length FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


PROFILE_MAX_LENGTH = _profile_sql()

# Query name -> SQL stating its result, for the checks in this package.
CHECKS_SQL = {
    "check_primary_keys": CHECK_PRIMARY_KEYS,
    "check_foreign_keys": CHECK_FOREIGN_KEYS,
    "reconcile_order_lines": RECONCILE_ORDER_LINES,
    "quarantine_rejects": QUARANTINE_REJECTS,
    "repeated_order_rows": REPEATED_ORDER_ROWS,
    "profile_max_length": PROFILE_MAX_LENGTH,
}

