"""SQL (DuckDB dialect) stating the results of the cleaning and typing jobs, used to test the Spark plans.

The SQL states each rule directly over the raw tables registered as views
under their own names. Where a Spark job fails on a value no rule can type,
the SQL yields null instead; on data the jobs accept, both agree.
"""

from __future__ import annotations

from tillroll.plans.lookups_sql import DUCK_WHITESPACE, duck_canonical_uuid, duck_parse_date, duck_uuid_hex, duck_weight_kg


def _iso(x: str) -> str:
    return f"strftime({duck_parse_date(x)}, '%Y-%m-%d')"


def _bounded(x: str, n: int) -> str:
    return f"CASE WHEN length({x}) > {n} THEN substr({x}, 1, {n}) ELSE {x} END"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^[{DUCK_WHITESPACE}]+|[{DUCK_WHITESPACE}]+$', '', 'g')"


def _token_null(x: str) -> str:
    tokens = "'', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>'"
    return f"CASE WHEN {x} IN ({tokens}) THEN NULL ELSE {x} END"


def _kg_text(kg: str) -> str:
    s = f"regexp_replace(CAST({kg} AS VARCHAR), '(\\.[0-9]*?)0+$', '\\1')"
    return f"CASE WHEN {kg} IS NOT NULL THEN (CASE WHEN {s} LIKE '%.' THEN {s} || '0' ELSE {s} END) || ' kg' END"


LOAD_ORDERS = """
SELECT "index", date_uuid, user_uuid, card_number, store_code, product_code, product_quantity FROM orders_table
"""

_USERS = f"""
users_1 AS (
    SELECT *, CASE country WHEN 'Germany' THEN 'DE' WHEN 'United Kingdom' THEN 'GB' WHEN 'United States' THEN 'US' END AS cc
    FROM legacy_users
),
users_clean AS (
    SELECT "index", first_name, last_name, {_iso('date_of_birth')} AS date_of_birth, company, email_address, address,
           country, cc AS country_code, regexp_replace(phone_number, '[{DUCK_WHITESPACE}.\\-]', '', 'g') AS phone_number,
           {_iso('join_date')} AS join_date, user_uuid
    FROM users_1 WHERE cc IS NOT NULL
)
"""

LOAD_USERS = f"""
WITH {_USERS}
SELECT * FROM users_clean
WHERE date_of_birth IS NOT NULL AND join_date IS NOT NULL AND phone_number IS NOT NULL
"""

_CARDS = f"""
cards_clean AS (
    SELECT replace(card_number, '?', '') AS card_number, expiry_date, card_provider,
           {_iso('date_payment_confirmed')} AS date_payment_confirmed, page
    FROM card_details WHERE regexp_full_match(expiry_date, '(0[1-9]|1[0-2])/[0-9]{{2}}')
)
"""

LOAD_CARDS = f"""
WITH {_CARDS}
SELECT * FROM cards_clean WHERE date_payment_confirmed IS NOT NULL
"""

_STORES = """
stores_clean AS (
    SELECT "index", address, longitude, latitude, locality, store_code,
           regexp_replace(staff_numbers, '[^0-9]', '', 'g') AS staff_numbers,
           opening_date, store_type, country_code, continent
    FROM store_details WHERE regexp_full_match(longitude, '([0-9]+(\\.[0-9]+)?|N/A)')
)
"""

LOAD_STORES = f"""
WITH {_STORES}
SELECT * FROM stores_clean
"""

_PRODUCT_TEXT = ("product_name", "product_price", "weight", "category", "EAN", "date_added", "uuid", "removed", "product_code")

_PRODUCTS = f"""
products_nulled AS (
    SELECT "index", {', '.join(f'{_token_null(c)} AS {c}' for c in _PRODUCT_TEXT)} FROM products
),
products_kept AS (
    SELECT * FROM products_nulled
    WHERE "index" IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL' for c in _PRODUCT_TEXT)}
      AND removed IN ('Still_avaliable', 'Removed')
),
products_clean AS (
    SELECT "index", {_trim('product_name')} AS product_name, {_trim('product_price')} AS product_price,
           {_kg_text(duck_weight_kg('weight'))} AS weight, {_trim('category')} AS category, {_trim('EAN')} AS EAN,
           {_trim('date_added')} AS date_added, {_trim('uuid')} AS uuid, {_trim('removed')} AS removed,
           {_trim('product_code')} AS product_code
    FROM products_kept
)
"""

LOAD_PRODUCTS = f"""
WITH {_PRODUCTS}
SELECT * FROM products_clean
"""

_DATE_TIMES = f"""
date_times_clean AS (
    SELECT "timestamp", month, year, day, time_period, date_uuid FROM date_times
    WHERE "timestamp" IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL AND day IS NOT NULL
      AND time_period IS NOT NULL AND date_uuid IS NOT NULL
      AND regexp_full_match({duck_uuid_hex('date_uuid')}, '[0-9a-fA-F]{{32}}')
)
"""

LOAD_DATE_TIMES = f"""
WITH {_DATE_TIMES}
SELECT * FROM date_times_clean
"""

CONFORM_ORDERS = f"""
SELECT "index", {duck_canonical_uuid('date_uuid')} AS date_uuid, {duck_canonical_uuid('user_uuid')} AS user_uuid,
       {_bounded('card_number', 19)} AS card_number, {_bounded('store_code', 12)} AS store_code,
       {_bounded('product_code', 11)} AS product_code, CAST(product_quantity AS SMALLINT) AS product_quantity
FROM orders_table
"""

CONFORM_USERS = f"""
WITH {_USERS}
SELECT "index", {_bounded('first_name', 225)} AS first_name, {_bounded('last_name', 225)} AS last_name,
       CAST(date_of_birth AS DATE) AS date_of_birth, company, email_address, address, country,
       {_bounded('country_code', 2)} AS country_code, phone_number, CAST(join_date AS DATE) AS join_date,
       {duck_canonical_uuid('user_uuid')} AS user_uuid
FROM users_clean
WHERE date_of_birth IS NOT NULL AND join_date IS NOT NULL AND phone_number IS NOT NULL
"""

CONFORM_CARDS = f"""
WITH {_CARDS}
SELECT {_bounded('card_number', 20)} AS card_number, {_bounded('expiry_date', 20)} AS expiry_date, card_provider,
       CAST(date_payment_confirmed AS DATE) AS date_payment_confirmed, page
FROM cards_clean WHERE date_payment_confirmed IS NOT NULL
"""

CONFORM_STORES = f"""
WITH {_STORES}
SELECT "index", address, CAST(trim(nullif(longitude, 'N/A')) AS DOUBLE) AS longitude,
       CAST(trim(nullif(latitude, 'N/A')) AS DOUBLE) AS latitude, {_bounded('locality', 225)} AS locality,
       {_bounded('store_code', 20)} AS store_code, CAST(staff_numbers AS SMALLINT) AS staff_numbers,
       {duck_parse_date('opening_date')} AS opening_date, {_bounded('store_type', 255)} AS store_type,
       {_bounded('country_code', 2)} AS country_code, {_bounded('continent', 255)} AS continent
FROM stores_clean
"""

CONFORM_PRODUCTS = f"""
WITH {_PRODUCTS}
SELECT "index", product_name, CAST(trim(replace(product_price, '£', '')) AS DOUBLE) AS product_price,
       CAST(trim(replace(weight, 'kg', '')) AS DOUBLE) AS weight, category, {_bounded('EAN', 20)} AS EAN,
       {duck_parse_date('date_added')} AS date_added, {duck_canonical_uuid('uuid')} AS uuid,
       CASE WHEN lower(removed) = 'still_avaliable' THEN true WHEN lower(removed) = 'removed' THEN false END AS still_available,
       {_bounded('product_code', 11)} AS product_code,
       CASE WHEN round(CAST(replace(weight, ' kg', '') AS DECIMAL(20, 6)), 2) < 2 THEN 'Light'
            WHEN round(CAST(replace(weight, ' kg', '') AS DECIMAL(20, 6)), 2) < 40 THEN 'Mid_Sized'
            WHEN round(CAST(replace(weight, ' kg', '') AS DECIMAL(20, 6)), 2) < 140 THEN 'Heavy'
            WHEN round(CAST(replace(weight, ' kg', '') AS DECIMAL(20, 6)), 2) >= 140 THEN 'Truck_Required' END AS weight_class
FROM products_clean
"""

CONFORM_DATE_TIMES = f"""
WITH {_DATE_TIMES}
SELECT "timestamp", {_bounded('month', 10)} AS month, {_bounded('year', 10)} AS year,
       {_bounded('day', 10)} AS day, {_bounded('time_period', 10)} AS time_period,
       {duck_canonical_uuid('date_uuid')} AS date_uuid
FROM date_times_clean
"""

# Query name -> SQL stating its result, for the cleaning and typing jobs.
LOAD_SQL = {
    "load_orders": LOAD_ORDERS,
    "load_users": LOAD_USERS,
    "load_cards": LOAD_CARDS,
    "load_stores": LOAD_STORES,
    "load_products": LOAD_PRODUCTS,
    "load_date_times": LOAD_DATE_TIMES,
    "conform_orders": CONFORM_ORDERS,
    "conform_users": CONFORM_USERS,
    "conform_cards": CONFORM_CARDS,
    "conform_stores": CONFORM_STORES,
    "conform_products": CONFORM_PRODUCTS,
    "conform_date_times": CONFORM_DATE_TIMES,
}
