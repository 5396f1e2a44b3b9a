"""SQL (DuckDB dialect) stating the results of the value dictionaries, used to test the Spark plans.

Each constant reads the raw tables registered as views under their own names
and states the rule directly, one distinct value at a time.
"""

from __future__ import annotations

# The date layouts of the cleaning jobs in DuckDB's strptime notation, in the same order.
DUCK_DATE_FORMATS = (
    "%Y-%m-%d",
    "%Y/%m/%d",
    "%Y %B %d",
    "%B %Y %d",
    "%d %B %Y",
    "%B %d, %Y",
    "%Y %b %d",
    "%b %Y %d",
    "%d %b %Y",
    "%b %d, %Y",
    "%m/%d/%Y",
    "%d/%m/%Y",
    "%Y%m%d",
    "%Y-%m-%d %H:%M:%S",
)


def duck_parse_date(x: str) -> str:
    """DuckDB expression: the date of the first layout that parses all of ``x``, else null."""
    tries = ", ".join(f"try_strptime({x}, '{f}')" for f in DUCK_DATE_FORMATS)
    return f"CASE WHEN regexp_full_match({x}, '\\S(.*\\S)?') THEN CAST(coalesce({tries}) AS DATE) END"


def duck_uuid_hex(x: str) -> str:
    return f"replace(regexp_replace(regexp_replace({x}, 'urn:|uuid:', '', 'g'), '^[{{}}]+|[{{}}]+$', '', 'g'), '-', '')"


def duck_canonical_uuid(x: str) -> str:
    h = duck_uuid_hex(x)
    return (
        f"CASE WHEN regexp_full_match({h}, '[0-9a-fA-F]{{32}}') THEN lower("
        f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' || "
        f"substr({h}, 17, 4) || '-' || substr({h}, 21, 12)) END"
    )


# Whitespace as the phone and trim rules mean it: every Unicode white-space character.
DUCK_WHITESPACE = "\\s\\x{0B}\\x{85}\\pZ"


def duck_weight_kg(x: str) -> str:
    """DuckDB expression: kilograms of a weight text at three places, as the cleaning rule reads it."""
    w = f"lower(regexp_replace({x}, '^[{DUCK_WHITESPACE}]+|[{DUCK_WHITESPACE}]+$', '', 'g'))"
    digits = f"regexp_replace({w}, '[^0-9.]', '', 'g')"
    factor = f"CASE WHEN contains({w}, 'kg') THEN 1.000 WHEN contains({w}, 'g') THEN 0.001 END"
    number = (
        f"CASE WHEN regexp_full_match({digits}, '[0-9]*\\.?[0-9]*') AND regexp_matches({digits}, '[0-9]') "
        f"THEN CAST({digits} AS DECIMAL(28, 6)) END"
    )
    return f"CAST(round({number} * {factor}, 3) AS DECIMAL(12, 3))"


def duck_weight_class(kg: str) -> str:
    k = f"round(CAST({kg} AS DECIMAL(20, 6)), 2)"
    return (
        f"CASE WHEN {k} < 2 THEN 'Light' WHEN {k} < 40 THEN 'Mid_Sized' "
        f"WHEN {k} < 140 THEN 'Heavy' WHEN {k} >= 140 THEN 'Truck_Required' END"
    )


COUNTRY_CODE_LOOKUP = """
SELECT country,
       CASE country WHEN 'Germany' THEN 'DE' WHEN 'United Kingdom' THEN 'GB' WHEN 'United States' THEN 'US' END
           AS country_code
FROM (SELECT DISTINCT country FROM legacy_users WHERE country IS NOT NULL)
"""

NORMALIZE_DATES = f"""
WITH v AS (
    SELECT date_of_birth AS raw_value FROM legacy_users
    UNION SELECT join_date FROM legacy_users
    UNION SELECT date_payment_confirmed FROM card_details
    UNION SELECT opening_date FROM store_details
    UNION SELECT date_added FROM products
)
SELECT raw_value, {duck_parse_date('raw_value')} AS iso_date FROM v WHERE raw_value IS NOT NULL
"""

NORMALIZE_PHONE = f"""
SELECT phone_number, regexp_replace(phone_number, '[{DUCK_WHITESPACE}.\\-]', '', 'g') AS phone
FROM (SELECT DISTINCT phone_number FROM legacy_users WHERE phone_number IS NOT NULL)
"""

WEIGHT_TO_KG = f"""
SELECT weight, {duck_weight_kg('weight')} AS weight_kg, {duck_weight_class(duck_weight_kg('weight'))} AS weight_class
FROM (SELECT DISTINCT weight FROM products WHERE weight IS NOT NULL)
"""

AVAILABILITY_FLAG = """
SELECT removed,
       CASE WHEN lower(removed) = 'still_avaliable' THEN true WHEN lower(removed) = 'removed' THEN false END
           AS still_available
FROM (SELECT DISTINCT removed FROM products WHERE removed IS NOT NULL)
"""

CANONICAL_UUID = f"""
WITH v AS (
    SELECT date_uuid AS raw_value FROM date_times
    UNION SELECT date_uuid FROM orders_table
    UNION SELECT user_uuid FROM orders_table
    UNION SELECT user_uuid FROM legacy_users
    UNION SELECT uuid FROM products
)
SELECT raw_value, {duck_canonical_uuid('raw_value')} AS uuid FROM v WHERE raw_value IS NOT NULL
"""

EXPIRY_FORMAT_CHECK = """
SELECT expiry_date, regexp_full_match(expiry_date, '(0[1-9]|1[0-2])/[0-9]{2}') AS valid
FROM (SELECT DISTINCT expiry_date FROM card_details WHERE expiry_date IS NOT NULL)
"""

COORDINATE_CHECK = """
SELECT longitude, regexp_full_match(longitude, '([0-9]+(\\.[0-9]+)?|N/A)') AS valid
FROM (SELECT DISTINCT longitude FROM store_details WHERE longitude IS NOT NULL)
"""

STAFF_COUNT_REPAIR = """
SELECT staff_numbers, TRY_CAST(regexp_replace(staff_numbers, '[^0-9]', '', 'g') AS SMALLINT) AS staff
FROM (SELECT DISTINCT staff_numbers FROM store_details WHERE staff_numbers IS NOT NULL)
"""

# The same layouts in the notation the Spark jobs report them in, paired with DuckDB's.
_LAYOUT_NAMES = (
    ("yyyy-M-d", "%Y-%m-%d"),
    ("yyyy/M/d", "%Y/%m/%d"),
    ("yyyy MMMM d", "%Y %B %d"),
    ("MMMM yyyy d", "%B %Y %d"),
    ("d MMMM yyyy", "%d %B %Y"),
    ("MMMM d, yyyy", "%B %d, %Y"),
    ("yyyy MMM d", "%Y %b %d"),
    ("MMM yyyy d", "%b %Y %d"),
    ("d MMM yyyy", "%d %b %Y"),
    ("MMM d, yyyy", "%b %d, %Y"),
    ("M/d/yyyy", "%m/%d/%Y"),
    ("d/M/yyyy", "%d/%m/%Y"),
    ("yyyyMMdd", "%Y%m%d"),
    ("yyyy-M-d H:m:s", "%Y-%m-%d %H:%M:%S"),
)


def _first_layout(x: str) -> str:
    whens = " ".join(f"WHEN try_strptime({x}, '{d}') IS NOT NULL THEN '{s}'" for s, d in _LAYOUT_NAMES)
    return f"CASE WHEN regexp_full_match({x}, '\\S(.*\\S)?') THEN (CASE {whens} END) END"


DATE_LAYOUT_MIX = f"""
WITH v AS (
    SELECT 'legacy_users' AS table_name, 'date_of_birth' AS column_name, date_of_birth AS v FROM legacy_users
    UNION ALL SELECT 'legacy_users', 'join_date', join_date FROM legacy_users
    UNION ALL SELECT 'card_details', 'date_payment_confirmed', date_payment_confirmed FROM card_details
    UNION ALL SELECT 'store_details', 'opening_date', opening_date FROM store_details
    UNION ALL SELECT 'products', 'date_added', date_added FROM products
)
SELECT table_name, column_name, {_first_layout('v')} AS layout, CAST(count(*) AS BIGINT) AS rows
FROM v WHERE v IS NOT NULL GROUP BY 1, 2, 3
"""

# Query name -> SQL stating its result, for the dictionaries in this package.
LOOKUP_SQL = {
    "country_code_lookup": COUNTRY_CODE_LOOKUP,
    "normalize_dates": NORMALIZE_DATES,
    "normalize_phone": NORMALIZE_PHONE,
    "weight_to_kg": WEIGHT_TO_KG,
    "availability_flag": AVAILABILITY_FLAG,
    "canonical_uuid": CANONICAL_UUID,
    "expiry_format_check": EXPIRY_FORMAT_CHECK,
    "coordinate_check": COORDINATE_CHECK,
    "staff_count_repair": STAFF_COUNT_REPAIR,
    "date_layout_mix": DATE_LAYOUT_MIX,
}
