"""Explicit schemas of the six raw retail sources.

Text sources are read as strings so that card numbers, EANs and codes keep
their leading zeros and exact spelling; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L = StringType(), LongType()

ORDERS = _schema(
    ("index", L),
    ("date_uuid", S),
    ("first_name", S),
    ("last_name", S),
    ("user_uuid", S),
    ("card_number", S),
    ("store_code", S),
    ("product_code", S),
    ("unnamed_1", S),
    ("product_quantity", L),
)

USERS = _schema(
    ("index", L),
    ("first_name", S),
    ("last_name", S),
    ("date_of_birth", S),
    ("company", S),
    ("email_address", S),
    ("address", S),
    ("country", S),
    ("country_code", S),
    ("phone_number", S),
    ("join_date", S),
    ("user_uuid", S),
)

CARDS = _schema(
    ("card_number", S),
    ("expiry_date", S),
    ("card_provider", S),
    ("date_payment_confirmed", S),
    ("page", IntegerType()),
)

STORES = _schema(
    ("index", L),
    ("address", S),
    ("longitude", S),
    ("lat", S),
    ("locality", S),
    ("store_code", S),
    ("staff_numbers", S),
    ("opening_date", S),
    ("store_type", S),
    ("latitude", S),
    ("country_code", S),
    ("continent", S),
)

PRODUCTS = _schema(
    ("index", L),
    ("product_name", S),
    ("product_price", S),
    ("weight", S),
    ("category", S),
    ("EAN", S),
    ("date_added", S),
    ("uuid", S),
    ("removed", S),
    ("product_code", S),
)

DATE_TIMES = _schema(
    ("timestamp", S),
    ("month", S),
    ("year", S),
    ("day", S),
    ("time_period", S),
    ("date_uuid", S),
)

# Raw source name -> schema.
RAW_SCHEMAS: dict[str, StructType] = {
    "orders_table": ORDERS,
    "legacy_users": USERS,
    "card_details": CARDS,
    "store_details": STORES,
    "products": PRODUCTS,
    "date_times": DATE_TIMES,
}
