"""Typing jobs: cleaned rows to the typed star schema.

Every function is one projection over the cleaned table. Bounded texts,
UUIDs, small integers, doubles and dates are checked value by value and a
value that does not fit fails the job (see ``tillroll.functions.casts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import casts, measures, text

# Text length limits of the typed tables, per column.
ORDERS_LIMITS = {"card_number": 19, "store_code": 12, "product_code": 11}
USERS_LIMITS = {"first_name": 225, "last_name": 225, "country_code": 2}
STORES_LIMITS = {"locality": 225, "store_code": 20, "store_type": 255, "country_code": 2, "continent": 255}
PRODUCTS_LIMITS = {"EAN": 20, "product_code": 11, "weight_class": 14}
DATE_TIMES_LIMITS = {"month": 10, "year": 10, "day": 10, "time_period": 10}
CARDS_LIMITS = {"card_number": 20, "expiry_date": 20}

# Layout of dates the cleaning jobs have already rewritten.
ISO_DATE = ("yyyy-MM-dd",)

PRODUCT_COLUMNS = (
    "index",
    "product_name",
    "product_price",
    "weight",
    "category",
    "EAN",
    "date_added",
    "uuid",
    "still_available",
    "product_code",
    "weight_class",
)


def _bounded(limits: dict[str, int]) -> dict[str, object]:
    return {name: casts.bounded_text(F.col(name), n, name) for name, n in limits.items()}


def conform_orders(orders: DataFrame) -> DataFrame:
    """Canonical date and user UUIDs, bounded codes and a 16-bit quantity."""
    cols = {
        **_bounded(ORDERS_LIMITS),
        "product_quantity": casts.strict_smallint(F.col("product_quantity"), "product_quantity"),
    }
    return casts.with_strict_uuids(orders, ("date_uuid", "user_uuid")).withColumns(cols)


def conform_users(users: DataFrame) -> DataFrame:
    """Bounded names and country code, real dates and a canonical user UUID."""
    cols = {
        **_bounded(USERS_LIMITS),
        "date_of_birth": casts.strict_date(F.col("date_of_birth"), "date_of_birth", ISO_DATE),
        "join_date": casts.strict_date(F.col("join_date"), "join_date", ISO_DATE),
    }
    return casts.with_strict_uuids(users.withColumns(cols), ("user_uuid",))


def conform_stores(stores: DataFrame) -> DataFrame:
    """Nullable double coordinates, a 16-bit staff count, an opening date and bounded texts.

    ``N/A`` coordinates become null. Empty staff text and an unparseable or
    empty opening date fail the job; a null opening date stays null.
    """
    opening = F.col("opening_date")
    cols = {
        "longitude": casts.strict_double(text.sentinel_to_null(F.col("longitude")), "longitude"),
        "latitude": casts.strict_double(text.sentinel_to_null(F.col("latitude")), "latitude"),
        "staff_numbers": casts.strict_smallint(F.col("staff_numbers"), "staff_numbers"),
        "opening_date": casts.strict_date(F.when(opening == "", F.lit("<empty>")).otherwise(opening), "opening_date"),
        **_bounded(STORES_LIMITS),
    }
    return stores.withColumns(cols)


def conform_products(products: DataFrame) -> DataFrame:
    """Numeric price and weight, weight class, availability flag, bounded codes, date and UUID.

    The price loses its pound sign; the weight class is taken from the
    kilograms rounded to two places; ``removed`` becomes ``still_available``.
    """
    kg_text = F.replace(F.col("weight"), F.lit(" kg"), F.lit(""))
    cols = {
        "product_price": casts.strict_double(text.strip_literal(F.col("product_price"), "£"), "product_price"),
        "weight_class": measures.weight_class(kg_text.try_cast("decimal(20,6)")),
        "still_available": measures.availability_flag(F.col("removed")),
        "weight": casts.strict_double(text.strip_literal(F.col("weight"), "kg"), "weight"),
        "date_added": casts.strict_date(F.col("date_added"), "date_added"),
    }
    typed = casts.with_strict_uuids(products.withColumns(cols), ("uuid",))
    typed = typed.withColumns(_bounded(PRODUCTS_LIMITS))
    rest = [c for c in typed.columns if c not in PRODUCT_COLUMNS and c != "removed"]
    return typed.select(*PRODUCT_COLUMNS, *rest)


def conform_date_times(date_times: DataFrame) -> DataFrame:
    """Bounded year, month, day and period texts and a canonical date UUID."""
    return casts.with_strict_uuids(date_times.withColumns(_bounded(DATE_TIMES_LIMITS)), ("date_uuid",))


def conform_cards(cards: DataFrame) -> DataFrame:
    """Bounded card number and expiry, and a real payment date."""
    cols = {
        **_bounded(CARDS_LIMITS),
        "date_payment_confirmed": casts.strict_date(F.col("date_payment_confirmed"), "date_payment_confirmed", ISO_DATE),
    }
    return cards.withColumns(cols)
