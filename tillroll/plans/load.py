"""Cleaning jobs: raw source rows to cleaned warehouse rows.

Each ``clean_*`` function is a narrow transformation (filters and per-row
expressions only), so a cleaner never shuffles and runs at scan speed. Steps
run in the order the cleaning rules state, because order changes the result:
the product status filter, for instance, runs before trimming.

Each table also names the first rule a raw row fails (null when the row is
kept): ``*_reject_reason`` columns for stores, products and sale times, and
``*_with_reject_reason`` tables for users and cards, whose date rules parse
once in staging columns. The quarantine job uses them so that the rules live
in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions import casts, dates, measures, text

# Columns of the fact that carry no information and are removed on load.
ORDERS_DROPPED = ("first_name", "last_name", "unnamed_1", "1")

# Order of store columns after cleaning: latitude moves next to longitude.
STORE_COLUMNS = (
    "index",
    "address",
    "longitude",
    "latitude",
    "locality",
    "store_code",
    "staff_numbers",
    "opening_date",
    "store_type",
    "country_code",
    "continent",
)

# Product statuses kept by the product cleaner, compared exactly before trimming.
PRODUCT_STATUSES = (measures.AVAILABLE_STATUS, measures.REMOVED_STATUS)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _any_null(df: DataFrame) -> Column:
    cond = F.lit(False)
    for name in df.columns:
        c = _q(name)
        cond = cond | c.isNull() | (F.isnan(c) if _is_fractional(df, name) else F.lit(False))
    return cond


def _is_fractional(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.typeName() in ("double", "float")


# ---------------------------------------------------------------- orders


def clean_orders(orders: DataFrame) -> DataFrame:
    """Drops the leftover name columns and the unnamed column; keeps every row."""
    return orders.drop(*[c for c in ORDERS_DROPPED if c in orders.columns])


# ---------------------------------------------------------------- users


def _staged_users(users: DataFrame) -> DataFrame:
    """Users with the country code looked up and both dates parsed once, in staging columns."""
    return users.withColumns(
        {
            "__code": text.country_code(F.col("country")),
            "__dob": dates.parse_date(F.col("date_of_birth")),
            "__join": dates.parse_date(F.col("join_date")),
        }
    )


def _user_rules() -> dict[str, Column]:
    code = F.col("__code")
    country_ok = code.isNotNull()
    dob = casts.strict_iso_date_text(F.col("date_of_birth"), "date_of_birth", guard=country_ok, parsed=F.col("__dob"))
    join = casts.strict_iso_date_text(
        F.col("join_date"), "join_date", guard=country_ok & dob.isNotNull(), parsed=F.col("__join")
    )
    phone = text.normalize_phone(F.col("phone_number"))
    return {"country_code": code, "date_of_birth": dob, "join_date": join, "phone_number": phone}


def users_with_reject_reason(users: DataFrame) -> DataFrame:
    """Raw users with ``reason``: the first rule failed (country, date_of_birth, join_date, phone_number) or null."""
    r = _user_rules()
    reason = (
        F.when(r["country_code"].isNull(), "country")
        .when(r["date_of_birth"].isNull(), "date_of_birth")
        .when(r["join_date"].isNull(), "join_date")
        .when(r["phone_number"].isNull(), "phone_number")
    )
    return _staged_users(users).withColumn("reason", reason).drop("__code", "__dob", "__join")


def clean_users(users: DataFrame) -> DataFrame:
    """Rebuilds country codes, normalises dates and phones, drops unusable rows.

    Rows whose country is not exactly one of the three accepted names go first;
    then ``date_of_birth`` and ``join_date`` become ``yyyy-MM-dd`` text (a value no
    layout fits fails the job) and rows with either null go; then phone numbers
    lose separators and rows without one go. Each date is parsed once, in a
    staging column.
    """
    out = _staged_users(users).withColumns(_user_rules()).drop("__code", "__dob", "__join")
    keep = (
        F.col("country_code").isNotNull()
        & F.col("date_of_birth").isNotNull()
        & F.col("join_date").isNotNull()
        & F.col("phone_number").isNotNull()
    )
    return out.filter(keep)


# ---------------------------------------------------------------- cards


def _staged_cards(cards: DataFrame) -> DataFrame:
    return cards.withColumn("__paid", dates.parse_date(F.col("date_payment_confirmed")))


def _card_rules() -> dict[str, Column]:
    expiry_ok = text.is_valid_expiry(F.col("expiry_date"))
    paid = casts.strict_iso_date_text(
        F.col("date_payment_confirmed"), "date_payment_confirmed", guard=expiry_ok, parsed=F.col("__paid")
    )
    return {"expiry_ok": expiry_ok, "date_payment_confirmed": paid}


def cards_with_reject_reason(cards: DataFrame) -> DataFrame:
    """Raw cards with ``reason``: the first rule failed (expiry_date, date_payment_confirmed) or null."""
    r = _card_rules()
    reason = F.when(~F.coalesce(r["expiry_ok"], F.lit(False)), "expiry_date").when(
        r["date_payment_confirmed"].isNull(), "date_payment_confirmed"
    )
    return _staged_cards(cards).withColumn("reason", reason).drop("__paid")


def clean_cards(cards: DataFrame) -> DataFrame:
    """Keeps well-formed expiries, strips ``?`` from card numbers, normalises payment dates.

    Repeated header lines and junk fail the expiry test. A payment date no
    layout fits fails the job; a null or empty one drops the row.
    """
    r = _card_rules()
    kept = _staged_cards(cards).filter(F.coalesce(r["expiry_ok"], F.lit(False)))
    out = kept.withColumns(
        {
            "card_number": text.strip_literal(F.col("card_number"), "?"),
            "date_payment_confirmed": r["date_payment_confirmed"],
        }
    ).drop("__paid")
    return out.filter(F.col("date_payment_confirmed").isNotNull())


# ---------------------------------------------------------------- stores


def stores_reject_reason(stores: DataFrame) -> Column:
    """First store rule failed: longitude."""
    return F.when(~F.coalesce(text.is_valid_coordinate(F.col("longitude")), F.lit(False)), "longitude")


def clean_stores(stores: DataFrame, signed_longitude: bool = False) -> DataFrame:
    """Filters on longitude, drops ``lat``, moves latitude, repairs staff counts.

    A longitude must be an unsigned decimal or ``N/A`` (``signed_longitude``
    also admits a leading minus); latitude is not filtered. Staff counts keep
    only their ASCII digits, so ``J78`` becomes ``78``.
    """
    lon = F.col("longitude")
    ok = text.is_valid_coordinate(lon)
    if signed_longitude:
        ok = ok | lon.rlike(r"\A-[0-9]+(\.[0-9]+)?\z")
    kept = stores.filter(F.coalesce(ok, F.lit(False)))
    kept = kept.withColumn("staff_numbers", text.digits_only(F.col("staff_numbers")))
    if "lat" in kept.columns:
        kept = kept.drop("lat")
    front = [c for c in STORE_COLUMNS if c in kept.columns]
    rest = [c for c in kept.columns if c not in STORE_COLUMNS]
    return kept.select(*[_q(c) for c in front + rest])


# ---------------------------------------------------------------- products


def _products_nulled(products: DataFrame) -> DataFrame:
    cols = []
    for f in products.schema.fields:
        c = _q(f.name)
        if isinstance(f.dataType, StringType):
            c = text.missing_token_to_null(c)
        cols.append(c.alias(f.name))
    return products.select(*cols)


def products_reject_reason(products: DataFrame) -> Column:
    """First product rule failed: null_column or removed (given token-nulled rows)."""
    return F.when(_any_null(products), "null_column").when(~F.col("removed").isin(*PRODUCT_STATUSES), "removed")


def clean_products(products: DataFrame, multipacks: bool = False) -> DataFrame:
    """Drops incomplete rows, keeps known statuses, trims text, converts weights to kg.

    Missing-value tokens count as null; a row with any null goes. The status
    must equal one of the two catalogue spellings exactly, before trimming.
    Weights become ``'<n> kg'``; ``ml`` and ``oz`` give null, and a unit with no
    readable number fails the job. ``multipacks`` reads ``12 x 100g`` as 1.2 kg
    instead of joining its digits (12.1 kg).
    """
    nulled = _products_nulled(products)
    kept = nulled.filter(~_any_null(nulled) & F.col("removed").isin(*PRODUCT_STATUSES))
    trimmed = kept.select(
        *[
            (text.trim_whitespace(_q(f.name)) if isinstance(f.dataType, StringType) else _q(f.name)).alias(f.name)
            for f in kept.schema.fields
        ]
    )
    w = F.lower(F.col("weight"))
    kg = measures.weight_kg(w, multipacks)
    bad = measures.weight_factor(w).isNotNull() & kg.isNull()
    converted = casts.fail_or_null(
        F.when(kg.isNotNull(), measures.kg_text(kg)), bad, "weight: unit without a number", "string"
    )
    return trimmed.withColumn("weight", converted)


def products_for_cleaning(products: DataFrame) -> DataFrame:
    """Raw products with missing-value tokens turned to null, as the cleaner sees them."""
    return _products_nulled(products)


# ---------------------------------------------------------------- sale times


def date_times_reject_reason(date_times: DataFrame) -> Column:
    """First sale-time rule failed: null_column or date_uuid."""
    return F.when(_any_null(date_times), "null_column").when(
        ~F.coalesce(text.is_valid_uuid(F.col("date_uuid")), F.lit(False)), "date_uuid"
    )


def clean_date_times(date_times: DataFrame) -> DataFrame:
    """Drops rows with any null and rows whose ``date_uuid`` is not a UUID; text kept as is."""
    return date_times.filter(~_any_null(date_times) & F.coalesce(text.is_valid_uuid(F.col("date_uuid")), F.lit(False)))


__all__ = [
    "clean_orders",
    "clean_users",
    "clean_cards",
    "clean_stores",
    "clean_products",
    "clean_date_times",
    "users_with_reject_reason",
    "cards_with_reject_reason",
    "stores_reject_reason",
    "products_reject_reason",
    "date_times_reject_reason",
    "products_for_cleaning",
    "dates",
]
