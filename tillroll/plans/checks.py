"""Key checks over the typed star, reject accounting and repeated fact rows.

Spark tables enforce no keys, so these jobs stand in for primary- and
foreign-key constraints: each returns the offending rows, and an empty result
means the constraint holds. All of them aggregate before they compare, so a
key that repeats millions of times costs one partial count per task, not a
shuffle of its rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.plans import load
from tillroll.plans.star import Raw, Star
from tillroll.session import stored

# Primary key of each typed dimension.
PRIMARY_KEYS = {
    "dim_users": "user_uuid",
    "dim_card_details": "card_number",
    "dim_store_details": "store_code",
    "dim_products": "product_code",
    "dim_date_times": "date_uuid",
}

# Fact column -> (dimension, key) it refers to.
FOREIGN_KEYS = {
    "date_uuid": ("dim_date_times", "date_uuid"),
    "user_uuid": ("dim_users", "user_uuid"),
    "card_number": ("dim_card_details", "card_number"),
    "store_code": ("dim_store_details", "store_code"),
    "product_code": ("dim_products", "product_code"),
}

UUID = "^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"
#: As many key values without a parent go to every task; they take some tens of MB.
SENT_VALUES = 1 << 19


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def primary_key_violations(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """Null keys and keys held by two or more rows of one table."""
    counts = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
    bad = counts.filter(F.col("key_value").isNull() | (F.col("occurrences") > 1))
    return bad.select(F.lit(table_name).alias("table_name"), "key_value", "occurrences")


def check_primary_keys(star: Star) -> DataFrame:
    """Every primary-key violation of the five typed dimensions."""
    tables = star.by_name()
    return _union([primary_key_violations(t, tables[t], k) for t, k in PRIMARY_KEYS.items()])


def foreign_key_violations(fact: DataFrame, column: str, dim: DataFrame, key: str) -> DataFrame:
    """Distinct non-null fact values with no matching dimension key, with their fact row counts."""
    return _values_without_parent(fact, {column: (dim, key)})


def check_foreign_keys(star: Star) -> DataFrame:
    """Every fact foreign-key value that no dimension key matches, with its number of fact rows."""
    tables = star.by_name()
    return _values_without_parent(star.orders, {c: (tables[d], k) for c, (d, k) in FOREIGN_KEYS.items()})


def _packed(value: Column) -> list[Column]:
    """A key as bytes, which are less than half as many for a UUID, and whether it is one."""
    uuid = F.coalesce((F.length(value) == 36) & value.rlike(UUID), F.lit(False))
    return [uuid.alias("uuid"), F.when(uuid, F.unhex(F.translate(value, "-", ""))).otherwise(value.cast("binary")).alias("value")]


def _unpacked() -> Column:
    dashed = F.regexp_replace(F.lower(F.hex("value")), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    return F.when(F.col("uuid"), dashed).otherwise(F.col("value").cast("string"))


def _key_use(fact: DataFrame, parents: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Each key value with the number of its fact rows and of its dimension rows (``parents``).

    The fact is read once, however many keys it has. Each row gives a (column, value)
    row for each key, the dimensions add theirs, and one grouping counts both.
    """
    key = lambda column, name: F.struct(F.lit(name).alias("fk_column"), *_packed(F.col(column).cast("string")))
    count = lambda fact_rows, parents: (F.lit(fact_rows).alias("fact_rows"), F.lit(parents).alias("parents"))
    used = fact.select(F.explode(F.array(*[key(c, c) for c in parents])).alias("k"), *count(1, 0))
    held = [dim.select(key(k, c).alias("k"), *count(0, 1)) for c, (dim, k) in parents.items()]
    values = _union([used, *held]).groupBy("k.fk_column", "k.uuid", "k.value")
    return values.agg(F.sum("fact_rows").alias("fact_rows"), F.sum("parents").alias("parents"))


def _values_without_parent(fact: DataFrame, parents: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    lacking = _key_use(fact, parents).where("value is not null and parents = 0")
    return lacking.select("fk_column", _unpacked().alias("key_value"), "fact_rows")


def broken_keys(star: Star) -> DataFrame:
    """The number of key values that break a key, for each table with any.

    These are null and repeated keys of a dimension, and fact values without a dimension row.
    """
    tables = star.by_name()
    use = _key_use(star.orders, {c: (tables[d], k) for c, (d, k) in FOREIGN_KEYS.items()})
    dimension = F.coalesce(*[F.when(F.col("fk_column") == c, F.lit(d)) for c, (d, _) in FOREIGN_KEYS.items()])
    orphan = F.col("value").isNotNull() & (F.col("parents") == 0)
    repeated = (F.col("parents") > 1) | (F.col("value").isNull() & (F.col("parents") > 0))
    table = F.when(orphan, "orders_table").when(repeated, dimension)
    return use.select(table.alias("table_name")).where("table_name is not null").groupBy("table_name").agg(F.count(F.lit(1)).alias("broken"))


def with_parents_found(star: Star, reread: bool = False) -> DataFrame:
    """The fact with a boolean column ``_found_<key>`` for each foreign key: whether a dimension row holds its value.

    A null key finds nothing. Values without a parent are found, stored and counted first.
    Up to ``SENT_VALUES`` of a column go to all tasks, so that the fact is marked where it is
    read; only for a column with more of them is it shuffled. A result that is going to be
    read more than once (``reread``) is then stored, so that it is shuffled only once.
    """
    lacking = stored(check_foreign_keys(star).drop("fact_rows"), "dangling-keys")
    sizes = {r["fk_column"]: r["count"] for r in lacking.groupBy("fk_column").count().collect()}
    marked = star.orders
    for column in sizes:
        bad = lacking.where(F.col("fk_column") == column).select(F.col("key_value").alias(f"_bad_{column}"))
        bad = F.broadcast(bad) if sizes[column] <= SENT_VALUES else bad
        marked = marked.join(bad, F.col(column).cast("string") == F.col(f"_bad_{column}"), "left")
    held = lambda c: F.col(f"_bad_{c}").isNull() if c in sizes else F.lit(True)
    found = [(F.col(c).isNotNull() & held(c)).alias(f"_found_{c}") for c in FOREIGN_KEYS]
    marked = marked.select(*star.orders.columns, *found)
    return stored(marked, "marked-orders") if reread and any(n > SENT_VALUES for n in sizes.values()) else marked


def with_dangling_key(star: Star, reread: bool = False) -> DataFrame:
    """The fact with ``dangling``: the first column whose non-null key finds no parent, null where all do."""
    dangling = F.coalesce(*[F.when(F.col(c).isNotNull() & ~F.col(f"_found_{c}"), F.lit(c)) for c in FOREIGN_KEYS])
    return with_parents_found(star, reread).select(*star.orders.columns, dangling.alias("dangling"))


def reconcile_order_lines(star: Star) -> DataFrame:
    """Order lines and units by which of their buyer, card, store, product and sale time find a dimension row.

    Reports join different dimensions, so their totals differ by these lines.
    """
    names = {"user_uuid": "user", "card_number": "card", "store_code": "store", "product_code": "product", "date_uuid": "date"}
    answers = [F.col(f"_found_{c}").alias(f"{name}_found") for c, name in names.items()]
    units = F.coalesce(F.sum("product_quantity"), F.lit(0)).alias("units")
    return with_parents_found(star).groupBy(*answers).agg(F.count(F.lit(1)).alias("order_lines"), units)


def fact_rows_with_dangling_keys(star: Star) -> DataFrame:
    """Fact rows with at least one non-null foreign key that finds no parent; each row once."""
    return with_dangling_key(star).filter(F.col("dangling").isNotNull()).drop("dangling")


def rejected_rows(raw: Raw) -> DataFrame:
    """Every raw row a cleaning job drops, with its table, first failed rule and the row as JSON, as it arrived."""

    def tagged(table: str, with_reason: DataFrame) -> DataFrame:
        columns = [c for c in with_reason.columns if c != "reason"]
        row = F.col("_arrived") if "_arrived" in columns else F.struct(*[F.col(f"`{c}`") for c in columns])
        return with_reason.filter(F.col("reason").isNotNull()).select(
            F.lit(table).alias("table_name"),
            "reason",
            F.to_json(row).alias("row"),
        )

    def with_reason(df: DataFrame, reason) -> DataFrame:
        return df.withColumn("reason", reason)

    # The rules see missing-value tokens as null; the rejected row keeps its text.
    arrived = F.struct(*[F.col(f"`{c}`") for c in raw.products.columns])
    products = load.products_for_cleaning(raw.products.withColumn("_arrived", arrived))
    return _union(
        [
            tagged("legacy_users", load.users_with_reject_reason(raw.users)),
            tagged("card_details", load.cards_with_reject_reason(raw.cards)),
            tagged("store_details", with_reason(raw.stores, load.stores_reject_reason(raw.stores))),
            tagged("products", with_reason(products, load.products_reject_reason(products))),
            tagged("date_times", with_reason(raw.date_times, load.date_times_reject_reason(raw.date_times))),
        ]
    )


def count_rejects(rejects: DataFrame) -> DataFrame:
    """Dropped rows per table and first failed rule."""
    return rejects.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows"))


def repeated_order_rows(orders: DataFrame) -> DataFrame:
    """Order indexes held by two or more raw rows, their number, and whether the rows are identical.

    Indexes are counted first (partial aggregation), so only rows of repeated
    indexes take part in the whole-row comparison. Grouping treats nulls as
    equal, which is the comparison wanted.
    """
    repeated = orders.groupBy("index").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    candidates = orders.join(repeated.select("index"), "index", "left_semi")
    variants = candidates.groupBy(*[F.col(f"`{c}`") for c in orders.columns]).agg(F.count(F.lit(1)).alias("n"))
    return variants.groupBy("index").agg(
        F.sum("n").cast("long").alias("copies"), (F.count(F.lit(1)) == 1).alias("identical")
    )
