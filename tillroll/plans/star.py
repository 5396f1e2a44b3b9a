"""The typed star schema as lazy DataFrames.

``Star.from_sources`` chains read, clean and type for each of the six
sources without running anything; ``Star.from_warehouse`` reads tables that
a warehouse build has already published. Reports take a ``Star`` and never
care which one they got.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.casts import on_bad_value
from tillroll.plans import conform, load
from tillroll.sources import tables
from tillroll.sources.files import read_source

# Warehouse table name of each source once typed.
TYPED_NAMES = {
    "orders_table": "orders_table",
    "legacy_users": "dim_users",
    "card_details": "dim_card_details",
    "store_details": "dim_store_details",
    "products": "dim_products",
    "date_times": "dim_date_times",
}


class _Lazy:
    """Six tables, each built by a thunk on first use and then kept.

    Building a cleaned or typed table means analysing a large expression tree,
    so a report that reads two tables should not pay for the other four.
    """

    _names = ("orders", "users", "cards", "stores", "products", "date_times")

    def __init__(self, **thunks: Callable[[], DataFrame]):
        self._thunks = thunks
        self._built: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._names:
            raise AttributeError(name)
        if name not in self._built:
            self._built[name] = self._thunks[name]()
        return self._built[name]


class Raw(_Lazy):
    """The six raw sources as read."""

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> Raw:
        def r(name: str) -> Callable[[], DataFrame]:
            return lambda: read_source(spark, source_dir, name)

        return cls(
            orders=r("orders_table"),
            users=r("legacy_users"),
            cards=r("card_details"),
            stores=r("store_details"),
            products=r("products"),
            date_times=r("date_times"),
        )

    def by_source(self) -> dict[str, DataFrame]:
        return {
            "orders_table": self.orders,
            "legacy_users": self.users,
            "card_details": self.cards,
            "store_details": self.stores,
            "products": self.products,
            "date_times": self.date_times,
        }


def _under(mode: str, build: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """A thunk that builds its table with bad values handled as ``mode`` says."""

    def thunk() -> DataFrame:
        with on_bad_value(mode):
            return build()

    return thunk


class Cleaned(_Lazy):
    """The six sources after the cleaning jobs.

    ``bad_values`` is ``fail`` (a value no rule can read fails the job) or
    ``null`` (it becomes null, and the row goes if a rule needs the value).
    """

    @classmethod
    def of(cls, raw: Raw, bad_values: str = "fail") -> Cleaned:
        return cls(
            orders=_under(bad_values, lambda: load.clean_orders(raw.orders)),
            users=_under(bad_values, lambda: load.clean_users(raw.users)),
            cards=_under(bad_values, lambda: load.clean_cards(raw.cards)),
            stores=_under(bad_values, lambda: load.clean_stores(raw.stores)),
            products=_under(bad_values, lambda: load.clean_products(raw.products)),
            date_times=_under(bad_values, lambda: load.clean_date_times(raw.date_times)),
        )


class Star(_Lazy):
    """The typed star: the fact and five dimensions."""

    @classmethod
    def of(cls, cleaned: Cleaned, bad_values: str = "fail") -> Star:
        return cls(
            orders=_under(bad_values, lambda: conform.conform_orders(cleaned.orders)),
            users=_under(bad_values, lambda: conform.conform_users(cleaned.users)),
            cards=_under(bad_values, lambda: conform.conform_cards(cleaned.cards)),
            stores=_under(bad_values, lambda: conform.conform_stores(cleaned.stores)),
            products=_under(bad_values, lambda: conform.conform_products(cleaned.products)),
            date_times=_under(bad_values, lambda: conform.conform_date_times(cleaned.date_times)),
        )

    @classmethod
    def from_sources(cls, spark: SparkSession, source_dir: str, bad_values: str = "fail") -> Star:
        """Typed tables computed straight from the raw sources in ``source_dir``.

        ``bad_values`` is ``fail`` (the default: a value that cannot take its
        type fails the job) or ``null`` (it becomes null instead).
        """
        return cls.of(Cleaned.of(Raw.read(spark, source_dir), bad_values), bad_values)

    @classmethod
    def from_warehouse(cls, spark: SparkSession, warehouse_dir: str) -> Star:
        """Typed tables as last published by a warehouse build under ``warehouse_dir``."""

        def r(name: str) -> Callable[[], DataFrame]:
            def read() -> DataFrame:
                table = tables.read_current(spark, warehouse_dir, name)
                if table is None:
                    raise ValueError(f"{name} has not been published under {warehouse_dir}")
                return table

            return read

        return cls(
            orders=r("orders_table"),
            users=r("dim_users"),
            cards=r("dim_card_details"),
            stores=r("dim_store_details"),
            products=r("dim_products"),
            date_times=r("dim_date_times"),
        )

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "orders_table": self.orders,
            "dim_users": self.users,
            "dim_card_details": self.cards,
            "dim_store_details": self.stores,
            "dim_products": self.products,
            "dim_date_times": self.date_times,
        }
