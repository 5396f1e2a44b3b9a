"""Product weights, statuses, sales channels and money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Store types sold through the web store and through physical stores.
WEB_STORE_TYPES = ("Web Portal",)
OFFLINE_STORE_TYPES = ("Mall Kiosk", "Super Store", "Local", "Outlet")

# Product status texts: the catalogue's spelling for "still available" and for "removed".
AVAILABLE_STATUS = "Still_avaliable"
REMOVED_STATUS = "Removed"

# Weight classes by upper bound in kilograms (exclusive); heavier is Truck_Required.
WEIGHT_CLASSES = (("Light", 2), ("Mid_Sized", 40), ("Heavy", 140))
HEAVIEST_CLASS = "Truck_Required"

# Exact money: prices are taken to cents before multiplying.
PRICE_TYPE = "decimal(12,2)"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weight_factor(weight: Column | str) -> Column:
    """Kilograms per unit: 1 when the text contains ``kg``, 0.001 for ``g``, else null."""
    w = F.lower(_c(weight))
    return F.when(w.contains("kg"), F.lit(1).cast("decimal(4,3)")).when(
        w.contains("g"), F.lit("0.001").cast("decimal(4,3)")
    )


def weight_number(weight: Column | str) -> Column:
    """All digits and dots of the text joined and read as a decimal; null if unreadable."""
    digits = F.regexp_replace(_c(weight), "[^0-9.]", "")
    return F.when(digits.rlike(r"\A[0-9]*\.?[0-9]*\z") & digits.rlike("[0-9]"), digits).try_cast(
        "decimal(28,6)"
    )


# A multipack weight: a count, an "x", and the weight of one item.
MULTIPACK_PATTERN = r"\A\s*([0-9]+)\s*x\s*([0-9]+(?:\.[0-9]+)?)\s*(?:kg|g)\b.*\z"


def weight_kg(weight: Column | str, multipacks: bool = False) -> Column:
    """Kilograms rounded half up to three places, as ``decimal(12,3)``.

    By default ``12 x 100g`` reads as 12.1 kg and ``500mg`` as 0.5 kg, since every
    digit and dot is joined; ``ml`` and ``oz`` give null. With ``multipacks`` a
    ``<count> x <weight>`` text is read as count times weight (``12 x 100g`` is
    1.2 kg). Callers decide what an unreadable number means.
    """
    w = F.lower(_c(weight))
    number = weight_number(w)
    if multipacks:
        count = F.regexp_extract(w, MULTIPACK_PATTERN, 1)
        each = F.regexp_extract(w, MULTIPACK_PATTERN, 2)
        number = F.when(w.rlike(MULTIPACK_PATTERN), count.try_cast("decimal(12,0)") * each.try_cast("decimal(20,6)")).otherwise(number)
    return F.round(number * weight_factor(w), 3).cast("decimal(12,3)")


def kg_text(kg: Column | str) -> Column:
    """Writes kilograms as ``'<n> kg'`` without trailing zeros but with one decimal kept."""
    s = _c(kg).cast("string")
    s = F.regexp_replace(s, r"(\.[0-9]*?)0+\z", "$1")
    s = F.when(s.endswith("."), F.concat(s, F.lit("0"))).otherwise(s)
    return F.concat(s, F.lit(" kg"))


def weight_class(kg: Column | str) -> Column:
    """Weight class of kilograms after rounding half up to two places; null stays null."""
    k = F.round(_c(kg).cast("decimal(20,6)"), 2)
    expr = None
    for name, bound in WEIGHT_CLASSES:
        expr = (F.when if expr is None else expr.when)(k < bound, F.lit(name))
    return expr.when(k >= WEIGHT_CLASSES[-1][1], F.lit(HEAVIEST_CLASS))


def availability_flag(status: Column | str) -> Column:
    """True for the available status in any case, false for removed, else null."""
    s = F.lower(_c(status))
    return F.when(s == AVAILABLE_STATUS.lower(), F.lit(True)).when(s == REMOVED_STATUS.lower(), F.lit(False))


def sales_channel(store_type: Column | str) -> Column:
    """``Web`` for the web store, ``offline`` for physical store types, else null."""
    t = _c(store_type)
    return F.when(t.isin(*WEB_STORE_TYPES), F.lit("Web")).when(t.isin(*OFFLINE_STORE_TYPES), F.lit("offline"))


def line_revenue(quantity: Column | str, price: Column | str) -> Column:
    """Exact revenue of one fact line: quantity times the price taken to cents."""
    return _c(quantity).cast("decimal(20,0)") * _c(price).cast(PRICE_TYPE)


def money(total: Column | str) -> Column:
    """A decimal total rounded half up to cents and shown as a double."""
    return F.round(_c(total), 2).cast("double")


def percentage(part: Column | str, whole: Column | str) -> Column:
    """``part * 100 / whole`` rounded half up to two places; null when whole is 0 or null."""
    p = _c(part).cast("decimal(28,6)")
    w = _c(whole).cast("decimal(28,6)")
    # Whole hundredths by integer division: a decimal quotient would be rounded once before this.
    hundredths = F.call_function("div", F.abs(p) * 20000 + F.abs(w), F.abs(w) * 2)
    return F.when(w != 0, F.signum(p) * F.signum(w) * hundredths / 100)
