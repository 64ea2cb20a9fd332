"""Declared schemas of the raw shop tables.

Tables are read with these schemas instead of inferring them, so a type
change in the source shows up as a load error rather than a silent change in
the reports. Money columns are integer minor units of the row's regional
currency; timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, I, B, TS = T.LongType(), T.StringType(), T.IntegerType(), T.BooleanType(), T.TimestampType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "shopper": _struct(("id", L), ("email", S), ("firstname", S), ("lastname", S),
                       ("region", S), ("active", B), ("credit", L), ("createdat", TS)),
    "shop_order": _struct(("id", L), ("status", S), ("tags", S), ("grandtotalprice", L),
                          ("subtotalprice", L), ("creditdeductions", L),
                          ("discountdeductions", L), ("planid", I), ("region", S),
                          ("shippingcountry", S), ("billingcountry", S), ("createdat", TS)),
    "order_customer": _struct(("orderid", L), ("customerid", L)),
    "charge": _struct(("id", L), ("orderid", L), ("status", S), ("region", S),
                      ("currency", S), ("createdat", TS)),
    "order_variant": _struct(("id", L), ("orderid", L), ("productvariantid", L),
                             ("quantity", L)),
    "credit_log": _struct(("id", L), ("customerid", L), ("orderid", L),
                          ("valueadded", L), ("createdat", TS)),
    "subscription": _struct(("id", L), ("customerid", L), ("orderid", L), ("planid", I),
                            ("status", S), ("region", S), ("createdat", TS),
                            ("nextrenewal", TS)),
    "cancellation": _struct(("id", L), ("customersubscriptionid", L), ("createdat", TS),
                            ("usertype", S)),
    "pause_log": _struct(("customersubscriptionid", L), ("createdat", TS)),
    "catalog_plan": _struct(("id", I), ("title", S)),
    "subscription_log": _struct(("id", L), ("customersubscriptionid", L), ("status", S), ("planid", I),
                                ("orderid", L), ("createdat", TS)),
}

# Tables that are exported whole each time; the subscription log only grows,
# and operators.history brings its own store up to date.
TABLE_NAMES: tuple[str, ...] = tuple(name for name in SCHEMAS if name != "subscription_log")

# Columns that must be present for a row to be usable: the first column
# (the row's own key), the reference a child row cannot live without, and
# createdat where the table has one.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "shopper": ("id", "createdat"),
    "shop_order": ("id", "createdat"),
    "order_customer": ("orderid",),
    "charge": ("id", "orderid", "createdat"),
    "order_variant": ("id",),
    "credit_log": ("id", "customerid", "createdat"),
    "subscription": ("id", "customerid", "createdat"),
    "cancellation": ("id", "customersubscriptionid", "createdat"),
    "pause_log": ("customersubscriptionid", "createdat"),
    "catalog_plan": ("id",),
}
