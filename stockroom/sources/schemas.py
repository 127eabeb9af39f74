"""Declared schemas of the ERP extracts.

Schemas are declared instead of inferred so that codes keep their leading
zeros, money stays exact (``decimal(18,4)``) until it is reported, and a
changed extract fails loudly on read.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
QUANTITY = T.DecimalType(18, 3)
S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SALES_ORDERS = _struct(
    ("order_id", T.LongType()),
    ("sold_at", T.TimestampNTZType()),
    ("status", S),
    ("seller", S),
    ("final_amount", MONEY),
    ("gross_amount", MONEY),
    ("discount", MONEY),
    ("surcharge", MONEY),
    ("shipped_qty", QUANTITY),
    ("item_count", QUANTITY),
)

CASH_MOVEMENTS = _struct(
    ("till_entry_id", T.LongType()),
    ("moved_at", T.TimestampNTZType()),
    ("document", S),
    ("on_account_amount", MONEY),
)

LEDGER = _struct(
    ("seq", T.LongType()),
    ("store", S),
    ("product_code", S),
    ("variant_code", S),
    ("description", S),
    ("qty_in", QUANTITY),
    ("qty_out", QUANTITY),
    ("color", S),
    ("size", S),
    ("history", S),
    ("user_name", S),
    ("movement_date", T.DateType()),
    ("movement_time", S),
    ("order_no", S),
)

PRODUCTS = _struct(
    ("product_id", T.LongType()),
    ("product_code", S),
    ("name", S),
    ("unit", S),
    ("cost", MONEY),
    ("price", MONEY),
    ("stock_value", MONEY),
    ("registered_on", T.DateType()),
    ("group_code", S),
    ("brand_code", S),
    ("subgroup_code", S),
)

PRODUCT_NAME_BYTES = _struct(("product_id", T.LongType()), ("name_raw", T.BinaryType()))

PRODUCT_GROUPS = _struct(("group_code", S), ("group_name", S))
BRANDS = _struct(("brand_code", S), ("brand_name", S))
PRODUCT_SUBGROUPS = _struct(("subgroup_code", S), ("subgroup_name", S))

TABLES: dict[str, T.StructType] = {
    "sales_orders": SALES_ORDERS,
    "cash_movements": CASH_MOVEMENTS,
    "ledger": LEDGER,
    "products": PRODUCTS,
    "product_name_bytes": PRODUCT_NAME_BYTES,
    "product_groups": PRODUCT_GROUPS,
    "brands": BRANDS,
    "product_subgroups": PRODUCT_SUBGROUPS,
}

STORE_TRANSFERS = _struct(
    ("booking_id", T.LongType()),
    ("transfer_no", T.LongType()),
    ("booked_at", T.TimestampNTZType()),
    ("store", S),
    ("other_store", S),
    ("direction", S),
    ("product_code", S),
    ("variant_code", S),
    ("qty", QUANTITY),
)

PICKUP_HANDOVERS = _struct(("handover_id", T.LongType()), ("order_no", S), ("store", S), ("handed_at", T.TimestampNTZType()))

# Logs that the stores keep beside the ERP; snapshots and manifests leave them out.
STORE_LOGS: dict[str, T.StructType] = {"store_transfers": STORE_TRANSFERS, "pickup_handovers": PICKUP_HANDOVERS}

# Row caps under which a lookup may be broadcast to every executor.  The
# three code lookups are fixed-size; anything that grows with the data is
# left to the optimizer's size statistics and AQE.
LOOKUP_BROADCAST_MAX_ROWS = 100_000
