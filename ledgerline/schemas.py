"""Column lists and schemas of the order ledger tables."""

from __future__ import annotations

from pyspark.sql import types as T

ORDER_KEY = "partner_order_id"

# The 23 columns of the order table, in insert order.
ORDER_COLUMNS = [
    "partner_order_id",
    "transaction_id",
    "status",
    "customer_code",
    "aboutorder_info1",
    "aboutorder_info2",
    "aboutorder_info3",
    "aboutorder_info4",
    "aboutorder_info5",
    "document_url",
    "aboutorder_info6",
    "aboutorder_info7",
    "partner_id",
    "aboutpartner_info1",
    "aboutpartner_info2",
    "aboutpartner_info3",
    "payment_method_id",
    "aboutpayment_info1",
    "aboutpayment_info2",
    "created_at",
    "updated_at",
    "payment_amount",
    "responsible_user_username",
]

ORDER_VALUE_COLUMNS = [c for c in ORDER_COLUMNS if c != ORDER_KEY]

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

_ORDER_TYPES = {
    "status": T.IntegerType(),
    "created_at": T.TimestampNTZType(),
    "updated_at": T.TimestampNTZType(),
    "payment_amount": MONEY,
}

ORDER_SCHEMA = T.StructType(
    [
        T.StructField(c, _ORDER_TYPES.get(c, T.StringType()), c != ORDER_KEY)
        for c in ORDER_COLUMNS
    ]
)

CUSTOMER_COLUMNS = [
    "customer_code",
    "completed_orders",
    "total_orders",
    "lastcompleted_order",
    "last_order",
    "minamount",
    "maxamount",
    "avgamount",
]

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_code", T.StringType()),
        T.StructField("completed_orders", T.LongType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("lastcompleted_order", T.TimestampNTZType()),
        T.StructField("last_order", T.TimestampNTZType()),
        T.StructField("minamount", MONEY),
        T.StructField("maxamount", MONEY),
        T.StructField("avgamount", T.DoubleType()),
    ]
)

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType(), False),
        T.StructField("request_id", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.IntegerType(), False),
        T.StructField("filter", T.MapType(T.StringType(), T.StringType())),
        T.StructField("sort", T.MapType(T.StringType(), T.BooleanType())),
        T.StructField(
            "limit",
            T.StructType(
                [
                    T.StructField("last_id", T.LongType()),
                    T.StructField("max_results", T.IntegerType()),
                    T.StructField("descending", T.BooleanType()),
                ]
            ),
        ),
    ]
)

LEDGER_COLUMNS = [
    "partner_order_id",
    "transaction_id",
    "customer_code",
    "receipt_path",
    "added_at",
    "md5_hash",
]

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("partner_order_id", T.StringType(), False),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_code", T.StringType()),
        T.StructField("receipt_path", T.StringType()),
        T.StructField("added_at", T.TimestampNTZType()),
        T.StructField("md5_hash", T.StringType()),
    ]
)

WORK_COLUMNS = ["partner_order_id", "transaction_id", "customer_code", "document_url"]

FAILURE_SCHEMA = T.StructType([T.StructField("partner_order_id", T.StringType(), False)])

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("document_url", T.StringType(), False),
        T.StructField("attempt", T.IntegerType(), False),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)

DELETE_SCHEMA = T.StructType(
    [
        T.StructField("partner_order_id", T.StringType(), False),
        T.StructField("deleted_at", T.TimestampNTZType()),
    ]
)
