"""Schemas shared by the ledger, the reports and the tests."""

from pyspark.sql import types as T

# One row per table per run; see ``ferry.sinks.ledger``.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("first_day", T.DateType()),
        T.StructField("last_day", T.DateType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)

LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

# Load modes and outcomes written to the ledger.
MODE_INITIAL = "initial"
MODE_INCREMENTAL = "incremental"
MODE_SKIP = "skip"

STATUS_LOADED = "loaded"
STATUS_ALREADY_LOADED = "already_loaded"
STATUS_MISSING_SOURCE = "missing_source"
STATUS_SOURCE_ERROR = "source_error"
STATUS_CREATE_FAILED = "create_failed"
STATUS_LOAD_FAILED = "load_failed"

FAILURE_STATUSES = (STATUS_LOAD_FAILED, STATUS_CREATE_FAILED, STATUS_SOURCE_ERROR)

# Columns of the order table as the old loader staged them, in field order.
ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_no", T.StringType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("shop_id", T.IntegerType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("pay_status", T.ByteType()),
        T.StructField("order_state", T.StringType()),
        T.StructField("remark", T.StringType()),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("ctime", T.TimestampNTZType()),
        T.StructField("mtime", T.TimestampNTZType()),
    ]
)
ORDER_COLUMNS = [f.name for f in ORDER_SCHEMA.fields]
