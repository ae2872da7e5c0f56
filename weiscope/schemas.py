"""Explicit schemas of the ledger tables and of the typed ingest outputs.

Amounts (value, difficulty) exceed 64 bits and are DECIMAL(38,0); every other
number is a long.  Times are epoch seconds.
"""

from pyspark.sql import types as T

WEI = T.DecimalType(38, 0)

TRANSACTIONS = T.StructType(
    [
        T.StructField("block_number", T.LongType()),
        T.StructField("from_address", T.StringType()),
        T.StructField("to_address", T.StringType()),
        T.StructField("value", WEI),
        T.StructField("gas", T.LongType()),
        T.StructField("gas_price", T.LongType()),
        T.StructField("block_timestamp", T.LongType()),
    ]
)

BLOCKS = T.StructType(
    [
        T.StructField("block_number", T.LongType()),
        T.StructField("hash", T.StringType()),
        T.StructField("miner", T.StringType()),
        T.StructField("difficulty", WEI),
        T.StructField("size", T.LongType()),
        T.StructField("gas_limit", T.LongType()),
        T.StructField("gas_used", T.LongType()),
        T.StructField("block_timestamp", T.LongType()),
        T.StructField("transaction_count", T.LongType()),
    ]
)

CONTRACTS = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("is_erc20", T.BooleanType()),
        T.StructField("is_erc721", T.BooleanType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("block_timestamp", T.LongType()),
    ]
)

SCAMS = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("report_id", T.LongType()),
    ]
)

EXPORT_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

RECEIPTS = T.StructType(
    [
        T.StructField("block_number", T.LongType()),
        T.StructField("transaction_index", T.LongType()),
        T.StructField("from_address", T.StringType()),
        T.StructField("contract_address", T.StringType()),
        T.StructField("gas_used", T.LongType()),
        T.StructField("gas_price", T.LongType()),
    ]
)

SCAM_REPORTS = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("reported_at", T.LongType()),
    ]
)

TABLES = {
    "receipts": RECEIPTS,
    "scam_reports": SCAM_REPORTS,
    "transactions": TRANSACTIONS,
    "blocks": BLOCKS,
    "contracts": CONTRACTS,
    "scams": SCAMS,
    "export_lines": EXPORT_LINES,
}

# Raw export layouts: the field order of each comma-separated file kind, and the
# typed column each field becomes.  The first name is what a header line starts with.
LINE_LAYOUTS = {
    "transactions": (
        ("block_number", "block_number", T.LongType()),
        ("from_address", "from_address", T.StringType()),
        ("to_address", "to_address", T.StringType()),
        ("value", "value", WEI),
        ("gas", "gas", T.LongType()),
        ("gas_price", "gas_price", T.LongType()),
        ("block_timestamp", "block_timestamp", T.LongType()),
    ),
    "blocks": (
        ("number", "block_number", T.LongType()),
        ("hash", "hash", T.StringType()),
        ("miner", "miner", T.StringType()),
        ("difficulty", "difficulty", WEI),
        ("size", "size", T.LongType()),
        ("gas_limit", "gas_limit", T.LongType()),
        ("gas_used", "gas_used", T.LongType()),
        ("timestamp", "block_timestamp", T.LongType()),
        ("transaction_count", "transaction_count", T.LongType()),
    ),
    "contracts": (
        ("address", "address", T.StringType()),
        ("is_erc20", "is_erc20", T.BooleanType()),
        ("is_erc721", "is_erc721", T.BooleanType()),
        ("block_number", "block_number", T.LongType()),
        ("block_timestamp", "block_timestamp", T.LongType()),
    ),
}

QUARANTINE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
