"""Structured Streaming versions of the incremental jobs.

Sources are folders of Parquet files that keep receiving new files.  Progress
lives in a checkpoint folder; results go either to Spark's file sink (exactly
once through its commit log) or to a table written per micro-batch into its own
`_batch=<id>` partition with dynamic partition overwrite, so a micro-batch that
is replayed after a failure replaces exactly what its earlier attempt wrote.
"""

from weiscope.streaming.jobs import (
    read_daily_gas_price_watermark,
    read_line_ingest,
    read_monthly_transaction_count,
    read_recipient_totals,
    read_scam_transfers,
    read_transactions_with_miner,
    start_daily_gas_price_watermark,
    start_line_ingest,
    start_monthly_transaction_count,
    start_recipient_totals,
    start_scam_transfers,
    start_transactions_with_miner,
)

__all__ = [
    "read_daily_gas_price_watermark",
    "read_line_ingest",
    "read_monthly_transaction_count",
    "read_recipient_totals",
    "read_scam_transfers",
    "read_transactions_with_miner",
    "start_daily_gas_price_watermark",
    "start_line_ingest",
    "start_monthly_transaction_count",
    "start_recipient_totals",
    "start_scam_transfers",
    "start_transactions_with_miner",
]
