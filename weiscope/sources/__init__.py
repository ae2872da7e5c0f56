"""Readers of the ledger tables and raw exports, and writers of result tables."""

from weiscope.sources.tables import read_table, table_path
from weiscope.sources.writers import (
    RESULTS_DIR_CONF,
    new_result_path,
    results_root,
    save_result,
    write_result,
)

__all__ = [
    "RESULTS_DIR_CONF",
    "new_result_path",
    "read_table",
    "results_root",
    "save_result",
    "table_path",
    "write_result",
]
