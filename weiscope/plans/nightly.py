"""The nightly run: add newly landed lines to the tables and renew all standing reports."""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weiscope.plans import activity, blocks, forks, rankings, scams
from weiscope.schemas import SCAMS, TABLES

# Each report by name, made from the merged tables, and the columns that name its rows.
REPORTS: dict[str, tuple[Callable[[dict[str, DataFrame]], DataFrame], list[str]]] = {
    "monthly_transaction_count": (lambda t: activity.monthly_transaction_count(t["transactions"]), ["month"]),
    "monthly_average_value": (lambda t: activity.monthly_average_value(t["transactions"]), ["month"]),
    "top_contracts": (lambda t: rankings.top_contracts(t["transactions"], t["contracts"]), ["address"]),
    "top_contracts_joined": (lambda t: rankings.top_contracts_joined(t["transactions"], t["contracts"]), ["address"]),
    "top_miners": (lambda t: blocks.top_miners(t["blocks"]), ["miner"]),
    "monthly_average_gas_price": (lambda t: activity.monthly_average_gas_price(t["transactions"]), ["month"]),
    "monthly_contract_block_stats": (lambda t: blocks.monthly_contract_block_stats(t["blocks"], t["contracts"]), ["month"]),
    "contract_monthly_difficulty": (
        lambda t: blocks.contract_monthly_difficulty(
            t["transactions"], t["blocks"], rankings.top_contracts(t["transactions"], t["contracts"], k=3).select("address")
        ),
        ["address", "month"],
    ),
    "scam_totals_by_category": (lambda t: scams.scam_totals_by_category(t["transactions"], t["scams"]), ["category"]),
    "scam_totals_by_status": (lambda t: scams.scam_totals_by_status(t["transactions"], t["scams"]), ["category", "status"]),
    "fork_daily_gas_price": (lambda t: forks.fork_daily_gas_price(t["transactions"]), ["fork_name", "day"]),
}


def with_new_rows(table: DataFrame, new: DataFrame, name: str) -> DataFrame:
    """A ledger table with newly landed rows added; columns these lack are null."""
    fields = SCAMS.fields if name == "scams" else TABLES[name].fields
    return table.select(*[f.name for f in fields]).unionByName(
        new.select(*[(F.col(f.name) if f.name in new.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in fields])
    )


def write_reports(tables: dict[str, DataFrame], save: Callable[[DataFrame, str], DataFrame]) -> dict[str, DataFrame]:
    """Compute every report and pass it to `save`, which returns it as stored."""
    return {name: save(make(tables), name) for name, (make, _) in REPORTS.items()}


def all_measures(reports: dict[str, DataFrame]) -> DataFrame:
    """All reports as one table: `report`, `item` (its key values joined by '|'), `measure` and
    `value` as a double."""

    def unpivoted(name: str, report: DataFrame) -> DataFrame:
        keys = REPORTS[name][1]
        item = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
        measures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in report.columns if c not in keys]
        return report.select(F.lit(name).alias("report"), item.alias("item"), F.explode(F.array(*measures)).alias("m")).select("report", "item", "m.*")

    return functools.reduce(DataFrame.unionByName, [unpivoted(name, report) for name, report in reports.items()])
