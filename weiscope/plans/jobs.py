"""Runnable jobs: each reads the stored tables under `tables_dir`, runs one
analysis and returns its result as a DataFrame.

Jobs whose output is a lasting table (result tables, validation reports,
rewritten tables) write it under the results root (see `weiscope.sources.writers`)
and return the table as read back.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weiscope import streaming
from weiscope.plans import accounts, activity, approx, blocks, forks, gas, graphs, maintenance, models, nightly, rankings, refresh, scams
from weiscope.sources import export_lines, new_result_path, read_table, save_result, table_path
from weiscope.streaming.io import new_checkpoint_path


def _tx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "transactions")


# --- activity over time -------------------------------------------------------


def monthly_transaction_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per UTC month, written as a result table."""
    return save_result(activity.monthly_transaction_count(_tx(spark, tables_dir)), "monthly_transaction_count")


def monthly_average_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean value per transaction and UTC month (zero values included), written as a result table."""
    return save_result(activity.monthly_average_value(_tx(spark, tables_dir)), "monthly_average_value")


def monthly_total_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact value moved and number of valued transactions per UTC month."""
    return activity.monthly_total_value(_tx(spark, tables_dir))


def monthly_average_gas_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean gas price per UTC month, written as a result table."""
    return save_result(activity.monthly_average_gas_price(_tx(spark, tables_dir)), "monthly_average_gas_price")


def monthly_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean value and mean gas price per UTC month in one pass, written as a result table."""
    return save_result(activity.monthly_overview(_tx(spark, tables_dir)), "monthly_overview")


def daily_transaction_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per UTC day."""
    return activity.daily_transaction_count(_tx(spark, tables_dir))


def daily_average_gas_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floored mean gas price and row count for every UTC day with prices."""
    return activity.daily_average_gas_price(_tx(spark, tables_dir))


def monthly_gas_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of gas price per UTC month."""
    return activity.monthly_gas_price_quantiles(_tx(spark, tables_dir))


def monthly_active_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct senders and recipients per UTC month."""
    return activity.monthly_active_addresses(_tx(spark, tables_dir))


def address_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last activity and transactions sent and received, per address."""
    return activity.address_activity_span(_tx(spark, tables_dir))


def monthly_new_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses seen for the first time, per UTC month."""
    return activity.monthly_new_addresses(_tx(spark, tables_dir))


# --- rankings and contracts ------------------------------------------------------


def _contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "contracts")


def _blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "blocks")


def _scams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scams")


def recipient_value_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and exact value received per recipient, written as a table keyed by recipient."""
    return save_result(rankings.recipient_value_totals(_tx(spark, tables_dir)), "recipient_value_totals")


def top_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten recipients of any kind that received the most value."""
    return rankings.top_recipients(_tx(spark, tables_dir))


def top_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten senders that sent the most value."""
    return rankings.top_senders(_tx(spark, tables_dir))


def top_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten contracts that received the most value (unpaid ones score 0), written as a result table."""
    ranked = rankings.top_contracts(_tx(spark, tables_dir), _contracts(spark, tables_dir))
    return save_result(ranked, "top_contracts", sort_by=[F.desc("total_value"), "address"])


def top_contracts_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contract ranking by inner join of recipient totals with contract rows, written as a result table."""
    ranked = rankings.top_contracts_joined(_tx(spark, tables_dir), _contracts(spark, tables_dir))
    return save_result(ranked, "top_contracts_joined")


def top_contracts_by_tx_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten contracts that received the most transactions."""
    return rankings.top_contracts_by_tx_count(_tx(spark, tables_dir), _contracts(spark, tables_dir))


def unpaid_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts that never received a transaction, with their first listed block."""
    return rankings.unpaid_contracts(_tx(spark, tables_dir), _contracts(spark, tables_dir))


def top_contracts_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three contracts that received the most value in each UTC month."""
    return rankings.top_contracts_by_month(_tx(spark, tables_dir), _contracts(spark, tables_dir))


def token_contract_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly traffic, senders and tokens for transfers to fungible-token contracts."""
    return rankings.token_contract_monthly_activity(_tx(spark, tables_dir), _contracts(spark, tables_dir))


def contract_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per contract address with its first block and listings, written as a table."""
    return save_result(rankings.contract_registry(_contracts(spark, tables_dir)), "contract_registry")


def monthly_contract_creations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New contracts per UTC month of their earliest listing."""
    return rankings.monthly_contract_creations(_contracts(spark, tables_dir))


# --- blocks and miners -------------------------------------------------------------


def top_miners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten miners credited with the most block bytes, written as a result table."""
    return save_result(blocks.top_miners(_blocks(spark, tables_dir)), "top_miners")


def miner_block_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten miners credited with the most blocks."""
    return blocks.miner_block_counts(_blocks(spark, tables_dir))


def miner_monthly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading miner of each UTC month and its share of the month's blocks."""
    return blocks.miner_monthly_share(_blocks(spark, tables_dir))


def monthly_block_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks and floored mean difficulty and gas used per UTC month."""
    return blocks.monthly_block_stats(_blocks(spark, tables_dir))


def monthly_gas_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gas used as a fraction of the gas limit per UTC month."""
    return blocks.monthly_gas_utilization(_blocks(spark, tables_dir))


def monthly_contract_block_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floored mean difficulty and gas used of blocks, weighted by contracts created in them, per
    UTC month; written sorted by month."""
    stats = blocks.monthly_contract_block_stats(_blocks(spark, tables_dir), _contracts(spark, tables_dir))
    return save_result(stats, "monthly_contract_block_stats", sort_by=["month"])


def contract_monthly_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Difficulty totals for the three contracts that received the most value,
    written with one output folder per address."""
    tx, contracts = _tx(spark, tables_dir), _contracts(spark, tables_dir)
    chosen = rankings.top_contracts(tx, contracts, k=3).select("address")
    totals = blocks.contract_monthly_difficulty(tx, _blocks(spark, tables_dir), chosen)
    return save_result(totals, "contract_monthly_difficulty", partition_by=["address"])


def block_tx_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks whose recorded transaction count differs from the exported transactions, written as a
    validation report."""
    report = blocks.block_tx_count_reconciliation(_blocks(spark, tables_dir), _tx(spark, tables_dir))
    return save_result(report, "block_tx_count_reconciliation")


def orphan_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block numbers referenced by transactions but missing from the blocks, written as a validation report."""
    report = blocks.orphan_transactions(_tx(spark, tables_dir), _blocks(spark, tables_dir))
    return save_result(report, "orphan_transactions")


def block_interval_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean seconds between consecutive exported blocks per UTC month."""
    return blocks.block_interval_stats(_blocks(spark, tables_dir))


def fork_daily_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floored daily mean block difficulty in the windows around the default forks."""
    return blocks.fork_daily_difficulty(_blocks(spark, tables_dir))


# --- scams ----------------------------------------------------------------------------


def scam_totals_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-category totals; the per-category-and-status totals are written from the same matches."""
    by_status = save_result(
        scams.scam_totals_by_status(_tx(spark, tables_dir), _scams(spark, tables_dir)),
        "scam_totals_by_status",
        sort_by=["category", "status"],
    )
    by_category = by_status.groupBy("category").agg(
        F.sum("total_gas").alias("total_gas"), F.sum("total_value").alias("total_value")
    )
    return save_result(by_category, "scam_totals_by_category")


def scam_totals_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gas and exact value of non-zero transfers to scam addresses per category and status, written sorted."""
    totals = scams.scam_totals_by_status(_tx(spark, tables_dir), _scams(spark, tables_dir))
    return save_result(totals, "scam_totals_by_status", sort_by=["category", "status"])


def scam_monthly_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches and exact value of non-zero transfers to scam addresses per UTC month and category."""
    return scams.scam_monthly_value(_tx(spark, tables_dir), _scams(spark, tables_dir))


def scam_top_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten scam addresses that received the most non-zero value."""
    return scams.scam_top_addresses(_tx(spark, tables_dir), _scams(spark, tables_dir))


def scam_sender_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct senders of non-zero value to scam addresses, per category."""
    return scams.scam_sender_counts(_tx(spark, tables_dir), _scams(spark, tables_dir))


# --- forks ------------------------------------------------------------------------------


def fork_daily_gas_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floored daily mean gas price in the windows around the default forks, written sorted by fork and day."""
    daily = forks.fork_daily_gas_price(_tx(spark, tables_dir))
    return save_result(daily, "fork_daily_gas_price", sort_by=["fork_name", "day"])


def fork_daily_gas_price_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fork gas-price job with windows bounded by midnights one hour east of UTC."""
    return forks.fork_daily_gas_price(_tx(spark, tables_dir), window_tz="+01:00")


def fork_daily_tx_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per UTC day in the windows around the default forks."""
    return forks.fork_daily_tx_count(_tx(spark, tables_dir))


def fork_before_after_gas_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean gas price in the week before and the week after each default fork."""
    return forks.fork_before_after_gas_price(_tx(spark, tables_dir))


# --- raw export lines ---------------------------------------------------------------


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_lines")


def _ingest(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """Parse one export kind; write the typed table and the quarantine in one
    pass (see `export_lines.write_ingested`); return the typed table."""
    typed, _ = export_lines.write_ingested(_lines(spark, tables_dir), kind, new_result_path(spark, f"ingested_{kind}"))
    return typed


def ingest_transaction_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transactions parsed from raw export lines; rejected lines go to a quarantine table."""
    return _ingest(spark, tables_dir, "transactions")


def ingest_block_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed blocks parsed from raw export lines; rejected lines go to a quarantine table."""
    return _ingest(spark, tables_dir, "blocks")


def ingest_contract_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed contracts parsed from raw export lines; rejected lines go to a quarantine table."""
    return _ingest(spark, tables_dir, "contracts")


def ingest_scam_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scam list parsed from quoted CSV lines, written as a small lookup table."""
    return save_result(export_lines.parse_scam_lines(_lines(spark, tables_dir)), "scam_list")


def route_mixed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field count of every raw line and the table it routes to by that count."""
    return export_lines.route_mixed_lines(_lines(spark, tables_dir))


def line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw transaction, block and contract lines refused by the typed ingest, with the reason."""
    return export_lines.line_rejects(_lines(spark, tables_dir))


def ingest_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: lines read, accepted, rejected by reason and accepted with unparseable numbers."""
    return export_lines.ingest_quality_report(_lines(spark, tables_dir))


def top_contracts_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contract ranking computed end to end from raw lines routed by field count, written as a
    result table."""
    ranked = export_lines.contract_ranking_from_lines(_lines(spark, tables_dir))
    return save_result(ranked, "top_contracts_from_lines", sort_by=[F.desc("total_value"), "address"])


# --- table maintenance ----------------------------------------------------------------


def transactions_by_month_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transactions rewritten as a month-partitioned Parquet table, returned as read back."""
    path = new_result_path(spark, "transactions_by_month")
    return maintenance.write_transactions_by_month(_tx(spark, tables_dir), path)


def dedup_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transactions with rows delivered twice removed, written as a table."""
    return save_result(maintenance.dedup_transactions(_tx(spark, tables_dir)), "transactions_deduplicated")


def blocks_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create this run's blocks table from the blocks export, then merge the newly
    landed block lines into it in place."""
    path = new_result_path(spark, "blocks")
    maintenance.create_blocks_table(_blocks(spark, tables_dir), path)
    lines = _lines(spark, tables_dir)
    classified = export_lines.classify_lines(lines, "blocks")
    updates = classified.where(F.col("_status") == "accepted").select(
        "path", "line_no", "landed_at", *export_lines.typed_columns("blocks")
    )
    maintenance.merge_blocks_into_table(spark, path, updates)
    return maintenance.read_blocks_table(spark, path).drop("height_range")


# --- graphs and approximations -----------------------------------------------------------


def scam_fund_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses reachable from scam addresses within three transfer hops, with the fewest hops."""
    return graphs.scam_fund_reach(_tx(spark, tables_dir), _scams(spark, tables_dir))


def address_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address with the smallest address of its transfer-connected cluster."""
    return graphs.address_components(_tx(spark, tables_dir))


def approx_monthly_active_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct senders per UTC month (within a few percent)."""
    return approx.approx_monthly_active_senders(_tx(spark, tables_dir))


def approx_gas_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of gas price per UTC month."""
    return approx.approx_gas_price_quantiles(_tx(spark, tables_dir))


def approx_heavy_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipients taking at least one percent of all transactions, with their counts."""
    return approx.approx_heavy_recipients(_tx(spark, tables_dir))


# --- streaming ------------------------------------------------------------------------------
# Each job streams the stored table folder from a fresh checkpoint until all files
# present are consumed, then returns the result table.


def _stream_source(spark: SparkSession, tables_dir: str, table: str) -> tuple[str, str | None]:
    """Folder and file-name filter to stream one table from: the table's own
    folder when it is a directory of part files, else the tables folder filtered
    to the table's single file."""
    path = table_path(tables_dir, table)
    stored = spark._jvm.org.apache.hadoop.fs.Path(path)
    if stored.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(stored).isDirectory():
        return path, None
    return tables_dir, os.path.basename(path)


def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    return new_result_path(spark, name), new_checkpoint_path(spark, name)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_monthly_transaction_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly transaction counts kept by a restartable stream over the transactions."""
    output, checkpoint = _stream_paths(spark, "stream_monthly_transaction_count")
    source, glob = _stream_source(spark, tables_dir, "transactions")
    _run(streaming.start_monthly_transaction_count(spark, source, output, checkpoint, glob))
    return streaming.read_monthly_transaction_count(spark, output)


def stream_recipient_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-recipient running totals kept by a restartable stream over the transactions."""
    output, checkpoint = _stream_paths(spark, "stream_recipient_totals")
    source, glob = _stream_source(spark, tables_dir, "transactions")
    _run(streaming.start_recipient_totals(spark, source, output, checkpoint, glob))
    return streaming.read_recipient_totals(spark, output)


def stream_scam_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for non-zero transfers to scam addresses, appended exactly once by a stream."""
    output, checkpoint = _stream_paths(spark, "stream_scam_transfers")
    source, glob = _stream_source(spark, tables_dir, "transactions")
    query = streaming.start_scam_transfers(spark, source, _scams(spark, tables_dir), output, checkpoint, glob)
    _run(query)
    return streaming.read_scam_transfers(spark, output)


def stream_line_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction lines parsed by a restartable stream into the typed table and the quarantine."""
    typed, checkpoint = _stream_paths(spark, "stream_line_ingest")
    quarantine = new_result_path(spark, "stream_line_quarantine")
    source, glob = _stream_source(spark, tables_dir, "export_lines")
    _run(streaming.start_line_ingest(spark, source, typed, quarantine, checkpoint, glob))
    return streaming.read_line_ingest(spark, typed)


def stream_daily_gas_price_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily floored mean gas price from a stream that closes days after one day of lateness."""
    output, checkpoint = _stream_paths(spark, "stream_daily_gas_price_watermark")
    source, glob = _stream_source(spark, tables_dir, "transactions")
    _run(streaming.start_daily_gas_price_watermark(spark, source, output, checkpoint, file_glob=glob))
    return streaming.read_daily_gas_price_watermark(spark, output)


# --- models ---------------------------------------------------------------------------------


def scam_address_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scam-likelihood score for every address from its behaviour, trained on the
    scam list; writes the scores and a one-row table of held-out metrics."""
    scored = save_result(
        models.scam_address_classifier(_tx(spark, tables_dir), _scams(spark, tables_dir)), "scam_address_scores"
    )
    counts = scored.where(F.col("split") == "test").agg(
        F.count(F.lit(1)).alias("test_addresses"), F.sum("is_scam").alias("test_scams")
    )
    has_both_classes = counts.first()
    auc = (
        models.held_out_auc(scored)
        if has_both_classes["test_scams"] and has_both_classes["test_scams"] < has_both_classes["test_addresses"]
        else None
    )
    save_result(counts.withColumn("held_out_auc", F.lit(auc).cast("double")), "scam_address_classifier_metrics")
    return scored


def gas_price_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of the daily mean gas price for the 30 days after the data ends."""
    return models.gas_price_forecast(_tx(spark, tables_dir))


# --- further ledger questions -----------------------------------------------------------------


def monthly_fee_ceiling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact sum of gas allowance times gas price per UTC month."""
    return activity.monthly_fee_ceiling(_tx(spark, tables_dir))


def miner_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC month: blocks, miners, top-five share and Herfindahl index of miner shares."""
    return blocks.miner_concentration(_blocks(spark, tables_dir))


def contract_first_payment_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC month of creation: contracts, how many were paid, and the delay until their first payment."""
    return rankings.contract_first_payment_delay(_tx(spark, tables_dir), _contracts(spark, tables_dir))


def address_role_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC month: active addresses that only sent, only received, or both."""
    return activity.address_role_mix(_tx(spark, tables_dir))


def contract_value_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contract: value received, value sent on, and the share it retained."""
    return rankings.contract_value_retention(_tx(spark, tables_dir), _contracts(spark, tables_dir))


def miner_gas_limit_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC month and miner: blocks, gas-limit raises and cuts against the previous block, mean change."""
    return blocks.miner_gas_limit_votes(_blocks(spark, tables_dir))


def dormant_address_revival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC month: addresses active again after 180 or more quiet days, and their quiet spells."""
    return activity.dormant_address_revival(_tx(spark, tables_dir))


def hourly_gas_price_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and mean gas price per UTC hour of the day."""
    return activity.hourly_gas_price_profile(_tx(spark, tables_dir))


def monthly_value_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC month, transfers by value band: zero, <0.01, <1, <100 and >=100 ether."""
    return activity.monthly_value_bands(_tx(spark, tables_dir))


def miner_fee_ceiling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per miner: blocks, their transactions, and the exact gas allowance times gas price offered in them."""
    return blocks.miner_fee_ceiling(_blocks(spark, tables_dir), _tx(spark, tables_dir))


def top_contracts_by_unique_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten contracts paid by the most distinct senders."""
    return rankings.top_contracts_by_unique_senders(_tx(spark, tables_dir), _contracts(spark, tables_dir))


def gas_price_by_block_fullness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks, transactions and floored mean gas price per 10-point band of block fullness."""
    return blocks.gas_price_by_block_fullness(_blocks(spark, tables_dir), _tx(spark, tables_dir))


def scam_victim_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Senders of non-zero value to scam addresses, by how many scam categories they paid."""
    return scams.scam_victim_category_counts(_tx(spark, tables_dir), _scams(spark, tables_dir))


def monthly_contract_traffic_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC month: transactions, those to listed contracts, and their share."""
    return rankings.monthly_contract_traffic_share(_tx(spark, tables_dir), _contracts(spark, tables_dir))


def _receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "receipts")


def monthly_fees_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gas really used and fees really paid per UTC month."""
    return accounts.monthly_fees_paid(_receipts(spark, tables_dir), _blocks(spark, tables_dir))


def address_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value received and sent, fees paid and earned, and the net change of every address, written
    as a table keyed by address."""
    balances = accounts.address_balances(_tx(spark, tables_dir), _receipts(spark, tables_dir), _blocks(spark, tables_dir))
    return save_result(balances, "address_balances")


def contract_creator_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creator of contracts: how many, and the transactions and value they later received."""
    return accounts.contract_creator_activity(_receipts(spark, tables_dir), _tx(spark, tables_dir))


def sender_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Senders still active in each month after the one they first sent in."""
    return accounts.sender_retention(_tx(spark, tables_dir))


def two_way_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of addresses that send value back and forth."""
    return accounts.two_way_transfers(_tx(spark, tables_dir))


def scam_first_seen_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from each scam address's first incoming transfer to the report that listed it."""
    reports = read_table(spark, tables_dir, "scam_reports")
    return scams.scam_first_seen_lag(_tx(spark, tables_dir), _scams(spark, tables_dir), reports)


def monthly_scam_value_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC month: non-zero transfers and value, those to scam addresses, and the scam share of value."""
    return scams.monthly_scam_value_share(_tx(spark, tables_dir), _scams(spark, tables_dir))


def _accepted_rows(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """The landed lines of one kind as typed rows, with the file they are from.

    Refused lines are written to a quarantine table with their reason."""
    lines = _lines(spark, tables_dir)
    if kind == "scams":
        listed, refused = export_lines.ingest_scam_list(lines.where(F.col("path").startswith(export_lines.folder_prefix(kind))))
        save_result(refused, "refused_scams")
        return listed
    return export_lines.write_ingested(lines, kind, new_result_path(spark, f"ingested_{kind}"))[0]


def monthly_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly overview, stored for the transactions and then brought up to date with the
    newly landed transaction files; other months are not touched."""
    path = new_result_path(spark, "monthly_overview_sums")
    refresh.create_monthly_overview(_tx(spark, tables_dir), path)
    refresh.apply_files(_accepted_rows(spark, tables_dir, "transactions").withColumnRenamed("path", "file"), path)
    return refresh.read_monthly_overview(spark, path)


def ledger_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly run: merge the newly landed lines into the tables, write all eleven standing
    reports as tables and return them as one."""
    tables = {
        name: nightly.with_new_rows(read_table(spark, tables_dir, name), _accepted_rows(spark, tables_dir, name), name)
        for name in ("transactions", "contracts", "scams")
    }
    return nightly.all_measures(nightly.write_reports(tables | {"blocks": blocks_upsert(spark, tables_dir)}, save_result))


def address_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What came in and went out of every address in each block, and its balance afterwards,
    written as a table keyed by address and block."""
    tables = (_tx(spark, tables_dir), _receipts(spark, tables_dir), _blocks(spark, tables_dir))
    return save_result(accounts.address_statements(*tables), "address_statements")


def sender_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of sending without a pause of 30 minutes, per sender."""
    return accounts.sender_sessions(_tx(spark, tables_dir))


def address_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The importance of every address in the network of transfers."""
    return graphs.address_pagerank(_tx(spark, tables_dir))


def address_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The community of every address: those that deal mostly among themselves."""
    return graphs.address_communities(_tx(spark, tables_dir))


def scam_fund_reach_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where money from scam addresses can have gone in order of time, and when it arrived first."""
    return graphs.scam_fund_reach_in_time(_tx(spark, tables_dir), _scams(spark, tables_dir))


def scam_money_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of the money each address received that came from scams within three transfers."""
    return graphs.scam_money_share(_tx(spark, tables_dir), _scams(spark, tables_dir))


def gas_price_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gas prices that were enough for 35, 60 and 90 % of the 200 blocks before each block."""
    return gas.gas_price_advice(_tx(spark, tables_dir))


def contract_gas_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gas used and fees paid by the transactions sent to each contract."""
    return gas.contract_gas_consumption(_receipts(spark, tables_dir), _tx(spark, tables_dir), _contracts(spark, tables_dir))


def transfer_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money passed round three addresses and back to the first."""
    return graphs.transfer_triangles(_tx(spark, tables_dir))


def report_window_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments to reported addresses, and all traffic, in the week before and after each scam report."""
    reports = read_table(spark, tables_dir, "scam_reports")
    return scams.report_window_traffic(_tx(spark, tables_dir), _scams(spark, tables_dir), reports)


def contract_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts in five types by how they are used."""
    return models.contract_types(_tx(spark, tables_dir), _contracts(spark, tables_dir))


def stream_transactions_with_miner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with the miner and difficulty of their block, from two streams that may arrive in
    any order."""
    output, checkpoint = _stream_paths(spark, "stream_transactions_with_miner")
    (tx, tx_glob), (mined, mined_glob) = (_stream_source(spark, tables_dir, name) for name in ("transactions", "blocks"))
    _run(streaming.start_transactions_with_miner(spark, tx, mined, output, checkpoint, tx_glob, mined_glob))
    return streaming.read_transactions_with_miner(spark, output)
