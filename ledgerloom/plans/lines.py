"""Jobs for line-delimited text feeds: exporter output, data lake files and raw text.

Each valid line produces one row, without deduplication. Blank and header lines are skipped. An invalid
line is quarantined in full and never partially loaded.

The jobs read the archive's ``export_lines``. For text files or a stream, pass the same entities to
:class:`ledgerloom.ingest.IngestJob` with a feed from :mod:`ledgerloom.sources.feeds`.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import evm
from ledgerloom.operators.reconciliation import reconcile_feeds
from ledgerloom.plans.evm import read_transactions_with_receipts
from ledgerloom.run import Run
from ledgerloom.sinks.files import NUMBER_PER_LINE, TEXT
from ledgerloom.sinks.outputs import LakeFileOutput, OutputTable
from ledgerloom.sources import exporter, lake
from ledgerloom.sources.lines import as_json_payloads
from ledgerloom.storage import checkpoint


def etl_block_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import an exporter's JSON or CSV block records, converting timestamps to milliseconds."""
    with Run.over_archive(spark, data_dir, out_dir) as run:
        return run.write("blocks", exporter.blocks(run.records(exporter.BLOCKS)))


def etl_transaction_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import an exporter's transaction records from JSON, CSV, or legacy CSV without receipt fields.

    Legacy records get 0 for gas used and null for the other receipt fields. Sender and recipient
    addresses are lower-cased for CSV only.
    """
    with Run.over_archive(spark, data_dir, out_dir) as run:
        return run.write(
            "transactions", exporter.transactions(run.records(exporter.TRANSACTIONS))
        )


def etl_transfer_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import an exporter's token transfer records, keeping values at full precision."""
    with Run.over_archive(spark, data_dir, out_dir) as run:
        return run.write(
            "transfers", exporter.transfers(run.records(exporter.TRANSFERS))
        )


def etl_log_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import an exporter's event log records from JSON, or CSV with quoted topic lists."""
    with Run.over_archive(spark, data_dir, out_dir) as run:
        return run.write("logs", exporter.logs(run.records(exporter.LOGS)))


def etl_fat_tx_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import an exporter's denormalised transactions from JSON records with a nested block and logs."""
    with Run.over_archive(spark, data_dir, out_dir) as run:
        return run.write(
            "transactions",
            exporter.fat_transactions(run.records(exporter.FAT_TRANSACTIONS)),
        )


def export_feed_reconcile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile an exporter's block, transaction, log and transfer feeds.

    One row per chain and block number in any feed. A block is ``consistent`` if its transaction count matches its
    latest block record, every log has a matching transaction and every transfer a matching log. Inconsistent
    block numbers are written to ``export_again``, sorted and partitioned by chain.
    """
    with Run.over_archive(spark, data_dir, out_dir) as run:
        feeds = run.records_of(
            exporter.BLOCKS, exporter.TRANSACTIONS, exporter.LOGS, exporter.TRANSFERS
        )
        report = run.write("reconciliation", reconcile_feeds(*feeds))
        inconsistent_blocks = report.where("NOT consistent").select(
            "chain", "block_number"
        )
        run.start_writing("export_again", inconsistent_blocks, NUMBER_PER_LINE)
    return report


def lake_block_reload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reload blocks stored as JSON or CSV with the data lake's abbreviated field names."""
    with Run.over_archive(spark, data_dir, out_dir) as run:
        return run.write("blocks", lake.reloaded(run.records(lake.BLOCKS)))


def lake_transaction_reload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reload transactions stored as JSON or CSV with the data lake's abbreviated field names."""
    with Run.over_archive(spark, data_dir, out_dir) as run:
        return run.write("transactions", lake.reloaded(run.records(lake.TRANSACTIONS)))


def lake_transfer_reload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reload token transfers stored as JSON or CSV with the data lake's abbreviated field names."""
    with Run.over_archive(spark, data_dir, out_dir) as run:
        return run.write("transfers", lake.reloaded(run.records(lake.TRANSFERS)))


def lake_log_reload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reload event logs stored as JSON or quoted CSV with the data lake's abbreviated field names."""
    with Run.over_archive(spark, data_dir, out_dir) as run:
        return run.write("logs", lake.reloaded(run.records(lake.LOGS)))


def lake_fat_tx_reload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reload denormalised transactions stored as JSON with the data lake's abbreviated field names."""
    with Run.over_archive(spark, data_dir, out_dir) as run:
        return run.write(
            "transactions", lake.reloaded(run.records(lake.FAT_TRANSACTIONS))
        )


def lake_transaction_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, csv: bool = False
) -> DataFrame:
    """Export ingested EVM transactions as JSON or CSV lines with the data lake's abbreviated field names.

    :func:`lake_transaction_reload` reads this format. Returns the lines with their chain. A
    transaction missing a value the lake requires is written to ``transaction_unstorable`` instead.
    """
    with Run.over_archive(spark, data_dir, out_dir) as run:
        transactions = evm.transactions(
            read_transactions_with_receipts(run, evm.BLOCK_TRANSACTIONS)
        )
        return LakeFileOutput(csv=csv).write(
            run, OutputTable("transaction", transactions, key="hash")
        )


def raw_line_passthrough(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every line of every feed as a single-line JSON payload.

    JSON passes through without loss of numeric precision, other text becomes a JSON string and a blank
    line becomes ``{}``. Returns each line alongside its ``payload``.
    """
    with Run.over_archive(spark, data_dir, out_dir) as run:
        payloads = checkpoint(
            as_json_payloads(run.feed.raw("export_lines").select("seq", "feed", "line"))
        )
        run.start_writing("payloads", payloads.select("payload"), TEXT)
    return payloads
