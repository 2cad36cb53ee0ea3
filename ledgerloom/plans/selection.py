"""Jobs that process selected blocks or transactions, for backfills and replays.

The selection comes from the archive's ``user_lists`` table, described in :mod:`ledgerloom.sources.lists`.
To override it, pass a job the lists for one ``chain``, each as a comma-separated string or ``@FILE``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, collect_list, count, sort_array

from ledgerloom.backfill import ArchiveFetcher, BlockFetcher, backfill
from ledgerloom.chains import evm
from ledgerloom.chains.blocks import (
    BLOCK_KEY,
    distinct_blocks,
    join_complete_receipts,
    select_canonical_blocks,
)
from ledgerloom.functions.sql import project, passthrough
from ledgerloom.operators import selection
from ledgerloom.operators.finality import NUMBER_KEY
from ledgerloom.operators.joins import per_chain_join
from ledgerloom.run import Run, read_records
from ledgerloom.sinks.files import JSON_LINES, NUMBER_PER_LINE
from ledgerloom.sources import lists
from ledgerloom.sources.archive import Archive
from ledgerloom.sources.documents import ARRIVAL_ORDER
from ledgerloom.sources.feeds import union_with_source_tag
from ledgerloom.storage import checkpoint, materialize
from ledgerloom.streaming import block_lists
from ledgerloom.streaming.assembly import EVM_ASSEMBLER
from ledgerloom.streaming.increments import Increment, Tables

_BLOCK_SUMMARY_LAYOUT = evm.BLOCK_HEADERS.only("ts", "transaction_count")
_BLOCK_COLUMNS = ("block_hash AS hash", "block_number AS number")


def _load_user_lists(
    spark: SparkSession, data_dir: str, chain: str | None, **by_kind: str | None
) -> DataFrame:
    overrides = {kind: text for kind, text in by_kind.items() if text is not None}
    if not overrides:
        return Archive(spark, data_dir).table("user_lists")
    if chain is None:
        raise ValueError("a list needs the chain that it belongs to")
    return union_with_source_tag(
        {
            kind: lists.read_list(spark, text, chain, kind)
            for kind, text in overrides.items()
        },
        "kind",
    )


def _locate_transactions(block_records: DataFrame, user_lists: DataFrame) -> DataFrame:
    """Match each ``tx`` ``entry`` to every block containing it. Shuffles only hashes, not full transactions."""
    pruned_blocks = project(
        block_records,
        *BLOCK_KEY,
        *ARRIVAL_ORDER,
        "block_number",
        hashes="transactions.hash",
    )
    tx_hashes = project(
        distinct_blocks(pruned_blocks),
        *BLOCK_KEY,
        "block_number",
        hash="explode(hashes)",
    )
    return project(
        selection.filter_listed_transactions(tx_hashes, user_lists),
        "* EXCEPT (hash)",
        entry="lower(hash)",
    )


def block_range_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_size: int = 10,
    fetcher: BlockFetcher | None = None,
) -> DataFrame:
    """Backfill the block ranges in the user lists, in batches.

    Returns one row per range and block, so a block appears once for each range containing it. Blocks come
    from the archived responses unless a ``fetcher`` is provided. Malformed ranges are written to
    ``ill_formed_ranges``.
    """
    with Run.over_archive(spark, data_dir, out_dir) as run:
        fetcher = fetcher or ArchiveFetcher(
            distinct_blocks(run.records(_BLOCK_SUMMARY_LAYOUT))
        )
        ranges = checkpoint(
            lists.parse_block_ranges(
                Archive(spark, data_dir).table("user_lists"), fetcher.tips()
            )
        )
        run.start_writing(
            "ill_formed_ranges",
            ranges.where("range_start IS NULL OR range_end IS NULL"),
        )
        blocks = backfill(ranges.drop("entry").dropna().distinct(), fetcher, batch_size)
        columns = (
            "chain",
            "range_start",
            "range_end",
            *_BLOCK_COLUMNS,
            "batch",
            "ts",
            "transaction_count",
        )
        return run.write("blocks", blocks.selectExpr(*columns))


def block_batch_shedding(
    spark: SparkSession, data_dir: str, *, batch_size: int = 20
) -> DataFrame:
    """Report what is retained and dropped when only the last block of each batch is processed.

    Measures the data lost when a stream sheds load to keep up with a chain. Returns one row per chain
    and non-empty batch. Among competing blocks, the last to appear is canonical.
    """
    blocks = select_canonical_blocks(
        distinct_blocks(read_records(Archive(spark, data_dir), _BLOCK_SUMMARY_LAYOUT))
    )
    return selection.shed_batches(checkpoint(blocks), batch_size)


def block_list_select(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    chain: str | None = None,
    blocks: str | None = None,
    skip: str | None = None,
) -> DataFrame:
    """Write the listed ``blocks`` with their position in the sorted list, excluding the hashes in ``skip``.

    Returns one row per chain and hash. Non-numeric entries are written to ``ill_formed_entries``.
    """
    user_lists = _load_user_lists(spark, data_dir, chain, block=blocks, skip=skip)
    with Run.over_archive(spark, data_dir, out_dir) as run:
        malformed_entries = (
            lists.parse_block_numbers(user_lists)
            .where("block_number IS NULL")
            .drop("block_number")
        )
        run.start_writing("ill_formed_entries", malformed_entries)
        listed_blocks = selection.filter_listed_blocks(
            distinct_blocks(run.records(_BLOCK_SUMMARY_LAYOUT)), user_lists
        )
        selected_blocks = selection.drop_skipped_blocks(listed_blocks, user_lists)
        columns = ("chain", *_BLOCK_COLUMNS, "list_position", "ts", "transaction_count")
        return run.write("blocks", selected_blocks.selectExpr(*columns))


def blocks_of_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    chain: str | None = None,
    transactions: str | None = None,
) -> DataFrame:
    """Write the sorted list of blocks that must be fetched to replay the listed ``transactions``.

    Returns one row per chain and block number, with its count of listed transactions in ``wanted``. The
    ``block_list`` output has one number per line and can be used as input to another run. Hashes that
    match no block are written to ``not_found``.
    """
    user_lists = _load_user_lists(spark, data_dir, chain, tx=transactions)
    with Run.over_archive(spark, data_dir, out_dir) as run:
        matches = _locate_transactions(
            read_records(run.feed, evm.BLOCK_TRANSACTION_HASHES), user_lists
        )
        tx_locations = checkpoint(matches.drop("block_hash").distinct())
        run.start_writing(
            "not_found",
            lists.entries(user_lists, "tx").join(
                tx_locations, ["chain", "entry"], "left_anti"
            ),
        )
        block_numbers = tx_locations.groupBy("chain", "block_number").agg(
            count("*").alias("wanted")
        )
        run.start_writing("block_list", block_numbers.drop("wanted"), NUMBER_PER_LINE)
        return selection.with_list_position(block_numbers)


def replay_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    chain: str | None = None,
    transactions: str | None = None,
) -> DataFrame:
    """Write the listed ``transactions`` as enriched JSON lines, each as a single-transaction block.

    This lets consumers that wait for a complete block process them immediately. A block missing any
    receipt, even for an unlisted transaction, is written to ``held_back`` instead.
    """
    user_lists = _load_user_lists(spark, data_dir, chain, tx=transactions)
    with Run.over_archive(spark, data_dir, out_dir) as run:
        blocks, receipts = run.records_of(evm.BLOCKS, evm.RECEIPTS)
        # Only a few blocks contain listed transactions, so filter out the rest before joining with receipts.
        block_keys = materialize(
            _locate_transactions(blocks, user_lists).select(*BLOCK_KEY).distinct()
        )
        blocks, receipts = (
            records.join(block_keys, BLOCK_KEY, "left_semi")
            for records in (blocks, receipts)
        )

        complete_txs = join_complete_receipts(
            run,
            evm.explode_transactions(distinct_blocks(blocks), with_header=True),
            receipts,
        )
        selected_txs = selection.filter_listed_transactions(complete_txs, user_lists)
        replayed_txs = run.write(
            "transactions",
            selection.as_single_transaction_blocks(evm.fat_transactions(selected_txs)),
            JSON_LINES,
        )
    return project(
        replayed_txs,
        *BLOCK_KEY,
        "original_index",
        "transaction_index",
        block_transaction_count="block.transaction_count",
        **passthrough(
            "block_number",
            "ts",
            "hash",
            "from_address",
            "to_address",
            "value",
            "gas_used",
            "status",
            "logs",
        ),
    )


def resumable_list_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    chain: str | None = None,
    blocks: str | None = None,
    transactions: str | None = None,
    fetcher: BlockFetcher | None = None,
    batch_size: int = 10,
    blocks_per_increment: int = 100_000,
    min_increments: int = 2,
) -> DataFrame:
    """Replay the listed ``transactions`` in the listed ``blocks``, resuming from a saved position.

    Output is written as in :func:`replay_transactions`; if a chain has no listed transactions, all are replayed.
    Blocks come from the archive unless a ``fetcher`` is provided, whose nodes determine how receipts are requested.
    Blocks with missing receipts are retried in later increments and runs. Returns one row per listed block number
    of each chain with blocks, with its status (``absent``, ``pending`` or ``done``) and the hashes written for it.
    """
    user_lists = _load_user_lists(spark, data_dir, chain, block=blocks, tx=transactions)
    block_numbers = checkpoint(
        lists.parse_block_numbers(user_lists).select(*NUMBER_KEY).dropna().distinct()
    )
    if fetcher is None:
        archive = Archive(spark, data_dir)
        archived_blocks = checkpoint(distinct_blocks(read_records(archive, evm.BLOCKS)))
        archive_fetcher = ArchiveFetcher(
            archived_blocks, read_records(archive, evm.RECEIPTS)
        )
        # Scan the archive once for the whole list instead of once per increment.
        listed_blocks, receipts = archive_fetcher.with_receipts(
            block_numbers, batch_size
        )
        tips, fetcher = archive_fetcher.tips(), ArchiveFetcher(
            listed_blocks, checkpoint(receipts)
        )
    else:
        tips = fetcher.tips()

    def replay_increment(increment: Increment, requested_blocks: DataFrame) -> None:
        # Persist the fetched data, since a node may respond differently when an increment is retried.
        fetched_dfs = map(
            increment.write,
            ("fetched_blocks", "fetched_receipts"),
            fetcher.with_receipts(requested_blocks, batch_size),
        )
        complete_txs = EVM_ASSEMBLER.admit(increment, *fetched_dfs).settled(
            with_header=True
        )
        selected_txs = selection.filter_listed_or_all_transactions(
            complete_txs, user_lists
        )
        increment.start_writing(
            "transactions",
            selection.as_single_transaction_blocks(evm.fat_transactions(selected_txs)),
            JSON_LINES,
        )

    numbers_with_tips = per_chain_join(block_numbers, tips, "block_number")
    increment_options = {
        "per_increment": blocks_per_increment,
        "min_increments": min_increments,
    }
    return _build_list_report(
        block_lists.process_block_list(
            numbers_with_tips, replay_increment, out_dir, **increment_options
        )
    )


def _build_list_report(tables: Tables) -> DataFrame:
    block_status = (
        EVM_ASSEMBLER.blocks(tables)
        .groupBy(*NUMBER_KEY)
        .agg(bool_and("done").alias("done"))
    )
    reader = tables.spark.read.schema("chain string, block_number bigint, hash string")
    hashes = sort_array(collect_list("hash")).alias("hashes")
    written_hashes = (
        reader.json(f"{tables.folder}/transactions").groupBy(*NUMBER_KEY).agg(hashes)
    )
    listed_blocks = (
        block_lists.read_block_list(tables)
        .join(block_status, NUMBER_KEY, "left")
        .join(written_hashes, NUMBER_KEY, "left")
    )
    return project(
        per_chain_join(
            listed_blocks, tables.latest(block_lists.POSITIONS), "block_number"
        ),
        *NUMBER_KEY,
        "list_position",
        outcome="CASE WHEN done THEN 'done' WHEN NOT done THEN 'pending' ELSE 'absent' END",
        replayed="coalesce(hashes, array())",
        next_position="next_position",
    )
