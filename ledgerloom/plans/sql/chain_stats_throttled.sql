WITH arrivals AS (
    SELECT DISTINCT seq, chain, block_number, received_at, hash FROM tx_feed
),
advances AS (
    SELECT *, count(nullif(hash, '')) OVER so_far AS total_tx, epoch_us(max(received_at) OVER so_far) // 1000 AS clock
    FROM arrivals
    WINDOW so_far AS (PARTITION BY chain ORDER BY seq)
    QUALIFY block_number > greatest(0, max(block_number) OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
),
published AS (
    SELECT *, clock // 3000 * 3000 AS interval_ms, row_number() OVER (PARTITION BY chain ORDER BY seq) AS total_blocks
    FROM advances
    QUALIFY seq = max(seq) OVER (PARTITION BY chain, clock // 3000)
)
SELECT
    chain,
    interval_ms,
    seq,
    block_number,
    total_blocks - lag(total_blocks, 1, 0) OVER so_far AS count_blocks,
    total_tx - lag(total_tx, 1, 0) OVER so_far AS count_tx,
    total_blocks,
    total_tx
FROM published
WINDOW so_far AS (PARTITION BY chain ORDER BY seq)
