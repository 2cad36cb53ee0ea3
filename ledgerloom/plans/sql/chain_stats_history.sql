WITH arrivals AS (
    SELECT DISTINCT seq, chain, block_number, received_at, hash FROM tx_feed
),
advances AS (
    SELECT *, count(nullif(hash, '')) OVER so_far AS total_tx
    FROM arrivals
    WINDOW so_far AS (PARTITION BY chain ORDER BY seq)
    QUALIFY block_number > greatest(0, max(block_number) OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
)
SELECT
    seq,
    chain,
    block_number,
    epoch_us(received_at) // 1000 AS ts,
    total_tx - lag(total_tx, 1, 0) OVER so_far AS count_tx,
    row_number() OVER so_far AS total_blocks,
    total_tx
FROM advances
WINDOW so_far AS (PARTITION BY chain ORDER BY seq)
