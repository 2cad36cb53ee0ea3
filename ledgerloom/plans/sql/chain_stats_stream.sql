WITH arrivals AS (
    SELECT DISTINCT seq, chain, block_number, hash FROM tx_feed
),
marked AS (
    SELECT *, block_number > greatest(0, max(block_number) OVER earlier) AS advances
    FROM arrivals
    WINDOW earlier AS (PARTITION BY chain ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    chain,
    count(*) FILTER (advances) AS total_blocks,
    count(nullif(hash, '')) AS total_tx,
    greatest(0, max(block_number)) AS last_block
FROM marked
GROUP BY chain
