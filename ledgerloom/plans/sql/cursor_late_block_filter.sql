SELECT
    seq,
    chain,
    block_number,
    block_hash,
    CASE
        WHEN coalesce(block_number > max(block_number) OVER earlier, true) THEN 'accepted'
        WHEN seq > min(seq) OVER (PARTITION BY chain, block_number, block_hash) THEN 'repeat'
        WHEN seq > min(seq) OVER (PARTITION BY chain, block_number) THEN 'rival'
        ELSE 'late'
    END AS outcome,
    max(block_number) OVER (PARTITION BY chain ORDER BY seq) + 1 AS next_block
FROM chain_heads
WINDOW earlier AS (PARTITION BY chain ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
