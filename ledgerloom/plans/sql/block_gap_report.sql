WITH blocks AS (
    SELECT chain, block_number, count(DISTINCT nullif(hash, '')) = max(block_transaction_count) AS complete
    FROM tx_feed
    GROUP BY chain, block_number, block_hash
),
-- Gaps lie between covered numbers; one more on either side of a chain closes those at its ends.
posts AS (
    SELECT chain, block_number FROM blocks WHERE complete
    UNION
    SELECT chain, unnest([min(block_number) - 1, max(block_number) + 1]) FROM blocks GROUP BY chain
),
gaps AS (
    SELECT
        chain,
        block_number + 1 AS gap_start,
        lead(block_number) OVER (PARTITION BY chain ORDER BY block_number) - 1 AS gap_end
    FROM posts
    QUALIFY gap_start <= gap_end
)
SELECT
    gaps.chain,
    gap_start,
    gap_end,
    gap_end - gap_start + 1 AS blocks,
    count(DISTINCT blocks.block_number) AS partly_seen,
    (gap_end - gap_start + 10) // 10 AS batches
FROM gaps
LEFT JOIN blocks ON blocks.chain = gaps.chain AND blocks.block_number BETWEEN gap_start AND gap_end
GROUP BY gaps.chain, gap_start, gap_end
