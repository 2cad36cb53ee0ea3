WITH kept AS (
    SELECT * FROM tx_feed QUALIFY row_number() OVER (PARTITION BY chain, block_hash, hash ORDER BY seq) = 1
)
SELECT
    chain,
    make_timestamp(epoch_us(block_time) // 60000000 * 60000000) AS window_start,
    count(DISTINCT block_hash) AS blocks,
    count(*) FILTER (hash <> '') AS transactions,
    count(*) FILTER (hash <> '' AND receipt_status = 0) AS failed,
    CAST(coalesce(sum(receipt_gas_used) FILTER (hash <> ''), 0) AS BIGINT) AS gas_used
FROM kept
GROUP BY ALL
