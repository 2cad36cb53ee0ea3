WITH announced AS (
    SELECT chain, block_number, arg_max(block_hash, seq) AS announced_hash FROM chain_heads GROUP BY ALL
),
fed AS (
    SELECT chain, block_number, arg_max(block_hash, seq) AS fed_hash FROM tx_feed GROUP BY ALL
)
SELECT chain, hash, seq, block_number, block_hash, transaction_index, from_address, to_address, value, receipt_status
FROM tx_feed
JOIN fed USING (chain, block_number)
LEFT JOIN announced USING (chain, block_number)
WHERE hash <> '' AND block_hash = coalesce(announced_hash, fed_hash)
QUALIFY row_number() OVER (PARTITION BY chain, hash ORDER BY seq DESC) = 1
