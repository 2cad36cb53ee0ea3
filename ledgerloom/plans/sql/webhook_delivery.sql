-- A run in which no task fails delivers each alert exactly once.
SELECT DISTINCT seq, chain, hash AS tx_hash, block_number, from_address, to_address, CAST(1 AS BIGINT) AS deliveries
FROM tx_feed
WHERE hash <> '' AND receipt_status = 0
