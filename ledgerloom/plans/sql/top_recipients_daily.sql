WITH latest AS (
    SELECT * FROM tx_feed WHERE hash <> '' QUALIFY row_number() OVER (PARTITION BY chain, hash ORDER BY seq DESC) = 1
),
totals AS (
    SELECT
        chain,
        CAST(make_timestamp(epoch_us(block_time)) AS DATE) AS block_date,
        lower(to_address) AS recipient,
        count(*) AS transactions,
        count(DISTINCT lower(from_address)) AS senders,
        count(*) FILTER (receipt_status = 0) AS failed,
        CAST(sum(receipt_gas_used) AS BIGINT) AS gas_used
    FROM latest
    WHERE to_address IS NOT NULL
    GROUP BY ALL
)
SELECT
    chain,
    block_date,
    CAST(row_number() OVER (PARTITION BY chain, block_date ORDER BY transactions DESC, recipient) AS INTEGER) AS place,
    recipient,
    transactions,
    senders,
    failed,
    gas_used
FROM totals
QUALIFY place <= 10
