SELECT DISTINCT
    seq,
    chain,
    hash AS tx_hash,
    concat(
        hash, ': ', coalesce(receipt_status, 1), ': (', from_address, ' -> ', to_address, ' (', value, '))'
    ) AS output
FROM tx_feed
WHERE hash <> ''
