SELECT DISTINCT
    unnest(['json', 'csv', 'parquet']) AS file_format,
    seq,
    chain,
    epoch_us(block_time) // 1000 AS ts,
    transaction_index AS i,
    hash,
    block_number AS blk,
    from_address,
    to_address,
    input AS inp,
    CAST(value AS VARCHAR) AS v,
    max_priority_fee_per_gas AS tip,
    receipt_status AS st
FROM tx_feed
