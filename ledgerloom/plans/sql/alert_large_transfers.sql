WITH large AS (
    SELECT *, CAST(value AS VARCHAR) AS digits
    FROM tx_feed
    WHERE hash <> '' AND value >= CAST('10000000000000000000' AS DECIMAL(38, 0))
)
SELECT DISTINCT
    seq,
    chain,
    hash AS tx_hash,
    value,
    concat(
        'value = ', left(digits, -18), rtrim('.' || right(digits, 18), '0.'),
        ', to=', to_address,
        ', from=', from_address
    ) AS output
FROM large
