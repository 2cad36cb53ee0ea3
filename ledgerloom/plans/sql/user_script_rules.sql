WITH measured AS (
    SELECT *, CAST(receipt_gas_used AS HUGEINT) * 100 // nullif(gas, 0) AS used_percent
    FROM tx_feed
),
pressed AS (
    SELECT * FROM measured WHERE used_percent >= 95 AND input <> '0x'
)
SELECT seq, 'gas_pressure' AS rule_id, 'tx_hash' AS field, hash AS field_value, hash AS tx_hash FROM pressed
UNION
SELECT seq, 'gas_pressure', 'percent', CAST(used_percent AS VARCHAR), hash FROM pressed
UNION
SELECT seq, 'gas_pressure', 'to', coalesce(to_address, ''), hash FROM pressed
UNION
SELECT seq, 'deployment', 'contract', coalesce(receipt_contract_address, ''), ''
FROM tx_feed
WHERE to_address IS NULL AND hash <> ''
