WITH deliveries AS (
    SELECT account_id, account_type_code, currency_code, status_code, _ingested_at AS valid_from
    FROM account_rows
    QUALIFY age = min(age) OVER (PARTITION BY account_id, _ingested_at)
),
changes AS (
    FROM deliveries
    QUALIFY [account_type_code, currency_code, status_code] IS DISTINCT FROM
        lag([account_type_code, currency_code, status_code])
        OVER (PARTITION BY account_id ORDER BY valid_from)
)
SELECT
    (('0x' || md5(account_id || '|' || epoch_us(valid_from))[:16])::UBIGINT
        & 9223372036854775807)::BIGINT AS account_sk,
    *, lead(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
