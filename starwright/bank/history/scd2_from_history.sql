SELECT
    (('0x' || md5(account_id || '|' || epoch_us(valid_from))[:16])::UBIGINT
        & 9223372036854775807)::BIGINT AS account_sk,
    account_id, row_number() OVER member AS version_no, status_code, valid_from,
    lead(valid_from) OVER member AS valid_to, lead(valid_from) OVER member IS NULL AS is_current
FROM (
    FROM statuses
    QUALIFY [status_code]
        IS DISTINCT FROM lag([status_code]) OVER (PARTITION BY account_id ORDER BY valid_from)
)
WINDOW member AS (PARTITION BY account_id ORDER BY valid_from)
