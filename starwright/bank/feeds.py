"""The bank's source feeds. All are append-only, so any key may be delivered many times."""

from __future__ import annotations

from starwright.sources.tables import TableSpec

_AUDIT_DDL = "_ingested_at timestamp not null, _source_system string"
_VALIDITY_DDL = "valid_from timestamp not null, valid_to timestamp, is_current boolean"
_AMOUNT_DDL = "amount decimal(38,9), fee_amount decimal(38,9), currency_code string"


def _daily_partition_options(timestamp_col: str, *cluster_by: str) -> dict:
    return {"day": "partition_day", "day_of": timestamp_col, "cluster_by": cluster_by}


CUSTOMERS = TableSpec(
    "src_core_customer",
    f"""customer_id string not null, legal_name string, birth_date date, gender_code string,
    segment_code string, status_code string, created_at timestamp, updated_at timestamp,
    {_AUDIT_DDL}, _batch_id string, _file_name string""",
    key=("customer_id",),
    **_daily_partition_options("_ingested_at", "customer_id"),
)

ADDRESSES = TableSpec(
    "src_core_customer_address_hist",
    f"""customer_id string not null, address_line string, city_name string, prefecture_code string,
    postal_code string, country_code string, {_VALIDITY_DDL}, {_AUDIT_DDL}""",
    key=("customer_id", "valid_from"),
    **_daily_partition_options("valid_from", "customer_id"),
)

ACCOUNTS = TableSpec(
    "src_core_account",
    f"""account_id string not null, customer_id string not null, account_type_code string,
    currency_code string, opened_at timestamp, closed_at timestamp, status_code string, {_AUDIT_DDL}""",
    key=("account_id",),
    **_daily_partition_options("opened_at", "customer_id", "account_id"),
)

ACCOUNT_STATUSES = TableSpec(
    "src_core_account_status_hist",
    f"account_id string not null, status_code string, {_VALIDITY_DDL}, {_AUDIT_DDL}",
    key=("account_id", "valid_from"),
    **_daily_partition_options("valid_from", "account_id"),
)

LEDGER = TableSpec(
    "src_core_transaction",
    f"""txn_id string not null, account_id string not null, customer_id string,
    txn_type_code string, {_AMOUNT_DDL}, channel_code string, counterparty_bank_code string,
    counterparty_account string, event_ts timestamp, posted_ts timestamp, {_AUDIT_DDL},
    _batch_id string""",
    key=("txn_id",),
    **_daily_partition_options(
        "event_ts", "account_id", "customer_id", "txn_type_code"
    ),
)

ATM_TRANSACTIONS = TableSpec(
    "src_atm_transaction",
    f"""atm_txn_id string not null, account_id string not null, customer_id string,
    partner_code string, atm_terminal_id string, atm_location_id string, atm_txn_type_code string,
    {_AMOUNT_DDL}, atm_txn_ts timestamp, {_AUDIT_DDL}""",
    key=("atm_txn_id",),
    **_daily_partition_options("atm_txn_ts", "account_id", "atm_txn_type_code"),
)

TRANSFERS = TableSpec(
    "src_transfer_order",
    f"""transfer_id string not null, debit_account_id string not null, customer_id string,
    {_AMOUNT_DDL}, dest_bank_code string, dest_branch_code string, dest_account_id string,
    dest_account_name string, channel_code string, initiated_ts timestamp, settled_ts timestamp,
    status_code string, {_AUDIT_DDL}""",
    key=("transfer_id",),
    **_daily_partition_options(
        "initiated_ts", "debit_account_id", "customer_id", "status_code"
    ),
)

APP_EVENTS = TableSpec(
    "src_app_event",
    f"""event_id string not null, customer_id string, account_id string, event_name string,
    event_ts timestamp, channel_code string, platform_code string, app_version string,
    device_id string, session_id string, screen_name string, {_AUDIT_DDL}""",
    key=("event_id",),
    **_daily_partition_options("event_ts", "customer_id", "event_name"),
)

VERIFICATIONS = TableSpec(
    "src_kyc_verification",
    f"""verification_id string not null, customer_id string not null, method_code string,
    selfie_score decimal(38,9), ocr_score decimal(38,9), status_code string, created_at timestamp,
    {_AUDIT_DDL}""",
    key=("verification_id",),
    **_daily_partition_options("created_at", "customer_id", "status_code"),
)

ATM_SITES = TableSpec(
    "src_atm_location",
    f"""atm_location_id string not null, provider_name string, prefecture_code string,
    city_name string, latitude decimal(38,9), longitude decimal(38,9), active_flag boolean,
    {_AUDIT_DDL}""",
    key=("atm_location_id",),
)

CHANNELS = TableSpec(
    "src_ref_channel",
    """channel_code string not null, channel_name string, channel_type string, platform_code string,
    active_flag boolean, _ingested_at timestamp not null""",
    key=("channel_code",),
)

CODES = TableSpec(
    "src_ref_code",
    """code_set string not null, code_value string not null, code_name string, parent_code string,
    minor_unit bigint, _ingested_at timestamp not null""",
    key=("code_set", "code_value"),
)

ALL_FEEDS = (
    LEDGER,
    APP_EVENTS,
    ATM_TRANSACTIONS,
    TRANSFERS,
    CUSTOMERS,
    ADDRESSES,
    ACCOUNTS,
    ACCOUNT_STATUSES,
    VERIFICATIONS,
    ATM_SITES,
    CHANNELS,
    CODES,
)

# KYC review result for each customer. This feed is optional because no job depends on it.
IDENTITY_REVIEWS = TableSpec(
    "src_kyc_customer",
    f"""customer_id string not null, kyc_status_code string, risk_score bigint,
    last_reviewed_at timestamp, id_doc_type string, id_doc_masked string, {_AUDIT_DDL}""",
    key=("customer_id",),
    **_daily_partition_options("_ingested_at", "customer_id"),
)

# Tombstones for customers and accounts deleted at the source. The original rows are retained.
DELETIONS = TableSpec(
    "src_core_deletion",
    f"""deletion_id bigint not null, entity_type string, entity_id string not null,
    deleted_at timestamp, {_AUDIT_DDL}""",
    key=("deletion_id",),
    **_daily_partition_options("_ingested_at", "entity_id"),
)

# Full-refresh reference tables that a source may provide instead of the code feed.
ACCOUNT_TYPES = TableSpec(
    "src_ref_account_type",
    "account_type_code string not null, account_type_name string",
    key=("account_type_code",),
)
CURRENCIES = TableSpec(
    "src_ref_currency",
    "currency_code string not null, currency_name string, minor_unit bigint",
    key=("currency_code",),
)
STATUS_NAMES = TableSpec(
    "src_ref_account_status",
    "status_code string not null, status_name string",
    key=("status_code",),
)
ACCOUNT_DICTIONARIES = (ACCOUNT_TYPES, CURRENCIES, STATUS_NAMES)

# Business event feeds. Each is partitioned by the date of its event time column, `day_of`.
EVENT_FEEDS = (LEDGER, ATM_TRANSACTIONS, TRANSFERS, APP_EVENTS)
