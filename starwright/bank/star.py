"""The bank's star schema: five business processes that share five conformed dimensions."""

from __future__ import annotations

from dataclasses import replace

from starwright.bank import feeds
from starwright.operators.dimensions import VALIDITY_DDL, DimensionKeys
from starwright.plans.model import (
    Calendar,
    DeletionMarkers,
    Dimension,
    Fact,
    AttributeJoin,
    DimensionLookup,
    StarSchema,
    fact_table,
)
from starwright.sources.tables import TableSpec

# The natural keys of the unknown members.
UNKNOWN_ID = "UNKNOWN"
UNKNOWN_CHANNEL = "UNK"

_DIMENSION_KEYS_DDL = "customer_sk bigint, account_sk bigint, channel_sk bigint"
_AMOUNT_DDL = "amount decimal(38,9), fee_amount decimal(38,9)"


def decoded(code_set: str, code_col: str, name_col: str) -> AttributeJoin:
    """Define a join that looks up `code_col` in `code_set` and adds its name as `name_col`."""
    return AttributeJoin(
        feeds.CODES,
        on=code_col,
        take={name_col: "code_name"},
        where={"code_set": code_set},
    )


def _identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


CUSTOMER = Dimension(
    TableSpec(
        "dim_customer",
        f"""customer_sk bigint not null, customer_id string not null, name string, birth_date date,
        gender_code string, status_code string, address_line string, city_name string,
        prefecture_code string, {VALIDITY_DDL}""",
        key=("customer_sk",),
    ),
    DimensionKeys("customer_id", "customer_sk"),
    feeds.CUSTOMERS,
    rename={"name": "legal_name"},
    joins=(
        AttributeJoin(
            feeds.ADDRESSES,
            "customer_id",
            _identity_mapping("address_line", "city_name", "prefecture_code"),
        ),
    ),
    tracked=(
        "name",
        "birth_date",
        "gender_code",
        "status_code",
        "address_line",
        "city_name",
        "prefecture_code",
    ),
    unknown={"customer_id": UNKNOWN_ID},
)

CUSTOMER_WITH_DELETIONS = replace(
    CUSTOMER,
    deletions=DeletionMarkers(
        feeds.DELETIONS, "entity_id", {"entity_type": "CUSTOMER"}
    ),
)

_LATEST_STATUS_JOIN = AttributeJoin(
    feeds.ACCOUNT_STATUSES, "account_id", _identity_mapping("status_code")
)

ACCOUNT = Dimension(
    TableSpec(
        "dim_account",
        f"""account_sk bigint not null, account_id string not null, account_type_code string,
        account_type_name string, currency_code string, currency_name string, status_code string,
        status_name string, opened_at timestamp, {VALIDITY_DDL}""",
        key=("account_sk",),
    ),
    DimensionKeys("account_id", "account_sk"),
    feeds.ACCOUNTS,
    joins=(
        _LATEST_STATUS_JOIN,
        decoded("ACCOUNT_TYPE", "account_type_code", "account_type_name"),
        decoded("CURRENCY", "currency_code", "currency_name"),
        decoded("ACCOUNT_STATUS", "status_code", "status_name"),
    ),
    tracked=("account_type_code", "currency_code", "status_code"),
    unknown={"account_id": UNKNOWN_ID},
)

ACCOUNT_FROM_DICTIONARIES = replace(
    ACCOUNT,
    joins=(
        _LATEST_STATUS_JOIN,
        AttributeJoin(
            feeds.ACCOUNT_TYPES,
            "account_type_code",
            _identity_mapping("account_type_name"),
        ),
        AttributeJoin(
            feeds.CURRENCIES, "currency_code", _identity_mapping("currency_name")
        ),
        AttributeJoin(
            feeds.STATUS_NAMES, "status_code", _identity_mapping("status_name")
        ),
    ),
)

CHANNEL = Dimension(
    TableSpec(
        "dim_channel",
        """channel_sk bigint not null, channel_code string not null, channel_name string,
        channel_type string, platform_code string, active_flag boolean""",
        key=("channel_sk",),
    ),
    DimensionKeys("channel_code", "channel_sk"),
    feeds.CHANNELS,
    # The label is the Japanese word for "unknown".
    unknown={
        "channel_code": UNKNOWN_CHANNEL,
        "channel_name": "不明",
        "channel_type": "不明",
        "platform_code": "-",
        "active_flag": False,
    },
)

ATM_LOCATION = Dimension(
    TableSpec(
        "dim_atm_location",
        f"""atm_location_sk bigint not null, atm_location_id string not null, provider_name string,
        prefecture_code string, city_name string, active_flag boolean, {VALIDITY_DDL}""",
        key=("atm_location_sk",),
    ),
    DimensionKeys("atm_location_id", "atm_location_sk"),
    feeds.ATM_SITES,
    unknown={"atm_location_id": UNKNOWN_ID, "provider_name": "-", "active_flag": False},
)

CALENDAR = Calendar(
    tuple((feed, feed.day_of) for feed in (feeds.ACCOUNTS, *feeds.EVENT_FEEDS))
)

_CUSTOMER_LOOKUP = DimensionLookup(CUSTOMER, "customer_id")
_ACCOUNT_LOOKUP = DimensionLookup(ACCOUNT, "account_id")
_CHANNEL_LOOKUP = DimensionLookup(CHANNEL, "channel_code")


def _define_cash_fact(name: str, txn_type: str) -> Fact:
    """Define a fact table for one ledger transaction type.

    The ledger has no ATM location, so `atm_location_sk` is 0 until rows are matched to the ATM feed.
    """
    return Fact(
        fact_table(
            name, f"{_DIMENSION_KEYS_DDL}, atm_location_sk bigint, {_AMOUNT_DDL}"
        ),
        feeds.LEDGER,
        time="event_ts",
        where={"txn_type_code": txn_type},
        lookups=(
            _CUSTOMER_LOOKUP,
            _ACCOUNT_LOOKUP,
            _CHANNEL_LOOKUP,
            DimensionLookup(ATM_LOCATION),
        ),
    )


# Accounts can only be opened in the app.
ACCOUNT_OPEN = Fact(
    fact_table("fact_account_open", f"{_DIMENSION_KEYS_DDL}, account_cnt bigint"),
    feeds.ACCOUNTS,
    time="opened_at",
    lookups=(_CUSTOMER_LOOKUP, _ACCOUNT_LOOKUP, DimensionLookup(CHANNEL, member="APP")),
    constants={"account_cnt": 1},
)

DEPOSIT = _define_cash_fact("fact_deposit", "DEPOSIT")
WITHDRAWAL = _define_cash_fact("fact_withdrawal", "WITHDRAWAL")

TRANSFER = Fact(
    fact_table(
        "fact_transfer",
        f"{_DIMENSION_KEYS_DDL}, {_AMOUNT_DDL}, dest_bank_code string, dest_branch_code string",
    ),
    feeds.TRANSFERS,
    time="initiated_ts",
    lookups=(
        _CUSTOMER_LOOKUP,
        DimensionLookup(ACCOUNT, "debit_account_id"),
        _CHANNEL_LOOKUP,
    ),
)

BALANCE_VIEW = Fact(
    fact_table("fact_balance_view", f"{_DIMENSION_KEYS_DDL}, view_cnt bigint"),
    feeds.APP_EVENTS,
    time="event_ts",
    where={"event_name": "BALANCE_VIEW"},
    lookups=(_CUSTOMER_LOOKUP, _ACCOUNT_LOOKUP, _CHANNEL_LOOKUP),
    constants={"view_cnt": 1},
)

BANK = StarSchema(
    dimensions=(CUSTOMER, ACCOUNT, CHANNEL, ATM_LOCATION),
    facts=(ACCOUNT_OPEN, DEPOSIT, WITHDRAWAL, TRANSFER, BALANCE_VIEW),
    calendar=CALENDAR,
)

# Facts that record customer activity on existing accounts.
ACTIVITY_FACTS = (DEPOSIT, WITHDRAWAL, TRANSFER, BALANCE_VIEW)
