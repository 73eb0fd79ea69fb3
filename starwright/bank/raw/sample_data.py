"""Generate seeded sample data for every feed, at any scale, for load tests and demos.

Random values are derived from a hash of the seed and the row ID, so the output is deterministic
regardless of partitioning or task retries. All names, places and companies are fictional.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_add,
    format_string,
    lit,
    regexp_replace,
    rpad,
    when,
    xxhash64,
)

from starwright.bank import feeds
from starwright.bank.raw.dictionaries import combine_dictionaries
from starwright.functions.draws import RandomColumnGenerator
from starwright.functions.times import instant
from starwright.operators.generate import generate_child_rows, generate_sequential_ids
from starwright.sources.tables import TableSpec, literal_table, with_values

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Sampling weight, amount range and fee per ledger transaction type. Amounts and fees are in yen.
TXN_TYPE_WEIGHTS = {"DEPOSIT": 0.40, "WITHDRAWAL": 0.48, "TRANSFER_OUT": 0.12}
MIN_AMOUNTS = {"DEPOSIT": 1_000, "WITHDRAWAL": 1_000, "TRANSFER_OUT": 3_000}
MAX_AMOUNTS = {"DEPOSIT": 91_000, "WITHDRAWAL": 41_000, "TRANSFER_OUT": 63_000}
FEES = {"DEPOSIT": 110, "WITHDRAWAL": 220, "TRANSFER_OUT": 220}

# One city per prefecture, keyed by prefecture code.
CITIES = {"01": "Kitamachi", "02": "Minamimachi"}

# The destination of all sample transfers.
PAYEE_BANK = "9001"
PAYEE_BRANCH = "100"
PAYEE_ACCOUNT = "5550100"


@dataclass(frozen=True)
class SampleBank:
    """Configurable sample data generator with one method per feed. Does not add audit columns."""

    seed: int = 42
    start: datetime = datetime(2025, 7, 1, tzinfo=UTC)
    days: int = 35
    postings_per_account: int = 40
    atm_visits_per_account: int = 12
    transfers_per_account: int = 10
    app_events_per_account: int = 30

    def customers(self, spark: SparkSession, count: int) -> DataFrame:
        """Generate active personal customers, all created nine hours after `start`."""
        rng = RandomColumnGenerator(self.seed, "customer_id")
        created_at = instant(self.start + 9 * HOUR)
        birth_offset_days = rng.integer("born", 0, 2000).cast("int")
        return with_values(
            generate_sequential_ids(spark, count, "customer_id", "CUST"),
            legal_name=concat(lit("Sample "), "customer_id"),
            birth_date=date_add(lit(date(1985, 1, 1)), birth_offset_days),
            gender_code=rng.choice("gender", ["M", "F"]),
            segment_code="PERSONAL",
            status_code="ACTIVE",
            created_at=created_at,
            updated_at=rng.time_after("updated", created_at, HOUR, 0, self.days * 24),
        )

    def residences(
        self, customers: DataFrame, expired_fraction: float = 0.2
    ) -> DataFrame:
        """Generate one prefecture residence interval per customer, a fraction of them expired."""
        rng = RandomColumnGenerator(self.seed, "customer_id")
        start = instant(self.start)
        end = when(
            rng.chance("ended", expired_fraction),
            rng.time_after("end", start, DAY, 7, 17),
        )
        return with_values(
            customers.select("customer_id"),
            prefecture_code=rng.choice("prefecture", list(CITIES)),
            valid_from=start,
            valid_to=end,
            is_current=end.isNull(),
        )

    def addresses(self, customers: DataFrame) -> DataFrame:
        """Generate residence intervals with full address columns."""
        city = _map_column_values("prefecture_code", CITIES)
        return with_values(
            self.residences(customers),
            address_line=concat_ws(" ", city, "customer_id"),
            city_name=city,
            postal_code=rpad("prefecture_code", 7, "0"),
            country_code="JP",
        )

    def accounts(self, customers: DataFrame) -> DataFrame:
        """Generate one active yen account per customer, opened in the first week."""
        rng = RandomColumnGenerator(self.seed, "customer_id")
        return with_values(
            customers.select("customer_id"),
            account_id=_derive_id_from_customer("ACCT"),
            account_type_code=rng.category("account type", {"ORD": 0.8, "SAV": 0.2}),
            currency_code="JPY",
            opened_at=rng.time_after("opened", instant(self.start), DAY, 0, 7),
            status_code="ACTIVE",
        )

    def account_statuses(self, accounts: DataFrame) -> DataFrame:
        """Generate one open-ended status interval per account, starting at `opened_at`."""
        start = col("opened_at").alias("valid_from")
        return with_values(
            accounts.select("account_id", "status_code", start), is_current=True
        )

    def identity_reviews(self, customers: DataFrame) -> DataFrame:
        """Generate one KYC review per customer, nearly all approved."""
        rng = RandomColumnGenerator(self.seed, "customer_id")
        return with_values(
            customers.select("customer_id"),
            kyc_status_code=rng.category("review", {"APPROVED": 0.97, "PENDING": 0.03}),
            risk_score=rng.integer("risk", 10, 40),
            last_reviewed_at=rng.time_after(
                "reviewed", instant(self.start), DAY, 0, 10
            ),
            id_doc_type="LICENCE",
            id_doc_masked=format_string("****-%d", rng.integer("document", 1000, 9999)),
        )

    def verifications(self, customers: DataFrame) -> DataFrame:
        """Generate one passed eKYC verification per customer."""
        rng = RandomColumnGenerator(self.seed, "customer_id")
        return with_values(
            customers.select("customer_id"),
            verification_id=_derive_id_from_customer("KYCVER"),
            method_code="eKYC",
            selfie_score=rng.integer("selfie", 85, 99) / 100,
            ocr_score=rng.integer("ocr", 85, 99) / 100,
            status_code="PASSED",
            created_at=rng.time_after("verified", instant(self.start), DAY, 0, 5),
        )

    def ledger(self, accounts: DataFrame) -> DataFrame:
        """Generate postings for each `account_id`, with amounts and fees by transaction type."""
        rng = RandomColumnGenerator(self.seed, "txn_id")
        postings = with_values(
            generate_child_rows(
                accounts, "account_id", self.postings_per_account, "txn_id", "TXN"
            ),
            txn_type_code=rng.category("type", TXN_TYPE_WEIGHTS),
            event_ts=self._any_minute(rng),
        )
        bounds = (
            _map_column_values("txn_type_code", bound)
            for bound in (MIN_AMOUNTS, MAX_AMOUNTS)
        )
        is_transfer_out = col("txn_type_code") == "TRANSFER_OUT"
        return with_values(
            postings,
            amount=rng.integer("amount", *bounds),
            fee_amount=_map_column_values("txn_type_code", FEES),
            currency_code="JPY",
            channel_code=rng.choice("channel", ["ATM", "APP", "API"]),
            counterparty_bank_code=when(is_transfer_out, PAYEE_BANK),
            counterparty_account=when(is_transfer_out, PAYEE_ACCOUNT),
            posted_ts=rng.time_after("posted", col("event_ts"), MINUTE, 1, 31),
        )

    def atm_transactions(self, accounts: DataFrame) -> DataFrame:
        """Generate cash deposits and withdrawals for each `account_id`, at either ATM site."""
        rng = RandomColumnGenerator(self.seed, "atm_txn_id")
        return with_values(
            generate_child_rows(
                accounts, "account_id", self.atm_visits_per_account, "atm_txn_id", "ATX"
            ),
            partner_code="SAMPLE_NET",
            atm_terminal_id=format_string("TERM%03d", rng.integer("terminal", 1, 51)),
            atm_location_id=rng.choice("site", [f"SITE{code}" for code in CITIES]),
            atm_txn_type_code=rng.choice("type", ["CASH_DEPOSIT", "CASH_WITHDRAWAL"]),
            amount=rng.integer("amount", 1_000, 81_000),
            fee_amount=rng.integer("fee", 110, 220),
            currency_code="JPY",
            atm_txn_ts=self._any_minute(rng),
        )

    def transfers(self, accounts: DataFrame) -> DataFrame:
        """Generate in-app transfer orders for each `account_id`, all settled within minutes."""
        rng = RandomColumnGenerator(self.seed, "transfer_id")
        orders = generate_child_rows(
            accounts, "account_id", self.transfers_per_account, "transfer_id", "TRF"
        )
        return with_values(
            orders.withColumnRenamed("account_id", "debit_account_id"),
            amount=rng.integer("amount", 3_000, 73_000),
            fee_amount=rng.integer("fee", 220, 330),
            currency_code="JPY",
            dest_bank_code=PAYEE_BANK,
            dest_branch_code=PAYEE_BRANCH,
            dest_account_id=PAYEE_ACCOUNT,
            dest_account_name="Sample Payee",
            channel_code="APP",
            initiated_ts=self._any_minute(rng),
            settled_ts=rng.time_after("settled", self._any_minute(rng), MINUTE, 1, 21),
            status_code="SETTLED",
        )

    def app_events(self, accounts: DataFrame) -> DataFrame:
        """Generate sign-in and view events for each `account_id`."""
        rng = RandomColumnGenerator(self.seed, "event_id")
        version_parts = rng.integer("minor", 1, 5), rng.integer("patch", 0, 9)
        return with_values(
            generate_child_rows(
                accounts, "account_id", self.app_events_per_account, "event_id", "EVT"
            ),
            event_name=rng.choice("name", ["BALANCE_VIEW", "POSTINGS_VIEW", "SIGN_IN"]),
            event_ts=self._any_minute(rng),
            channel_code="APP",
            platform_code=rng.choice("platform", ["iOS", "Android"]),
            app_version=format_string("3.%d.%d", *version_parts),
            device_id=F.hex(xxhash64("account_id")),
            session_id=F.hex(xxhash64("event_id")),
            screen_name="Home",
        )

    def activity(self, accounts: DataFrame) -> dict[TableSpec, DataFrame]:
        """Generate all four event feeds for the given distinct accounts and their customers."""
        accounts = accounts.select("account_id", "customer_id")
        return {
            feeds.LEDGER: self.ledger(accounts),
            feeds.ATM_TRANSACTIONS: self.atm_transactions(accounts),
            feeds.TRANSFERS: self.transfers(accounts),
            feeds.APP_EVENTS: self.app_events(accounts),
        }

    def all_feeds(
        self, spark: SparkSession, customer_count: int
    ) -> dict[TableSpec, DataFrame]:
        """Generate a complete raw layer with referential integrity for all keys and codes."""
        customers = self.customers(spark, customer_count)
        accounts = self.accounts(customers)
        return {
            **self.activity(accounts),
            feeds.CUSTOMERS: customers,
            feeds.ADDRESSES: self.addresses(customers),
            feeds.ACCOUNTS: accounts,
            feeds.ACCOUNT_STATUSES: self.account_statuses(accounts),
            feeds.IDENTITY_REVIEWS: self.identity_reviews(customers),
            feeds.VERIFICATIONS: self.verifications(customers),
            feeds.ATM_SITES: _build_atm_sites(spark),
            feeds.CHANNELS: _build_channels(spark),
            feeds.CODES: _build_codes(spark),
        }

    def _any_minute(self, rng: RandomColumnGenerator) -> Column:
        return rng.time_after(
            "time", instant(self.start), MINUTE, 0, self.days * DAY // MINUTE
        )


def _map_column_values(column: str, mapping: Mapping[str, object]) -> Column:
    return coalesce(
        *(when(col(column) == key, value) for key, value in mapping.items())
    )


def _derive_id_from_customer(prefix: str) -> Column:
    return regexp_replace("customer_id", "^(CUST)?", prefix)


def _build_atm_sites(spark: SparkSession) -> DataFrame:
    return literal_table(
        spark,
        [
            (f"SITE{code}", "Sample Net", code, city, True)
            for code, city in CITIES.items()
        ],
        "atm_location_id string, provider_name string, prefecture_code string, city_name string, "
        "active_flag boolean",
    )


def _build_channels(spark: SparkSession) -> DataFrame:
    names = {"APP": "Mobile app", "API": "Partner interface", "ATM": "Cash machine"}
    channels = literal_table(
        spark, names.items(), "channel_code string, channel_name string"
    )
    channel_type = col("channel_code")
    return with_values(
        channels, channel_type=channel_type, platform_code="-", active_flag=True
    )


def _build_codes(spark: SparkSession) -> DataFrame:
    lookup_tables = {
        "src_ref_currency": (
            [("JPY", "Yen", 0)],
            "currency_code string, currency_name string, minor_unit bigint",
        ),
        "src_ref_account_type": (
            [("ORD", "Ordinary"), ("SAV", "Savings")],
            "account_type_code string, account_type_name string",
        ),
        "src_ref_account_status": (
            [(code, code.title()) for code in ("ACTIVE", "DORMANT", "CLOSED")],
            "status_code string, status_name string",
        ),
        "src_ref_prefecture": (
            [(code, f"{city} Prefecture") for code, city in CITIES.items()],
            "prefecture_code string, prefecture_name string",
        ),
        "src_ref_city": (
            [(f"{code}100", city, code) for code, city in CITIES.items()],
            "city_code string, city_name string, prefecture_code string",
        ),
        "src_ref_bank": (
            [(PAYEE_BANK, "Sample Bank", PAYEE_BRANCH, "Head office")],
            "bank_code string, bank_name string, branch_code string, branch_name string",
        ),
    }
    return combine_dictionaries(
        {
            name: literal_table(spark, rows, ddl)
            for name, (rows, ddl) in lookup_tables.items()
        }
    )
