"""Snowflaked city and prefecture dimensions, shared by the customer and ATM location dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, min_by

from starwright.bank.feeds import CODES
from starwright.bank.star import ATM_LOCATION, CUSTOMER, UNKNOWN_ID
from starwright.functions.keys import UNKNOWN_KEY, member_key, coalesce_unknown_key
from starwright.operators.aggregates import union_all
from starwright.operators.skew import skew_safe_join
from starwright.plans.dimensions import take_snapshot
from starwright.plans.model import Dimension
from starwright.session import run_concurrently
from starwright.sources.feeds import Feeds
from starwright.sources.store import Store
from starwright.sources.tables import TableSpec, literal_table, with_values

PREFECTURES = TableSpec(
    "dim_prefecture",
    "prefecture_sk bigint not null, prefecture_code string not null, prefecture_name string",
    key=("prefecture_sk",),
    unique=True,
)

# Each prefecture has an unknown-city row that reuses the prefecture's surrogate key.
CITIES = TableSpec(
    "dim_city",
    "city_sk bigint not null, city_code string not null, city_name string, "
    "prefecture_sk bigint not null",
    key=("city_sk",),
    unique=True,
)

_LOCATION_COLUMNS = ["city_name", "prefecture_code"]


def snowflake_geography(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write customers and ATM locations with a city key in place of their city and prefecture.

    A member whose city is not listed in its prefecture maps to that prefecture's unknown city, so
    it still rolls up to the prefecture. Returns each member joined to its city and prefecture.
    """
    feeds = Feeds(spark, source)
    store = Store(spark, target)
    geography_df = _write_geography_dimensions(feeds, store)

    def normalize_dimension(dimension: Dimension) -> DataFrame:
        natural_key, surrogate_key = dimension.keys
        members_df = _with_city_key(take_snapshot(dimension, feeds), geography_df)
        members_df = members_df.select(
            member_key(natural_key).alias(surrogate_key), "*"
        )
        ddl = members_df.schema.toDDL()
        table = store.table(
            TableSpec(f"{dimension.name}_by_city", ddl, (surrogate_key,), unique=True)
        )
        table.replace(members_df)
        labeled_df = with_values(
            table.read(), dim_name=dimension.name, member_id=col(natural_key)
        )
        return labeled_df.select("dim_name", "member_id", "city_sk")

    members_df = union_all(
        run_concurrently(spark, normalize_dimension, (CUSTOMER, ATM_LOCATION))
    )
    return skew_safe_join(members_df, geography_df, "city_sk").select(
        *members_df.columns, "city_code", *_LOCATION_COLUMNS, "prefecture_name"
    )


def _write_geography_dimensions(feeds: Feeds, store: Store) -> DataFrame:
    """Write the city and prefecture dimensions and return the cities joined to prefectures."""
    codes_df = feeds.latest(CODES, "code_name", "parent_code")
    prefecture_table = store.table(PREFECTURES)
    city_table = store.table(CITIES)
    prefectures_df = codes_df.where("code_set = 'PREFECTURE'").select(
        member_key("code_value"), "code_value", "code_name"
    )
    unknown_prefecture_df = literal_table(
        feeds.spark, [(UNKNOWN_KEY, UNKNOWN_ID, None)], PREFECTURES.ddl
    )
    prefecture_table.replace(unknown_prefecture_df.union(prefectures_df))

    cities_df = with_values(
        codes_df.where("code_set = 'CITY'"),
        city_code=col("code_value"),
        city_name=col("code_name"),
        prefecture_code=col("parent_code"),
        qualified_code=concat_ws("|", "code_set", "code_value"),
    ).withColumn("city_sk", member_key("qualified_code"))
    matched_cities_df = skew_safe_join(
        cities_df, prefecture_table.read(), "prefecture_code", how="inner"
    )
    unknown_cities_df = with_values(
        prefecture_table.read(), city_sk=col("prefecture_sk"), city_code=UNKNOWN_ID
    )
    city_table.replace(union_all([matched_cities_df, unknown_cities_df]))
    return skew_safe_join(city_table.read(), prefecture_table.read(), "prefecture_sk")


def _with_city_key(members_df: DataFrame, geography_df: DataFrame) -> DataFrame:
    """Look up `city_sk`, using the lowest city code when a name repeats within a prefecture."""
    is_unknown = col("city_sk") == col("prefecture_sk")
    lowest_code_key = min_by("city_sk", "city_code").alias("named_sk")
    city_lookup_df = (
        geography_df.where(~is_unknown).groupBy(*_LOCATION_COLUMNS).agg(lowest_code_key)
    )
    fallback_df = geography_df.where(is_unknown & (col("city_sk") != UNKNOWN_KEY))
    joined_df = skew_safe_join(members_df, city_lookup_df, _LOCATION_COLUMNS)
    joined_df = skew_safe_join(
        joined_df, fallback_df.select("prefecture_code", "city_sk"), "prefecture_code"
    )
    city_key = coalesce_unknown_key(coalesce("named_sk", "city_sk"))
    return joined_df.withColumn("city_sk", city_key).drop(
        "named_sk", *_LOCATION_COLUMNS
    )
