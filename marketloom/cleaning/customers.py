"""Cleaning rules for the customer master."""

from __future__ import annotations

from datetime import date
from functools import cache, cached_property
from operator import le

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, trim, upper, when

from marketloom.cleaning.rules import CleaningRules
from marketloom.functions.columns import alias_columns
from marketloom.functions.dates import completed_years
from marketloom.functions.parsing import parse_count, parse_date
from marketloom.functions.tiers import Tiers
from marketloom.operators.dedup import nulls_highest_precedence
from marketloom.sources.staging import STAGING_CUSTOMERS

# Default as-of date for tenure and churn. Jobs never use the current date.
DEFAULT_AS_OF = date(2025, 1, 31)

# Uppercased values that count as opted in. Anything else is treated as opted out.
CONSENT_TRUE_VALUES = ("TRUE", "YES", "1", "T", "Y")

# Ages outside this range are treated as data entry errors.
YOUNGEST, OLDEST = 18, 100
AGE_GROUPS = Tiers(
    (le, 24, "18-24"),
    (le, 34, "25-34"),
    (le, 44, "35-44"),
    (le, 54, "45-54"),
    (le, 64, "55-64"),
    (le, OLDEST, "65+"),
    otherwise="Unknown",
)


class CustomerRules(CleaningRules):
    """Deduplicate by customer, preferring a non-null age, then a non-null state, then the latest signup date."""

    name = "clean_customer_master"
    staging = STAGING_CUSTOMERS
    id_columns = ("customer_id",)
    date_column = "signup_date"
    duplicate_key = ("customer_id",)

    def __init__(self, as_of: date) -> None:
        self.as_of = as_of

    def origin(self, spark: SparkSession, data_dir: str) -> str:
        return f"{super().origin(spark, data_dir)} as of {self.as_of}"

    def restate(self, clean_df: DataFrame) -> DataFrame:
        return clean_df.withColumn(
            "customer_tenure_years", completed_years("signup_date", lit(self.as_of))
        )

    @cached_property
    def precedence(self) -> list[Column]:
        return [
            isnotnull("age"),
            isnotnull("state"),
            *nulls_highest_precedence("signup_date"),
        ]

    @cached_property
    def tie_break(self) -> list[Column]:
        return [
            col("age"),
            col("state"),
            *nulls_highest_precedence(
                "customer_segment", "email_opt_in", "lifetime_orders"
            ),
        ]

    @cached_property
    def parsed(self) -> dict[str, Column]:
        return {
            "signup_date": parse_date(trim("signup_date")),
            "age": parse_count("age"),
            "lifetime_orders": parse_count("lifetime_orders"),
        }

    @cached_property
    def output(self) -> list[Column]:
        age = when(col("age").between(YOUNGEST, OLDEST), col("age"))
        return alias_columns(
            customer_id="customer_id",
            signup_date="signup_date",
            age=age,
            state=upper(trim("state")),
            customer_segment=trim("customer_segment"),
            email_opt_in=coalesce(
                upper(trim("email_opt_in")).isin(*CONSENT_TRUE_VALUES), lit(False)
            ),
            lifetime_orders="lifetime_orders",
            customer_tenure_years=completed_years("signup_date", lit(self.as_of)),
            age_group=AGE_GROUPS.label(age),
        )


@cache
def customer_rules(as_of: date = DEFAULT_AS_OF) -> CustomerRules:
    return CustomerRules(as_of)
