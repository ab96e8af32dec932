"""Container that passes the five clean tables to reports and models as one argument."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketloom.cleaning.ads import ADS
from marketloom.cleaning.campaigns import CAMPAIGNS
from marketloom.cleaning.customers import DEFAULT_AS_OF, CustomerRules, customer_rules
from marketloom.cleaning.orders import ORDERS
from marketloom.cleaning.posts import POSTS
from marketloom.cleaning.rules import CleaningRules
from marketloom.sources.stored import StoredTable


def all_rules(as_of: date = DEFAULT_AS_OF) -> tuple[CleaningRules, ...]:
    return CAMPAIGNS, ADS, POSTS, ORDERS, customer_rules(as_of)


class CleanTables:
    """Lazily load each clean table with a function that maps a table name to a DataFrame.

    ``CleanTables(spark.table)`` reads them from a catalog.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]) -> None:
        self._open = load_table
        # Optional precomputed per-customer totals, shared across reports.
        self.buyer_totals: DataFrame | None = None
        # Optional precomputed distinct (transaction_id, customer_id) pairs, covering at least ids shared by customers.
        self.shared_ids: DataFrame | None = None
        # The same tables split into disjoint sets of customers, if pre-partitioned.
        self.parts: Sequence[CleanTables] = ()
        # The number of buckets, if orders and customers are both bucketed by customer.
        self.buckets: int | None = None

    @classmethod
    def from_staging(
        cls, spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
    ) -> CleanTables:
        """Clean the staging tables on the fly; Spark parses only the columns that a report uses."""
        rules_by_name = {rules.name: rules for rules in all_rules(as_of)}
        return cls(
            lambda name: rules_by_name[name].clean(
                rules_by_name[name].staging.read(spark, data_dir)
            )
        )

    @classmethod
    def from_stored(
        cls,
        spark: SparkSession,
        output_dir: str,
        as_of: date | None = None,
        with_updates: bool = True,
    ) -> CleanTables:
        """Read the tables in ``output_dir``, preferring their updated versions unless ``with_updates`` is false.

        Tenure is recomputed if ``as_of`` is given; otherwise the stored value is used.
        """
        rules_by_name = {
            rules.name: rules for rules in all_rules(as_of or DEFAULT_AS_OF)
        }

        def load_table(name: str) -> DataFrame:
            updated = StoredTable(spark, output_dir, rules_by_name[name].updated_name)
            df = (
                updated
                if with_updates and updated.exists()
                else StoredTable(spark, output_dir, name)
            ).read()
            df = df.drop(
                *(
                    metadata_column
                    for metadata_column in df.columns
                    if metadata_column.startswith("_")
                )
            )
            return rules_by_name[name].restate(df) if as_of else df

        return cls(load_table)

    @cached_property
    def campaigns(self) -> DataFrame:
        return self._open(CAMPAIGNS.name)

    @cached_property
    def ads(self) -> DataFrame:
        return self._open(ADS.name)

    @cached_property
    def posts(self) -> DataFrame:
        return self._open(POSTS.name)

    @cached_property
    def orders(self) -> DataFrame:
        return self._open(ORDERS.name)

    @cached_property
    def customers(self) -> DataFrame:
        return self._open(CustomerRules.name)

    @property
    def bucketed(self) -> bool:
        return self.buckets is not None

    @property
    def dated_orders(self) -> DataFrame:
        return self.orders.filter("transaction_date IS NOT NULL")


Source = str | CleanTables


def clean_tables(spark: SparkSession, source: Source) -> CleanTables:
    """Return ``source`` if it is already a ``CleanTables``; otherwise build one from that staging directory."""
    return (
        source
        if isinstance(source, CleanTables)
        else CleanTables.from_staging(spark, source)
    )
