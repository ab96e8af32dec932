"""Transform the five string-typed staging tables into typed, deduplicated tables."""

from marketloom.cleaning.ads import ADS
from marketloom.cleaning.campaigns import CAMPAIGNS
from marketloom.cleaning.customers import DEFAULT_AS_OF, customer_rules
from marketloom.cleaning.orders import ORDERS
from marketloom.cleaning.posts import POSTS
from marketloom.cleaning.rules import CleaningRules
from marketloom.cleaning.tables import CleanTables, Source, all_rules, clean_tables

__all__ = [
    "ADS",
    "CAMPAIGNS",
    "DEFAULT_AS_OF",
    "ORDERS",
    "POSTS",
    "CleanTables",
    "CleaningRules",
    "Source",
    "all_rules",
    "clean_tables",
    "customer_rules",
]
