"""Marketing analytics on Spark: from raw, string-typed exports to clean tables, reports and models."""

from marketloom.cleaning import CleanTables
from marketloom.session import build_session
from marketloom.sources.stored import StoredTable

__all__ = ["CleanTables", "StoredTable", "build_session"]
