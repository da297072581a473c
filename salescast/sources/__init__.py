"""Sources: declared schemas, table readers and the ingest jobs that turn
raw deliveries into clean tables."""

from salescast.sources.schemas import (
    FORECAST_WEEKS_SCHEMA,
    SALES_SCHEMA,
    STORE_FEATURES_SCHEMA,
    STORES_SCHEMA,
    TABLE_SCHEMAS,
)
from salescast.sources.tables import RetailTables, read_csv, read_sales_csv, read_table

__all__ = [
    "FORECAST_WEEKS_SCHEMA",
    "SALES_SCHEMA",
    "STORE_FEATURES_SCHEMA",
    "STORES_SCHEMA",
    "TABLE_SCHEMAS",
    "RetailTables",
    "read_csv",
    "read_sales_csv",
    "read_table",
]
