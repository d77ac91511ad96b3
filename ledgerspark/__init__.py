"""Bank ledger ETL on Spark: builds daily marts and the monthly trial balance from extracts."""

from ledgerspark.periods import Period
from ledgerspark.sources.books import Books
from ledgerspark.sources.warehouse import Warehouse

__all__ = ["Books", "Period", "Warehouse"]
