"""Schemas, readers and writers of ledger tables."""

from ledgerlens.sources.schemas import (
    ACCOUNT_BUDGETS_SCHEMA,
    ACCOUNTS_SCHEMA,
    CATEGORY_BUDGETS_SCHEMA,
    CLEAN_LEDGER_COLUMNS,
    CLEAN_LEDGER_SCHEMA,
    LEDGER_TXNS_SCHEMA,
    QUARANTINE_SCHEMA,
)
from ledgerlens.sources.tables import (
    read_account_budgets,
    read_accounts,
    read_category_budgets,
    read_ledger_txns,
    read_table,
)

__all__ = [
    "ACCOUNTS_SCHEMA",
    "ACCOUNT_BUDGETS_SCHEMA",
    "CATEGORY_BUDGETS_SCHEMA",
    "CLEAN_LEDGER_COLUMNS",
    "CLEAN_LEDGER_SCHEMA",
    "LEDGER_TXNS_SCHEMA",
    "QUARANTINE_SCHEMA",
    "read_account_budgets",
    "read_accounts",
    "read_category_budgets",
    "read_ledger_txns",
    "read_table",
]
