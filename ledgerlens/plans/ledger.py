"""Lazily built inputs shared by the reports over one directory of tables."""

from __future__ import annotations

from functools import cached_property
from typing import TypedDict

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import budget, cells, cleaning, forecast, spending, validation
from ledgerlens.sources import tables
from ledgerlens.sources.store import checkpointed


class LedgerSource(TypedDict, total=False):
    """What a report reads in place of all deliveries: a stored cleaned ledger, chosen months, or both."""

    tx: DataFrame
    window: cells.ReportingWindow


class LedgerData:
    """The tables of one data directory and the frames most reports derive from.

    Nothing is computed until a report runs an action; the properties only
    build plans, once each. ``tx`` may be given to run the reports over a
    stored cleaned ledger instead of cleaning the raw deliveries.

    With ``share_cells`` the monthly cells are computed once, eagerly, and
    checkpointed to the session's checkpoint folder. Reports that combine
    several aggregations of the cells use it, so the ledger is de-duplicated
    and aggregated once rather than once per branch of the plan.

    With ``window`` only the transactions of its months count, and it takes the
    place of each account's own reporting window.

    Budget joins use ``shared_budgets`` and ``own_budgets``, which check the
    budget table for duplicate categories first and then warn, fail or
    carry on as ``on_budget_duplicates`` says.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        tx: DataFrame | None = None,
        share_cells: bool = False,
        on_budget_duplicates: str = "warn",
        window: cells.ReportingWindow | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._tx = tx
        self.share_cells = share_cells
        self.on_budget_duplicates = on_budget_duplicates
        self.window = window

    @cached_property
    def raw(self) -> DataFrame:
        return tables.read_ledger_txns(self.spark, self.data_dir)

    @cached_property
    def tx(self) -> DataFrame:
        tx = self._tx if self._tx is not None else cleaning.clean_ledger(self.raw)
        return tx if self.window is None else tx.where(self.window.holds())

    @cached_property
    def category_budgets(self) -> DataFrame:
        return tables.read_category_budgets(self.spark, self.data_dir)

    @cached_property
    def account_budgets(self) -> DataFrame:
        return tables.read_account_budgets(self.spark, self.data_dir)

    @cached_property
    def shared_budgets(self) -> DataFrame:
        """``category_budgets`` once checked for duplicate categories, for joining."""
        return validation.check_budget_duplicates(self.category_budgets, "category_budgets", self.on_budget_duplicates)

    @cached_property
    def own_budgets(self) -> DataFrame:
        """``account_budgets`` once checked for duplicate categories, for joining."""
        return validation.check_budget_duplicates(self.account_budgets, "account_budgets", self.on_budget_duplicates)

    @cached_property
    def accounts(self) -> DataFrame:
        return tables.read_accounts(self.spark, self.data_dir)

    @cached_property
    def cells(self) -> DataFrame:
        c = cells.ledger_cells(self.tx)
        if not self.share_cells:
            return c
        # Persisted first, the cells are computed once: the checkpoint writes
        # them from the cached blocks, which are released once it is reliable.
        c.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return checkpointed(c)
        finally:
            c.unpersist()

    @cached_property
    def windows(self) -> DataFrame:
        return cells.account_windows(self.cells) if self.window is None else self.window.of_accounts(self.cells)

    @cached_property
    def spend(self) -> DataFrame:
        return spending.category_monthly_spend(self.cells)

    @cached_property
    def bva(self) -> DataFrame:
        return budget.budget_vs_actual(self.spend, self.shared_budgets)

    @cached_property
    def trend(self) -> DataFrame:
        return forecast.trend_sums(self.spend, self.windows)

    @cached_property
    def forecast_vs_budget(self) -> DataFrame:
        return forecast.forecast_vs_budget(forecast.forecast_next_month(self.trend), self.shared_budgets)
