"""Labels and thresholds the analyses match on.

Type and category labels are compared exactly (case-sensitive) after white
space is stripped.
"""

from __future__ import annotations

KEY = "account_id"

INCOME = "Income"
EXPENSE = "Expense"
SALARY = "Salary"
SIDE_INCOME = "Side Income"

# Savings-rate bands, in percent: at or above TARGET is healthy, at or above
# FLOOR is a warning, below FLOOR is critical.
SAVINGS_TARGET = 20.0
SAVINGS_FLOOR = 10.0

# A category's spending trend is Increasing above this slope (rand per
# month), Decreasing below its negative, otherwise Stable.
TREND_THRESHOLD = 50

# A category over budget in this many months or more is a critical alert.
OVERSPEND_MIN_MONTHS = 2

# Share of budget cells within budget, in percent, that counts as on target.
COMPLIANCE_TARGET = 70.0

# Default months shown by the wide history reports.
DEFAULT_PERIODS = ("2024-10-01", "2024-11-01", "2024-12-01")

# Categories whose monthly average the recommendations report.
DEFAULT_AVERAGE_CATEGORIES = ("Food", "Clothing", "Entertainment", "Savings", "Side Income")
