"""The analyses: functions from DataFrames to a DataFrame.

    cleaning    raw deliveries to the cleaned ledger and its quarantine
    cells       the base aggregate per account, month, type and category
    cashflow    income, expenses, net savings and savings rates
    spending    spending by category and row-level ledger views
    budget      budget cells, overspend, compliance and matrices
    forecast    per-category trends and next-month forecasts
    insights    rule-based insights, KPI cards and recommendations
    profile     shape, missing and distinct values, statistics
    validation  checks of budgets and account references
"""
