"""ledgerlens: household-ledger analytics as lazy Spark DataFrame operators.

The package cleans raw income and expense deliveries of many accounts,
summarises cash flow and savings rates, compares spending with monthly
category budgets, forecasts next month's spending per category and turns
the results into rule-based insights. Every operator is a function from
DataFrames to a DataFrame built from Spark's built-in expressions, so one
job covers any number of accounts and months.

Layout:
    functions/   column expressions shared by the operators
    sources/     table schemas, readers and writers of stored tables
    operators/   the analyses, DataFrame in, DataFrame out
    plans/       runnable reports and jobs over a directory of tables
    streaming/   incremental cleaning and continuously updated reports
"""

__version__ = "0.1.0"
