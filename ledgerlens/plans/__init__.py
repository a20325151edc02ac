"""Runnable reports and jobs over a directory of ledger tables."""
