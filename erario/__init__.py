"""Spark jobs for a tax administration: returns, ledgers, payment plans, withholdings and freight."""

__version__ = "0.1.0"
