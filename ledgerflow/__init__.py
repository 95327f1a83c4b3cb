"""ledgerflow: a Spark-native change-data-capture and reporting library for banking feeds.

Change events for customers, accounts and transactions are cleaned and validated
(bronze), folded into history and current-state tables (silver), and summarised into
reports (gold).  Every stage is a DataFrame -> DataFrame function so the same code runs
in batch jobs and inside Structured Streaming micro-batches.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
