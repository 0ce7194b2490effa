"""shelfspark: item catalogs from captured retailer and manufacturer web responses, on Spark."""

__version__ = "0.1.0"
