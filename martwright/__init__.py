"""Marketplace order analytics on Spark: from date-partitioned CSV batches to validated star-schema marts."""

__version__ = "0.1.0"
