"""Data quality: declarative checks, freshness, reconciliation, and reports for debugging failures."""
