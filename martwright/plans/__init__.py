"""Jobs for batch ingestion, warehouse builds and incremental table updates. Every job is safe to rerun."""
