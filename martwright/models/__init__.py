"""The 19 models: staging, current state, the star schema and the KPI tables."""
