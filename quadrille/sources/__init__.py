"""Data sources and sinks: tables, CSV files, synthetic data and workspaces."""
