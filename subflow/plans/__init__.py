"""Multi-table runs: full refresh, incremental batches and CSV export."""
