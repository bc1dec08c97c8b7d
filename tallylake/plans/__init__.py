"""Multi-stage pipelines with logging, retries and resume support: the daily warehouse and end-to-end pipelines."""
