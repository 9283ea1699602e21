"""The warehouse and its load pipelines: full, incremental and quality-gated."""
