"""Data quality reports: source profiles, audit findings and their history across runs."""
