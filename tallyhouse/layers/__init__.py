"""On-demand views of the raw, staged and cleansed retail tables, and previews of individual cleansing rules."""
