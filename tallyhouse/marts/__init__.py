"""Reports for the finance, marketing and HR data marts."""
