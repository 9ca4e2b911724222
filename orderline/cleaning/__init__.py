"""Order-line cleaning and data quality reports."""
