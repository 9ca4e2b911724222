"""Profile raw data before cleaning: shape, grain, value distributions and data quality issues."""
