"""Read-only star schema checks: row counts, keys, totals, referential integrity and consistency."""
