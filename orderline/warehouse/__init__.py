"""Build the star schema from staging data, update it incrementally and query it."""
