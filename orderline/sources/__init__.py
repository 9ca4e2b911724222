"""Readers and writers for table folders, landed exports, CSV, the catalog and databases."""
