"""Order-line analytics on Spark: from landed CSV exports to a star schema and its reports."""

__version__ = "0.1.0"
