"""Force small test tables through the execution paths used for large tables."""

from contextlib import contextmanager
from unittest import mock

from orderline.session import changed_settings


@contextmanager
def paths_of_large_tables(spark):
    """Disable broadcast joins, and disable AQE coalescing so sorts keep many range partitions."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with changed_settings(spark, settings):
        with mock.patch("orderline.operators.joins.MIN_BROADCAST_BYTES", -1):
            yield
