"""Check that PII values from the default raw line do not leak into output files."""

from pathlib import Path

import pyarrow.parquet as pq

from orderline.schema import PII_COLUMNS
from tests.support.builders import DEFAULT_RAW_LINE


def assert_no_personal_data(directory):
    part_files = [path for path in Path(directory).rglob("part-*") if path.is_file()]
    assert part_files
    for path in part_files:
        text = (
            path.read_text()
            if path.suffix == ".csv"
            else str(pq.read_table(path).to_pylist())
        )
        assert not [
            column for column in PII_COLUMNS if str(DEFAULT_RAW_LINE[column]) in text
        ]
