"""Ingest landed files into clean order lines, and report rejected files and records."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderline.cleaning.findings import unreadable_times
from orderline.cleaning.steps import clean_kept_columns, drop_columns
from orderline.functions.text import squeeze_whitespace
from orderline.schema import CLEAN_COLUMNS
from orderline.sources import landed as export
from orderline.sources.landed import EXTRAS_COLUMN, DEFAULT_PARSING_RULES, ParsingRules
from orderline.sources.sealing import write_encrypted
from orderline.sources.workspace import temporary_folder


@dataclass(frozen=True)
class IngestionResult:
    """Materialized records from landed files, and the rules used to parse them."""

    parsed: DataFrame
    rules: ParsingRules

    def raw_lines(self) -> DataFrame:
        """Return the accepted records before cleaning."""
        return export.accepted_records(self.parsed)

    def clean_lines(self) -> DataFrame:
        """Clean the accepted records, appending any extra columns after the standard ones."""
        extra_names = self.rules.extra_columns
        clean_df = clean_kept_columns(
            self.raw_lines(), [EXTRAS_COLUMN] if extra_names else []
        )
        extras = [
            squeeze_whitespace(col(EXTRAS_COLUMN)[i]).alias(name)
            for i, name in enumerate(extra_names)
        ]
        return clean_df.select(*CLEAN_COLUMNS, *extras)

    def findings(self, tally: DataFrame | None = None) -> dict[str, DataFrame]:
        """Return the `rejected_files`, `quarantined_records` and `unreadable_times` tables.

        Pass the result of `tally_records` as `tally` if it has already been computed.
        """
        quarantine_tables = export.build_quarantine_tables(
            self.parsed if tally is None else tally
        )
        return {
            **quarantine_tables,
            "unreadable_times": unreadable_times(self.raw_lines()),
        }


@contextmanager
def take_in(
    landed: DataFrame,
    rules: ParsingRules = DEFAULT_PARSING_RULES,
    all_columns: bool = False,
) -> Iterator[IngestionResult]:
    """Parse the files once into shared scratch storage, for reuse within the `with` block.

    Columns that cleaning drops are stored only if `all_columns` is set, in which case the PII
    columns are encrypted.
    """
    parsed = export.parse_records(landed, rules)
    with temporary_folder(landed.sparkSession, "intake") as scratch:
        if all_columns:
            materialized = write_encrypted(scratch, "records", parsed)
        else:
            materialized = scratch.write("records", drop_columns(parsed))
        yield IngestionResult(materialized, rules)
