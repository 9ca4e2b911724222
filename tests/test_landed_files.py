"""Tests for reading landed exports. The malformed files and records are synthetic."""

import csv
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderline.errors import MissingTableError
from orderline.functions.fields import MISSING_TOKENS
from orderline.schema import LANDED_TABLE, RAW_COLUMNS
from orderline.sources import landed
from orderline.sources.landing_folder import open_landed, read_landing_folder
from tests.support.builders import (
    DEFAULT_RAW_LINE,
    make_export_csv,
    make_landed_files,
    table,
)
from tests.support.compare import collect_single_row, get_physical_plan, rows, values

COLUMNS = list(RAW_COLUMNS)


def parse_accepted_records(spark, *contents):
    return landed.accepted_records(
        landed.parse_records(make_landed_files(spark, *contents))
    )


def test_columns_resolve_by_name_regardless_of_order(spark):
    files = make_export_csv({}), make_export_csv(
        {}, columns=["channel", *reversed(COLUMNS)]
    )
    assert (
        rows(parse_accepted_records(spark, *files), *COLUMNS)
        == [tuple(DEFAULT_RAW_LINE.values())] * 2
    )


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(alphabet='",\r\n\\ aé\x85', max_size=8), min_size=60, max_size=120
    ),
    st.sampled_from(
        [COLUMNS, [*COLUMNS[3:], *COLUMNS[:3]], [*COLUMNS[2:], *COLUMNS[:2]]]
    ),
)
def test_csv_module_output_round_trips(spark, texts, columns):
    overrides = [{"type": text} for text in texts]
    files = [
        make_export_csv(*overrides, columns=columns),
        make_export_csv(
            *overrides, columns=columns, quoting=csv.QUOTE_ALL, lineterminator="\n"
        )[:-1],
    ]
    records_df = landed.split_records(
        make_landed_files(spark, *files), records_per_chunk=7
    )
    expected = [
        (file_id, n, 0, text or None)
        for file_id in (1, 2)
        for n, text in enumerate(texts, 1)
    ]
    assert (
        rows(records_df, "file_id", "record_number", "extra_fields", "type") == expected
    )


def test_missing_tokens_parse_to_null_regardless_of_quoting(spark):
    overrides = [{"order_city": token, "sales": token} for token in MISSING_TOKENS]
    files = make_export_csv(*overrides), make_export_csv(
        *overrides, quoting=csv.QUOTE_ALL
    )
    assert (
        rows(parse_accepted_records(spark, *files), "order_city", "sales")
        == [(None, None)] * 12
    )


def test_long_field_is_not_truncated(spark):
    name = 'a "b", c\n' * 100_000
    assert values(
        parse_accepted_records(spark, make_export_csv({"product_name": name})),
        "product_name",
    ) == [name]


def test_malformed_records_are_quarantined_with_position_and_reason(spark):
    header, valid, unparseable = make_export_csv(
        {}, {"sales": "1,5", "latitude": "?"}
    ).splitlines()
    content = b"\n".join(
        [b"", header, b"1,2", b" ", valid + b",", unparseable, b"", valid]
    )
    parsed_df = landed.parse_records(make_landed_files(spark, content))
    assert rows(landed.quarantined_records(parsed_df)) == [
        (1, 1, "too few fields"),
        (1, 2, "too many fields"),
        (1, 3, "unreadable number: sales,latitude"),
    ]
    assert landed.accepted_records(parsed_df).count() == 1


def test_record_counts_and_parsed_records_yield_same_quarantine_with_duplicate_files(
    spark,
):
    # The invalid amount and header are synthetic test data.
    files_df = make_landed_files(
        spark, make_export_csv({}, {"sales": "?"}, {}), b"Order Id\n1\n", b""
    )
    parsed_df = landed.parse_records(files_df.union(files_df))
    counts_df = landed.tally_records(parsed_df)
    assert values(counts_df, "record_count") == [1] * 6 + [4]
    for name, expected_df in landed.build_quarantine_tables(parsed_df).items():
        assert rows(landed.build_quarantine_tables(counts_df)[name]) == rows(
            expected_df
        )


def test_quote_in_unquoted_field_is_literal(spark):
    content = make_export_csv({"product_name": "inch"}, {"product_name": "a, b"})
    records_df = parse_accepted_records(spark, content.replace(b"inch", b'5" pipe'))
    assert values(records_df, "product_name") == ['5" pipe', "a, b"]


def test_header_check_reports_missing_unexpected_and_duplicate_columns(spark):
    files_df = make_landed_files(
        spark,
        make_export_csv(columns=[*COLUMNS, "zone", "channel", "zone"]),
        make_export_csv({}, columns=[*COLUMNS[2:], "SALES!"]),
        b"\r\n",
    )
    assert rows(landed.check_headers(files_df).drop("file_name")) == [
        (1, 54, "", "channel,zone", "", True),
        (2, 50, "order_id,order_item_id", "", "sales", False),
        (3, 0, ",".join(sorted(COLUMNS)), "", "", False),
    ]
    reasons = dict(
        rows(landed.rejected_files(landed.parse_records(files_df)), "file_id", "reason")
    )
    assert reasons.keys() == {2, 3}
    assert (
        reasons[2] == "missing columns: order_id,order_item_id; clashing columns: sales"
    )
    assert landed.split_records(files_df).count() == 0


def test_open_landed_reads_csv_files_from_folder(spark, tmp_path):
    (tmp_path / "January.CSV").write_bytes(make_export_csv({}))
    (tmp_path / "notes.txt").write_text("not an export")
    file = collect_single_row(open_landed(spark, str(tmp_path)))
    assert (file.file_name, file.content) == ("January.CSV", make_export_csv({}))


@pytest.mark.parametrize("name", ["", "absent"])
def test_empty_or_missing_folder_raises(spark, tmp_path, name):
    with pytest.raises(MissingTableError, match="neither CSV files"):
        open_landed(spark, str(tmp_path / name))


@pytest.mark.parametrize(("largest_file", "is_shuffled"), [(2**31, True), (1, False)])
def test_records_are_repartitioned_only_if_one_file_could_cause_skew(
    spark, monkeypatch, sample_dir, largest_file, is_shuffled
):
    monkeypatch.setattr(landed, "_MAX_FILE_BYTES", largest_file)
    records_df = landed.split_records(open_landed(spark, sample_dir))
    assert ("Exchange" in get_physical_plan(records_df)) == is_shuffled


def test_reading_folder_in_splits_matches_whole_file_table(
    spark, folder, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "30000"})
    rng = random.Random(0)
    texts = ["".join(rng.choices('",\r\n é', k=rng.randrange(7))) for _ in range(300)]
    overrides = [{"type": text, "sales": rng.choice([1, 2, 3, "?"])} for text in texts]
    contents = {
        "a b+c.csv": b"\n" * 9
        + make_export_csv(*overrides, columns=["two\nlines", *COLUMNS]),
        "strays.csv": make_export_csv(*overrides[:60]).replace(b"Lantern", b'"5 in')[
            :-2
        ],
        "headless.csv": make_export_csv(*overrides[:20]).partition(b"\n")[2],
        "empty.csv": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)

    def parse_and_collect(name, files_df):
        parsed_df = folder.write(name, landed.parse_records(files_df))
        tables = (
            landed.accepted_records(parsed_df),
            *landed.build_quarantine_tables(parsed_df).values(),
        )
        return [rows(df.drop("file_id")) for df in tables]

    splits_df = folder.write(
        "parts", read_landing_folder(spark, str(tmp_path), lines_per_block=2.6)
    )
    whole_files_df = table(
        spark,
        LANDED_TABLE,
        *[{"file_name": n, "content": c} for n, c in contents.items()],
    )
    accepted_lines, rejected, quarantined = parse_and_collect(
        "from_table", whole_files_df
    )
    assert parse_and_collect("from_folder", splits_df) == [
        accepted_lines,
        rejected,
        quarantined,
    ]
    assert (len(accepted_lines) > 200, len(rejected), len(quarantined) > 50) == (
        True,
        2,
        True,
    )
    assert splits_df.count() > 100


def test_integers_with_zero_fraction_are_accepted_only_when_enabled(spark):
    overrides = [{"order_zipcode": code} for code in ("725.0", "725.5", ".0")]
    files_df = make_landed_files(spark, make_export_csv(*overrides))
    for zero_fractions, zip_codes in [(False, []), (True, [725])]:
        parsed_df = landed.parse_records(
            files_df, landed.ParsingRules(zero_fractions=zero_fractions)
        )
        assert values(landed.accepted_records(parsed_df), "order_zipcode") == zip_codes
