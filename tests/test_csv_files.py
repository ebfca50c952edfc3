"""Tests for reading, validating and loading CSV files. All test files are synthetic."""

import gzip
import random

import pytest

from ratecast.jobs.csv_load import (
    RATES_TABLE,
    check_csv_files,
    load_all_columns,
    load_csv_files,
)
from ratecast.jobs.exploration import run_exploration
from ratecast.jobs.forecast import run_forecast
from ratecast.jobs.incremental_load import IncrementalTotalsStore
from ratecast.operators import lookups
from ratecast.operators.profiling import describe_schema, with_inferred_types
from ratecast.plans.catalog import QUERIES
from ratecast.session import session_settings
from ratecast.sources.batch_tables import KeyedTable
from ratecast.sources.csv_folder import (
    read_headers,
    numbered_lines,
    read_csv_folder,
    write_csv_files,
)
from ratecast.sources.sinks import CsvOutput
from ratecast.sources.tables import SCHEMAS
from tests import made_up_tables
from tests.support import (
    Stopped,
    create_dataframe,
    collect_sorted_rows,
    stop,
    write_files,
)

SMALL_SPLIT_CONFIG = {
    "spark.sql.files.maxPartitionBytes": "2k",
    "spark.sql.files.openCostInBytes": "1",
}
HEADER = "Year,LocationAbbr,Data_Value\n"


@pytest.mark.parametrize("broadcast_limit", [lookups.BROADCAST_LIMIT_BYTES, 0])
def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, broadcast_limit):
    files = {
        "plain.csv": "Year,Data_Value\n2010,1\n2011\n2012,3,surplus\n",
        "sub folder/100% swapped.csv": '"data_value","Note","YEAR"\r\n"4","a, ""b""","2013"\r\n',
        "marked.csv": "\N{BYTE ORDER MARK}Year,Note\n2014,\n",
        "header only.csv": "Year,Data_Value",
        "empty.csv": "",
    }
    write_files(tmp_path, files)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"Note,Year\n c ,2015\n"))
    with session_settings(
        spark, {lookups.BROADCAST_LIMIT_SETTING: str(broadcast_limit)}
    ):
        df = read_csv_folder(spark, str(tmp_path))
    assert sorted(df.columns) == ["data_value", "note", "year"]
    assert collect_sorted_rows(df.select("year", "data_value", "note")) == [
        ("2010", "1", None),
        ("2011", None, None),
        ("2012", "3", None),
        ("2013", "4", 'a, "b"'),
        ("2014", None, None),
        ("2015", None, " c "),
    ]


def test_non_ascii_column_names_match_case_insensitively(spark, tmp_path):
    df = read_csv_folder(
        spark, write_files(tmp_path, {"a.csv": "Région\n1\n", "b.csv": "RÉGION\n2\n"})
    )
    assert (df.columns, collect_sorted_rows(df)) == (["région"], [("1",), ("2",)])


def test_type_inference_falls_back_to_string_on_one_non_numeric_value(spark, tmp_path):
    files = {
        "a.csv": "Year,Rate,Id,Note\n2010,1,1,1\n",
        "b.csv": "Note,Id,Rate,Year\n~,3000000000, 2.5e1,+2011\n",
    }
    typed_df = with_inferred_types(
        read_csv_folder(
            spark, write_files(tmp_path, files), ["year", "rate", "id", "note"]
        )
    )
    assert collect_sorted_rows(describe_schema(typed_df).drop("nullable")) == [
        (1, "year", "int"),
        (2, "rate", "double"),
        (3, "id", "bigint"),
        (4, "note", "string"),
    ]
    assert collect_sorted_rows(typed_df) == [
        (2010, 1.0, 1, "1"),
        (2011, 25.0, 3_000_000_000, "~"),
    ]


def test_file_split_across_partitions_keeps_header_and_all_rows(spark, tmp_path):
    write_files(
        tmp_path,
        {"long.csv": "Data_Value,Year\n" + "".join(f"{n},2015\n" for n in range(2000))},
    )
    with session_settings(spark, SMALL_SPLIT_CONFIG):
        df = read_csv_folder(spark, str(tmp_path), ["year", "data_value"])
        assert df.rdd.getNumPartitions() > 5
        assert collect_sorted_rows(df) == sorted(("2015", str(n)) for n in range(2000))


def test_numbered_lines_round_trip_across_part_files_and_input_splits(spark, tmp_path):
    lines_df = create_dataframe(
        spark, SCHEMAS["rate_csv_lines"], made_up_tables.awkward()["rate_csv_lines"]
    )
    write_csv_files(lines_df, str(tmp_path / "files"), lines_per_part=250)
    assert len(list(tmp_path.glob("files/file_id=-1/*/*.txt"))) == 4
    with session_settings(spark, SMALL_SPLIT_CONFIG), numbered_lines(
        spark, str(tmp_path / "files")
    ) as reloaded_df:
        assert collect_sorted_rows(reloaded_df) == collect_sorted_rows(lines_df)


def test_csv_output_round_trips_strings_exactly(spark, tmp_path):
    codes = made_up_tables.STATES + made_up_tables.STATES_WITH_LINE_BREAKS
    source_df = create_dataframe(
        spark,
        "code string, rate double",
        [(code, n / 7) for n, code in enumerate(codes)],
    )
    assert collect_sorted_rows(
        CsvOutput("codes", "Code string, Rate double").publish(source_df, str(tmp_path))
    ) == collect_sorted_rows(source_df)


def test_check_reports_validation_counts_per_file_path(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {"a b.csv": HEADER + "2010,AA,1\n\n2011,AA\n", "c.csv": "Year\n2010\n"},
    )
    report = check_csv_files(spark, input_dir, str(tmp_path / "out"))
    validation_pdf = (
        report["validation"]
        .join(report["paths"], "file_id")
        .toPandas()
        .sort_values("source_file")
    )
    assert [path.rsplit("/", 1)[1] for path in validation_pdf["source_file"]] == [
        "a b.csv",
        "c.csv",
    ]
    counts = validation_pdf[["empty_lines", "records", "short_records", "clean_rows"]]
    assert counts.values.tolist() == [[1, 2, 1, 1], [0, 1, 0, 0]]
    assert report["schemas"].count() == 4


def test_load_overwrites_table_and_quarantines_invalid_rows(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    load_csv_files(
        spark,
        write_files(tmp_path / "old", {"a.csv": HEADER + "2010,ZZ,9\n2010,ZZ,NA\n"}),
        out_dir,
    )
    files = {
        "file_id=1/a.csv": HEADER + "2011,AA,1.5\n2011,AA,~\n",
        "file_id=2/b.csv": "Year,Rate\n2012,3\n",
    }
    tables = load_csv_files(spark, write_files(tmp_path / "new", files), out_dir)
    assert collect_sorted_rows(tables["observations"]) == [
        (1, 2011, "AA", 1.5, None, None, None)
    ]
    assert collect_sorted_rows(
        tables["quarantine"].select("file_id", "year", "data_value", "reason")
    ) == [
        (1, "2011", "~", "value_unreadable"),
        (2, "2012", None, "value_missing"),
    ]


def test_records_are_loaded_or_quarantined_intact_regardless_of_field_count(
    spark, tmp_path
):
    invalid_lines = ["   ", "2011,AA,~,extra,fields", HEADER.strip()]
    lines = [
        HEADER.strip(),
        "2010,AA,1" + "," * 21_000,
        "",
        *invalid_lines,
        "2011,AA,3",
    ]
    input_dir = write_files(tmp_path / "in", {"a.csv": "\n".join(lines)})
    tables = load_csv_files(spark, input_dir, f"{tmp_path}/load")
    assert collect_sorted_rows(tables["quarantine"].select("line_text")) == sorted(
        zip(invalid_lines)
    )
    validation_row = check_csv_files(spark, input_dir, f"{tmp_path}/check")[
        "validation"
    ].first()
    assert (
        tables["observations"].count()
        == validation_row.records - len(invalid_lines)
        == 2
    )
    assert run_forecast(spark, input_dir, f"{tmp_path}/forecast").linear[
        "coefficients"
    ] == [2]
    assert run_exploration(spark, input_dir, f"{tmp_path}/report")["years"].count() == 2


def test_read_headers_avoids_full_scan_of_large_files(spark, tmp_path):
    body = random.Random(1).randbytes(2**20).hex("\n", 500)
    for name in ("year", "topic"):
        # Truncate each gzip file on purpose so that a full scan would fail.
        (tmp_path / f"{name}.csv.gz").write_bytes(
            gzip.compress(f"\n{name}\n{body}".encode(), 1)[:-99]
        )
    write_files(tmp_path, {"plain.csv": f"note\n{body}", "small.csv": "data_value\n1"})
    with session_settings(spark, SMALL_SPLIT_CONFIG):
        headers_df = read_headers(spark, str(tmp_path))
    assert collect_sorted_rows(headers_df.select("header")) == sorted(
        zip(["year", "topic", "note", "data_value"])
    )


def test_load_all_columns_infers_types_and_writes_queryable_table(spark, tmp_path):
    files = {
        "file_id=1/a.csv": "Year,Data_Value,Longitude,Latitude,Beds,File_ID\n2010,5, 7.5 ,2.5,12,x\n2009,5,,,many,\n",
        "file_id=2/b.csv": "Latitude,Data_Value,Year,Share\nnan,1e1,2011,.5\n",
    }
    out_dir = f"{tmp_path}/out"
    rates_df = load_all_columns(spark, write_files(tmp_path / "in", files), out_dir)[
        RATES_TABLE
    ]
    extra_columns_df = rates_df.select(
        "file_id", "_file_id", "beds", "share", "latitude"
    )
    assert [dtype for _, dtype in extra_columns_df.dtypes] == [
        "bigint",
        "string",
        "int",
        "double",
        "double",
    ]
    assert collect_sorted_rows(extra_columns_df) == [
        (1, "x", 12, None, 2.5),
        (2, None, None, 0.5, None),
    ]
    cells_df = QUERIES["geographic_distribution"](spark, out_dir)
    assert collect_sorted_rows(
        cells_df.select("cell_lon", "cell_lat", "mean_rate")
    ) == [(7, 2, 5.0), (None, None, 10.0)]
    assert QUERIES["sampled_yearly_rates"](spark, out_dir).count() == 2


def test_incremental_load_limits_files_per_run(spark, tmp_path):
    files = {f"file_id={n}/a.csv": HEADER + f"2010,AA,{n}\n" for n in range(1, 4)} | {
        "file_id=4/empty.csv": ""
    }
    store = IncrementalTotalsStore(spark, str(tmp_path / "store"))
    store.load_folder(write_files(tmp_path / "in", files), files_per_run=2)
    assert collect_sorted_rows(store.files().select("file_id", "run")) == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]
    assert collect_sorted_rows(store.rates()) == [("AA", 2010, 3, 3, 2.0)]


def test_incremental_load_is_idempotent_and_skips_duplicate_files(spark, tmp_path):
    original_csv = HEADER + "2010,AA,10\n2010,AA,20\n"
    reordered_csv = HEADER + "2010,AA,20\n2010,AA,10\n"
    store = IncrementalTotalsStore(spark, str(tmp_path / "store"))
    input_dir = write_files(tmp_path / "in", {"file_id=5/a.csv": original_csv})
    store.load_folder(input_dir)
    new_files = {
        "file_id=1/resent.csv": original_csv,
        "file_id=2/[odd] {name}.csv": reordered_csv,
        "file_id=3/c.csv": HEADER + "2011,,7\n",
    }
    write_files(tmp_path / "in", new_files)
    store.load_folder(input_dir)
    store.load_folder(input_dir)
    assert collect_sorted_rows(store.rates()) == [
        ("AA", 2010, 2, 4, 15.0),
        (None, 2011, 1, 1, 7.0),
    ]
    assert collect_sorted_rows(store.files().drop("fingerprint")) == [
        (1, "skipped", 5, 2),
        (2, "loaded", None, 2),
        (3, "loaded", None, 2),
        (5, "loaded", None, 1),
    ]


def test_incremental_load_recovers_from_failure_before_upsert(
    spark, tmp_path, monkeypatch
):
    store = IncrementalTotalsStore(spark, str(tmp_path / "store"))
    input_dir = write_files(tmp_path / "in", {"a.csv": HEADER + "2010,AA,10\n"})
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(KeyedTable, "upsert", stop)
        store.load_folder(input_dir)
    assert store.rates().isEmpty()
    store.load_folder(input_dir)
    assert collect_sorted_rows(store.rates()) == [("AA", 2010, 1, 1, 10.0)]
