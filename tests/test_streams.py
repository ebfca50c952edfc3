"""Tests for streaming jobs, including recovery from failures around a write. All input is synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ratecast import cli
from ratecast.operators.cleaning import clean
from ratecast.sources.batch_tables import AppendTable
from ratecast.sources.tables import SCHEMAS
from ratecast.streaming.revisions import BandAlerts, RevisionActivity
from ratecast.streaming.runner import StreamOptions, read_file_stream
from tests.made_up_tables import message
from tests.support import (
    create_arrow_table,
    computed_frames,
    create_dataframe,
    collect_sorted_rows,
    stop,
    write_files,
)

RATE_KEY = (1, "Stroke", "Overall", 2015)
MONDAY = datetime(2021, 3, 1)
LATER = datetime(2021, 9, 1)
STREAM_OPTIONS = StreamOptions(state_partitions=2)


def make_rate_row(year: int, value: float) -> dict:
    series_fields = {
        "locationabbr": "AA",
        "locationid": 1,
        "topic": "Stroke",
        "stratification1": "Overall",
    }
    return series_fields | {"year": str(year), "data_value": str(value)}


RATE_BATCHES = [
    [make_rate_row(2010, 10)],
    [make_rate_row(2010, 30), make_rate_row(2011, 30)],
    [make_rate_row(2012, 40), {}],
]
INSIDE = message(2, MONDAY.replace(day=2), "70")
OUTSIDE = message(3, MONDAY.replace(day=3), "500")
# The withdrawal was published first but arrives last, together with duplicates of the other two messages.
MESSAGE_BATCHES = [
    [INSIDE],
    [OUTSIDE] * 3,
    [message(1, MONDAY, None, received_at=LATER), INSIDE, OUTSIDE],
]
CSV_FILES = [f"Year,Data_Value\n{year},1\n" for year in (2010, 2011, 2012)]
EXPECTED_FORECAST_ROWS = [
    (year, 0, None, *[10.0 * (year - 2008)] * 3) for year in range(2021, 2031)
]

# Stream name -> (three input batches, expected final output rows).
CASES = {
    "csv_ingest": (
        CSV_FILES,
        [(n, 2010 + n, None, 1.0, None, None, None) for n in range(3)],
    ),
    "national_trend": (
        RATE_BATCHES,
        [(2010 + n, 1 + (n == 0), 20.0 + 10 * n, None, None, None) for n in range(3)]
        + EXPECTED_FORECAST_ROWS,
    ),
    "state_forecasts": (RATE_BATCHES, [("AA", 4, 3, 27.5, 220.0)]),
    "latest_revisions": (MESSAGE_BATCHES, [(*RATE_KEY, 3, False, 500.0, 3)]),
    "revision_activity": (MESSAGE_BATCHES, [(MONDAY.date(), "AA", 3, 1, 1)]),
    "band_alerts": (MESSAGE_BATCHES, [(3, *RATE_KEY, 500.0, 70.0, 70.0)]),
}


def write_input_batch(
    input_dir: Path, batch_id: int, batch: str | list[dict], schema: str
) -> None:
    input_dir.mkdir(exist_ok=True)
    if isinstance(batch, str):
        write_files(input_dir, {f"file_id={batch_id}/extract.csv": batch})
    else:
        pq.write_table(
            create_arrow_table(schema, batch), input_dir / f"{batch_id}.parquet"
        )


@pytest.mark.parametrize("name", cli.STREAMS)
def test_output_is_exactly_once_with_failures_before_and_after_write(
    spark, tmp_path, monkeypatch, name
):
    job_class, file_format, schema = cli.STREAMS[name]
    batches, expected = CASES[name]
    job = job_class(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "watched"
    if isinstance(job, BandAlerts):
        job.fit(
            clean(
                create_dataframe(
                    spark, SCHEMAS["mortality_rates"], sum(RATE_BATCHES, [])
                )
            )
        )
    original_append = AppendTable.append

    def run_stream():
        job.start(
            read_file_stream(spark, str(input_dir), schema, file_format), STREAM_OPTIONS
        ).awaitTermination()

    for batch_id, failing_append in enumerate(
        [stop, lambda *args: stop(original_append(*args))]
    ):
        write_input_batch(input_dir, batch_id, batches[batch_id], schema)
        with monkeypatch.context() as patch, pytest.raises(Exception, match="Stopped"):
            patch.setattr(AppendTable, "append", failing_append)
            run_stream()
        run_stream()
    write_input_batch(input_dir, 2, batches[2], schema)
    run_stream()
    assert collect_sorted_rows(job.read()) == [pytest.approx(row) for row in expected]


def test_messages_are_partially_deduplicated_before_shuffle(spark, tmp_path):
    schema = SCHEMAS["rate_revisions"]
    write_input_batch(
        tmp_path / "watched",
        0,
        [message(1, MONDAY, "1")] * 30_000 + [message(2, MONDAY, "2")],
        schema,
    )
    job = RevisionActivity(spark, str(tmp_path / "job"))
    query = job.start(
        read_file_stream(spark, str(tmp_path / "watched"), schema), STREAM_OPTIONS
    )
    query.awaitTermination()
    (dedupe_operator,) = (
        op
        for op in query.recentProgress[0].stateOperators
        if op.operatorName == "dedupe"
    )
    assert dedupe_operator.customMetrics["numDroppedDuplicateRows"] < 10
    assert collect_sorted_rows(job.read()) == [(MONDAY.date(), "AA", 2, 0, 0)]


def test_micro_batch_reads_only_alert_files_for_matching_weeks(spark, tmp_path):
    schema = SCHEMAS["rate_revisions"]
    job = BandAlerts(spark, str(tmp_path / "job"))
    job.fit(
        clean(
            create_dataframe(spark, SCHEMAS["mortality_rates"], sum(RATE_BATCHES, []))
        )
    )
    for batch_id, batch in enumerate([[OUTSIDE, message(4, LATER, "600")], [OUTSIDE]]):
        write_input_batch(tmp_path / "watched", batch_id, batch, schema)
        with computed_frames() as computed_dfs:
            job.start(
                read_file_stream(spark, str(tmp_path / "watched"), schema),
                STREAM_OPTIONS,
            ).awaitTermination()
    assert (
        len(
            {
                file
                for df in computed_dfs
                for file in df.inputFiles()
                if "/alerts/" in file
            }
        )
        == 1
    )
    assert len(job.read().inputFiles()) == job.read().count() == 2


def test_band_alerts_require_fitted_trends(spark, tmp_path):
    with pytest.raises(RuntimeError, match="Fit the trends"):
        BandAlerts(spark, str(tmp_path)).start(
            read_file_stream(spark, str(tmp_path), SCHEMAS["rate_revisions"])
        )


def test_stream_commands_process_shared_input_directory_independently(
    spark, tmp_path, capsys
):
    write_input_batch(
        tmp_path / "rates", 0, sum(RATE_BATCHES, []), SCHEMAS["mortality_rates"]
    )
    write_input_batch(
        tmp_path / "watched", 0, sum(MESSAGE_BATCHES, []), SCHEMAS["rate_revisions"]
    )
    path_args = [
        "--rates",
        f"{tmp_path}/rates",
        "--data-path",
        f"{tmp_path}/watched",
        "--out-dir",
        f"{tmp_path}/job",
    ]
    cli.main(["stream", "band_alerts", *path_args])
    assert "500.0" in capsys.readouterr().out
    cli.main(["stream", "revision_activity", *path_args])
    assert str(MONDAY.date()) in capsys.readouterr().out
