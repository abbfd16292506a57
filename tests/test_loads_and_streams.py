"""Raw-table reloads, census vintage sync, the refresh sequence, and streaming
ingest that resumes after a stop."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from incidentgrid.plans import jobs, stream_jobs
from incidentgrid.plans.pipeline import LandedPipeline, SourceFilePipeline
from incidentgrid.plans.refresh import Refresh, current_rows, missing_vintages, replace_years
from incidentgrid.plans.storage import TableStore
from incidentgrid.sources.offenses import OFFENSE_COLUMNS, RAW_COLUMNS, scan_offense_csv
from incidentgrid.streaming import offense_stream as streams
from tests.conftest import assert_same_rows

UTC = dt.timezone.utc
T_OLD = dt.datetime(2026, 1, 1, tzinfo=UTC)
T_NEW = dt.datetime(2027, 1, 10, tzinfo=UTC)
RAW_SCHEMA = ", ".join(f"{c} string" for c in OFFENSE_COLUMNS) + ", _loaded_at timestamp"
LANDED_SCHEMA = RAW_SCHEMA + ", source_file string"


def offense(case, label, loaded=T_OLD, source=None):
    row = {c: None for c in OFFENSE_COLUMNS}
    row.update(case_number=case, report_month_year=label, offense_count="1")
    values = [row[c] for c in OFFENSE_COLUMNS] + [loaded]
    return tuple(values + ([source] if source is not None else []))


def test_replace_years_deletes_by_raw_label_suffix(spark):
    old = spark.createDataFrame([
        offense("a", "March 2022"), offense("b", "March 2023"), offense("c", None),
        offense("d", "March 2023 "), offense("e", "MARCH 2023"),
    ], RAW_SCHEMA)
    landed = spark.createDataFrame([
        offense("b", "March 2023", T_OLD, "offenses_2023.csv"),
        offense("c", None, T_OLD, "offenses_2023.csv"),
        offense("z", "March 2023", dt.datetime(2025, 1, 1, tzinfo=UTC), "offenses_2023.csv"),
        offense("y", "March 2022", T_OLD, "offenses_2022.csv"),
    ], LANDED_SCHEMA)
    out = replace_years(old, landed, [2023], T_NEW).collect()
    got = sorted((r.case_number, r._loaded_at == T_NEW.replace(tzinfo=None)) for r in out)
    # 2023 labels ending in the year are replaced; NULL and trailing-space labels
    # survive beside their reloaded copies; the superseded landing 'z' is absent.
    assert got == [("a", False), ("b", True), ("c", False), ("c", True), ("d", False)]


def test_reloading_an_empty_year_clears_it(spark):
    old = spark.createDataFrame([offense("a", "March 2022"), offense("b", "March 2023")], RAW_SCHEMA)
    landed = spark.createDataFrame([offense("y", "March 2022", T_OLD, "offenses_2022.csv")], LANDED_SCHEMA)
    out = replace_years(old, landed, [2023], T_NEW).collect()
    assert [r.case_number for r in out] == ["a"]


def test_reload_is_idempotent_on_clean_labels(spark):
    landed = spark.createDataFrame([offense("b", "March 2023", T_OLD, "offenses_2023.csv"),
                                    offense("b", "March 2023", T_OLD, "offenses_2023.csv")], LANDED_SCHEMA)
    old = spark.createDataFrame([offense("a", "March 2022")], RAW_SCHEMA)
    once = replace_years(old, landed, [2023], T_NEW)
    twice = replace_years(once, landed, [2023], T_NEW)
    assert_same_rows(twice.collect(), once.collect())
    assert once.count() == 3


def test_current_rows_drop_superseded_copies(spark):
    landed = spark.createDataFrame([
        offense("a", "x", T_OLD, "offenses_2025.csv"), offense("a", "x", T_NEW, "offenses_2025.csv"),
        offense("b", "x", T_OLD, "offenses_2024.csv"),
    ], LANDED_SCHEMA)
    got = sorted((r.case_number, r.source_file) for r in current_rows(landed).collect())
    assert got == [("a", "offenses_2025.csv"), ("b", "offenses_2024.csv")]


def test_current_rows_stay_where_they_are_read(spark):
    landed = spark.createDataFrame(spark.sparkContext.parallelize([("offenses_2025.csv", T_NEW)] * 40, 4),
                                   "source_file string, _loaded_at timestamp")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(limit, "-1")
    try:
        counts = current_rows(landed).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset(limit)
    assert [r["count"] for r in counts] == [10] * 4


def test_a_large_partition_is_written_by_several_tasks(spark, scratch):
    rows = spark.range(200_000, numPartitions=1).select(F.sha2(F.col("id").cast("string"), 256).alias("text"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "1m")
    try:
        stored = TableStore(spark, scratch).write(rows, "texts", {"kind": F.lit("one")})
    finally:
        spark.conf.unset(size)
    assert 4 < len(stored.inputFiles()) <= 32 and stored.count() == 200_000



def test_missing_vintages(spark):
    stored = spark.createDataFrame([("2022",), ("2024",)], "acs_year string")
    assert [r.acs_year for r in missing_vintages(spark, stored, 2022, 2025).orderBy("acs_year").collect()] \
        == ["2023", "2025"]


def test_store_publishes_versions_without_deleting(spark, scratch):
    store = TableStore(spark, scratch)
    store.write(spark.createDataFrame([(1,)], "v int"), "t")
    first = store.current("t").path
    store.write(spark.createDataFrame([(2,), (3,)], "v int"), "t")
    assert sorted(r.v for r in store.read("t").collect()) == [2, 3]
    assert os.path.isdir(first.replace("file:", ""))


def test_csv_scan_reads_by_position_with_quotes_and_newlines(spark, scratch):
    header = ",".join(f"h{i}" for i in range(18))
    # Made-up rows: a quoted address with a comma, a doubled quote and a newline.
    row1 = ['"12XX BLOCK OF ""A"" ST, UNIT 4\nnote"'] + ["v"] * 16 + ["March 2023"]
    row2 = [""] + ["w"] * 17
    path = os.path.join(scratch, "offenses_2023.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + ",".join(row1) + "\n" + ",".join(row2) + "\n")
    rows = scan_offense_csv(spark, path).collect()
    assert rows[0].address == '12XX BLOCK OF "A" ST, UNIT 4\nnote'
    assert rows[0].report_month_year == "March 2023"
    assert rows[1].address is None and rows[1].source_file == "offenses_2023.csv"


def test_refresh_stopped_then_rerun_matches_a_clean_run(spark, landed_small, scratch):
    pipe = LandedPipeline(spark, landed_small)
    clean = Refresh(TableStore(spark, os.path.join(scratch, "clean")), pipe).run_all()
    expected = sorted(tuple(r) for r in clean.collect())

    store = TableStore(spark, os.path.join(scratch, "stopped"))
    refresh = Refresh(store, pipe)

    def broken():
        raise RuntimeError("made-up failure in the second step")

    with pytest.raises(RuntimeError):
        refresh.run_all([refresh.load_offenses, broken, refresh.build_marts_from_store])
    assert store.has("offenses_raw") and not store.has("zcta_mart")
    rerun = refresh.run_all()
    assert sorted(tuple(r) for r in rerun.collect()) == expected


def test_second_reference_ingest_changes_no_counts(spark, landed_small, scratch):
    refresh = Refresh(TableStore(spark, scratch), LandedPipeline(spark, landed_small))
    first = sorted(tuple(r) for r in refresh.reference_ingest().collect())
    second = sorted(tuple(r) for r in refresh.reference_ingest().collect())
    assert first == second


@pytest.fixture()
def arriving_folder(spark, landed_small, scratch):
    """A landed folder whose offense table is split into one file per source file."""
    folder = os.path.join(scratch, "landed")
    raw = spark.read.parquet(f"{landed_small}/offenses.parquet")
    files = sorted(r.source_file for r in raw.select("source_file").distinct().collect())
    for i, name in enumerate(files):
        raw.where(F.col("source_file") == name).coalesce(1).write.parquet(
            f"{folder}/incoming/part{i}")
    return folder, files, raw


def _move_in(spark, folder, i):
    src = f"{folder}/incoming/part{i}"
    df = spark.read.parquet(src)
    df.coalesce(1).write.mode("append").parquet(f"{folder}/offenses.parquet")


def test_stream_ingest_resumes_without_loss_or_repeats(spark, arriving_folder, scratch):
    folder, files, raw = arriving_folder
    run = os.path.join(scratch, "stream-run")
    for i in range(2):
        _move_in(spark, folder, i)
    first = stream_jobs.offense_stream_ingest(spark, folder, run_folder=run).count()
    for i in range(2, len(files)):
        _move_in(spark, folder, i)
    final = stream_jobs.offense_stream_ingest(spark, folder, run_folder=run)
    assert first < raw.count()
    assert_same_rows(final.collect(), raw.collect())


def test_streamed_neighborhood_mart_equals_the_batch_mart(spark, arriving_folder, landed_small, scratch):
    folder, files, _ = arriving_folder
    run = os.path.join(scratch, "mart-run")
    _move_in(spark, folder, 0)
    stream_jobs.streaming_neighborhood_mart(spark, folder, run_folder=run)
    for i in range(1, len(files)):
        _move_in(spark, folder, i)
    final = stream_jobs.streaming_neighborhood_mart(spark, folder, run_folder=run)
    batch = jobs.neighborhood_monthly_mart(spark, landed_small)
    assert_same_rows(final.collect(), batch.collect())


def test_replayed_micro_batch_writes_once(spark, scratch):
    df = spark.createDataFrame([(1,), (2,)], "v int")
    streams.write_batch_once(spark, df, scratch, 0)
    streams.write_batch_once(spark, df, scratch, 0)
    assert streams.read_batches(spark, scratch, df.schema).count() == 2


def test_batches_count_without_success_files(spark, scratch):
    options = spark.sparkContext._jsc.hadoopConfiguration()
    options.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        for batch in range(3):
            streams.write_batch_once(spark, spark.range(2), scratch, batch)
    finally:
        options.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert streams.read_batches(spark, scratch, spark.range(1).schema).count() == 6


def test_a_missing_batch_is_an_error(spark, scratch):
    for batch in (0, 2):
        spark.range(1).write.parquet(f"{scratch}/batch={batch:012d}.a")
        os.makedirs(f"{scratch}/_commits", exist_ok=True)
        open(f"{scratch}/_commits/{batch:012d}.a", "w").close()
    with pytest.raises(RuntimeError, match="lacks the output"):
        streams.completed_batches(spark, scratch)


def test_weather_payload_names_are_utc_in_any_session_zone(spark):
    from incidentgrid.sources.payloads import weather_payload_id

    moment = spark.sql("select timestamp'2026-11-02 03:00:09.123456Z' as t")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert moment.select(weather_payload_id("t")).first()[0] == "2026-11-02T03:00:09.123456Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_delivered_files_are_read_once_and_not_shuffled(spark, scratch):
    row = [tuple(c for c in OFFENSE_COLUMNS)]  # made up: each field holds its column's name
    spark.createDataFrame(row, OFFENSE_COLUMNS).write.option("header", True).csv(f"{scratch}/offenses")
    rows = SourceFilePipeline(spark, scratch).current_offenses()
    assert [tuple(r)[:-1] for r in rows.collect()] == row
    assert "Exchange" not in rows._jdf.queryExecution().toString()
