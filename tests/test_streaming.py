"""Streaming reports: batch-equal results and exact counts across a restart."""

import pyarrow.parquet as pq

from curbline.plans.complaints import complaint_summary_from
from curbline.plans.inputs import Inputs
from curbline.plans.trend import trend_report_from
from curbline.sources import read_table
from curbline.streaming import StreamRun, jobs, read_new_files, start_complaint_summary, start_segment_trend
from helpers import rows, same_rows


def _split(src, folder, pieces):
    table = pq.read_table(src)
    step = -(-table.num_rows // pieces)
    names = []
    for k in range(pieces):
        name = f"{folder}/part-{k:03d}.parquet"
        pq.write_table(table.slice(k * step, step), name)
        names.append(name)
    return names


def test_segment_trend_resumes_without_losing_or_recounting(spark, data_root, scratch):
    base = f"{data_root}/odd"
    i = Inputs(spark, base)
    staging, landing = f"{scratch}/staging", f"{scratch}/landing"
    import os

    os.makedirs(staging)
    os.makedirs(landing)
    parts = _split(f"{base}/parking_tickets.parquet", staging, 3)
    schema = read_table(spark, base, "parking_tickets").schema
    run = StreamRun(checkpoint=f"{scratch}/ckpt", publish=f"{scratch}/pub")

    def run_once():
        stream = read_new_files(spark, landing, schema, max_files=1)
        start_segment_trend(stream, i.street_index(), i.universe(), run, static_tables=True).awaitTermination()
        return rows(run.latest(spark).orderBy("physical_id"))

    os.rename(parts[0], f"{landing}/a.parquet")
    os.rename(parts[1], f"{landing}/b.parquet")
    first = run_once()
    # A restart with no new files publishes nothing new and counts nothing twice.
    assert run_once() == first
    os.rename(parts[2], f"{landing}/c.parquet")
    final = run_once()
    expected = rows(trend_report_from(i.tickets(), i.street_index(), i.universe()))
    assert final == expected
    assert first != final


def test_complaint_summary_stream_keeps_companies_exact(spark, data_root, scratch):
    base = f"{data_root}/odd"
    import os

    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _split(f"{base}/consumer_complaints.parquet", landing, 4)
    schema = read_table(spark, base, "consumer_complaints").schema
    run = StreamRun(checkpoint=f"{scratch}/ckpt", publish=f"{scratch}/pub")
    start_complaint_summary(read_new_files(spark, landing, schema, max_files=1), run).awaitTermination()
    got = rows(run.latest(spark))
    expected = rows(complaint_summary_from(read_table(spark, base, "consumer_complaints")))
    assert same_rows(got, expected)
    # Four batches ran; only the two newest published versions are kept.
    assert sorted(p for p in os.listdir(f"{scratch}/pub") if p.startswith("batch_id=")) == ["batch_id=2", "batch_id=3"]


def test_table_of_part_files_is_streamed_with_later_ones(spark, data_root, scratch):
    import os

    table, base = "consumer_complaints", f"{scratch}/data"
    os.makedirs(f"{base}/{table}.parquet")
    os.makedirs(f"{scratch}/staging")
    parts = _split(f"{data_root}/odd/{table}.parquet", f"{scratch}/staging", 3)
    run = StreamRun(checkpoint=f"{scratch}/ckpt", publish=f"{scratch}/pub")
    for landing in (parts[:2], parts[2:]):
        for part in landing:
            os.rename(part, f"{base}/{table}.parquet/{os.path.basename(part)}")
        start_complaint_summary(jobs.table_stream(spark, base, table), run).awaitTermination()
        expected = rows(complaint_summary_from(read_table(spark, base, table)))
        assert same_rows(rows(run.latest(spark)), expected)
        assert same_rows(rows(jobs.streaming_complaint_summary(spark, base)), expected)


def test_stream_trend_over_landing_csv_files(spark, data_root, scratch):
    """Ticket CSV files landing in a folder keep the report equal to the batch report."""
    import os

    from curbline.cli import run_stream_trend

    base = f"{data_root}/sf0.001"
    i = Inputs(spark, base)
    tickets = read_table(spark, base, "parking_tickets")
    (
        tickets.repartition(3)
        .write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(f"{scratch}/landing")
    )
    os.makedirs(f"{scratch}/index")
    for r in read_table(spark, base, "street_index").orderBy("file_name", "line_no").collect():
        with open(f"{scratch}/index/{r.file_name}", "a") as f:
            f.write(r.line + "\n")
    with open(f"{scratch}/ids.txt", "w", newline="") as f:
        for r in read_table(spark, base, "segment_list").collect():
            f.write(r.line + "\n")
    run_stream_trend(
        spark, f"{scratch}/landing", [f"{scratch}/index"], f"{scratch}/ids.txt", f"{scratch}/ckpt", f"{scratch}/pub", once=True
    )
    got = rows(StreamRun(checkpoint=f"{scratch}/ckpt", publish=f"{scratch}/pub").latest(spark).orderBy("physical_id"))
    assert got == rows(trend_report_from(i.tickets(), i.street_index(), i.universe()))
