"""Command-line jobs over raw delivered files.

    spark-submit --py-files curbline.zip curbline/cli.py trend-report \\
        --tickets <folder of ticket CSV files> --index <boro_*.csv files> \\
        --segments <segment id list> --out <new folder>

    spark-submit --py-files curbline.zip curbline/cli.py complaint-summary --complaints <CSV> --out <new folder>

    spark-submit --py-files curbline.zip curbline/cli.py stream-trend \\
        --landing <folder where ticket CSV files land> --index <boro_*.csv files> \\
        --segments <segment id list> --checkpoint <shared folder> --publish <shared folder>

    spark-submit --py-files curbline.zip curbline/cli.py count-all-ranges --tickets <CSV> --centerline <CSV> --out <new folder>
    spark-submit --py-files curbline.zip curbline/cli.py count-first-range --tickets <CSV> --centerline <CSV> --out <new folder>
    spark-submit --py-files curbline.zip curbline/cli.py count-ceiling --tickets <CSV> --index <boro_*.csv files> --out <new folder>

    spark-submit --py-files curbline.zip curbline/cli.py write-lookup --centerline <Parquet> --out <new folder>

The count jobs read narrow ticket files (Violation County, House Number, Street
Name) and the centerline by header names, and write ``id,count`` lines.  The
batch jobs refuse to overwrite an existing output folder.  The stream
keeps its state under --checkpoint, resumes from it after a stop, and
publishes the complete report after every micro-batch under --publish.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from curbline.functions import REPORT_YEARS
from curbline.plans.complaints import complaint_summary_from, write_complaint_summary
from curbline.plans.files import all_ranges_counts, ceiling_counts, first_range_segment_counts, write_counts
from curbline.plans.refresh import write_lookup_files_from
from curbline.plans.trend import trend_report_from, write_trend_report
from curbline.sources import (
    TICKETS,
    parse_segment_list,
    parse_street_index,
    read_centerline,
    read_complaints,
    read_narrow_tickets,
    read_street_index_lines,
    read_tickets,
    scan_lines,
    text_schema,
)
from curbline.streaming import StreamRun, read_new_files, start_segment_trend


def run_trend_report(
    spark: SparkSession, tickets: str, index: list[str], segments: str, out: str, years: Sequence[int] = REPORT_YEARS
) -> None:
    """Ticket CSV folder + lookup files + id list -> sorted report CSV without header."""
    t = read_tickets(spark, tickets, fmt="csv")
    # The jobs read the wide layout by position; name the four fields.
    cols = t.columns
    t = t.withColumnsRenamed({cols[4]: "issue_date", cols[21]: "violation_county", cols[23]: "house_number", cols[24]: "street_name"})
    report = trend_report_from(t, parse_street_index(read_street_index_lines(spark, index)), parse_segment_list(scan_lines(spark, segments)), years=years)
    write_trend_report(report, out)


def run_complaint_summary(spark: SparkSession, complaints: str, out: str) -> None:
    """Complaint CSV -> one text line per product and year."""
    write_complaint_summary(complaint_summary_from(read_complaints(spark, complaints, fmt="csv")), out)


def run_stream_trend(
    spark: SparkSession,
    landing: str,
    index: list[str],
    segments: str,
    checkpoint: str,
    publish: str,
    trigger: str = "1 minute",
    once: bool = False,
):
    """Keep the trend report current over ticket CSV files landing in a folder."""
    stream = read_new_files(spark, landing, text_schema(TICKETS), fmt="csv")
    query = start_segment_trend(
        stream,
        parse_street_index(read_street_index_lines(spark, index)),
        parse_segment_list(scan_lines(spark, segments)),
        StreamRun(checkpoint=checkpoint, publish=publish),
        available_now=once,
        processing_time=None if once else trigger,
        # Rows of raw files are numbered, which a stream cannot do itself.
        static_tables=True,
    )
    query.awaitTermination()
    return query


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="curbline")
    sub = parser.add_subparsers(dest="job", required=True)
    tr = sub.add_parser("trend-report")
    tr.add_argument("--tickets", required=True)
    tr.add_argument("--index", required=True, nargs="+")
    tr.add_argument("--segments", required=True)
    tr.add_argument("--out", required=True)
    tr.add_argument("--first-year", type=int, default=REPORT_YEARS[0])
    tr.add_argument("--last-year", type=int, default=REPORT_YEARS[-1])
    for job, lookup in (("count-all-ranges", "--centerline"), ("count-first-range", "--centerline"), ("count-ceiling", "--index")):
        count = sub.add_parser(job)
        count.add_argument("--tickets", required=True)
        count.add_argument(lookup, required=True, nargs="+" if lookup == "--index" else None)
        count.add_argument("--out", required=True)
    lf = sub.add_parser("write-lookup")
    lf.add_argument("--centerline", required=True)
    lf.add_argument("--out", required=True)
    st = sub.add_parser("stream-trend")
    st.add_argument("--landing", required=True)
    st.add_argument("--index", required=True, nargs="+")
    st.add_argument("--segments", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--publish", required=True)
    st.add_argument("--trigger", default="1 minute")
    st.add_argument("--once", action="store_true", help="process the files present, then stop")
    cs = sub.add_parser("complaint-summary")
    cs.add_argument("--complaints", required=True)
    cs.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"curbline-{args.job}").getOrCreate()
    if args.job == "trend-report":
        run_trend_report(spark, args.tickets, args.index, args.segments, args.out, range(args.first_year, args.last_year + 1))
    elif args.job == "count-ceiling":
        index = parse_street_index(read_street_index_lines(spark, args.index))
        write_counts(ceiling_counts(read_narrow_tickets(spark, args.tickets), index), args.out)
    elif args.job in ("count-all-ranges", "count-first-range"):
        counts = all_ranges_counts if args.job == "count-all-ranges" else first_range_segment_counts
        write_counts(counts(read_narrow_tickets(spark, args.tickets), read_centerline(spark, args.centerline)), args.out)
    elif args.job == "write-lookup":
        write_lookup_files_from(spark.read.parquet(args.centerline), args.out)
    elif args.job == "stream-trend":
        run_stream_trend(
            spark, args.landing, args.index, args.segments, args.checkpoint, args.publish, args.trigger, args.once
        )
    else:
        run_complaint_summary(spark, args.complaints, args.out)


if __name__ == "__main__":
    main()
