"""Round trips through the raw file formats the jobs read and write."""

import os

import pytest
from pyspark.sql import functions as F

from curbline.plans.trend import report_lines, trend_report_from
from curbline.sources import (
    complaint_fields,
    parse_segment_list,
    parse_street_index,
    read_complaints,
    read_street_index_lines,
    read_tickets,
    scan_lines,
    ticket_address_fields,
    write_csv,
    write_lines,
)
from helpers import rows, same_rows


def test_ticket_folder_drops_every_header(spark, data_root, scratch):
    src = spark.read.parquet(f"{data_root}/sf0.001/parking_tickets.parquet").drop("loaded_at")
    folder = f"{scratch}/tickets"
    # Several part files, each with its own header line.
    (
        src.repartition(3)
        .write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )
    assert len([f for f in os.listdir(folder) if f.endswith(".csv")]) == 3
    back = read_tickets(spark, folder, fmt="csv")
    assert back.count() == src.count()
    assert same_rows(rows(ticket_address_fields(back)), rows(ticket_address_fields(src)))
    assert all(isinstance(f.dataType.simpleString(), str) and f.dataType.simpleString() == "string" for f in back.schema)


def test_complaints_with_line_breaks_and_quotes(spark, scratch):
    path = f"{scratch}/complaints.csv"
    # Made-up complaint rows; the narrative holds commas, quotes and line breaks.
    with open(path, "w") as f:
        f.write("Date received,Product,Sub-product,Issue,Sub-issue,Narrative,Response,Company,State\n")
        f.write('2019-03-04,"Loan, student",,,,"It said ""no"",\nthen again\r\nno",,Acme,NY\n')
        f.write("2018-01-02,Mortgage,,,,,,,\n")
        f.write("2017-05-06,Short row\n")
    df = complaint_fields(read_complaints(spark, path, fmt="csv"))
    assert sorted(rows(df), key=str) == sorted(
        [("2019-03-04", "Loan, student", "Acme"), ("2018-01-02", "Mortgage", None), ("2017-05-06", "Short row", None)], key=str
    )


def _write_index(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        with open(f"{folder}/{name}", "w") as f:
            f.write("\n".join(lines) + "\n")


def test_street_index_files(spark, scratch):
    folder = f"{scratch}/index"
    _write_index(folder, {
        "boro_1.csv": [
            "OAK ST,[[99, 299], ['1', '2'], [100], ['1']]",
            "ELM RD,[[], [], [], []]",
            "OAK ST,[[49], ['9'], [], []]",  # later line replaces the earlier one
        ],
        "boro_3.csv": ["OAK ST,[[5], ['7'], [6], ['7']]"],
    })
    lines = read_street_index_lines(spark, folder)
    assert sorted(rows(lines.select("file_name", "line_no")))[:3] == [("boro_1.csv", 1), ("boro_1.csv", 2), ("boro_1.csv", 3)]
    got = sorted(rows(parse_street_index(lines)))
    assert got == [
        (1, "OAK ST", 1, 49, "9", 0),
        (3, "OAK ST", 0, 6, "7", 0),
        (3, "OAK ST", 1, 5, "7", 0),
    ]


@pytest.mark.parametrize("payload", ["[[1, 2], ['a'], [], []]", "[[1], ['a'], [2]]", "((1,), ('a',), (), ())", "[[x], ['a'], [], []]"])
def test_malformed_index_line_names_file_and_line(spark, payload):
    lines = spark.createDataFrame(
        [("boro_2.csv", 1, "OK ST,[[1], ['a'], [], []]"), ("boro_2.csv", 7, f"BAD ST,{payload}")],
        "file_name string, line_no bigint, line string",
    )
    with pytest.raises(Exception, match=r"boro_2\.csv line 7"):
        parse_street_index(lines).collect()


def test_segment_list_lines(spark, scratch):
    path = f"{scratch}/ids.txt"
    with open(path, "w", newline="") as f:
        f.write("12\n12 \n 13\t\n14\r\n\n15")
    got = sorted(r.physical_id for r in parse_segment_list(scan_lines(spark, path)).collect())
    assert got == ["", " 13", "12", "14", "15"]


def test_report_writers_refuse_existing_path_and_keep_order(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    from curbline.plans.inputs import Inputs

    i = Inputs(spark, base)
    report = trend_report_from(i.tickets(), i.street_index(), i.universe())
    out = f"{scratch}/report"
    write_csv(report, out)
    with pytest.raises(Exception):
        write_csv(report, out)
    text = f"{scratch}/lines"
    write_lines(report_lines(report), text)
    parts = sorted(p for p in os.listdir(text) if p.startswith("part-"))
    written = [line for p in parts for line in open(f"{text}/{p}").read().splitlines()]
    assert written == [r.line for r in report_lines(report).collect()]
    csv_back = spark.read.csv(out).select(F.col("_c0")).collect()
    assert len(csv_back) == report.count()


def test_command_line_jobs_from_raw_files(spark, data_root, scratch):
    """Raw CSV/text inputs through the command-line jobs equal the table-based reports."""
    from curbline.cli import run_complaint_summary, run_trend_report
    from curbline.plans.complaints import complaint_summary_from

    base = f"{data_root}/sf0.001"
    tickets = spark.read.parquet(f"{base}/parking_tickets.parquet")
    (
        tickets.repartition(2)
        .write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(f"{scratch}/tickets")
    )
    index_dir = f"{scratch}/index"
    os.makedirs(index_dir)
    for r in spark.read.parquet(f"{base}/street_index.parquet").orderBy("file_name", "line_no").collect():
        with open(f"{index_dir}/{r.file_name}", "a") as f:
            f.write(r.line + "\n")
    with open(f"{scratch}/ids.txt", "w", newline="") as f:
        for r in spark.read.parquet(f"{base}/segment_list.parquet").collect():
            f.write(r.line + "\n")
    run_trend_report(spark, f"{scratch}/tickets", [index_dir], f"{scratch}/ids.txt", f"{scratch}/report")
    from curbline.plans.inputs import Inputs

    i = Inputs(spark, base)
    expected = trend_report_from(i.tickets(), i.street_index(), i.universe())
    written = spark.read.schema(
        "physical_id string, count_2015 bigint, count_2016 bigint, count_2017 bigint, count_2018 bigint, count_2019 bigint, ols_coef double"
    ).option("nullValue", "\\N").csv(f"{scratch}/report")
    assert same_rows(rows(written), rows(expected))

    complaints = spark.read.parquet(f"{base}/consumer_complaints.parquet")
    complaints.coalesce(1).write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(f"{scratch}/complaints")
    run_complaint_summary(spark, f"{scratch}/complaints", f"{scratch}/summary")
    lines = [r.value for r in spark.read.text(f"{scratch}/summary").collect()]
    assert len(lines) == complaint_summary_from(complaints).count()


def test_unmatched_quarantine_table_and_reason_counts(spark, data_root, scratch):
    from curbline.plans.inputs import Inputs
    from curbline.plans.quality import unmatched_reason_counts, unmatched_tickets_from, write_reason_counts, write_unmatched

    i = Inputs(spark, f"{data_root}/odd")
    rejected = unmatched_tickets_from(i.tickets(), i.street_index())
    write_unmatched(rejected, f"{scratch}/rejected")
    with pytest.raises(Exception):
        write_unmatched(rejected, f"{scratch}/rejected")
    back = spark.read.parquet(f"{scratch}/rejected")
    assert same_rows(rows(back), rows(rejected))
    counts = {r.reason: r.tickets for r in unmatched_reason_counts(back).collect()}
    assert set(counts) <= {"county", "house", "street", "range", "id"}
    assert sum(counts.values()) == back.count()
    write_reason_counts(back, f"{scratch}/reasons")
    lines = sorted(r.value for r in spark.read.text(f"{scratch}/reasons").collect())
    assert lines == sorted(f"{k},{v}" for k, v in counts.items())


def test_index_line_duplicates(spark, scratch):
    from curbline.plans.quality import index_line_duplicates

    folder = f"{scratch}/data"
    lines = spark.createDataFrame(
        [
            ("boro_1.csv", 1, "OAK ST,[[1], ['a'], [], []]"),
            ("boro_1.csv", 4, "OAK ST,[[2], ['b'], [], []]"),
            ("boro_1.csv", 9, "OAK ST,[[3], ['c'], [], []]"),
            ("boro_1.csv", 9, "OAK ST,[[3], ['c'], [], []]"),  # a copied row counts once
            ("boro_2.csv", 2, "OAK ST,[[1], ['a'], [], []]"),
            ("boro_2.csv", 3, "ELM RD,[[1], ['a'], [], []]"),
        ],
        "file_name string, line_no bigint, line string",
    )
    lines.write.parquet(f"{folder}/street_index.parquet")
    got = [tuple(r) for r in index_line_duplicates(spark, folder).collect()]
    assert got == [("boro_1.csv", "OAK ST", 3, 9, [1, 4])]
