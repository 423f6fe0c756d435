"""Only empty and all-space lines are blank, however a file is split over tasks or batches."""

import re

import pytest
from meterworks.streaming.file_scoring import LineValidation
from tests.building import START

# Made-up files, deliberately damaged with lines of control characters.
CONTROL_LINES = ["\t", "\x00\x00\x00", "\x0c", "\x1a"]
EXPORT_LINE = "16/12/2006;17:24:00;4.0;0.4;234.8;18.4;0.0;1.0;17.0"
STREAM_LINE = "noon,1,0,230,4,0,0,0,1,1,1,0"


def make_corrupt_files(header: str, line: str) -> list[dict]:
    bodies = [
        *("\n".join([control, header, line, line]) for control in CONTROL_LINES),
        *(
            "\r\n".join([header, control, line, "  ", header])
            for control in CONTROL_LINES
        ),
        "\r".join(["﻿", " " * 400, header, *[line] * 20]),
    ]
    ids = {"meter_id": 1, "arrived_at": START}
    return [
        ids | {"file_id": number, "body": body} for number, body in enumerate(bodies)
    ]


def with_small_splits(query):
    def ask(spark, data_dir):
        spark.conf.set("spark.sql.files.maxPartitionBytes", "150")
        return query(spark, data_dir)

    ask.__name__ = f"{query.__name__}_in_small_splits"
    return ask


def test_screening_passes_on_every_line_that_it_does_not_quarantine(spark, tmp_path):
    (tmp_path / "in").mkdir()
    lines = [
        "header",
        STREAM_LINE,
        *CONTROL_LINES,
        STREAM_LINE.replace(",1,", ",?,", 1),
    ]
    (tmp_path / "in/a.csv").write_text("\n".join(lines))
    job = LineValidation(spark, f"{tmp_path}/out")
    job.start(f"{tmp_path}/in").awaitTermination()
    assert [row[:4] for row in job.accepted.read().collect()] == [
        ("noon", 1.0, 0.0, 230.0),
        ("noon", None, 0.0, 230.0),
    ]
    quarantined = job.quarantine.read().drop("source_file").collect()
    assert quarantined == [(line, 3, "short_line") for line in CONTROL_LINES]
