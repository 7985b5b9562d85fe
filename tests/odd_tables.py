"""A full set of small test tables covering the edge cases found in real input. All rows are synthetic."""

import math
from datetime import UTC, datetime

from castline.domain.concrete import CLASSIFIER_NAME, REGRESSOR_NAME
from tests.support import (
    HEADER,
    MIX,
    SCHEMAS,
    at,
    make_csv_lines,
    append_rows,
    make_message,
    generate_concrete_tests,
    make_reply,
    make_request,
)

NAN, INF = math.nan, math.inf
_MIX = MIX[:7]
_LINE = "310,20,0,180,4.5,990,760,28"

CONCRETE_TESTS = [
    *generate_concrete_tests(40, first_id=-20),
    *[
        (100 + k, *_MIX, 28, strength)
        for k, strength in enumerate([-1, 0, 11.99, 12, 12, 99.99, 100, 1e6])
    ],
    *[
        (200 + k, *_MIX, 28, strength)
        for k, strength in enumerate([None, NAN, INF, -INF])
    ],
    (300, None, *_MIX[1:], 28, 30),
    (301, NAN, INF, *_MIX[2:], None, 30),
    (302, *[None] * 9),
]

CONCRETE_CSV = [
    *make_csv_lines(
        1,
        "",
        " \t",
        HEADER,
        f"{_LINE},35.2",
        f"{_LINE},35.2",
        "",
        HEADER,
        _LINE,
        f"{_LINE},12,surplus",
    ),
    *make_csv_lines(
        2,
        "Notes,Strength," + HEADER,
        f'"a, b",61,{_LINE},1',
        f'"{"long, " * 20_000}",-1,{_LINE},text',
    ),
    *make_csv_lines(
        3,
        HEADER.replace("Age", '"Age"'),
        *(f"{_LINE},{cell}" for cell in [' " 7 " ', "1.62E+02", "+.5", "5."]),
    ),
    *make_csv_lines(
        4,
        HEADER,
        *(
            f"{_LINE},{cell}"
            for cell in ["NaN", "Inf", '"35,2"', "28 days", "28d", "0x1p3", "1e999"]
        ),
    ),
    *make_csv_lines(5, HEADER.lower(), f"{_LINE},30"),
    *make_csv_lines(6, HEADER + " ", f"{_LINE},30"),
    *make_csv_lines(7, HEADER),
    *make_csv_lines(8, "", "  "),
]

NEWS_ARTICLES = [
    (1, "http://a.example/1", 10, 3000.5, 1, 1e-9, 0),
    (2, "http://a.example/1", 10, 3000.5, 1, 1e-9, 0),
    (3, None, 400, 1e9, 1, 3e-9, 1200),
    (4, "", -3, 0, 1, 0, 7),
    (5, "http://a.example/żółć ", 77, 2500, 1, 8e-9, 840_000),
    (6, "http://a.example/6", None, NAN, 1, INF, -1),
    (7, "http://a.example/7", 5, 5, 0, 0.5, None),
    (8, "http://a.example/8", 5, -INF, 0, 0.5, 31),
]

NEWS_CSV = [
    *make_csv_lines(1, "", " "),
    *make_csv_lines(
        2,
        "url ,\ttimedelta, kw_avg_avg, is_weekend, LDA_00 , shares ",
        "http://a.example/1, 12, 12.0, , NaN, 5",
    ),
    *make_csv_lines(
        3,
        "",
        "other,names",
        '"http://a.example/?t=a,b" , -3 ,1e3,,-Inf,n/a,surplus',
        "http://a.example/2, +4",
    ),
    *make_csv_lines(4, "url,only a header"),
]

_REQUEST_VALUES = [
    make_request("a"),
    make_request("a"),
    make_request("a", CLASSIFIER_NAME, Age=7),
    make_request("", Cement=NAN),
    make_request(12, Cement="NaN", Water="-Infinity"),
    make_request("é試", Age=1e300) + " sent",
    make_request("escaped").replace("rf_regression", "rf_regr\\u0065ssion"),
    make_request("twice").replace('"Age"', '"Age": 1, "Age"'),
    make_request(None),
    make_request("quoted", Water="1.5", Age=None),
    make_request("nested", FlyAsh=[1]),
    make_request("miscased").replace("Cement", "cement"),
    make_request("padded", REGRESSOR_NAME + " "),
    make_request("unnamed", ""),
    make_request("no model", None),
    make_request("cut off")[:-9],
    make_request("broken inside").replace("180.0", "oops"),
    f"[{make_request('in an array')}]",
    '{"request_id": "text payload", "model": "'
    + REGRESSOR_NAME
    + '", "payload": "none"}',
    "{}",
    "ping",
    "",
    None,
    b"\xff\xfe\x00",
]
_TIMESTAMPS = [
    at(3),
    at(9, 23, 59),
    at(10),
    datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
]
_KEYS = [b"hot", b"", None, b"hot", b"HOT"]

MODEL_REQUESTS = [
    make_message(offset, value, _TIMESTAMPS[offset % 4], offset % 3, _KEYS[offset % 5])
    for offset, value in enumerate(_REQUEST_VALUES)
]

REPLY_ARCHIVE = [
    make_message(9, make_reply("late copy", 10.0), at(3)),
    make_message(1, make_reply("late copy", 31.0), at(4, 23, 59)),
    make_message(2, make_reply("tie", 1.0), at(5)),
    make_message(0, make_reply("tie", 44.0), at(5), partition=1),
    make_message(3, make_reply("spoilt", 20.0), at(3)),
    make_message(4, make_reply("spoilt", "NaN"), at(4)),
    make_message(5, make_reply("quoted", "35.2")),
    make_message(6, make_reply("withdrawn", 25)),
    make_message(7, make_reply(None, 25.0)),
    make_message(8, make_reply("same error", 29.0), at(5)),
    make_message(
        10, make_reply("late copy", "C30/37", CLASSIFIER_NAME, probability="[0.0,1.0]")
    ),
    make_message(
        11, make_reply("tie", "c40/50", CLASSIFIER_NAME, probability="[0.35,0.3]")
    ),
    make_message(
        12, make_reply("spoilt", "C12/15", CLASSIFIER_NAME, probability="none")
    ),
    make_message(13, make_reply("quoted", None, CLASSIFIER_NAME, probability="[]")),
    make_message(
        14, make_reply("same error", "C35/45", CLASSIFIER_NAME, probability="[1.5]")
    ),
    make_message(15, make_reply("tie", 3.0, "retired")),
    make_message(16, make_reply("tie", 3.0)[:-4], at(9)),
    make_message(17, None, key=None),
]

LAB_RESULTS = [
    (1, "late copy", 30.0, at(20)),
    (1, "late copy", 30.0, at(20)),
    (2, "tie", 5.0, at(21)),
    (3, "tie", 41.0, at(21)),
    (4, "spoilt", 22.0, at(22)),
    (5, "quoted", 36.0, at(22)),
    (7, "withdrawn", 26.0, at(22)),
    (6, "withdrawn", None, at(23)),
    (8, None, 25.0, at(23)),
    (9, "TIE", NAN, at(24)),
    (10, "same error", 30.0, at(24)),
    (11, "unanswered", 85.0, at(24)),
]

_TABLES = {
    "concrete_tests": CONCRETE_TESTS,
    "concrete_csv": CONCRETE_CSV,
    "news_articles": NEWS_ARTICLES,
    "news_csv": NEWS_CSV,
    "model_requests": MODEL_REQUESTS,
    "reply_archive": REPLY_ARCHIVE,
    "lab_results": LAB_RESULTS,
}


def write_edge_case_tables(data_dir) -> str:
    """Write each table in reverse order across two files, since no job may depend on row order."""
    for table, rows in _TABLES.items():
        append_rows(data_dir, table, rows[-1::-2])
        append_rows(data_dir, table, rows[-2::-2])
    return str(data_dir)


def write_empty_tables(data_dir) -> str:
    for table in SCHEMAS:
        append_rows(data_dir, table, [])
    return str(data_dir)
