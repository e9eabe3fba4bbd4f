import json
from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from issueclock.functions import dates, durations, scores, text
from issueclock.functions.strict_json import parse_strict, string_or_default
from issueclock.operators.messages import MESSAGE_TYPE
from tests.odd_tables import VALID_PAYLOAD, MALFORMED_PAYLOADS, NON_OBJECT_PAYLOADS
from tests.support import collect_dicts, create_df


def evaluate(spark, expression, data_type, inputs):
    df = create_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return [row["y"] for row in collect_dicts(df.select(expression.alias("y")))]


def test_parse_calendar_date_uses_only_first_ten_characters(spark):
    strings = [
        "2024-02-29",
        "2024-02-29T23:59:00Z",
        "2024-02-29T23:30:00-11:00",
        "2024-02-29junk",
    ]
    assert set(evaluate(spark, dates.parse_calendar_date("x"), "string", strings)) == {
        date(2024, 2, 29)
    }


def test_parse_calendar_date_returns_null_for_invalid_dates(spark):
    strings = [
        None,
        "",
        "junk",
        "2023-02-29",
        "2024-2-3",
        "2024",
        " 2024-02-03",
        "0000-01-01",
    ]
    assert set(evaluate(spark, dates.parse_calendar_date("x"), "string", strings)) == {
        None
    }


def test_dates_and_hours_use_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime.fromisoformat(iso)
        for iso in ("2024-12-31T23:59Z", "1969-07-20T20:17Z")
    ]
    for expression, expected in [
        (dates.utc_date("x"), [timestamp.date() for timestamp in timestamps]),
        (dates.utc_hour("x"), [23, 20]),
        (
            dates.utc_hour_start("x"),
            [timestamp.replace(minute=0) for timestamp in timestamps],
        ),
    ]:
        assert evaluate(spark, expression, "timestamp", timestamps) == expected


def test_duration_class_boundaries(spark):
    expected = {
        None: None,
        -1: 5,
        0: 1,
        1: 2,
        2: 2,
        3: 3,
        5: 3,
        6: 4,
        8: 4,
        9: 5,
        4000: 5,
    }
    assert evaluate(spark, durations.duration_class("x"), "int", expected) == [
        *expected.values()
    ]


def test_duration_class_labels(spark):
    labels = evaluate(spark, durations.class_label("x"), "int", [1, 5, 0, None])
    assert labels == [
        "0 jour (Très rapide)",
        "9+ jours (Très lente)",
        "Inconnu",
        "Inconnu",
    ]


def test_tokenize_matches_two_or_more_unicode_word_characters(spark):
    texts = ["C++ a Été foo_bar don't v1.20 错误", "", "𠮷 𠮷𠮷 🐛🐛 cafés", "ΟΔΟΣ"]
    assert evaluate(spark, text.tokenize("x"), "string", texts) == [
        ["été", "foo_bar", "don", "v1", "20", "错误"],
        [],
        ["𠮷𠮷", "cafe"],
        ["οδος"],
    ]


def test_tokenize_does_not_split_long_mixed_script_token(spark):
    token = "a𠮷" * 100_000
    assert evaluate(spark, text.tokenize("x"), "string", [f"{token} end"]) == [
        [token, "end"]
    ]


def test_most_probable_class_breaks_ties_by_lowest_class(spark):
    df = create_df(
        spark,
        "p1 double, p2 double, p3 double, p4 double, p5 double",
        [(0, 4, 4, 1, 4)],
    )
    assert df.select(scores.most_probable_class()).first()[0] == 2


def test_parse_strict_accepts_only_a_single_complete_json_object(spark):
    # Synthetic injection payloads that would close the parser's envelope and open another.
    injections = ['{}, "x": {}', '{}, "value": {}', '{}}, "x": {"y": {}', "{}}} x"]
    injections.append('{"id":1},"issueclock_seal":null}} junk')
    payloads = [
        VALID_PAYLOAD,
        f" \r\n{VALID_PAYLOAD}\t",
        "{}",
        None,
        "",
        *MALFORMED_PAYLOADS,
        *NON_OBJECT_PAYLOADS,
        *injections,
    ]
    accepted = evaluate(
        spark, parse_strict("x", MESSAGE_TYPE).isNotNull(), "string", payloads
    )
    assert accepted == [True] * 3 + [False] * (len(payloads) - 3)


def _is_strict_object(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(payload, parse_constant=reject_constant), dict)
    except ValueError:
        return False


JSON_SYNTAX = st.text("{}[]\",:\\ \n0-.eNn'", max_size=3)
EDITS = st.tuples(st.integers(0, 60), st.integers(0, 3), JSON_SYNTAX)


@settings(max_examples=15, deadline=None, database=None)
@given(edits=st.lists(EDITS, min_size=100, max_size=100))
def test_parse_strict_matches_stdlib_on_corrupted_json(spark, edits):
    valid_json = '{"a": [1, -2.5e3, {"b": null}], "c": "x\\"y", "d": true}'
    payloads = [
        valid_json[:pos] + replacement + valid_json[pos + length :]
        for pos, length, replacement in edits
    ]
    accepted = evaluate(
        spark, parse_strict("x", "struct<id bigint>").isNotNull(), "string", payloads
    )
    assert accepted == [_is_strict_object(payload) for payload in payloads]


def test_string_or_default_distinguishes_missing_key_from_null(spark):
    field = parse_strict(col("x"), "struct<body variant>")["body"]
    payloads = [
        "{}",
        '{"body": null}',
        '{"body": "a \\"b\\"\\n"}',
        '{"user": {"body": "x"}}',
    ]
    bodies = evaluate(spark, string_or_default(field, "absent"), "string", payloads)
    assert bodies == ["absent", None, 'a "b"\n', "absent"]
