"""The message format, against Python's own JSON parser. All damaged messages are made up."""

import json
import runpy
import uuid
from collections import Counter
from datetime import timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlake.functions import strict_json
from orderlake.functions.strict_json import explode_fields
from orderlake.operators.messages import (
    MAX_EPOCH_MILLIS,
    parse_members,
    parse_orders,
    validate_orders,
    with_order_messages,
)
from orderlake.schemas import (
    BROKER_RECORD_SCHEMA,
    MEMBER_COLUMNS,
    ORDER_SCHEMA,
    ORDER_COLUMNS,
    ORDER_MESSAGE_SCHEMA,
)
from tests.support import (
    assert_rows_equal,
    utc_time,
    make_df,
    make_order_message,
    make_broker_records,
    collect_rows,
)

EPOCH = utc_time("1970-01-01 00:00")
TYPE_NAMES = {
    str: "string",
    int: "integer",
    float: "fraction",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}
EDGE_CASE_MESSAGES = [
    None,
    b"",
    b" \n",
    b"{}",
    b"null",
    b'""',
    b"7",
    b'[{"order_id": 1}]',
    b'\r\n {"order_id": 1}\t',
    b'{"order_id": 1} trailing',
    b'{"order_id": 1}{"order_id": 2}',
    b'{"order_id": 1}, {"order_id": 2}',
    b'{"order_id": 1}]}',
    b'{"order_id": 1}], "items": [{"order_id": 2}',
    b'{"order_id": 1,}',
    b"{'order_id': 1}",
    b"{order_id: 1}",
    b'{"order_id": 01}',
    b'{"order_id": 1, "x": NaN}',
    b'{"order_id": 1 /* note */}',
    b'\xef\xbb\xbf{"order_id": 1}',
    b'{"order_id": 1, "x": "\xff"}',
    b'{"order_id": 1, "x": "line\nbreak"}',
    b'{"order_id": 1, "x": "\\q"}',
    b'{"order_id": 1, "order_owner": "cut',
    b'{"order_id": "1", "order_value": 2}',
    b'{"order_id": "", "order_value": 2}',
    b'{"order_id": 1.0, "order_value": 1e3, "timestamp": -0}',
    b'{"order_id": 9223372036854775807, "order_value": 2147483648}',
    b'{"order_id": 9223372036854775808, "order_value": -2147483648}',
    b'{"order_id": {"order_value": 5}, "order_owner": "after"}',
    b'{"order_id": [1, [2]], "order_owner": "~\\"~"}',
    b'{"order_id": 1, "order_id": 2, "order_value": 3, "order_value": null}',
    b'{"order_id": 1, "order_id": "x", "order_value": "x", "order_value": 4}',
    b'{"ORDER_ID": 1, "order\\u005fvalue": 2, "~order_id": 3, "": 4, "damaged": 5}',
    b'{"order_owner": "\\ud83d\\ude00\\u0000\\/", "order_id": false}',
    b'{"order_owner": {"a": ["b", 1]}, "order_id": "x"}',
    b'{"order_owner": true}',
    b'{"order_owner": 123456789012345678901234567890}',
    b'{"timestamp": -1}',
    b'{"timestamp": 253402300799999}',
    b'{"timestamp": 253402300800000}',
    b'{"timestamp": "2023-01-03T10:00:00Z"}',
    b'{"note": "' + b'long \\" ' * 20_000 + b'", "order_id": "x", "order_value": 1}',
]


def parse_json_object(message: bytes | None) -> dict | None:
    def refuse(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads((message or b"").decode(), parse_constant=refuse)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def get_bounded_int(value, low: int, high: int) -> int | None:
    return value if type(value) is int and low <= value <= high else None


def assert_parsed_like_python(spark, messages: list[bytes | None]) -> None:
    parsed = parse_orders(
        make_df(spark, BROKER_RECORD_SCHEMA, make_broker_records(messages))
    )
    rows = collect_rows(parsed, "msg_value", "readable", *ORDER_COLUMNS)
    assert len(rows) == len(messages)
    for message, readable, order_id, owner, value, time in rows:
        assert readable == (parse_json_object(message) is not None), message
        fields = parse_json_object(message) or {}
        millis = get_bounded_int(fields.get("timestamp"), 0, MAX_EPOCH_MILLIS)
        sent_owner = fields.get("order_owner")
        assert order_id == get_bounded_int(
            fields.get("order_id"), -(2**63), 2**63 - 1
        ), message
        assert value == get_bounded_int(
            fields.get("order_value"), -(2**31), 2**31 - 1
        ), message
        assert time == (
            None if millis is None else EPOCH + timedelta(milliseconds=millis)
        ), message
        assert (
            owner if isinstance(sent_owner, str | None) else json.loads(owner)
        ) == sent_owner


def test_tricky_messages(spark):
    assert_parsed_like_python(spark, EDGE_CASE_MESSAGES)


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e9, 1e9)
    | st.text(max_size=4),
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(st.text(max_size=2), inner),
    max_leaves=3,
)


@st.composite
def any_message(draw) -> bytes:
    names = st.sampled_from(ORDER_MESSAGE_SCHEMA.names) | st.text(max_size=2)
    fields = draw(st.lists(st.tuples(names, JSON_VALUES), max_size=6))
    pairs = (
        f"{json.dumps(name)}: {json.dumps(v, ensure_ascii=False)}" for name, v in fields
    )
    text = ("{" + ", ".join(pairs) + "}").encode()
    place = draw(st.integers(0, len(text)))
    damage = draw(st.sampled_from([b""] * 8 + [b'"', b"\\", b"}", b"]", b",", b"\x80"]))
    return text[:place] + damage + text[place:]


@settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(any_message(), min_size=40, max_size=40))
def test_generated_messages(spark, messages):
    assert_parsed_like_python(spark, messages)


def test_fields_are_listed_with_their_last_type(spark):
    fields = explode_fields(
        make_df(spark, BROKER_RECORD_SCHEMA, make_broker_records(EDGE_CASE_MESSAGES)),
        "msg_value",
    )
    expected = [
        (offset, name, TYPE_NAMES[type(value)])
        for offset, message in enumerate(EDGE_CASE_MESSAGES)
        for name, value in (parse_json_object(message) or {}).items()
    ]
    assert_rows_equal(fields, expected, "offset_no", "field_name", "json_type")


@pytest.mark.parametrize(
    ("unit", "epoch", "time"),
    [
        ("seconds", 1648044703, "2022-03-23 14:11:43"),
        ("millis", 1648044703123, "2022-03-23 14:11:43.123"),
        ("micros", 1648044703123456, "2022-03-23 14:11:43.123456"),
        ("seconds", 1648044703123, None),
        ("seconds", 2**63 - 1, None),
    ],
)
def test_times_are_read_in_the_senders_unit(spark, unit, epoch, time):
    message = json.dumps(
        {"order_owner": "ann", "membership": 2, "timestamp": epoch}
    ).encode()
    parsed = parse_members(
        make_df(spark, BROKER_RECORD_SCHEMA, make_broker_records([message])), unit
    )
    assert_rows_equal(parsed, [("ann", "2", time and utc_time(time))], *MEMBER_COLUMNS)


def test_only_a_readable_key_with_another_id_is_a_fault(spark):
    keys = [
        b'{"order_id": 2}',
        b'{"order_id": 1}',
        b'{"order_id": "2"}',
        b'{"order_id": 2',
        None,
    ]
    sent = [
        (n, 0, utc_time("12:00"), key, make_order_message(1, "10:00"))
        for n, key in enumerate(keys)
    ]
    reasons = collect_rows(
        validate_orders(make_df(spark, BROKER_RECORD_SCHEMA, sent)),
        "offset_no",
        "reason",
    )
    assert [row for row in reasons if row[1]] == [(0, "key_mismatch")]


def test_orders_survive_a_round_trip_through_messages(spark):
    orders = [
        (1, 'a "b" \\ \n 😀', -5, utc_time("10:00:00.123")),
        (None,) * 4,
        (2**63 - 1, "", 0, EPOCH),
    ]
    messages = with_order_messages(make_df(spark, ORDER_SCHEMA, orders)).select(
        "msg_value"
    )
    assert Counter(collect_rows(parse_orders(messages), *ORDER_COLUMNS)) == Counter(
        orders
    )


@pytest.mark.parametrize("drawn", ["123456789012", "12345e678901", "12345678901d"])
def test_messages_parse_when_the_random_marker_looks_numeric(spark, monkeypatch, drawn):
    with monkeypatch.context() as patched:
        patched.setattr(uuid, "uuid4", lambda: uuid.UUID(drawn.ljust(32, "0")))
        with_object = runpy.run_path(strict_json.__file__)["with_object"]
    rows = make_df(spark, "message string", [('{"order_id": 7}',)])
    assert_rows_equal(
        with_object(rows, "message", ORDER_MESSAGE_SCHEMA, "read").select(
            "read.order_id"
        ),
        [(7,)],
    )
