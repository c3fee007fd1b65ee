import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    MISSING,
    make_contract,
    make_df,
    make_item,
    name,
    make_transaction,
)
from tests.compare import to_sorted_rows
from tradeloom.feeds.names import parse_name_entries
from tradeloom.feeds.records import decode
from tradeloom.functions.bodies import parse_raw_records, record_count
from tradeloom.functions.values import parse_value
from tradeloom.schemas import CONTRACT_RECORD, ITEM_RECORD, TRANSACTION_RECORD


def decoded(spark, schema, records, *columns):
    body = records if isinstance(records, str) else json.dumps(records)
    df = decode(make_df(spark, "status int, body string", [(200, body)]), schema)
    return [row[1:] for row in to_sorted_rows(df.select("pos", *columns))]


def test_body_must_be_well_formed_json_array_of_objects(spark):
    # The malformed bodies are synthetic.
    expected_counts = {
        "[]": 0,
        ' [{"a": "},{"}, {}]\n': 2,
        '[{"a": {"nested": [1]}}]': 1,
        **dict.fromkeys([None, "", "null", "[", '[{"a": 1}', '{"a": 1}', "<html>"]),
        **dict.fromkeys(
            [
                "[null]",
                "[1]",
                "[[]]",
                '[{}, ""]',
                "[{}] x",
                "[{}]]",
                "[{}][{}]",
                "[{}],[]",
            ]
        ),
        **dict.fromkeys(
            [
                '[{"a":1}],null]',
                '[{"a":1}],[]] junk',
                '[{"a":1}],[{"id":"x","end":"x"}]] junk',
            ]
        ),
        **dict.fromkeys(["[{},]", "[{'a': 1}]", '[{"a": NaN}]', '[{"a": 01}]']),
    }
    responses = make_df(
        spark,
        "status int, body string",
        [(200, body) for body in expected_counts] + [(500, "[{}]")],
    )
    actual_counts = to_sorted_rows(
        responses.select("body", record_count(), F.array_size(parse_raw_records(["a"])))
    )
    assert {body: count for body, count, _ in actual_counts} == {
        **expected_counts,
        "[{}]": None,
    }
    assert all(count == parsed_count for _, count, parsed_count in actual_counts)


@pytest.mark.parametrize(
    "type_name, expected",
    [
        ("int", {"17": 17, "-007": -7, "2147483647": 2**31 - 1}),
        (
            "int",
            dict.fromkeys(
                ["2147483648", "2.0", "1e2", "+1", " 1", "1\n", "", "-", "١"]
            ),
        ),
        ("bigint", {"-9223372036854775808": -(2**63), "9223372036854775808": None}),
        ("double", {"1": 1.0, "-2.5e3": -2500.0, "1e-400": 0.0}),
        (
            "double",
            dict.fromkeys(
                [
                    "1e400",
                    "NaN",
                    "Infinity",
                    ".5",
                    "1.",
                    "01",
                    "1d",
                    "0x1p3",
                    "1,250.00",
                ]
            ),
        ),
        ("boolean", {"true": True, "false": False, "True": None, "1": None, "t": None}),
        (
            "timestamp_ntz",
            dict.fromkeys(
                ["2024-1-5T3:4:5Z", "2024-01-05t03:04:05z"],
                datetime(2024, 1, 5, 3, 4, 5),
            ),
        ),
        (
            "timestamp_ntz",
            {
                "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
                "0001-1-1T0:0:0Z": datetime.min,
            },
        ),
        ("timestamp_ntz", dict.fromkeys(["2023-02-29T0:0:0Z", "0000-1-1T0:0:0Z"])),
        ("timestamp_ntz", dict.fromkeys(["2024-1-1T24:0:0Z", "2024-1-1T0:0:60Z"])),
        (
            "timestamp_ntz",
            dict.fromkeys(
                [
                    "2024-1-1T0:0:0.5Z",
                    "2024-1-1T0:0:0+00:00",
                    "2024-1-1T0:0:0Z ",
                    "2024-1-1",
                ]
            ),
        ),
    ],
)
def test_values_are_parsed_strictly(spark, type_name, expected):
    df = make_df(spark, "text string", [(text,) for text in expected])
    assert (
        dict(to_sorted_rows(df.select("text", parse_value(F.col("text"), type_name))))
        == expected
    )


def test_defaults_fill_missing_keys_but_not_nulls(spark):
    contract_with_nulls = make_contract(2, price=None, title=None, for_corporation=None)
    records = [
        make_contract(1),
        contract_with_nulls,
        make_contract(3, price="5", title=" x"),
    ]
    assert decoded(
        spark, CONTRACT_RECORD, records, "price", "title", "for_corporation"
    ) == [
        (0, "", False),
        (None, None, None),
        (5, " x", False),
    ]
    items = [make_item(1), make_item(2, quantity=None, Quantity=9)]
    assert decoded(spark, ITEM_RECORD, items, "quantity", "is_included") == [
        (1, True),
        (None, True),
    ]


def test_reports_first_validation_error(spark):
    cases = [
        (make_transaction(1, quantity=None, date="soon", memo="unlisted"), None, None),
        (make_transaction(MISSING, type_id=MISSING), "missing", "type_id"),
        (make_transaction(None, is_buy=MISSING), "missing", "is_buy"),
        (make_transaction(4, date=None, type_id="n/a"), "null", "date"),
        (
            make_transaction(5, quantity=3_000_000_000, is_buy="maybe"),
            "misfit",
            "quantity",
        ),
        (make_transaction(6.5), "misfit", "transaction_id"),
    ]
    errors = decoded(spark, TRANSACTION_RECORD, [case[0] for case in cases], "fault.*")
    assert [error[:2] for error in errors] == [case[1:] for case in cases]
    raw_record = json.loads(errors[3][2])
    assert (raw_record["type_id"], raw_record["date"]) == ("n/a", None)


def test_text_length_is_measured_in_code_points(spark):
    records = [make_contract(1, title="🚀" * 255), make_contract(2, title="x" * 256)]
    assert decoded(spark, CONTRACT_RECORD, records, "fault.field") == [
        (None,),
        ("title",),
    ]


def test_number_in_string_field_preserves_original_format(spark):
    body = r'[{"title": 1.50, "status" : 2E3}, {"title": "\"status\": 1.50"}]'
    assert decoded(spark, CONTRACT_RECORD, body, "title", "status") == [
        ("1.50", "2E3"),
        ('"status": 1.50', None),
    ]


def test_malformed_name_entry_discards_rest_of_response(spark):
    entries = [
        name(1, "Ore"),
        name(2, MISSING, category="station"),
        name("x", "No id"),
        name("3", None),
        name(4, MISSING),
        name(5, "Too late"),
    ]
    responses = make_df(spark, "status int, body string", [(200, json.dumps(entries))])
    assert to_sorted_rows(
        parse_name_entries(responses).select("type_id", "type_name")
    ) == [(1, "Ore"), (3, None)]
