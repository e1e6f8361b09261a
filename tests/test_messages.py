"""Test message decoding with synthetic payloads, many of them deliberately malformed."""

from tests.helpers import timestamp_at, create_df, collect_rows
from tremorwatch import schemas
from tremorwatch.operators import messages
from tremorwatch.operators.messages import PEAKS, WARNINGS
from tremorwatch.sources.feeds import (
    HEARTBEAT_COLUMN,
    from_kafka_records,
    to_kafka_records,
)

VALID_PAYLOAD = (
    '{"Index":0,"device_id":"005","x":9,"y":0.375,"z":0.5,"sample_t":1578199140.0}'
)


def modify_payload(old, new):
    assert old in VALID_PAYLOAD
    return VALID_PAYLOAD.replace(old, new)


def validate_payloads(spark, payloads, *columns):
    validated_df = messages.validate_readings(
        create_df(spark, zip(payloads), "payload string")
    )
    return {
        payload: values
        for payload, *values in collect_rows(validated_df, "payload", *columns)
    }


def test_readings_get_first_matching_rejection_reason(spark):
    payloads_by_reason = {
        None: [
            VALID_PAYLOAD,
            f" \n{VALID_PAYLOAD}\r\n",
            modify_payload('"y":0.375,', ""),
            modify_payload("0.375", "null"),
            modify_payload('"x"', '"X"').replace("9,", '"wrong",'),
            modify_payload("}", ',"inner":{"z":"bad","device_id":null},"spare":NaN}'),
            modify_payload('"005"', '"}"'),
            modify_payload('"005"', '"+INF +Infinity"'),
            modify_payload("1578199140.0", "0"),
        ],
        "not_json": [
            None,
            "",
            " ",
            "null",
            "42",
            '"text"',
            f"[{VALID_PAYLOAD}]",
            VALID_PAYLOAD[:-1],
            VALID_PAYLOAD + VALID_PAYLOAD,
            VALID_PAYLOAD + "," + VALID_PAYLOAD,
            VALID_PAYLOAD + "}",
            VALID_PAYLOAD + "]",
            VALID_PAYLOAD + " x",
            VALID_PAYLOAD + ',"x":1}',
            VALID_PAYLOAD + '],"k":[',
            VALID_PAYLOAD + '],"complete":true}',
            VALID_PAYLOAD + ',"complete":true}',
            *(
                modify_payload("}", f',"spare":{token}}}')
                for token in ("+INF", "-INF", "+Infinity")
            ),
            VALID_PAYLOAD.replace('"', "'"),
            modify_payload("}", ",}"),
            modify_payload('"005"', "005"),
            modify_payload('"005"', '"0\t5"'),
        ],
        "no_device": [
            "{}",
            modify_payload('"005"', "null"),
            VALID_PAYLOAD.upper(),
            '{"inner":' + VALID_PAYLOAD + "}",
        ],
        "bad_time": [
            modify_payload("1578199140.0", time)
            for time in ("null", "NaN", "-1", "4e9", '"15"', "true")
        ]
        + ['{"device_id":"a","x":"bad"}'],
        "bad_axis": [
            modify_payload("0.375", axis)
            for axis in 'NaN -Infinity 1e999 "0.375" "NaN" "" [1] {} false'.split()
        ],
    }
    expected = {
        payload: [reason]
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    }
    assert validate_payloads(spark, expected, "reason") == expected


def test_device_ids_are_preserved_verbatim(spark):
    numeric_literals = [
        "5",
        "1.50",
        "1e2",
        "-0",
        "0",
        "1e999",
        "NaN",
        "123456789012345678901234567890",
    ]
    expected = {
        modify_payload('"005"', number): [number, None] for number in numeric_literals
    }
    expected[modify_payload('"005"', '" 005 "')] = [" 005 ", None]
    expected[modify_payload('"005"', '"\\u00e9.1"')] = ["é.1", None]
    expected[modify_payload('"005"', '2.50,"inner":{"device_id":2.5}')] = ["2.50", None]
    assert validate_payloads(spark, expected, "device_id", "reason") == expected


def test_invalid_index_becomes_null_without_rejecting_reading(spark):
    indexes = {
        "40000": 40000,
        "-1": -1,
        "2147483648": None,
        '"3"': None,
        "1.5": None,
        "[1]": None,
    }
    expected = {
        modify_payload(":0,", f":{text},"): [value, 0.5, None]
        for text, value in indexes.items()
    }
    assert validate_payloads(spark, expected, "sample_index", "z", "reason") == expected


def test_results_require_device_id_and_well_formed_values(spark):
    expected = {
        '{"DEVICE_ID":"1"}': None,
        '{"DEVICE_ID":"1","COUNT_ACCEL":null,"WARNING_TIME":"other stream"}': None,
        '{"device_id":"1"}': "no_device",
        '{"DEVICE_ID":"1","COUNT_ACCEL":"32"}': "bad_count",
        '{"DEVICE_ID":"1","COUNT_ACCEL":2147483648}': "bad_count",
        '{"DEVICE_ID":"1","PEAK_ACCELERATION":NaN}': "bad_acceleration",
        '{"DEVICE_ID":"1","ACCELERATION_TIME":1578199140}': "bad_time",
        '{"DEVICE_ID":"1"} {}': "not_json",
        '{"DEVICE_ID":"1"}],"k":[': "not_json",
        '{"DEVICE_ID":"1"}],"complete":true}': "not_json",
        '{"DEVICE_ID":"1","spare":+INF}': "not_json",
    }
    validated_df = messages.validate_results(
        create_df(spark, zip(expected), "payload string"), PEAKS
    )
    assert dict(collect_rows(validated_df, "payload", "reason")) == expected


def test_results_round_trip_through_kafka_records(spark):
    stored_rows = [(1, 'é "005"', 0.1 + 0.2, timestamp_at(0.25)), (2, "", None, None)]
    encoded_df = messages.encode_results(
        create_df(spark, stored_rows, schemas.STORED_WARNINGS), WARNINGS
    )
    records = [
        (topic, None, value.encode(), 3, offset, timestamp_at(offset))
        for offset, (topic, value) in enumerate(
            collect_rows(to_kafka_records(encoded_df))
        )
    ]
    schema = "topic string, key binary, value binary, partition int, offset long, timestamp timestamp"
    heartbeat = ("OutputWarning-cli", None, None, 4, 0, timestamp_at(9))
    received_df = from_kafka_records(create_df(spark, [*records, heartbeat], schema))
    assert dict(collect_rows(received_df, "sequence_no", HEARTBEAT_COLUMN)) == {
        3: False,
        65539: False,
        4: True,
    }
    decoded_df = messages.validate_results(
        messages.filter_by_result_kind(received_df, WARNINGS), WARNINGS
    )
    assert collect_rows(messages.filter_valid_messages(decoded_df), *WARNINGS.keys) == [
        row[1:] for row in stored_rows
    ]
