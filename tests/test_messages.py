"""Test wire format edge cases using synthetic messages."""

import math

from castline.domain.concrete import REGRESSOR_NAME
from castline.operators.messages import decode_requests, decode_model_replies
from castline.plans.quality import reply_decode
from castline.sources.tables import read_table
from tests.support import append_rows, make_message

# Maps the raw fields of a JSON object to the expected parsed value of its numeric field `x`.
NUMBER_PARSING_CASES = {
    '"x":300,"x":"1.5"': None,
    '"x":1.5,"x" :\n "1.5"': None,
    '"x":30,"x":"x"': None,
    '"x":30,"x":[1]': None,
    '"x":30,"x":{"x":1}': None,
    '"x":30,"x":true': None,
    '"x":30,"x":""': None,
    '"x":30,"x":null': None,
    '"x":"1.5","x":-2.5e2': -250,
    '"x":"+INF"': None,
    '"x":"-INF"': None,
    '"x":-INF': None,
    '"x":"+Infinity"': None,
    '"x":"Infinity"': math.inf,
    '"x":"?","x":"-Infinity"': -math.inf,
    '"x":"?","x":Infinity': math.inf,
    '"x":"?","x":":Infinity"': None,
    '"note":"INFO \\":\\" :","x":7': 7,
    '"X":"+INF"': None,
}


def test_request_decoding_uses_last_duplicate_key_and_supported_number_formats(
    spark, tmp_path
):
    payloads = {
        f'{{{fields},"y":1}}': (value, 1)
        for fields, value in NUMBER_PARSING_CASES.items()
    }
    valid_payload = '{"x":1,"y":2}'
    payloads |= {
        f'{valid_payload},"payload":{last}': (None, None)
        for last in ["5", "[1]", "null", '"{\\"x\\":3}"']
    }
    payloads |= {
        f'5,"payload":{valid_payload}': (1, 2),
        f'{valid_payload},"payload":{{"x":3,"y":"?"}}': (3, None),
    }
    values = [f'{{"request_id":"a:\\"b","payload":{payload}}}' for payload in payloads]
    append_rows(
        tmp_path,
        "model_requests",
        [make_message(offset, value) for offset, value in enumerate(values)],
    )
    decoded = decode_requests(
        read_table(spark, str(tmp_path), "model_requests"), {"x": "x", "y": "y"}
    ).collect()
    assert {
        payload: (row.x, row.y) for payload, row in zip(payloads, decoded)
    } == payloads
    assert {row.request_id for row in decoded} == {'a:"b'}


def test_reply_decoding_parses_numbers_like_request_decoding(spark, tmp_path):
    replies = (
        fields.replace('"x":', '"prediction":').replace('"x" :', '"prediction" :')
        for fields in NUMBER_PARSING_CASES
    )
    values = [
        f'{{"request_id":"a","model":"{REGRESSOR_NAME}",{fields}}}'
        for fields in replies
    ]
    append_rows(
        tmp_path,
        "reply_archive",
        [make_message(offset, value) for offset, value in enumerate(values)],
    )
    assert [
        row.predicted_strength for row in reply_decode(spark, str(tmp_path)).collect()
    ] == list(NUMBER_PARSING_CASES.values())
    decoded_df = decode_model_replies(
        read_table(spark, str(tmp_path), "reply_archive"),
        REGRESSOR_NAME,
        {"prediction": "double"},
    )
    assert [row.prediction for row in decoded_df.collect()] == list(
        NUMBER_PARSING_CASES.values()
    )
