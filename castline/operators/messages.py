"""Encode and decode JSON scoring requests and replies. All functions support batch and streaming DataFrames.

A request is `{"request_id": ..., "model": ..., "payload": {feature: number, ...}}`. A reply is
`{"request_id": ..., "model": ..., "prediction": ..., "status": "OK"}`, keyed by request id.
Classifier replies also include `probability`, a JSON array encoded as a string.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    btrim,
    col,
    current_timestamp,
    expr,
    forall,
    from_json,
    get,
    lit,
    make_valid_utf8,
    map_entries,
    regexp_replace,
    reverse,
    struct,
    to_json,
    transform,
    when,
)

from castline.functions.numeric import all_not_null, quoted
from castline.operators.columns import with_struct_fields_once

_CORRUPT_RECORD_COLUMN = "_fault"
_JSON_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}

# Matches a JSON string (with the preceding colon if it is a field value) or an unsupported unquoted infinity literal.
_STRING_PATTERN = r'(?:(:)\s*+)?"((?:[^"\\]++|\\.)*+)"|[+-]INF|\+Infinity'
# Matches a numeric value in `_reparse_numeric_field`. NaN, Infinity and -Infinity may be colon-prefixed, quoted or bare.
_NUMBER_PATTERN = r'\A(?:-?[0-9].*|:?(?:NaN|-?Infinity)|"(?:NaN|-?Infinity)")\z'

# Maps each top-level field to its type: `string`, `double`, or the field names of a nested object of numbers.
Fields = Mapping[str, str | list[str]]


def decode_utf8(binary_col: str) -> Column:
    """Decode a binary column as UTF-8, substituting the replacement character for invalid bytes."""
    return make_valid_utf8(col(binary_col).cast("string"))


def parse_json_fields(messages: DataFrame, fields: Fields) -> DataFrame:
    """Add the top-level `fields` of each message's JSON value as columns.

    A type mismatch nulls only the affected field; malformed JSON nulls all fields. Duplicate keys
    resolve to their last occurrence.
    """
    return with_struct_fields_once(messages, fields, _parse_json_body(fields))


def _parse_json_body(fields: Fields) -> Column:
    """Parse the message value into a struct of `fields`. Well-formed messages are parsed only once.

    Spark flags both type mismatches and syntax errors as corrupt, keeps partial results for either, and accepts
    infinity literals that the wire format does not. Only the few messages that may be affected are reparsed.
    """
    text = col("msg_value").cast("string")
    ddl_types = {
        name: (
            _build_struct_ddl(field_type, "double")
            if isinstance(field_type, list)
            else field_type
        )
        for name, field_type in fields.items()
    }
    schema = ", ".join(
        f"{quoted(name)} {field_type}"
        for name, field_type in {**ddl_types, _CORRUPT_RECORD_COLUMN: "string"}.items()
    )
    is_valid_json = from_json(text, f"{_CORRUPT_RECORD_COLUMN} string", _JSON_OPTIONS)[
        _CORRUPT_RECORD_COLUMN
    ].isNull()

    def reparse_if_needed(body: Column) -> Column:
        needs_reparse = (
            body[_CORRUPT_RECORD_COLUMN].isNotNull()
            | text.contains("INF")
            | text.contains("+Inf")
        )
        reparsed = {
            name: _reparse_numeric_field(text, name, field_type)
            for name, field_type in fields.items()
            if field_type != "string"
        }
        corrected_body = struct(
            *(reparsed.get(name, body[name]).alias(name) for name in fields)
        )
        return when(~needs_reparse, body.dropFields(_CORRUPT_RECORD_COLUMN)).when(
            is_valid_json, corrected_body
        )

    return transform(array(from_json(text, schema, _JSON_OPTIONS)), reparse_if_needed)[
        0
    ]


def _reparse_numeric_field(
    text: Column, name: str, field_type: str | list[str]
) -> Column:
    """Reparse a numeric field or object of numbers as strings. This never fails, so duplicate keys keep their last value.

    Every string value is first prefixed with a colon to distinguish `"1.5"` from `1.5`.
    """

    def parse_double(value: Column) -> Column:
        return when(
            value.rlike(_NUMBER_PATTERN), btrim(value, lit(':"')).try_cast("double")
        )

    value = from_json(
        regexp_replace(text, _STRING_PATTERN, '$1"$1$2"'),
        _build_struct_ddl([name], "string"),
    )[name]
    if not isinstance(field_type, list):
        return transform(array(value), parse_double)[0]
    entries = reverse(map_entries(from_json(value, "map<string,string>")))

    def parse_entries(reversed_entries: Column) -> Column:
        def get_last_value(key: Column) -> Column:
            return get(
                reversed_entries["value"],
                (array_position(reversed_entries["key"], key) - 1).cast("int"),
            )

        return transform(transform(lit(field_type), get_last_value), parse_double)

    parsed_values = transform(array(entries), parse_entries)
    return transform(
        parsed_values,
        lambda values: struct(
            *(values[i].alias(name) for i, name in enumerate(field_type))
        ),
    )[0]


def _build_struct_ddl(names: Iterable[str], field_type: str) -> str:
    return (
        "struct<" + ", ".join(f"{quoted(name)}: {field_type}" for name in names) + ">"
    )


def may_contain_model_name(models: Iterable[str]) -> Column:
    """Return a cheap pre-filter that avoids parsing most messages for other models, with no false negatives.

    A model name can only appear in JSON literally or with a backslash escape.
    """
    text = col("msg_value").cast("string")
    may_match = text.contains("\\")
    for model in models:
        may_match = text.contains(model) | may_match
    return may_match


def decode_requests(messages: DataFrame, payload_names: Mapping[str, str]) -> DataFrame:
    """Add `request_id`, `model` and a double column per feature. `payload_names` maps columns to JSON field names."""
    fields = {
        "request_id": "string",
        "model": "string",
        "payload": list(payload_names.values()),
    }
    parsed = parse_json_fields(messages, fields)
    return with_struct_fields_once(parsed, payload_names, col("payload")).drop(
        "payload"
    )


def is_complete(features: Iterable[str]) -> Column:
    """Check that a decoded request can be scored: its id and all features are non-null. NaN is allowed."""
    return all_not_null(["request_id", *features])


def get_complete_requests(
    messages: DataFrame, models: Sequence[str], payload_names: Mapping[str, str]
) -> DataFrame:
    """Return the complete decoded requests whose model name is an exact match for one of `models`."""
    requests = decode_requests(
        messages.filter(may_contain_model_name(models)), payload_names
    )
    return requests.filter(col("model").isin(*models) & is_complete(payload_names))


def encode_requests(
    df: DataFrame, request_id: Column, model: str, payload_names: Mapping[str, str]
) -> DataFrame:
    """Encode each row as a request message keyed by its id, with the current timestamp. Non-numeric values are omitted."""
    feature_exprs = (
        f"try_cast({quoted(column)} AS double) AS {quoted(name)}"
        for column, name in payload_names.items()
    )
    request_id = request_id.cast("string")
    payload = expr(f"struct({', '.join(feature_exprs)})")
    body = struct(
        request_id.alias("request_id"),
        lit(model).alias("model"),
        payload.alias("payload"),
    )
    return df.select(
        request_id.cast("binary").alias("msg_key"),
        to_json(body, {"ignoreNullFields": "true"}).cast("binary").alias("msg_value"),
        current_timestamp().alias("msg_ts"),
    )


def encode_replies(
    scored: DataFrame, *audit_columns: Column, probability_as_array: bool = False
) -> DataFrame:
    """Encode scored requests as replies with the current timestamp, the request's partition and offset, and any `audit_columns`."""
    if "probability" in scored.columns:
        prediction_col = (
            "predicted_class" if "predicted_class" in scored.columns else "prediction"
        )
        probability = vector_to_array(col("probability"))
        prediction_fields = [
            col(prediction_col).cast("string").alias("prediction"),
            (probability if probability_as_array else to_json(probability)).alias(
                "probability"
            ),
        ]
    else:
        prediction_fields = [col("prediction")]
    body = struct("request_id", "model", *prediction_fields, lit("OK").alias("status"))
    return scored.select(
        col("request_id").cast("binary").alias("msg_key"),
        to_json(body).cast("binary").alias("msg_value"),
        "msg_partition",
        "msg_offset",
        current_timestamp().alias("msg_ts"),
        *audit_columns,
    )


def decode_model_replies(messages: DataFrame, model: str, fields: Fields) -> DataFrame:
    """Decode the replies for `model`, adding `request_id` and the given `fields`. Replies without an id are dropped."""
    replies = parse_json_fields(
        messages.filter(may_contain_model_name([model])),
        {"request_id": "string", "model": "string", **fields},
    )
    return replies.filter((col("model") == model) & col("request_id").isNotNull())


def parse_numeric_prediction() -> Column:
    """Parse a reply's prediction as a double. Strings, including numeric strings, yield null."""
    return _parse_json_body({"prediction": "double"})["prediction"]


def parse_probabilities(text: Column) -> Column:
    """Parse a reply's probability string, returning null unless it is a JSON array of numbers."""
    candidates = array(from_json(text, "array<double>"))
    return get(
        F.filter(
            candidates,
            lambda numbers: forall(numbers, lambda number: number.isNotNull()),
        ),
        0,
    )
