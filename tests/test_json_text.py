"""Tests for strict JSON decoding against Python's parser. All malformed payloads here are synthetic."""

import json
import random

from pyspark.sql.functions import col

from roadflow.functions.json_text import (
    explode_field_types,
    field_count,
    to_single_line,
    with_json_fields,
)
from tests.awkward import INVALID_PAYLOADS
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_rows,
    parse_strict_json_object,
)

FIELDS = {"zone": "string", "count": "int", "speed": "double"}
JSON_TYPES = {
    str: "string",
    int: "integer",
    float: "float",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def decode(spark, payloads):
    return collect_rows(
        with_json_fields(create_text_df(spark, payloads), "text", FIELDS).drop("text")
    )


def create_text_df(spark, texts):
    return create_df(spark, [(text,) for text in texts], {"text": "string"})


def generate_fuzzed_payloads(count):
    rng = random.Random(3)
    seed_payloads = [
        '{"zone": "a}b", "count": 12, "speed": 3.5}',
        '{"count": 1, "more": {"count": [2, {"x": "]"}]}, "speed": -1e2, "count": 7}',
        ' {"zone": "\\u00fc\\\\\\"", "speed": "4", "ok": true, "none": null}\n',
        '{"zone": 10.50, "count": {"k": 1, "k": 2}, "speed": 1e3}',
        '{"note": "7, 8]", "zo\\u006ee": -1E+3 , "count": -0}',
    ]
    for _ in range(count):
        text = rng.choice(seed_payloads)
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *"{}[]\"',:\\ \n\t0.e-"])
                + text[position + rng.randrange(2) :]
            )
        yield text


def test_invalid_payloads_decode_to_null_fields(spark):
    near_misses = [
        "{} x",
        "{}],[{}",
        "{},0]",
        '{"zone": "a\n}',
        '{"speed": NaN}',
        '{"count": 01}',
        '{"count": 1,}',
        "{\x0c}",
    ]
    payloads = [None, *INVALID_PAYLOADS, *near_misses]
    assert decode(spark, payloads) == [(False, None, None, None)] * len(payloads)


def test_type_mismatch_does_not_affect_other_fields(spark):
    expected = {
        "{}": (None, None, None),
        '\r\n {"zone": "a", "count": 1, "speed": 2}\t': ("a", 1, 2.0),
        '{"zone": "a", "count": "1", "speed": 2.5}': ("a", None, 2.5),
        '{"zone": "a", "count": 1.0, "speed": "NaN"}': ("a", None, None),
        '{"count": 2147483648, "speed": true, "zone": "a"}': ("a", None, None),
        '{"count": -2147483648, "speed": [1], "Zone": "a"}': (None, -2147483648, None),
        '{"count": 1, "count": "x", "speed": "x", "speed": 1}': (None, None, 1.0),
        '{"zone": [1,true], "count": {"count": 1}}': ("[1,true]", None, None),
    }
    assert decode(spark, expected) == [(True, *fields) for fields in expected.values()]


def test_string_fields_preserve_numeric_literals(spark):
    literals = [
        "1.50",
        "1e3",
        "-0",
        "1e999",
        "0.1234567890123456789012345",
        "12",
        '[1.50,{"a":2E1},"3.0"]',
    ]
    payloads = [
        f'{{"zone": {literal}, "count": 1, "speed": 2.50}}'
        for literal in [*literals, '"1.50"']
    ]
    assert decode(spark, payloads) == [
        (True, literal, 1, 2.5) for literal in [*literals, "1.50"]
    ]


def test_mistyped_field_tolerates_duplicate_keys_and_large_values(spark):
    values = ['{"k": 1, "k": 2}', json.dumps(["a"] * 50_000 + [1.5]), "9" * 2000]
    payloads = [f'{{"zone": "a", "count": {value}, "speed": 2}}' for value in values]
    assert decode(spark, payloads) == [(True, "a", None, 2.0)] * 3


def test_decoding_fuzzed_payloads_matches_python(spark):
    def build_expected_row(text):
        if (fields := parse_strict_json_object(text)) is None:
            return text, False, None, None, None
        count = fields.get("count")
        speed = fields.get("speed")
        speed = float(speed) if type(speed) in (int, float) else None
        zone = json.loads(text, parse_int=str, parse_float=str).get("zone")
        return text, True, zone, count if type(count) is int else None, speed

    payloads = list(generate_fuzzed_payloads(6000))
    assert_rows_equal(
        with_json_fields(create_text_df(spark, payloads), "text", FIELDS),
        map(build_expected_row, payloads),
    )


def test_field_types_and_counts_match_python(spark):
    edge_cases = [
        '{"": 1, "big": 123456789012345678901234567890, "e": 1E2, "f": 1.0}',
        "{}",
    ]
    edge_cases.append(json.dumps({"long": '\\"' * 20_000 + "x" * 100_000}))
    payloads = edge_cases + [
        text
        for text in set(generate_fuzzed_payloads(1500))
        if parse_strict_json_object(text) is not None
    ]
    payloads_df = create_df(spark, enumerate(payloads), {"id": "int", "text": "string"})
    assert_rows_equal(
        explode_field_types(payloads_df, "text"),
        [
            (index, name, JSON_TYPES.get(type(value), "null"))
            for index, text in enumerate(payloads)
            for name, value in json.loads(text).items()
        ],
    )
    assert collect_rows(payloads_df.select(field_count(col("text")))) == [
        (len(json.loads(text)),) for text in payloads
    ]


def test_to_single_line_preserves_json_content(spark):
    payload = {"note": "two\r\nlines", "list": [1, 2]}
    multiline_json = json.dumps(payload, indent=2).replace("\n", "\r\n")
    [(line,)] = collect_rows(
        create_text_df(spark, [multiline_json]).select(to_single_line(col("text")))
    )
    assert len(line.splitlines()) == 1
    assert json.loads(line) == payload
