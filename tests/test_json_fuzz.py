"""Fuzz JSON validation and type conversion against Python's parser using randomly mutated synthetic documents."""

from __future__ import annotations

import json
import math
import random
import re
from datetime import datetime, timedelta
from decimal import Decimal

from stagelake.operators.documents import parse_valid_documents
from tests.helpers import create_df

SEED_DOCUMENTS = [
    '{"a":1552201200,"b":{"a":[1,null]}}',
    '{"a":"2019-03-10T02:30:00.25","c":true}',
    '{"b":"\\u0061\\"","a":-12.50e1}',
    '{"a":"-17.0"}',
    '{"a":0.001}',
    '[{"a":9223372036854775807}]',
    '{"a":9223372036854775807}',
]


def generate_mutated_json(rng: random.Random) -> str:
    text = rng.choice(SEED_DOCUMENTS)
    for _ in range(rng.randint(1, 3)):
        offset = rng.randrange(len(text) + 1)
        text = (
            text[:offset]
            + rng.choice(["", *'0019ab{}[]",:.-+eE \\'])
            + text[offset + rng.randint(0, 1) :]
        )
    return text


def parse_strictly(text: str):
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    def parse_number(literal):
        return Decimal(float(literal)) if "e" in literal.lower() else Decimal(literal)

    return json.loads(
        text,
        object_pairs_hook=reject_duplicate_keys,
        parse_int=parse_number,
        parse_float=parse_number,
    )


def as_number(value):
    if isinstance(value, str):
        return (
            float(value)
            if re.fullmatch(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", value)
            else None
        )
    return float(value) if isinstance(value, Decimal) and math.isfinite(value) else None


def as_integer(value):
    if isinstance(value, str) and re.fullmatch(r"[+-]?\d+", value):
        value = Decimal(value)
    return (
        int(value)
        if isinstance(value, Decimal) and -(2**63) - 1 < value < 2**63
        else None
    )


def as_time(value):
    try:
        if isinstance(value, Decimal) and value == int(value):
            return datetime(1970, 1, 1) + timedelta(seconds=int(value))
        if isinstance(value, str) and re.fullmatch(
            r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?", value
        ):
            return datetime.fromisoformat(value)
    except (OverflowError, ValueError):
        pass
    return None


def test_validity_and_typed_values_match_python_parser(spark):
    rng, expected = random.Random(11), {}
    json_strings = {generate_mutated_json(rng) for _ in range(40_000)}
    for text in json_strings:
        try:
            document = parse_strictly(text)
        except ValueError:
            continue
        value = document.get("a") if isinstance(document, dict) else None
        expected[text] = (as_number(value), as_integer(value), as_time(value))

    valid_df, document = parse_valid_documents(
        create_df(spark, "v string", zip(json_strings)), "v"
    )
    typed_df = valid_df.select(
        "v", document.number("a"), document.integer("a"), document.time("a")
    )
    actual = {text: tuple(values) for text, *values in typed_df.collect()}
    assert len(expected) > 3000
    assert actual.items() ^ expected.items() == set()
