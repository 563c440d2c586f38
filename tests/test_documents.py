"""Tests for JSON parsing, record IDs, content hashes, envelopes, casts and display formats."""

from __future__ import annotations

import json
import random
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerspark.functions import display, documents, text, typed
from ledgerspark.operators.mart_mappings import SALE
from ledgerspark.tables import STAGING
from tests import brute_force as brute
from tests.helpers import evaluate_expression, make_dataframe, values


def parse_text_column():
    return documents.parse_whole(documents.plain_numbers("text"))


def compact(_):
    return documents.to_json_text(parse_text_column())


def check(spark, expression, cases: dict) -> None:
    assert dict(zip(cases, evaluate_expression(spark, expression, cases))) == cases


def test_parser_accepts_only_a_single_complete_json_value(spark):
    # These inputs are intentionally malformed.
    malformed = [
        None,
        "",
        "<html>",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}]',
        "1, 2",
        "[01e1]",
        "[NaN]",
    ]
    check(spark, compact, dict.fromkeys(malformed) | {" 5 ": "5", "null": "null"})


def test_number_normalization_preserves_precision_and_strings(spark):
    cases = {
        "[1234567890123456.78]": "[1234567890123456.78]",
        "[1.23456789012345678e15]": "[1234567890123456.78]",
        "[1.0, 10E-1, 0.001e+3, -25e-1, 0e0, -0.0]": "[1,1,1,-2.5,0,0]",
        '{"b": "1e2, \\" 3e1]", "a": 1e2}': '{"a":100,"b":"1e2, \\" 3e1]"}',
    }
    check(spark, compact, cases)


LONG_NUMBER = "35240312345678000195550010000000011000000015"


def test_arbitrary_precision_numbers_round_trip_and_hash_by_value(spark):
    rng = random.Random(1)
    literals = [
        LONG_NUMBER,
        f"{LONG_NUMBER[:-1]}6",
        f"{LONG_NUMBER}.00",
        f"0.{LONG_NUMBER}e44",
    ]
    for _ in range(400):
        digits = rng.choice(
            [
                "0",
                "1",
                "15",
                "1500",
                LONG_NUMBER[:37],
                LONG_NUMBER[:38],
                LONG_NUMBER[:39],
                LONG_NUMBER,
            ]
        )
        fraction = rng.choice(["", "", ".0", ".5", f".{'0' * 37}1", f".{'0' * 38}1"])
        exponent = rng.choice(
            ["", "e0", "E+2", "e-2", "e37", "e-38", "e-039", "e402", "e-999"]
        )
        literals.append(rng.choice(["", "-"]) + digits + fraction + exponent)
    expected = [Decimal(literal) for literal in literals]
    assert [
        Decimal(text) for text in evaluate_expression(spark, compact, literals)
    ] == expected
    hashes = evaluate_expression(
        spark, lambda _: documents.content_hash(parse_text_column()), literals
    )
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


def test_long_number_and_its_string_form_have_same_id_but_different_hashes(spark):
    payloads = [f'{{"id":{LONG_NUMBER}}}', f'{{"id":"{LONG_NUMBER}"}}']
    assert evaluate_expression(spark, compact, payloads) == payloads
    assert evaluate_expression(
        spark, lambda _: documents.record_id(parse_text_column()), payloads
    ) == [LONG_NUMBER, LONG_NUMBER]
    assert (
        len(
            set(
                evaluate_expression(
                    spark,
                    lambda _: documents.content_hash(parse_text_column()),
                    payloads,
                )
            )
        )
        == 2
    )


def test_default_session_parses_duplicate_keys_and_exponents_exactly(spark):
    session = spark.newSession()
    assert session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    totals = {
        "repeated": '1, "total": 5',
        "number": "1.23456789012345678e15",
        "text": '"1.5E3"',
    }
    records = (
        {"id_externo": name, "payload": f'{{"total": {v}}}'}
        for name, v in totals.items()
    )
    mapped = SALE.apply(make_dataframe(session, STAGING, records, endpoint="vendas"))
    assert values(mapped.rows(), "valor_total") == [
        (5,),
        (Decimal("1234567890123456.78"),),
    ]
    assert values(mapped.rejects(), "id_externo", "raw_value") == [("text", "1.5E3")]


def test_record_id(spark):
    cases = {
        '{"id": null, "uuid": "u", "codigo": 3}': "u",
        '{"id": 0, "uuid": "u"}': "0",
        '{"id": ""}': "",
        '{"codigo": 7}': "7",
        '{"identificador": "x", "ID": 1}': None,
        '[{"id": 1}]': None,
    }
    check(spark, lambda _: documents.record_id(parse_text_column()), cases)


def test_extracts_records_from_response_envelopes(spark):
    def extract_records_json(_):
        return F.to_json(
            documents.extract_page_records(
                parse_text_column(), documents.plain_numbers("text")
            )
        )

    cases = {
        '[{"id": 1}, null]': '[{"id":1},null]',
        '{"data": [{"id": 1}], "itens": []}': "[]",
        '{"itens": null, "content": [2], "result": [1]}': "[1]",
        '{"z": [1e1], "a": [2]}': "[10]",
        '{"page": {"itens": [1]}}': "[]",
        '{"itens": "x"}': "[]",
        "5": "[]",
        "<html>": None,
    }
    check(spark, extract_records_json, cases)


JSON_VALUES = st.recursive(
    st.sampled_from([None, True, False, 0, 1, "1", "", "a", "A", 'é"\n\U0001f600']),
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(st.sampled_from("abé"), inner),
    max_leaves=4,
)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(JSON_VALUES, min_size=30, max_size=60))
def test_hashes_match_if_and_only_if_content_matches(spark, samples):
    payloads = [json.dumps(value) for value in samples]
    payloads += [
        json.dumps(v, sort_keys=True, indent=1, ensure_ascii=False) for v in samples
    ]
    hashes = evaluate_expression(
        spark, lambda _: documents.content_hash(parse_text_column()), payloads
    )
    contents = [brute.content(brute.parse_json(payload)) for payload in payloads]
    assert len(set(zip(hashes, contents))) == len(set(hashes)) == len(set(contents))


@pytest.mark.parametrize(
    ("read", "good", "malformed"),
    [
        (
            typed.as_amount,
            {
                "1.005": Decimal("1.01"),
                " -1.005 ": Decimal("-1.01"),
                "+7": 7,
                ".5": Decimal("0.5"),
            }
            | {
                "1234567890123456.78": Decimal("1234567890123456.78"),
                "0.004" + "9" * 50: 0,
            },
            [
                "abc",
                "1,5",
                "1.234,50",
                "1e2",
                "R$ 5",
                "NaN",
                "9999999999999999.995",
                "5\n",
                ".",
            ],
        ),
        (
            typed.as_integer,
            {"00042": 42, " -3 ": -3, "+5": 5, "2147483647": 2**31 - 1},
            ["12.0", "A-7", "2147483648", "1 2", "1L"],
        ),
        (
            typed.as_date,
            dict.fromkeys(
                ["2024-03-15", "2024-03-15T23:30:00-03:00", " 2024-03-15 1"],
                date(2024, 3, 15),
            ),
            [
                "2024",
                "2024-03",
                "15/03/2024",
                "2023-02-29",
                "2024-3-1",
                "2024-03-15Z",
                "0000-01-01",
            ],
        ),
        (
            typed.as_flag,
            {
                "true": True,
                " YES ": True,
                "On": True,
                "1": True,
                "off": False,
                "F": False,
                "0": False,
            },
            ["talvez", "2", "tr"],
        ),
    ],
)
def test_casts_valid_values_and_flags_malformed_values(spark, read, good, malformed):
    expected = {
        raw: {"value": value, "malformed": False} for raw, value in good.items()
    }
    expected |= {raw: {"value": None, "malformed": False} for raw in (None, "", "  ")}
    expected |= {raw: {"value": None, "malformed": True} for raw in malformed}

    def cast_and_validate(col):
        is_malformed = typed.is_malformed(col, read(col))
        return F.struct(read(col).alias("value"), is_malformed.alias("malformed"))

    check(spark, cast_and_validate, expected)


def test_display_formats(spark):
    money_cases = {
        "1234567.5": "R$\xa01.234.567,50",
        "-0.125": "-R$\xa00,13",
        "-0.001": "R$\xa00,00",
    }
    check(
        spark,
        lambda col: display.format_money(col.cast("decimal(20,3)")),
        money_cases | {None: "—"},
    )
    check(
        spark,
        lambda col: display.format_integer(col.cast("int")),
        {"12345": "12.345", None: "—"},
    )
    check(
        spark,
        lambda col: display.format_date(col.cast("date")),
        {"2024-03-01": "01/03/2024"},
    )
    check(
        spark,
        lambda col: display.format_month(col.cast("date")),
        {"2023-12-31": "dez. de 2023"},
    )


def test_text_normalization(spark):
    variants = ["Águia & Cia S.A.", "A\u0301GUIA  & CIA SA ", "águia\xa0cia, s.a"]
    check(
        spark,
        text.fold,
        dict.fromkeys(variants, "aguia cia sa") | {" - ": "", None: None},
    )
    check(
        spark,
        text.without_legal_form,
        {"aguia cia sa": "aguia", "sol mei": "sol", "me": "me"},
    )
    check(spark, text.words, {"Locação ref 12": ["locacao", "ref"], None: []})
