"""JSON parsing and field extraction.

Documents are parsed into Spark's variant type. Unlike ``from_json`` and ``get_json_object``, it
keeps numbers of up to 38 digits as decimals. Longer numbers are parsed as tagged strings, which
``get_field`` and ``to_json_text`` convert back, so no precision is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerspark.session import built_once

# Candidate fields for a record's id and for a page's record list, in priority order.
ID_FIELDS = ("id", "uuid", "codigo")
FLAT_ID_FIELDS = (*ID_FIELDS, "identificador")
LIST_FIELDS = ("itens", "items", "data", "result", "content")

_END_SENTINEL = "end of document 5f0c"
_LONG_NUMBER_PREFIX = "long number 5f0c:"
_NORMALIZATION_CANDIDATE_PATTERN = r"[0-9](?:[eE][-+]?[0-9]++(?![^\s,}\]])|[0-9.]{38})"
_JSON_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"|-?[0-9][-+.0-9eE]*+|[^-"0-9]++|.'
_NUMBER_PATTERN = r"\A(-?)(0|[1-9][0-9]*+)(?:\.([0-9]++))?(?:[eE]([-+]?[0-9]++))?\z"
_MAX_DECIMAL_PRECISION = 38
# Numbers that need more padding zeros than this use scientific notation.
_MAX_PADDING_ZEROS = 400


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session to keep the last value of a duplicate JSON key.

    Spark otherwise rejects the whole document, and this is only configurable at session level.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, binding the value to a lambda argument so it is evaluated once."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def parse_whole(text: Column) -> Column:
    """Parse raw API text, returning null unless the entire input is a single JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with a sentinel and accepted only if the sentinel is the second element.
    """

    def unwrap_if_valid(parsed: Column) -> Column:
        has_sentinel = F.try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL
        return F.when(has_sentinel, F.try_variant_get(parsed, "$[0]", "variant"))

    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    return _let(F.try_parse_json(wrapped), unwrap_if_valid)


@built_once
def plain_numbers(column: str) -> Column:
    """Normalize the numbers in a JSON text column so they parse without losing precision.

    Spark would read ``1.5e3``, or a number with more than 38 digits, as a double. The former
    becomes ``1500``, and the latter a tagged string holding the value's canonical form.
    """
    tokens = F.regexp_extract_all(column, F.lit(_JSON_TOKEN_PATTERN), 0)
    normalized = F.array_join(F.transform(tokens, _normalize_number_token), "")
    return F.when(
        F.col(column).rlike(_NORMALIZATION_CANDIDATE_PATTERN), normalized
    ).otherwise(F.col(column))


def _normalize_number_token(token: Column) -> Column:
    sign, integer, fraction, exponent = (
        F.regexp_extract(token, _NUMBER_PATTERN, n) for n in (1, 2, 3, 4)
    )
    significant_digits = F.ltrim(F.concat(integer, fraction), F.lit("0"))
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("decimal(36,0)"))
    number = F.struct(
        sign.alias("sign"),
        F.rtrim(significant_digits, F.lit("0")).alias("digits"),
        (shift + (F.length(significant_digits) - F.length(fraction))).alias("point"),
    )
    normalized = F.coalesce(
        _let(number, _format_canonical_number), _tag_long_number(token)
    )
    return F.when(
        token.rlike(_NUMBER_PATTERN) & token.rlike(_NORMALIZATION_CANDIDATE_PATTERN),
        normalized,
    ).otherwise(token)


def _format_canonical_number(number: Column) -> Column:
    """Return the canonical representation of ``0.<digits> * 10 ** point``."""
    digits = number["digits"]
    point = number["point"].try_cast("int")
    num_digits = F.length(digits)
    fixed_point = F.concat(
        number["sign"],
        F.when(point >= num_digits, F.rpad(digits, point, "0"))
        .when(point > 0, F.overlay(digits, F.lit("."), point + 1, 0))
        .otherwise(F.concat(F.lit("0."), F.lpad(digits, num_digits - point, "0"))),
    )
    scientific = F.concat(
        number["sign"], F.lit("0."), digits, F.lit("e"), number["point"].cast("string")
    )
    return (
        F.when(num_digits == 0, "0")
        .when(
            point.between(num_digits - _MAX_DECIMAL_PRECISION, _MAX_DECIMAL_PRECISION)
            & (num_digits <= _MAX_DECIMAL_PRECISION),
            fixed_point,
        )
        .when(
            point.between(-_MAX_PADDING_ZEROS, num_digits + _MAX_PADDING_ZEROS),
            _tag_long_number(fixed_point),
        )
        .otherwise(_tag_long_number(scientific))
    )


def _tag_long_number(number: Column) -> Column:
    return F.concat(F.lit(f'"{_LONG_NUMBER_PREFIX}'), number, F.lit('"'))


def parse_json_column(column: str) -> Column:
    """Parse a JSON text column, such as a staged payload. Invalid JSON returns null."""
    return F.try_parse_json(plain_numbers(column))


def to_json_text(document: Column | str) -> Column:
    """Serialize a parsed value as compact JSON with sorted keys."""
    return F.regexp_replace(
        F.to_json(document), f'"{_LONG_NUMBER_PREFIX}([^"]*)"', "$1"
    )


def get_field(document: Column, path: str) -> Column:
    """Extract a field such as ``cliente.nome`` or ``categorias[0].id`` as text; null if missing."""
    return F.replace(
        F.try_variant_get(document, f"$.{path}", "string"), F.lit(_LONG_NUMBER_PREFIX)
    )


def members(document: Column) -> Column:
    """Return an object's top-level fields as a map, or null for non-objects."""
    return F.try_variant_get(document, "$", "map<string,variant>")


def record_id(document: Column, id_fields: Sequence[str] = ID_FIELDS) -> Column:
    """Return the first non-null id field as text. Zero and the empty string are valid ids."""
    return F.coalesce(*(get_field(document, field) for field in id_fields))


def content_hash(document: Column) -> Column:
    """Return a SHA-256 digest that ignores key order, whitespace, escapes and number formatting."""
    return F.sha2(F.to_json(document), 256)


def get_or_compute_hash(
    payload: str = "payload", hash_col: str = "hash_payload"
) -> Column:
    """Return a staged row's content hash, computing it if the row was imported without one."""
    return F.coalesce(
        hash_col, content_hash(parse_json_column(payload)), F.sha2(payload, 256)
    )


def with_fields(document: Column, **fields: Column) -> Column:
    """Return the object with the given string fields added or overwritten."""
    other_fields = F.map_filter(members(document), lambda name, _: ~name.isin(*fields))
    new_fields = F.create_map(
        *(
            part
            for name, text in fields.items()
            for part in (F.lit(name), text.cast("variant"))
        )
    )
    return F.to_variant_object(F.map_concat(other_fields, new_fields))


def extract_page_records(
    document: Column, text: Column, record_type: str = "variant"
) -> Column:
    """Extract the record array from a page's parsed body and raw text; null for invalid JSON.

    A top-level array is used as is. For an object, use the first array among ``LIST_FIELDS``, even
    if empty, and fall back to the first array field in document order. Only this fallback needs
    the raw text, because variants sort their keys. Pass a struct as ``record_type`` to read only
    those fields of each record.
    """
    array_type = f"array<{record_type}>"

    def extract_array(value: Column, path: str = "$") -> Column:
        return F.try_variant_get(value, path, array_type)

    ordered_values = F.map_values(F.from_json(text, "map<string,variant>"))
    arrays = F.array_compact(
        F.transform(ordered_values, lambda value: extract_array(value))
    )
    records = F.coalesce(
        extract_array(document),
        *(extract_array(document, f"$.{field}") for field in LIST_FIELDS),
        F.get(arrays, 0),
        F.array().cast(array_type),
    )
    return F.when(document.isNotNull(), records)


def json_type(text: Column) -> Column:
    """Infer the JSON type of a value from its compact JSON text."""
    first_char = F.substring(text, 1, 1)
    return (
        F.when(first_char == '"', "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == "n", "null")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
