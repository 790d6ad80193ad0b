"""JSON text built column-wise, so records keep their key order, value types and nested objects.

A record is a JSON object held as text.  Three parses of it are combined:

* ``json_object_keys`` gives the keys in payload order (null when the text is not an object);
* ``from_json(..., map<string,string>)`` gives each value's text: strings unquoted, numbers as written,
  objects as compact JSON in their original key order;
* ``from_json(..., map<string,variant>)`` gives each value's JSON type, visible in its JSON text.

From these a value's JSON literal is its text for numbers, objects and arrays (keeping digits and nested key order)
and the variant's JSON for other scalars (strings quoted and escaped, booleans, null).

Spark's parser writes some numbers anew (``42.50`` as ``42.5``, ``1E3`` as ``1000.0``).  Where a text may hold such a
number, its numbers are parsed as strings behind a mark, which is taken away again afterwards.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_MAP = "map<string,string>"
VARIANT_MAP = "map<string,variant>"


# JSON as the standard has it, with values of any length.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1)}


# Marks a number; a code point that Unicode reserves for use inside a program.
NUMBER_MARK = "\ufdd0"
# Numbers in a JSON object or array that the parser may write anew: minus zero, 16 digits or more, large or very small
# ones, and those with an exponent or a last zero after the point.
REWRITTEN_NUMBER = r"[:,\[]\s*-?(?:(?<=-)0|[0-9.]{17}|[0-9]{7,}\.|0\.00|[0-9]+(?:\.[0-9]*)?[eE]|[0-9]+\.[0-9]*0(?![0-9]))"
# Numbers that the parser keeps as written: whole ones of up to 15 digits, and short ones that do not end in zero.
KEPT_NUMBER = r"(?:-?[1-9][0-9]{0,5}\.[0-9]{0,7}[1-9]|-?[1-9][0-9]{0,14}|0)(?![0-9.eE+\-])"
# From the end of the last match: strings as a whole, numbers that are kept and all else; then any other number.
NEXT_NUMBER = (r'(?s)\G((?:[^"0-9\-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|' + KEPT_NUMBER + r")*+)(-?[0-9][0-9.eE+\-]*+)")


def may_rewrite_numbers(text: Column) -> Column:
    """Whether a text may hold a number that Spark's parser does not keep as written."""
    return text.rlike(REWRITTEN_NUMBER)


def _marked(text: Column) -> Column:
    """The text with every number that the parser may write anew as a string behind the mark."""
    return F.regexp_replace(text, F.lit(NEXT_NUMBER), F.lit(f'$1"{NUMBER_MARK}$2"'))


def _unmarked(text: Column) -> Column:
    """The text with its marked numbers as they were written, without quotes."""
    plain = F.regexp_replace(text, f'"?{NUMBER_MARK}([0-9.eE+\\-]++)"?', "$1")
    return F.when(F.contains(text, F.lit(NUMBER_MARK)), plain).otherwise(text)


def element_texts(array: Column) -> Column:
    """The elements of a JSON array as texts, numbers as written.  Whether the text is valid JSON is not checked here:
    a malformed number such as ``01`` passes."""
    exact = F.transform(F.from_json(_marked(array), "array<string>", STRICT), _unmarked)
    return F.when(may_rewrite_numbers(array), exact).otherwise(F.from_json(array, "array<string>", STRICT))


def is_one_value(text: Column) -> Column:
    """Whether a text is exactly one JSON value, with nothing after it.

    The text is parsed as the first of two array elements: it is one value when the second is found intact.
    """
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(',"end"]')), "array<string>", STRICT)
    return F.coalesce((F.size(pair) == 2) & (pair[1] == "end"), F.lit(False))


def object_keys(record: Column) -> Column:
    """Keys of a JSON object in order; null when the text is not a JSON object."""
    return F.json_object_keys(record)


def text_map(record: Column) -> Column:
    exact = F.transform_values(F.from_json(_marked(record), TEXT_MAP, STRICT), lambda _, value: _unmarked(value))
    return F.when(may_rewrite_numbers(record), exact).otherwise(F.from_json(record, TEXT_MAP, STRICT))


def variant_map(record: Column) -> Column:
    return F.from_json(record, VARIANT_MAP, STRICT)


def marked_variant_map(record: Column, rewrites: Column) -> Column:
    """``variant_map`` with numbers as written: where ``rewrites`` (see ``may_rewrite_numbers``) holds, numbers that the
    parser may write anew are marked strings, which ``as_written`` turns back in the values' JSON."""
    return variant_map(F.when(rewrites, _marked(record)).otherwise(record))


def as_written(json: Column) -> Column:
    """JSON made of values of ``marked_variant_map``, with its marked numbers as they were written."""
    return _unmarked(json)


def json_quote(text: Column) -> Column:
    """A string as a JSON string literal (quoted and escaped); null stays null."""
    return F.regexp_extract(F.to_json(F.array(text)), r"^\[(.*)\]$", 1)


def is_number(variants: Column, key) -> Column:
    """Whether a value is a JSON number: its JSON text starts with a digit or a minus sign."""
    return F.to_json(variants[key]).rlike(r"^-?[0-9]")


def json_literal(texts: Column, variants: Column, key) -> Column:
    """The JSON literal of ``key``'s value, or null when the key is absent.

    Strings, booleans and null are written from the variant (strings quoted and escaped); numbers, objects and
    arrays keep the text they were parsed from, so digits and the order of nested keys stay as they were.
    """
    scalar = F.to_json(variants[key])
    return F.when(scalar.rlike(r"^[-0-9{\[]"), texts[key]).otherwise(scalar)


def json_member(name: str, literal: Column) -> Column:
    """``"name": literal`` (the name must not need escaping)."""
    return F.concat(F.lit(f'"{name}": '), literal)


def json_object(members: list[Column]) -> Column:
    """``{m1, m2, ...}`` from member texts in order."""
    return F.concat(F.lit("{"), F.concat_ws(", ", *members), F.lit("}"))


def parsed_record(record: Column) -> Column:
    """``struct(keys, texts, variants)``: the three parses of a record, taken once."""
    return F.struct(
        object_keys(record).alias("keys"), text_map(record).alias("texts"), variant_map(record).alias("variants"),
    )


def with_member_parsed(parsed: Column, name: str, literal: Column) -> Column:
    """``with_member`` over a ``parsed_record`` struct."""
    keys, texts, variants = parsed["keys"], parsed["texts"], parsed["variants"]

    def member(k):
        value = F.when(k == F.lit(name), literal).otherwise(json_literal(texts, variants, k))
        return F.concat(json_quote(k), F.lit(": "), value)

    body = F.array_join(F.transform(keys, member), ", ")
    added = F.when(
        F.array_contains(keys, name), F.lit(""),
    ).otherwise(F.concat(F.when(F.size(keys) > 0, F.lit(", ")).otherwise(F.lit("")), F.lit(f'"{name}": '), literal))
    return F.concat(F.lit("{"), body, added, F.lit("}"))


def with_member(record: Column, name: str, literal: Column) -> Column:
    """The record with key ``name`` set to ``literal``: an existing key keeps its position, a new key is
    added last; every other key, its value, type, nesting and explicit null are kept.  The record is parsed
    once (inside a one-element array) rather than once per key."""
    return F.transform(F.array(parsed_record(record)), lambda p: with_member_parsed(p, name, literal))[0]


def with_new_member(record: Column, name: str, literal: Column) -> Column:
    """An element text of ``element_texts`` that is an object without the key ``name``, with that key added last."""
    comma = F.when(record == "{}", F.lit("")).otherwise(F.lit(", "))
    return F.concat(F.substring(record, F.lit(1), F.char_length(record) - 1), comma, F.lit(f'"{name}": '), literal, F.lit("}"))


def with_member_each(records: Column, name: str, literal: Column) -> Column:
    """``with_member`` applied to every record of an array, each record parsed once."""
    return F.transform(F.transform(records, parsed_record), lambda p: with_member_parsed(p, name, literal))


def uuid_text(*parts: Column) -> Column:
    """A UUID-shaped text derived from ``parts``, so a retried task produces the same value."""
    h = F.md5(F.concat_ws("\u0001", *[p.cast("string") for p in parts]))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
