"""Reading JSON member text exactly as it was written.

Spark's JSON reader re-spells numbers it converts to text (``1e-06`` becomes
``1.0E-6``).  Where the written spelling matters, the number token is taken
from the raw text instead, at a member position (after ``{`` or ``,``), and
used only when it agrees with the value the JSON reader parsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A JSON number token.
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

# The parts of a JSON text: a member's name with its colon, a string, a mark,
# or a number, true, false or null.
_JSON_PARTS = r'"(?:[^"\\]++|\\.)*+"(?:\s*+:)?+|[\[\]{},]|[^\s"\[\]{},]++'


def _parts(json_text: Column) -> Column:
    return F.regexp_extract_all(json_text, F.lit(_JSON_PARTS), F.lit(0))


def _deeper(part: Column) -> Column:
    """By how much a part changes the depth of what follows it."""
    return F.when(part.isin("{", "["), 1).when(part.isin("}", "]"), -1).otherwise(0)


def name_pattern(key: str) -> str:
    """A pattern for member name ``key`` with its colon, each letter plain or as its escape."""
    letters = "".join(f"(?:{c}|\\\\u(?i:{ord(c):04x}))" for c in key)
    return f'"{letters}"\\s*:'


def without_member(json_text: Column, key: str) -> Column:
    """A valid JSON text without the members named ``key``, at any depth, and without white space between parts.

    Everything else keeps its spelling.
    """
    start = F.struct(F.lit(0).alias("depth"), F.lit(-1).alias("skipped"), F.array().cast("array<string>").alias("kept"))

    def step(state: Column, part: Column) -> Column:
        depth, skipped, kept = state["depth"], state["skipped"], state["kept"]
        skipping = skipped >= 0
        last = skipping & (depth == skipped) & part.isin(",", "}")
        # After the last member of an object, the comma before it goes.
        closed = F.when(F.element_at(kept, -1) == ",", F.slice(kept, 1, F.size(kept) - 1)).otherwise(kept)
        begins = ~skipping & part.rlike("^" + name_pattern(key) + "$")
        return F.struct(
            (depth + _deeper(part)).alias("depth"),
            F.when(last, -1).when(begins, depth).otherwise(skipped).alias("skipped"),
            F.when(last & (part == "}"), F.array_append(closed, part)).when(skipping | begins, kept)
            .otherwise(F.array_append(kept, part)).alias("kept"))

    return F.aggregate(_parts(json_text), start, step, lambda state: F.array_join(state["kept"], ""))


def _top_level_value(json_text: Column, key: str) -> Column:
    """The written value of member ``key`` of the outermost object, if it is a single part."""
    start = F.struct(F.lit(0).alias("depth"), F.lit(False).alias("next"), F.lit(None).cast("string").alias("value"))
    return F.aggregate(_parts(json_text), start, lambda state, part: F.struct(
        (state["depth"] + _deeper(part)).alias("depth"),
        ((state["depth"] == 1) & part.rlike("^" + name_pattern(key) + "$")).alias("next"),
        F.when(state["next"], part).otherwise(state["value"]).alias("value")), lambda state: state["value"])


def as_elements(json_text: Column, schema: T.StructType) -> Column:
    """The text read as the elements of an array: exactly one, not null, if it is a JSON object.

    Spark's reader stops at an object's end; within an array it also rejects
    what follows the object.
    """
    return F.from_json(F.concat(F.lit("["), json_text, F.lit("]")), T.ArrayType(schema),
                       {"allowSingleQuotes": "false"})


def _named_twice(json_text: Column, key: str) -> Column:
    return F.octet_length(F.substring_index(json_text, f'"{key}"', 2)) < F.octet_length(json_text)


def member_number_token(json_text: Column, key: str) -> Column:
    """The number written for member ``key`` of the outermost object, or null."""
    # Only a name that occurs twice needs the text taken apart.
    pattern = r'[{,]\s*"' + key + r'"\s*:\s*(' + JSON_NUMBER + r')\s*[,}]'
    return F.when(_named_twice(json_text, key), _top_level_value(json_text, key)).otherwise(
        F.nullif(F.regexp_extract(json_text, pattern, 1), F.lit("")))


def member_text(json_text: Column, parsed: Column, key: str) -> Column:
    """Text of member ``key``: a string's content, or a number as written.

    ``parsed`` is the member read by ``from_json`` under a string schema.
    """
    # Integers keep their spelling in Spark's reader; only a text with a
    # fraction or an exponent may have been re-spelled, so only such values
    # look at the raw text.
    # A number beyond the range of doubles is read as infinity, in quotes.
    beyond_range = parsed.isin('"Infinity"', '"-Infinity"')
    maybe_respelled = parsed.contains(".") | parsed.contains("E") | parsed.contains("e") | beyond_range
    # Most are spelled alike; a plain search for the member finds them without taking out the number.
    member = F.concat(F.lit(f'"{key}": '), parsed)
    alike = ~_named_twice(json_text, key) & (
        json_text.contains(F.concat(member, F.lit(","))) | json_text.contains(F.concat(member, F.lit("}"))))
    token = member_number_token(json_text, key)
    same_number = (token.try_cast("double") == parsed.try_cast("double")) | beyond_range
    written = F.when(F.coalesce(token.isNotNull() & same_number, F.lit(False)), token).otherwise(parsed)
    return F.when(maybe_respelled & ~alike, written).otherwise(parsed)
