"""Unpack a broker message into the JSON texts of the records it carries.

A message value is one of:

* a JSON array: one record per element. A string element holds the record's
  JSON text, an object element is the record itself, anything else is a
  record of nulls. An array cut off part-way gives the elements that are
  complete before the cut.
* any other text: each complete top-level JSON object, in order. Objects
  nested inside one, or inside an object left open at the end, give nothing
  of their own; braces and quotes inside JSON strings do not split.
* when nothing is found, a null value or text containing ``}`` stands for one
  broken record (all fields null), and any other text for no record.

Everything here is a built-in Catalyst expression (regular expressions with
possessive quantifiers, ``from_json``), so it runs inside whole-stage codegen
and costs time linear in the message length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from edgelens.functions.bind import let


def _string(possessive: bool) -> str:
    """A JSON string literal, escapes included."""
    p = "+" if possessive else ""
    return r'"(?:[^"\\]+' + p + r'|\\.)*' + p + '"'


def object_pattern(depth: int = 6, possessive: bool = True) -> str:
    """Regex for one balanced JSON object, nested at most ``depth`` levels.

    The grammar is unambiguous, so the possessive form (for backtracking
    engines, linear time) and the plain form (for automaton engines) match
    the same text.
    """
    if depth < 1:
        raise ValueError("depth must be at least 1")
    p = "+" if possessive else ""
    s = _string(possessive)
    inner = r'\{(?:[^{}"]+' + p + "|" + s + r')*' + p + r'\}'
    for _ in range(depth - 1):
        inner = r'\{(?:[^{}"]+' + p + "|" + s + "|" + inner + r')*' + p + r'\}'
    return inner


def top_level_objects_pattern(depth: int = 6) -> str:
    """Each match is the next complete top-level object; ``\\G`` stops the
    scan at the first object that never closes, so nothing inside it leaks."""
    return r"\G[^{]*+(" + object_pattern(depth) + ")"


# Strings, brackets, commas and the text between them. An open string takes all the rest.
_TOKENS = r'"(?:[^"\\]++|\\[\s\S])*+"|"[\s\S]*+|[\[\]{},]|[^"\[\]{},]++'


def _fold_tokens(text: Column, start: str, step: Callable[[Column, Column, Column], Column]) -> Column:
    """Fold the JSON tokens of a text: ``step(state, token, end)`` with the token's end in characters.

    The state starts as the SQL value ``start`` and has the fields ``depth`` and
    ``at``. This handles any nesting.
    """
    return F.aggregate(
        F.regexp_extract_all(text, F.lit(_TOKENS), F.lit(0)),
        F.expr(start),
        lambda state, token: step(state, token, state["at"] + F.length(token)),
    )


def deep_objects(text: Column) -> Column:
    """The complete top-level objects of a text, however deeply nested."""

    def step(state: Column, token: Column, end: Column) -> Column:
        depth = state["depth"] + F.when(token == "{", 1).when((token == "}") & (state["depth"] > 0), -1).otherwise(0)
        opens, closes = (state["depth"] == 0) & (depth == 1), (state["depth"] == 1) & (depth == 0)
        span = F.struct(state["begin"].alias("begin"), end.alias("end"))
        return F.struct(
            depth.alias("depth"),
            end.alias("at"),
            F.when(opens, end).otherwise(state["begin"]).alias("begin"),
            F.when(closes, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    start = (
        "named_struct('depth', 0, 'at', 0, 'begin', 0, "
        "'spans', cast(array() as array<struct<begin:int,end:int>>))"
    )
    spans = _fold_tokens(text, start, step)["spans"]
    return F.transform(spans, lambda s: F.substring(text, s["begin"], s["end"] - s["begin"] + 1))


def top_level_objects(text: Column) -> Column:
    """The complete top-level objects of a text, in order.

    One pattern finds ordinary ones. Only if it leaves an opening brace behind,
    as a very deeply nested or a broken object does, is the text folded by token.
    """
    pattern = top_level_objects_pattern()
    rest = F.regexp_replace(text, F.lit(pattern), F.lit(""))
    return F.when(rest.contains("{"), deep_objects(text)).otherwise(F.regexp_extract_all(text, F.lit(pattern), 1))


def is_one_object(text: Column) -> Column:
    """Whether a text is exactly one JSON object, apart from white space around it."""
    whole = text.rlike(r"^\s*+" + object_pattern() + r"\s*+\z")
    trimmed = F.trim(text, F.lit(WHITESPACE))
    deep = trimmed.startswith("{") & trimmed.endswith("}")
    return F.when(whole, True).when(deep, F.get(deep_objects(trimmed), F.lit(0)) == trimmed).otherwise(False)


def complete_elements(text: Column) -> Column:
    """A JSON array that was cut off, closed again after its last complete element."""

    def step(state: Column, token: Column, end: Column) -> Column:
        closing = token.isin("}", "]")
        depth = state["depth"] + F.when(token.isin("{", "["), 1).when(closing, -1).otherwise(0)
        text_ends = token.startswith('"') & token.endswith('"') & (F.length(token) > 1)
        done = F.when(token == ",", state["at"]).when(closing | text_ends, end)
        return F.struct(
            depth.alias("depth"),
            end.alias("at"),
            F.when((depth == 1) & done.isNotNull(), done).otherwise(state["done"]).alias("done"),
        )

    done = _fold_tokens(text, "named_struct('depth', 0, 'at', 0, 'done', 1)", step)["done"]
    return F.concat(F.substring(text, F.lit(1), done), F.lit("]"))


# JSON whitespace plus vertical tab and form feed.
WHITESPACE = " \t\n\r\f\u000b"


def trimmed_text(value: Column) -> Column:
    """UTF-8 text of a message value with surrounding whitespace removed
    (a character trim: it touches only the ends of the text)."""
    return F.trim(value.cast("string"), F.lit(WHITESPACE))


def record_texts(text: Column) -> Column:
    """array<string> of record JSON texts for one trimmed message text.

    Elements may be null (a null array element); the caller parses each with
    the declared schema, so null and non-object texts become records of nulls.
    """

    def from_text(t: Column) -> Column:
        is_array = t.startswith("[")
        whole = F.from_json(t, "array<string>")
        cut = F.from_json(complete_elements(t), "array<string>")
        elements = F.transform(F.coalesce(whole, cut), lambda e: F.when(is_one_object(e), e))
        found = F.when(is_array, elements).otherwise(top_level_objects(t))
        broken = t.isNull() | t.contains("}")

        def choose(items: Column) -> Column:
            return (
                F.when(F.coalesce(F.size(items), F.lit(0)) > 0, items)
                .when(broken, F.array(F.lit(None).cast("string")))
                .otherwise(F.array().cast("array<string>"))
            )

        return let(found, choose)

    return let(text, from_text)
