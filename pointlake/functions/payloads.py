"""Payload decoding and envelope validation as column expressions.

A payload is strict UTF-8 JSON: exactly one JSON value, optionally surrounded
by JSON whitespace. Spark's variant parser stops after the first value, so the
text is parsed as ``[text,h]`` where ``h`` is the text's hash; the payload is
valid only if that yields exactly two elements with ``h`` second. Duplicate
object keys keep the last value (see ``pointlake.session``).

A valid payload is an array of envelopes ``{"mode": "line", "data": [...]}``.
``envelopes`` validates every element in order (object, mode, data, string
items, line syntax) and parses the lines of each structurally valid envelope,
all inside higher-order functions, so one row per message carries its whole
verdict and no shuffle or sort is needed to find the first failing envelope.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pointlake.functions.lineproto import all_plain_lines, has_bad_line, parse_lines

JSON_SPACE = " \t\r\n"
# Payloads of more bytes may exceed what a variant holds.
PLAIN_BYTES = 1_000_000
_PLAIN_READER = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "broken"}


def strict_text(payload: Column) -> Column:
    """The payload as text, or null when the bytes are not well-formed UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def guarded_parse(text: Column, text_hash: Column) -> Column:
    """``array<variant>`` of ``[value, hash]`` when ``text`` is exactly one JSON value."""
    wrapped = F.concat(F.lit("["), text, F.lit(","), text_hash.cast("string"), F.lit("]"))
    return F.try_variant_get(F.try_parse_json(wrapped), "$", "array<variant>")


def guard_ok(guard: Column, text_hash: Column) -> Column:
    return F.coalesce(
        (F.size(guard) == 2) & (F.try_variant_get(guard[1], "$", "bigint") == text_hash),
        F.lit(False),
    )


def typed_parse(text: Column, text_hash: Column) -> Column:
    """``text`` read as a list of envelopes ``mode, data``, for ``plain_envelopes``.

    It stands between two copies of its hash, so that text which closes the list early shows.
    """
    mark = F.concat(F.lit('[{"mode":"'), text_hash.cast("string"), F.lit('"}]'))
    wrapped = F.concat(F.lit('{"lists":['), mark, F.lit(","), text, F.lit(","), mark, F.lit("]}"))
    schema = "lists array<array<struct<mode string, data array<string>>>>, broken string"
    return F.from_json(F.when(F.octet_length(text) <= PLAIN_BYTES, wrapped), schema, _PLAIN_READER)


def plain_envelopes(read: Column, text_hash: Column) -> Column:
    """The envelopes of a ``typed_parse`` if there are any and every check passes at a glance, else null.

    A reader of texts also takes a number or an object for its JSON text, but none of these is a line with a point or a comment.
    """
    lists, mark = read["lists"], text_hash.cast("string")
    found = F.get(lists, F.lit(1))
    whole = (
        read["broken"].isNull() & (F.size(lists) == 3)
        & (F.get(F.get(lists, F.lit(0))["mode"], F.lit(0)) == mark) & (F.get(F.get(lists, F.lit(2))["mode"], F.lit(0)) == mark)
    )
    shaped = (F.array_distinct(found["mode"]) == F.array(F.lit("line"))) & ~F.array_contains(found["data"], F.array().cast("array<string>"))
    # A missing text becomes a bad line here.
    lines = F.array_join(F.flatten(found["data"]), "\n", "null")
    return F.when(whole & shaped & all_plain_lines(lines), found)


def accepted(plain: Column) -> Column:
    """``plain_envelopes`` as ``envelopes`` gives them."""
    yes = F.lit(True)
    return F.transform(
        plain,
        lambda e, i: F.struct(
            i.alias("env_idx"),
            F.lit("object").alias("kind"),
            F.lit("line").alias("mode"),
            F.size(e["data"]).alias("n_data"),
            yes.alias("mode_ok"),
            yes.alias("data_ok"),
            yes.alias("all_strings"),
            F.array_join(e["data"], "\n").alias("batch"),
            F.lit(None).cast("string").alias("verdict"),
        ),
    )


def top_kind(text: Column) -> Column:
    """Kind of a valid JSON text, read from its first non-space character."""
    first = F.regexp_extract(text, r"(?s)\A[ \t\r\n]*+(.)", 1)
    return (
        F.when(first == "[", "array")
        .when(first == "{", "object")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .when(first == "n", "null")
        .otherwise("number")
    )


def variant_kind(schema: Column) -> Column:
    """Kind of a variant value from its ``schema_of_variant`` text."""
    return (
        F.when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .otherwise("number")
    )


def envelopes(elements: Column, parsed: bool = True) -> Column:
    """Validate every envelope of a payload array, and parse its lines if ``parsed``.

    Returns ``array<struct<env_idx, kind, mode, n_data, mode_ok, data_ok,
    all_strings, batch, verdict>>``, with ``lines`` before ``verdict`` if ``parsed``.
    ``batch`` is the envelope's items joined by newlines, and ``verdict`` the first
    failed check (``not_object``, ``bad_mode``, ``bad_data``,
    ``non_string_line``, ``bad_line``) or null.
    """
    # Lambdas get no common subexpression elimination, so what several columns need has its own stage.
    # A list of texts is read as a whole, not text by text.
    members = F.transform(
        elements,
        lambda e, i: F.struct(
            i.alias("env_idx"),
            e.alias("v"),
            F.try_variant_get(e, "$.mode", "variant").alias("mode"),
            F.try_variant_get(e, "$.data", "variant").alias("data"),
        ),
    )
    kinds = F.transform(
        members,
        lambda s: F.struct(
            s["env_idx"].alias("env_idx"),
            F.when(s["mode"].isNotNull() | s["data"].isNotNull(), "object").otherwise(variant_kind(F.schema_of_variant(s["v"]))).alias("kind"),
            F.when(F.schema_of_variant(s["mode"]) == "STRING", F.try_variant_get(s["mode"], "$", "string")).alias("mode"),
            s["data"].alias("data"),
            F.schema_of_variant(s["data"]).alias("type"),
        ),
    )
    lists = F.transform(
        kinds,
        lambda s: F.struct(
            *[s[c].alias(c) for c in ("env_idx", "kind", "mode", "data", "type")],
            # A JSON null among the texts does not show in the type.
            F.when(s["type"] == "ARRAY<STRING>", F.try_variant_get(s["data"], "$", "array<string>")).alias("texts"),
        ),
    )
    sized = F.transform(
        lists,
        lambda s: F.struct(
            *[s[c].alias(c) for c in ("env_idx", "kind", "mode")],
            F.when(s["texts"].isNotNull(), F.size(s["texts"]))
            .when(s["type"].startswith("ARRAY"), F.size(F.try_variant_get(s["data"], "$", "array<variant>")))
            .alias("n_data"),
            F.when(F.forall(s["texts"], lambda x: x.isNotNull()), F.array_join(s["texts"], "\n")).alias("batch"),
        ),
    )

    def checks(s: Column) -> list[Column]:
        return [
            *[s[c].alias(c) for c in ("env_idx", "kind", "mode", "n_data")],
            F.coalesce(s["mode"] == "line", F.lit(False)).alias("mode_ok"),
            F.coalesce(s["n_data"] > 0, F.lit(False)).alias("data_ok"),
            s["batch"].isNotNull().alias("all_strings"),
            s["batch"].alias("batch"),
        ]

    def verdict(s: Column, bad_line: Column) -> Column:
        return (
            F.when(s["kind"] != "object", "not_object")
            .when(F.coalesce(s["mode"] != "line", F.lit(True)), "bad_mode")
            .when(F.coalesce(s["n_data"] <= 0, F.lit(True)), "bad_data")
            .when(s["batch"].isNull(), "non_string_line")
            .when(bad_line, "bad_line")
        )

    if not parsed:
        return F.transform(sized, lambda s: F.struct(*checks(s), verdict(s, has_bad_line(s["batch"])).alias("verdict")))
    read = F.transform(
        sized,
        lambda s: F.struct(*checks(s), F.when(s["mode"] == "line", parse_lines(F.split(s["batch"], "\n", -1))).alias("lines")),
    )
    return F.transform(read, lambda s: s.withField("verdict", verdict(s, F.exists(s["lines"], lambda p: p["status"] == "bad"))))
