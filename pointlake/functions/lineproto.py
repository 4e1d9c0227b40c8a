"""Line-protocol parsing and rendering as Spark column expressions.

A line is ``measurement[,key=value...] field=value[,field=value...] [time]``.
Backslash escapes comma and space in a measurement, and comma, space and ``=``
in tag keys, tag values and field keys; a backslash before any other
character is kept literally. Field values are floats (finite), integers
(``42i``, signed 64-bit), unsigned integers (``42u``, below 2**64), booleans
and double-quoted strings in which backslash escapes ``"`` and ``\\``. The
optional time is signed 64-bit epoch nanoseconds.

``parse_lines`` maps an ``array<string>`` of lines to an array of parsed
structs. It is written as a chain of ``transform`` stages so that every
regular expression runs once per line even inside a higher-order function,
and so it can be applied to all lines of a message without exploding them.
Each parsed line has ``status`` ``skipped`` (blank or a ``#`` comment),
``point`` or ``bad``; points carry the unescaped measurement, the canonical
``series_key`` (measurement and tags sorted by key, escaped), the typed fields
with the last value of a repeated key, and the time (null when absent).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# --- patterns (Java regular expressions, possessive to stay linear) --------
_MEAS = r"(?:[^,\\ ]++|\\.)++"
_NAME = r"(?:[^,=\\ ]++|\\.)++"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_BARE = r'[^," ][^, ]*+'
_FIELD = rf"{_NAME}=(?:{_STRING}|{_BARE})"
LINE_PATTERN = rf"(?s)\A{_MEAS}(?:,{_NAME}={_NAME})*+ {_FIELD}(?:,{_FIELD})*+(?: -?[0-9]++)?\z"
SKIP_PATTERN = r"(?s)\A *+(?:#.*+)?\z"
_KEY_SECTION = r"(?s)\A((?:[^\\ ]++|\\.)++)"
_MEAS_PART = r"(?s)\A((?:[^,\\]++|\\.)++)"
_TAG_PAIR = r"(?s),((?:[^,=\\]++|\\.)++)=((?:[^,=\\]++|\\.)++)"
_FIELD_PAIR = r'(?s)((?:[^,=\\ ]++|\\.)++)=("(?:[^"\\]++|\\.)*+"|[^,]*+)'
# Finds a field key that comes again, in fields without escapes and quotes.
_REPEATED_NAME = r"(?s)(?:\A|,)([^,=]++=).*,\1"
_TIME = r"\A-?[0-9]++\z"
_INT = r"\A-?[0-9]++i\z"
_UINT = r"\A[0-9]++u\z"
_FLOAT = r"\A[+-]?(?:[0-9]++(?:\.[0-9]++)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Most points: up to eight tags with different keys, and values and times whose size alone puts them in range.
_TAG = rf"(?:,{_NAME}={_NAME})"
_VALUE = (
    rf"(?:{_STRING}"
    r"|-?[0-9]{1,18}+i|[0-9]{1,19}+u|[tT]|[fF]|true|True|TRUE|false|False|FALSE"
    r"|[+-]?[0-9]{1,99}+(?:\.[0-9]{1,99}+)?(?:[eE][+-]?[0-9]{1,2}+)?)(?=[, ]|\z)"
)
_PLAIN = (
    rf"{_MEAS}(?:,({_NAME})={_NAME}(?!{_TAG}*?,\1=)){{0,8}}+"
    rf" {_NAME}={_VALUE}(?:,{_NAME}={_VALUE})*+(?: -?(?:[1-8][0-9]{{18}}|[0-9]{{1,18}}+))?\z"
)
PLAIN_POINT = rf"(?s)\A(?![ #]){_PLAIN}"
# The same for a text of many lines, where no part of a point may reach into the next line.
_PLAIN_IN_TEXT = _PLAIN.replace("[^", r"[^\n").replace(r"\\.", r"\\[^\n]").replace(r"\z", r"(?=\n|\z)")
PLAIN_LINES = rf"\A(?:(?: *+(?:#[^\n]*+)?(?=\n|\z)|{_PLAIN_IN_TEXT})(?:\n|\z))*+\z"

# Boolean spellings accepted in field values.
TRUE_WORDS = ["t", "T", "true", "True", "TRUE"]
FALSE_WORDS = ["f", "F", "false", "False", "FALSE"]

ULONG_LIMIT = 18446744073709551616  # 2**64

PARSED_LINE_FIELDS = ["line", "status", "measurement", "series_key", "n_fields", "time_ns", "fields"]


# --- escaping ----------------------------------------------------------------
def unescape_measurement(raw: Column) -> Column:
    return F.regexp_replace(raw, r"\\([, ])", "$1")


def unescape_name(raw: Column) -> Column:
    return F.regexp_replace(raw, r"\\([, =])", "$1")


def unescape_string(raw_inner: Column) -> Column:
    return F.regexp_replace(raw_inner, r'\\(["\\])', "$1")


def escape_measurement(name: Column) -> Column:
    return F.regexp_replace(name, r"([, ])", r"\\$1")


def escape_name(name: Column) -> Column:
    return F.regexp_replace(name, r"([, =])", r"\\$1")


def is_name(escaped: Column) -> Column:
    """Whether an escaped tag or field key can be read back: not empty, on one line, no escape left open."""
    return escaped.rlike(rf"\A{_NAME}\z") & ~F.contains(escaped, F.lit("\n"))


def escape_string(value: Column) -> Column:
    return F.regexp_replace(value, r'(["\\])', r"\\$1")


def series_key(measurement: Column, tags: Column) -> Column:
    """Canonical series identity from an unescaped measurement and tag array.

    ``tags`` is an ``array<struct<key, value>>`` in any order; the key sorts
    the tags by key, so tag order never changes the identity.
    """
    rendered = F.transform(
        F.array_sort(tags),
        lambda t: F.concat(F.lit(","), escape_name(t["key"]), F.lit("="), escape_name(t["value"])),
    )
    return F.concat(escape_measurement(measurement), F.array_join(rendered, ""))


# --- parsing -----------------------------------------------------------------
def _typed_field(raw_key: Column, raw_value: Column) -> Column:
    n = F.length(raw_value)
    body = raw_value.substr(F.lit(1), n - 1)
    return F.struct(
        unescape_name(raw_key).alias("field"),
        raw_value.alias("raw"),
        raw_value.startswith('"').alias("is_string"),
        raw_value.rlike(_INT).alias("is_int"),
        raw_value.rlike(_UINT).alias("is_uint"),
        raw_value.isin(TRUE_WORDS + FALSE_WORDS).alias("is_bool"),
        raw_value.rlike(_FLOAT).alias("is_float"),
        body.alias("body"),
    )


def _field_casts(f: Column) -> Column:
    """Typed candidates of one field value, each cast computed once."""
    wide = F.when(f["is_uint"], f["body"].try_cast("decimal(38,0)"))
    return F.struct(
        f["field"].alias("field"),
        f["raw"].alias("raw"),
        f["is_string"].alias("is_string"),
        f["is_int"].alias("is_int"),
        f["is_uint"].alias("is_uint"),
        f["is_bool"].alias("is_bool"),
        f["is_float"].alias("is_float"),
        F.when(f["is_int"], f["body"].try_cast("bigint")).alias("long_v"),
        F.when(wide < F.lit(str(ULONG_LIMIT)).cast("decimal(38,0)"), wide.cast("decimal(20,0)")).alias("ulong_v"),
        F.when(f["is_float"], f["raw"].try_cast("double")).alias("double_v"),
    )


def _field_value(f: Column) -> Column:
    double_v = f["double_v"]
    finite = double_v.isNotNull() & ~F.isnan(double_v) & (F.abs(double_v) != F.lit(float("inf")))
    string_v = F.when(f["is_string"], unescape_string(f["raw"].substr(F.lit(2), F.length(f["raw"]) - 2)))
    value_type = (
        F.when(f["is_string"], "string")
        .when(f["is_int"], "integer")
        .when(f["is_uint"], "unsigned")
        .when(f["is_bool"], "boolean")
        .when(f["is_float"], "float")
    )
    valid = (
        F.when(f["is_string"], F.lit(True))
        .when(f["is_int"], f["long_v"].isNotNull())
        .when(f["is_uint"], f["ulong_v"].isNotNull())
        .when(f["is_bool"], F.lit(True))
        .when(f["is_float"], finite)
        .otherwise(F.lit(False))
    )
    return F.struct(
        f["field"].alias("field"),
        valid.alias("valid"),
        value_type.alias("value_type"),
        F.when(value_type == "float", double_v).alias("value_double"),
        F.when(value_type == "integer", f["long_v"]).alias("value_long"),
        F.when(value_type == "unsigned", f["ulong_v"]).alias("value_ulong"),
        F.when(value_type == "boolean", f["raw"].isin(TRUE_WORDS)).alias("value_bool"),
        string_v.alias("value_string"),
    )


def _last_per_key(fields: Column) -> Column:
    """Keep the last occurrence of each field key, in line order."""
    return F.filter(
        fields,
        lambda f, i: ~F.exists(
            F.slice(fields, i + 2, F.greatest(F.size(fields), F.lit(1))),
            lambda g: g["field"] == f["field"],
        ),
    )


def parse_lines(lines: Column) -> Column:
    """Parse an ``array<string>`` of lines into an array of parsed-line structs."""
    s1 = F.transform(
        lines,
        lambda l: F.struct(
            l.alias("line"),
            l.rlike(SKIP_PATTERN).alias("skip"),
            l.rlike(LINE_PATTERN).alias("ok"),
            F.regexp_extract(l, _KEY_SECTION, 1).alias("ks"),
            F.substring_index(l, " ", -1).alias("last"),
        ),
    )
    s2 = F.transform(
        s1,
        lambda s: F.struct(
            s["line"].alias("line"),
            s["skip"].alias("skip"),
            (s["ok"] & ~s["skip"]).alias("ok"),
            s["ks"].alias("ks"),
            s["last"].alias("last"),
            F.regexp_extract(s["ks"], _MEAS_PART, 1).alias("meas_raw"),
            s["last"].rlike(_TIME).alias("has_time"),
        ),
    )
    s3 = F.transform(
        s2,
        lambda s: F.struct(
            s["line"].alias("line"),
            s["skip"].alias("skip"),
            s["ok"].alias("ok"),
            s["meas_raw"].alias("meas_raw"),
            s["has_time"].alias("has_time"),
            F.when(s["ok"] & s["has_time"], s["last"].try_cast("bigint")).alias("time_ns"),
            F.when(s["ok"], s["ks"].substr(F.length(s["meas_raw"]) + 1, F.length(s["ks"]))).alias("tags_str"),
            F.when(
                s["ok"],
                s["line"].substr(
                    F.length(s["ks"]) + 2,
                    F.length(s["line"])
                    - F.length(s["ks"])
                    - 1
                    - F.when(s["has_time"], F.length(s["last"]) + 1).otherwise(0),
                ),
            ).alias("fields_str"),
        ),
    )
    s4 = F.transform(
        s3,
        lambda s: F.struct(
            s["line"].alias("line"),
            s["skip"].alias("skip"),
            s["ok"].alias("ok"),
            s["has_time"].alias("has_time"),
            s["time_ns"].alias("time_ns"),
            unescape_measurement(s["meas_raw"]).alias("measurement"),
            F.array_sort(
                F.zip_with(
                    F.regexp_extract_all(s["tags_str"], F.lit(_TAG_PAIR), 1),
                    F.regexp_extract_all(s["tags_str"], F.lit(_TAG_PAIR), 2),
                    lambda k, v: F.struct(unescape_name(k).alias("key"), unescape_name(v).alias("value")),
                )
            ).alias("tags"),
            F.zip_with(
                F.regexp_extract_all(s["fields_str"], F.lit(_FIELD_PAIR), 1),
                F.regexp_extract_all(s["fields_str"], F.lit(_FIELD_PAIR), 2),
                _typed_field,
            ).alias("raw_fields"),
        ),
    )
    s5 = F.transform(
        s4,
        lambda s: F.struct(
            s["line"].alias("line"),
            s["skip"].alias("skip"),
            s["ok"].alias("ok"),
            s["has_time"].alias("has_time"),
            s["time_ns"].alias("time_ns"),
            s["measurement"].alias("measurement"),
            s["tags"].alias("tags"),
            F.transform(F.transform(s["raw_fields"], _field_casts), _field_value).alias("fields"),
        ),
    )
    s6 = F.transform(
        s5,
        lambda s: F.struct(
            s["line"].alias("line"),
            s["skip"].alias("skip"),
            s["time_ns"].alias("time_ns"),
            s["measurement"].alias("measurement"),
            s["tags"].alias("tags"),
            s["fields"].alias("fields"),
            (
                s["ok"]
                & (F.size(F.array_distinct(F.transform(s["tags"], lambda t: t["key"]))) == F.size(s["tags"]))
                & F.forall(s["fields"], lambda f: f["valid"])
                & (~s["has_time"] | s["time_ns"].isNotNull())
            ).alias("is_point"),
        ),
    )
    s6 = F.transform(s6, lambda s: s.withField("last_fields", F.when(s["is_point"], _last_per_key(s["fields"]))))
    return F.transform(
        s6,
        lambda s: F.struct(
            s["line"].alias("line"),
            F.when(s["skip"], "skipped").when(s["is_point"], "point").otherwise("bad").alias("status"),
            F.when(s["is_point"], s["measurement"]).alias("measurement"),
            F.when(s["is_point"], series_key(s["measurement"], s["tags"])).alias("series_key"),
            F.when(s["is_point"], F.size(s["last_fields"])).alias("n_fields"),
            F.when(s["is_point"], s["time_ns"]).alias("time_ns"),
            F.when(
                s["is_point"],
                F.transform(
                    s["last_fields"],
                    lambda f: F.struct(
                        f["field"].alias("field"),
                        f["value_type"].alias("value_type"),
                        f["value_double"].alias("value_double"),
                        f["value_long"].alias("value_long"),
                        f["value_ulong"].alias("value_ulong"),
                        f["value_bool"].alias("value_bool"),
                        f["value_string"].alias("value_string"),
                    ),
                ),
            ).alias("fields"),
        ),
    )


def line_states(lines: Column) -> Column:
    """``line`` and ``status`` of each line, as ``parse_lines`` has them.

    One regular expression settles most points; only other lines are parsed for it.
    """
    return F.transform(
        lines,
        lambda l: F.struct(
            l.alias("line"),
            F.when(l.rlike(PLAIN_POINT), "point").when(l.rlike(SKIP_PATTERN), "skipped").otherwise(parse_line(l)["status"]).alias("status"),
        ),
    )


def all_plain_lines(text: Column) -> Column:
    """True if one regular expression finds every line of ``text`` to be a point or skipped; others may be so too."""
    return text.rlike(PLAIN_LINES)


def has_bad_line(text: Column) -> Column:
    """Whether any line of ``text`` is neither a point nor skipped; one regular expression settles most texts."""
    return F.when(all_plain_lines(text), False).otherwise(
        F.exists(line_states(F.split(text, "\n", -1)), lambda p: p["status"] == "bad")
    )


def is_skipped(line: Column) -> Column:
    """Whether a line is blank or a comment, as ``SKIP_PATTERN`` has it."""
    return (F.ltrim(line) == "") | F.ltrim(line).startswith("#")


def _behind(text: Column, head: Column, length: Column | None = None) -> Column:
    """``length`` bytes of ``text``, or all, from one character after ``head``, its start.

    Cut as bytes: to find a place in a text, Spark counts all characters before it.
    """
    size = F.octet_length(text) if length is None else length
    return text.cast("binary").substr(F.octet_length(head) + 2, size).cast("string")


def point_parts(points: DataFrame, line: Column) -> DataFrame:
    """``points`` with ``measurement, series_key, time_ns`` and ``fields`` of ``line``, which must be a point.

    ``fields`` are texts ``key=value`` for ``typed_field``, the last of each key. The parts are columns of the
    row, not of an array in it, so Spark compiles the expressions.
    """
    # A text is cut at its spaces, commas and equals signs where none of them is escaped or quoted.
    equals, zero, escape, quote = F.lit("="), F.lit("\0"), F.lit("\\"), F.lit('"')
    space, escaped_space, escaped_comma, escaped_equals = F.lit(" "), F.lit("\\ "), F.lit("\\,"), F.lit("\\=")
    rows = points.withColumns({"_line": line, "_escaped": F.contains(line, escape)})
    rows = rows.withColumns({
        "_keys": F.when(F.col("_escaped") & F.contains("_line", escaped_space), F.regexp_extract("_line", _KEY_SECTION, 1))
        .otherwise(F.substring_index("_line", " ", 1)),
        "_last": F.substring_index("_line", " ", -1),
    })
    rows = rows.withColumns({
        "_raw": F.when(F.col("_escaped") & F.contains("_keys", escaped_comma), F.regexp_extract("_keys", _MEAS_PART, 1))
        .otherwise(F.substring_index("_keys", ",", 1)),
        # After its last space a point has a time, or the end of a field.
        "_timed": ~F.contains("_last", equals) & ~F.endswith("_last", quote),
    })
    end = F.octet_length("_line") - F.when(F.col("_timed"), F.octet_length("_last") + 1).otherwise(0)
    rows = rows.withColumns({
        "_tags": _behind(F.col("_keys"), F.col("_raw")),
        "_fields": _behind(F.col("_line"), F.col("_keys"), end - F.octet_length("_keys") - 1),
    })
    rows = rows.withColumn("_quoted", (F.col("_escaped") & F.contains("_fields", escape)) | F.contains("_fields", quote))
    pairs = F.lit(_FIELD_PAIR)
    rows = rows.withColumns({
        "fields": F.when(F.col("_quoted"), F.regexp_extract_all("_fields", pairs, 0)).otherwise(F.split("_fields", ",")),
        "_names": F.when(F.col("_quoted"), F.regexp_extract_all("_fields", pairs, 1))
        .when(F.col("_fields").rlike(_REPEATED_NAME), F.regexp_extract_all("_fields", pairs, 1)),
    })
    # Tags are sorted with plain spaces, and a zero character ends each key.
    sortable = ~F.contains("_tags", zero) & ~(F.col("_escaped") & (F.contains("_tags", escaped_comma) | F.contains("_tags", escaped_equals)))

    def sorted_tags(text: Column) -> Column:
        return F.replace(F.array_join(F.sort_array(F.split(F.replace(text, equals, zero), ",")), ","), zero, equals)

    in_order = F.when(F.col("_escaped"), F.replace(sorted_tags(F.replace("_tags", escaped_space, space)), space, escaped_space)).otherwise(
        sorted_tags(F.col("_tags"))
    )
    pair = F.concat(F.lit(","), "_tags")
    tags = F.zip_with(
        F.regexp_extract_all(pair, F.lit(_TAG_PAIR), 1),
        F.regexp_extract_all(pair, F.lit(_TAG_PAIR), 2),
        lambda k, v: F.struct(unescape_name(k).alias("key"), unescape_name(v).alias("value")),
    )
    escaped, measurement = F.col("_escaped") & F.contains("_raw", escape), unescape_measurement(F.col("_raw"))
    head = F.when(escaped, escape_measurement(measurement)).otherwise(F.col("_raw"))
    last = F.filter("fields", lambda f, i: ~F.array_contains(F.slice("_names", i + 2, F.size("_names")), F.get("_names", i)))
    repeated = F.size(F.array_distinct("_names")) < F.size("_names")
    # Expressions with lambdas are not compiled together with others, so they share one step.
    return rows.withColumns({
        "measurement": F.when(escaped, measurement).otherwise(F.col("_raw")),
        "series_key": F.when(F.col("_tags") == "", head)
        .when(sortable, F.concat(head, F.lit(","), in_order))
        .otherwise(series_key(measurement, tags)),
        "time_ns": F.when(F.col("_timed"), F.col("_last").try_cast("bigint")),
        "fields": F.when(repeated, last).otherwise(F.col("fields")),
    }).drop("_line", "_escaped", "_keys", "_last", "_raw", "_timed", "_tags", "_fields", "_names", "_quoted")


def typed_field(fields: DataFrame, text: str) -> DataFrame:
    """``fields`` with ``field``, its ``value_type`` and its typed value for the column ``text``, a valid ``key=value``."""
    escape = F.lit("\\")
    key = F.when(F.contains(text, escape), F.regexp_extract(text, rf"(?s)\A{_NAME}", 0)).otherwise(F.substring_index(text, "=", 1))
    rows = fields.withColumn("_key", key)
    rows = rows.withColumn("_value", _behind(F.col(text), F.col("_key")))
    value = F.col("_value")
    value_type = (
        F.when(value.startswith('"'), "string").when(value.endswith("i"), "integer").when(value.endswith("u"), "unsigned")
        .when(value.isin(TRUE_WORDS + FALSE_WORDS), "boolean").otherwise("float")
    )
    rows = rows.withColumn("value_type", value_type)
    body, inner = value.substr(F.lit(1), F.length(value) - 1), value.substr(F.lit(2), F.length(value) - 2)
    kind = F.col("value_type")
    return rows.withColumns({
        "field": F.when(F.contains("_key", escape), unescape_name(F.col("_key"))).otherwise(F.col("_key")),
        "value_double": F.when(kind == "float", value.try_cast("double")),
        "value_long": F.when(kind == "integer", body.try_cast("bigint")),
        "value_ulong": F.when(kind == "unsigned", body.try_cast("decimal(20,0)")),
        "value_bool": F.when(kind == "boolean", value.isin(TRUE_WORDS)),
        "value_string": F.when(kind == "string", F.when(F.contains(inner, escape), unescape_string(inner)).otherwise(inner)),
    }).drop("_key", "_value")


def parse_line(line: Column) -> Column:
    """Parse one line; the struct fields are those of ``parse_lines``."""
    return F.element_at(parse_lines(F.array(line)), 1)


# --- rendering ----------------------------------------------------------------
def render_value(value_type: Column, d: Column, l: Column, u: Column, b: Column, s: Column) -> Column:
    """Line-protocol text of one typed value; floats keep their exact double."""
    return (
        F.when(value_type == "float", d.cast("string"))
        .when(value_type == "integer", F.concat(l.cast("string"), F.lit("i")))
        .when(value_type == "unsigned", F.concat(u.cast("string"), F.lit("u")))
        .when(value_type == "boolean", F.when(b, "true").when(~b, "false"))
        .when(value_type == "string", F.concat(F.lit('"'), escape_string(s), F.lit('"')))
    )
