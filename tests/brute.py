"""Plain-Python statement of the message semantics, used as the test oracle.

Everything here works on Python values, one message at a time, with the
standard library only. It is deliberately written from the rules rather than
from the Spark expressions, so that the tests compare two independent
implementations: a JSON decoder that refuses non-standard constants, and a
character-by-character line-protocol reader.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1
NS_PER_DAY = 86_400 * 10**9
TRUE_WORDS = {"t", "T", "true", "True", "TRUE"}
FALSE_WORDS = {"f", "F", "false", "False", "FALSE"}


# ---------------------------------------------------------------- payloads
def _refuse_constant(name):
    raise ValueError(f"not JSON: {name}")


def decode_payload(payload: bytes):
    """(status, value): status is ok, invalid_utf8 or invalid_json."""
    try:
        text = payload.decode("utf-8", errors="strict")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    try:
        return "ok", json.loads(text, parse_constant=_refuse_constant)
    except (ValueError, RecursionError):
        return "invalid_json", None


def kind_of(value) -> str:
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    if isinstance(value, str):
        return "string"
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    return "number"


# ---------------------------------------------------------------- lines
def _token(line: str, i: int, stops: str):
    """Read an escaped token from ``i`` up to an unescaped stop character."""
    out = []
    n = len(line)
    while i < n:
        c = line[i]
        if c == "\\":
            if i + 1 >= n:
                return None, i
            out.append(line[i : i + 2])
            i += 2
            continue
        if c in stops:
            break
        out.append(c)
        i += 1
    return "".join(out), i


def _unescape(raw: str, chars: str) -> str:
    out = []
    i = 0
    while i < len(raw):
        if raw[i] == "\\" and i + 1 < len(raw):
            nxt = raw[i + 1]
            out.append(nxt if nxt in chars else raw[i : i + 2])
            i += 2
        else:
            out.append(raw[i])
            i += 1
    return "".join(out)


def _escape(text: str, chars: str) -> str:
    return "".join("\\" + c if c in chars else c for c in text)


def _is_float(text: str) -> bool:
    i = 0
    if i < len(text) and text[i] in "+-":
        i += 1
    start = i
    while i < len(text) and text[i].isascii() and text[i].isdigit():
        i += 1
    whole = i - start
    frac = 0
    if i < len(text) and text[i] == ".":
        i += 1
        s2 = i
        while i < len(text) and text[i].isascii() and text[i].isdigit():
            i += 1
        frac = i - s2
        if frac == 0:
            return False
    if whole == 0 and frac == 0:
        return False
    if i < len(text) and text[i] in "eE":
        i += 1
        if i < len(text) and text[i] in "+-":
            i += 1
        s3 = i
        while i < len(text) and text[i].isascii() and text[i].isdigit():
            i += 1
        if i == s3:
            return False
    return i == len(text)


def _digits(text: str) -> bool:
    return text != "" and all(c.isascii() and c.isdigit() for c in text)


def typed_value(raw: str):
    """(value_type, value) of a field value, or None when it is not valid."""
    if raw.startswith('"'):
        return "string", _unescape(raw[1:-1], '"\\')
    if raw.endswith("i") and _digits(raw[1:-1] if raw.startswith("-") else raw[:-1]):
        v = int(raw[:-1])
        return ("integer", v) if INT64_MIN <= v <= INT64_MAX else None
    if raw.endswith("u") and _digits(raw[:-1]):
        v = int(raw[:-1])
        return ("unsigned", v) if v < 2**64 else None
    if raw in TRUE_WORDS:
        return "boolean", True
    if raw in FALSE_WORDS:
        return "boolean", False
    if _is_float(raw):
        v = float(raw)
        return ("float", v) if math.isfinite(v) else None
    return None


def _string_value(line: str, i: int):
    """End index (exclusive) of a quoted string starting at ``i``, or None."""
    j = i + 1
    while j < len(line):
        c = line[j]
        if c == "\\":
            if j + 1 >= len(line):
                return None
            j += 2
            continue
        if c == '"':
            return j + 1
        j += 1
    return None


@dataclass
class Line:
    line: str
    status: str
    measurement: str | None = None
    series_key: str | None = None
    time_ns: int | None = None
    fields: dict = field(default_factory=dict)  # key -> (value_type, value), last wins

    @property
    def n_fields(self):
        return len(self.fields) if self.status == "point" else None


def parse_line(line: str) -> Line:
    if line.lstrip(" ") == "" or line.lstrip(" ").startswith("#"):
        return Line(line, "skipped")
    bad = Line(line, "bad")
    meas, i = _token(line, 0, ", ")
    if not meas:
        return bad
    tags = []
    while i < len(line) and line[i] == ",":
        key, i = _token(line, i + 1, ",= ")
        if not key or i >= len(line) or line[i] != "=":
            return bad
        value, i = _token(line, i + 1, ",= ")
        if not value:
            return bad
        tags.append((_unescape(key, ",= "), _unescape(value, ",= ")))
    if i >= len(line) or line[i] != " ":
        return bad
    i += 1
    fields = {}
    while True:
        key, i = _token(line, i, ",= ")
        if not key or i >= len(line) or line[i] != "=":
            return bad
        i += 1
        if i < len(line) and line[i] == '"':
            end = _string_value(line, i)
            if end is None:
                return bad
        else:
            end = i
            while end < len(line) and line[end] not in ", ":
                end += 1
            if end == i or line[i] == '"':
                return bad
        typed = typed_value(line[i:end])
        if typed is None:
            return bad
        k = _unescape(key, ",= ")
        fields.pop(k, None)
        fields[k] = typed
        i = end
        if i < len(line) and line[i] == ",":
            i += 1
            continue
        break
    time_ns = None
    if i < len(line):
        if line[i] != " ":
            return bad
        rest = line[i + 1 :]
        body = rest[1:] if rest.startswith("-") else rest
        if not _digits(body):
            return bad
        time_ns = int(rest)
        if not INT64_MIN <= time_ns <= INT64_MAX:
            return bad
    if len({k for k, _ in tags}) != len(tags):
        return bad
    measurement = _unescape(meas, ", ")
    key = _escape(measurement, ", ") + "".join(
        f",{_escape(k, ',= ')}={_escape(v, ',= ')}" for k, v in sorted(tags)
    )
    return Line(line, "point", measurement, key, time_ns, fields)


# ---------------------------------------------------------------- messages
@dataclass
class Envelope:
    env_idx: int
    kind: str
    mode: str | None
    n_data: int | None
    mode_ok: bool
    data_ok: bool
    all_strings: bool
    items: list | None
    lines: list | None  # parsed lines when the envelope passes the structural checks
    verdict: str | None


@dataclass
class Message:
    msg_id: int
    status: str
    top_kind: str | None
    n_elements: int | None
    n_envelopes: int
    n_kept: int
    reason: str | None
    failed_env_idx: int | None
    envelopes: list


def envelope(idx: int, value) -> Envelope:
    kind = kind_of(value)
    is_obj = kind == "object"
    mode = value.get("mode") if is_obj and isinstance(value.get("mode"), str) else None
    data = value.get("data") if is_obj else None
    n_data = len(data) if isinstance(data, list) else None
    mode_ok = mode == "line"
    data_ok = bool(n_data)
    all_strings = data_ok and all(isinstance(x, str) for x in data)
    items = list(data) if all_strings else None
    lines = None
    if is_obj and mode_ok and all_strings:
        lines = [parse_line(s) for s in "\n".join(items).split("\n")]
    if not is_obj:
        verdict = "not_object"
    elif not mode_ok:
        verdict = "bad_mode"
    elif not data_ok:
        verdict = "bad_data"
    elif not all_strings:
        verdict = "non_string_line"
    elif any(p.status == "bad" for p in lines):
        verdict = "bad_line"
    else:
        verdict = None
    return Envelope(idx, kind, mode, n_data, mode_ok, data_ok, all_strings, items, lines, verdict)


def analyze(msg_id: int, payload: bytes) -> Message:
    status, value = decode_payload(payload)
    if status != "ok":
        return Message(msg_id, status, None, None, 0, 0, status, None, [])
    kind = kind_of(value)
    n_elements = len(value) if kind in ("array", "object") else None
    if kind != "array":
        empty = (kind == "object" and not value) or (kind == "string" and value == "")
        return Message(msg_id, status, kind, n_elements, 0, 0, None if empty else "not_array", None, [])
    envs = [envelope(i, v) for i, v in enumerate(value)]
    failed = next((e for e in envs if e.verdict is not None), None)
    n_kept = failed.env_idx if failed else len(envs)
    return Message(
        msg_id, status, kind, n_elements, len(envs), n_kept,
        failed.verdict if failed else None, failed.env_idx if failed else None, envs,
    )


# ---------------------------------------------------------------- topics
def filter_valid(pattern: str) -> bool:
    if pattern == "":
        return False
    levels = pattern.split("/")
    for i, level in enumerate(levels):
        if "#" in level and (level != "#" or i != len(levels) - 1):
            return False
        if "+" in level and level != "+":
            return False
    return True


def topic_matches(topic: str, pattern: str) -> bool:
    levels = pattern.split("/")
    if levels[0] in ("+", "#") and topic.startswith("$"):
        return False
    parts = topic.split("/")
    for i, level in enumerate(levels):
        if level == "#":
            return True
        if i >= len(parts):
            return False
        if level != "+" and level != parts[i]:
            return False
    return len(parts) == len(levels)
