"""Hand-picked payloads and lines, and generated line-protocol round trips.

The payloads and lines below are made up for the test: each one exercises a
rule of the message format (strict UTF-8, exactly one JSON value, envelope
shape, line syntax, escapes, number ranges). Spark's verdict on each is
compared with the plain-Python statement in ``brute``.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from pointlake.functions import lineproto
from pointlake.operators import messages as M
from tests import brute

G = b'{"mode":"line","data":["m v=1 1"]}'

PAYLOADS = [
    b"[" + G + b"]",
    b"[" + G + b',{"mode":"line","data":["m v=2 2","m v=3 3"]}]',
    b"[]", b"{}", b'""', b"  [ ]  ", b'\n{"a":1}\t',
    b'[{"mode":"line","data":[""]}]',
    b'[{"mode":"line","data":["m v=1 1\\nm v=2 2"]}]',
    b'[{"mode":"x","mode":"line","data":["m v=1"],"z":1}]',
    b'[{"mode":"line","mode":"x","data":["m v=1"]}]',
    b"[\xff]", b"\x5b\xff\x5d", b'["\xed\xa0\x80"]', b'["\xc0\xaf"]',
    b"", b"[" + G, b"[" + G + b"] x", b"[" + G + b"]]", b"[" + G + b"],[" + G + b"]",
    b"\xef\xbb\xbf[" + G + b"]", b"[{'mode':'line'}]",
    G, b'"ab"', b"5", b"true", b"null", b"-0.5e3",
    b"[" + G + b",7," + G + b"]", b"[null]", b"[[" + G + b"]]",
    b"[" + G + b',{"mode":"json","data":["m v=1"]},' + G + b"]",
    b'[{"mode":"LINE","data":["m v=1"]}]', b'[{"Mode":"line","data":["m v=1"]}]', b'[{"mode":"x"}]',
    b'[{"mode":1,"data":["m v=1"]}]',
    b'[{"mode":"line"}]', b'[{"mode":"line","data":[]}]', b'[{"mode":"line","data":"m v=1"}]',
    b'[{"mode":"line","data":null}]', b'[{"mode":"line","data":{"a":"m v=1"}}]',
    b"[" + G + b',{"mode":"line","data":["m v=1",5]}]',
    b'[{"mode":"line","data":["m v=1",null]}]', b'[{"mode":"line","data":["m v=1",["x"]]}]',
    b"[" + G + b',{"mode":"line","data":["m v=2 2","broken"]},' + G + b"]",
    b'[{"mode":"line","data":["m v=1"],"z":NaN}]', b"[Infinity]", b"[-Infinity]",
    b'[{"mode":"line","data":["# note","   ","m v=1"]}]',
    b'[{"mode":"line","data":["m v=1 1\\n"]}]',
    b'[{"mode":"line","data":["caf\\u00e9,t=\\u00fc v=\\"\\u00e9\\" 5"]}]',
    b'{"a":1,"a":2,"b":3}',
    b"[1e400]", b"[123456789012345678901234567890]",
]

LINES = [
    "m v=1", "m v=1 1", "m v=1 -1", "m v=1 +1", "m v=1 1e3", "m v=1  1", "m  v=1", " m v=1", "m v=1 ",
    "m,a=1,b=2 v=1", "m,b=2,a=1 v=1", "m,a=1,a=2 v=1", "m,a= v=1", "m,=1 v=1", "m, v=1", ",a=1 v=1",
    "m v=1,v=2", "m v=1,w=2i,x=3u,y=t,z=\"s\"", "m v=", "m =1", "m v", "m", "",
    "   ", "#", "# comment v=1", "  # indented comment", "\t", "m v=1\r",
    "m v=1.", "m v=.5", "m v=-.5", "m v=+1", "m v=1e5", "m v=1E-5", "m v=1e", "m v=1e+", "m v=-0.0",
    "m v=1e999", "m v=NaN", "m v=Infinity", "m v=inf", "m v=0x10", "m v=1_000",
    "m v=9223372036854775807i", "m v=9223372036854775808i", "m v=-9223372036854775808i",
    "m v=-9223372036854775809i", "m v=+1i", "m v=1.5i", "m v=i",
    "m v=18446744073709551615u", "m v=18446744073709551616u", "m v=-1u", "m v=0u",
    "m v=t", "m v=T", "m v=true", "m v=True", "m v=TRUE", "m v=tRUE", "m v=yes",
    "m v=f", "m v=F", "m v=false", "m v=False", "m v=FALSE",
    'm s="a b,c=d"', 'm s="a\\"b"', 'm s="a\\\\"', 'm s="a\\nb"', 'm s="', 'm s="a', 'm s=""', 'm s="x"y',
    'm s="a" 5', 'm s="a 5"', 'm s=a"b', 'm s="a",t=1', "m\\ x v=1", "m\\,x v=1", "m\\=x v=1", "m\\",
    "m,a\\ b=c\\,d v=1", "m,a\\=b=c\\=d v=1", "m,a=b\\ c v=1", "m a\\ b=1", "m a\\,b=1,a\\=b=2",
    "m,a=b=c v=1", "m v=1 9223372036854775807", "m v=1 9223372036854775808", "m v=1 -9223372036854775808",
    "m\\\\ v=1", "m\\\\,t=1 v=1", "ü,ß=ø π=3.14 1", "m,t=1 v=1,v=2i", "m v=1,", "m v=1,,w=2",
]


def _messages(spark, payloads):
    schema = StructType([StructField("msg_id", LongType()), StructField("payload", BinaryType())])
    return spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], schema)


def test_payload_rules(spark):
    got = {
        r["msg_id"]: (r["status"], r["top_kind"], r["n_elements"], r["n_envelopes"], r["n_kept"], r["reason"],
                      r["failed_env_idx"])
        for r in M.analyze_messages(_messages(spark, PAYLOADS)).collect()
    }
    for i, payload in enumerate(PAYLOADS):
        a = brute.analyze(i, payload)
        want = (a.status, a.top_kind, a.n_elements, a.n_envelopes, a.n_kept, a.reason, a.failed_env_idx)
        assert got[i] == want, (payload, got[i], want)


def _parse(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i bigint, line string")
    out = df.select("i", lineproto.parse_line(F.col("line")).alias("p")).collect()
    return {r["i"]: r["p"] for r in out}


def _typed(field):
    for vt, col in [("float", "value_double"), ("integer", "value_long"), ("unsigned", "value_ulong"),
                    ("boolean", "value_bool"), ("string", "value_string")]:
        if field["value_type"] == vt:
            v = field[col]
            return vt, int(v) if vt == "unsigned" else v
    return None


def _compare(spark, lines):
    parsed = _parse(spark, lines)
    for i, line in enumerate(lines):
        p, b = parsed[i], brute.parse_line(line)
        assert p["status"] == b.status, (line, p["status"], b.status)
        if b.status == "point":
            assert (p["measurement"], p["series_key"], p["time_ns"], p["n_fields"]) == (
                b.measurement, b.series_key, b.time_ns, b.n_fields), line
            assert {f["field"]: _typed(f) for f in p["fields"]} == b.fields, line
            assert [f["field"] for f in p["fields"]] == list(b.fields), line


def test_line_rules(spark):
    _compare(spark, LINES)


# Limits of what one expression can tell to be a point, sorting of tags, and repeated keys.
MORE_LINES = [
    "m,b=1,a=2 v=1", "m,a=1,a=2 v=1", "m,a=1,b=2,a=3 v=1", "m,a-=1,a=2 v=1", "m,a\0b=1,a=2 v=1", "m,a\\ b=1,a\\ b=2 v=1", "m,a\\,b=1,a=2 v=1",
    "m," + ",".join(f"t{i}={i}" for i in range(12)) + " v=1", "m," + ",".join(f"t{i % 11}={i}" for i in range(12)) + " v=1",
    "m v=1 8999999999999999999", "m v=1 9999999999999999999", "m v=1 0000000000000000000005", "m v=" + "9" * 400, "m v=1e400", "m v=1e-400", "m v=+1.5E+3",
    "m v=00000000000000000000000001i", "m v=-0i", 'm v="a b 5"', 'm v="5" 5', "m v=1,w=2,v=3", 'm a\\=b=1,a\\=b="x,a=2"', "m v=1x", "m v=truex", "m v=1 ", " m v=1", " #m v=1", "#m v=1",
    "m,b=x\\ y,a=2 v=1", "m,a\\ b=1,a!=2 v=1", "m,a!=2,a\\ b=1,a=3 v=1", "m,b=x\\y,a=\\z v=1", 'm v="C:\\d\\ e",w=1 5', "m\\\\,b=1,a=2 v=1", "m v=a=b", 'm v="x",v="y z"',
    "", "  ", "  # v=1", "m", "m,a=1", "v=1",
]


def test_a_text_of_many_lines_is_judged_like_its_lines(spark):
    lines = LINES + MORE_LINES
    texts = [(f"{a}\n{b}", a, b) for a, b in zip(lines, lines[1:] + lines[:1])] + [(f"m v=1\n{a}\n{a}\n", "m v=1", a) for a in lines]
    rows = spark.createDataFrame([t for t in texts if t[0].count("\n") in (1, 3)], "text string, a string, b string")
    got = rows.select(
        "text", lineproto.has_bad_line(F.col("text")).alias("bad"), lineproto.is_skipped(F.col("a")).alias("skipped"),
        lineproto.parse_line(F.col("a"))["status"].alias("of_a"), lineproto.parse_line(F.col("b"))["status"].alias("of_b"),
    ).collect()
    assert [(r.text, r.bad, r.skipped) for r in got] == [(r.text, "bad" in (r.of_a, r.of_b), r.of_a == "skipped") for r in got]


def test_points_read_from_their_text_equal_parsed_lines(spark):
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(LINES + MORE_LINES)], "i bigint, line string")
    both = rows.select("i", "line", lineproto.parse_line(F.col("line")).alias("p"), lineproto.line_states(F.array("line"))[0]["status"].alias("status"))
    states = both.collect()
    assert [(r.line, r.status) for r in states] == [(r.line, r.p.status) for r in states]
    parts = lineproto.point_parts(both.where("p.status = 'point'").localCheckpoint(), F.col("line"))
    values = lineproto.typed_field(parts.select("i", "measurement", "series_key", "time_ns", F.posexplode("fields").alias("at", "f")), "f")
    value = ["value_type", "value_double", "value_long", "value_ulong", "value_bool", "value_string"]
    got = {(r.i, r.at): tuple(r[c] for c in ["measurement", "series_key", "time_ns", "field", *value]) for r in values.collect()}
    want = {
        (r.i, at): (r.p.measurement, r.p.series_key, r.p.time_ns, f.field, *(f[c] for c in value))
        for r in states if r.p.status == "point" for at, f in enumerate(r.p.fields)
    }
    assert got == want


names = st.text(alphabet=st.sampled_from(list("ab,= \\\"#ü1")), min_size=1, max_size=6)
values = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False).map(lambda x: ("float", x)),
    st.integers(-(2**63), 2**63 - 1).map(lambda x: ("integer", x)),
    st.integers(0, 2**64 - 1).map(lambda x: ("unsigned", x)),
    st.booleans().map(lambda x: ("boolean", x)),
    st.text(alphabet=st.sampled_from(list('ab ,="\\\'ü')), max_size=8).map(lambda x: ("string", x)),
)
points = st.tuples(
    names.filter(lambda s: not s.startswith("#")),
    st.dictionaries(names, names, max_size=3),
    st.dictionaries(names, values, min_size=1, max_size=3),
    st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)),
)


def _esc(text, chars):
    return "".join("\\" + c if c in chars else c for c in text)


def _render(point):
    meas, tags, fields, t = point
    head = _esc(meas, ", ") + "".join(f",{_esc(k, ',= ')}={_esc(v, ',= ')}" for k, v in tags.items())
    parts = []
    for k, (vt, v) in fields.items():
        text = {
            "float": lambda: repr(float(v)),
            "integer": lambda: f"{v}i",
            "unsigned": lambda: f"{v}u",
            "boolean": lambda: "true" if v else "false",
            "string": lambda: '"' + v.replace("\\", "\\\\").replace('"', '\\"') + '"',
        }[vt]()
        parts.append(f"{_esc(k, ',= ')}={text}")
    return head + " " + ",".join(parts) + ("" if t is None else f" {t}")


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(points, min_size=1, max_size=40))
def test_generated_points_round_trip(spark, batch):
    """Spark agrees with ``brute`` on every rendered line; lines whose names hold
    no backslash (which line protocol cannot escape) parse back to the
    generated point."""
    lines = [_render(p) for p in batch]
    _compare(spark, lines)
    parsed = _parse(spark, lines)
    for i, (meas, tags, fields, t) in enumerate(batch):
        if any("\\" in name for name in [meas, *tags, *tags.values(), *fields]):
            continue
        p = parsed[i]
        assert p["status"] == "point", lines[i]
        assert (p["measurement"], p["time_ns"]) == (meas, t)
        assert {f["field"]: _typed(f) for f in p["fields"]} == {
            k: (vt, float(v) if vt == "float" else v) for k, (vt, v) in fields.items()
        }
