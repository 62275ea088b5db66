import datetime as dt


from rivulet.functions import (
    iso_millis,
    json_message,
    name_key,
    ntz_as_utc,
    parse_json_object,
    strict_int,
    utc_as_ntz,
    utc_date,
    utc_floor,
    utf8_text,
    valid_age,
)
from rivulet.functions.json import integer_field, timestamp_field


def test_strict_int_and_valid_age(spark):
    cases = {
        "42": (42, 42), "-3": (-3, None), "007": (7, 7), " 7": (None, None), "7 ": (None, None),
        "4 2": (None, None), "42.0": (None, None), "x": (None, None), "": (None, None),
        "200": (200, None), "2147483647": (2147483647, None), "2147483648": (None, None),
        "-2147483648": (-2147483648, None), "42\n": (None, None), "+5": (None, None), None: (None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "a string")
    got = {r.a: (r.i, r.v) for r in df.select("a", strict_int("a").alias("i"), valid_age("a").alias("v")).collect()}
    assert got == cases


def test_utf8_text_matches_python_replacement(spark):
    # Byte strings made up for the test: valid text, a lone continuation byte,
    # a truncated sequence, an overlong encoding and a surrogate.
    raw = [b"plain", "Zoë".encode(), b"\x80abc", b"ab\xe2\x82", b"\xc0\xaf", b"\xed\xa0\x80x", b"", None]
    df = spark.createDataFrame([(r,) for r in raw], "b binary")
    got = [r.t for r in df.select(utf8_text("b").alias("t")).collect()]
    want = [None if r is None else r.decode("utf-8", "replace") for r in raw]
    assert got == want


def test_name_key_laws(spark):
    names = ["Renée", "Renée", "  RENÉE ", "renée\t", "   ", None, "Ölaf"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.k for r in df.select(name_key("n").alias("k")).collect()]
    assert got[:4] == ["renée"] * 4
    assert got[4] is None and got[5] is None
    assert got[6] == "ölaf"


def test_time_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(dt.datetime(2025, 3, 3, 23, 59, 59, 999999),)], "t timestamp_ntz")
        r = df.select(
            utc_as_ntz(utc_floor(ntz_as_utc("t"), 3600)).alias("h"),
            utc_date(ntz_as_utc("t")).alias("d"),
            iso_millis(ntz_as_utc("t")).alias("s"),
            utc_as_ntz(ntz_as_utc("t")).alias("back"),
        ).first()
        assert r.h == dt.datetime(2025, 3, 3, 23, 0)
        assert r.d == dt.date(2025, 3, 3)
        assert r.s == "2025-03-03T23:59:59.999Z"
        assert r.back == dt.datetime(2025, 3, 3, 23, 59, 59, 999999)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_json_message_omits_nulls(spark):
    df = spark.createDataFrame(
        [("ada", "stone", 30, dt.datetime(2024, 1, 1, 10, 0, 0, 123456)), ("adam", "reed", None, None)],
        "name string, surname string, age int, t timestamp")
    got = [r.m for r in df.select(json_message("name", "surname", "age", "t").alias("m")).collect()]
    assert got == ['{"name":"ada","surname":"stone","age":30,"t":"2024-01-01T10:00:00.123Z"}',
                   '{"name":"adam","surname":"reed"}']


def test_parse_json_object_and_typed_fields(spark):
    docs = ['{"age": 41, "event_time": "2025-03-03T01:02:03.456Z"}', '{"age": "41"}', '{"age": 41.5}',
            '{"age": 99999999999}', "ping", '{"a": 1', "5", "[1]", "", None]
    df = spark.createDataFrame([(d,) for d in docs], "t string")
    v = parse_json_object("t")
    rows = df.select(v.isNotNull().alias("ok"), integer_field(v, "$.age").alias("age"),
                     timestamp_field(v, "$.event_time").alias("et")).collect()
    assert [r.ok for r in rows] == [True, True, True, True, False, False, False, False, False, False]
    assert [r.age for r in rows[:4]] == [41, None, None, None]
    assert rows[0].et == dt.datetime(2025, 3, 3, 1, 2, 3, 456000)


def test_only_one_json_object_is_an_object(spark):
    from rivulet.functions.json import parse_json_object, timestamp_field

    # Deliberately corrupted texts made up for the test.
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} trailing', '{"a":1}}', '{"a":1}]', '{"a":1},{"b":2}', '{"a":1},"b":2', "[1]", ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.i for r in df.filter(parse_json_object("t").isNotNull()).orderBy("i").collect()] == [0, 1]
    times = ['{"t":2025}', '{"t":"12:30"}', '{"t":"2025-03-03T10:00:00.000Z"}']
    df = spark.createDataFrame([(t,) for t in times], "t string")
    assert [r.v is None for r in df.select(timestamp_field(parse_json_object("t"), "$.t").alias("v")).collect()] == [True, True, False]


def test_objects_may_repeat_names(spark):
    from rivulet.functions.json import json_object

    # Deliberately odd texts made up for the test.
    texts = ['{"a":1,"a":"two"}', '{"b":{"c":1,"c":2},"a":5}', '{"A":1}', "{}", '{"a":1} x', '{"a":1}]', '{"a":1},{"a":2}', '{"a":NaN}',
             "{'a':1}", '{"a":1', "null", "[1]", "ping", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", json_object("t", "a string").alias("o")).filter("o IS NOT NULL").orderBy("i").collect()
    assert [(r.i, r.o.a) for r in rows] == [(0, "two"), (1, "5"), (2, None), (3, None)]


def test_flat_messages_keep_all_fields(spark):
    import json

    from rivulet.functions.json import flat_message

    # Deliberately odd texts made up for the test.
    cases = {
        '{"name":"Ann","Name":"Bob","age":null,"n":{"x":[1,null,"é"]}}': {"name": "Ann", "Name": "Bob", "n": {"x": [1, None, "é"]}},
        '{"two":"2","big":12345678901234567890,"part":0.25}': {"big": 12345678901234567890, "part": 0.25},
        '{"a":"}\\"","two":null}': {"a": '}"'}, " {} ": {}, '{"a":{"b":1,"b":2}} ': {"a": {"b": 2}},
        '{"a":1} more': {"value": '{"a":1} more'}, '{"a":1': {"value": '{"a":1'}, "ping": {"value": "ping"}, "": {"value": ""},
        " ": {"value": " "}, "[1]": {"value": "[1]"}, None: {},
    }
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    for r in df.select("t", flat_message("t", {"one": 1, "two": 2}).alias("m")).collect():
        assert json.loads(r.m) == cases[r.t] | {"one": 1, "two": 2}, r.t
    repeated = spark.createDataFrame([('{"a":1,"a":2}',)], "t string").select(flat_message("t", {"c": True})).first()[0]
    assert repeated.count('"a"') == 1 and json.loads(repeated)["a"] in (1, 2)
