
from flowkit.functions import records as rec


def test_csv_fields(spark):
    rows = [("aa,12,man",), ('"x, y",-3,woman',), ("bb,,",), ("cc,1",), ("dd,1,man,extra",), ("",)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(rec.csv_field("t", 0, 3), rec.csv_field("t", 1, 3), rec.csv_field("t", 2, 3),
                    rec.csv_field("t", 2), rec.csv_field_count("t")).collect()
    assert [tuple(r) for r in got] == [
        ("aa", "12", "man", "man", 3), ("x, y", "-3", "woman", "woman", 3), ("bb", "", "", "", 3),
        (None, None, None, None, 2), (None, None, None, "man", 4), (None, None, None, None, 1)]


def test_strict_int(spark):
    df = spark.createDataFrame([("12",), ("+7",), ("-1",), (" 3",), ("abc",), ("99999999999",), ("",)], "t string")
    assert [r[0] for r in df.select(rec.strict_int("t")).collect()] == [12, 7, -1, None, None, None, None]


def test_parse_activity(spark):
    # made-up payloads for the test, one per malformed kind
    vals = [b'{"user":"u","action":"buy","amount":2.5,"tags":["x"]}', b"null", b'{"user":"u"', b"\xff\xfe{}", None,
            b"[1]"]
    df = spark.createDataFrame([(bytearray(v) if v is not None else None,) for v in vals], "v binary")
    got = [tuple(r[0]) for r in df.select(rec.parse_activity(rec.utf8_or_null("v"))).collect()]
    assert got[0] == (True, "u", "buy", 2.5, ["x"])
    assert all(g == (False, None, None, None, None) for g in got[1:])
