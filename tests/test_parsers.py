"""Ingest parsers: accepted rows, typed values and reject reasons, on lines built here.

All log lines, posts and exports below are made up for the tests.
"""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from signalfold.sources import flights, logs

AGENT = "Mozilla/5.0 (Windows NT 5.1; U; en; rv:1.8.1) Gecko/20061208 Firefox/2.0.0 Opera 9.50"
LINE = f'60.61.139.220 - - [24/Jun/2025:23:23:35 -0700] "POST /logout HTTP/2.0" 200 183 "-" "{AGENT}"'


def lines_df(spark, lines):
    return spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "n long, line string")


def utc_ms(row_ts):
    return int(row_ts.replace(tzinfo=timezone.utc).timestamp() * 1000)


def test_access_log_accepts_sample_line(spark):
    row = logs.parse_access_log(lines_df(spark, [LINE])).first()
    assert row["reject_reason"] is None
    assert utc_ms(row["access_time"]) == 1750832615000
    assert (row["client"], row["method"], row["uri"], row["protocol"]) == ("60.61.139.220", "POST", "/logout", "HTTP/2.0")
    assert (row["status"], row["size"], row["agent"]) == (200, 183.0, AGENT)


def test_access_log_rejects(spark):
    bad = [
        LINE.replace(" 183 ", " - "),            # size "-"
        LINE.replace("Jun", "Jun.").replace("Jun.", "Juin"),  # foreign month
        LINE.replace("Jun", "JUN"),              # month in the wrong case
        LINE.replace(" 200 ", " 2000 "),          # four-digit status
        LINE + "\r",                             # trailing carriage return
        "",                                      # empty
        '{"msg": "not a log line"}',
        LINE[:40],                               # cut short
        '10.0.0.1 - - [24/Jun/2025:23:23:35 -0700] "GET / HTTP/1.1" 200 12',  # common format
    ]
    rows = logs.parse_access_log(lines_df(spark, bad)).collect()
    assert all(r["reject_reason"] is not None for r in rows)
    ok = logs.parse_access_log(lines_df(spark, [LINE + " trailing text"])).first()
    assert ok["reject_reason"] is None


def test_dissect_slot_ends_at_first_delimiter(spark):
    d = logs.dissect_pattern('%{a} - %{b} "%{c}"')
    df = spark.createDataFrame([('x - y - z "q"',)], "line string")
    row = df.select(*[F.regexp_extract("line", d.regex, i + 1).alias(n) for i, n in enumerate(d.names)]).first()
    assert (row["a"], row["b"], row["c"]) == ("x", "y - z", "q")


def test_proxy_preset(spark):
    line = ('10.0.0.1 - - [02/Mar/2026:06:34:34 +0530] "GET /query/a-b-c HTTP/1.1" 200 - "-" '
            '"Mozilla/5.0 (Windows NT 6.1; WOW64) X"')
    row = logs.parse_proxy_log(lines_df(spark, [line])).first()
    assert row["reject_reason"] is None
    assert (row["endpoint"], row["trace_id"], row["ua_platform"], row["size"]) == ("/query", "a-b-c", "Windows NT 6.1", None)
    assert row["access_time"] == datetime(2026, 3, 2, 1, 4, 34)
    plain = line.replace("/query/a-b-c", "/abcde")
    row = logs.parse_proxy_log(lines_df(spark, [plain])).first()
    assert (row["endpoint"], row["trace_id"]) == ("/abcde", "")
    no_platform = line.replace("Mozilla/5.0 (Windows NT 6.1; WOW64) X", "curl/8.5.0")
    assert logs.parse_proxy_log(lines_df(spark, [no_platform])).first()["reject_reason"] == "agent without platform"


def test_topic_common_and_bulk_presets(spark):
    topic_line = '1.2.3.4 - - [02/Mar/2026:01:14:22 -0700] "GET /x HTTP/1.1" 201 575 "-" ""'
    row = logs.parse_topic_log(spark.createDataFrame([(topic_line, datetime(2026, 3, 2, 8, 0, 0, 123456))],
                                                     "line string, received_at timestamp")).first()
    assert row["reject_reason"] is None
    assert (row["ip"], row["path"], row["status"], row["size"], row["user_agent"]) == ("1.2.3.4", "/x", 201, 575, "")
    assert row["datetime"] == datetime(2026, 3, 2, 8, 14, 22)
    assert row["timestamp"] == datetime(2026, 3, 2, 8, 0, 0, 123000)
    with_referer = topic_line.replace('"-" ""', '"http://r" ""')
    assert logs.parse_topic_log(spark.createDataFrame([(with_referer, datetime(2026, 3, 2))],
                                                      "line string, received_at timestamp")).first()["reject_reason"]

    common = '1.2.3.4 - frank [02/Mar/2026:01:14:22 -0700] "GET /a b HTTP/1.0" 200 2326'
    row = logs.parse_common_log(lines_df(spark, [common])).first()
    assert row["reject_reason"] is None
    assert (row["user"], row["request_path"], row["http_version"], row["response_size"]) == ("frank", "/a b", "1.0", 2326)
    assert logs.parse_common_log(lines_df(spark, [common.replace("2326", "-")])).first()["reject_reason"]
    assert logs.parse_common_log(lines_df(spark, [common + " extra"])).first()["reject_reason"]

    bulk = '1.2.3.4 - - [02/Mar/2026:01:14:22 -0700] "GET /a/b HTTP/1.1" 404 12 "-" "agent x"'
    row = logs.parse_bulk_log(lines_df(spark, [bulk])).first()
    assert row["reject_reason"] is None
    assert (row["http_method"], row["request_line"], row["status_code"], row["user_agent"]) == ("GET", "/a/b HTTP/1.1", 404, "agent x")
    assert logs.parse_bulk_log(lines_df(spark, [bulk.replace(" 12 ", " 99999999999 ")])).first()["reject_reason"]


def test_server_log(spark):
    msgs = [
        '{"trace_id": "t1", "payload_size": 12.5, "delay": "0.25", "timestamp": "2026-03-02 15:09:07.924223"}',
        '{"trace_id": "t2", "delay": null, "timestamp": "2026-03-02 15:09:07"}',
        '{"trace_id": "t3", "delay": "slow", "timestamp": "2026-03-02 15:09:07"}',
        '{"trace_id": "t4", "delay": 1}',
        'Traceback (most recent call last):',
    ]
    df = spark.createDataFrame([(m,) for m in msgs], "message string")
    rows = logs.parse_server_log(df).collect()
    assert rows[0]["reject_reason"] is None and rows[0]["delay"] == 0.25 and rows[0]["payload_size"] == 12.5
    assert rows[0]["timestamp"] == datetime(2026, 3, 2, 15, 9, 7, 924000)
    assert rows[1]["reject_reason"] is None and rows[1]["delay"] is None and rows[1]["payload_size"] is None
    assert [r["reject_reason"] is not None for r in rows[2:]] == [True, True, True]


def test_flight_states(spark):
    full = ["abc123", "CS1", "X", "100", "101", "6.5", "51.3", "11000.5", "false", "250.1", "1", "0", None, "11010", "1", "false", "0"]
    short = full[:16]
    nan_speed = full.copy()
    nan_speed[9] = "NaN"
    df = spark.createDataFrame([(1772442756, [full, short]), (1772442756, [nan_speed]), (1772442757, [["x"] * 17])],
                               "response_time long, states array<array<string>>")
    rows = {(r["icao24"], r["ts"].second): r for r in flights.flight_states(df).collect()}
    assert len(rows) == 2
    kept = rows[("abc123", 36)]
    assert kept["velocity"] != kept["velocity"]  # the repeated response (later in table order) wins: NaN
    assert kept["time_position"] == 100 and kept["latitude"] == 51.3
    assert rows[("x", 37)]["longitude"] is None
