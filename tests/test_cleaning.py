import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

import row_rules as rr
from fleetlens.functions.parsing import report_time, strict_double
from fleetlens.functions.payload import decode
from fleetlens.operators import cleaning
from fleetlens.sources.tables import feed_messages, position_history
from golden import DIRTY


def _messages(spark, payloads, topic="/hfp/v2/journey/ongoing/vp/bus/0012/00123"):
    received = dt.datetime(2024, 6, 20, 10, 0, 5, tzinfo=dt.timezone.utc)
    rows = [(i, topic, p, received) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "id bigint, topic string, payload string, received_at timestamp")


def test_dirty_payloads_get_their_reason(spark):
    msgs = _messages(spark, [p for p, _ in DIRTY])
    got = {r.id: r.reason for r in cleaning.clean_feed(msgs).select("id", "reason").collect()}
    for i, (payload, reason) in enumerate(DIRTY):
        assert got[i] == reason, payload


def test_equal_instants_give_one_timestamp(spark):
    texts = ["2024-06-20T10:00:00.123Z", "2024-06-20T13:00:00.123456+03:00", "1718877600123",
             "2024-06-20 10:00:00.123", "2024-06-20T10:00:00.1239"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id bigint, tst string")
    values = {r.timestamp for r in cleaning.parse_report_time(df).collect()}
    assert len(values) == 1
    assert values.pop().astimezone(dt.timezone.utc) == dt.datetime(2024, 6, 20, 10, 0, 0, 123000,
                                                                     tzinfo=dt.timezone.utc)


def test_numbers_stay_as_written_at_any_depth(spark):
    deep = '{"a":{"b":{"c":{"d":{"e":{"f":1}}}}},"VP":{"x":{"y":{"z":{"w":[1,{"v":2}]}}},"desi":"a, 5 ,","veh":1.50,"tst":-0,' \
           '"spd":1e5,"lat":-0.0,"long":1E+2}}'
    row = spark.createDataFrame([(deep,)], "payload string").select(decode(F.col("payload")).alias("d")).first().d
    assert (row.desi, row.veh, row.tst, row.spd, row.lat, row.long) == ("a, 5 ,", "1.50", "-0", "1e5", "-0.0", "1E+2")


def test_text_after_the_object_is_malformed(spark):
    # payloads made up for the test: one good report with something behind it
    good = '{"VP":{"desi":"1","veh":7,"tst":"x","spd":1,"lat":1.5,"long":2,"note":[1]}}'
    tails = ["", " \n", "]", "] rubbish", " rubbish", " {}", ",0]", ",0] [1", "}", ",", " 5"]
    df = spark.createDataFrame([(i, good + tail) for i, tail in enumerate(tails)], "id int, payload string")
    fine = {r.id for r in df.select("id", decode(F.col("payload")).alias("d")).collect() if not r.d.malformed}
    assert fine == {0, 1}


def test_topic_filter(spark):
    topics = ["/hfp/v2/journey/ongoing/vp", "/hfp/v2/journey/ongoing/vp/bus/1", "/hfp/v2/journey/ongoing/vpx",
              "/hfp/v2/journey/upcoming/vp/bus/1", "/hfp/v2/journey/ongoing/due/bus", "/hfp/v2/deadrun/vp/1",
              "/HFP/v2/journey/ongoing/vp/bus"]
    rows = [(i, t, "{}", dt.datetime(2024, 1, 1)) for i, t in enumerate(topics)]
    df = spark.createDataFrame(rows, "id bigint, topic string, payload string, received_at timestamp")
    assert sorted(r.id for r in cleaning.filter_journey_topic(df).collect()) == [0, 1]


def test_key_width_counts_characters(spark):
    df = spark.createDataFrame([(1, "Ｍ１", "1234567890"), (2, " M1 ", "12345678901"), (3, "", "0")],
                               "id bigint, desi string, veh string")
    got = {r.id: r.too_long for r in cleaning.enforce_key_width(df).collect()}
    assert got == {1: False, 2: True, 3: False}


def test_matches_row_by_row_rules_on_odd_feed(spark, odd):
    msgs = feed_messages(spark, odd)
    rows = msgs.collect()
    decoded = {r.id: r for r in cleaning.decode_payloads(msgs).collect()}
    for m in rows:
        malformed, present, fields = rr.decode(m.payload)
        d = decoded[m.id]
        assert (d.malformed, d.vp_present) == (malformed, present), m.payload
        assert {k: d[k] for k in rr.FIELDS} == fields, m.payload
    got = collections.Counter((r.id, r.reason) for r in cleaning.clean_feed(msgs).select("id", "reason").collect())
    want = collections.Counter((m.id, rr.classify(m.payload)[0]) for m in rows if rr.on_topic(m.topic))
    assert got == want


def test_accepted_and_rejected_partition_kept_rows(spark, odd):
    classified = cleaning.clean_feed(feed_messages(spark, odd))
    kept = cleaning.filter_journey_topic(feed_messages(spark, odd)).count()
    assert cleaning.accepted_positions(classified).count() + cleaning.rejected_rows(classified).count() == kept


def test_history_audit_and_clean_partition_history(spark, odd):
    history = position_history(spark, odd)
    flagged = cleaning.audit_position_history(history)
    clean = cleaning.clean_position_history(history)
    assert flagged.count() + clean.count() == history.count()
    assert flagged.join(clean, "id").count() == 0
    bad = clean.where(F.isnan("speed") | F.isnan("latitude") | (F.abs("latitude") > 90)
                      | F.col("timestamp").isNull() | F.col("vehicle_number").isNull())
    assert bad.count() == 0


def test_reject_counts_sum_to_rejects(spark, sf001):
    rejected = cleaning.rejected_rows(cleaning.clean_feed(feed_messages(spark, sf001)))
    counts = cleaning.reject_reason_counts(rejected)
    assert counts.agg(F.sum("messages")).first()[0] == rejected.count()


@pytest.mark.parametrize("text,expected", [("12.5", 12.5), ("-3", -3.0), ("1e2", 100.0), ("0", 0.0),
                                           ("12.5kmh", None), (" 1", None), ("NaN", None), ("1e999", None),
                                           ("Infinity", None), ("", None)])
def test_strict_numbers(spark, text, expected):
    from fleetlens.functions.parsing import strict_double
    got = spark.createDataFrame([(text,)], "t string").select(strict_double(F.col("t")).alias("v")).first().v
    assert got == expected


def test_text_after_an_object_or_a_number_is_refused(spark):
    report = '{"VP":{"x":{"lat":1.0},"s":"a}b{","lat":60.190530,"long":2.50}}'
    rows = [(0, report), (1, report + " x"), (2, report + report), (3, report + " \n")]
    got = {r.id: (r.malformed, r.lat, r.long) for r in spark.createDataFrame(rows, "id int, payload string")
           .select("id", decode(F.col("payload")).alias("d")).select("id", "d.malformed", "d.lat", "d.long").collect()}
    fine, refused = (False, "60.190530", "2.50"), (True, None, None)
    assert got == {0: fine, 1: refused, 2: refused, 3: fine}
    texts = spark.createDataFrame([("1.5", "2025-05-05T10:00:00Z"), ("1.5\n", "2025-05-05T10:00:00Z\n")], "n string, t string")
    read = texts.select(strict_double(F.col("n")).alias("n"), report_time(F.col("t")).isNull().alias("t")).collect()
    assert [(r.n, r.t) for r in read] == [(1.5, False), (None, True)]


def test_accepted_reports_are_converted_once(spark, odd):
    """Choosing accepted reports must not read their texts a second time."""
    accepted = cleaning.accepted_positions(cleaning.clean_feed(feed_messages(spark, odd)))
    assert accepted._jdf.queryExecution().optimizedPlan().toString().count("[T ]") == 1


def test_numbers_stay_as_written_under_escaped_names(spark):
    """The payloads are made up for this test."""
    payloads = [r'{"VP":{"lat":60.190530,"long":24.50}}', r'{"VP":{"loc":"}{","lat":60.190530 ,"long": 24.50}}',
                r'{"VP":{"loc":"\"lat\":1,","lat":60.190530,"long":24.50}}',
                r'{"VP":{"\u006cat":60.190530,"long":24.50}}']
    rows = spark.createDataFrame(list(enumerate(payloads)), "id long, payload string")
    assert [(r.lat, r.long) for r in cleaning.decode_payloads(rows).orderBy("id").collect()] == [("60.190530", "24.50")] * 4


def test_usual_payloads_are_parsed_once(spark, monkeypatch):
    """A well-formed report is neither parsed a second time nor examined for text after it.  The payload is made up."""
    from fleetlens.functions import payload

    def refuse(text):
        return F.when(text.isNotNull(), F.raise_error(F.lit("parsed again")).cast("string"))

    parse, length = F.from_json, F.json_array_length
    monkeypatch.setattr(F, "from_json", lambda text, schema, options: parse(
        refuse(text) if schema is payload._RAW_ENVELOPE else text, schema, options))
    monkeypatch.setattr(F, "json_array_length", lambda text: length(refuse(text)))
    rows = spark.createDataFrame([(0, '{"VP":{"desi":"5","lat":60.190530}}')], "id long, payload string")
    got = cleaning.decode_payloads(rows).first()
    assert (got.malformed, got.vp_present, got.desi, got.lat) == (False, True, "5", "60.190530")
