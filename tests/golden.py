"""Hand-made inputs with known answers (positions around the office and dirty feed payloads)."""

import datetime as dt

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 6, 20, 10, 0, 0, tzinfo=UTC)
AS_OF = BASE + dt.timedelta(seconds=10)

# id, route, vehicle, latitude, longitude, speed, seconds after BASE, expected metres from the office
GOLDEN = [
    (1, "M1", "123", 60.1845, 24.9601, 10.0, 0, 46.483),
    (2, "M1", "123", 60.1850, 24.9601, 20.0, 1, 102.189),
    (3, "M1", "123", 60.1850, 24.9601, 22.0, 1, 102.189),
    (4, "M2", "0", 60.1860, 24.9601, 0.0, 2, 213.604),
    (5, "550", "123", 60.1842, 24.9601, 8.0, 3, 13.066),
    (6, "M1B", "77", 60.1843, 24.9601, 30.0, 4, 24.203),
    (7, "M2", "200", 60.184083, 24.96729, 15.0, 12, 399.487),
    (8, "M2", "201", 60.184083, 24.96731, 18.0, 6, 400.597),
    (9, "M1", "124", 60.192059, 24.945831, 50.0, 7, 1189.826),
]

SCHEMA = ("id bigint, route_number string, vehicle_number string, latitude double, longitude double, "
          "speed double, timestamp timestamp")


def golden_positions(spark):
    rows = [(i, r, v, la, lo, s, BASE + dt.timedelta(seconds=sec)) for i, r, v, la, lo, s, sec, _ in GOLDEN]
    return spark.createDataFrame(rows, SCHEMA)


# A clean report and single-change variants of it, each with the reason the
# ingest must give.  All payloads are made up for the tests.
CLEAN = '{"VP":{"desi":"M1","veh":123,"tst":"2024-06-20T10:00:00.123Z","spd":12.5,"lat":60.1845,"long":24.9601}}'


def variant(**changes):
    fields = {"desi": '"M1"', "veh": "123", "tst": '"2024-06-20T10:00:00.123Z"', "spd": "12.5",
              "lat": "60.1845", "long": "24.9601"}
    for key, value in changes.items():
        if value is None:
            fields.pop(key)
        else:
            fields[key] = value
    return '{"VP":{' + ",".join(f'"{k}":{v}' for k, v in fields.items()) + "}}"


DIRTY = [
    (CLEAN, None),
    (CLEAN[:-2] + ',"extra":1}}', None),
    (variant(veh="0", spd="0", desi='""'), None),
    (variant(spd='"12.5"'), None),
    (variant(tst='"2024-06-20T13:00:00.123456+03:00"'), None),
    (variant(tst="1718877600123"), None),
    (variant(tst='"2024-06-20 10:00:00.123"'), None),
    ('{"VP":{"desi":"M1"', "malformed_json"),
    ("", "malformed_json"),
    (None, "malformed_json"),
    ("{'VP':{'desi':'M1'}}", "malformed_json"),
    (variant(spd="NaN"), "malformed_json"),
    ('{"VPX":{"desi":"M1"}}', "missing_field"),
    ('{"vp":{"desi":"M1"}}', "missing_field"),
    ('{"VP":null}', "missing_field"),
    ('{"VP":5}', "missing_field"),
    (variant(lat=None), "missing_field"),
    (variant(spd="null"), "missing_field"),
    (variant(tst='"not-a-date"'), "bad_timestamp"),
    (variant(tst='"now"'), "bad_timestamp"),
    (variant(tst='"10:00:00"'), "bad_timestamp"),
    (variant(tst='"2024-13-20T10:00:00Z"'), "bad_timestamp"),
    (variant(tst='""'), "bad_timestamp"),
    (variant(spd='"abc"'), "bad_number"),
    (variant(spd='"Infinity"'), "bad_number"),
    (variant(spd='"12.5kmh"'), "bad_number"),
    (variant(spd='"1e999"'), "bad_number"),
    (variant(lat="91"), "bad_coordinate"),
    (variant(long="181.25"), "bad_coordinate"),
    (variant(veh='"test-vehicle"'), "key_too_long"),
    (variant(desi='"route-too-long"'), "key_too_long"),
]
