"""Plain-Python statement of the ingest rules, row by row, used to check the Spark operators.

It parses each payload with the standard library's JSON decoder in strict
mode and applies the documented rules in order.  It is slow and only meant
for small test inputs.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

FIELDS = ["desi", "veh", "tst", "spd", "lat", "long"]
TOPIC = "/hfp/v2/journey/ongoing/vp"
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})"
                 r"(?:\.([0-9]{1,9}))?(Z|[+-][0-9]{2}:[0-9]{2})?")


def _reject_constant(name):
    raise ValueError(name)


def on_topic(topic):
    return topic is not None and (topic == TOPIC or topic.startswith(TOPIC + "/"))


def decode(payload):
    """(malformed, vp_present, {field: text}) for one payload."""
    if payload is None or payload.strip() == "":
        return True, False, {f: None for f in FIELDS}
    try:
        obj = json.loads(payload, parse_float=str, parse_int=str, parse_constant=_reject_constant)
    except ValueError:
        return True, False, {f: None for f in FIELDS}
    if not isinstance(obj, dict):
        return True, False, {f: None for f in FIELDS}
    vp = obj.get("VP")
    if not isinstance(vp, dict):
        return False, False, {f: None for f in FIELDS}
    out = {}
    for f in FIELDS:
        v = vp.get(f)
        if v is None:
            out[f] = None
        elif isinstance(v, bool):
            out[f] = "true" if v else "false"
        elif isinstance(v, (dict, list)):
            out[f] = json.dumps(v, separators=(",", ":"))
        else:
            out[f] = str(v)
    return False, True, out


def report_time(text):
    if text is None:
        return None
    if re.fullmatch(r"[0-9]{1,13}", text):
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=int(text))
    m = ISO.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    millis = int((frac or "0")[:3].ljust(3, "0"))
    base += dt.timedelta(milliseconds=millis)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        base -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base


def number(text):
    if text is None or not DECIMAL.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


def classify(payload):
    """(reason or None, position dict) for one on-topic payload."""
    malformed, present, f = decode(payload)
    if malformed:
        return "malformed_json", None
    if not present or any(f[k] is None for k in FIELDS):
        return "missing_field", None
    ts = report_time(f["tst"])
    if ts is None:
        return "bad_timestamp", None
    speed, lat, lon = number(f["spd"]), number(f["lat"]), number(f["long"])
    if speed is None or lat is None or lon is None:
        return "bad_number", None
    if not (-90 <= lat <= 90 and -180 <= lon <= 180):
        return "bad_coordinate", None
    if len(f["desi"]) > 10 or len(f["veh"]) > 10:
        return "key_too_long", None
    return None, {"route_number": f["desi"], "vehicle_number": f["veh"], "latitude": lat,
                  "longitude": lon, "speed": speed, "timestamp": ts}
