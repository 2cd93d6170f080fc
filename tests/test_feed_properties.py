"""Feed classification against a plain-Python model on generated lines."""

from __future__ import annotations

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from topicflow.sources import feeds as fd

SLOW = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Made-up field values: well-formed and broken times, empty and blank texts.
FLAT_TIMES = ["Mon Mar 02 05:57:09 +0000 2026", "Tue Mar 03 23:10:00 -0500 2026", "Sun Mar 01 00:00:00 +0530 2026",
              "Mon Mar 02 05:57:09 GMT 2026", "not a date", "", None]
ENV_TIMES = ["Mon, 02 Mar 2026 05:57:09 +0000", "Fri, 27 Mar 2026 12:00:00 +0900", "02 Mar 2026 05:57:09 +0000",
             "Mon, 02 Mar 2026 05:57:09", "", None]
TEXTS = ["hello world", "   ", "", None, "café #Tag"]


def _flat_line(time, text, first_key, cut, ident):
    rec = {"created_at": time, "text": text, "id": ident}
    keys = ["coordinates", "created_at", "text", "id"] if first_key else ["created_at", "coordinates", "text", "id"]
    obj = {k: (None if k == "coordinates" else rec[k]) for k in keys}
    line = json.dumps(obj, separators=(",", ":"))
    return line[:25] if cut else line


def _env_line(time, text, kind, repost, cut, ident):
    tw = {"created_at": time, "text": text, "id": ident}
    if repost:
        tw["retweet"] = {"count": 1}
    line = json.dumps({"interaction": {"type": kind}, "twitter": tw}, separators=(",", ":"))
    if kind == "spaced":
        line = line.replace('"type":"spaced"', '"type": "twitter"')
    return line[:30] if cut else line


def _model(feed, line):
    if feed == "flat":
        if not line.startswith('{"coordinates":'):
            return "prefix", None
    else:
        if '"type":"twitter"' not in line:
            return "not_twitter", None
        if '"retweet":{' in line:
            return "repost", None
    try:
        obj = json.loads(line)
    except ValueError:
        return "missing_field", None
    rec = obj if feed == "flat" else (obj.get("twitter") or {})
    t, x = rec.get("created_at"), rec.get("text")
    if not t or not x:
        return "missing_field", None
    if feed == "flat":
        m = re.fullmatch(r"[A-Za-z]{3} (.*)", t)
        fmt = "%b %d %H:%M:%S %z %Y"
    else:
        m = re.fullmatch(r"[A-Za-z]{3}, (.*)", t)
        fmt = "%d %b %Y %H:%M:%S %z"
    try:
        ts = dt.datetime.strptime(m.group(1), fmt) if m else None
    except ValueError:
        ts = None
    return None, (ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts else None)


flat_lines = st.lists(
    st.builds(_flat_line, st.sampled_from(FLAT_TIMES), st.sampled_from(TEXTS), st.booleans(), st.booleans(),
              st.sampled_from(["12", "x1", None])),
    min_size=1, max_size=12,
)
env_lines = st.lists(
    st.builds(_env_line, st.sampled_from(ENV_TIMES), st.sampled_from(TEXTS), st.sampled_from(["twitter", "Twitter", "facebook", "spaced"]),
              st.booleans(), st.booleans(), st.sampled_from(["99", None])),
    min_size=1, max_size=12,
)


@SLOW
@given(flat=flat_lines, env=env_lines)
def test_classification_matches_python_model(spark, flat, env):
    rows = [("flat", "f", i + 1, v) for i, v in enumerate(flat)] + [("envelope", "e", i + 1, v) for i, v in enumerate(env)]
    df = spark.createDataFrame([(f, n, v) for _, f, n, v in rows], fd.LINE_SCHEMA)
    got = {
        (r.file_name, r.line_no): (r.reason, r.created_at if r.reason is None else None)
        for r in fd.classify_feeds(df.where("file_name = 'f'"), df.where("file_name = 'e'")).collect()
    }
    want = {(f, n): _model(feed, v) for feed, f, n, v in rows}
    assert got == want
