"""A slow, obviously-correct model of the landing rules in plain Python.

Used only by the tests: it reads the landing tables with pandas and applies
each rule line by line, so Spark results can be compared with it.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections import defaultdict
from datetime import date, timedelta

import pandas as pd

DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
WS = " \t\n\r\x0b\x0c"
TABLES = {"profile": "profile_lines", "keyed": "keyed_lines", "label": "label_lines"}


def load(data_dir: str, source: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, TABLES[source] + ".parquet"))


def distinct(df: pd.DataFrame) -> dict:
    out = {}
    for r in df.itertuples(index=False):
        out[(r.file_name, int(r.line_no))] = (r.arrived_at, r.value)
    return out


def copies(df: pd.DataFrame) -> dict:
    c = defaultdict(int)
    for r in df.itertuples(index=False):
        c[(r.file_name, int(r.line_no))] += 1
    return c


def blank(v: str) -> bool:
    return v.strip(WS) == ""


def text_double(t, allow_nan=True):
    if t is None:
        return None
    s = t.strip(WS)
    if DEC.match(s):
        return float(s)
    if allow_nan and s.lower() == "nan":
        return float("nan")
    return None


def file_date(name: str):
    m = re.search(r"(^|/)(\d{4}-\d{2}-\d{2})(/|$)", name)
    return date.fromisoformat(m.group(2)) if m else None


def utc_day(ts) -> date:
    ts = pd.Timestamp(ts)
    if ts.tzinfo is None:
        ts = ts.tz_localize("UTC")
    return ts.tz_convert("UTC").date()


# ---- profile ----


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, dict) else "array"


def parse_json_object(value: str):
    s = value.strip(WS)
    if not (s.startswith("{") and s.endswith("}")):
        return None
    try:
        obj = json.loads(s)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def json_double(v):
    k = _kind(v)
    if k in ("integer", "number"):
        return float(v)
    if k == "string":
        return text_double(v)
    return None


def parse_profile(value: str) -> dict:
    obj = parse_json_object(value)
    if obj is None:
        return {"ok": False, "corrupt_record": value}
    out = {"ok": True, "corrupt_record": None}
    uid = obj.get("user_id")
    k = _kind(uid) if "user_id" in obj else None
    out["user_id"] = uid if k == "string" else (str(uid) if k == "integer" else None)
    for f in ["feature_1", "feature_3", "feature_4", "feature_5", "feature_7", "feature_8"]:
        out[f] = json_double(obj.get(f))
    d6 = json_double(obj.get("feature_6"))
    out["feature_6"] = int(d6) if d6 is not None and math.isfinite(d6) else None
    f2 = obj.get("feature_2")
    out["feature_2"] = f2 if isinstance(f2, str) else None
    return out


# ---- keyed ----

MARKERS = ["user_id=", "feature_9=", "feature_10="]


def marker(value: str, m: str):
    i = value.find(m)
    if i < 0:
        return None
    rest = value[i + len(m):]
    end = len(rest)
    for other in MARKERS:
        j = rest.find(other)
        if 0 <= j < end:
            end = j
    t = rest[:end].strip(WS)
    return t or None


def parse_keyed(value: str) -> dict:
    out = {"user_id": marker(value, "user_id="), "feature_9": marker(value, "feature_9="),
           "feature_10": marker(value, "feature_10=")}
    out["ok"] = out["user_id"] is not None
    return out


# ---- label ----


def parse_label(value: str) -> dict:
    v = value[:-1] if value.endswith("\r") else value
    parts = v.split("\t")
    uid = parts[0]
    lt = parts[1] if len(parts) > 1 and parts[1] != "" else None
    d = text_double(lt, allow_nan=False)
    label = int(d) if d in (0.0, 1.0) else None
    return {"user_id": uid, "label_text": lt, "label": label, "ok": uid != "" and label is not None}


def classify(data_dir: str, source: str) -> dict:
    """(file_name, line_no) -> dict with arrived_at, value, blank, valid, reason, fields."""
    out = {}
    for key, (arr, value) in distinct(load(data_dir, source)).items():
        rec = {"arrived_at": arr, "value": value, "blank": blank(value), "file_date": file_date(key[0])}
        if rec["blank"]:
            rec.update(valid=False, reason=None)
        elif source == "profile":
            p = parse_profile(value)
            rec.update(p)
            uid = p.get("user_id")
            rec["valid"] = p["ok"] and uid not in (None, "")
            rec["reason"] = None if rec["valid"] else ("not_json" if not p["ok"] else "no_user_id")
        elif source == "keyed":
            p = parse_keyed(value)
            rec.update(p)
            rec["feature_9_d"] = text_double(p["feature_9"])
            rec["feature_10_d"] = text_double(p["feature_10"])
            rec["valid"] = p["ok"]
            rec["reason"] = None if p["ok"] else "no_user_id"
        else:
            p = parse_label(value)
            rec.update(p)
            rec["valid"] = p["ok"]
            if p["ok"]:
                rec["reason"] = None
            elif p["user_id"] == "":
                rec["reason"] = "no_user_id"
            elif p["label_text"] is None:
                rec["reason"] = "no_label"
            else:
                rec["reason"] = "bad_label"
        out[key] = rec
    return out


def current(data_dir: str, source: str) -> dict:
    """user_id -> (winning key, record, n_versions)."""
    best, n = {}, defaultdict(int)
    for key, rec in classify(data_dir, source).items():
        if not rec["valid"]:
            continue
        uid = rec["user_id"]
        n[uid] += 1
        order = (rec["file_date"] or date.min, key[0], key[1])
        if uid not in best or order > best[uid][0]:
            best[uid] = (order, key, rec)
    return {u: (v[1], v[2], n[u]) for u, v in best.items()}


def merged(data_dir: str) -> dict:
    p, k, l = (current(data_dir, s) for s in ("profile", "keyed", "label"))
    out = {}
    for uid in set(p) & set(k) & set(l):
        pr, kr, lr = p[uid][1], k[uid][1], l[uid][1]
        row = {f"feature_{i}": pr[f"feature_{i}"] for i in range(1, 9)}
        row["feature_9"] = kr["feature_9_d"]
        row["feature_10"] = kr["feature_10_d"]
        row["label"] = lr["label"]
        out[uid] = row
    return out


def late(rec, key) -> bool:
    fd = file_date(key[0])
    return fd is not None and utc_day(rec["arrived_at"]) >= fd + timedelta(days=1)
