"""Plain-Python statement of the payload rules, for brute-force comparison."""

from __future__ import annotations

import json
import math
import re

TABLE_ORDER = ("monthly_fee", "usage_hours", "support_requests", "account_age_months", "failed_payments",
               "region", "device_type", "payment_method", "autopay_enabled")
DOUBLES = {"monthly_fee", "usage_hours"}
STRINGS = {"region", "device_type", "payment_method"}
INTEGER_TEXT = re.compile(r"[+-]?[0-9]+(\.0*)?")
DECIMAL_TEXT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _reject_constant(name):
    raise ValueError(name)


def parse(payload):
    if payload is None:
        return None
    try:
        return json.loads(payload, parse_constant=_reject_constant)
    except ValueError:
        return None


def elements(v):
    if isinstance(v, dict):
        return [v]
    if isinstance(v, list):
        return v
    return None


def coerce(name, value):
    """(value, error)"""
    if value is None:
        return None, "null"
    if name in STRINGS:
        return (value, None) if isinstance(value, str) else (None, "not_string")
    if name in DOUBLES:
        if isinstance(value, bool):
            return float(value), None
        if isinstance(value, (int, float)):
            return float(value), None
        if isinstance(value, str) and DECIMAL_TEXT.fullmatch(value):
            f = float(value)
            if math.isfinite(f):
                return f, None
        return None, "not_number"
    if isinstance(value, bool):
        return int(value), None
    if isinstance(value, int):
        return (value, None) if -2**63 <= value < 2**63 else (None, "not_integer")
    if isinstance(value, float):
        if math.isfinite(value) and value == math.floor(value) and -2**63 <= value < 2**63:
            return int(value), None
        return None, "not_integer"
    if isinstance(value, str) and INTEGER_TEXT.fullmatch(value):
        i = int(float(value)) if "." in value else int(value)
        if -2**63 <= i < 2**63:
            return i, None
    return None, "not_integer"


def check(record):
    values, errors = {}, []
    for name in TABLE_ORDER:
        if name not in record:
            errors.append((name, "missing"))
            continue
        v, e = coerce(name, record[name])
        if e:
            errors.append((name, e))
        values[name] = v
    return values, errors


def outcome(payload):
    items = elements(parse(payload))
    if items is None:
        return "malformed", 0, 0
    if not items:
        return "empty", 0, 0
    bad = sum(1 for e in items if not isinstance(e, dict) or check(e)[1])
    return ("validation_error" if bad else "ok"), len(items), bad
