"""Plain-Python statement of the CSV line rules, for brute-force comparison."""

from __future__ import annotations

import re

NULL_TOKENS = {"NA", "N/A", "n/a", "nan", "NaN", "-nan", "-NaN", "NULL", "null", "None", "#N/A", "#N/A N/A",
               "#NA", "<NA>", "-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN"}
TARGETS = ("customer_id", "monthly_fee", "usage_hours", "support_requests", "account_age_months", "failed_payments",
           "region", "device_type", "payment_method", "autopay_enabled", "churn")
DOUBLES = {"monthly_fee", "usage_hours"}
STRINGS = {"region", "device_type", "payment_method"}
INTEGRAL = re.compile(r"[+-]?[0-9]+(\.0*)?")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def fields(text: str) -> list[str]:
    out, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in out]


def parse(name: str, raw: str):
    """(value, failed)"""
    if name in STRINGS:
        return (None if raw == "" or raw in NULL_TOKENS else raw), False
    t = raw.strip(" \t\n\r\x0b\x0c")
    if t == "" or t in NULL_TOKENS:
        return None, False
    if name in DOUBLES:
        return (float(t), False) if DECIMAL.fullmatch(t) else (None, True)
    if INTEGRAL.fullmatch(t):
        v = int(t.split(".")[0])
        if -2**63 <= v < 2**63:
            return v, False
    return None, True


def classify(file_lines: dict[str, list[tuple[int, str]]]):
    rows, quarantine, report = {}, {}, {}
    for fname, lines in file_lines.items():
        lines = sorted(lines)
        header = lines[0][1].removesuffix("\r").removeprefix("﻿")
        names = fields(header)
        n_skip = n_rows = n_q = 0
        for no, line in lines[1:]:
            text = line.removesuffix("\r")
            if text.strip() == "" or text == header:
                n_skip += 1
                continue
            fs = fields(text)
            if len(fs) != len(names):
                quarantine[(fname, no)] = ("field_count", None, line)
                n_q += 1
                continue
            values, bad = {}, None
            for i, n in enumerate(names):
                if n in TARGETS:
                    v, failed = parse(n, fs[i])
                    values[n] = v
                    if failed and bad is None:
                        bad = n
            if bad:
                quarantine[(fname, no)] = ("bad_value", bad, line)
                n_q += 1
                continue
            rows[(fname, no)] = tuple(values.get(c) for c in TARGETS)
            n_rows += 1
        report[fname] = (header, len(lines), n_skip, n_rows, n_q)
    return rows, quarantine, report
