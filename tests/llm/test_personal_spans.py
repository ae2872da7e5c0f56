"""The fixed patterns of personal data against Python's regular expressions.

All addresses and numbers are made up at random for the test.
"""

import re
import time

import numpy as np

from weiscope.llm.personal_data import find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERMS = "term string, kind string, disclosure double"


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def is_valid(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": True,
        "ip": all(int(p) <= 255 for p in match.split(".")) if kind == "ip" else None,
        "card": 16 <= len(digits) <= 19 and luhn(digits),
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def found_by_python(text: str) -> dict:
    return {k: [m.span() for m in re.finditer(p, text) if is_valid(k, m[0])] for k, p in PATTERNS.items()}


def test_spans_match_plain_regular_expressions(spark):
    rng = np.random.default_rng(8)
    texts = ["".join(rng.choice(list(letters), 400)) for letters in ("0123456789 -", "01 -.+x", "0123456789..", "ab@.-0", "+123 ().-45é😀") for _ in range(60)]
    cards = ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111 2", "1 4111111111111111", "x4111111111111111--4111111111111111-x", "4111111111111111\n4111111111111111"]
    rows = list(enumerate(texts + cards))
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([], TERMS)).collect()
    assert sum(len(r.card) for r in found) >= 5
    for r in found:
        assert {k: [(m.start, m.end) for m in r[k]] for k in PATTERNS} == found_by_python(dict(rows)[r.doc_id]), dict(rows)[r.doc_id]


def test_a_text_with_very_many_numbers_takes_seconds(spark):
    text = " x ".join(f"10.0.{i % 256}.{i % 200} {i}" for i in range(100_000))
    started = time.monotonic()
    row = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([], TERMS)).first()
    assert [(m.start, m.end) for m in row.ip] == found_by_python(text)["ip"] and len(row.ip) == 100_000
    assert time.monotonic() - started < 60
