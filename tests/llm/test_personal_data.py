"""Personal data in random texts against the plain patterns.  All entries are made up
for the test."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from depotline.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PIECES = ["a@b.m", "--", "4539578763621486", "4539 5787 6362 1486", "2.168.0.1", "1.3.4-5", "300.1.1.1", "+1 (202) 555-0143",
          "+49 30 901820", "anna@lab.org", "@", "+", "(", ")", ".", "-", "é", "中", "word", "12", "7", "x@y", "a..b@c.d.",
          "%", "1.2.3.4.5", "0", ",", "...", "+-", "@@"]
GAPS = ["", " ", " ", " ", "  ", " ", "\n", "\t", " ", "   ", "\u0085"]


def luhn(digits):
    doubled = [int(digit) * (1 + place % 2) for place, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


def plain_spans(text):
    spans = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match.group())
            if (kind == "email" or kind == "ip" and all(int(part) <= 255 for part in match.group().split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                spans.append((match.start(), order, match.end()))
    return sorted(spans)


@pytest.fixture(scope="module")
def tagger():
    return pii.train_tagger()


def test_random_texts_keep_every_pattern_match(tagger):
    rng = random.Random(11)
    texts = ["".join(part for _ in range(rng.randint(1, 12)) for part in (rng.choice(PIECES), rng.choice(GAPS)))
             for _ in range(6000)]
    texts += ["a@b.m -- 4539578763621486", "2.168.0.1 1.3.4-5 a@b.m", "mail anna@lab.org 4- 4539578763621486"]
    for text, found in zip(texts, pii.find_spans(pa.array(texts), tagger)):
        assert [span[:3] for span in found if span[3]] == plain_spans(text), repr(text)
        taken = sorted((start, end) for start, _, end, base in found if not base)
        assert all(0 <= start < end <= len(text) for start, end in taken)


def test_odd_tables(spark, tagger):
    rows = [(None, "a@b.cd", "x"), (1, None, "y"), (1, "", "y"), (2, "ring +1 (202) 555-0143", "z"), (2, "ring +1 (202) 555-0143", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    cleaned = [tuple(row) for row in pii.redact(docs, tagger).collect()]
    assert sorted(cleaned, key=str) == sorted([(None, "[email]", "x"), (1, None, "y"), (1, "", "y"), (2, "ring [phone]", "z"),
                                               (2, "ring [phone]", "z")], key=str)
    assert pii.redact(docs.limit(0), tagger).count() == 0
