"""Personal data against plain regular expressions; all numbers and addresses are made up for the tests."""

import random
import re

import pytest

from sitecat.llm.personal_data import with_personal_data, without_personal_data

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def fits(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(part) <= 255 for part in value.split(".")),
        "card": lambda: 16 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 8 <= len(digits) <= 15,
    }[kind]()


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    return [(kind, *m.span()) for kind, pattern in BASE.items() for m in re.finditer(pattern, text) if fits(kind, m[0])]


def by_format(row) -> list[tuple[str, int, int]]:
    return [(s["kind"], s["start"], s["end"]) for s in row["personal_data"] if s["by_format"] and s["kind"] in BASE]


def test_formats_match_plain_expressions(spark):
    rng = random.Random(3)
    parts = [*"aZ.@%+- 0123456789()\n", "@b.c", "a%x@d.e", "1.2.3.4", "+1 ", "4111 1111 1111 1111", "é", "\U0001f600", "255."]
    texts = {i: "".join(rng.choice(parts) for _ in range(rng.randint(0, 80))) for i in range(3000)}
    found = with_personal_data(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert sum(len(by_format(row)) for row in found) > 300
    for row in found:
        assert by_format(row) == plain_spans(row["text"])
        assert all(row["text"][s["start"] : s["end"]] == s["value"] for s in row["personal_data"])


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("credit card 3782 822463 10005", "credit card <card>"),
        ("order 3782 822463 10005", "order 3782 822463 10005"),
        ("credit card 3782 822463 10006", "credit card 3782 822463 10006"),
        ("call 555-0199", "call <phone>"),
        ("room 555-0199", "room 555-0199"),
        ("SSN 219-09-9999", "SSN <national_id>"),
        ("SSN 000-09-9999", "SSN 000-09-9999"),
        ("to DE89 3704 0044 0532 0130 00 IN full", "to <iban> IN full"),
        ("to GB82WEST12345698765432.", "to <iban>."),
        ("to GB83WEST12345698765432.", "to GB83WEST12345698765432."),
        ("a.b@c.de, 10.0.0.256 and 10.0.0.1", "<email>, 10.0.0.256 and <ip>"),
    ],
)
def test_checksums_and_nearby_words_decide(spark, text, expected):
    assert without_personal_data(spark.createDataFrame([(text,)], "text string")).first()["text"] == expected


def test_long_stretches_take_linear_time(spark):
    texts = ["5" * 300_000, "x" * 300_000, "a." * 150_000 + "@", "1.2.3.4 " * 60_000, "+1 " * 100_000]
    found = with_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [len(row["personal_data"]) for row in found] == [0, 0, 0, 60_000, 0]


def test_odd_texts(odd_documents, no_documents, odd_texts):
    clashing = odd_documents.withColumnRenamed("score", "personal_data").withColumnRenamed("counts", "_text")
    found = with_personal_data(clashing)
    assert sorted(found.columns) == sorted(clashing.columns)
    rows = found.collect()
    assert len(rows) == len(odd_texts)
    assert all(by_format(row) == plain_spans(row["text"] or "") for row in rows)
    assert with_personal_data(no_documents).count() == 0
