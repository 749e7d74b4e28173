"""Finds personal data in text: patterns propose, checksums confirm, nearby words decide.

E-mail and IP addresses, payment cards and international phone numbers count by
their format (and, for cards, the Luhn digit) alone.  Bank accounts need a right
mod-97 checksum.  Weaker formats start with a low score, which words beside them
raise: short card numbers, local phone numbers and national identity numbers.

Everything runs as DataFrame expressions.  Repetitions are possessive and matches
start where a stretch starts, so a pattern takes time in proportion to the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.llm.documents import text_of

KINDS = ("email", "ip", "card", "phone", "national_id", "iban")
KEPT_FROM = 0.6
CONTEXT = 40  # characters before a match in which words count, and half as many after it
BLOCK = 256

_DIGITS = r"[0-9](?:[\x20-]?+[0-9])++"  # digits with single blanks or hyphens between them
_MAIL = r"A-Za-z0-9._%+-"
EMAIL = rf"(?:(?<![{_MAIL}])|\G)[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
PHONE = rf"\+[0-9][\x20().0-9-]+[0-9]|{_DIGITS}"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])"

_CARD_WORDS = r"card|visa|master|amex|credit|debit|karte|carte|tarjeta|carta"
_PHONE_WORDS = r"phone|tel|call|mobil|cell|fax|whatsapp|sms|anruf|appel|llama|chiama"
_ID_WORDS = r"social|security|ssn|identity|insurance|tax|passport|ausweis|steuer|sécurité|identidad|fiscale"


@dataclass(frozen=True)
class Rule:
    """Proposals that ``fits`` accepts count as ``kind``, with ``score``, and ``raised`` more beside one of ``words``."""

    kind: str
    fits: Column
    score: float
    words: str = ""
    raised: float = 0.0


def _running_totals(sizes: Column) -> Column:
    """Totals up to each element, built in blocks: adding to one long array would copy it for every element."""

    def extend(state: Column, size: Column) -> Column:
        total = state["total"] + size
        return F.struct(total.alias("total"), F.array_append(state["totals"], total).alias("totals"))

    none = F.array().cast("array<bigint>")

    def block(state: Column, number: Column) -> Column:
        begun = F.struct(state["last"]["total"].alias("total"), none.alias("totals"))
        last = F.aggregate(F.slice(sizes, number * BLOCK + 1, BLOCK), begun, extend)
        return F.struct(last.alias("last"), F.array_append(state["done"], state["last"]["totals"]).alias("done"))

    begin = F.struct(F.struct(F.lit(0).cast("bigint").alias("total"), none.alias("totals")).alias("last"), F.array().cast("array<array<bigint>>").alias("done"))
    blocks = F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / BLOCK).cast("int"))
    return F.aggregate(blocks, begin, block, lambda state: F.flatten(F.array_append(state["done"], state["last"]["totals"])))


def _proposals(rows: DataFrame, pattern: str, name: str) -> DataFrame:
    """Add ``name``: every match of ``pattern`` in ``_text`` with its place and the text around it."""
    found, gaps, ends = f"{name}_found", f"{name}_gaps", f"{name}_ends"
    rows = rows.withColumn(found, F.regexp_extract_all("_text", F.lit(pattern), F.lit(0)))
    rows = rows.withColumn(gaps, F.when(F.size(found) > 0, F.split("_text", pattern, -1)))
    sizes = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, value: (F.length(gap) + F.length(value)).cast("bigint"))
    rows = rows.withColumn(f"{name}_sizes", sizes)
    rows = rows.withColumn(ends, F.when(F.size(found) > 0, _running_totals(F.col(f"{name}_sizes"))))

    def proposal(value: Column, i: Column) -> Column:
        end = F.col(ends)[i]
        around = F.concat(F.right(F.col(gaps)[i], F.lit(CONTEXT)), F.lit(" "), F.left(F.col(gaps)[i + 1], F.lit(CONTEXT // 2)))
        return F.struct((end - F.length(value)).alias("start"), end.alias("end"), value.alias("value"), around.alias("around"))

    rows = rows.withColumn(name, F.when(F.size(found) > 0, F.transform(found, proposal)))
    return rows.drop(found, gaps, f"{name}_sizes", ends)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit confirms the others: every second one from the right counts double, as the sum of its digits."""

    def worth(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether an account number's remainder is 1, with its first four characters last and letters as 10 to 35."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def append(remainder: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, remainder * 10 + code - 48).otherwise(remainder * 100 + code - 55) % 97

    chars = F.transform(F.sequence(F.lit(1), F.length(moved)), lambda i: F.substring(moved, i, F.lit(1)))
    return F.aggregate(chars, F.lit(0), append) == 1


def _judged(proposals: Column, rules: callable) -> Column:
    """The proposals that a rule accepts with a sufficient score, as (kind, start, end, value, score, by_format)."""

    def judge(p: Column) -> Column:
        verdict = None
        for rule in rules(p["value"]):
            near = F.lower(p["around"]).rlike(rf"\b(?:{rule.words})") if rule.words else F.lit(False)
            score = F.lit(rule.score) + F.when(near, rule.raised).otherwise(0.0)
            found = F.struct(
                F.lit(rule.kind).alias("kind"), p["start"].alias("start"), p["end"].alias("end"), p["value"].alias("value"),
                score.alias("score"), F.lit(rule.score >= KEPT_FROM).alias("by_format"),
            )
            verdict = F.when(rule.fits, found) if verdict is None else verdict.when(rule.fits, found)
        return verdict

    kept = F.filter(F.transform(proposals, judge), lambda v: v.isNotNull() & (v["score"] >= KEPT_FROM))
    return F.coalesce(kept, F.array().cast(f"array<{SPAN}>"))


SPAN = "struct<kind: string, start: bigint, end: bigint, value: string, score: double, by_format: boolean>"


def _emails(value: Column) -> list[Rule]:
    return [Rule("email", F.lit(True), 0.9)]


def _addresses(value: Column) -> list[Rule]:
    part = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
    return [Rule("ip", value.rlike(rf"^{part}(?:\.{part}){{3}}$"), 0.7)]


def _cards(value: Column) -> list[Rule]:
    size = F.length(_digits(value))
    return [
        Rule("card", size.between(16, 19) & F.when(size < 20, passes_luhn(_digits(value))), 0.8, _CARD_WORDS, 0.2),
        Rule("card", size.between(13, 15) & F.when(size < 20, passes_luhn(_digits(value))), 0.5, _CARD_WORDS, 0.3),
    ]


def _phones(value: Column) -> list[Rule]:
    size, international = F.length(_digits(value)), value.startswith("+")
    return [
        Rule("phone", international & size.between(8, 15), 0.7, _PHONE_WORDS, 0.2),
        Rule("national_id", value.rlike("^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$"), 0.4, _ID_WORDS, 0.4),
        Rule("phone", ~international & size.between(7, 12), 0.3, _PHONE_WORDS, 0.4),
    ]


def _accounts(value: Column) -> list[Rule]:
    return [Rule("iban", passes_mod_97(F.regexp_replace(value, " ", "")), 0.9)]


PATTERNS = (("_email", EMAIL, _emails), ("_ip", IP, _addresses), ("_card", _DIGITS, _cards), ("_phone", PHONE, _phones), ("_iban", IBAN, _accounts))


def with_personal_data(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``personal_data``: the spans of every whole text that hold personal data.

    A span has a kind (one of ``KINDS``), its start and end in characters (end
    exclusive), its value, a score from 0.6 to 1, and ``by_format``: whether its format
    and checksum suffice or nearby words decided.  Spans are ordered by kind, then
    start.  Those of one kind never overlap, those of different kinds may.

    Null, empty and blank texts have no spans.  All rows stay, repeated ones too; an
    existing column of that name is replaced.  A text's matches are held in its row,
    so memory grows with the longest text.
    """
    own = documents.drop("personal_data").columns
    rows = documents.select(F.struct(*(F.col(f"`{name}`") for name in own)).alias("_row"), text_of(text_col).alias("_text"))
    for name, pattern, _ in PATTERNS:
        rows = _proposals(rows, pattern, name)
    rows = rows.select("_row", *(_judged(F.col(name), rules).alias(name) for name, _, rules in PATTERNS))
    numbers = F.col("_phone")
    of_kind = lambda kind: F.filter(numbers, lambda span: span["kind"] == kind)
    spans = F.concat("_email", "_ip", "_card", of_kind("phone"), of_kind("national_id"), "_iban")
    return rows.select("_row.*", spans.alias("personal_data"))


def without_personal_data(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace every span of personal data in ``text_col`` by its kind in angle brackets, as in ``<email>``.

    Of overlapping spans, the one that starts first is named, and their whole stretch
    is replaced.  Other columns stay; ``personal_data`` lists the spans as they were.
    """
    found = with_personal_data(documents, text_col)
    spans = F.array_sort(F.transform("personal_data", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    text = F.col(text_col)

    def write(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        between = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        piece = F.when(fresh, F.concat(between, F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], piece).alias("out"))

    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    rest = lambda state: F.concat(state["out"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))
    return found.withColumn(text_col, F.when(F.size("personal_data") > 0, F.aggregate(spans, begin, write, rest)).otherwise(text))
