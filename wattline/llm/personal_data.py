"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.words import slices

KINDS = ("email", "ip", "card", "phone", "iban", "national_id")
BASE_KINDS = KINDS[:4]
# A span beyond the basic kinds is reported from this score on.
LEAST_SCORE = 0.5
_NEAR = 48
_AROUND = {
    "email": "mail contact kontakt correo courriel",
    "ip": "ip address server host adresse",
    "card": "card visa credit karte carte tarjeta payment",
    "phone": "phone tel call mobile telefon teléfono téléphone",
    "iban": "iban bank account konto compte cuenta",
    "national_id": "ssn social security insurance",
}
_CONTEXT = {kind: re.compile(r"\b(?:" + "|".join(words.split()) + r")", re.IGNORECASE) for kind, words in _AROUND.items()}

# Words that speak against personal data, such as those beside software versions and made-up samples.
_AGAINST = re.compile(r"\b(?:version|release|firmware|example|sample|dummy|placeholder|isbn|serial|part no|beispiel|ejemplo|exemple)", re.IGNORECASE)

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
# Characters of an account number by country.
_IBAN_LENGTHS = {
    country: int(length)
    for length, *countries in map(
        str.split,
        """15 NO
        16 BE
        18 DK FI FK FO GL NL SD
        19 MK SI
        20 AT BA EE KZ LT LU MN XK
        21 CH HR LI LV
        22 BG BH CR DE GB GE IE ME RS VA
        23 AE GI IL IQ OM SO TL
        24 AD CZ ES MD PK RO SA SE SK TN VG
        25 LY PT ST
        26 IS TR
        27 BI DJ FR GR IT MC MR SM
        28 AL AZ BY CY DO GT HN HU LB NI PL
        29 BR EG PS QA UA
        30 JO KW MU YE
        31 MT SC
        32 LC
        33 RU""".splitlines(),
    )
    for country in countries
}
_NATIONAL_ID = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")


@dataclass(frozen=True, order=True)
class Span:
    """Position in characters (end exclusive), kind and score of one finding."""

    start: int
    rank: int
    end: int
    score: float

    @property
    def kind(self) -> str:
        return KINDS[self.rank]


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def luhn(text: str) -> bool:
    """Whether the digits in ``text`` pass the Luhn check."""
    digits = _digits(text)[::-1]
    return (sum(digits[::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[1::2])) % 10 == 0


def mod_97(text: str) -> bool:
    """Whether an account number's check digits fit (ISO 7064)."""
    code = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Start at each @ and look back, so a long run of letters is read once.
    last = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            last = domain.end()
            yield start, last
        elif start < at:
            last = max(last, start)
        at = text.find("@", max(at + 1, last))


def _account_numbers(text: str) -> Iterator[tuple[int, int]]:
    # The pattern also takes words that follow, so the number ends where its
    # country's length says; for other countries, at the last end that fits.
    m = _IBAN.search(text)
    while m:
        ends, size = [], 0
        for at in range(m.start(), m.end()):
            size += text[at] != " "
            if text[at] != " " and (at + 1 == m.end() or text[at + 1] == " ") and size == _IBAN_LENGTHS.get(m[0][:2], size) and 15 <= size <= 34:
                ends.append(at + 1)
        end = next((end for end in reversed(ends) if mod_97(text[m.start() : end])), None)
        if end:
            yield m.start(), end
        m = _IBAN.search(text, end or m.start() + 2)


def _proposals(text: str) -> Iterator[tuple[str, int, int, float]]:
    """Kind, start, end and score before context of every confirmed span."""
    for start, end in _emails(text):
        yield "email", start, end, 0.9
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", m.start(), m.end(), 0.6
    for m in _CARD.finditer(text):
        if 14 <= len(_digits(m[0])) <= 19 and luhn(m[0]):
            yield "card", m.start(), m.end(), 0.8
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                yield "phone", m.start(), m.end(), 0.6
    for start, end in _account_numbers(text):
        yield "iban", start, end, 0.9
    for m in _NATIONAL_ID.finditer(text):
        yield "national_id", m.start(), m.end(), 0.35


def find_spans(text: str | None) -> list[Span]:
    """Personal data in a text, by start and then kind; none in a null or empty text."""
    found = []
    for kind, start, end, score in _proposals(text or ""):
        around = text[max(0, start - _NEAR) : start] + " " + text[end : end + _NEAR]
        score += 0.3 * (bool(_CONTEXT[kind].search(around)) - bool(_AGAINST.search(around)))
        score = round(min(1.0, max(0.0, score)), 2)
        if kind in BASE_KINDS or score >= LEAST_SCORE:
            found.append(Span(start, KINDS.index(kind), end, score))
    return sorted(found)


_FOUND = "array<struct<kind:string,start:int,end:int,score:double>>"


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, score; ordered) of every row.

    Ends are exclusive and positions count characters. Scores lie between 0 and
    1; words nearby that fit the kind raise them, words such as "version" or
    "example" lower them. Emails, IP addresses,
    card and phone numbers are always reported; account and national numbers
    only with a score of ``LEAST_SCORE``. Null and empty texts have no spans;
    an empty table gives no rows.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [
                    [{"kind": s.kind, "start": s.start, "end": s.end, "score": s.score} for s in find_spans(text.as_py())]
                    for text in part.column("text")
                ]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, spans {_FOUND}")


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark, folder: str) -> DataFrame:
    """Personal data in every document of ``folder``: counts per basic kind, a digest of the basic spans, all spans and their scores."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(_span_list(base), 256).alias("base_sha256"),
        _span_list(F.col("spans")).alias("spans"),
        F.array_join(F.transform("spans", lambda s: s["score"].cast("string")), ",").alias("scores"),
    )
