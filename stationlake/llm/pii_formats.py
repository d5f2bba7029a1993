"""Regex patterns, validation rules and feature extraction for candidate PII spans.

Every pattern is written so that Java matches it in linear time and without recursion, regardless of text length:
quantifiers are possessive, and a match can begin only at the start of a run of its leading characters.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = EMAIL, IP, CARD, PHONE = ("email", "ip", "card", "phone")


class CandidateGenerator(NamedTuple):
    """Generates candidates from matches of ``pattern``, using the cheaper ``hint`` regex to prefilter texts.

    A match of a ``strict`` pattern is accepted as PII if it passes validation for its kind, and is dropped
    otherwise. Matches of non-strict patterns are scored by the model.
    """

    kind: str
    strict: bool
    hint: str
    pattern: str


_DIGIT = "[0-9]"
_OBFUSCATED_AT = r"(?i)[\[({]at[\])}]"

GENERATORS = (
    CandidateGenerator(
        EMAIL,
        True,
        "@",
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(IP, True, _DIGIT, r"(?<!\d)\d++(?:\.\d++){3}"),
    CandidateGenerator(CARD, True, _DIGIT, r"\d(?:[ -]?\d)++"),
    CandidateGenerator(PHONE, True, r"\+", r"\+\d[ ().\d-]+\d"),
    CandidateGenerator(
        EMAIL,
        False,
        "@",
        r"(?<![\p{L}\w.%+-])[\p{L}\w.%+-]++@[\p{L}\d-]++(?:\.[\p{L}\d-]++)*+",
    ),
    CandidateGenerator(
        EMAIL,
        False,
        _OBFUSCATED_AT,
        r"(?i)(?<![\w.%+-])[\w.%+-]++ ?[\[({]at[\])}] ?[\w-]++(?:(?: ?[\[({]dot[\])}] ?|\.)[\w-]++)*+",
    ),
    CandidateGenerator(
        IP, False, ":", r"(?<![\p{XDigit}:])\p{XDigit}{0,4}+(?::\p{XDigit}{0,4}+){2,7}+"
    ),
    CandidateGenerator(IP, False, r"\[\.\]", r"(?<!\d)\d++(?:(?:\.|\[\.\])\d++){3}"),
    CandidateGenerator(
        CARD,
        False,
        _DIGIT,
        r"(?<!\d)(?:\d{12,19}+|\d{4}[ ./-]\d{6}[ ./-]\d{4,5})(?!\d)",
    ),
    CandidateGenerator(CARD, False, _DIGIT, r"(?<!\d)\d{4}(?:[ ./-]\d{4}){3}(?!\d)"),
    CandidateGenerator(
        PHONE,
        False,
        _DIGIT,
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|(?<!\d)\d{2,4})[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)",
    ),
    CandidateGenerator(PHONE, False, _DIGIT, r"(?<!\d)\d{3}([ .-])\d{3}\1\d{4}(?!\d)"),
    CandidateGenerator(
        PHONE, False, "0", r"(?<!\d)0(?:\d(?:[ .-]\d\d){4}|\d\d \d{4} \d{4})(?!\d)"
    ),
)

# Global prefilter: any text that matches a hint contains one of these characters.
ANY_HINT = r"[0-9@:\[({]"

# Context keywords in English, Spanish, French and German that indicate whether the following value is PII.
PII_KEYWORDS = (
    "call",
    "card",
    "carte",
    "cell",
    "contact",
    "fax",
    "host",
    "ip",
    "karte",
    "kontakt",
    "mail",
    "mastercard",
    "mobile",
    "móvil",
    "phone",
    "tarjeta",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
    "visa",
)
NON_PII_KEYWORDS = (
    "bestellung",
    "build",
    "commande",
    "date",
    "ean",
    "id",
    "invoice",
    "isbn",
    "order",
    "pedido",
    "price",
    "ref",
    "serial",
    "sku",
    "timestamp",
    "total",
    "tracking",
    "version",
)

_OCTET = r"0*(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_FOUR_OCTETS = rf"^{_OCTET}(?:\[?\.\]?{_OCTET}){{3}}$"

# Each feature is the match count of one pattern in the candidate value or in the context before or after it.
_FEATURE_PATTERNS = {
    "value": (
        "(?s).",
        r"\d",
        r"\d+",
        r"\p{L}",
        " ",
        r"\.",
        "-",
        ":",
        "::",
        r"\(\d",
        r"^\+",
        "^0",
        "^[2-6]",
        r"^(?:19|20)\d\d\D",
        r"\D\d{4}$",
        r"^\d{3}\D\d{3}\D",
        r"(?i)(?:\.|dot\W ?)\p{L}{2,}+$",
        _FOUR_OCTETS,
    ),
    "before": (
        r"[\p{L}\w]\z",
        r"\d[.,:/-]\z",
        r"\d \z",
        r"[#$€£=/\"-]\z",
        *(
            rf"(?iuU)\b(?:{'|'.join(cues)})\b\W*(?:\w+\W+)?\z"
            for cues in (PII_KEYWORDS, NON_PII_KEYWORDS)
        ),
    ),
    "after": (r"^[\p{L}\w]", r"^[.,:/-]\d", r"^ \d", r"^ (?:[€£]|EUR\b|USD\b)"),
}
_MAX_MATCHES = 64


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D+", "")


def luhn_remainder(value: Column) -> Column:
    """Return the Luhn checksum of the digits in ``value``, which is 0 for a valid card number."""

    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("long")
        )

    terms = F.transform(
        F.reverse(F.regexp_extract_all(value, F.lit(r"\d"), 0)), weight_digit
    )
    return (
        F.aggregate(terms, F.lit(0).cast("long"), lambda total, term: total + term) % 10
    )


def passes_validation(kind: Column, value: Column) -> Column:
    """Validate by kind: IPs need octets up to 255, cards 14-19 digits and a valid Luhn checksum, phones 10-15 digits."""
    num_digits = F.length(_digits(value))
    return (
        F.when(kind == IP, value.rlike(_FOUR_OCTETS))
        .when(kind == CARD, num_digits.between(14, 19) & (luhn_remainder(value) == 0))
        .when(kind == PHONE, num_digits.between(10, 15))
        .otherwise(True)
    )


def extract_features(kind: Column, match: Column) -> Column:
    """Return a feature vector of small integers describing the format and context of a match."""
    counts = [
        F.least(F.regexp_count(match[field], F.lit(pattern)), F.lit(_MAX_MATCHES))
        for field, patterns in _FEATURE_PATTERNS.items()
        for pattern in patterns
    ]
    flags = [
        *(kind == name for name in KINDS),
        (kind == CARD) & (luhn_remainder(match["value"]) == 0),
    ]
    return F.array(*counts, *(flag.cast("int") for flag in flags))
