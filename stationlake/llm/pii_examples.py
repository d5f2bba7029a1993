"""Synthetic labelled sentences for training the PII model when a corpus has no labelled spans.

All values are generated from templates, where ``#`` is a digit, ``?`` one or two letters, ``^`` a hexadecimal digit,
``~`` a valid Luhn check digit and ``!`` an invalid one. Half of the values are hard negatives that only resemble PII.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.pii_formats import (
    CARD,
    EMAIL,
    IP,
    NON_PII_KEYWORDS,
    PII_KEYWORDS,
    PHONE,
    luhn_remainder,
)

_ALPHABETS = {
    "#": string.digits,
    "?": string.ascii_lowercase,
    "^": string.hexdigits[:16],
}

# PII in any context.
_STRICT_PII_TEMPLATES = {
    EMAIL: (
        "????.##@????.example.com",
        "??é??@?????.org",
        "?ñ??.????@??ü??.de",
        "????[at]?????[dot]com",
        "???.???? (at) ????? (dot) org",
        "????? [at] ????.net",
    ),
    IP: (
        "2001:db8:^^^^:^^^:^^^^:^^:^^^^:^^^^",
        "2001:db8:^^^::^^^^",
        "fe80::^^^:^^^^:^^^^:^^^^",
        "1##[.]##[.]1##[.]#",
    ),
    CARD: (
        "4###.####.####.###~",
        "5### #### #### ###~",
        "4###/####/####/###~",
        "37##-######-####~",
    ),
    PHONE: (
        "(###) ###-####",
        "+1 (###) ###-####",
        "+## ### ### ###",
        "(0##) #### ####",
    ),
}
# PII unless preceded by a non-PII keyword.
_LIKELY_PII_TEMPLATES = {
    CARD: ("4##############~", "5##############~", "37############~"),
    PHONE: (
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0#.##.##.##.##",
        "0## #### ####",
    ),
}
# PII only when preceded by a PII keyword.
_POSSIBLE_PII_TEMPLATES = {
    CARD: ("4###########~",),
    PHONE: ("##########", "### ### ###", "### ### ####", "0### #######"),
}
# Never PII: amounts, dates, times, versions, hashes, serial numbers and code.
_NON_PII_TEMPLATES = (
    "############",
    "1############",
    "978##########",
    "9###############",
    "4##############!",
    "5### #### #### ###!",
    "19## 19## 20## 20##",
    "20##-####-####",
    "##-##-## ##.##",
    "##:##:##",
    "#:##:##",
    "20##-##-##T##:##:##",
    "^^:^^:^^:^^:^^:^^",
    "???::????",
    "??^::^^?",
    "::",
    "# ### ### ### ###",
    "### ### ### EUR",
    "$#########",
    "#.##########",
    "#########.##",
    "3##.###.###.###",
    "1##.###.###",
    "##.###.###",
    "^^^^a##########f^^^^^",
    '"##########b^^^^^^"',
    '"^^^^^^c##########"',
    "^^^e4##############~d^^^",
    "^^^^-####-####-####-^^^^^^",
    "/????/##########",
    "????@?????",
    "???? (at) ?????",
    "??????[at]????",
    "####-###-###",
    "###-####-###",
)


def _random_index(salt: object, count: Column | int) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(salt)), count).cast("int")


def _random_choice(salt: str, choices: Sequence[str]) -> Column:
    return F.split(F.lit("\t".join(choices)), "\t")[_random_index(salt, len(choices))]


def _fill_template(template: Column, salt: str) -> Column:
    def fill_placeholder(char: Column, position: Column) -> Column:
        alphabet = F.coalesce(
            *(
                F.when(char == symbol, letters)
                for symbol, letters in _ALPHABETS.items()
            ),
            char,
        )
        start = _random_index(
            F.concat(F.lit(salt), position), F.greatest(F.length(alphabet), F.lit(1))
        )
        return F.substring(
            alphabet,
            start + 1,
            F.when(char == "?", 1 + _random_index(salt, 2)).otherwise(1),
        )

    return F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")


def generate_synthetic_examples(spark: SparkSession, count: int = 12_000) -> DataFrame:
    """Generate ``count`` deterministic rows of ``text`` and its ground-truth ``spans``."""
    positive_cues = (
        (_STRICT_PII_TEMPLATES, "personal none other"),
        (_LIKELY_PII_TEMPLATES, "personal none"),
        (_POSSIBLE_PII_TEMPLATES, "personal"),
    )
    cases = [
        f"{template}|{kind}|{cues}"
        for templates, cues in positive_cues
        for kind in templates
        for template in templates[kind]
    ] + [f"{template}||" for template in _NON_PII_TEMPLATES]
    case = F.split(_random_choice("case", cases), r"\|")
    cue = _random_choice("cue", ("personal", "none", "none", "other"))
    keyword = F.when(cue == "personal", _random_choice("word", PII_KEYWORDS)).when(
        cue == "other", _random_choice("word", NON_PII_KEYWORDS)
    )
    keyword_phrase = F.concat(
        keyword, _random_choice("link", (" ", ": ", " no. ", " ?? "))
    )
    prefix = _random_choice(
        "opening", ("", "???? ?? ", "?????, ", "???.\n", "?? ## ", "??? | ")
    )
    suffix = _random_choice(
        "closing", ("", ".", " ??? ????", ", ?????", " ### ??", "!! ???", "\n????")
    )
    parts = spark.range(count).select(
        _fill_template(F.concat_ws("", prefix, keyword_phrase), "before").alias(
            "before"
        ),
        _fill_template(case[0], "value").alias("value"),
        _fill_template(suffix, "after").alias("after"),
        F.when(case[2].contains(cue), case[1]).alias("kind"),
    )
    remainder = luhn_remainder(F.translate("value", "~!", "00"))
    value = F.col("value")
    for symbol, checksum_offset in (("~", 0), ("!", 1)):
        value = F.replace(
            value, F.lit(symbol), F.pmod(checksum_offset - remainder, 10).cast("string")
        )
    start = F.length("before")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    spans = F.filter(F.array(span), lambda candidate: candidate["kind"].isNotNull())
    return parts.select(
        F.concat("before", value, "after").alias("text"), spans.alias("spans")
    )
