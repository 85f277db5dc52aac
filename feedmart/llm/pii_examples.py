"""Annotated training sentences for the PII model, for users without labelled data of their own.

All examples are synthetic: random values in common formats, preceded by text that may or may not
indicate PII. They can be supplemented or replaced with real annotations from a corpus.
"""

from __future__ import annotations

import random
import string

from pyspark.sql import DataFrame, SparkSession

from feedmart.frames import create_literal_df

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, `end`: int>>"
)

# The characters each template placeholder can expand to. A trailing "!" is a Luhn check digit.
_PLACEHOLDER_CHARS = {
    "#": string.digits,
    "%": "23456789",
    "?": string.ascii_lowercase,
    "&": "0123456789abcdef",
}

# For each kind: context cues, unambiguous formats, and ambiguous formats that need a cue.
_PII_TEMPLATES = {
    "spelled_email": (
        ["email ", "write to ", "contact: ", "correo "],
        [
            "????? [at] ?????? [dot] com",
            "???.????(at)?????.org",
            "???? at ????? dot net",
        ],
        ["???? at ????? dot ????"],
    ),
    "ipv6": (
        ["IP ", "client address ", "login from "],
        [
            "2&&&:&&&&:&&&&:&&&:&&&&:&&:&&&&:&&&&",
            "2&&&:&&&::&&&&",
            "fe80::&&&&:&&&&:&&&&:&&&&",
        ],
        [],
    ),
    "other_card": (
        ["card ", "Visa: ", "card number is ", "tarjeta ", "Kreditkarte "],
        [
            "4##############!",
            "5##############!",
            "4### #### #### ###!",
            "5###-####-####-###!",
        ]
        + ["37############!", "34## ###### ####!", "4###########!", "6011###########!"],
        ["4###############", "5### #### #### ####"],
    ),
    "other_phone": (
        ["call ", "Tel. ", "phone: ", "call me on ", "fax ", "Telefon ", "téléphone "],
        [
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "+1 (%##) %##-####",
            "0%# #### ####",
        ]
        + ["+%# %# #### ####", "0% ## ## ## ##", "0%##/#######", "+1-%##-%##-####"],
        ["%#########", "0##########", "%## ### ###"],
    ),
    "national_id": (
        ["SSN ", "social security number ", "tax id: ", "passport no. "],
        ["###-##-####"],
        ["#########", "### ## ####"],
    ),
    "iban": (
        ["IBAN ", "transfer to ", "Konto: "],
        [
            "DE## #### #### #### #### ##",
            "GB##BANK##############",
            "FR#########################",
        ],
        [],
    ),
}
_NON_PII_PREFIXES = [
    "order ",
    "invoice no. ",
    "ISBN ",
    "serial number ",
    "tracking: ",
    "part ",
    "ticket #",
    "total $",
    "/item/",
]
_NON_PII_FORMATS = [
    "20##0%1#",
    "19##-20##",
    "1#########",
    "1############",
    "978#########!",
    "978-#-###-#####-#",
    "%#######",
    "##################",
    "#.#########",
    "#.4#############!",
    "%# ### ###",
    "%## ### ### ###",
    "1#:3#:2#",
    "0#:1#:2#:1#",
    "20## 20## 20## 20##",
    "add::face",
    "look at the dot product",
    "stared at a dot ?????",
]
_NEUTRAL_PREFIXES = ["", "see ", "and then ", "it was ", "Note:\n", "(", "in 2019 "]
_NEUTRAL_SUFFIXES = ["", ".", ", and so on", " for more", ")\n", " 24 hours a day"]
_UNIT_SUFFIXES = [" bytes", " EUR", " people"]


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` sentences as ``text``, annotated with their PII ``spans``."""
    rng = random.Random(seed)
    return create_literal_df(
        spark, (_generate_example(rng) for _ in range(count)), ANNOTATED_SCHEMA
    )


def _generate_example(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    kind = rng.choices(
        list(_PII_TEMPLATES), [len(spec[1]) + 2 for spec in _PII_TEMPLATES.values()]
    )[0]
    cues, unambiguous, ambiguous = _PII_TEMPLATES[kind]
    numeric_templates = [
        template for template in unambiguous + ambiguous if "#" in template
    ] or _NON_PII_FORMATS
    is_pii, prefixes, templates, suffixes = rng.choice(
        [
            (True, cues, unambiguous + ambiguous, _NEUTRAL_SUFFIXES),
            (True, _NEUTRAL_PREFIXES, unambiguous, _NEUTRAL_SUFFIXES),
            (True, _NEUTRAL_PREFIXES + cues, unambiguous, _NEUTRAL_SUFFIXES),
            (
                False,
                _NEUTRAL_PREFIXES,
                ambiguous or _NON_PII_FORMATS,
                _NEUTRAL_SUFFIXES + _UNIT_SUFFIXES,
            ),
            (False, _NEUTRAL_PREFIXES, _NON_PII_FORMATS, _NEUTRAL_SUFFIXES),
            (False, _NON_PII_PREFIXES, numeric_templates, _NEUTRAL_SUFFIXES),
        ]
    )
    prefix = rng.choice(prefixes)
    value = _fill_template(rng.choice(templates), rng)
    spans = [(kind, len(prefix), len(prefix) + len(value))] if is_pii else []
    return prefix + value + rng.choice(suffixes), spans


def _fill_template(template: str, rng: random.Random) -> str:
    value = "".join(rng.choice(_PLACEHOLDER_CHARS.get(char, char)) for char in template)
    reversed_digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    checksum = sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[::2]) + sum(
        reversed_digits[1::2]
    )
    return value.replace("!", str(-checksum % 10))
