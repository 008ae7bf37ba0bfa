"""Synthetic labeled examples for training the span model when no annotated text is available.

Each value is generated by filling a template with random characters and is embedded in a short
sentence, with or without a keyword that identifies it. Hard negatives are generated the same way.
"""

from __future__ import annotations

import json
import random
import string
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The characters to sample from for each template placeholder.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
_ENDINGS = (" ", " ", ". ", ", ", "\n", '" ', "! ", ") ")
_UPPERCASE_FRACTION = 0.1


class _ExampleFamily(NamedTuple):
    """Value templates and the prefixes that may precede them, each as a pipe-delimited list."""

    kind: str | None
    layouts: str
    lead_ins: str


_PHONE_FORMATS = "(###) ###-####|###-###-####|###.###.####|+# (###) ###-####|0## #### ####|0###/#######"
_CARD_FORMATS = (
    "################|#### #### #### ####|####-####-####-####|#### ###### #####"
)
_DATE_FORMATS = "19##-0#-1#|20##-0#-2#|1#/0#/19##|#.#.19##|2#.0#.20##"
_HEX_FORMATS = "|".join("%" * length for length in (20, 32, 40, 64))
_KEY_FORMATS = "|".join("*" * length + "#" for length in (17, 23, 31, 43))
_NUMBER_FORMATS = "|".join("#" * length for length in (8, 9, 10, 11, 12, 13, 15))
_CODE_PREFIXES = "order |Invoice no. |ISBN |serial: |tracking number |item |part |build |ticket |total "

_EXAMPLE_FAMILIES = (
    _ExampleFamily(
        "email", "~~~~ [at] ~~~~~ [dot] com|~~~.~~~##(at)~~~~.org", "|write to |mail: "
    ),
    _ExampleFamily(
        "ip",
        "2001:db8:%%%%::%%%:%%%%|fe80::%%%%:%%%%:%%%:%%%%|%%:%%:%%:%%:%%:%%",
        "|from ",
    ),
    _ExampleFamily("card", _CARD_FORMATS, "|||card |Visa: |pay with "),
    _ExampleFamily("phone", _PHONE_FORMATS, "|||phone: |Tel. |call me on |fax "),
    _ExampleFamily(
        "phone", "##########|0##########|### ### ####", "phone: |Tel. |call |mobile "
    ),
    _ExampleFamily("ssn", "###-##-####", "|SSN |social security number: "),
    _ExampleFamily(
        "ssn", "#########|### ## ####", "SSN: |social security no. |taxpayer id "
    ),
    _ExampleFamily(
        "iban", "^^## #### #### #### #### ##|^^##^^^^##############", "|IBAN |account: "
    ),
    _ExampleFamily("birthdate", _DATE_FORMATS, "born |born on |date of birth: |DOB "),
    _ExampleFamily(
        "address", "### ^~~~~ Street|## ^~~~ ^~~~~~ Ave|#### ^~~~~~~ Road", "|lives at "
    ),
    _ExampleFamily(
        "secret",
        f"{_HEX_FORMATS}|{_KEY_FORMATS}",
        'token = "|api_key: |password=|Bearer |secret: "|key ',
    ),
    _ExampleFamily(
        "secret", f"AKIA#{'^' * 15}|ghp_#{'*' * 35}|sk-#{'*' * 31}", '|use |key = "'
    ),
    _ExampleFamily(
        None, _NUMBER_FORMATS, f"||||about |$|0.|timestamp |{_CODE_PREFIXES}"
    ),
    _ExampleFamily(
        None,
        f"{_CARD_FORMATS}|###-###-####|###-##-####|^^##############",
        _CODE_PREFIXES,
    ),
    _ExampleFamily(None, "################|###############", "0.|3.|/"),
    _ExampleFamily(
        None,
        "19##-19##|20## 20##|##.###.###|### ### ###|#####-####",
        "|in |from |about ",
    ),
    _ExampleFamily(None, _DATE_FORMATS, "||on |published |updated: |until "),
    _ExampleFamily(None, "1#:3#:4#|0#:1#:2#|#:##:##", "|at |time: "),
    _ExampleFamily(None, _HEX_FORMATS, '||commit |sha256: |checksum = "|md5 |hash '),
    _ExampleFamily(None, "%%%%%%%#-%%%%-%%%%-%%%%-%%%%%%%%%%%%", '|uuid: |id = "'),
    _ExampleFamily(
        None,
        "~~~/~~~~~/20##/~~~~-~~~~|~~~~_~~~~~~_v#_~~~~|^~~~~^~~~~~^~~~##",
        "|see |name=",
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` short texts with ground-truth ``spans``, an array of (kind, start, end)."""
    rng = random.Random(seed)

    def fill_template(template: str) -> str:
        return "".join(
            rng.choice(_PLACEHOLDER_ALPHABETS.get(character, character))
            for character in template
        )

    def generate_filler() -> str:
        return "".join(
            fill_template("~" * rng.randint(2, 8) + " ")
            for _ in range(rng.randint(0, 4))
        )

    def generate_example(family: _ExampleFamily) -> dict:
        prefix = generate_filler() + rng.choice(family.lead_ins.split("|"))
        value = fill_template(rng.choice(family.layouts.split("|")))
        text = prefix + value + rng.choice(_ENDINGS) + generate_filler()
        span = {
            "kind": family.kind,
            "start": len(prefix),
            "end": len(prefix) + len(value),
        }
        use_uppercase = rng.random() < _UPPERCASE_FRACTION
        return {
            "text": text.upper() if use_uppercase else text,
            "spans": [span] if family.kind else [],
        }

    examples_json = F.lit(
        json.dumps(
            [generate_example(rng.choice(_EXAMPLE_FAMILIES)) for _ in range(count)]
        )
    )
    schema = "array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>"
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(examples_json, schema))
    )
