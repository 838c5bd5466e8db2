"""Synthetic labelled sentences for training when no annotated text is available. No value comes from a real person."""

import random
import re
from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.frames import records_to_df
from tallyhouse.llm.pii.features import CUES, NON_PII_CUES, UNITS

# Format placeholders: # is a digit, % a digit from 2 to 9, ~ a word, ^ a number up to 255, & a hexadecimal digit,
# ! a Luhn check digit and ?? the IBAN check digits.
DISTINCTIVE_FORMATS = {
    "email": (
        "~.~@~.com",
        "~é~@~.fr",
        "~'~@~.org",
        "~##@~ü~.de",
        "~.##@~#.~.net",
        "~ [at] ~ [dot] com",
        "~(at)~(dot)org",
        "~.~ [at] ~.de",
        "~ at ~ dot com",
        "~ AT ~ DOT net",
        "~ [AT] ~.com",
        "~ (at) ~.eu",
        "~(AT)~.org",
    ),
    "ip": (
        "^.^.^.^",
        "^[.]^[.]^[.]^",
        "^.^.^[.]^",
        "2&&&:&&&:&&&&::&&&:&&&&",
        "2&&&:&&&&:&&:&&&&:&:&&&&:&&&:&&&&",
    ),
    "card": (
        "4##############!",
        "5%#############!",
        "37############!",
        "4### #### #### ###!",
        "51##-####-####-###!",
        "4###.####.####.###!",
        "34## ###### ####!",
    ),
    "phone": (
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "1-%##-%##-####",
        "+1 (%##) %##-####",
        "+1 %## %## ####",
        "+%# ## #### ####",
        "(+%#) ### ### ###",
        "0% ## ## ## ##",
        "0%.##.##.##.##",
        "(0%#) #### ####",
        "0%## ### ####",
    ),
    "national_id": ("1##-##-####", "4##-##-####", "5##-##-####"),
    "iban": (
        "DE?? #### #### #### #### ##",
        "DE??##################",
        "GB?? WEST #### #### #### ##",
    ),
}
# These count as PII only when preceded by a cue word; otherwise they are generic values.
AMBIGUOUS_FORMATS = {
    "email": ("~ at ~.com", "~ @ ~.org"),
    "phone": ("%##%######", "%##-####", "%## ### ###", "%## %## ####"),
    "national_id": ("1########", "5## ## ####"),
}
NON_PII_FORMATS = (
    "20##-0%-1#",
    "1#.0%.20##",
    "0%/1#/19##",
    "19##-20##",
    "20##-0%-1# 1#:3#",
    "1#:3#:4#",
    "(19##) ###-###",
    "%#.###.###",
    "% ### ###",
    "%.########",
    "%####.##",
    "%######",
    "%# ## ## ## ##",
    "%### %### %### %###",
    "978-#-###-#####-#",
    "978##########",
    "16########",
    "17###########",
    "%###############",
    "4###############",
    "%#####-#####",
    "AB##############",
    "CH## #### #### ####",
    "&&:&&:&&:&&:&&:&&",
    "%##.4##.5##.6##",
    "#.#.#.#.#",
    "v#.#.#.#",
    "~@#.#.#",
    "~@~",
    "~ @ ~",
)
# Hard negatives: these look like PII and can only be distinguished by a non-PII cue word.
LOOKALIKE_FORMATS = ("#.#.#.#", "%##-%##-####", "1##-##-####")

_CONNECTORS = (" ", ": ", " is ", " number ", " no. ", " me at ", " = ")
_EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class _Example:
    text: str
    spans: list[dict]


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate sentences (``text``) labelled with their PII ``spans``. About half are negatives that resemble PII."""
    rng = random.Random(seed)
    return records_to_df(
        spark,
        [_generate_example(rng) for _ in range(count)],
        StructType.fromDDL(_EXAMPLE_SCHEMA),
    )


def _generate_example(rng: random.Random) -> _Example:
    draw = rng.random()
    kind = None
    cues = ()
    unit = ""
    if draw < 0.45:
        kind = rng.choice(list(DISTINCTIVE_FORMATS))
        template = rng.choice(DISTINCTIVE_FORMATS[kind])
        cues = rng.choice([(), CUES[kind]])
    elif draw < 0.55:
        kind = rng.choice(list(AMBIGUOUS_FORMATS))
        template = rng.choice(AMBIGUOUS_FORMATS[kind])
        cues = CUES[kind]
    elif draw < 0.6:
        template = rng.choice(LOOKALIKE_FORMATS)
        cues = NON_PII_CUES
    else:
        template = rng.choice(NON_PII_FORMATS + sum(AMBIGUOUS_FORMATS.values(), ()))
        cues = rng.choice([(), (), NON_PII_CUES])
        unit = rng.choice(["", "", "", " " + rng.choice(UNITS)])

    prefix = _fill_template("~ " * rng.randrange(4), rng)
    if cues:
        prefix += rng.choice([str.lower, str.title, str.upper])(
            rng.choice(cues)
        ) + rng.choice(_CONNECTORS)
    value = _fill_template(template, rng)
    suffix = unit + _fill_template(rng.choice(["", ".", ", ~", " ~ ~", ". ~"]), rng)
    spans = (
        [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
        if kind
        else []
    )
    return _Example(prefix + value + suffix, spans)


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice("0123456789"),
        "%": lambda: rng.choice("23456789"),
        "&": lambda: rng.choice("0123456789abcdef"),
        "^": lambda: str(rng.randrange(256)),
        "~": lambda: "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9))),
    }
    value = "".join(
        generators[char]() if char in generators else char for char in template
    )
    if "!" in template:
        digits = [int(digit) for digit in reversed(re.sub(r"\D", "", value))]
        total = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
            digits[1::2]
        )
        return value.replace("!", str(-total % 10))
    if "??" in template:
        number = "".join(
            str(int(char, 36)) for char in value[4:].replace(" ", "") + value[:2] + "00"
        )
        return value.replace("??", f"{98 - int(number) % 97:02}")
    return value
