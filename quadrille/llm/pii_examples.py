"""Labelled training sentences for the default PII model. All values are synthesised from masks with a seeded RNG."""

import random
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from quadrille.llm.frames import literal_table
from quadrille.llm.pii_candidates import CONTEXT_KEYWORDS, NON_PII_KEYWORDS

# Character set for each mask placeholder. A trailing "¤" requests a valid Luhn check digit or IBAN checksum.
_ALPHABETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "&": string.ascii_uppercase,
    "^": string.ascii_uppercase + string.digits,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
# Formats that are PII even without a context keyword.
_DISTINCTIVE_FORMATS = {
    "email": (
        "~~~~ [at] ~~~~~ [dot] org",
        "~~~.~~~(at)~~~~.net",
        "~~~~~ at ~~~~ dot com",
        "~é~~.##@~~~~.fr",
    ),
    "ip": ("2001:db8:%%%%:%%:%%%%:%%%:%%%%:%%%%", "2001:db8::%%%%:%%", "fe80::%%%%"),
    "card": (
        "4###.####.####.###¤",
        "5##############¤",
        "4### #### #### ###¤",
        "37## ###### ####¤",
    ),
    "phone": ("(###) 555-####", "###-555-####", "###.555.####", "+1 (###) 555-####"),
    "iban": (
        "DE00 #### #### #### #### ##¤",
        "GB00^^^^##############¤",
        "FR00#######################¤",
    ),
    "national_id": ("9##-##-####",),
    "secret": (
        "AKIA" + "^" * 16,
        "ghp_" + "*" * 36,
        "sk-" + "*" * 32,
        "sk_live_" + "%" * 24,
        "~~~://~~~:*****@~~/~",
    ),
    "name": (
        "Dr. &~~~~",
        "Mrs &~~~ &~~~~~~",
        "Herr &~~~~-&~~~",
        "my name is &~~ &~~~~",
        "Dear &~~~~ &. &~~~~~~~",
    ),
    "address": (
        "### &~~~ Street",
        "## &~~ &~~~~ Rd, &~~~~~, && #####",
        "&~~~~weg #",
        "# rue &~~~~, ##### &~~~",
    ),
}
# Formats that are PII only after a context keyword.
_AMBIGUOUS_FORMATS = {
    "card": ("################", "#### #### #### ####"),
    "phone": (
        "0## #######",
        "##########",
        "0# ## ## ## ##",
        "(0##) #### ####",
        "0###/######",
        "555-####",
    ),
    "national_id": ("#########", "X########", "########Z", "### ## ####"),
    "birth_date": (
        "1#.0#.19##",
        "0#/1#/19##",
        "19##-0#-1#",
        "20##-1#-2#",
        "1# March 19##",
        "June 2#, 19##",
    ),
    "secret": (
        "%" * 18,
        "%" * 32,
        "%" * 40,
        "%" * 64,
        "*" * 24,
        "*" * 43 + "=",
        "~~~~~~##",
        "~~#~~#~~~",
        "****!***#",
    ),
}
# Hard negatives: formats that resemble PII but never are.
_NON_PII_FORMATS = (
    *(
        "##",
        "####",
        "######",
        "19##-20##",
        "##.##",
        "#,###,###.##",
        "##:##:##",
        "1#:3#",
        "#.##.#",
        "$########",
    ),
    *(
        "3##.4##.#.##",
        "0.###########",
        "978-#-###-#####-#",
        "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
        "AB##CDEF####GH",
    ),
    *(
        "~" * 21,
        "~" * 30,
        "E" + "~" * 24,
        "HAUPTBAHNHOFSVORPLATZ",
        "~~~~~~~~/~~~~~/~~~~~~~~~",
    ),
    "~~~~~-~~~~~~~-~~~~~~~~",
    *(
        "https://~~~~~.org/~~~~/####",
        "~~~~: ~~~~~~~~",
        "~~~~~=~~~~~~#",
        "~~~~ at ~~~~~.com",
        "~~~::~~~~",
    ),
)
_CONNECTORS = (" ", " is ", " no. ", " number ", " me on ", " number is ", "\n")
_ASSIGNMENTS = ("=", ": ", " = ", ' = "', '": "', "='")
_ENDINGS = (" ", " ", " ", ". ", ", ", "\n", ") ", "!! ", "*** ")


def generate_labelled_sentences(
    spark: SparkSession, count: int = 4_000, seed: int = 42
) -> DataFrame:
    """Generate rows of ``text`` and its PII ``spans``, each with ``kind``, ``start`` and ``end``."""
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return literal_table(spark, _generate_sentences(count, random.Random(seed)), schema)


def _generate_sentences(
    count: int, rng: random.Random
) -> Iterator[tuple[str, list[dict]]]:
    def generate_filler() -> str:
        masks = ("~" * rng.randint(4, 9) for _ in range(rng.randrange(8)))
        return "".join(_fill_mask(mask, rng) + rng.choice(_ENDINGS) for mask in masks)

    for _ in range(count):
        formats = rng.choice(
            [
                _DISTINCTIVE_FORMATS,
                _AMBIGUOUS_FORMATS,
                dict.fromkeys(CONTEXT_KEYWORDS, _NON_PII_FORMATS),
            ]
        )
        kind, masks = rng.choice(list(formats.items()))
        value = _fill_mask(rng.choice(masks), rng)
        keywords = rng.choice(
            [(), (), CONTEXT_KEYWORDS[kind], CONTEXT_KEYWORDS[kind], NON_PII_KEYWORDS]
        )
        connector = rng.choice(
            _CONNECTORS if masks is _NON_PII_FORMATS else _CONNECTORS + _ASSIGNMENTS
        )
        prefix = generate_filler() + (
            rng.choice([str.lower, str.title])(rng.choice(keywords)) + connector
            if keywords
            else ""
        )
        if formats is _DISTINCTIVE_FORMATS:
            is_pii = keywords is not NON_PII_KEYWORDS or kind not in (
                "phone",
                "national_id",
            )
        else:
            is_pii = (
                formats is _AMBIGUOUS_FORMATS and keywords is CONTEXT_KEYWORDS[kind]
            )
        closing_quote = connector[-1] if keywords and connector[-1] in "\"'" else ""
        span = {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
        yield prefix + value + closing_quote + rng.choice(
            _ENDINGS
        ) + generate_filler(), ([span] if is_pii else [])


def _fill_mask(mask: str, rng: random.Random) -> str:
    value = "".join(
        rng.choice(_ALPHABETS.get(char, char)) for char in mask.removesuffix("¤")
    )
    if not mask.endswith("¤"):
        return value
    digits = [int(char, 36) for char in value if char.isalnum()]
    if value[0].isalpha():
        return f"{value[:2]}{98 - int(''.join(map(str, digits[4:] + digits[:4]))) % 97:02}{value[4:]}"
    return value + str(
        -sum(
            sum(divmod(digit * (2 - i % 2), 10)) for i, digit in enumerate(digits[::-1])
        )
        % 10
    )
