"""High-recall recognizers for candidate PII spans, and feature extraction for those spans.

Everything here is a native, row-level Spark expression. The patterns use possessive quantifiers and
lookbehinds to avoid quadratic backtracking and deep recursion on very long words or numbers.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    concat,
    conv,
    forall,
    ifnull,
    left,
    lit,
    nullifzero,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from quadrille.llm.frames import let

PII_KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "iban",
    "national_id",
    "birth_date",
    "secret",
    "name",
    "address",
)
# Context keywords that precede each kind of PII, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "write to", "contact", "courriel", "correo"),
    "ip": ("ip", "ip address", "host", "server", "client", "login from"),
    "card": (
        "card",
        "card number",
        "visa",
        "mastercard",
        "amex",
        "kreditkarte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telephone",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "national_id": (
        "ssn",
        "social security",
        "passport",
        "tax id",
        "national id",
        "ausweis",
        "dni",
    ),
    "birth_date": (
        "born",
        "dob",
        "birth",
        "birthday",
        "geboren",
        "né le",
        "nacimiento",
    ),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "key",
        "apikey",
        "bearer",
        "passwort",
        "contraseña",
    ),
    "name": (
        "my name",
        "full name",
        "dear",
        "patient",
        "customer",
        "signed",
        "mein name",
        "m'appelle",
        "me llamo",
    ),
    "address": (
        "address",
        "lives at",
        "live at",
        "ship to",
        "deliver to",
        "anschrift",
        "adresse",
        "dirección",
    ),
}
# Context keywords that precede a non-PII number or code.
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "tracking",
        "serial",
        "part",
        "item",
        "sku",
        "isbn",
        "ref",
        "reference",
        "ticket",
    ),
    *(
        "version",
        "build",
        "release",
        "commit",
        "checksum",
        "sha",
        "md5",
        "hash",
        "total",
        "price",
        "published",
    ),
)
# Honorifics, and street types that follow the street name, form a compound with it, or precede it.
_TITLES = r"(?:Mr|Mrs|Ms|Dr|Prof|Sr|Sra)\.?|Miss|Herr|Frau|Mme|Mlle"
_STREET_SUFFIXES = "Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Place|Square|Terrace|Way"
_STREET_COMPOUND_SUFFIXES = r"straße|strasse|str\.|weg|allee|gasse|platz"
_STREET_PREFIXES = "rue|avenue|boulevard|chemin|impasse|calle|avenida|paseo|plaza"
# Month name prefixes in the same four languages.
_MONTHS = "jan|ene|f[eé][bv]|m[aä]r|a[pvb]r|ma[yi]|jui?[nl]|aug|aoû|ago|sep|o[ck]t|nov|d[eéi][cz]"
_CONTEXT_CHARS = 48
_SUM_BLOCK = 128


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _always_valid(value: Column) -> Column:
    return lit(True)


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _has_phone_length(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        weighted = transform(
            split(reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2)
        )
        return (
            aggregate(
                weighted, lit(0), lambda acc, x: acc + x - 9 * (x > 9).cast("int")
            )
            % 10
            == 0
        )

    return let(
        _digits(value),
        lambda digits: when(F.length(digits).between(12, 19), passes_luhn(digits)),
    )


def _is_iban(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _is_ipv6(value: Column) -> Column:
    return value.rlike(r"^(\w+:){7}\w+$|^\w{4}(:\w+)*::(\w+(:\w+)*)?$") & value.rlike(
        "[0-9]"
    )


@dataclass(frozen=True)
class PatternRecognizer:
    """Finds the leftmost non-overlapping matches of a pattern in texts that match the ``needs`` prefilter.

    If ``certain`` is set, a match that passes ``check`` is treated as PII regardless of the model's prediction.
    """

    kind: str
    needs: str
    pattern: str
    check: Callable[[Column], Column] = _always_valid
    certain: bool = False


_DIGIT, _LOCAL = "[0-9]", "[A-Za-z0-9._%+-]"
_AT = r"(?: ?[\[({<](?:at|@)[\])}>] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[({<](?:dot|\.)[\])}>] ?| dot |\.)"
_PROPER_NOUN = r"(?:O'|Ma?c(?=\p{Lu}))?\p{Lu}\p{Ll}{1,30}+"
_NAME_CONTINUATION = rf"(?:-| (?:\p{{Lu}}\. |van |von |de )?){_PROPER_NOUN}"
_NAME_CONTEXT = rf"\b(?i:{'|'.join(CONTEXT_KEYWORDS['name'])})(?: is| ist| by|:)? "
_NAMED_STREET = rf"(?i:{_STREET_PREFIXES}) (?:(?:de|du|des|del|la) ){{0,2}}{_PROPER_NOUN}(?:{_NAME_CONTINUATION}){{0,3}}"
_TOWN = rf"(?:, \d{{4,5}} {_PROPER_NOUN}|,(?: {_PROPER_NOUN}){{1,3}},? (?:[A-Z]{{2}} )?\d{{5}})?"
_MONTH = rf"(?iu:{_MONTHS})\p{{L}}{{0,7}}+\.?"
_DAY = r"\d\d?(?:st|nd|rd|th|er|\.)?"
_SECRET_CONTEXT = rf"\b(?i:{'|'.join(CONTEXT_KEYWORDS['secret'])})"
RECOGNIZERS = (
    PatternRecognizer(
        "email",
        "@",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        certain=True,
    ),
    PatternRecognizer(
        "ip",
        _DIGIT,
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _has_valid_octets,
        certain=True,
    ),
    PatternRecognizer(
        "card", _DIGIT, r"[0-9](?:[ -]?[0-9])++", _is_card_number, certain=True
    ),
    PatternRecognizer(
        "phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", _has_phone_length, certain=True
    ),
    PatternRecognizer(
        "card",
        _DIGIT,
        r"(?<!\d)\d{4}([ .-]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})(?!\d)",
        _is_card_number,
    ),
    PatternRecognizer(
        "phone",
        _DIGIT,
        r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    ),
    PatternRecognizer(
        "phone",
        _DIGIT,
        r"(?<!\d)(?:\(\d{2,5}\)|\d\d)(?:[ ./-]?\d){5,13}+(?!\d)",
        _has_phone_length,
    ),
    PatternRecognizer(
        "ip",
        _DIGIT,
        r"(?<![\w:])\p{XDigit}{1,4}+(?::\p{XDigit}{0,4}+){1,6}:\p{XDigit}{1,4}+",
        _is_ipv6,
    ),
    PatternRecognizer(
        "iban",
        _DIGIT,
        r"\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b",
        _is_iban,
    ),
    PatternRecognizer("national_id", _DIGIT, r"(?<!\d)\d{3}-\d\d-\d{4}(?!\d)"),
    PatternRecognizer(
        "national_id", _DIGIT, r"\b(?:[A-Z]{0,2}\d{7,11}[A-Z]?|\d{3} \d\d \d{4})\b"
    ),
    PatternRecognizer(
        "birth_date",
        _DIGIT,
        r"(?<!\d)(?:\d\d?[./-]\d\d?[./-]\d{4}|\d{4}-\d\d-\d\d)(?!\d)",
    ),
    PatternRecognizer(
        "birth_date",
        _DIGIT,
        rf"\b(?:{_DAY} (?:of |de )?{_MONTH}|(?=[A-Z]){_MONTH} {_DAY}),? (?:de )?\d{{4}}\b",
    ),
    PatternRecognizer(
        "address",
        _DIGIT,
        rf"\b(?:\d{{1,5}}[A-Za-z]?,? (?:(?:{_PROPER_NOUN} ){{1,3}}(?:{_STREET_SUFFIXES})|{_NAMED_STREET})"
        rf"|(?:\p{{Lu}}\p{{Ll}}{{2,30}}(?:{_STREET_COMPOUND_SUFFIXES})|{_NAMED_STREET},?) \d{{1,4}}[a-z]?){_TOWN}\b",
    ),
    PatternRecognizer(
        "secret",
        _DIGIT,
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)[\w+/-]{20,}+(?:\.[\w-]{10,}+)*+={0,2}",
    ),
    PatternRecognizer(
        "secret",
        "AKIA|AIza|[_-]",
        r"\b(?:AKIA|AIza|gh[opsu]_|[sr]k[_-]|xox[abp]-|glpat-)[\w-]{16,}+",
    ),
    PatternRecognizer("secret", "[=:]", r"""(?<=[=:] ?["']?)[^\s"',;=:&]{6,}+"""),
    PatternRecognizer("secret", "://", r"(?<=:)(?<=://[^\s:/@]{0,64}:)[^\s:/@]++(?=@)"),
    PatternRecognizer(
        "secret",
        _DIGIT,
        rf"(?<= )(?=[^\s\d]*+\d)(?<={_SECRET_CONTEXT} (?:is|was|ist|es) )\S{{5,}}[^\s.,;:)]",
    ),
    PatternRecognizer(
        "email",
        r"[@\])}>]| dot | DOT ",
        rf"(?iU)(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++(?!{_AT}[\w-]++{_DOT}\w)",
        lambda value: value.rlike(r"(?i)[@\])}>]| dot "),
    ),
    # Check for an uppercase letter first to skip the lookbehind at most positions.
    *(
        PatternRecognizer(
            "name",
            rf" (?=\p{{Lu}})(?<={prefix})",
            rf"(?=\p{{Lu}})(?<={prefix}){_PROPER_NOUN}(?:{_NAME_CONTINUATION}){quantifier}",
        )
        for prefix, quantifier in (
            (rf"\b(?:{_TITLES}) ", "{0,3}"),
            (_NAME_CONTEXT, "{1,3}"),
        )
    ),
)


def find_candidates(text: Column) -> Column:
    """Return all candidate spans as structs of ``kind``, ``start``, ``end``, ``is_certain`` and ``features``.

    Spans may overlap. Offsets are zero-based code point positions, and ``end`` is exclusive.
    """
    matches_by_prefilter = (
        when(
            text.rlike(prefilter),
            concat(*(_find_matches(text, recognizer) for recognizer in group)),
        ).otherwise(array())
        for prefilter, group in groupby(RECOGNIZERS, operator.attrgetter("needs"))
    )
    return transform(concat(*matches_by_prefilter), _build_candidate)


def _find_matches(text: Column, recognizer: PatternRecognizer) -> Column:
    """Find a recognizer's matches. Spark does not report offsets, so they are derived from match and gap lengths."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return struct(
                lit(RECOGNIZERS.index(recognizer)).alias("generator"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(2)).alias("after"),
                recognizer.check(values[i]).eqNullSafe(True).alias("passes_check"),
            )

        offset_deltas = transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return transform(let(offset_deltas, running_totals), build_match)

    def locate_if_matched(values: Column) -> Column:
        matches = let(
            split(text, recognizer.pattern), lambda gaps: locate_matches(values, gaps)
        )
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), locate_if_matched)


def running_totals(
    numbers: Column, add: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the cumulative sum or maximum, depending on ``add``, of an array of counts.

    Appending to an array copies it, so only the per-block totals are built by appending.
    """

    def aggregate_block(block: Column, length: Column | int, initial: Column) -> Column:
        return aggregate(
            F.slice(numbers, block * _SUM_BLOCK + 1, length),
            initial,
            lambda acc, x: add(acc, x),
        )

    def aggregate_prefix(i: Column, block_offsets: Column) -> Column:
        block = (i / _SUM_BLOCK).cast("int")
        return aggregate_block(block, i % _SUM_BLOCK + 1, block_offsets[block])

    block_offsets = aggregate(
        sequence(lit(0), (size(numbers) / _SUM_BLOCK).cast("int")),
        array(lit(0)),
        lambda offsets, block: array_append(
            offsets, aggregate_block(block, _SUM_BLOCK, offsets[block])
        ),
    )
    return let(
        block_offsets,
        lambda offsets: transform(numbers, lambda _, i: aggregate_prefix(i, offsets)),
    )


def _keyword_distance(context: Column, keywords: tuple[str, ...]) -> Column:
    """Return the character distance from the last keyword to the span, or twice the context window if none is found."""
    suffix = regexp_extract(
        concat(context, lit(" ")),
        rf"(?isu)^.*(?<!\p{{L}})(?:{'|'.join(keywords)})(\P{{L}}.*)",
        1,
    )
    return ifnull(nullifzero(F.length(suffix)), lit(2 * _CONTEXT_CHARS))


def _build_candidate(match: Column) -> Column:
    kind = lit([recognizer.kind for recognizer in RECOGNIZERS])[match.generator]
    certain = lit([recognizer.certain for recognizer in RECOGNIZERS])[match.generator]
    pii_keyword_distance = coalesce(
        *(
            when(kind == name, _keyword_distance(match.before, keywords))
            for name, keywords in CONTEXT_KEYWORDS.items()
        )
    )

    def build_features(distances: Column) -> Column:
        format_features = [
            *(match.generator == i for i in range(len(RECOGNIZERS))),
            match.passes_check,
            F.length(match.value),
            *(
                regexp_count(match.value, lit(pattern))
                for pattern in ("[0-9]", "[a-z]+", "[A-Z]+", "[ .:/-]")
            ),
        ]
        context_features = [
            distances[0],
            distances[1],
            distances[0] - distances[1],
            match.before.rlike(r"([\w$€£]|\d[.,:/-])\z")
            | match.after.rlike(r"^(\w|[.,:/-]\d)"),
        ]
        return array(
            *(
                feature.cast("double")
                for feature in [*format_features, *context_features]
            )
        )

    return struct(
        kind.alias("kind"),
        (match.end - F.length(match.value)).alias("start"),
        match.end.alias("end"),
        (certain & match.passes_check).alias("is_certain"),
        let(
            array(
                pii_keyword_distance, _keyword_distance(match.before, NON_PII_KEYWORDS)
            ),
            build_features,
        ).alias("features"),
    )
