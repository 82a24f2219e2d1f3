"""Personal data entity types, with their patterns, validators and context keywords.

All patterns run in linear time and without recursion, so no input can stall or crash a task.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    adam alice ana andrea andrew anna anne anthony antonio barbara bob brian camille carlos carmen
    charles christopher claire daniel david elena elizabeth emily emma francisco george hannah hans
    helen isabel jacques james jane javier jean jennifer jessica john jorge josé joseph juan julia
    jürgen karen kevin klaus laura linda lisa louis lucas lucía luis lukas manuel margaret maria
    maría marie martin mary matthew michael michel miguel monika nancy nicolas oliver olivia pablo
    patricia paul pedro peter petra philippe pierre richard robert sabine sandra sarah sofia sophie
    stefan steven susan thomas ursula william wolfgang
""".split()
# Words that end a street name.
STREET_SUFFIXES = (
    "street st avenue ave road rd lane drive boulevard blvd court square way".split()
)
# Capitalized words indicating that a phrase is not a person's name or an address.
NAME_STOPWORDS = """
    the this that and of in on for with der die das und le la les de el los
    license public company corporation inc ltd university institute foundation chapter figure
    january february march july september october november december
""".split()
# Preceding words indicating that a value is a technical identifier or a placeholder.
NEGATIVE_CUES = """
    version release build isbn issn doi commit revision checksum hash sha1 sha256 md5 uuid
    order invoice serial sku figure table section example placeholder dummy
""".split()
POSSESSIVE_PRONOUNS = "my your his her our their mein meine mon ma mi".split()


class EntityType(NamedTuple):
    """Rules for matching and labeling candidate spans of one entity type."""

    name: str
    pattern: str
    # Space-separated keywords that typically precede a span of this type.
    cues: str
    # Format validator: true if valid, false if invalid, null if inconclusive.
    check: Callable[[Column], Column] | None = None
    # Pattern matching this type's gazetteer entries.
    known: str | None = None
    # The labeler, "cue" or "gazetteer", that votes against a span when it finds no match.
    needs: str | None = None


def build_keyword_pattern(words: list[str]) -> str:
    """Build a case-insensitive, whole-word regex that matches any of ``words``."""
    return rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]", "")


def _is_card_number(span: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(span)), ""), compute_luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return length(_extract_digits(span)).between(13, 19) & passes_luhn


def _is_ip(span: Column) -> Column:
    octet = "(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?)"
    return span.rlike(rf"^{octet}(?:\.{octet}){{3}}$")


def _is_iban(span: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(span, lit(" ")), "^(....)(.*)", "$2$1")
    return when(
        span.rlike("^[A-Z]"), aggregate(split(rotated, ""), lit(0), update_mod97) == 1
    )


def _is_random_token(span: Column) -> Column:
    # Plain hexadecimal is as likely to be a checksum as a key, so its format is inconclusive.
    transitions = regexp_count(span, lit("[0-9][A-Za-z]|[a-z][A-Z]"))
    return when(span.rlike("[^0-9a-f]"), transitions >= 4)


# Types decided by their validator alone. Each is matched separately, leftmost and non-overlapping.
# The lookbehinds only skip start positions that cannot match because an earlier one just failed.
BASE_ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="email mail contact write courriel correo",
        check=lambda span: lit(True),
        known=r"(?i)@(?:gmail|yahoo|outlook|hotmail|icloud|gmx|proton|mail)",
    ),
    EntityType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="ip address host client server login",
        check=_is_ip,
    ),
    EntityType(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        cues="card visa mastercard amex credit kreditkarte carte tarjeta",
        check=_is_card_number,
        known="^(?=.{13})(?:4|5[1-5]|3[47]|6011)",
    ),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cues="phone tel call mobile fax telefon téléphone teléfono",
        check=lambda span: length(_extract_digits(span)).between(9, 15),
        known=r"^\+(?:1|33|34|39|44|49|52|55|61|81|86|91)",
    ),
)

# Types decided by the classifier. They share one search; a span gets the first type that matches.
EXTENDED_ENTITY_TYPES = (
    EntityType(
        "national_id",
        "[0-9]{3}-[0-9]{2}-[0-9]{4}",
        cues="ssn social security taxpayer",
        check=lambda span: ~span.rlike("^(?:000|666|9)|-00-|-0000$"),
    ),
    EntityType(
        "local_phone",
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}",
        cues="phone tel call mobile cell fax reach",
        check=lambda span: _extract_digits(span).rlike("^[2-9]..[2-9]"),
    ),
    EntityType(
        "birth_date",
        "[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}",
        cues="born birth birthday dob geboren né née nacido nacida",
        needs="cue",
    ),
    EntityType(
        "account",
        "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?|[0-9]{8,19}",
        cues="account iban routing passport konto compte cuenta",
        check=_is_iban,
        known="^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
        needs="cue",
    ),
    EntityType(
        "address",
        r"[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        cues="address lives live living resides ship deliver",
        known=build_keyword_pattern(STREET_SUFFIXES),
        needs="gazetteer",
    ),
    EntityType(
        "secret",
        "(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+",
        cues="token key secret password passwd bearer credential apikey",
        check=_is_random_token,
        known="^(?:AKIA|AIza|gh[pos]_|glpat-|sk[-_]|xox[bp]-)",
    ),
    EntityType(
        "name",
        r"\p{Lu}\p{Ll}++ \p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll})",
        cues="mr mrs ms dr prof dear name named contact signed herr frau madame monsieur señora",
        known=f"^{build_keyword_pattern(GIVEN_NAMES)}",
        needs="gazetteer",
    ),
)

ENTITY_TYPES = BASE_ENTITY_TYPES + EXTENDED_ENTITY_TYPES
