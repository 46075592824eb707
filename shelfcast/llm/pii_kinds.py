"""PII type definitions: candidate span patterns and the signals used by the labeling functions.

Patterns use Java regex syntax. Lookbehinds and possessive quantifiers keep matching linear and
prevent stack overflows on very long runs, without changing what the patterns match.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    conv,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from shelfcast.llm.expressions import total


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Common given names in English, French, German and Spanish.
GIVEN_NAMES = _any_of(
    "Alejandro Alexander Alice Amanda Ana Andrea Andreas Andrew Anna Anne Anthony Antonio Barbara "
    "Bob Brian Camille Carlos Carmen Carol Catherine Charles Christian Christopher Claire Claudia "
    "Daniel David Diego Elena Elizabeth Emily Emma Eric Francisco François Frank George Hannah "
    "Hans Helen Isabel Isabelle Jacques James Jane Javier Jean Jennifer Jessica John Jorge Jose "
    "Joseph José Juan Julia Jürgen Karen Karl Kevin Klaus Laura Linda Lisa Louis Lucas Lucía Luis "
    "Lukas Manuel Margaret Maria Marie Mark Martin Mary María Matthew Michael Michel Michelle "
    "Miguel Monika Nancy Nathalie Nicolas Olivia Pablo Patricia Paul Pedro Peter Petra Philippe "
    "Pierre Richard Robert Sabine Sandra Sarah Sofia Sophie Stefan Steven Susan Thomas Ursula "
    "William Wolfgang"
)
# Honorifics and salutations that precede a name.
TITLES = _any_of(
    "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora Dear"
)
# Capitalised words that can start a sentence just before a name.
LEADING_WORDS = _any_of(
    "Ask By Call Contact Email From Hello Hi Meet Name Please Thanks The To With"
)
# Words that mark a capitalised phrase as an organisation, a location or the title of a work.
NON_PERSON_WORDS = _any_of(
    "Airport Avenue Bank Church City College Commons Company Foundation Hospital Hotel Inc "
    "Institute Licence License Ltd Museum Park Public Road School Street University Version"
)
STREET_TYPES = _any_of(
    "Street St Avenue Ave Road Rd Boulevard Blvd Lane Ln Drive Court Ct Way"
)
MAIL_PROVIDERS = _any_of(
    "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo"
)
# Access key prefixes used by popular services.
KEY_PREFIXES = _any_of("AKIA AIza gh[opsu]_ glpat- sk- sk_live_ xox[abp]-")
# Context words indicating that the following number or code is not PII.
IMPERSONAL_CUES = _any_of(
    "build chapter checksum commit doi ean hash invoice isbn md5 order ref release section serial "
    "sha1 sha256 sku timestamp tracking version"
)


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]", "")


def is_ip_address(span: Column) -> Column:
    return span.rlike(r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}\z")


def is_card_number(span: Column) -> Column:
    """Check that the span has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_value(char: Column, index: Column) -> Column:
        value = (F.ascii(char) - ord("0")) * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    luhn_sum = total(transform(split(reverse(_extract_digits(span)), ""), luhn_value))
    return length(_extract_digits(span)).between(13, 19) & (luhn_sum % 10 == 0)


def is_phone_number(span: Column) -> Column:
    return length(_extract_digits(span)).between(9, 15)


def is_iban(span: Column) -> Column:
    """Validate the IBAN checksum: with the first four characters moved to the end, mod 97 is 1."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rearranged = regexp_replace(replace(span, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rearranged, ""), lit(0), update_remainder) == 1


@dataclass(frozen=True)
class PiiKind:
    """Detection patterns and validators for one PII type.

    ``trace`` is a cheap prefilter: a text that does not match it has no span of this type.

    ``strict`` matches that pass ``valid`` are always treated as PII. The model classifies the
    remaining ``strict`` matches and all ``loose`` matches. The other fields feed the labeling
    functions: the expected format of a full span (``layout``), its ``checksum``, gazetteers of
    PII (``listed``) and non-PII (``excluded``) values, and preceding context words (``cues``).
    """

    name: str
    trace: str
    cues: str
    strict: str | None = None
    loose: str | None = None
    valid: Callable[[Column], Column] | None = None
    layout: str | None = None
    checksum: Callable[[Column], Column] | None = None
    listed: str | None = None
    excluded: str | None = None


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_OBFUSCATED_AT = r" ?[\[(](?:at|AT)[\])] ?"
_OBFUSCATED_DOT = r"(?:\.| ?[\[(](?:dot|DOT)[\])] ?)"
_CARD_GROUPS = r"(?:[0-9]{4}[ -]?){3}[0-9]{4}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}"
_PHONE_GROUPS = (
    r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
)
_CAPITALISED = r"\p{Lu}\p{Ll}++(?:[-']?\p{Lu}\p{Ll}++)?"

PII_KINDS = (
    PiiKind(
        "email",
        trace=r"[@\[(]",
        cues=_any_of("contact correo courriel e-?mail mailto write"),
        strict=rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        loose=rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_OBFUSCATED_AT}[\w-]++(?:{_OBFUSCATED_DOT}[\w-]++)++",
        layout=rf".*{_OBFUSCATED_DOT}[A-Za-z]{{2,}}",
        listed=rf"(?:@|{_OBFUSCATED_AT}){MAIL_PROVIDERS}",
    ),
    PiiKind(
        "ip",
        trace="[0-9]",
        cues=_any_of("address adresse client host ip ipv4 ipv6 login server"),
        strict=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        loose=r"(?<![\w:])[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        valid=is_ip_address,
        layout=r"(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\b\.?){4}|(?:\w+:){7}\w+|[\w:]+::[\w:]+",
        excluded=r"^(?:0|127)\.",
    ),
    PiiKind(
        "card",
        trace="[0-9]",
        cues=_any_of(
            "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
        ),
        strict=r"[0-9](?:[ -]?[0-9]){12,}+",
        loose=rf"(?<![\w.+-])(?:{_CARD_GROUPS})(?!\w)",
        valid=is_card_number,
        layout=_CARD_GROUPS,
        checksum=is_card_number,
        listed="^(?:2[2-7]|3[47]|4|5[1-5]|6011|65)(?=(?:[ -]?[0-9]){12,15}$)",
        excluded=r"^([0-9])(?:[ -]?\1)++$",
    ),
    PiiKind(
        "phone",
        trace="[0-9]",
        cues=_any_of(
            "call cell fax mobile móvil phone t[eé]l telefon t[eé]l[eé]phone teléfono"
        ),
        strict=r"\+[0-9][ ().0-9-]+[0-9]",
        loose=(
            rf"(?<![\w+.-])(?:{_PHONE_GROUPS}"
            r"|(?<![0-9)] )(?:0[0-9]{1,4}(?:[ /.-][0-9]{2,8}){1,4}"
            r"|[0-9]{3} ?[0-9]{3} ?[0-9]{4}))(?!\w)"
        ),
        valid=is_phone_number,
        layout=rf"{_PHONE_GROUPS}|\+(?:[ ().-]{{0,2}}[0-9]){{9,15}}|0[1-9](?:[ .][0-9]{{2}}){{4}}",
        listed=r"^\+(?:1|33|34|44|49)",
    ),
    PiiKind(
        "ssn",
        trace="[0-9]",
        cues=_any_of(r"ssn social\ssecurity"),
        loose=r"(?<![\w+-])[0-9]{3}(-?)[0-9]{2}\1[0-9]{4}(?![\w-])",
        layout=r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    ),
    PiiKind(
        "iban",
        trace="[0-9]",
        cues=_any_of("account bank compte cuenta iban konto"),
        loose=r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
        checksum=is_iban,
        listed="^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
    ),
    PiiKind(
        "secret",
        trace="[0-9]",
        cues=_any_of("api_?key bearer key passwd password passwort secret token"),
        loose=r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+(?![\w.+-]*+@)",
        layout=r"(?=.*[a-z])(?=.*[A-Z])(?:[A-Za-z_]*+[0-9]++){4}\w*+",
        listed=f"^{KEY_PREFIXES}",
    ),
    PiiKind(
        "address",
        trace="[0-9]",
        cues=_any_of(
            "address adresse deliver dirección lives living resides ship wohnt"
        ),
        loose=(
            rf"(?<![\w.,])[0-9]{{1,5}}(?: {_CAPITALISED}){{1,3}} {STREET_TYPES}\b"
            r"|\p{Lu}\p{Ll}{2,24}(?:straße|strasse|weg|platz) [0-9]{1,4}\b"
        ),
        listed=rf"{STREET_TYPES}$|stra(?:ß|ss)e ",
    ),
    PiiKind(
        "name",
        trace=r"\p{Lu}\p{Ll}++ \p{Lu}",
        cues=f"{TITLES}|{_any_of('author contact name nom nombre patient regards signed')}",
        loose=(
            rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?!(?:{TITLES}|{LEADING_WORDS})\b)"
            rf"{_CAPITALISED}(?: {_CAPITALISED}){{1,2}}"
        ),
        listed=rf"(?:^| ){GIVEN_NAMES}[ -]",
        excluded=rf"\b{NON_PERSON_WORDS}\b|(?:^| )(\S+) \1(?: |$)",
    ),
)
