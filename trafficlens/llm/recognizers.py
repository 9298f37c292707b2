"""Built-in PII recognizers, each defined by a pattern, a validator and context words."""

import ipaddress
from collections.abc import Callable
from dataclasses import dataclass


@dataclass(frozen=True)
class Recognizer:
    """Rules for detecting, validating and scoring one type of PII.

    ``pattern`` matches candidate spans and ``confirm`` validates them. A valid span starts at
    ``score``, which is boosted if a ``context`` word appears nearby. ``clue`` is an RE2 prefilter
    that must match every text containing a span; other texts are skipped. Spans from a ``base``
    recognizer are always reported, regardless of score or overlap.
    """

    kind: str
    pattern: str
    clue: str
    score: float
    context: str
    confirm: Callable[[str], bool] = bool
    base: bool = False


def passes_luhn(number: str) -> bool:
    """Validate the Luhn checksum of a payment card number."""
    digits = [int(digit) for digit in reversed(_extract_digits(number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Validate the mod-97 checksum of an IBAN."""
    compact = account.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _is_card(number: str) -> bool:
    return 14 <= len(_extract_digits(number)) <= 19 and passes_luhn(number)


def _is_phone(number: str) -> bool:
    return 10 <= len(_extract_digits(number)) <= 15


def _is_ipv4(address: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(address: str) -> bool:
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return False
    return sum(map(bool, address.split(":"))) >= 3


def _is_ssn(number: str) -> bool:
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_dni(number: str) -> bool:
    return "TRWAGMYFPDXBNJZSQVHLCKE"[int(_extract_digits(number)) % 23] == number[-1]


def _is_nir(number: str) -> bool:
    digits = _extract_digits(number)
    return 97 - int(digits[:13]) % 97 == int(digits[13:])


# Country codes keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)

_EMAIL_CONTEXT_WORDS = "contact correo courriel email kontakt mail reach write"
_IP_CONTEXT_WORDS = "address adresse client dirección host ip ipv6 login server"
_CARD_CONTEXT_WORDS = (
    "amex card carte credit debit karte kreditkarte mastercard payment tarjeta visa"
)
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile móvil phone tel telefon telephone teléfono téléphone"
)

# Context words indicating that a number is not personal data.
NON_PII_CONTEXT_WORDS = frozenset(
    "build checksum invoice isbn item model order part release serial sku tracking version".split()
)

# Lookbehinds and possessive quantifiers keep matching linear on long runs of letters or digits.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
        score=0.85,
        context=_EMAIL_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        clue=r"\d\.\d+\.\d",
        score=0.6,
        context=_IP_CONTEXT_WORDS,
        confirm=_is_ipv4,
        base=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]++)++",
        clue=r"(?:\d[ -]?){14}",
        score=0.7,
        context=_CARD_CONTEXT_WORDS,
        confirm=_is_card,
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        clue=r"\+\d",
        score=0.65,
        context=_PHONE_CONTEXT_WORDS,
        confirm=_is_phone,
        base=True,
    ),
    Recognizer(
        "iban",
        rf"\b(?:{_IBAN_PATTERN})\b",
        clue=r"[A-Z]{2}\d\d",
        score=0.85,
        context="account bank compte cuenta iban konto transfer",
        confirm=passes_mod97,
    ),
    Recognizer(
        "embedded_card",
        r"\b(?:[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{13}|4[0-9]{12})\b",
        clue=r"(?:\d[ -]?){13}",
        score=0.55,
        context=_CARD_CONTEXT_WORDS,
        confirm=passes_luhn,
    ),
    Recognizer(
        "embedded_phone",
        r"(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}\b",
        clue=r"\(\d{3}\)",
        score=0.55,
        context=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w.+-])(?:[2-9][0-9]{2}([ .-]?)[0-9]{3}\1[0-9]{4}|0[1-9](?:[ ./-]?[0-9]){7,10})\b",
        clue=r"(?:\d[ ./-]?){9}",
        score=0.3,
        context=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "spelled_email",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        clue=r"[\[(][Aa][Tt][\])]",
        score=0.6,
        context=_EMAIL_CONTEXT_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        clue=r":[0-9A-Fa-f]{0,4}:",
        score=0.6,
        context=_IP_CONTEXT_WORDS,
        confirm=_is_ipv6,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        clue=r"\d-\d\d-\d",
        score=0.5,
        context="security social ssn taxpayer",
        confirm=_is_ssn,
    ),
    Recognizer(
        "dni",
        r"\b[0-9]{8}-?[A-Z]\b",
        clue=r"\d{8}-?[A-Z]",
        score=0.55,
        context="dni documento identidad nif",
        confirm=_is_dni,
    ),
    Recognizer(
        "nir",
        r"\b[12](?: ?[0-9]){14}\b",
        clue=r"(?:\d ?){15}",
        score=0.55,
        context="insee nir sécurité sociale",
        confirm=_is_nir,
    ),
    Recognizer(
        "birth_date",
        r"\b(?:(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]|(?:[0-3]?[0-9][./]){2}(?:19|20)[0-9]{2})\b",
        clue=r"\d[./-]\d\d?[./-]\d",
        score=0.2,
        context="birth birthday born dob geboren geburtsdatum nacimiento naissance né née",
    ),
)
