"""PII formats, with rules for detection, validation and format-preserving pseudonymization.

Each rule takes a regex match and returns its pseudonym, or None if the match fails validation. Separators are
ignored, so ``(415) 555-0100`` and ``415.555.0100`` map to the same digits.
"""

import re
from collections.abc import Callable, Iterable
from datetime import date
from string import ascii_lowercase, digits
from typing import NamedTuple

from tickloom.llm.feistel import FeistelCipher

# Country codes by IBAN length.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE",
    23: "AE IL",
    24: "CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}
# Card number prefixes and lengths issued by the card networks.
_ISSUED_CARD = re.compile(
    r"2[2-7]\d{14}|3[0689]\d{12}|3[47]\d{13}|35\d{14}|4\d{12}(\d{3}){0,2}|5\d{15}|6\d{15,18}"
)
_MONTHS = "January February March April May June July August September October November December".split()
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_OCTETS_BY_DIGITS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

_ALPHANUMERIC = re.compile(r"[0-9A-Za-z]")


class IdentifierFormat(NamedTuple):
    """The regex and pseudonymization rule for one format of an identifier kind."""

    kind: str
    pattern: re.Pattern
    pseudonym: Callable[[re.Match, FeistelCipher], str | None]


def _extract_alphanumeric(text: str) -> str:
    return "".join(_ALPHANUMERIC.findall(text))


def _apply_layout(layout: str, characters: Iterable[str]) -> str:
    """Replace the letters and digits in ``layout`` with ``characters``, preserving separators and case."""
    replacements = iter(characters)
    return _ALPHANUMERIC.sub(
        lambda m: next(replacements).upper() if m[0].isupper() else next(replacements),
        layout,
    )


def _permute_characters(characters: str, cipher: FeistelCipher, tweak: str) -> str:
    """Encrypt an alphanumeric string, mapping digits to digits and letters to lowercase letters."""
    alphabets = [
        digits if character.isdigit() else ascii_lowercase for character in characters
    ]
    return "".join(cipher.permute_fields(characters.lower(), alphabets, tweak))


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _pseudonymize_card(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a card number, preserving the two-digit network prefix and recomputing the Luhn check digit."""
    number = _extract_alphanumeric(match[0])
    if (
        not _ISSUED_CARD.fullmatch(number)
        or _luhn_check_digit(number[:-1]) != number[-1]
    ):
        return None
    payload = number[:2] + _permute_characters(
        number[2:-1], cipher, f"card {number[:2]}"
    )
    return _apply_layout(match[0], payload + _luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02d}"


def _pseudonymize_iban(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits."""
    iban = _extract_alphanumeric(match[0])
    country = iban[:2]
    check_digits = iban[2:4]
    account = iban[4:]
    if _iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_characters(account, cipher, f"iban {country}")
    return _apply_layout(
        match[0], country + _iban_check_digits(country, account) + account
    )


def _pseudonymize_ssn(match: re.Match, cipher: FeistelCipher) -> str | None:
    fields = [int(field) for field in match[0].split("-")]
    if not all(
        field in valid_values for field, valid_values in zip(fields, _SSN_FIELDS)
    ):
        return None
    return "{:03d}-{:02d}-{:04d}".format(
        *cipher.permute_fields(fields, _SSN_FIELDS, "ssn")
    )


def _pseudonymize_north_american_phone(
    match: re.Match, cipher: FeistelCipher
) -> str | None:
    """Pseudonymize a North American phone number.

    The area code and exchange must start with 2-9, unless a plus sign or parentheses mark it as a phone number.
    """
    all_digits = _extract_alphanumeric(match[0])
    prefix = all_digits[:-10]
    number = all_digits[-10:]
    area_alphabet, exchange_alphabet = (
        "01" if number[index] in "01" else "23456789" for index in (0, 3)
    )
    if "01" in (area_alphabet, exchange_alphabet) and not re.search(r"[+(]", match[0]):
        return None
    alphabets = [area_alphabet, digits, digits, exchange_alphabet, *[digits] * 6]
    return _apply_layout(
        match[0], [*prefix, *cipher.permute_fields(number, alphabets, "phone 1")]
    )


def _pseudonymize_international_phone(match: re.Match, cipher: FeistelCipher) -> str:
    """Pseudonymize a phone number, preserving the first two digits, which identify the country or region."""
    number = _extract_alphanumeric(match[0])
    return _apply_layout(
        match[0],
        number[:2] + _permute_characters(number[2:], cipher, f"phone {number[:2]}"),
    )


def _pseudonymize_ip_address(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = [int(octet) for octet in match[0].split(".")]
    octet_ranges = [_OCTETS_BY_DIGITS[len(octet)] for octet in match[0].split(".")]
    if not all(
        octet in valid_values for octet, valid_values in zip(octets, octet_ranges)
    ):
        return None
    return ".".join(map(str, cipher.permute_fields(octets, octet_ranges, "ip")))


def _pseudonymize_email(match: re.Match, cipher: FeistelCipher) -> str:
    """Pseudonymize the local part of an email address, preserving the domain."""
    local_part, domain = match[0].split("@")
    characters = _permute_characters(
        _extract_alphanumeric(local_part), cipher, f"email {domain.lower()}"
    )
    return f"{_apply_layout(local_part, characters)}@{domain}"


def _pseudonymize_date(
    match: re.Match, cipher: FeistelCipher, least_day: int = 1
) -> str | None:
    """Map a date to another in the years 1900-2099, preserving field widths where the new values fit."""
    month = match["month"]
    month_number = (
        int(month)
        if month.isdigit()
        else [month_name[:3] for month_name in _MONTHS].index(month[:3]) + 1
    )
    try:
        date_value = date(int(match["year"]), month_number, int(match["day"]))
    except ValueError:
        return None
    while True:
        date_value = date.fromordinal(
            *cipher.permute_fields([date_value.toordinal()], [_DATE_ORDINALS], "date")
        )
        if date_value.day >= least_day:
            break
    month_name = _MONTHS[date_value.month - 1][: None if month in _MONTHS else 3]
    fields = {
        "year": str(date_value.year),
        "month": (
            str(date_value.month).zfill(len(month)) if month.isdigit() else month_name
        ),
        "day": str(date_value.day).zfill(len(match["day"])),
    }
    replacements = (fields[field] for field in sorted(fields, key=match.start))
    return re.sub(r"\w+", lambda _: next(replacements), match[0])


def _pseudonymize_day_first_date(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a DD/MM/YYYY date, keeping the day above 12 so the result cannot be read as month-first."""
    return _pseudonymize_date(match, cipher, least_day=13)


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    """Compile ``pattern`` so that it does not match inside a longer word or a dotted number.

    A trailing time is allowed, as in ``2020-01-02T03:04``.
    """
    return re.compile(
        rf"(?<![0-9A-Za-z])(?<!\d\.)(?:{pattern})(?:(?![0-9A-Za-z]|\.\d)|(?=T\d\d:))",
        re.ASCII,
    )


_IBAN_PATTERN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[0-9A-Z]){{{length - 4}}}"
    for length, countries in _IBAN_LENGTHS.items()
)
_YEAR = r"(?P<year>(?:19|20)\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_MONTH_NAME = "(?P<month>" + "|".join([*_MONTHS, *(name[:3] for name in _MONTHS)]) + ")"
_DAY = r"(?P<day>\d\d?)"

# Formats that match at the same position are tried in the order listed.
FORMATS = (
    IdentifierFormat(
        "email",
        _compile_with_boundaries(
            r"[0-9A-Za-z][\w.%+-]{0,63}@(?:[0-9A-Za-z-]{1,63}\.){1,8}[A-Za-z]{2,24}"
        ),
        _pseudonymize_email,
    ),
    IdentifierFormat(
        "iban", _compile_with_boundaries(_IBAN_PATTERN), _pseudonymize_iban
    ),
    IdentifierFormat(
        "card",
        _compile_with_boundaries(
            r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
        ),
        _pseudonymize_card,
    ),
    IdentifierFormat(
        "ssn", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn
    ),
    IdentifierFormat(
        "phone",
        _compile_with_boundaries(
            r"\+1 ?\d{10}|(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        ),
        _pseudonymize_north_american_phone,
    ),
    IdentifierFormat(
        "phone",
        _compile_with_boundaries(r"\+[2-9](?:(?:[ -]| ?\(|\) ?)?\d){7,14}"),
        _pseudonymize_international_phone,
    ),
    IdentifierFormat(
        "ip",
        _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _pseudonymize_ip_address,
    ),
    IdentifierFormat(
        "date",
        _compile_with_boundaries(rf"{_YEAR}[-/]{_MONTH}[-/]{_DAY}"),
        _pseudonymize_date,
    ),
    IdentifierFormat(
        "date",
        _compile_with_boundaries(rf"{_DAY}\.{_MONTH}\.{_YEAR}"),
        _pseudonymize_date,
    ),
    IdentifierFormat(
        "date",
        _compile_with_boundaries(rf"{_MONTH}[-/]{_DAY}[-/]{_YEAR}"),
        _pseudonymize_date,
    ),
    IdentifierFormat(
        "date",
        _compile_with_boundaries(rf"(?P<day>1[3-9]|[23]\d)[-/]{_MONTH}[-/]{_YEAR}"),
        _pseudonymize_day_first_date,
    ),
    IdentifierFormat(
        "date",
        _compile_with_boundaries(rf"{_DAY} {_MONTH_NAME},? {_YEAR}"),
        _pseudonymize_date,
    ),
    IdentifierFormat(
        "date",
        _compile_with_boundaries(rf"{_MONTH_NAME}\.? {_DAY},? {_YEAR}"),
        _pseudonymize_date,
    ),
)
KINDS = tuple(dict.fromkeys(entry.kind for entry in FORMATS))
