"""PII types: the pattern and validation of each, and how its values map to an integer to be permuted.

Every `recode` function takes the matched text and a permutation, and returns a valid value in the same format, or
None if the text is not a valid value. Equal values get the same pseudonym regardless of punctuation.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Sequence
from datetime import date
from math import prod
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from footfall.llm.feistel import FeistelPermutation

_MONTHS = "January February March April May June July August September October November December".split()
_DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"

_DATE_PATTERNS = [
    r"(?P<year>[0-9]{4})[-/](?P<month>[0-9]{2})[-/](?P<day>[0-9]{2})",
    r"(?P<day>[0-9]{2})\.(?P<month>[0-9]{2})\.(?P<year>[0-9]{4})",
    r"(?P<month>[0-9]{2})/(?P<day>[0-9]{2})/(?P<year>[0-9]{4})",
    rf"(?P<month>{'|'.join(_MONTHS)}) (?P<day>[1-9][0-9]?), (?P<year>[0-9]{{4}})",
    rf"(?P<day>[1-9][0-9]?) (?P<month>{'|'.join(_MONTHS)}) (?P<year>[0-9]{{4}})",
]


class PiiType(NamedTuple):
    """A type of PII. `pattern` matches the value after the prefix `label`, which is left unchanged."""

    name: str
    pattern: str
    recode: Callable[[str, FeistelPermutation], str | None]
    label: str = ""


def _permute_mixed_radix(
    values: Sequence, alphabets: Sequence[Sequence], permute: FeistelPermutation
) -> list:
    """Encode `values` as a mixed-radix integer with one alphabet per position, permute it and decode the result."""
    number = 0
    for value, alphabet in zip(values, alphabets):
        number = number * len(alphabet) + alphabet.index(value)
    number = permute(number, prod(map(len, alphabets)))
    permuted = []
    for alphabet in reversed(alphabets):
        number, index = divmod(number, len(alphabet))
        permuted.append(alphabet[index])
    return permuted[::-1]


def _permute_characters(
    text: str, char_classes: Sequence[str], permute: FeistelPermutation
) -> str:
    """Permute the characters jointly, each within its character class. Characters in no class are unchanged."""
    chars = list(text)
    alphabets = {
        pos: alphabet
        for pos, char in enumerate(chars)
        for alphabet in char_classes
        if char in alphabet
    }
    for pos, char in zip(
        alphabets,
        _permute_mixed_radix(
            [chars[pos] for pos in alphabets], list(alphabets.values()), permute
        ),
    ):
        chars[pos] = char
    return "".join(chars)


def _permute_name(text: str, permute: FeistelPermutation) -> str:
    """Permute letters and digits case-insensitively, preserving the case at each position."""
    lowercased = "".join(char.lower() if ord(char) < 0x100 else char for char in text)
    permuted = _permute_characters(
        lowercased, [digits, ascii_lowercase, _ACCENTED], permute
    )
    return "".join(
        new.upper() if old != lowered else new
        for old, lowered, new in zip(text, lowercased, permuted)
    )


def _permute_email(text: str, permute: FeistelPermutation) -> str:
    """Permute the local part and the domain separately, so addresses that share a domain still share one."""
    local_part, domain = text.split("@")
    domain_name, _, tld = domain.rpartition(".")
    return f"{_permute_name(local_part, permute)}@{_permute_name(domain_name, permute)}.{tld}"


def _permute_secret(text: str, permute: FeistelPermutation) -> str:
    """Permute a secret, treating a-f and A-F as separate classes so that hexadecimal values stay hexadecimal."""
    letter_classes = [
        part
        for letters in (ascii_lowercase, ascii_uppercase)
        for part in (letters[:6], letters[6:])
    ]
    return _permute_characters(text, [digits, *letter_classes], permute)


def _luhn_remainder(text: str) -> int:
    reversed_digits = map(int, reversed(re.findall("[0-9]", text)))
    return (
        sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(reversed_digits)
        )
        % 10
    )


def _permute_card_number(text: str, permute: FeistelPermutation) -> str | None:
    """Permute a card number, preserving the first digit (the card network) and recomputing the Luhn check digit."""
    if _luhn_remainder(text):
        return None
    payload = text[0] + _permute_characters(text[1:-1], [digits], permute)
    return payload + str(-_luhn_remainder(payload + "0") % 10)


def _permute_iban(text: str, permute: FeistelPermutation) -> str | None:
    def compute_check_digits(account: str) -> str:
        number = "".join(
            str(int(char, 36)) for char in (account + text[:2]).replace(" ", "")
        )
        return f"{98 - int(number + '00') % 97:02d}"

    if compute_check_digits(text[4:]) != text[2:4]:
        return None
    account = _permute_characters(text[4:], [digits, ascii_uppercase], permute)
    return text[:2] + compute_check_digits(account) + account


def _permute_ssn(text: str, permute: FeistelPermutation) -> str | None:
    is_valid_ssn = re.compile(r"(?!000|666|9)...-(?!00)..-(?!0000)....").fullmatch
    if not is_valid_ssn(text):
        return None
    while True:
        text = _permute_characters(text, [digits], permute)
        if is_valid_ssn(text):
            return text


def _permute_phone(text: str, permute: FeistelPermutation) -> str:
    return _permute_characters(text, [digits], permute)


def _permute_ipv4(text: str, permute: FeistelPermutation) -> str | None:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = text.split(".")
    values = list(map(int, octets))
    alphabets = [_OCTETS[len(octet)] for octet in octets]
    if not all(value in alphabet for value, alphabet in zip(values, alphabets)):
        return None
    return ".".join(map(str, _permute_mixed_radix(values, alphabets, permute)))


def _permute_ipv6(text: str, permute: FeistelPermutation) -> str | None:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return None
    return _permute_secret(text, permute)


def _permute_date(text: str, permute: FeistelPermutation) -> str | None:
    """Permute a date within the years 1900 to 2099, preserving its format."""
    match = next(
        filter(None, (re.fullmatch(pattern, text) for pattern in _DATE_PATTERNS))
    )
    has_month_name = match["month"] in _MONTHS
    try:
        month = (
            _MONTHS.index(match["month"]) + 1 if has_month_name else int(match["month"])
        )
        [ordinal] = _permute_mixed_radix(
            [date(int(match["year"]), month, int(match["day"])).toordinal()],
            [_DAYS],
            permute,
        )
    except ValueError:
        return None
    new_date = date.fromordinal(ordinal)
    fields = {
        "year": str(new_date.year),
        "month": (
            _MONTHS[new_date.month - 1] if has_month_name else f"{new_date.month:02d}"
        ),
        "day": str(new_date.day) if has_month_name else f"{new_date.day:02d}",
    }
    for name in sorted(fields, key=match.start, reverse=True):
        text = text[: match.start(name)] + fields[name] + text[match.end(name) :]
    return text


PII_TYPES = (
    PiiType(
        "email",
        r"\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _permute_email,
    ),
    PiiType(
        "secret",
        r"(?=[A-Za-z_+/-]{0,255}[0-9])[A-Za-z0-9_+/-]{8,256}",
        _permute_secret,
        label=r"""(?i:password|passwd|secret|token|api[_-]?key|access[_-]?key)["']? ?[=:] ?["']?""",
    ),
    PiiType("secret", r"[A-Z0-9]{16}", _permute_secret, label="A[KS]IA"),
    PiiType(
        "secret",
        r"[A-Za-z0-9]{24,128}",
        _permute_secret,
        label="gh[opsu]_|sk_live_|sk-",
    ),
    PiiType(
        "phone",
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}",
        _permute_phone,
        label=r"\+1[ .-]?",
    ),
    PiiType(
        "phone", r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}", _permute_phone
    ),
    PiiType(
        "phone",
        r"(?:\)?[ .-]?\(?[0-9]){6,13}",
        _permute_phone,
        label=r"\+(?:7|[2-9][0-9])",
    ),
    PiiType(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)",
        _permute_iban,
    ),
    PiiType(
        "card",
        r"[2-6][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})",
        _permute_card_number,
    ),
    PiiType("social_security", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _permute_ssn),
    PiiType("ip", r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}", _permute_ipv4),
    PiiType("ip", r"[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7}", _permute_ipv6),
    PiiType("date", re.sub(r"\?P<\w+>", "?:", "|".join(_DATE_PATTERNS)), _permute_date),
)
