"""PII formats: detection patterns, validation and format-preserving pseudonymisation.

Each format's function takes a match and a ``KeyedCycle`` and returns the pseudonym, or None if
validation fails. A pseudonym is a valid value of the same format, and the inverse permutation
restores the original.
"""

import math
import re
import string
import unicodedata
from bisect import bisect_left
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import cache
from itertools import pairwise
from typing import NamedTuple

from gameshelf.llm.feistel import KeyedCycle

MONTHS = (
    "January February March April May June July August September October November December"
).split()

# Valid IPv4 octet values, keyed by number of digits.
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Maximum number of characters permuted as one integer; the cost is quadratic in the length.
_MAX_BLOCK_LENGTH = 999


class PiiFormat(NamedTuple):
    kind: str
    pattern: re.Pattern
    pseudonym: Callable[[re.Match, KeyedCycle], str | None]


def luhn_check_digit(digits: str) -> str:
    """Return the Luhn check digit to append to ``digits``."""
    doubled = (
        sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(digits[::-1])
    )
    return str(-sum(doubled) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Return the two check digits of an IBAN."""
    number = "".join(
        str(int(char, 36)) for char in f"{account}{country}00" if char != " "
    )
    return f"{98 - int(number) % 97:02d}"


def _permute_mixed_radix(
    values: Sequence, alphabets: Sequence[Sequence], cycle: KeyedCycle, tweak: str
) -> list:
    """Permute ``values`` as the digits of one mixed-radix number, with an alphabet per position."""
    number, domain_size = 0, 1
    for value, alphabet in zip(values, alphabets):
        number = number * len(alphabet) + alphabet.index(value)
        domain_size = domain_size * len(alphabet)
    number = cycle.step(number, domain_size, tweak)
    permuted = []
    for alphabet in reversed(alphabets):
        number, index = divmod(number, len(alphabet))
        permuted.append(alphabet[index])
    return permuted[::-1]


def _digit_alphabet(sign: str) -> str:
    return string.digits if sign in string.digits else sign


def _hex_alphabet(sign: str) -> str:
    return next(
        (chars for chars in (string.digits, "abcdef", "ABCDEF") if sign in chars), sign
    )


@cache
def _alphanumeric_alphabet(sign: str) -> str:
    """Return the letters, marks or numerals of the same class in ``sign``'s 128-code-point block.

    Uppercase alphabets are derived from lowercase ones, so values that differ only in case get
    matching pseudonyms.
    """

    def classify(char: str) -> tuple[str, bool]:
        swapped = char.swapcase()
        has_case_pair = len(swapped) == 1 and swapped != char == swapped.swapcase()
        return unicodedata.category(char), has_case_pair

    if classify(sign)[0][0] not in "LMN":
        return sign
    if classify(sign) == ("Lu", True):
        return _alphanumeric_alphabet(sign.lower()).upper()
    block_start = ord(sign) // 128 * 128
    return "".join(
        c
        for c in map(chr, range(block_start, block_start + 128))
        if classify(c) == classify(sign)
    )


def _permute_characters(
    text: str, get_alphabet: Callable[[str], str], cycle: KeyedCycle, tweak: str
) -> str:
    """Permute characters within their alphabets, preserving case and all other characters."""
    return "".join(
        _permute_mixed_radix(text, list(map(get_alphabet, text)), cycle, tweak)
    )


def _permute_in_blocks(
    text: str, permute_block: Callable[[str, str], str], tweak: str
) -> str:
    """Permute a long text in evenly sized blocks, so that none is short enough to guess."""
    num_blocks = math.ceil(len(text) / _MAX_BLOCK_LENGTH)
    bounds = pairwise(len(text) * n // num_blocks for n in range(num_blocks + 1))
    return "".join(
        permute_block(text[start:end], f"{tweak} {start}" if start else tweak)
        for start, end in bounds
    )


def _replace_groups(match: re.Match, **replacements: str) -> str:
    """Return the matched text with the given named groups replaced."""
    text = match[0]
    for name in sorted(replacements, key=match.start, reverse=True):
        start, end = (position - match.start() for position in match.span(name))
        text = text[:start] + replacements[name] + text[end:]
    return text


def _pseudonymise_email(match: re.Match, cycle: KeyedCycle) -> str:
    """Permute user and domain separately, so an organisation's addresses still share a domain."""

    def permute_block(block: str, tweak: str) -> str:
        return _permute_characters(block, _alphanumeric_alphabet, cycle, tweak)

    parts = {
        part: _permute_in_blocks(match[part], permute_block, part)
        for part in ("user", "domain")
    }
    return _replace_groups(match, **parts)


def _pseudonymise_secret(match: re.Match, cycle: KeyedCycle) -> str:
    value = _permute_in_blocks(
        match["value"],
        lambda b, tweak: _pseudonymise_secret_block(b, cycle, tweak),
        "secret",
    )
    return _replace_groups(match, value=value)


def _pseudonymise_secret_block(block: str, cycle: KeyedCycle, tweak: str) -> str:
    def is_hex(text: str) -> bool:
        return not text.strip(string.hexdigits + "-")

    if is_hex(block):
        return _permute_characters(block, _hex_alphabet, cycle, tweak)
    while is_hex(
        block := _permute_characters(block, _alphanumeric_alphabet, cycle, tweak)
    ):
        pass
    return block


def _pseudonymise_card(match: re.Match, cycle: KeyedCycle) -> str | None:
    """Permute a card number, keeping the first (network) digit and recomputing the check digit."""
    digits = re.sub(r"\D", "", match[0])
    if luhn_check_digit(digits[:-1]) != digits[-1] or (
        len(digits) != 16 and digits[0] not in "23456"
    ):
        return None
    text = match[0][0] + _permute_characters(
        match[0][1:-1], _digit_alphabet, cycle, f"card {digits[0]}"
    )
    return text + luhn_check_digit(re.sub(r"\D", "", text))


def _pseudonymise_iban(match: re.Match, cycle: KeyedCycle) -> str | None:
    country = match["country"].upper()
    digit_count = sum(map(str.isdigit, match["account"]))
    if (
        digit_count < 8
        or iban_check_digits(country, match["account"]) != match["check"]
    ):
        return None
    account = _permute_characters(
        match["account"], _alphanumeric_alphabet, cycle, f"iban {country}"
    )
    return _replace_groups(
        match, check=iban_check_digits(country, account), account=account
    )


def _pseudonymise_ssn(match: re.Match, cycle: KeyedCycle) -> str | None:
    def is_valid_ssn(text: str) -> bool:
        area, group, serial = map(int, text.split("-"))
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    if not is_valid_ssn(text := match[0]):
        return None
    while not is_valid_ssn(
        text := _permute_characters(text, _digit_alphabet, cycle, "ssn")
    ):
        pass
    return text


def _pseudonymise_phone(match: re.Match, cycle: KeyedCycle) -> str:
    """Permute only the national number, so it maps the same way with or without a country code."""
    return _replace_groups(
        match,
        number=_permute_characters(match["number"], _digit_alphabet, cycle, "phone"),
    )


def _pseudonymise_ipv4(match: re.Match, cycle: KeyedCycle) -> str | None:
    parts = match[0].split(".")
    octets = [int(part) for part in parts]
    valid_ranges = [_OCTETS_BY_LENGTH[len(part)] for part in parts]
    if not all(
        octet in valid_range for octet, valid_range in zip(octets, valid_ranges)
    ):
        return None
    return ".".join(map(str, _permute_mixed_radix(octets, valid_ranges, cycle, "ipv4")))


def _pseudonymise_ipv6(match: re.Match, cycle: KeyedCycle) -> str | None:
    """Permute an address without adding or removing leading zeros, however it is abbreviated."""
    text, alphabets = match[0], []
    if len(re.findall(f"{_HEX}+|::", text)) > 8 or len(text.replace(":", "")) < 5:
        return None
    for position, char in enumerate(text):
        is_leading = not text[:position].rpartition(":")[2].strip("0")
        alphabets.append(
            char
            if is_leading and char == "0"
            else _hex_alphabet(char).lstrip("0" * is_leading)
        )
    return "".join(_permute_mixed_radix(text, alphabets, cycle, "ipv6"))


def _pseudonymise_hex_address(match: re.Match, cycle: KeyedCycle) -> str:
    return _permute_characters(match[0], _hex_alphabet, cycle, "address")


def _pseudonymise_date(match: re.Match, cycle: KeyedCycle) -> str | None:
    """Map a date to another in the same decade, consistently across date formats."""
    year = match["year"]
    month = match["month"]
    day = match["day"]
    try:
        original = date(
            int(year),
            MONTHS.index(month) + 1 if month in MONTHS else int(month),
            int(day),
        )
    except ValueError:
        return None
    permuted = _permute_day(original, cycle)
    if month in MONTHS:
        month = MONTHS[permuted.month - 1]
        day = str(permuted.day)
    else:
        month = f"{permuted.month:0{len(month)}}"
        day = f"{permuted.day:0{len(day)}}"
    return _replace_groups(match, year=str(permuted.year), month=month, day=day)


def _permute_day(day: date, cycle: KeyedCycle) -> date:
    """Permute a date within its decade.

    Dates like 03/04 are ambiguous, so swapping day and month also swaps them in the pseudonym.
    """
    if day.day < day.month:
        swapped = _permute_day(date(day.year, day.day, day.month), cycle)
        return date(swapped.year, swapped.day, swapped.month)
    decade = day.year // 10 * 10
    days = _days_of_kind(decade, _classify_day(day))
    return days[cycle.step(bisect_left(days, day), len(days), f"date {decade}")]


def _classify_day(day: date) -> tuple[bool, bool, bool]:
    return day.day > 12, day.day > day.month, day.day == day.month


@cache
def _days_of_kind(decade: int, kind: tuple[bool, bool, bool]) -> list[date]:
    days = (date(decade, 1, 1) + timedelta(offset) for offset in range(3_653))
    return [
        day for day in days if day.year < decade + 10 and _classify_day(day) == kind
    ]


def _compile_number_pattern(pattern: str) -> re.Pattern:
    """Compile a pattern that doesn't match inside a word or a longer number."""
    return re.compile(rf"(?<![0-9A-Za-z])(?:{pattern})(?![0-9A-Za-z])", re.ASCII)


def _compile_undotted_pattern(pattern: str) -> re.Pattern:
    """Compile a number pattern that also doesn't match inside a decimal or longer dotted number."""
    return _compile_number_pattern(rf"(?<!\d\.)(?:{pattern})(?!\.\d)")


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME = f"(?P<month>{'|'.join(MONTHS)})"
_HEX = "[0-9A-Fa-f]"
_IPV6_GROUP = f"{_HEX}{{1,4}}"
# Accents and vowel signs, which many scripts encode as separate code points.
_COMBINING_MARKS = "".join(
    c for c in map(chr, range(0x10000)) if unicodedata.category(c)[0] == "M"
)
_SECRET_NAME = (
    r"""(?i:passw(?:or)?d|secret|token|(?:api|access|secret)[_-]?key)["']? ?"""
)
# Lists 7 and the two-digit country codes. All others except 1 have three digits.
_COUNTRY_CODE = (
    r"(?>7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d?)"
)
_PHONE_DIGIT = r"(?:\)?[ .-]?\(?\d)"

# When matches overlap, the format listed first takes precedence.
PII_FORMATS = (
    PiiFormat(
        "secret",
        re.compile(r"\b(?:AKIA|ASIA)(?P<value>[0-9A-Z]{16})\b"),
        _pseudonymise_secret,
    ),
    PiiFormat(
        "secret",
        re.compile(r"\b(?:gh[pousr]_|xox[abp]-)(?P<value>[\w-]{20,})"),
        _pseudonymise_secret,
    ),
    PiiFormat(
        "secret",
        re.compile(r"(?<![\w-])eyJ(?P<value>[\w-]{8,}+(?:\.+[\w-]+)+)"),
        _pseudonymise_secret,
    ),
    PiiFormat(
        "secret",
        re.compile(r"\bBearer (?P<value>[\w.~+/-]{19,}\w)"),
        _pseudonymise_secret,
    ),
    PiiFormat(
        "secret",
        re.compile(
            rf"""{_SECRET_NAME}[=:] ?(["'])(?P<value>(?:\\.|(?!\1).){{4,}}+)(?=\1)"""
        ),
        _pseudonymise_secret,
    ),
    # A plain word after a colon is treated as prose, not a secret.
    PiiFormat(
        "secret",
        re.compile(
            rf"{_SECRET_NAME}(?:= ?|: ?(?![^\W\d]*+\W*?(?:\s|$)))(?P<value>\S{{5,}}\w)"
        ),
        _pseudonymise_secret,
    ),
    PiiFormat(
        "email",
        re.compile(
            rf"(?<![\w{_COMBINING_MARKS}.%+-])(?P<user>[\w{_COMBINING_MARKS}.%+-]++(?:'[\w{_COMBINING_MARKS}.%+-]++)?)"
            rf"@(?P<domain>(?:[\w{_COMBINING_MARKS}-]++\.)+)[^\W\d_]{{2,24}}"
        ),
        _pseudonymise_email,
    ),
    PiiFormat(
        "iban",
        _compile_number_pattern(
            r"(?i:(?P<country>[A-Z]{2})(?P<check>\d\d)"
            r"(?P<account>[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{1,3})?))"
        ),
        _pseudonymise_iban,
    ),
    # Avoid matching one date's year with the next date's month and day: 02/29/1984/03/01/1984.
    PiiFormat(
        "date",
        re.compile(
            rf"(?<![^\W_]){_YEAR}([-/]){_MONTH}\2{_DAY}(?!\d|\2(?:19|20)\d\d(?!\2?\d))",
            re.ASCII,
        ),
        _pseudonymise_date,
    ),
    PiiFormat(
        "date",
        _compile_undotted_pattern(rf"{_DAY}\.{_MONTH}\.{_YEAR}"),
        _pseudonymise_date,
    ),
    PiiFormat(
        "date",
        _compile_number_pattern(rf"{_MONTH}([/-]){_DAY}\2{_YEAR}"),
        _pseudonymise_date,
    ),
    PiiFormat(
        "date",
        _compile_number_pattern(rf"{_DAY}([/-]){_MONTH}\2{_YEAR}"),
        _pseudonymise_date,
    ),
    PiiFormat(
        "date",
        _compile_number_pattern(rf"{_DAY} {_MONTH_NAME} {_YEAR}"),
        _pseudonymise_date,
    ),
    PiiFormat(
        "date",
        _compile_number_pattern(rf"{_MONTH_NAME} {_DAY}, {_YEAR}"),
        _pseudonymise_date,
    ),
    PiiFormat(
        "ip", _compile_undotted_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymise_ipv4
    ),
    PiiFormat(
        "ip",
        _compile_number_pattern(
            rf"{_IPV6_GROUP}(?::{_IPV6_GROUP}){{7}}|(?:{_IPV6_GROUP}:){{1,7}}(?:(?::{_IPV6_GROUP}){{1,6}}|:)"
        ),
        _pseudonymise_ipv6,
    ),
    PiiFormat(
        "mac",
        _compile_number_pattern(rf"{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}"),
        _pseudonymise_hex_address,
    ),
    PiiFormat(
        "card", _compile_undotted_pattern(r"(?<!\+)\d{13,19}"), _pseudonymise_card
    ),
    PiiFormat(
        "card",
        _compile_number_pattern(r"\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})"),
        _pseudonymise_card,
    ),
    PiiFormat("ssn", _compile_number_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymise_ssn),
    PiiFormat(
        "phone",
        _compile_number_pattern(
            rf"\+{_COUNTRY_CODE}(?P<number>\d{{6,13}}|{_PHONE_DIGIT}{{6,13}})"
        ),
        _pseudonymise_phone,
    ),
    PiiFormat(
        "phone",
        _compile_number_pattern(rf"\+1(?P<number>{_PHONE_DIGIT}{{10}})"),
        _pseudonymise_phone,
    ),
    PiiFormat(
        "phone",
        _compile_number_pattern(
            r"(?:1[ .-]?)?(?P<number>(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})"
        ),
        _pseudonymise_phone,
    ),
    PiiFormat(
        "phone",
        _compile_number_pattern(rf"\+1(?P<number>{_PHONE_DIGIT}{{7,13}})"),
        _pseudonymise_phone,
    ),
)

# Every supported PII value contains a match for this pattern, so other lines can be skipped.
PII_PREFILTER_PATTERN = (
    rf"[0-9@]|:[A-Fa-f]*:|AKIA|ASIA|gh[pousr]_|xox[abp]-|eyJ|Bearer |{_SECRET_NAME}[=:]"
)
