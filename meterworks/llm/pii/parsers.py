"""Parsers that expand an anchor match into a PII span and validate it.

Each parser takes the text, the anchor's start and end offsets, and ``floor``, the offset already
consumed for its PII kind. It returns the span's start (None if invalid) and the offset it read to.
Parsers examine each character a bounded number of times, so parsing runs in linear time.
"""

import re
from collections.abc import Callable
from contextlib import suppress
from ipaddress import AddressValueError, IPv6Address
from string import ascii_letters, digits
from typing import NamedTuple

ParseResult = tuple[int | None, int]
Parser = Callable[[str, int, int, int], ParseResult]

_LOCAL_PART_CHARS = frozenset(ascii_letters + digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE_NUMBER = re.compile(r"[ ().0-9-]+[0-9]")
_URL_CREDENTIALS = re.compile(r"[^\s/?#@:]*+:[^\s/?#@]++(?=@)")

# Card number formats: 16 digits, contiguous or in groups of four, or 15 digits as 4-6-5. With space
# separators, only the issuer's leading digit distinguishes a card number from a list of years.
_FORMATTED_CARD = re.compile(
    r"(?<![0-9]\.)(?:[0-9]{16}|[0-9]{4}(?:-[0-9]{4}){3}|[3-6][0-9]{3}(?: [0-9]{4}){3}"
    r"|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})(?![0-9])"
)
_DIGITS = re.compile(r"[0-9]++")
_PHONE_DIGITS = range(8, 16)
_MAX_PHONE_CHARS = 48
_OBFUSCATED_DOMAIN = re.compile(
    r"(?ai) ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++"
)

# Service-specific access key prefixes, mapped to the pattern for the rest of the key.
_ACCESS_KEY_FORMATS = {
    "AKIA": "[A-Z0-9]{16}",
    "AIza": "[A-Za-z0-9_-]{35}",
    "ghp_": "[A-Za-z0-9]{36}",
    "sk_live_": "[A-Za-z0-9]{24,99}",
    "xoxb-": "[A-Za-z0-9-]{24,99}",
}
_ACCESS_KEY = re.compile(
    rf"\b(?:{'|'.join(map(''.join, _ACCESS_KEY_FORMATS.items()))})(?![A-Za-z0-9])"
)

# Text allowed between a keyword and its value, as in "account no.: " or 'token = "'.
_LABEL = r"(?i:[ _]?(?:number|no\.?|nr\.?|id))?[ \t\"':=#.]{1,6}+"
# A secret must appear in an assignment, and either be quoted or contain a digit or symbol.
_SECRET_ASSIGNMENT = re.compile(
    r"""["']?[ \t]{0,4}+[:=][ \t]{0,4}+(?:["']|(?=[A-Za-z]*+[0-9_!#$%*+/@]))"""
    r"""(?P<value>[^\s"'<>&,;]{5,}[^\s"'<>&,;.])"""
)
_IBAN = re.compile(_LABEL + r"(?P<value>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
_ACCOUNT = re.compile(_LABEL + r"(?P<value>[0-9](?:[ -]?[0-9]){5,19}+)(?![0-9A-Za-z])")
_SSN = re.compile(
    _LABEL
    + r"(?P<value>(?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4})(?![0-9])"
)
_LOCAL_PHONE = re.compile(
    _LABEL + r"(?P<value>\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}+)(?![0-9])"
)
_STREET = re.compile(
    _LABEL + r"(?P<value>[0-9]{1,5}[A-Z]? (?:[A-Z][a-z]{1,20} ){1,4}"
    r"(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Way|Court|Place))\b"
)
_HEX_GROUPS = re.compile(r":? (?P<value>[0-9A-Fa-f:]{3,39})(?![0-9A-Za-z:])")


def _parse_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    local_start = _find_local_part_start(text, start, floor)
    domain = _DOMAIN.match(text, end)
    return (
        (local_start, domain.end()) if local_start < start and domain else (None, end)
    )


def _parse_obfuscated_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an email address obfuscated against crawlers, like ``name [at] host [dot] org``."""
    local_end = start - (text[start - 1 : start] == " ")
    local_start = _find_local_part_start(text, local_end, floor)
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    return (
        (local_start, domain.end())
        if local_start < local_end and domain
        else (None, end)
    )


def _find_local_part_start(text: str, end: int, floor: int) -> int:
    start = end
    while start > floor and text[start - 1] in _LOCAL_PART_CHARS:
        start -= 1
    return start


def _parse_ipv4_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _DOTTED_NUMBERS.match(text, start)
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    is_valid = len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )
    return start if is_valid else None, match.end()


def _parse_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _GROUPED_DIGITS.match(text, start)
    card_digits = _extract_digits(match[0])
    return (
        start if 16 <= len(card_digits) <= 19 and _passes_luhn(card_digits) else None
    ), match.end()


def _parse_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    if not (match := _PHONE_NUMBER.match(text, end)):
        return None, end
    num_digits = len(_extract_digits(text[start : match.end()]))
    return start if num_digits in _PHONE_DIGITS else None, match.end()


def _parse_formatted_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a card number by its format, even when it is adjacent to other numbers."""
    match = _FORMATTED_CARD.match(text, start)
    if match and _passes_luhn(_extract_digits(match[0])):
        return match.span()
    return None, _DIGITS.match(text, start).end()


def _parse_phone_with_trailing_digits(
    text: str, start: int, end: int, floor: int
) -> ParseResult:
    """Parse a phone number followed by other numbers, keeping as many digit groups as fit."""
    if match := _PHONE_NUMBER.match(text, end, start + _MAX_PHONE_CHARS):
        number = text[start : match.end()]
        while len(_extract_digits(number)) > max(_PHONE_DIGITS):
            number = number.rpartition(" ")[0].rstrip(" ().-")
            if len(_extract_digits(number)) in _PHONE_DIGITS:
                return start, start + len(number)
    return None, end


def _parse_access_key(text: str, start: int, end: int, floor: int) -> ParseResult:
    return match.span() if (match := _ACCESS_KEY.match(text, start)) else (None, end)


def _parse_url_credentials(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse the username and password in a URL like ``ftp://name:password@host``."""
    return match.span() if (match := _URL_CREDENTIALS.match(text, end)) else (None, end)


def _make_keyword_parser(value_pattern: re.Pattern) -> Parser:
    """Build a parser for the value after a keyword, unless the keyword is another word's suffix."""

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult:
        match = not text[start - 1 : start].isalpha() and value_pattern.match(text, end)
        return match.span("value") if match else (None, end)

    return parse


def _parse_iban(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IBAN, using the checksum to find its end since capitals or digits may follow it."""
    if match := _IBAN.match(text, end):
        iban_start = match.start("value")
        groups = match["value"].split(" ")
        while len(iban := "".join(groups)) >= 15:
            if (
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                == 1
            ):
                return iban_start, iban_start + len(" ".join(groups))
            groups.pop()
    return None, end


def _parse_ipv6_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    if match := _HEX_GROUPS.match(text, end):
        with suppress(AddressValueError):
            IPv6Address(match["value"])
            return match.span("value")
    return None, end


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in digits]


def _passes_luhn(card_digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2])
    return (sum(card_digits[::-2]) + sum(doubled)) % 10 == 0


class PiiKind(NamedTuple):
    """A kind of PII, defined by its lowercase anchors and the parser they trigger."""

    anchors: tuple[str, ...]
    parse: Parser


_SCHEMES = (
    "http",
    "https",
    "ftp",
    "ssh",
    "mysql",
    "postgres",
    "postgresql",
    "mongodb",
    "redis",
)
_SECRET_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "apikey",
    "access_key",
)
_PHONE_PREFIXES = tuple(f"+{digit}" for digit in digits)

PII_KINDS = {
    "email": PiiKind(("@",), _parse_email),
    "ip": PiiKind(tuple(digits), _parse_ipv4_address),
    "card": PiiKind(tuple(digits), _parse_card),
    "phone": PiiKind(_PHONE_PREFIXES, _parse_phone),
    "spelled_email": PiiKind(("[at]", "(at)"), _parse_obfuscated_email),
    "printed_card": PiiKind(tuple(digits), _parse_formatted_card),
    "run_on_phone": PiiKind(_PHONE_PREFIXES, _parse_phone_with_trailing_digits),
    "login": PiiKind(
        tuple(f"{scheme}://" for scheme in _SCHEMES), _parse_url_credentials
    ),
    "secret": PiiKind(_SECRET_KEYWORDS, _make_keyword_parser(_SECRET_ASSIGNMENT)),
    "access_key": PiiKind(
        tuple(map(str.lower, _ACCESS_KEY_FORMATS)), _parse_access_key
    ),
    "iban": PiiKind(("iban", "account"), _parse_iban),
    "account": PiiKind(
        ("account", "acct", "konto", "compte", "cuenta"), _make_keyword_parser(_ACCOUNT)
    ),
    "ssn": PiiKind(("ssn", "social security"), _make_keyword_parser(_SSN)),
    "local_phone": PiiKind(
        ("tel", "telephone", "phone", "mobile", "fax"),
        _make_keyword_parser(_LOCAL_PHONE),
    ),
    "street": PiiKind(
        ("address", "lives at", "ship to"), _make_keyword_parser(_STREET)
    ),
    "ipv6": PiiKind(("ipv6", "inet6", "address"), _parse_ipv6_address),
}
