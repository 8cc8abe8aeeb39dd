"""Personal identifier (PII) types and the rules to match, validate, decode and re-encode each one.

Given any digits within its radices, a type encodes a valid identifier of the same length and format.
The rules are Spark SQL expressions over ``value``, the matched text; ``write`` can also use the new ``digits``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from tillmart.llm.feistel import let


@dataclass(frozen=True)
class IdentifierType:
    name: str
    pattern: str
    valid: str
    read: str
    radices: str
    write: str


def _replace_matches(pattern: str, replacements: str) -> str:
    """Build SQL that replaces each match of ``pattern`` in ``value`` with the next element of ``replacements``."""
    segments = f"zip_with(split(value, r'{pattern}'), {replacements}, (kept, new) -> concat(kept, coalesce(string(new), '')))"
    return f"array_join({segments}, '')"


def _extract_numbers(pattern: str) -> str:
    return f"CAST(regexp_extract_all(value, r'{pattern}', 0) AS ARRAY<BIGINT>)"


def _luhn_check_digit(payload: str) -> str:
    weighted = f"transform(reverse({payload}), (d, place) -> if(place % 2 = 0, d * 2 - if(d > 4, 9, 0), d))"
    return f"pmod(-aggregate({weighted}, 0L, (total, d) -> total + d), 10)"


def _iban_remainder(iban: str) -> str:
    rotated = f"split(regexp_replace(replace({iban}, ' '), '^(....)(.*)', '$2$1'), '')"
    return f"aggregate({rotated}, 0, (rest, c) -> (rest * if(c > '9', 100, 10) + int(conv(c, 36, 10))) % 97)"


# Payment cards: preserve the first digit, which identifies the network, and recompute the Luhn check digit.
_CARD_PAYLOAD = _extract_numbers(r"\d(?!$)")
_CARD_ACCOUNT = _extract_numbers(r"(?<!^)\d(?!$)")
_NEW_CHECK_DIGIT = _luhn_check_digit("array_prepend(digits, bigint(left(value, 1)))")
CARD = IdentifierType(
    "card",
    r"[2-6](?:\d{12,18}|\d{3}(?:[ -]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{4,5})",
    valid=f"{_luhn_check_digit(_CARD_PAYLOAD)} = int(right(value, 1))",
    read=_CARD_ACCOUNT,
    radices=f"transform({_CARD_ACCOUNT}, d -> 10)",
    write=_replace_matches(r"(?<!^)\d", f"array_append(digits, {_NEW_CHECK_DIGIT})"),
)

# IBANs: preserve the country code and any letters, and recompute the check digits.
_IBAN_DIGIT_PATTERN = r"(?<=....)\d"
IBAN = IdentifierType(
    "iban",
    r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2}(?: (?=[A-Z]{0,3}\d)[A-Z0-9]{4}){0,5}(?: \d{1,3})?)",
    valid=f"length(value) >= 15 AND substr(value, 3, 2) BETWEEN '02' AND '98' AND {_iban_remainder('value')} = 1",
    read=_extract_numbers(_IBAN_DIGIT_PATTERN),
    radices=f"transform({_extract_numbers(_IBAN_DIGIT_PATTERN)}, d -> 10)",
    write=let(
        "account",
        f"overlay({_replace_matches(_IBAN_DIGIT_PATTERN, 'digits')}, '00', 3)",
        f"overlay(account, format_string('%02d', 98 - {_iban_remainder('account')}), 3)",
    ),
)

# A valid SSN has an area number from 001 to 899, excluding 666, and no all-zero group.
SOCIAL_SECURITY = IdentifierType(
    "ssn",
    r"\d{3}-\d\d-\d{4}",
    valid=r"NOT value RLIKE '^(000|666|9)|-00-|0000$'",
    read=let(
        "n",
        _extract_numbers(r"\d+"),
        "array(n[0] - if(n[0] > 666, 2, 1), n[1] - 1, n[2] - 1)",
    ),
    radices="array(898, 99, 9999)",
    write="format_string('%03d-%02d-%04d', digits[0] + if(digits[0] >= 665, 2, 1), digits[1] + 1, digits[2] + 1)",
)

# North American area codes and exchanges cannot start with 0 or 1. A number prefixed with +1 is replaced even
# if it violates that rule, in which case its pseudonym violates it too. A leading 1 or +1 is preserved.
_LAST_TEN_DIGITS_PATTERN = r"\d(?=(?:\D*\d){0,9}$)"
_NATIONAL_DIGITS = _extract_numbers(_LAST_TEN_DIGITS_PATTERN)
_MIN_DIGIT = "if(place IN (0, 3) AND d >= 2, 2, 0)"
NORTH_AMERICAN_PHONE = IdentifierType(
    "phone",
    r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+1 ?\d{3} ?\d{3}[ -]?\d{4}",
    valid=f"startswith(value, '+') OR {let('n', _NATIONAL_DIGITS, 'least(n[0], n[3]) >= 2')}",
    read=f"transform({_NATIONAL_DIGITS}, (d, place) -> d - {_MIN_DIGIT})",
    radices=f"transform({_NATIONAL_DIGITS}, (d, place) -> if(place IN (0, 3), if(d >= 2, 8, 2), 10))",
    write=_replace_matches(
        _LAST_TEN_DIGITS_PATTERN,
        f"transform({_NATIONAL_DIGITS}, (d, place) -> digits[place] + {_MIN_DIGIT})",
    ),
)

# Other international numbers have 8 to 15 digits; the first two are preserved.
_SUBSCRIBER_DIGIT_PATTERN = r"(?<!^\+|^\+\d|^\+\d\D)\d"
INTERNATIONAL_PHONE = IdentifierType(
    "phone",
    r"\+[2-9](?:[ .-]?\d){7,14}",
    valid="true",
    read=_extract_numbers(_SUBSCRIBER_DIGIT_PATTERN),
    radices=f"transform({_extract_numbers(_SUBSCRIBER_DIGIT_PATTERN)}, d -> 10)",
    write=_replace_matches(_SUBSCRIBER_DIGIT_PATTERN, "digits"),
)

# Each IPv4 octet keeps its digit count by staying in its range: 0 to 9, 10 to 99 or 100 to 255.
_OCTETS = _extract_numbers(r"\d+")
_MIN_OCTET_FOR_WIDTH = (
    "CASE WHEN octet < 10 THEN 0 WHEN octet < 100 THEN 10 ELSE 100 END"
)
IP_ADDRESS = IdentifierType(
    "ip_address",
    r"(?:\d{1,3}\.){3}\d{1,3}",
    valid=rf"array_max({_OCTETS}) <= 255 AND NOT value RLIKE r'\b0\d'",
    read=f"transform({_OCTETS}, octet -> octet - {_MIN_OCTET_FOR_WIDTH})",
    radices=f"transform({_OCTETS}, octet -> CASE WHEN octet < 10 THEN 10 WHEN octet < 100 THEN 90 ELSE 156 END)",
    write=_replace_matches(
        r"\d+", f"zip_with({_OCTETS}, digits, (octet, d) -> d + {_MIN_OCTET_FOR_WIDTH})"
    ),
)

_YEAR_FIRST = ("year", "month", "day")
_DAY_FIRST = ("day", "month", "year")
_MONTH_FIRST = ("month", "day", "year")


def _fixed_width_date(
    pattern: str, field_order: tuple[str, str, str]
) -> IdentifierType:
    """Build a type for the 17 x 4297 dates from 1900 to 2099. Pseudonyms are consistent across fixed-width formats."""
    year, month, day = (f"n[{field_order.index(field)}]" for field in _YEAR_FIRST)
    day_number = let(
        "n",
        _extract_numbers(r"\d+"),
        f"datediff(date(try_make_timestamp_ntz(int({year}), int({month}), int({day}), 0, 0, 0)), DATE '1900-01-01')",
    )
    output_fields = ", ".join(
        f"format_string('%02d', {field}(moved))" for field in field_order
    )
    return IdentifierType(
        "date",
        pattern,
        valid=f"{day_number} BETWEEN 0 AND 17 * 4297 - 1",
        read=let("days", f"bigint({day_number})", "array(days DIV 4297, days % 4297)"),
        radices="array(17, 4297)",
        write=let(
            "moved",
            "date_add(DATE '1900-01-01', int(digits[0] * 4297 + digits[1]))",
            _replace_matches(r"\d+", f"array({output_fields})"),
        ),
    )


# English month names, matched in full or as three-letter abbreviations.
_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_NAME = f"(?:{'|'.join(f'{name[:3]}(?:{name[3:]})?' for name in _MONTHS)})"
_DATE_FIELD = r"\d+|[A-Za-z]+"
# Match only 19xx and 20xx: any other four digits after a day and month may be the start of a card number.
_YEAR = r"(?:19|20)\d\d"


def _variable_width_date(
    pattern: str, field_order: tuple[str, str, str], first_day: int = 1
) -> IdentifierType:
    """Build a type for valid dates from 1900 to 2099 in a format with variable-width fields.

    A date maps to one with the same field widths and a day of month of at least ``first_day``. Leap days map to
    leap days, and dates written with "May" stay in May, since that name could be either full or abbreviated.
    """
    month_names = f"transform(split('{' '.join(_MONTHS)}', ' '), name -> if(length(own.month) = 3, left(name, 3), name))"
    month_numbers = "transform(sequence(1, 12), m -> if(length(own.month) = 2, lpad(m, 2, '0'), string(m)))"
    same_format = (
        "length(spelt) = length(own.month) AND (spelt = 'May') = (own.month = 'May')"
    )
    # A day of the year is encoded as 100 * month + day.
    last_day = "if(length(own.day) = 1, 9, day(last_day(make_date(2001, m + 1, 1))))"
    month_days = f"if({same_format}, sequence(100 * (m + 1) + {first_day}, 100 * (m + 1) + {last_day}), array())"
    bindings = {
        "parts": f"regexp_extract_all(value, r'{_DATE_FIELD}', 0)",
        "own": f"struct({', '.join(f'parts[{index}] AS {field}' for index, field in enumerate(field_order))})",
        "months": f"if(length(own.month) > 2, {month_names}, {month_numbers})",
        "own_day": "int(array_position(months, own.month) * 100 + int(own.day))",
        "days": f"if(own_day = 229, array(229), flatten(transform(months, (spelt, m) -> {month_days})))",
        "years": "if(own_day = 229, sequence(1904, 2096, 4), sequence(1900, 2099))",
    }

    def with_bindings(body: str) -> str:
        return reduce(
            lambda acc, binding: let(*binding, acc), reversed(bindings.items()), body
        )

    indices = with_bindings(
        "array(array_position(days, own_day) - 1, array_position(years, int(own.year)) - 1)"
    )
    output_fields = {
        "year": "string(years[int(digits[1])])",
        "month": "element_at(months, int(days[int(digits[0])] DIV 100))",
        "day": "lpad(days[int(digits[0])] % 100, length(own.day), '0')",
    }
    return IdentifierType(
        "date",
        pattern,
        valid=f"array_min({indices}) >= 0",
        read=indices,
        radices=with_bindings("array(size(days), size(years))"),
        write=with_bindings(
            _replace_matches(
                _DATE_FIELD,
                f"array({', '.join(output_fields[field] for field in field_order)})",
            )
        ),
    )


# Ambiguous slash- or hyphen-separated dates are parsed month first, unless the first number is above 12.
DATES = (
    _fixed_width_date(r"\d{4}[-/]\d\d[-/]\d\d", _YEAR_FIRST),
    _fixed_width_date(r"\d\d\.\d\d\.\d{4}", _DAY_FIRST),
    _variable_width_date(
        rf"(?:1[3-9]|[23]\d)[-/]\d\d?[-/]{_YEAR}", _DAY_FIRST, first_day=13
    ),
    _fixed_width_date(rf"\d\d[-/]\d\d[-/]{_YEAR}", _MONTH_FIRST),
    _variable_width_date(
        rf"\d\d?(?:\.\d\d?\.|[ -]{_MONTH_NAME}[ -]){_YEAR}", _DAY_FIRST
    ),
    _variable_width_date(
        rf"(?:\d\d?[-/]\d\d?[-/]|{_MONTH_NAME}\.? \d\d?,? ){_YEAR}", _MONTH_FIRST
    ),
)

# Email addresses: ASCII letters map to letters of the same case, and digits map to digits. All other characters
# and the top-level domain are preserved.
_EMAIL_CHAR_PATTERN = r"[A-Za-z0-9](?=.*\.)"
_EMAIL_CHARS = f"regexp_extract_all(value, r'{_EMAIL_CHAR_PATTERN}', 0)"
_ASCII_OFFSET = "ascii(CASE WHEN c <= '9' THEN '0' WHEN c <= 'Z' THEN 'A' ELSE 'a' END)"
EMAIL = IdentifierType(
    "email",
    r"[A-Za-z0-9][\p{L}0-9._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    valid="true",
    read=f"transform({_EMAIL_CHARS}, c -> bigint(ascii(c) - {_ASCII_OFFSET}))",
    radices=f"transform({_EMAIL_CHARS}, c -> if(c <= '9', 10, 26))",
    write=_replace_matches(
        _EMAIL_CHAR_PATTERN,
        f"zip_with({_EMAIL_CHARS}, digits, (c, d) -> char(d + {_ASCII_OFFSET}))",
    ),
)

IDENTIFIER_TYPES = (
    EMAIL,
    IBAN,
    CARD,
    SOCIAL_SECURITY,
    NORTH_AMERICAN_PHONE,
    INTERNATIONAL_PHONE,
    IP_ADDRESS,
    *DATES,
)
