"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

The patterns use possessive quantifiers and only match at the start of a run of their characters.
They match the same text as their backtracking equivalents, but in linear time and without
recursion on very long runs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    exists,
    forall,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from orderline.llm.columns import let


@dataclass(frozen=True)
class IdentifierPattern:
    """A PII entity type, detected as the leftmost non-overlapping matches that pass validation.

    `clue` is a substring of every match, used as a prefilter: texts without it skip the regex.
    """

    kind: str
    pattern: str
    clue: str = ""
    is_valid: Callable[[Column], Column] = isnotnull

    def candidates(self, text: Column) -> Column:
        """Return all matches of the pattern, without validating them."""
        matches = regexp_extract_all(text, lit(self.pattern), 0)
        return when(text.contains(self.clue), matches).otherwise(array())

    def occurs_in(self, text: Column) -> Column:
        """Return whether `text` contains a valid match."""
        return exists(self.candidates(text), lambda match: self.is_valid(match))


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _passes_luhn(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(split(reverse(digits), ""), apply_weight)
    return aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0


def _is_card_number(match: Column) -> Column:
    def is_valid(digits: Column) -> Column:
        return when(length(digits).between(14, 19), _passes_luhn(digits)).otherwise(
            False
        )

    return let(_extract_digits(match), is_valid)


def _is_phone_number(match: Column) -> Column:
    return length(_extract_digits(match)).between(10, 15)


_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_CHAR = "[A-Za-z0-9-]"

IDENTIFIER_PATTERNS = (
    IdentifierPattern(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@{_DOMAIN_CHAR}++(?:\.{_DOMAIN_CHAR}++)++",
        "@",
    ),
    IdentifierPattern(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", ".", _is_ip_address
    ),
    IdentifierPattern("card", r"[0-9](?:[ -]?[0-9])++", "", _is_card_number),
    IdentifierPattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", _is_phone_number),
)
