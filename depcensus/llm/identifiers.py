"""Detect direct identifiers (PII) in text: email and IP addresses, card and phone numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from depcensus.functions.binding import let
from depcensus.llm.spans import matches

KINDS = ("email", "ip", "card", "phone")

# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"

# Match a card number adjacent to another number, which `_CARD_PATTERN` would merge into one match.
_CARD_DIGITS_PATTERN = r"(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])"
_JOINED_CARD_PATTERN = rf"(?<=[0-9][ -]){_CARD_DIGITS_PATTERN}|(?<![0-9]){_CARD_DIGITS_PATTERN}(?=[ -][0-9])"

_OCTETS_PATTERN = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"

# Digit sum of each doubled digit, for the Luhn checksum.
_LUHN_DOUBLED_DIGITS = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]


def find_identifier_spans(text: Column) -> Column:
    """Return identifier spans ordered by kind and start offset, or an empty array for null text.

    The `KINDS` are matched independently and may overlap. If a match fails validation, its
    substrings are not retried, but card numbers missed this way are appended as `joined_card`.
    """
    emails = F.when(
        text.contains("@"), matches(text, _EMAIL_PATTERN, "email")
    ).otherwise(F.array())
    numbers = F.concat(
        F.filter(
            matches(text, _IP_PATTERN, "ip"),
            lambda found: found.value.rlike(_OCTETS_PATTERN),
        ),
        F.filter(matches(text, _CARD_PATTERN, "card"), _is_card),
        F.filter(
            matches(text, _PHONE_PATTERN, "phone"),
            lambda found: F.length(_extract_digits(found)).between(9, 15),
        ),
        F.filter(matches(text, _JOINED_CARD_PATTERN, "joined_card"), _is_card),
    )
    has_number = text.rlike(r"[0-9][ ().0-9-]{6}")
    return F.concat(emails, F.when(has_number, numbers).otherwise(F.array()))


def normalise_identifier(found: Column) -> Column:
    """Return the canonical form: lowercase for emails and IPs, digits only for other kinds."""
    return F.when(found.kind.isin("email", "ip"), F.lower(found.value)).otherwise(
        _extract_digits(found)
    )


def _extract_digits(found: Column) -> Column:
    return F.regexp_replace(found.value, "[^0-9]", "")


def _is_card(found: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int")
        return F.when(index % 2 == 1, F.lit(_LUHN_DOUBLED_DIGITS)[value]).otherwise(
            value
        )

    def is_valid_card_number(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), compute_luhn_term)
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(found), is_valid_card_number)
