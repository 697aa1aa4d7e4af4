"""Strict base64 encoding and decoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from depcensus.functions.binding import let

WHITE_SPACE = r"\p{IsWhite_Space}"


def from_base64(text: Column) -> Column:
    """Decode padded standard base64 to bytes, ignoring whitespace. Return null if invalid."""
    # Line-wrapped content rarely has whitespace other than newlines, so the slower regex is a fallback.
    candidates = F.replace(text, F.lit("\n")), F.regexp_replace(
        text, f"{WHITE_SPACE}+", ""
    )
    return F.coalesce(*(let(digits, _decode) for digits in candidates))


def to_base64(data: Column | str) -> Column:
    """Encode `data` as padded standard base64 without line breaks."""
    return F.replace(F.base64(data), F.lit("\r\n"))


def _decode(digits: Column) -> Column:
    """Decode base64, using the decoded length to reject whitespace and missing padding.

    Spark's decoder accepts both.
    """

    def validate_decoded(data: Column) -> Column:
        size = F.octet_length(data)
        is_padded = digits.endswith(F.repeat(F.lit("="), F.pmod(-size, F.lit(3))))
        return F.when(
            is_padded & (F.octet_length(digits) == F.ceil(size / 3) * 4), data
        )

    return let(F.try_to_binary(digits, F.lit("base64")), validate_decoded)
