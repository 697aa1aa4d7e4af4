"""Pretty-printing for arbitrary JSON. Spark supports this only for documents with a fixed schema."""

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _RawJson(str):
    """A token written verbatim, without quotes: punctuation or an original numeric literal."""


def _parse_exact_float(digits: str) -> float:
    if repr(number := float(digits)) != digits:
        raise ValueError(f"a float would respell {digits}")
    return number


@F.pandas_udf(BinaryType())
def pretty_json(texts: pd.Series) -> pd.Series:
    """Pretty-print valid JSON as UTF-8, with one member per line and two-space indentation."""
    codes, unique_texts = texts.factorize()
    return pd.Series(map(_render_json, unique_texts), dtype=object).reindex(codes)


def _render_json(text: str) -> bytes:
    try:
        document = json.loads(text, parse_float=_parse_exact_float)
        return json.dumps(document, indent=2, ensure_ascii=False).encode()
    except (ValueError, RecursionError):
        return _serialize_indented(
            json.loads(text, parse_int=_RawJson, parse_float=_RawJson)
        )


def _serialize_indented(document: object) -> bytes:
    """Serialize a document that `json.dumps` would alter or reject, using the same layout."""
    encode_json = json.JSONEncoder(ensure_ascii=False).encode
    # Use an explicit stack instead of recursion so that deep nesting cannot fail a task.
    stack = [("", document, "\n")]
    chunks = []
    while stack:
        prefix, value, indent = stack.pop()
        if not (value and isinstance(value, dict | list)):
            chunks += prefix, (
                value if isinstance(value, _RawJson) else encode_json(value)
            )
            continue
        if isinstance(value, dict):
            brackets = "{}"
            members = [(f"{encode_json(key)}: ", item) for key, item in value.items()]
        else:
            brackets = "[]"
            members = [("", item) for item in value]
        chunks += prefix, brackets[0]
        stack.append((indent, _RawJson(brackets[1]), indent))
        for index, (key_prefix, item) in reversed(list(enumerate(members))):
            stack.append(
                (f"{',' if index else ''}{indent}  {key_prefix}", item, f"{indent}  ")
            )
    return "".join(chunks).encode("utf-8", "backslashreplace")
