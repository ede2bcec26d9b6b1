"""Helpers for building safely escaped SQL fragments.

Expressions generated from data, such as one branch per category rule, are passed to Spark as a
single string. Building them node by node would cost a JVM round trip per node.
"""

import re
from collections.abc import Iterable, Sequence


def quote_identifier(name: str) -> str:
    """Quote a column name."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Quote a string so that neither escape sequences nor variable substitution can alter it."""
    return "'" + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def number_literal(number: float) -> str:
    """Format an integer as a bigint and any other number as a double without precision loss."""
    return f"{number}L" if isinstance(number, int) else f"double('{float(number)!r}')"


def string_array_literal(values: Iterable[str]) -> str:
    """Format strings as an ``array<string>`` literal, which may be empty."""
    return f"CAST(array({', '.join(map(text_literal, values))}) AS array<string>)"


def combine_balanced(operator: str, terms: Sequence[str]) -> str:
    """Join one or more terms as a balanced tree, since Spark's analyzer takes a pass per level."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({combine_balanced(operator, terms[:mid])} {operator} {combine_balanced(operator, terms[mid:])})"
