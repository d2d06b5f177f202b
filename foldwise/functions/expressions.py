"""Builders for Spark SQL fragments.

Wide expressions are built as strings: Spark parses one string far faster than Python can assemble the
same tree from hundreds of ``Column`` calls. Arguments called ``name`` or ``names`` are column names.
"""

import math
from collections.abc import Iterable, Sequence

INFINITY = "double('inf')"

# ASCII decimal with optional sign and exponent. Possessive quantifiers reject invalid input in linear time.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def quoted(name: str) -> str:
    """Quote and escape a column name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def join_column_names(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, names))


def schema_fragment(names: Iterable[str], data_type: str = "double") -> str:
    """Build a DDL schema fragment in which every column has type ``data_type``."""
    return ", ".join(f"{quoted(name)} {data_type}" for name in names)


def text(value: str) -> str:
    """Format a value as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number(value: float | None) -> str:
    """Format a value as a full-precision double literal. None and NaN become null."""
    if value is None or math.isnan(value):
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def numbers(values: Iterable[float]) -> str:
    """Format values as an array of double literals."""
    return f"array({', '.join(map(number, values))})"


def is_finite(*names: str) -> str:
    """Build a predicate that is true when no column is null, NaN or infinite. It never evaluates to null."""
    return (
        "coalesce("
        + " AND ".join(f"abs({quoted(name)}) < {INFINITY}" for name in names)
        + ", false)"
    )


def finite_or_null(name: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"if(abs({quoted(name)}) < {INFINITY}, {quoted(name)}, NULL)"


def decimal_or_null(expression: str) -> str:
    """Build a cast to double that returns null unless the string is a plain decimal. Overflow gives infinity."""
    return rf"if({expression} RLIKE r'\A{DECIMAL_PATTERN}\z', try_cast({expression} AS double), NULL)"


def digest(salt: str, seed: int, name: str) -> str:
    """Build a salted MD5 hex digest of an id column, deterministic across runs, engines and clusters."""
    return f"md5(concat({text(f'{salt}:{seed}:')}, string({quoted(name)})))"


def uniform(hex_digest: str) -> str:
    """Build an expression that maps the first 32 bits of a digest to a number in [0, 1)."""
    return f"(bigint(conv(substr({hex_digest}, 1, 8), 16, 10)) / 4294967296D)"


def squared_distance(left: Sequence[str], right: Sequence[str]) -> str:
    """Build an expression for the squared Euclidean distance between two lists of columns."""
    diffs = [f"({quoted(a)} - {quoted(b)})" for a, b in zip(left, right, strict=True)]
    return "(" + " + ".join(f"{diff} * {diff}" for diff in diffs) + ")"


def distance(left: Sequence[str], right: Sequence[str]) -> str:
    """Build an expression for the Euclidean distance between two lists of columns."""
    return f"sqrt{squared_distance(left, right)}"


def bucket_index(expression: str, edges: Sequence[int], offset: int = 0) -> str:
    """Build a binary search that counts the ascending ``edges`` less than or equal to ``expression``."""
    if not edges:
        return str(offset)
    mid = len(edges) // 2
    lower_expr = bucket_index(expression, edges[:mid], offset)
    upper_expr = bucket_index(expression, edges[mid + 1 :], offset + mid + 1)
    return f"if({expression} < {edges[mid]}, {lower_expr}, {upper_expr})"


def over(keys: Sequence[str], order_by: Sequence[str] = (), frame: str = "") -> str:
    """Build an OVER clause from partition keys, sort expressions and an optional window frame."""
    partition_clause = f"PARTITION BY {join_column_names(keys)}" if keys else ""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"
