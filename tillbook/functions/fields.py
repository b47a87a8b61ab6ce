"""Strict field parsers for text exports. Invalid values are parsed as null.

Spark's casts alone are too permissive: they accept ``' 7'`` as a number and ``'inf'`` as a price.
The parsers take and return SQL expression strings, so the expressions for a whole line can be sent
to the JVM in one call.
"""

INTEGER = r"\A[+-]?[0-9]+\z"
DATE_PREFIX_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
PRICE_PATTERN = (
    r"\A *+(?:NaN|[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?) *+\z"
)


def _cast_if_matches(text: str, pattern: str, sql_type: str) -> str:
    return (
        f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({text} AS {sql_type}) END"
    )


def parse_bigint(text: str) -> str:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return _cast_if_matches(text, INTEGER, "BIGINT")


def parse_int(text: str) -> str:
    """Parse ASCII digits with an optional sign as a 32-bit integer."""
    return _cast_if_matches(text, INTEGER, "INT")


def parse_date_text(text: str) -> str:
    """Return the string unchanged if it starts with ``yyyy-MM-dd``. Only the format is checked."""
    return _cast_if_matches(text, DATE_PREFIX_PATTERN, "STRING")


def parse_price(text: str) -> str:
    """Parse a decimal or ``NaN`` as a 32-bit float, allowing a sign, exponent and space padding."""
    return _cast_if_matches(text, PRICE_PATTERN, "FLOAT")
