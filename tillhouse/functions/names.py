"""Escape identifiers and strings that come from data, such as CSV headers, for SQL expressions."""


def quoted(name: str) -> str:
    """Quote an identifier with backticks, so that Spark treats dots and spaces as part of the name."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Return the text as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
