"""Building blocks for SQL expressions."""


def quoted(text: str) -> str:
    """Quote ``text`` as a SQL string literal, also escaping Spark's ``${variable}`` substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def identifier(*parts: str) -> str:
    """Build a backtick-quoted identifier for a column, schema or schema-qualified table."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
