"""Quoting of column names and text values inside Spark SQL expressions.

Category values come from the data, so generated names and literals are
always quoted: a backtick in a name is doubled, and quotes, backslashes and
control characters in text are escaped. So are dollar signs, since Spark
replaces ``${name}`` in SQL text by a setting.
"""


def quote_id(name: str) -> str:
    """A column name as a quoted Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(value: str) -> str:
    """A string as a Spark SQL literal."""
    escaped = (
        value.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n").replace("\r", "\\r").replace("\t", "\\t")
        .replace("$", "\\u0024")
    )
    return f"'{escaped}'"
