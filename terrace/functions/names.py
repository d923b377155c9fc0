"""Quote and format column names for use in SQL strings.

Expressions that repeat for every column of every batch are written as SQL. Spark parses a SQL
string in one call, whereas each step of a ``Column`` expression costs several calls to the JVM.
"""

from collections.abc import Iterable, Mapping


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def listed(names: Iterable[str], template: str = "{}") -> str:
    """Quote each name, format it with ``template`` and join the results with commas."""
    return ", ".join(template.format(quoted(name)) for name in names)


def to_ddl(schema: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in schema.items())
