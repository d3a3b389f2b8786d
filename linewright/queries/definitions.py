"""Reference SQL definitions of the queries, in the DuckDB dialect.

The SQL favors clarity over scalability, and the tests validate the Spark queries against it. In a
template, `{{name}}` includes another file, and `{{name: a; b}}` also substitutes the arguments
for that file's `@1` and `@2` placeholders.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_INNERMOST_MACRO = re.compile(r"\{\{(\w+)(?::((?:(?!\{\{).)*?))?\}\}", re.DOTALL)
_COMMENT_LINE = re.compile(r"^--.*\n", re.MULTILINE)


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL definition."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def render_sql(name: str) -> str:
    """Render a template as a self-contained statement over views named after the input tables."""
    sql = _read_sql_template(name)
    while _INNERMOST_MACRO.search(sql):
        sql = _INNERMOST_MACRO.sub(_expand_macro, sql)
    return sql


def _expand_macro(use: re.Match) -> str:
    arguments = (use[2] or "").split(";")
    return re.sub(
        r"@(\d)",
        lambda match: arguments[int(match[1]) - 1].strip(),
        _read_sql_template(use[1]),
    )


def _read_sql_template(name: str) -> str:
    (path,) = _SQL_DIR.rglob(f"{name}.sql")
    return _COMMENT_LINE.sub("", path.read_text(encoding="utf-8")).strip()
