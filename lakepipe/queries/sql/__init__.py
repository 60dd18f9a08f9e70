"""Reference DuckDB SQL for the results of the built-in jobs with their default settings.

The tests compare each job with the statement of the same name. All statements depend on ``terms.sql``.
"""

from importlib import resources

_SETUP_SQL_FILE = "terms.sql"


def load_setup_sql() -> str:
    """Return the SQL that creates the prerequisite macros and views. It expects views named after the landing tables."""
    return (resources.files(__name__) / _SETUP_SQL_FILE).read_text(encoding="utf-8")


def load_statements() -> dict[str, str]:
    """Return the SQL statements keyed by job name."""
    files = {file.name: file for file in resources.files(__name__).iterdir()}
    names = sorted(
        name for name in files if name.endswith(".sql") and name != _SETUP_SQL_FILE
    )
    return {
        name.removesuffix(".sql"): files[name].read_text(encoding="utf-8")
        for name in names
    }
