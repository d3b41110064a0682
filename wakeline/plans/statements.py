"""The queries' results stated in plain DuckDB SQL, with no regard for scale. The tests compare the two.

`sql/<query>.sql` belongs to the query of that name. `${name}` in a statement stands for another statement, or for
a shared part in `sql/parts`, as a subquery.
"""

from importlib.resources import files
from string import Template

_SQL_FOLDER = files("wakeline.plans") / "sql"


def list_statement_names() -> list[str]:
    """The queries that have a statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_FOLDER.iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """A complete statement over views that are named like the input tables."""
    own = _SQL_FOLDER / f"{name}.sql"
    template = Template(
        (own if own.is_file() else _SQL_FOLDER / "parts" / f"{name}.sql").read_text(
            encoding="utf-8"
        )
    )
    return template.substitute(
        {part: f"(\n{load_statement(part)})" for part in template.get_identifiers()}
    )
