"""Reference DuckDB SQL for each plan's output with default arguments.

The statements deliberately ignore scalability: they are independent implementations that the tests compare the plans
against. A ``{{name}}`` placeholder expands to the statement of that name, as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

FOLDER = Path(__file__).parent


def load_statement(name: str, search_dir: Path = FOLDER) -> str:
    """Load ``<name>.sql`` and recursively expand its placeholders. ``search_dir`` is searched before this package."""
    sql_path = search_dir / f"{name}.sql"
    template = (sql_path if sql_path.exists() else FOLDER / sql_path.name).read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_statement(match[1], search_dir)})",
        template,
    )
