"""Reference DuckDB SQL for each job, used to validate the Spark results on small datasets.

Each query is the ``<job>.sql`` file next to the job's code and expects a dataset's tables as views.
``{{name}}`` is replaced with the contents of ``name.sql``; files that start with an underscore contain
common table expressions shared by several queries.
"""

import re
from pathlib import Path


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_sql_jobs() -> list[str]:
    return sorted(name for name in _find_sql_files() if not name.startswith("_"))


def load_sql(name: str) -> str:
    template = _find_sql_files()[name].read_text(encoding="utf-8").strip()
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_sql(match[1]), template)
