"""DuckDB statements that state independently what some jobs return.

Each ``.sql`` file beside the jobs computes, in plain SQL over the source
tables registered under their own names, the same rows as the job it is named
after. They are used to test the Spark jobs, never to run them. ``$name``
markers are filled in by ``check_sql``: ``$project_key`` with a quoted key, and
``$<other check>`` with that check's statement, so checks can build on each other.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
# Check statements sit beside the code of the job they describe.
_FOLDERS = [_HERE, _HERE.parent / "sources", _HERE.parent / "streaming", _HERE.parent / "sinks"]


def _find(name: str) -> Path | None:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path
    return None


def _quote(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def check_sql(name: str, project_key: str | None = None, **params: str) -> str:
    """The check statement ``<name>.sql`` with its markers filled in."""
    found = _find(name)
    if found is None:
        raise FileNotFoundError(f"no check statement named {name}")
    text = found.read_text(encoding="utf-8")

    def nested(match: re.Match) -> str:
        inner = match.group(1)
        if _find(inner) is not None:
            return check_sql(inner, project_key, **params)
        return match.group(0)

    text = re.sub(r"\$([a-z_]+)", nested, text)
    if project_key is not None:
        text = text.replace("$project_key", _quote(project_key))
    for key, value in params.items():
        text = text.replace(f"${key}", value)
    return text
