"""Reference SQL for the deterministic jobs, written for DuckDB over the input tables
registered as views under their own names.  Each ``sql/<job>.sql`` states what the job of
that name returns; files starting with ``_`` hold shared common table expressions, spliced
in where a query names them (``{panel}``, ``{curated}``, ...)."""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")

# placeholder -> shared snippets it expands to, in order
_SNIPPETS = {
    "{seasonal_forecast}": ["seasonal_profile_forecast"],
    "{windows}": ["_first_lines", "_panel", "_eligible", "_windows"],
    "{first_lines}": ["_first_lines"],
    "{panel}": ["_first_lines", "_panel"],
    "{curated}": ["_curated"],
    "{eligible}": ["_eligible"],
    "{meters}": ["_meters"],
    "{traffic}": ["_traffic"],
    "{listing}": ["_listing"],
}


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return "\n".join(line for line in f.read().splitlines() if not line.startswith("--")).strip()


def reference_sql(name: str) -> str:
    """The complete SQL of job ``name``."""
    text = _read(name)
    for placeholder, parts in _SNIPPETS.items():
        if placeholder in text:
            text = text.replace(placeholder, ",\n".join(_read(p) for p in parts))
    return text


def available() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and not f.startswith("_"))
