"""Reference SQL for the jobs whose result one query states, keyed by job name.

The statements live in ``ferry/jobs/sql/<job>.sql`` and run in DuckDB over the
job folder's tables registered as views under their names.  Files starting
with ``_`` hold shared fragments, spliced in where a statement names them
(``{manifest_lines}``, ``{markers}``, ``{landed}``, ``{failure_message}``).
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("ferry.jobs").joinpath("sql", name).read_text(encoding="utf-8")


def _fragments() -> dict[str, str]:
    out = {}
    for entry in resources.files("ferry.jobs").joinpath("sql").iterdir():
        if entry.name.startswith("_") and entry.name.endswith(".sql"):
            body = "\n".join(l for l in entry.read_text(encoding="utf-8").splitlines() if not l.startswith("--"))
            out[entry.name[1:-4]] = body.strip()
    return out


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB statement, fragments spliced in."""
    frags = _fragments()
    out = {}
    for entry in sorted(resources.files("ferry.jobs").joinpath("sql").iterdir(), key=lambda e: e.name):
        if entry.name.startswith("_") or not entry.name.endswith(".sql"):
            continue
        text = entry.read_text(encoding="utf-8")
        for key, body in frags.items():
            text = text.replace("{" + key + "}", body)
        out[entry.name[:-4]] = text.strip()
    return out
