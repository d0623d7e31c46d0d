"""Reference SQL of the jobs, as a second statement of the commission rules.

``commission_chain.sql`` restates the whole chain (sheet binding, cleaning,
priority merge, alias index, reconciliation, pricing, seller totals) as
common table expressions in DuckDB's dialect, over the input tables
registered as views under their names.  Each ``<job>.sql`` adds the final
SELECT of one job.  The test suite runs both and compares the results.
"""

from __future__ import annotations

from importlib import resources

CHAIN = "commission_chain"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _body(name: str) -> str:
    lines = [ln for ln in _read(name).splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir()
             if p.name.endswith(".sql") and p.name != f"{CHAIN}.sql"]
    return sorted(names)


def reference_sql(name: str) -> str:
    """The complete reference query of job ``name``."""
    chain = _body(CHAIN)
    body = _body(name)
    if body.upper().startswith("WITH "):
        return f"WITH RECURSIVE {chain},\n{body[5:]}"
    return f"WITH RECURSIVE {chain}\n{body}"
