"""Independent DuckDB statements of what each query returns.

Each ``<query>.sql`` file beside the operators continues the WITH clause of
``retail_model.sql``, which loads the model from views named after the raw
feeds. They are written with plain joins (report statements enumerate line
pairs literally), so comparing them with the Spark jobs checks both the load
and the per-item algebra of the reports. They assume the default reporting
instant of :mod:`roastline.plans.jobs`.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ["roastline.operators", "roastline.streaming"]


def _read(package: str, name: str) -> str | None:
    path = resources.files(package) / name
    return path.read_text() if path.is_file() else None


def model_sql() -> str:
    return _read("roastline.operators", "retail_model.sql") or ""


def query_sql(name: str) -> str | None:
    """The complete DuckDB statement for ``name``, or None when there is none."""
    for package in _PACKAGES:
        body = _read(package, f"{name}.sql")
        if body is not None:
            return model_sql() + "\n" + body
    return None


def available() -> list[str]:
    names = []
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            n = entry.name
            if n.endswith(".sql") and n != "retail_model.sql":
                names.append(n[:-4])
    return sorted(names)
