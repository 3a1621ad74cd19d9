"""Jobs over the landed tables: each takes (spark, data_dir) and returns a DataFrame.

Beside several jobs lies a ``<name>.sql`` file: the same result stated in
plain SQL over the tables registered as views, used to test the job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the SQL statement of what job ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
