"""What the jobs compute, stated a second time in plain DuckDB SQL. The tests compare the two.

Each statement is named after its job and reads the input tables by their names. It may also read
``stored``, the stored table with its NaN markers removed and its dates and amounts typed.
"""

from importlib.resources import files

_SHARED_SQL_NAME = "stored"


def _read_sql_file(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def build_job_sql(job: str) -> str:
    """The complete statement for a job."""
    return f"WITH {_SHARED_SQL_NAME} AS (\n{_read_sql_file(_SHARED_SQL_NAME)})\nSELECT * FROM (\n{_read_sql_file(job)})"


def list_sql_jobs() -> list[str]:
    """The names of the jobs that have a statement."""
    names = (
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )
    return sorted(name for name in names if name != _SHARED_SQL_NAME)
