"""Reference SQL (DuckDB dialect) stating the final tables of the streaming jobs, at the default ``as_of``."""

from pathlib import Path


def reference_sql(name: str) -> str:
    """The reference SQL text for the job ``name``."""
    return (Path(__file__).parent / f"{name}.sql").read_text()
