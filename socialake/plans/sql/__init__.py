"""DuckDB SQL stating what some jobs return, over views named after the raw tables.

Each ``<job>.sql`` file is an independent statement of a job's result, used to check the
Spark plan against a second engine.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """Text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> dict[str, str]:
    """Every SQL statement in this folder by job name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
