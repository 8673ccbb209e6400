"""Reference implementations of the jobs in plain DuckDB SQL, not optimized for scale.

Each package keeps these queries in its ``sql`` folder, one file per job. They serve as exact,
readable specifications, and the tests validate the Spark jobs against them.
"""

from pathlib import Path

from burbuja.jobs import PACKAGES

_ROOT = Path(__file__).parent


def load_plain_queries() -> dict[str, str]:
    """Load the available reference queries by job name, as complete SQL over the input tables."""
    shared_sql = (_ROOT / "rules" / "shared_relations.sql").read_text(encoding="utf-8")
    return {
        path.stem: f"{shared_sql}\nSELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for package in sorted(PACKAGES)
        for path in sorted(_ROOT.glob(f"{package}/sql/*.sql"))
    }
