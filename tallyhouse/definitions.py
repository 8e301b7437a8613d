"""Reference SQL definitions of job results.

Each job that can be expressed in SQL has a ``.sql`` file of the same name next to its code, written
for DuckDB against views named after the input tables. These files specify the expected output without
any scalability optimisations, and the tests validate each job against its file.
"""

from collections.abc import Sequence
from pathlib import Path


def load_sql_definitions(
    packages: Sequence[str] = ("plans", "streaming")
) -> dict[str, str]:
    """Load the SQL definitions in the given subpackages, keyed by job name."""
    files = sorted(
        file
        for package in packages
        for file in (Path(__file__).parent / package).rglob("*.sql")
    )
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
