"""Reference SQL for cross-checking query results in DuckDB.

Each package stores its statements in ``sql/<query>.sql``. They favour obvious correctness over performance, share
no code with the Spark jobs and read the payroll tables by name. The ``{amended_terms}`` placeholder expands to the
shared definitions, evaluated over the tables with late filings applied.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_crosscheck_sql(root: Path = _PACKAGE_DIR) -> dict[str, str]:
    """Load the statements under ``root`` by query name, prepending the shared CTEs from ``payroll_terms.sql``."""
    shared_ctes = (_PACKAGE_DIR / "payroll_terms.sql").read_text(encoding="utf-8")
    amended_ctes = shared_ctes.replace(
        "\nWITH\n",
        "\n" + (_PACKAGE_DIR / "amended_tables.sql").read_text(encoding="utf-8"),
    )
    statements = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(root.glob("*/sql/*.sql"))
    }
    return {
        name: f"{shared_ctes}\nSELECT * FROM (\n{statement.replace('{amended_terms}', amended_ctes)})"
        for name, statement in statements.items()
    }
