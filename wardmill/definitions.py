"""Reference SQL definitions of job outputs.

Most jobs have a companion ``.sql`` file that computes the same result in DuckDB SQL, written for
readability rather than scale. Analysts use it as the definition of a measure, and the tests compare
the Spark job against it. A ``-- uses: a, b`` directive includes other files as CTEs with the same
names.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_definition_sql(name: str) -> str:
    """Return the query in ``<name>.sql`` with its transitive dependencies prepended as CTEs."""
    ctes = [
        f"{dep} AS (\n{_load_sql_files()[dep]})"
        for dep in dict.fromkeys(_resolve_dependencies(name))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return [
        resolved for dep in direct_deps for resolved in _resolve_dependencies(dep)
    ] + [name]
