"""DuckDB reference queries that define each job's expected output over views of the source tables.

The queries share no code with the jobs, and the tests compare their results. Each file is named after
the result it computes, and can include another file as a subquery with a ``$name`` placeholder.
"""

from importlib.resources import files
from string import Template


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    )


def build_query(name: str) -> str:
    """Load the named query and recursively expand its placeholders into subqueries."""
    template = Template(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return template.substitute(
        {
            subquery: f"(\n{build_query(subquery)})"
            for subquery in template.get_identifiers()
        }
    )
