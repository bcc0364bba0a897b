"""Plain SQL statements of what the jobs return.

Each job with an exactly defined result has a ``.sql`` file of the same name beside its code, in
DuckDB's dialect. The jobs never run these; the tests do, as an independent second opinion.
"""

from pathlib import Path
from string import Template

PACKAGE_DIR = Path(__file__).parent


def load_statement(name: str, *other_folders: Path) -> str:
    """Return the text of ``name.sql``, with each ``${other}`` replaced by that statement."""
    found = [
        path
        for folder in (PACKAGE_DIR, *other_folders)
        for path in folder.rglob(f"{name}.sql")
    ]
    if len(found) != 1:
        raise LookupError(f"expected one file named {name}.sql, found {len(found)}")
    template = Template(found[0].read_text(encoding="utf-8"))
    return template.substitute(
        {
            part: load_statement(part, *other_folders)
            for part in template.get_identifiers()
        }
    )
