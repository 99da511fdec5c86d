"""Reference SQL for validating query results against DuckDB.

Each package stores its specs in its ``sql`` folder, one file per result. Specs favour clarity over
performance and reference raw tables and other specs by name.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql_spec(name: str) -> str:
    """Load a spec as a self-contained statement, inlining referenced specs as subqueries.

    This lets a statement run a model on different input by shadowing a raw table with a CTE.
    """

    def inline_subquery(match: re.Match) -> str:
        keyword, relation, alias = match.groups()
        if relation not in SQL_FILES:
            return match.group()
        return f"{keyword} (\n{load_sql_spec(relation)}) AS {alias or relation}"

    sql = SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\b(FROM|JOIN) (\w+)\b(?!\.)(?: AS (\w+))?", inline_subquery, sql)
