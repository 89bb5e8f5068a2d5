"""SQL statements that state what the jobs return, for checking them in DuckDB.

Each job with a statement has a `.sql` file of the same name beside its code.
A statement may read the maps and a few shared intermediate results by name;
`statement(name)` puts the ones it reads in front as common table expressions.
The statements run over the input tables registered as views under their names.
"""

from __future__ import annotations

import os
import re

PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

# Shared relations, each defined by a statement file; a later one may read an
# earlier one.
SHARED = [
    ("growth_map", "plans/growth_map.sql"),
    ("map_tile_pyramid", "jobs/map_tile_pyramid.sql"),
    ("topic_map", "plans/topic_map.sql"),
    ("first_per_title", "jobs/first_per_title.sql"),
    ("join_points_metadata_left", "jobs/join_points_metadata_left.sql"),
    ("period_counts", "jobs/period_counts.sql"),
    ("explore_growth_views", "jobs/explore_growth_views.sql"),
]

# Where the statements of jobs outside this folder live.
ELSEWHERE = {
    "topic_map": "plans/topic_map.sql",
    "growth_map": "plans/growth_map.sql",
    "growth_map_export": "plans/growth_map.sql",
    "topic_map_export": "plans/topic_map.sql",
    "nearest_neighbors_map": "operators/nearest_neighbors.sql",
    "metadata_stream_facets": "streaming/facet_counts.sql",
}


def _read(relative: str) -> str:
    with open(os.path.join(PACKAGE, relative), encoding="utf-8") as f:
        return f.read()


def _code(sql: str) -> str:
    return "\n".join(line.split("--", 1)[0] for line in sql.splitlines())


def _reads(sql: str, name: str) -> bool:
    return re.search(rf"\b{name}\b", _code(sql)) is not None


def names() -> list[str]:
    """Every job that has a statement."""
    here = os.path.join(PACKAGE, "jobs")
    found = {f[:-4] for f in os.listdir(here) if f.endswith(".sql")}
    return sorted(found | set(ELSEWHERE))


def statement(name: str) -> str:
    """The full statement of job `name`, with the shared relations it reads."""
    body = _read(ELSEWHERE.get(name, f"jobs/{name}.sql"))
    own = dict(SHARED).get(name)
    needed: list[tuple[str, str]] = []
    text = body
    for view, path in reversed(SHARED):
        if path == own:
            continue
        if _reads(text, view):
            sql = _read(path)
            needed.insert(0, (view, sql))
            text = text + "\n" + sql
    if not needed:
        return body
    ctes = ",\n".join(f"{view} AS (\n{sql}\n)" for view, sql in needed)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
