"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each file computes what the job of the same name returns, over views named
after the landing tables. Tests compare the jobs with them.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


REFERENCE_QUERIES = [
    "parse_tab_labels",
    "cast_label_to_int",
    "upsert_current_labels",
    "label_conflicts",
    "parse_keyed_text",
    "cast_features_to_double",
    "upsert_current_keyed_features",
]
