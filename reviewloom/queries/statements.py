"""Reference implementations of the queries in DuckDB SQL.

Each `.sql` file contains one SELECT and may reference another by its file name. The statements are
written for clarity rather than for scale.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from html import unescape
from html.entities import html5
from pathlib import Path

from reviewloom.lexicons import PERSONAL_CARE

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def read_sql_files(folder: Path = Path(__file__).parent) -> dict[str, str]:
    """Return the contents of every `.sql` file under `folder`, keyed by file stem."""
    return {
        file.stem: file.read_text("utf-8") for file in sorted(folder.rglob("*.sql"))
    }


def build_statement(name: str, extra_ctes: Mapping[str, str] | None = None) -> str:
    """Build a self-contained statement for the named query, with its dependencies as CTEs.

    `extra_ctes` supplies additional named SELECTs, which may override a table.
    """
    available_ctes = {
        **_build_constant_ctes(),
        **read_sql_files(),
        **(extra_ctes or {}),
    }
    clauses = []

    def add_cte(cte_name: str) -> None:
        query = available_ctes.pop(cte_name)
        for dependency in _TABLE_REFERENCE_PATTERN.findall(query):
            if dependency in available_ctes:
                add_cte(dependency)
        clauses.append(f"{cte_name} AS (\n{query})")

    add_cte(name)
    return "WITH " + ",\n".join(clauses) + f"\nSELECT * FROM {name}"


def _build_constant_ctes() -> dict[str, str]:
    lexicons = {
        "skin_type": PERSONAL_CARE.skin_types,
        "concern": PERSONAL_CARE.concerns,
    }
    label_phrases = [
        (kind, label, rank, phrase)
        for kind, lexicon in lexicons.items()
        for rank, (label, phrases) in enumerate(lexicon.items())
        for phrase in phrases
    ]
    entities = {**html5, **{f"#{code}": unescape(f"&#{code};") for code in range(0xA0)}}
    return {
        "domain_keywords": _build_values_query(
            "keyword", zip(PERSONAL_CARE.domain_keywords)
        ),
        "complaint_phrases": _build_values_query(
            "phrase", zip(PERSONAL_CARE.complaints)
        ),
        "label_phrases": _build_values_query(
            "kind, label, label_rank, phrase", label_phrases
        ),
        "html_entities": _build_values_query(
            "entity, code_points",
            ((name, [*map(ord, text)]) for name, text in entities.items()),
        ),
    }


def _build_values_query(columns: str, rows: Iterable[Sequence]) -> str:
    values_sql = ",".join(f"({','.join(map(repr, row))})" for row in rows)
    return f"SELECT * FROM (VALUES {values_sql}) AS constants({columns})\n"
