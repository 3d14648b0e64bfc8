"""Reference SQL (DuckDB dialect) stating what some jobs return.

The statements read the raw input tables registered as views under their
own names and recompute a job's result independently of the Spark code;
the tests compare the two. Each constant is named for what it computes.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statements() -> dict[str, str]:
    """Job name to SQL text, for every ``sql/<job>.sql`` file.

    ``{measure_fact}`` inside a statement stands for the typed measure fact
    (the statement of ``load_health_measures``). The raw tables are views
    that expose ``file_row_number`` (the row's position in its file).
    """
    if not SQL_DIR.is_dir():
        return {}
    texts = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    fact = texts.get("load_health_measures", "")
    fact = "\n".join(line for line in fact.splitlines() if not line.startswith("--"))
    return {name: text.replace("{measure_fact}", fact) for name, text in texts.items()}
