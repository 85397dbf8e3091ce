"""Reference SQL for DuckDB that states what deterministic jobs return.

Each ``sql/<job>.sql`` file reads the warehouse tables as views named after
them and returns the rows the job of the same name must return.  The SQL is
written independently of the Spark plans (for example, the stock ledger as a
recursive step-by-step CTE rather than the closed form the Spark job uses), so
agreement between the two is a real check.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL, for every job with a reference statement."""
    folder = resources.files("shelfsight.jobs") / "sql"
    return {f.name[:-4]: f.read_text() for f in sorted(folder.iterdir(), key=lambda f: f.name)
            if f.name.endswith(".sql")}
