"""DuckDB statements that state what some jobs return.

Each ``<job>.sql`` file, kept beside the plan module of the job, is written from the job's
definition, over views named after the raw tables.  Tests compare a job with
its statement; jobs whose result has no exact statement have no file.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.dirname(os.path.abspath(__file__))


def oracle_statements() -> dict[str, str]:
    out = {}
    if os.path.isdir(SQL_DIR):
        for name in sorted(os.listdir(SQL_DIR)):
            if name.endswith(".sql"):
                with open(os.path.join(SQL_DIR, name)) as f:
                    out[name[:-4]] = f.read()
    return out
