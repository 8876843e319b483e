"""Named queries over a directory of input tables. Each takes ``(spark, data_dir)``.

Queries that run a job create new directories for it in the shared scratch space. Each module has a
companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as the reference.
"""

from datetime import UTC, datetime

# Default reference time for queries that are not passed ``now``.
AS_OF = datetime(2024, 4, 1, 19, tzinfo=UTC)
