"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

A query that wraps a job runs it against a new warehouse in the session's checkpoint directory and
returns the job's output, so it shows the job's effect without modifying any existing table.

Most modules have a `_sql` counterpart that computes the same results in DuckDB SQL. The tests use
it as an independent reference implementation.
"""

from datetime import datetime

# The queries run their jobs with a fixed clock and seed so that results are reproducible.
AS_OF = datetime(2026, 1, 1)
SEED = 42

# The name of the crawled shop, stored on each enriched fact row.
DATA_SOURCE = "hieusach.example"
