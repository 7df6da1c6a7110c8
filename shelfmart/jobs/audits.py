"""Data quality checks that written rows must pass before they are published."""

from pyspark.sql import Column, DataFrame


class AuditError(RuntimeError):
    """Raised when written rows violate a constraint. The table keeps its previous contents."""


def require_no_violations(violations_df: DataFrame, problem: str) -> None:
    """Raise `AuditError` with sample rows if there are any violations."""
    # Sort to scan in one pass. Violations are rare, so a plain take() would scan incrementally.
    if sample_rows := violations_df.orderBy(*violations_df.columns).take(3):
        raise AuditError(f"{problem}: {sample_rows}")


def require_unique(df: DataFrame, *key_columns: Column | str, problem: str) -> None:
    """Raise `AuditError` if there are duplicate keys."""
    require_no_violations(df.groupBy(*key_columns).count().filter("count > 1"), problem)


def require_count(actual: int, expected: int, label: str) -> None:
    """Raise `AuditError` if the actual row count differs from the expected count."""
    if actual != expected:
        raise AuditError(f"Expected {expected} {label} but found {actual}.")
