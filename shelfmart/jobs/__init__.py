"""Batch jobs that write to the warehouse. Each is safe to rerun if interrupted at any point."""

from typing import Any

# Summary metrics for a job run. Detailed reports are stored as tables.
Report = dict[str, Any]
