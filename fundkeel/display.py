"""Console previews of DataFrames."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame


def show(title: str, rows: DataFrame, count: int = 10) -> None:
    """Print the first ``count`` rows to stderr, keeping stdout free for the job's result."""
    sys.stderr.write(
        f"{title}:\n{rows.limit(count).toArrow().to_pandas().to_string(index=False)}\n"
    )
