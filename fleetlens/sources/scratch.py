"""Working folders for jobs that write intermediate or output tables.

They live under the session's checkpoint folder (``spark.checkpoint.dir``),
which on a cluster is shared storage every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from fleetlens.functions.ranking import ensure_checkpoint_dir


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint folder (created by the first write)."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/fleetlens/{purpose}-{uuid.uuid4().hex[:12]}"
