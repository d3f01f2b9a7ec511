"""Tables published to the shared folder once per session and input folder.

Downstream jobs read the published Parquet instead of recomputing the plan,
which also cuts lineage: a retry after an executor loss restarts from files.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sitelens.session import run_folder

_PUBLISHED: dict[tuple, str] = {}


def _stamp(base: str, inputs: Sequence[str]) -> tuple:
    if "://" in base and not base.startswith("file:"):
        return ()
    root = base[len("file:"):] if base.startswith("file:") else base
    out = []
    for name in inputs:
        p = os.path.join(root, f"{name}.parquet")
        out.append(os.path.getmtime(p) if os.path.exists(p) else None)
    return tuple(out)


def published(spark: SparkSession, name: str, base: str, inputs: Sequence[str],
              build: Callable[[], DataFrame]) -> DataFrame:
    """Write ``build()`` once under the shared folder and return the written table."""
    key = (spark.sparkContext.applicationId, name, base, _stamp(base, inputs))
    if key not in _PUBLISHED:
        path = run_folder(spark, name)
        build().write.mode("overwrite").parquet(path)
        _PUBLISHED[key] = path
    return spark.read.parquet(_PUBLISHED[key])


def published_path(spark: SparkSession, name: str, base: str, inputs: Sequence[str]) -> str | None:
    return _PUBLISHED.get((spark.sparkContext.applicationId, name, base, _stamp(base, inputs)))
