"""Reading corpus tables and small helpers shared by the corpus operators."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_LIBRARY_ROOT = str(Path(__file__).resolve().parents[2])


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``).

    Python workers of a local session also find this library where the driver found it.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", _LIBRARY_ROOT)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spare_names(df: DataFrame, *names: str) -> list[str]:
    """The names, with underscores added until none clashes with a column of ``df``."""
    taken = {c.lower() for c in df.columns}
    spare = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        spare.append(name)
    return spare
