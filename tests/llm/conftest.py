from pathlib import Path

import pandas as pd
import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure) -> None:
    """Use enough partitions to exercise partition boundaries while keeping multi-stage jobs fast."""
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture(scope="session")
def sample_documents(sample_dir: str) -> pd.DataFrame:
    """Return the sample documents left-joined with their labels."""
    docs = pd.read_parquet(Path(sample_dir, "documents.parquet"))
    labels = pd.read_parquet(Path(sample_dir, "labels.parquet"))
    return docs.merge(labels, how="left")
