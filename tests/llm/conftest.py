import os

import pytest

from gleanery.llm.tokens import vocabulary_path


@pytest.fixture(scope="session")
def vocabulary():
    """Return a function that resolves a vocabulary name to its file path."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return vocabulary_path


@pytest.fixture
def small_batches(configure):
    """Make even a small table span multiple shuffle partitions and Arrow batches."""
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
        }
    )
