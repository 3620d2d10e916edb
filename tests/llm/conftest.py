import os

import pytest


@pytest.fixture(scope="session")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="session")
def texts(spark):
    """Builds a ``documents`` table from texts; a clashing extra column comes along."""
    return lambda *rows: spark.createDataFrame(
        [(i, t, "en", f"s{i % 3}", 7) for i, t in enumerate(rows)], "doc_id long, text string, lang string, source string, size int"
    )
