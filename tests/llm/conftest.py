import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def odd_documents(spark):
    from made_up import COLUMNS, odd_rows, with_clashes

    return with_clashes(spark.createDataFrame(odd_rows(), COLUMNS))


@pytest.fixture(scope="session")
def no_documents(spark):
    from made_up import COLUMNS

    return spark.createDataFrame([], COLUMNS)
