import pytest
from pyspark.sql.udf import UserDefinedFunction

from tests.support import settings


@pytest.fixture
def without_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def without_python_tasks(monkeypatch):
    """Fail the test if it creates a Python UDF."""
    monkeypatch.setattr(
        UserDefinedFunction,
        "__init__",
        lambda *_, **__: pytest.fail("Rows left the JVM"),
    )
