import pytest


@pytest.fixture(scope="session")
def rows(spark):
    """A table of made-up documents: texts in order, with or without other columns."""
    def build(texts, **more):
        names = list(more)
        data = [(i, t, *(more[n][i] for n in names)) for i, t in enumerate(texts)]
        kinds = "".join(f", {n} string" for n in names)
        return spark.createDataFrame(data, f"doc_id long, text string{kinds}")
    return build
