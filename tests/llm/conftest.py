import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from texts, with ids from 1 and an extra column that clashes with working names."""
    def make(texts, **columns):
        rows = [(i, t, *(c[i - 1] for c in columns.values()), "extra") for i, t in enumerate(texts, 1)]
        names = ", ".join(f"{c} {'string' if c != 'n' else 'int'}" for c in columns)
        return spark.createDataFrame(rows, f"doc_id bigint, text string{', ' + names if names else ''}, mark string")
    return make
