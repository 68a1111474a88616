import re

import pytest

from tests.llm.made_up import EDGE_CASE_ROWS, EDGE_CASE_SCHEMA


@pytest.fixture(scope="session")
def corpus_dir(sample):
    return sample.dir


@pytest.fixture(scope="session")
def documents(spark, corpus_dir):
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(EDGE_CASE_ROWS, EDGE_CASE_SCHEMA).coalesce(2)


@pytest.fixture(scope="session")
def docs_of(spark):
    """Return a factory that builds a documents DataFrame from (doc_id, text) pairs."""
    return lambda rows: spark.createDataFrame(
        list(rows), "doc_id long, text string"
    ).coalesce(3)


@pytest.fixture
def shuffled_texts(configure):
    """Return a helper that runs a query with auto-broadcast disabled and counts the rows in each shuffle of ``text``."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def get_shuffle_row_counts(node) -> list[int]:
        children = [node.children().apply(i) for i in range(node.children().size())]
        is_text_shuffle = node.nodeName() == "Exchange" and re.search(
            r"\btext#", node.output().toString()
        )
        node_counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if is_text_shuffle
            else []
        )
        return node_counts + [
            n_rows for child in children for n_rows in get_shuffle_row_counts(child)
        ]

    def measure_text_shuffles(df) -> list[int]:
        configure({"spark.sql.adaptive.enabled": "false"})
        df.collect()
        return get_shuffle_row_counts(df._jdf.queryExecution().executedPlan())

    return measure_text_shuffles
