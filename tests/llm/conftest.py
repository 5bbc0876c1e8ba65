import os

import pytest

#: Made up for the tests: odd texts that every operator has to take.
ODD_TEXTS = [None, "", " ", "\n\t", "word", "Ünïcödé ▁ text  with  spaces ", "12 34 !!", "a\x00b", "x" * 5000, "same words here again and again", "same words here again and again"]


@pytest.fixture
def odd_documents(spark):
    rows = [(i, t, "en" if i % 2 else None, "made up") for i, t in enumerate(ODD_TEXTS)] + [(None, "a row without an id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, rate string, digest string")


@pytest.fixture(scope="session")
def documents(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "documents.parquet"))
