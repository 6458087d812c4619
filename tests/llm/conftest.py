import pytest

from clearance.session import ensure_checkpoint_dir


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from rows of (doc_id, text, lang, source), with extra columns whose names operators use inside."""
    ensure_checkpoint_dir(spark)
    schema = "doc_id long, text string, lang string, source string, id string, node string, shard string, row string"

    def make(rows):
        return spark.createDataFrame([(*r, "x", None, "y", "z") for r in rows], schema)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Made-up rows: nulls in every column, empty, blank, repeated and very long texts, repeated ids."""
    long = " ".join(f"word{i % 7919}" for i in range(60_000))
    rows = [
        (1, "The Cat sat on the mat, and the dog sat by the door.", "en", "a"),
        (2, "the cat sat on the mat, and the dog sat by the door.", "en", "b"),
        (3, None, None, None),
        (4, "", "en", "a"),
        (5, " \n\t ", "en", None),
        (None, "Un chat gris dort sur le tapis devant la porte.", "fr", "b"),
        (6, "Un chat gris dort sur le tapis devant la porte.", None, "b"),
        (7, long, "en", "a"),
        (8, long + " end", "en", "a"),
        (9, "É<|endoftext|>x_y é ÀÉ 日本語 12 don't", "fr", "a"),
        (9, "É<|endoftext|>x_y é ÀÉ 日本語 12 don't", "fr", "a"),
        (9, "12345 !!! ...", None, "a"),
    ]
    return make_docs(rows)
