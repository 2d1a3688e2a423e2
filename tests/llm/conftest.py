import pytest

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, lang, source) rows.

    The last column clashes with names that operators use themselves.
    """

    def build(*rows):
        full = [(r[0], r[1], *(r[2:] or (None, None)), None if r[1] is None else len(r[1]), "kept") for r in rows]
        return spark.createDataFrame(full, DOCUMENT)

    return build
