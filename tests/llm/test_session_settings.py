"""Test that operators do not modify the Spark session configuration. All texts are synthetic."""

from corate.llm import bpe
from corate.llm.queries import default_vocabulary
from corate.llm.toxicity import classify_toxicity
from corate.llm.unigram import unigram_scores
from corate.session import use_small_batches
from tests.support import make_df

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_operators_do_not_set_arrow_batch_size(spark):
    session = spark.newSession()
    vocabulary = default_vocabulary()
    session.conf.unset(MAX_BATCH_BYTES_KEY)
    rows = [(1, "one two", "en"), (2, "two three", "en")]
    docs_df = make_df(session, rows, "doc_id bigint, text string, lang string")
    labels_df = make_df(session, [(1, 0), (2, 1)], "doc_id bigint, toxic int")
    results = [
        bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary),
        unigram_scores(docs_df, docs_df),
        classify_toxicity(docs_df, labels_df),
    ]
    assert [len(df.collect()) for df in results] == [2, 2, 2]
    assert session.conf.get(MAX_BATCH_BYTES_KEY, None) is None


def test_use_small_batches_does_not_override_configured_batch_size(spark):
    session = spark.newSession()
    use_small_batches(session)
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "8m"
    session.conf.set(MAX_BATCH_BYTES_KEY, "32m")
    use_small_batches(session)
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "32m"
