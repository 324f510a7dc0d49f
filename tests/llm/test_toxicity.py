"""Toxicity of passages; the insults are made up for the test."""

import pytest
from test_corpus_operators import frame, words

from lakeworks.llm import toxicity


def test_a_passage_of_words_that_occurred_before_counts(spark):
    rows = [(words(20, i) + (" nastyword uglyname" if i % 2 else ""), i % 2) for i in range(100)]
    labelled = spark.createDataFrame(rows, "text string, label int")
    texts = [f"{words(9, 500)} nastyword {words(9, 501)} uglyname {words(9, 502)} nastyword uglyname", f"{words(9, 500)} nastyword uglyname"]
    torn, plain = [r.score for r in toxicity.toxicity_scores(frame(spark, texts), labelled).orderBy("doc_id").collect()]
    assert torn == pytest.approx(plain) and plain > 0.5
