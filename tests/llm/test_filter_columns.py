"""Filters of documents keep every column as it came, whatever its name."""

from tidemark.llm import quality, toxicity


def test_filters_keep_columns_named_like_scores(spark):
    # made-up texts and labels
    rows = [(k, f"some plain words number {k} and more", "en", "web", "mine", "mine too", k, "x") for k in range(12)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, toxicity string, quality string, label int, id string"
    )
    labels = spark.createDataFrame([(k, 1, 0) for k in range(12)], "doc_id long, quality int, toxic int")
    for kept in (toxicity.drop_toxic(docs, labels), quality.drop_poor(docs, labels)):
        assert kept.schema == docs.schema
        assert sorted(map(tuple, kept.collect())) == rows
