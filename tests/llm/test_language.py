import pytest
from pyspark.sql.functions import col, when

from tallyhouse.llm.language import LanguageModel
from tallyhouse.llm.reports import document_languages
from tallyhouse.llm.tables import read_corpus
from tests.building import read_rows
from tests.llm.corpus import index_by_id, create_df

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark, medium) -> LanguageModel:
    return LanguageModel.fit(read_corpus(spark, medium, "documents"))


def test_identifies_held_out_documents_without_label_leakage(spark, medium):
    predicted = index_by_id(document_languages(spark, medium))
    held_out = [
        doc
        for doc in read_rows(medium, "documents")
        if predicted[doc["doc_id"]]["held_out"]
    ]
    assert sum(
        predicted[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out
    ) >= 0.96 * len(held_out)
    assert all(0 <= row["score"] <= 1 for row in predicted.values())
    assert sum(row["rejected"] for row in predicted.values()) <= 0.02 * len(predicted)

    masked_lang = when(
        col("doc_id").isin([doc["doc_id"] for doc in held_out]), "xx"
    ).otherwise(col("lang"))
    relabelled_df = (
        read_corpus(spark, medium, "documents")
        .withColumn("lang", masked_lang)
        .repartition(5)
    )
    assert (
        index_by_id(document_languages(spark, {"documents": relabelled_df}))
        == predicted
    )


def test_scores_full_text_and_rejects_low_margin_predictions(spark, model, documents):
    english, german = (
        " ".join(doc["text"] for doc in documents if doc["lang"] == lang)
        for lang in ("en", "de")
    )
    texts = [
        english[:10_000] + german * 10,
        german.upper(),
        "文字化けした文章です",
        None,
        "",
        "12 + 3 = 15 😀",
    ]
    result = index_by_id(
        model.identify(
            create_df(spark, enumerate(texts), extra=["score", "lang_pred", "other"])
        )
    )
    predictions = [
        (result[doc_id]["lang_pred"], result[doc_id]["rejected"])
        for doc_id in range(len(texts))
    ]
    assert predictions == [
        ("de", False),
        ("de", False),
        ("en", True),
        *[("und", True)] * 3,
    ]
    assert result[3] == {
        "doc_id": 3,
        "text": None,
        "score": 0,
        "lang_pred": "und",
        "other": "other",
        "rejected": True,
    }


def test_single_language_model_rejects_out_of_vocabulary_text(spark):
    text = "the quick brown fox jumps over the lazy dog"
    rows = [
        (None, text, "en"),
        (None, text, "en"),
        (2, None, "de"),
        (3, "zzyzx qwv", None),
    ]
    docs_df = create_df(spark, rows, LABELLED_SCHEMA)
    result_df = (
        LanguageModel.fit(docs_df)
        .identify(docs_df)
        .select("doc_id", "lang_pred", "rejected")
    )
    assert set(map(tuple, result_df.collect())) == {
        (None, "en", False),
        (2, "und", True),
        (3, "en", True),
    }


def test_untrained_model_rejects_only_texts_without_letters(spark):
    model = LanguageModel.fit(create_df(spark, [], LABELLED_SCHEMA))
    result_df = model.identify(create_df(spark, [(1, "some words"), (2, "42")])).select(
        "doc_id", "lang_pred", "rejected"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, "und", False),
        (2, "und", True),
    ]
    assert model.identify(create_df(spark, [])).isEmpty()
