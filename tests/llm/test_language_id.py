import random
import zlib
from collections import Counter

from marketloom.llm.language_id import identify_languages, train_language_model
from marketloom.llm.queries import document_languages, read_table
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns

# Synthetic languages. Languages in the same family differ by only one syllable.
SYLLABLES = {
    "es": "la de ra co mi ción",
    "pt": "la de ra co mi ção",
    "it": "la de ra co mi zione",
    "de": "en ge st ver sch",
    "nl": "en ge st ver ijk",
    "xx": "ка ло ми",
}


def texts(seed, docs_per_language):
    rng = random.Random(seed)
    return [
        (
            doc_id,
            " ".join("".join(rng.choices(syllables.split(), k=3)) for _ in range(25)),
            language,
        )
        for language, syllables in SYLLABLES.items()
        for doc_id in range(docs_per_language)
    ]


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    pdf = (
        document_languages(spark, sample_dir)
        .join(read_table(spark, sample_dir, "documents"), "doc_id")
        .toPandas()
    )
    assert list(pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in pdf.doc_id
    ]
    assert (pdf.lang == pdf.lang_pred)[pdf.held_out].mean() > 0.98
    assert pdf.score.between(0, 1).all()


def test_distinguishes_languages_within_a_family(spark):
    model = train_language_model(documents(spark, texts(0, 60)), max_examples=25)
    assert sorted(model.families) == [("de", "nl"), ("es", "it", "pt"), ("xx",)]
    assert len(model.machines) == 3 + 1 + 3
    predictions = collect_rows(
        identify_languages(documents(spark, texts(1, 20)), model), "lang", "lang_pred"
    )
    assert sum(label == prediction for label, prediction in predictions) >= 0.98 * len(
        predictions
    )

    mostly_dutch = texts(2, 1)[0][1] + " " + " ".join([texts(2, 1)[4][1]] * 3000)
    assert collect_rows(
        identify_languages(documents(spark, [mostly_dutch]), model), "lang_pred"
    ) == [("nl",)]


def test_handles_edge_cases_and_clashing_columns(spark):
    extra_rows = [(1, "12 + 3!", "de"), (2, "und so", "de"), (3, "x", None)]
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS + extra_rows))
    result = identify_languages(docs, train_language_model(docs)).collect()
    assert len(result) == len(EDGE_CASE_ROWS) + 3 and {row.label for row in result} == {
        "mine"
    }
    undetermined = Counter(
        (row.doc_id, row.score) for row in result if row.lang_pred == "und"
    )
    assert undetermined == Counter(
        (doc_id, 0) for doc_id in (9001, 9002, 9003, None, 1)
    )
    assert {row.lang_pred for row in result} == {"und", "en", "de"}


def test_handles_single_language_and_empty_input(spark):
    empty_docs = documents(spark, [])
    english_docs = documents(spark, ["some words"])
    assert collect_rows(
        identify_languages(english_docs, train_language_model(english_docs)),
        "lang_pred",
        "score",
    ) == [("en", 1)]
    assert collect_rows(
        identify_languages(english_docs, train_language_model(empty_docs)),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert (
        identify_languages(empty_docs, train_language_model(english_docs)).count() == 0
    )
