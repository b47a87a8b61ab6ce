"""Tests for language identification accuracy on unseen texts."""

import pytest
from pyspark.sql.functions import lit

from tests.builders import frame
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import SYLLABLES, documents, prose, with_conflicting_columns
from tillbook.llm import queries
from tillbook.llm.language_id import LanguageIdentifier

SCHEMA = "text string, lang string"
TRAINING_ROWS = [(prose(150, n, lang), lang) for lang in SYLLABLES for n in range(40)]


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    invalid_rows = [(None, "xx"), ("12 34", "xx"), ("no language given", None)]
    return LanguageIdentifier.fit(frame(spark, SCHEMA, TRAINING_ROWS + invalid_rows))


def test_held_out_accuracy_on_sample_corpus(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    docs = queries.read_table(spark, data_dir, "documents")
    held_out = (
        queries.document_languages(spark, data_dir)
        .where("held_out")
        .join(docs, "doc_id")
    )
    rates = held_out.selectExpr(
        "avg(int(lang_pred = lang))", "avg(int(accepted))"
    ).first()
    assert min(rates) >= 0.98


def test_identifies_short_and_very_long_texts(spark, identifier):
    rows = [(prose(4, f"new {n}", lang), lang) for lang in SYLLABLES for n in range(20)]
    rows += [(text.upper(), lang) for text, lang in rows]
    # The prefix is in another language, so a correct prediction requires the full text.
    rows.append((f"{prose(20_000, 0, 'ka')} {prose(400_000, 0, 'lo')}", "lo"))
    predictions = identifier.predict(frame(spark, SCHEMA, rows))
    assert predictions.where(
        "lang_pred = lang AND accepted AND score <= 1"
    ).count() == len(rows)


def test_rejects_low_margin_and_breaks_ties_by_language_frequency(spark, identifier):
    unknown_language = identifier.predict(
        documents(spark, [(1, "выдуманные слова другого языка")])
    )
    assert not unknown_language.first().accepted
    same_text_rows = [(prose(99, 0), lang) for lang in ("aa", "zz", "zz")]
    tied = LanguageIdentifier.fit(frame(spark, SCHEMA, same_text_rows)).predict(
        frame(spark, SCHEMA, same_text_rows)
    )
    assert_same_rows(tied.drop("text", "lang"), [("zz", 0.0, False)] * 3)


def test_dictionaries_are_bounded_and_independent_of_row_order(spark):
    model, reversed_model = (
        LanguageIdentifier.fit(
            frame(spark, SCHEMA, rows), sample_documents=9, dictionary_bytes=900
        )
        for rows in (TRAINING_ROWS, TRAINING_ROWS[::-1])
    )
    assert model == reversed_model
    assert [len(content) for content in model.dictionaries.values()] == [900] * 3


def test_edge_case_rows(spark, identifier):
    assert set(identifier.dictionaries) == set(SYLLABLES)
    docs = documents(
        spark, [(1, None), (1, None), (None, ""), (2, "12 ½ € \U0001f600 ...")]
    )
    predictions = identifier.predict(
        with_conflicting_columns(docs, "score", "lang_pred")
    )
    assert (
        collect_rows(predictions.select("lang_pred", "score", "accepted"))
        == [("und", 0.0, False)] * 4
    )
    assert identifier.predict(docs.where(lit(False))).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", False)), (TRAINING_ROWS[:3], ("ka", True))]
)
def test_fit_with_zero_or_one_language(spark, rows, expected):
    model = LanguageIdentifier.fit(frame(spark, SCHEMA, rows))
    predictions = model.predict(documents(spark, [(1, prose(20, "new"))]))
    assert collect_rows(predictions.select("lang_pred", "accepted")) == [expected]
