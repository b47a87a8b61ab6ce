"""End-to-end pipeline test with injected bad records, and edge-case tests for each stage."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.builders import frame
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    SYLLABLES,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = prose(14, "question")
NOTICE = prose(6, "notice")


def doc(doc_id, text, lang="ka") -> tuple:
    return doc_id, text, lang, None, None if text is None else len(text)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    benchmark = frame(spark, "item_id long, text string", [(1, QUESTION)])
    benchmark.write.parquet(str(path / "benchmark.parquet"))
    return str(path)


@pytest.fixture
def apply(spark, folder):
    def run_stage(stage, rows: list[tuple]):
        docs = with_conflicting_columns(
            frame(spark, SCHEMA, rows), "key", "accepted", "n_dropped", "ids"
        )
        result = stage(spark, docs, folder)
        assert result.dtypes == docs.dtypes[:5]
        return result

    return run_stage


def test_drops_bad_records_and_preserves_clean_documents(
    spark, folder, byte_vocabulary
):
    clean_rows = [
        doc(n, prose(100 + 40 * n, n, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 8)
    ]
    rows = [
        doc(n, f"{text}\n{NOTICE}" if n < 6 else text, lang)
        for n, text, lang, *_ in clean_rows
    ]
    rows += [doc(100, None), doc(101, "1234 ..."), doc(102, clean_rows[9][1])]
    rows += [
        doc(103, apply_random_edits(clean_rows[12][1], 3, 0)),
        doc(104, f"{prose(80, 104)} {QUESTION}"),
    ]
    frame(spark, SCHEMA, rows).write.parquet(f"{folder}/documents.parquet")

    tokens_by_doc = {}
    tokenizer = Tokenizer.from_str(byte_vocabulary.definition)
    for chunk in sorted(corpus_pipeline.run(spark, folder).collect()):
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    texts = {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    }
    assert texts == {doc_id: text for doc_id, text, *_ in [rows[0], *clean_rows[1:]]}


def test_language_id_stage(apply):
    labelled_rows = [
        doc(n, prose(300, n, lang), lang) for n, lang in enumerate([*SYLLABLES] * 2)
    ] * 2
    unlabelled_text = prose(100_000, "new", "lo")
    rows = [
        *labelled_rows,
        doc(None, unlabelled_text, None),
        doc(7, None),
        doc(8, ""),
        doc(9, "чужое письмо", None),
    ]
    result = apply(corpus_pipeline.keep_clear_languages, rows)
    assert_same_rows(result, [*labelled_rows, doc(None, unlabelled_text, "lo")])


def test_line_dedup_stage(apply):
    bodies = {None: "a", 2: "b", 3: prose(100_000, 0)}
    unchanged_rows = [doc(1, f"{NOTICE}\nfirst", None)] * 2 + [
        doc(5, None),
        doc(6, " "),
    ]
    rows = [
        *unchanged_rows,
        doc(4, NOTICE),
        *(doc(n, f"{NOTICE}\n{body}") for n, body in bodies.items()),
    ]
    result = apply(corpus_pipeline.drop_boilerplate, rows)
    assert_same_rows(
        result, [*unchanged_rows, *(doc(*entry) for entry in bodies.items())]
    )


def test_near_dedup_stage(apply):
    long_text = prose(100_000, 0)
    short_text = prose(50, 1)
    expected = [
        doc(1, long_text),
        doc(2, short_text, None),
        doc(None, "alone"),
        doc(3, "an id that is shared"),
    ]
    expected += [doc(5, None), doc(5, None), doc(6, ""), doc(7, "")]
    rows = [
        *expected,
        doc(3, apply_random_edits(long_text, 9, 0)),
        doc(None, short_text),
        expected[1],
        expected[2],
    ]
    assert_same_rows(apply(corpus_pipeline.drop_near_duplicates, rows), expected)


@pytest.mark.usefixtures("outgrown")
def test_decontamination_stage(apply):
    expected = [doc(1, "clean", None)] * 20 + [doc(None, ""), doc(2, None)]
    rows = [
        *expected,
        doc(1, QUESTION),
        doc(None, f"{prose(100_000, 0)} {QUESTION.upper()}"),
    ]
    assert_same_rows(apply(corpus_pipeline.drop_contaminated, rows), expected)


def test_packing_stage(spark, folder):
    rows = [doc(1, None), doc(1, None), doc(None, "", None), doc(2, " a" * 2048)]
    docs = with_conflicting_columns(frame(spark, SCHEMA, rows), "ids", "length")
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    expected = [(1, 1), (1, 1), (None, 1), (2, 1), (2, 1024), (2, 1024)]
    assert_same_rows(packed.select("doc_id", "length"), expected)


@pytest.mark.parametrize("name", dict(corpus_pipeline.PIPELINE_STAGES))
def test_stage_handles_empty_input(spark, folder, name):
    assert dict(corpus_pipeline.PIPELINE_STAGES)[name](
        spark, frame(spark, SCHEMA, []), folder
    ).isEmpty()
