"""Tests for line deduplication with injected boilerplate. All notices and names are synthetic."""

from collections import Counter

import pytest

from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import documents, prose, with_conflicting_columns, words
from tillbook.llm import queries
from tillbook.llm.line_templates import drop_recurring_lines

COPYRIGHT_NOTICE = "All rights reserved."


@pytest.mark.usefixtures("either_route")
def test_drops_templates_with_variable_fields_and_keeps_prose(spark):
    def make_boilerplate(n: int) -> list[str]:
        return [
            (
                COPYRIGHT_NOTICE
                if n % 2
                else f"  {COPYRIGHT_NOTICE.replace(' ', chr(9))}\r"
            ),
            f"2021-03-{n} page {n * 7} of 900",
            f"Posted by {'x' * (n + 1)} in the evening news",
            # Names and sections repeat, but each (name, section) pair is unique.
            f"Filed by {'abcdef'[n % 6]} under the heading {'uvwxyz'[n // 6]} today",
            f"{prose(30, 'terms')} {'y' * (n + 1)} {prose(30, 'more terms')}",
        ]

    # The bodies share only their token count and leading tokens.
    bodies = [f"Posted by {prose(5, n)}\n\n{prose(40, n)}" for n in range(36)]
    texts = [
        "\n".join([*make_boilerplate(n)[:2], body, *make_boilerplate(n)[2:]])
        for n, body in enumerate(bodies)
    ]
    cleaned = drop_recurring_lines(documents(spark, enumerate(texts)))
    assert_same_rows(cleaned, [(n, body, 8, 5) for n, body in enumerate(bodies)])


@pytest.mark.usefixtures("either_route")
def test_templates_allow_varying_leading_tokens_addresses_and_unicode_digits(spark):
    def make_boilerplate(n: int, name: str) -> list[str]:
        return [
            f"Hello {name}, welcome back to our site",
            f"{name} liked this post and shared it with {n} friends",
            f"Contact {name}@example.com",
            f"Source: https://example.com/{name}",
            f"Page {chr(ord('٠') + n)}",
            f"发布于{2000 + n}年",
        ]

    def make_content(n: int, name: str) -> str:
        """Build non-template lines: a sentence ending, a numeric row and a bare email address."""
        return f"{name} slept until the next day.\n{name} scored {n} 2 3 4 5\n{name}@example.com"

    names = ["x" * length for length in range(1, 10)]
    texts = [
        "\n".join([make_content(*args), *make_boilerplate(*args)])
        for args in enumerate(names)
    ]
    cleaned = drop_recurring_lines(documents(spark, enumerate(texts)))
    assert_same_rows(
        cleaned, [(n, make_content(n, name), 9, 6) for n, name in enumerate(names)]
    )


def test_varying_leading_tokens_in_one_distinct_text_do_not_form_template(spark):
    repetitive_text = "\n".join(
        f"{name} went down to the river at dawn" for name in "abcdefg"
    )
    rows = [(n, repetitive_text) for n in range(9)]
    assert_same_rows(
        drop_recurring_lines(documents(spark, rows)).select("doc_id", "text"), rows
    )


def test_min_documents_counts_distinct_texts(spark):
    texts = [f"in three\n{word}" for word in "abc"] + [
        f"in two\n{word}" for word in "de"
    ]
    texts += (
        ["a chorus\n" * 9] + ["a mirrored page"] * 9 + [f"{n} {n}" for n in range(9)]
    )
    cleaned = drop_recurring_lines(documents(spark, enumerate(texts)), min_documents=3)
    expected = [text.removeprefix("in three\n") for text in texts]
    assert_same_rows(cleaned.select("doc_id", "text"), list(enumerate(expected)))


def test_keep_first_retains_template_in_first_text_and_its_duplicates(spark):
    rows = [
        (doc_id, f"{COPYRIGHT_NOTICE}\n{word}")
        for doc_id, word in zip([None, 7, 3, 5, 9], "abcdc")
    ]
    cleaned = drop_recurring_lines(
        documents(spark, rows), min_documents=4, keep_first=True
    )
    expected = [(None, "a"), (7, "b"), rows[2], (5, "d"), rows[4]]
    assert_same_rows(cleaned.select("doc_id", "text"), expected)


def test_edge_case_rows(spark):
    lines = [f"{word} ." for word in words(50_000, 1, "be")]
    long_line = prose(300_000, 2)
    rows = [
        (1, None),
        (2, ""),
        (3, COPYRIGHT_NOTICE),
        (3, COPYRIGHT_NOTICE),
        (None, f"\n \n{COPYRIGHT_NOTICE}\n"),
    ]
    rows += [
        (4, f"\n{COPYRIGHT_NOTICE}\n".join(lines)),
        (4, f"{long_line}\n{COPYRIGHT_NOTICE}"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "text_key", "dropped", "a.b", "N_LINES"
    )
    cleaned = drop_recurring_lines(docs, min_documents=3)
    expected = [
        (1, None, 0, 0),
        (2, "", 1, 0),
        (3, "", 1, 1),
        (3, "", 1, 1),
        (None, "\n \n", 4, 1),
    ]
    expected += [(4, "\n".join(lines), 99_999, 49_999), (4, long_line, 2, 1)]
    assert_same_rows(cleaned.select("doc_id", "text", "n_lines", "n_dropped"), expected)
    assert set(collect_rows(cleaned.select("text_key", "dropped", "`a.b`"))) == {
        ("decoy",) * 3
    }
    assert drop_recurring_lines(documents(spark, [])).isEmpty()


def test_drops_repeated_lines_from_sample_corpus_without_python_udfs(spark, sample_dir):
    rows = collect_rows(
        queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    doc_freq = Counter(
        line for text in {text for _, text in rows} for line in set(text.split("\n"))
    )
    expected = [
        (
            doc_id,
            "\n".join(
                line
                for line in text.split("\n")
                if doc_freq[line] < 5 or not line.strip()
            ),
        )
        for doc_id, text in rows
    ]
    cleaned = queries.documents_without_boilerplate(spark, sample_dir)
    assert expected != rows
    assert get_physical_plan(cleaned.where("text != ''")).count("split(") == 1
    assert_same_rows(cleaned.select("doc_id", "text"), expected)
    assert not any(
        operator in get_physical_plan(cleaned)
        for operator in ("Python", "Pandas", "Arrow")
    )
