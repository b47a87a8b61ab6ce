"""Helpers for building small test corpora. All words and languages are synthetic."""

import random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tests.builders import frame
from tillbook.llm.tokenizing import Vocabulary

SYLLABLES = {
    "ka": "ka ki ko ru mi to sha nu ya zo".split(),
    "be": "ber ung sch ach eit lich ver ö pf en".split(),
    "lo": "lo ña ción qui ez ado rra í ue mente".split(),
}


def words(n_words: int, seed, lang: str = "ka") -> list[str]:
    """Generate random words of one to four syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def prose(n_words: int, seed, lang: str = "ka") -> str:
    """Generate a text of ``n_words`` random words."""
    return " ".join(words(n_words, seed, lang))


def apply_random_edits(text: str, n_edits: int, seed) -> str:
    """Randomly replace, delete or duplicate words in the text."""
    rng, tokens = random.Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + 1] = rng.choice(
            [words(1, rng.random()), [], [tokens[index]] * 2]
        )
    return " ".join(tokens)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return frame(spark, "doc_id long, text string", list(rows))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns whose names collide with an operator's own columns."""
    return df.selectExpr("*", *(f"'decoy' AS `{name}`" for name in names))


def token_ids(vocabulary: Vocabulary, texts: list[str | None]) -> list[np.ndarray]:
    """Encode each full text with the tokenizers library and append the EOS token id."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [np.array([*ids, vocabulary.end_id], "<u4") for ids in encoded]
