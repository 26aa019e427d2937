"""Synthetic test texts and pure-Python reference implementations of logic shared by the operators."""

import random
import re
import zlib

from tests.helpers import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "One two",
    "one  TWO\tthree\nfour five",
    "1234 5678 !!!",
    "İstanbul ΣΑΣ Straße é K \x00 \x1c \x85 \xa0   😀 中文没有空格",
    "it's <|endoftext|> <|ENDOFTEXT|>x<|startoftext|>",
    "a" * 3000,
    "la la " * 400,
]


def generate_prose(
    seed: int, num_words: int, syllables: str = "ba ko ri sen tu mal ne fi"
) -> str:
    """Generate sentences and lines of synthetic words mixed with English stop words."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    stop_words = "the of and to a in is that for it was on with as".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choices(
                stop_words, [1 / (rank + 2) for rank in range(len(stop_words))]
            )[0]
        return "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))

    sentences = [
        " ".join(generate_word() for _ in range(min(12, num_words - i))).capitalize()
        for i in range(0, num_words, 12)
    ]
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def generate_prose_with_words(seed: int, words_to_insert: list[str]) -> str:
    rng = random.Random(seed)
    words = generate_prose(seed, 60).split(" ")
    for word in rng.choices(words_to_insert, k=3):
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows with edge-case and very long texts, a duplicate row, and extreme and null IDs."""
    edge_case_id_rows = [
        (-(2**63), generate_prose(1, 30_000)),
        (2**63 - 1, "last"),
        (None, "no id"),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), (5, EDGE_CASE_TEXTS[5]), *edge_case_id_rows]


def documents(spark, rows, lang: str | None = "en"):
    """Build a documents DataFrame with extra columns whose names collide with those the operators create."""
    colliding_columns = "score string, ids string, fingerprint string, block string, key string, kept string, toxic string"
    records = [
        {"doc_id": doc_id, "text": text, "lang": lang, "score": "mine"}
        for doc_id, text in rows
    ]
    return make_df(
        spark, f"doc_id long, text string, lang string, {colliding_columns}", records
    ).coalesce(2)


def sort_by_id(rows) -> list[tuple]:
    return sorted(
        (tuple(row) for row in rows), key=lambda row: (row[0] is None, row[0])
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds
