"""Quality rules by divergence from what a language looks like, with built-in functions alone.

A text has two histograms: its characters by class, and its words by which of a language's commonest they are. Each
is compared with language references by Jensen-Shannon distance. Symbol soup and shouting are far off in characters;
menus, tag lists and keyword stuffing lack the small words of prose. A histogram of few items is mostly noise, so
each test has a minimum length, and an allowance for chance that shrinks as the text grows.

The verdict is one expression on a row, so assessing a corpus shuffles nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.corpus import validate_broadcast_size, sanitize_text
from meterflow.operators.skew import estimate_size_in_bytes
from meterflow.session import staged

SPACE = r"\x20\x09-\x0D"
LOWERCASE_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
UPPERCASE_LETTERS = r"\p{Lu}\p{Lt}"
DIGITS = r"\p{N}"
PUNCTUATION = r"[\p{P}&&[^#%&*@\\_{}]]"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

# The commonest words of some languages, commonest first.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er",
    "en": "the of and to a in is that for it was on with as he be by at this are from or have not",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o",
    "fr": "de la le et les des en à un du une que est pour qui dans a par plus pas au sur ne il",
    "it": "di e il la che in a per un del è non della con le una i si da al dei nel più alla",
    "nl": "de van het een en in is dat op te voor met die zijn niet aan er ook als om door bij hij naar",
    "pt": "de a o que e do da em um para com não uma os no se na por é mais as dos como ao",
}
# The usual shares in prose of white space, small letters, capitals, digits, punctuation and the rest.
PROSE_CHAR_DISTRIBUTION = (0.165, 0.775, 0.025, 0.005, 0.03, 0.0)
# The same in prose that is full of figures, such as dates, prices and phone numbers.
NUMERIC_CHAR_DISTRIBUTION = (0.15, 0.63, 0.02, 0.15, 0.05, 0.0)

REFERENCE_SCHEMA = "struct<lang: string, characters: array<double>, words: map<string, double>, universal: boolean>"


@dataclass(frozen=True)
class LanguageReference:
    """The shares of each character class and of the common words in a language.

    A `universal` reference is tried on every text, so that a missing or wrong `lang` does no harm. Others are tried
    only on the texts of their `lang`.
    """

    lang: str
    characters: Sequence[float]
    words: dict[str, float]
    universal: bool = False


@dataclass(frozen=True)
class QualityRules:
    """The limits on a text. Distances run from 0 to 1, and are tested only from the given lengths on."""

    least_words: int = 10
    most_repeat_percent: int = 20
    character_distance: float = 0.16
    characters_to_judge: int = 80
    word_distance: float = 0.31
    words_to_judge: int = 30


def _estimate_zipf_frequencies(words: str) -> dict[str, float]:
    """By Zipf's law, the word of rank r has a share of about 0.1 / (r + 0.7)."""
    return {word: 0.1 / (rank + 0.7) for rank, word in enumerate(words.split(), 1)}


BUILT_IN_REFERENCES = (
    *(
        LanguageReference(
            lang,
            PROSE_CHAR_DISTRIBUTION,
            _estimate_zipf_frequencies(words),
            universal=True,
        )
        for lang, words in COMMON_WORDS.items()
    ),
    LanguageReference(
        "en",
        NUMERIC_CHAR_DISTRIBUTION,
        _estimate_zipf_frequencies(COMMON_WORDS["en"]),
        universal=True,
    ),
)


def assess_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """`doc_id`, the measures and the verdict `kept` for every row of `doc_id`, `text` and `lang`, repeated or not.

    `base_failed` says that a text has too few words, as a null or empty one does, or too many in windows of five
    that it repeats. Otherwise it is kept unless it is too far from the nearest reference in characters or in words.
    `nearest_lang` names the nearest in words, or the first by name of equally near ones. Where no reference
    applies, the distances are null and reject nothing.
    """
    return docs.select(
        "doc_id", F.inline(F.array(_build_assessment(references, rules)))
    )


def keep(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """The rows that `assess` keeps, with all their columns."""
    return docs.filter(_build_assessment(references, rules)["kept"])


def build_references(docs: DataFrame) -> list[LanguageReference]:
    """The built-in references, which no flood of copies or junk can shift, and learned ones for other languages."""
    return [
        *BUILT_IN_REFERENCES,
        *learn_references(docs.filter(~F.col("lang").isin(*COMMON_WORDS))),
    ]


def learn_references(
    docs: DataFrame, common_words: int = 24
) -> list[LanguageReference]:
    """A reference for each non-null `lang` with a word, from all its texts. Ties go to the word that sorts first."""
    texts = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    text = F.col("text")
    classes = range(len(PROSE_CHAR_DISTRIBUTION))
    measures = _bind_once(
        _words(text),
        lambda words: _named_struct(
            n=F.size(words),
            of=_count_character_classes(
                text, words, _strip_lowercase_and_whitespace(text)
            ),
        ),
    )
    totals = (
        texts.select("lang", F.inline(F.array(measures)))
        .groupBy("lang")
        .agg(
            F.sum("n").alias("n_words"),
            F.array(*(F.sum(F.col("of")[at]) for at in classes)).alias("classes"),
        )
    )
    commonest = (
        texts.select("lang", F.explode(_words(text)).alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("lang").orderBy(F.desc("count"), "word")
            ),
        )
        .filter(F.col("rank") <= common_words)
        .groupBy("lang")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word", "count"))).alias("words")
        )
    )
    with staged(totals.join(commonest, "lang"), "references") as table:
        validate_broadcast_size(
            docs.sparkSession, estimate_size_in_bytes(table), "The language references"
        )
        return [
            LanguageReference(
                lang,
                [n / sum(counts) for n in counts],
                {word: words[word] / n_words for word in sorted(words)},
            )
            for lang, n_words, counts, words in sorted(table.collect())
        ]


def jensen_shannon(shares: Column, reference: Column) -> Column:
    """The distance, in bits, between two distributions. Bins that either leaves empty may be left out of both."""

    def common(p: Column, q: Column) -> Column:
        return F.when(
            (p > 0) & (q > 0), p * F.log2((p + q) / p) + q * F.log2((p + q) / q)
        ).otherwise(0.0)

    return F.sqrt(
        F.greatest(
            1 - _array_sum(F.zip_with(shares, reference, common)) / 2, F.lit(0.0)
        )
    )


def _bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute `value` once for `use`. The optimizer may copy a column into a loop, but not a lambda's variable."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _named_struct(**columns: Column) -> Column:
    return F.struct(*(column.alias(name) for name, column in columns.items()))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{SPACE}]"), "")


def _build_assessment(
    references: Sequence[LanguageReference], rules: QualityRules
) -> Column:
    listed = F.from_json(
        F.lit(json.dumps([asdict(reference) for reference in references])),
        f"array<{REFERENCE_SCHEMA}>",
    )
    tried = F.filter(
        listed,
        lambda reference: reference.universal | (reference.lang == F.col("lang")),
    )
    vocabulary = sorted({word for reference in references for word in reference.words})

    def measure(text: Column, words: Column, marks: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
        return _named_struct(
            words=F.size(words).cast("long"),
            characters=F.length(text).cast("long"),
            classes=_count_character_classes(text, words, marks),
            symbols=_count_characters(marks, SYMBOLS),
            dup_lines=_bind_once(
                lines, lambda some: F.size(some) - F.size(F.array_distinct(some))
            ).cast("long"),
            repeats=_count_repeated_words(words).cast("long"),
            common=_bind_once(
                F.filter(words, lambda word: word.isin(vocabulary)), _histogram
            ),
        )

    def verdict(text: Column, by_characters: Column, nearest: Column) -> Column:
        failed = (text.words < rules.least_words) | (
            100 * text.repeats > rules.most_repeat_percent * text.words
        )
        odd_characters = _exceeds_distance_limit(
            by_characters,
            rules.character_distance,
            text.characters,
            rules.characters_to_judge,
        )
        odd_words = _exceeds_distance_limit(
            nearest.distance, rules.word_distance, text.words, rules.words_to_judge
        )
        return _named_struct(
            n_words=text.words,
            word_chars=text.characters - text.classes[0],
            n_symbols=text.symbols,
            n_dup_lines=text.dup_lines,
            n_repeat_words=text.repeats,
            base_failed=failed,
            kept=~(failed | odd_characters | odd_words),
            character_distance=by_characters,
            word_distance=nearest.distance,
            nearest_lang=nearest.lang,
        )

    def compare(text: Column) -> Column:
        by_characters = F.transform(tried, lambda to: _character_distance(text, to))
        by_words = F.transform(
            tried,
            lambda to: _named_struct(distance=_word_distance(text, to), lang=to.lang),
        )
        nearest = F.when(
            text.words > 0,
            _named_struct(
                characters=F.array_min(by_characters), words=F.array_min(by_words)
            ),
        )
        return _bind_once(
            nearest, lambda least: verdict(text, least.characters, least.words)
        )

    def measures(text: Column) -> Column:
        return _bind_once(
            _words(text),
            lambda words: _bind_once(
                _strip_lowercase_and_whitespace(text),
                lambda marks: measure(text, words, marks),
            ),
        )

    return _bind_once(_bind_once(sanitize_text(), measures), compare)


def _exceeds_distance_limit(
    distance: Column, limit: float, items: Column, least_items: int
) -> Column:
    """Chance adds about a constant over the number of items to a squared distance. At the minimum, it doubles it."""
    allowed = limit**2 * (1 + F.try_divide(F.lit(least_items), items))
    return F.coalesce(
        (items >= least_items) & (distance * distance > allowed), F.lit(False)
    )


def _character_distance(text: Column, reference: Column) -> Column:
    return jensen_shannon(
        F.transform(text.classes, lambda n: n / text.characters), reference.characters
    )


def _word_distance(text: Column, reference: Column) -> Column:
    """The bins are the reference's common words, and one for all other words."""

    def distance(present: Column) -> Column:
        counts = F.array_append(
            present["n"].cast("array<double>"), text.words - _array_sum(present["n"])
        )
        usual = F.transform(present, lambda entry: reference.words[entry.word])
        usual_rest = 1 - _array_sum(F.map_values(reference.words))
        return jensen_shannon(
            F.transform(counts, lambda n: n / text.words),
            F.array_append(usual, usual_rest),
        )

    return _bind_once(
        F.filter(text.common, lambda entry: reference.words[entry.word].isNotNull()),
        distance,
    )


def _histogram(words: Column) -> Column:
    def entry(word: Column) -> Column:
        return _named_struct(
            word=word, n=F.size(words) - F.size(F.array_remove(words, word))
        )

    return F.transform(F.array_distinct(words), entry)


def _strip_lowercase_and_whitespace(text: Column) -> Column:
    """A text without its white space and small letters. Little is left, so further passes over it are cheap."""
    return F.regexp_replace(
        F.regexp_replace(text, "[a-z ]+", ""), f"[{SPACE}{LOWERCASE_LETTERS}]+", ""
    )


def _count_characters(marks: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(marks, f"[^{characters}]+", "")).cast("long")


def _count_character_classes(text: Column, words: Column, marks: Column) -> Column:
    """The number of characters in each class, in the order of `PROSE_CHARACTERS`."""

    def histogram(n: Column) -> Column:
        rest = n.marks - _array_sum(n.named).cast("long")
        return F.concat(
            F.array(n.text - n.in_words, n.in_words - n.marks), n.named, F.array(rest)
        )

    named = F.array(
        *(
            _count_characters(marks, characters)
            for characters in (UPPERCASE_LETTERS, DIGITS, PUNCTUATION)
        )
    )
    in_words = F.length(F.concat_ws("", words))
    return _bind_once(
        _named_struct(
            text=F.length(text), in_words=in_words, marks=F.length(marks), named=named
        ),
        histogram,
    )


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice or more.

    Most texts have no such window. In the others, sorting brings equal windows together: first all of them as
    numbers, with a checksum above the start, and then as text only those whose checksum occurs twice.
    """

    def twins(entries: Column, alike: Callable[[Column, Column], Column]) -> Column:
        def beside_one_alike(row: Column) -> Column:
            return F.filter(
                row,
                lambda one, at: alike(one, F.get(row, at - 1))
                | alike(one, F.get(row, at + 1)),
            )

        return _bind_once(F.sort_array(entries), beside_one_alike)

    def covered(starts: Column) -> Column:
        return _array_sum(
            F.transform(
                starts,
                lambda start, at: F.least(
                    start - F.get(starts, at - 1), F.lit(WINDOW_WORDS)
                ),
            )
        )

    def count(windows: Column) -> Column:
        numbers = F.transform(
            windows, lambda window, start: F.shiftleft(F.crc32(window), 31) + start
        )
        suspects = F.transform(
            twins(numbers, lambda a, b: a.bitwiseXOR(b) < 2**31),
            lambda n: (n % 2**31).cast("int"),
        )
        texts = F.transform(
            suspects, lambda start: _named_struct(text=windows[start], start=start)
        )
        repeated = F.sort_array(twins(texts, lambda a, b: a.text == b.text)["start"])
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows),
            _bind_once(repeated, covered),
        ).otherwise(0)

    window = " ".join(["[^ ]+"] * WINDOW_WORDS)
    return _bind_once(
        F.regexp_extract_all(
            F.concat_ws(" ", F.lit(""), words), F.lit(f" (?=({window}))")
        ),
        count,
    )
