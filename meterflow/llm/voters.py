"""Lexicon and regex voters (labelling functions) for toxicity, and mining of additional lexicons.

A term is a lowercase word, or a stem such as ``idio*`` that matches all longer words with that prefix.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm import batches
from meterflow.session import staged

STEM_LENGTHS = (3, 4, 5, 7)
# Minimum support: fewer occurrences are not enough evidence that a term is toxic.
MIN_TERM_OCCURRENCES = 5

# Common abusive words, by category and language.
LEXICONS = {
    "insults": "idiot idiots moron morons imbecile loser losers jerk fool clown dumbass cretin dimwit".split(),
    "contempt": "stupid dumb pathetic worthless useless disgusting ugly vile brainless idiotic moronic".split(),
    "dehumanising": "scum scumbag trash garbage filth vermin parasite parasites subhuman lowlife".split(),
    "profanity": "fuck fuck* shit shitty bullshit bitch bitch* asshole bastard cunt dickhead wanker".split(),
    "abuse_de": "arschloch dummkopf vollidiot trottel abschaum scheiße wichser schlampe".split(),
    "abuse_fr": "connard connasse salaud salope abruti crétin imbécile ordure merde".split(),
    "abuse_es": "idiota imbécil estúpido gilipollas pendejo cabrón escoria mierda".split(),
}

# Hostile phrases and writing styles, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|just an?|a (?:complete|total))\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|screw you|(?:nobody|no one) (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:kill yourself|(?:will|'ll|gonna) (?:kill|hurt|destroy) you|you deserve to (?:die|suffer))\b",
    "hatred": r"(?i)\bi (?:hate|despise) (?:you|them|all)\b",
    "masked_word": r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[*$]{2}hole)",
    "shouting": r"[A-Z]{3} [A-Z]{3,} [A-Z]{3,}!",
}

# The "dense" voter fires when lexicon matches, excluding the first, exceed this fraction of a text's words.
LEXICON_DENSITY_THRESHOLD = 0.005


class VoterEnsemble:
    """One voter per lexicon and pattern, plus one for multiple lexicon matches and one for high match density.

    `extra_terms` do not vote, but `read` still reports them. In `terms`, they come after the lexicon terms.
    """

    def __init__(
        self,
        lexicons: Mapping[str, Sequence[str]],
        patterns: Mapping[str, str],
        extra_terms: Sequence[str] = (),
    ):
        self.names = [*lexicons, "repeated", "dense", *patterns]
        lexicon_terms = set().union(*lexicons.values())
        self.terms = pa.array(
            [*sorted(lexicon_terms), *sorted(set(extra_terms) - lexicon_terms)],
            pa.string(),
        )
        self.listed_terms = len(lexicon_terms)
        self._patterns = list(patterns.values())
        # The last row is a sentinel for index -1 (no matching term).
        self._listed = np.zeros((len(self.terms) + 1, len(lexicons)), bool)
        for voter_idx, lexicon in enumerate(lexicons.values()):
            self._listed[:-1, voter_idx] = pc.is_in(
                self.terms, pa.array(lexicon, pa.string())
            )

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the vote matrix (one row per text), and the text index and term index of every term occurrence."""
        words, offsets = batches.unpack(batches.extract_lowercase_words(texts))
        encoded = words.dictionary_encode()
        terms_by_code = np.stack(
            [
                pc.index_in(form, self.terms).fill_null(-1)
                for form in _get_word_forms(encoded.dictionary)
            ],
            axis=1,
        )
        codes = np.asarray(encoded.indices)
        positions = np.flatnonzero((terms_by_code >= 0).any(axis=1)[codes])
        matched_terms = terms_by_code[codes[positions]]
        match_offsets = np.searchsorted(positions, offsets)

        in_lexicon = self._listed[matched_terms].any(axis=1)
        hit_counts = batches.sums_between(in_lexicon.any(axis=1), match_offsets)
        pattern_votes = [
            np.asarray(pc.match_substring_regex(texts, pattern))
            for pattern in self._patterns
        ]
        is_dense = hit_counts - 1 > LEXICON_DENSITY_THRESHOLD * np.diff(offsets)
        votes = [
            batches.sums_between(in_lexicon, match_offsets) > 0,
            hit_counts > 1,
            is_dense,
            *pattern_votes,
        ]
        match_idx, form_idx = np.nonzero(matched_terms >= 0)
        return (
            np.column_stack(votes).astype(np.int8),
            batches.offsets_to_parent_indices(match_offsets)[match_idx],
            matched_terms[match_idx, form_idx],
        )


def _get_word_forms(words: pa.Array) -> list[pa.Array]:
    """Return the words, followed by their stems of each length (null where a word is too short)."""
    lengths = pc.utf8_length(words)
    stems = [
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), "*", "")
        for n in STEM_LENGTHS
    ]
    return [
        words,
        *(
            pc.if_else(pc.greater(lengths, n), stem, None)
            for n, stem in zip(STEM_LENGTHS, stems)
        ),
    ]


def group_terms_by_form(terms: Sequence[str]) -> dict[str, list[str]]:
    """Group mined terms into lexicons: one for whole words and one per stem length."""
    lexicons: dict[str, list[str]] = {}
    for term in sorted(terms):
        lexicons.setdefault(
            f"mined_stems_{len(term) - 1}" if term.endswith("*") else "mined_words", []
        ).append(term)
    return lexicons


def mine_toxic_terms(
    examples: DataFrame, min_precision: float, max_terms: int
) -> list[str]:
    """Return up to `max_terms` terms that best identify toxic examples (`toxic` >= 0.5).

    A term must have at least `min_precision` of its occurrences in toxic examples, appear in two or more of them, and
    pass a likelihood-ratio test corrected for multiple comparisons. A rare term's toxic occurrences are deduplicated
    by their two neighbouring words, so that copies of a toxic text do not make all its rare words look toxic.
    """
    with staged(_aggregate_word_stats(examples), "word-uses") as word_stats:
        candidate_count = F.count_if(F.col("uses") >= MIN_TERM_OCCURRENCES)
        toxic_total, total, num_tests = word_stats.agg(
            F.sum("toxic"), F.sum("uses"), candidate_count + 1
        ).first()
        if not toxic_total or toxic_total == total:
            return []
        stems = [
            F.when(F.length("word") > n, F.concat(F.left("word", F.lit(n)), F.lit("*")))
            for n in STEM_LENGTHS
        ]
        term_stats = (
            word_stats.withColumn(
                "term", F.explode(F.array_compact(F.array("word", *stems)))
            )
            .groupBy("term")
            .agg(
                *(F.sum(n).alias(n) for n in ("uses", "toxic")),
                *(F.bit_or(n).alias(n) for n in ("places", "texts")),
            )
        )
        context_count = F.bit_count("places")
        base_rate = toxic_total / total
        toxic_count = F.when(context_count < 48, context_count).otherwise(
            F.col("toxic")
        )
        clean_count = F.col("uses") - F.col("toxic")
        precision = F.try_divide(toxic_count, toxic_count + clean_count)
        llr = toxic_count * F.log(precision / base_rate) + F.zeroifnull(
            clean_count * F.log((1 - precision) / (1 - base_rate))
        )
        has_support = (toxic_count >= MIN_TERM_OCCURRENCES) & (F.bit_count("texts") > 1)
        is_predictive = (
            has_support
            & (precision >= max(min_precision, base_rate))
            & (llr > math.log(num_tests))
        )
        return [
            row.term
            for row in term_stats.filter(is_predictive)
            .orderBy(llr.desc(), "term")
            .limit(max_terms)
            .collect()
        ]


def _aggregate_word_stats(examples: DataFrame) -> DataFrame:
    """Count each word's total (`uses`) and `toxic` occurrences.

    `places` and `texts` are 64-bit sketches of the distinct contexts and documents of the toxic occurrences.
    """

    def build_sketch(*columns: str) -> Column:
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(*columns), F.lit(64))
        )
        return F.bit_or(F.when(F.col("is_toxic"), bit).otherwise(0))

    def extract_word_contexts(texts: pa.Array) -> pa.Array:
        words, offsets = batches.unpack(batches.extract_lowercase_words(texts))
        encoded = words.dictionary_encode()
        hashes = np.array(
            [*map(zlib.crc32, encoded.dictionary.cast(pa.binary()).to_pylist())],
            np.int64,
        )[encoded.indices]
        prev_hash = np.roll(hashes, 1)
        next_hash = np.roll(hashes, -1)
        non_empty = np.diff(offsets) > 0
        prev_hash[offsets[:-1][non_empty]] = next_hash[offsets[1:][non_empty] - 1] = 0
        return batches.pack(
            pa.StructArray.from_arrays(
                [words, prev_hash << 31 ^ next_hash], ["word", "place"]
            ),
            offsets,
        )

    occurrences = batches.sliced_udf(
        extract_word_contexts, "array<struct<word: string, place: long>>"
    )(F.col("text"))
    return (
        examples.select(
            "doc_id", (F.col("toxic") >= 0.5).alias("is_toxic"), F.inline(occurrences)
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("uses"),
            F.count_if("is_toxic").alias("toxic"),
            build_sketch("word", "place").alias("places"),
            build_sketch("doc_id").alias("texts"),
        )
    )
