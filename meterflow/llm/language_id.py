"""Language identification with unigram models that marginalize over all segmentations.

Each language has its own distribution over the subword pieces of a fixed, public vocabulary. The forward algorithm
computes the probability of a text by summing over its segmentations. Pieces never cross word boundaries, so the sum
factorizes over words and each distinct word is scored once. Training runs expectation-maximisation (Kudo, 2018) on
the word counts of all training documents. Model size depends only on the vocabulary and the number of languages.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm import batches
from meterflow.llm.corpus import validate_broadcast_size, sanitize_text
from meterflow.llm.trie import Trie
from meterflow.session import staged

UNDETERMINED = "und"
LETTER = r"\p{L}"
# Fraction of each language's probability mass distributed uniformly, so unseen pieces have nonzero probability.
SMOOTHING = 1e-3
LATTICE_BYTES = 2**17
# Texts are tokenized one slice at a time, and words are deduplicated across this many slices before scoring.
SLICES_PER_SCORING_BATCH = 8
# Words of up to this many bytes are scored in linear space, provided their probability cannot underflow a double.
SHORT_WORD_BYTES = 40
_MIN_LOG_PROBABILITY = -650.0


def read_pieces(path: str) -> list[bytes]:
    """Read the vocabulary from a rank file in which each line starts with a base64-encoded piece."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
        if line.strip()
    ]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A unigram language classifier. `log_probabilities` has one row per piece and one column per language."""

    pieces: Trie
    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, vocabulary: Sequence[bytes], iterations: int = 3
    ) -> LanguageIdentifier:
        """Train on rows with a non-null `lang` and at least one word in `text`. Duplicates are counted separately."""
        pieces = sorted({*vocabulary, *(bytes([byte]) for byte in range(256))} - {b""})
        trie = Trie(pieces, 256)
        word_counts_df = (
            docs.filter(F.col("lang").isNotNull())
            .select(F.col("lang").cast("string"), sanitize_text().alias("text"))
            .mapInArrow(_count_words, "lang string, word string, n long")
            .groupBy("lang", "word")
            .agg(F.sum("n").alias("n"))
        )
        with staged(word_counts_df, "language-words") as staged_counts_df:
            langs_df = staged_counts_df.select("lang").distinct()
            validate_broadcast_size(
                docs.sparkSession,
                4 * len(pieces) * langs_df.count(),
                "The piece probabilities",
            )
            languages = tuple(sorted(row.lang for row in langs_df.collect()))
            model = cls(
                trie,
                languages,
                np.full(
                    (len(pieces), len(languages)), -np.log(len(pieces)), np.float32
                ),
            )
            for _ in range(iterations if languages else 0):
                model = model._improved(staged_counts_df)
        return model

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, the predicted language `lang_pred` and its posterior `score` for each row.

        Assumes a uniform prior. Returns 'und' with score 0 if the text has no letters or the model has no
        languages. Ties go to the language that sorts first.
        """
        max_bytes = SLICES_PER_SCORING_BATCH * self._slice_bytes
        prediction = batches.sliced_udf(
            self._likeliest, "lang_pred string, score double", max_bytes
        )(sanitize_text())
        return docs.select("doc_id", prediction.alias("guess")).select(
            "doc_id", "guess.*"
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each text under each language."""
        slices = list(batches.iter_slices(texts, self._slice_bytes)) or [slice(0)]
        tokenized = (
            batches.unpack(batches.extract_lowercase_words(texts[chunk]))
            for chunk in slices
        )
        encoded, offsets = zip(
            *(
                (words.dictionary_encode(), text_offsets)
                for words, text_offsets in tokenized
            )
        )
        encoded = pa.chunked_array(encoded).unify_dictionaries().chunks
        word_log_probs = self._word_likelihoods(encoded[0].dictionary)
        token_log_probs = (
            word_log_probs.take(np.asarray(words.indices), axis=0) for words in encoded
        )
        return np.concatenate(list(map(batches.sums_between, token_log_probs, offsets)))

    def _word_likelihoods(self, words: pa.Array) -> np.ndarray:
        word_log_probs = np.empty((len(words), len(self.languages)))
        for idx, is_short in self._runs(words):
            if is_short:
                word_log_probs[idx] = np.log(
                    ShortLattice(words.take(idx), self.pieces).totals(
                        self._probabilities
                    )
                )
            else:
                lattice = Lattice(words.take(idx), self.pieces)
                word_log_probs[idx] = lattice.forward(
                    self.log_probabilities, lattice.piece
                )[lattice.last]
        return word_log_probs

    @property
    def _slice_bytes(self) -> int:
        return batches.SLICE_BYTES // max(1, len(self.languages) // 8)

    @cached_property
    def _probabilities(self) -> np.ndarray:
        return np.exp(self.log_probabilities, dtype=np.float64, order="C")

    def _runs(self, words: pa.Array) -> Iterator[tuple[np.ndarray, bool]]:
        """Yield batches of word indices by descending length, each with a flag for whether `ShortLattice` applies."""
        # Every word can be segmented into single bytes, which gives a lower bound on its probability.
        cutoff = min(
            SHORT_WORD_BYTES,
            _MIN_LOG_PROBABILITY / self.log_probabilities.min(initial=-1) - 1,
        )
        lengths = np.asarray(pc.binary_length(words))
        order = np.argsort(-lengths, kind="stable")
        for idx, is_short in zip(
            np.split(order, [np.count_nonzero(lengths > cutoff)]), (False, True)
        ):
            for chunk in batches.iter_slices(words.take(idx), LATTICE_BYTES):
                yield idx[chunk], is_short

    def _likeliest(self, texts: pa.Array) -> pa.Array:
        lang_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            has_letter = np.asarray(pc.match_substring_regex(texts, LETTER))
            log_probs = self.log_likelihoods(texts)[has_letter]
            lang_idx[has_letter] = log_probs.argmax(axis=1)
            score[has_letter] = 1 / np.exp(
                log_probs - log_probs.max(axis=1, keepdims=True)
            ).sum(axis=1)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(lang_idx)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(score)], ["lang_pred", "score"]
        )

    def _improved(self, words: DataFrame) -> LanguageIdentifier:
        """Run one expectation-maximisation step, aggregating expected piece counts per language in Spark."""
        partial_counts_df = words.mapInArrow(
            self._expected_uses, "cell long, uses double"
        )
        totals = (
            partial_counts_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
        )
        expected_counts = np.zeros(self.log_probabilities.shape)
        expected_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
        probs = (1 - SMOOTHING) * expected_counts / expected_counts.sum(
            axis=0
        ) + SMOOTHING / len(expected_counts)
        return LanguageIdentifier(
            self.pieces, self.languages, np.log(probs).astype(np.float32)
        )

    def _expected_uses(
        self, word_counts: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        expected_counts = np.zeros(self.log_probabilities.size)
        for batch in word_counts:
            lang_idx = np.asarray(pc.index_in(batch["lang"], pa.array(self.languages)))
            n = np.asarray(batch["n"])
            for idx, is_short in self._runs(batch["word"]):
                lattice = (ShortLattice if is_short else Lattice)(
                    batch["word"].take(idx), self.pieces
                )
                flat_idx = (
                    lattice.piece * len(self.languages) + lang_idx[idx][lattice.word]
                )
                weights = self._probabilities if is_short else self.log_probabilities
                np.add.at(
                    expected_counts,
                    flat_idx,
                    lattice.shares(weights.ravel(), flat_idx) * n[idx][lattice.word],
                )
        nonzero_idx = np.flatnonzero(expected_counts)
        yield pa.record_batch(
            {"cell": nonzero_idx, "uses": expected_counts[nonzero_idx]}
        )


class ShortLattice:
    """A `Lattice` for short words that uses raw probabilities. Words must be sorted by descending length.

    Edges are generated in topological order, which avoids both a sort and a per-edge logarithm.
    """

    def __init__(self, words: pa.Array, trie: Trie):
        data, offsets = batches.unpack_bytes(pc.binary_replace_slice(words, 0, 0, " "))
        self._sizes = np.diff(offsets)
        # (start, end, word indices, piece IDs) for the matches at each span, ordered by start and end.
        self._spans = []
        for start in range(self._sizes[0]):
            word_idx = np.flatnonzero(self._sizes > start)
            node, end = np.zeros_like(word_idx), start
            while len(word_idx):
                node, piece_ids = trie.step(node, data[offsets[word_idx] + end])
                end = end + 1
                matched = np.flatnonzero(piece_ids >= 0)
                self._spans.append((start, end, word_idx[matched], piece_ids[matched]))
                active = np.flatnonzero((node > 0) & (self._sizes[word_idx] > end))
                word_idx, node = word_idx[active], node[active]
        self.word, self.piece = map(np.concatenate, list(zip(*self._spans))[2:])

    def totals(self, probs: np.ndarray) -> np.ndarray:
        """Return each word's probability summed over all segmentations. `probs` has one row per piece."""
        return self._backward(
            [probs.take(piece_ids, axis=0) for *_, piece_ids in self._spans]
        )[0]

    def shares(self, probs: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each edge given its word. Edge weights are `probs[row_idx]`."""
        weights = np.split(
            probs[row_idx],
            np.cumsum([len(piece_ids) for *_, piece_ids in self._spans[:-1]]),
        )
        beta = self._backward(weights)
        alpha = [1 / beta[0], *map(np.zeros_like, beta[1:])]
        posteriors = []
        for (start, end, word_idx, _), weight in zip(self._spans, weights):
            incoming = alpha[start][word_idx] * weight
            alpha[end][word_idx] += incoming
            posteriors.append(incoming * beta[end][word_idx])
        return np.concatenate(posteriors)

    def _backward(self, weights: list[np.ndarray]) -> list[np.ndarray]:
        """Return the backward probabilities at each byte position, for the words long enough to reach it."""
        beta = []
        for position in range(self._sizes[0] + 1):
            beta.append(
                np.zeros(
                    (np.count_nonzero(self._sizes >= position), *weights[0].shape[1:])
                )
            )
            beta[-1][np.count_nonzero(self._sizes > position) :] = 1
        for (start, end, word_idx, _), weight in zip(self._spans[::-1], weights[::-1]):
            path_probs = beta[end].take(word_idx, axis=0) * weight
            if len(word_idx) and word_idx[-1] < len(word_idx):
                beta[start][: len(word_idx)] += path_probs
            else:
                beta[start][word_idx] = beta[start].take(word_idx, axis=0) + path_probs
        return beta


class Lattice:
    """A segmentation lattice for space-prefixed words, with one node per byte boundary and one edge per piece."""

    def __init__(self, words: pa.Array, trie: Trie):
        data, offsets = batches.unpack_bytes(pc.binary_replace_slice(words, 0, 0, " "))
        self.word, start, end, self.piece = trie.find(data, offsets)
        self.source, self.target = start + self.word, end + self.word
        self.first = offsets[:-1] + np.arange(len(words))
        self.last = offsets[1:] + np.arange(len(words))

    def forward(self, log_probs: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
        """Return the forward log probability of each node. Edge weights are `log_probs[row_idx]`."""
        return self._sweep(
            self.source,
            self.target,
            self.target - self.first[self.word],
            log_probs,
            row_idx,
        )

    def backward(self, log_probs: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
        """Return the backward log probability of each node, over all paths to the end of its word."""
        return self._sweep(
            self.target,
            self.source,
            self.last[self.word] - self.source,
            log_probs,
            row_idx,
        )

    def shares(self, log_probs: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each edge given its word."""
        alpha = self.forward(log_probs, row_idx)
        beta = self.backward(log_probs, row_idx)
        return np.exp(
            alpha[self.source]
            + log_probs[row_idx]
            + beta[self.target]
            - alpha[self.last][self.word]
        )

    def _sweep(self, source, target, step, log_probs, row_idx) -> np.ndarray:
        """Compute node log probabilities in increasing `step` order, vectorized across all words."""
        node_scores = np.zeros((self.last[-1] + 1, *log_probs.shape[1:]))
        order = np.argsort(step * len(node_scores) + target)
        source = source[order]
        row_idx = row_idx[order]
        offsets = batches.find_run_boundaries(target[order])
        first_edges = order[offsets[:-1]]
        nodes = target[first_edges]
        for low, high in pairwise(
            batches.find_run_boundaries(step[first_edges]).tolist()
        ):
            incoming = slice(offsets[low], offsets[high])
            path_scores = node_scores[source[incoming]] + log_probs[row_idx[incoming]]
            node_scores[nodes[low:high]] = np.logaddexp.reduceat(
                path_scores, offsets[low:high] - offsets[low]
            )
        return node_scores


def _count_words(docs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[chunk] for batch in docs for chunk in batches.iter_slices(batch["text"])
    ):
        for language in rows["lang"].unique():
            words = batches.extract_lowercase_words(
                rows["text"].filter(pc.equal(rows["lang"], language))
            )
            word, n = words.flatten().value_counts().flatten()
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(word)),
                    "word": word.cast(language.type),
                    "n": n,
                }
            )
