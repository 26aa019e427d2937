"""A smoothed unigram baseline for evaluating language models."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm import batches
from meterflow.llm.blocks import BlockedCorpus
from meterflow.session import materialize


def score(corpus: BlockedCorpus) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens` and `base_score` for every row.

    A text's tokens are its ASCII-lowercased words plus an end-of-sequence (EOS) token; a null or empty text has only
    EOS. With N training tokens and vocabulary size V, a token seen c times scores log10((c + 0.5) / (N + (V + 1) / 2)).
    Rows are not deduplicated.
    """
    counts = materialize(
        corpus.counts(batches.lower_words, "string").where(F.col("n") > 0),
        "word-counts",
    )
    num_words, vocab_size = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
    ).first()
    num_eos = corpus.docs.where("trains").count()
    num_tokens = num_words + num_eos
    denominator = num_tokens + (vocab_size + (num_eos > 0) + 1) / 2

    def build_scorer(vocab: pa.Table) -> Callable[[pa.Array], dict]:
        vocab_index = pd.Index(vocab["key"].to_numpy())
        log_probs = np.log10((np.append(vocab["n"], 0) + 0.5) / denominator)

        def score_batch(texts: pa.Array) -> dict:
            words, offsets = batches.unpack(batches.lower_words(texts))
            encoded = words.dictionary_encode()
            word_ids = vocab_index.get_indexer(np.asarray(encoded.dictionary))[
                np.asarray(encoded.indices)
            ]
            return {
                "n_tokens": np.diff(offsets) + 1,
                "n_known": batches.sums_between(word_ids >= 0, offsets).astype(np.int64)
                + (num_eos > 0),
                "train_tokens": np.full(len(texts), num_tokens),
                "base_score": batches.sums_between(log_probs[word_ids], offsets)
                + np.log10((num_eos + 0.5) / denominator),
            }

        return score_batch

    schema = "n_tokens long, n_known long, train_tokens long, base_score double"
    return corpus.score(batches.lower_words, counts, build_scorer, schema)
