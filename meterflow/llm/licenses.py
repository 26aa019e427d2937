"""License notice detection using an exact set-similarity join (Xiao et al., 2008).

Texts are split into overlapping blocks so that every template-length passage falls entirely within a block. Blocks
and templates are sets of tokens, where a token is a word bigram. A block matches a template if it contains at least
a threshold fraction of the template's tokens. With tokens sorted by ascending corpus frequency, the prefix, length
and positional filters prune most candidates without false negatives.

Texts are scanned once. The scan drops bigrams that appear in no template, since they cannot contribute to an overlap.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm import batches
from meterflow.llm.corpus import validate_broadcast_size, sanitize_text
from meterflow.llm.trie import Trie
from meterflow.operators.skew import lookup
from meterflow.session import materialize, staged

# Key phrases mapped to their labels. Every occurrence is reported.
KEY_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Creative Commons license abbreviations mapped to their full names.
CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# (label, text) pairs, where the text is a license name or a distinctive sentence from its standard notice.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "www.apache.org/licenses/LICENSE-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("cc0-1.0", "CC0 1.0 Universal"),
    ("gfdl", "GNU Free Documentation License"),
    ("gpl", "the GNU General Public License"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("reserved", "All rights reserved"),
    (
        "reserved",
        "No part of this publication may be reproduced, distributed or transmitted in any form",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    *((f"cc-{terms}-4.0", f"CC {terms} 4") for terms in CREATIVE_COMMONS),
    *(
        (f"cc-{terms}-4.0", f"Commons {name} 4")
        for terms, name in CREATIVE_COMMONS.items()
    ),
)


def detect_licenses(
    docs_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    key_phrases: Mapping[str, str] = KEY_PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return `doc_id`, `n_words`, key `phrases` and matching `notices` for each row, including duplicates.

    Words are split on ASCII punctuation, whitespace and control characters, ASCII-lowercased and indexed from 0.
    `phrases` holds the `word` and `label` of every occurrence. `notices` holds the `first_word`, `label` and
    `containment` of every matching block-template pair. Both arrays are sorted, and empty for null or empty text.
    """
    spark = docs_df.sparkSession
    template_words = _words(
        pa.array([text for _, text in templates], pa.string())
    ).to_pylist()
    if any(len(words) < 2 for words in template_words):
        raise ValueError("A template needs at least two words.")
    key_phrase_words = _words(pa.array(list(key_phrases), pa.string())).to_pylist()
    phrase_labels = dict(zip(map(tuple, key_phrase_words), key_phrases.values()))
    patterns = dict.fromkeys(
        [
            *phrase_labels,
            *(bigram for words in template_words for bigram in pairwise(words)),
        ]
    )
    phrase_to_id = {phrase: phrase_id for phrase_id, phrase in enumerate(patterns)}
    validate_broadcast_size(
        spark,
        sum(len(word) + 24 for phrase in patterns for word in phrase),
        "The templates",
    )
    hits_df = docs_df.select(
        "doc_id", _match_phrases(list(patterns)).alias("found")
    ).select("doc_id", "found.*")
    hits_df = materialize(hits_df, "phrases")

    stride = max(map(len, template_words), default=1)
    block_idx = F.floor(F.col("word") / stride)
    blocks_df = (
        hits_df.select("doc_id", F.inline("hits"))
        .select(
            "doc_id",
            "phrase",
            F.explode(F.sequence(F.greatest(block_idx - 1, F.lit(0)), block_idx)).alias(
                "block"
            ),
        )
        .select(
            F.struct("doc_id", "block").alias("block"), F.col("phrase").alias("token")
        )
    )
    template_rows = [
        ((template_id, label), phrase_to_id[bigram])
        for template_id, ((label, _), words) in enumerate(
            zip(templates, template_words)
        )
        for bigram in pairwise(words)
    ]
    templates_df = spark.createDataFrame(
        template_rows, "template struct<number: int, label: string>, token int"
    )
    notice = F.struct(
        (F.col("block.block") * stride).alias("first_word"),
        "template.label",
        "containment",
    )
    notices_df = (
        containment_join(blocks_df, templates_df, threshold)
        .groupBy(F.col("block.doc_id").alias("matched"))
        .agg(F.sort_array(F.collect_list(notice)).alias("notices"))
    )

    labels = F.lit(list(phrase_labels.values())).cast("array<string>")
    phrase_hits = F.filter("hits", lambda hit: hit.phrase < len(phrase_labels))
    phrases = F.transform(
        phrase_hits,
        lambda hit: F.struct(hit.word.alias("word"), labels[hit.phrase].alias("label")),
    )
    return hits_df.join(
        notices_df, F.col("doc_id").eqNullSafe(F.col("matched")), "left"
    ).select(
        "doc_id",
        "n_words",
        phrases.alias("phrases"),
        F.coalesce("notices", F.array()).alias("notices"),
    )


def containment_join(
    blocks_df: DataFrame, templates_df: DataFrame, threshold: float
) -> DataFrame:
    """Return every (`block`, `template`) pair whose `containment` is at least `threshold`.

    Containment is the fraction of the template's tokens found in the block. The inputs have one row per `block` or
    `template` and `token`. Duplicate rows count once and null tokens are ignored. Either side may be of any size.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    blocks_df = blocks_df.select("block", "token")
    templates_df = templates_df.select("template", "token")
    token_counts_df = (
        blocks_df.select("token")
        .union(templates_df.select("token"))
        .groupBy("token")
        .count()
    )
    with (
        staged(
            token_counts_df.join(templates_df, "token", "left_semi"), "token-order"
        ) as freq_df,
        staged(
            _build_prefix_index(
                _sort_tokens_by_frequency(templates_df, "template", freq_df), threshold
            ),
            "template-prefixes",
        ) as index_df,
        staged(
            _sort_tokens_by_frequency(blocks_df, "block", freq_df), "blocks"
        ) as block_sets_df,
    ):
        size = F.size("tokens")
        required_overlap = F.col("needed")
        min_overlap = index_df.agg(F.min(required_overlap)).first()[0] or 1
        prefixes_df = block_sets_df.filter(size >= min_overlap).select(
            "*",
            F.posexplode(F.slice("tokens", 1, size - min_overlap + 1)).alias(
                "position", "token"
            ),
        )
        length_filter = size >= required_overlap
        pos_filter = (
            F.least(
                size - F.col("position"), F.size("wanted") - F.col("wanted_position")
            )
            >= required_overlap
        )
        # Verify each pair only at its rarest shared token to avoid duplicate matches.
        is_first_match = ~F.arrays_overlap(
            F.slice("wanted", 1, F.col("wanted_position")), "tokens"
        )
        overlap = F.size(F.array_intersect("tokens", "wanted"))
        pairs_df = lookup(prefixes_df, index_df, ["token"], "inner").filter(
            length_filter & pos_filter & is_first_match
        )
        containment = (overlap / F.size("wanted")).alias("containment")
        return materialize(
            pairs_df.filter(overlap >= required_overlap).select(
                "block", "template", containment
            ),
            "matches",
        )


def _sort_tokens_by_frequency(
    tokens_df: DataFrame, key: str, freq_df: DataFrame
) -> DataFrame:
    """Collect the distinct `tokens` for each `key`, sorted by ascending frequency."""
    sorted_tokens = F.sort_array(F.collect_set(F.struct("count", "token")))["token"]
    return (
        lookup(tokens_df, freq_df, ["token"], "inner")
        .groupBy(key)
        .agg(sorted_tokens.alias("tokens"))
    )


def _build_prefix_index(templates_df: DataFrame, threshold: float) -> DataFrame:
    """Return one row per template prefix token. Any matching block must contain at least one of these tokens."""
    size = F.size("wanted")
    min_overlap = F.greatest(F.ceil(size * threshold - 1e-9), F.lit(1)).cast("int")
    prefix = F.posexplode(F.slice("wanted", 1, size - F.col("needed") + 1)).alias(
        "wanted_position", "token"
    )
    return (
        templates_df.withColumnRenamed("tokens", "wanted")
        .withColumn("needed", min_overlap)
        .select("*", prefix)
    )


def _words(texts: pa.Array) -> pa.Array:
    return batches.lower_words(texts, within=string.ascii_lowercase + string.digits)


def _match_phrases(phrases: Sequence[tuple[str, ...]]) -> Column:
    """Return a struct of the text's `n_words` and `hits`: the starting `word` index and `phrase` ID of each match."""
    word_to_id = {
        word: word_id for word_id, word in enumerate(sorted(set().union(*phrases)))
    }
    vocabulary = pa.array(list(word_to_id), pa.string())
    trie = Trie(
        [[word_to_id[word] for word in phrase] for phrase in phrases], len(vocabulary)
    )

    def find_hits(texts: pa.Array) -> pa.Array:
        words, offsets = batches.unpack(_words(texts))
        matches = trie.find(
            np.asarray(pc.index_in(words, vocabulary).fill_null(-1)), offsets
        )
        text_idx, start, _, phrase_ids = matches[
            :, np.argsort(matches[1], kind="stable")
        ]
        hits = pa.StructArray.from_arrays(
            [start - offsets[text_idx], phrase_ids.astype(np.int32)], ["word", "phrase"]
        )
        hits_per_text = batches.pack(hits, np.searchsorted(start, offsets))
        return pa.StructArray.from_arrays(
            [np.diff(offsets), hits_per_text], ["n_words", "hits"]
        )

    return batches.sliced_udf(
        find_hits, "n_words long, hits array<struct<word: long, phrase: int>>"
    )(sanitize_text())
