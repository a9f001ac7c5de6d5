"""License detection using an exact set-containment join and only built-in Spark functions."""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    exists,
    explode,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from skysift.functions.parsing import ascii_lower
from skysift.llm.corpus import materialize, select_texts
from skysift.operators.frames import constant, create_literal_df

# In lowercased text, every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
WORD = f"[^{_SEPARATORS}]+"


@dataclass(frozen=True)
class Template:
    """The text of a license notice and its license label."""

    label: str
    text: str


# Phrases that identify a license when their words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard notices and opening sentences of widely used licenses.
TEMPLATES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("gpl", "GNU General Public License"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "under the MIT License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    Template("mpl", "subject to the terms of the Mozilla Public License"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    containment: float = 0.9,
    stride: int = 32,
) -> DataFrame:
    """Detect license phrases and notices in each document.

    Blocks are sliding windows of ``2 * stride`` words that start every ``stride`` words, so a
    notice of up to ``stride`` words fits in one block regardless of line wrapping. A block matches
    a template if it contains at least a ``containment`` fraction of the template's distinct words,
    in any order.

    Returns one row per input row, including rows with duplicate or null ids:

    - ``doc_id, n_words``: null or empty text has no words and no matches.
    - ``n_base, first_word, last_word, base_labels``: the number of phrase matches, the zero-based
      word positions where the first and last start (null without a match), and their labels.
    - ``labels``: the sorted, distinct labels of matching phrases and templates.
    - ``score``: the maximum containment of a template match, 1 for a phrase match, 0 for neither.
    - ``notices``: per template label, the maximum containment, the number of matching blocks and
      the start position of the first one.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    template_words = [_tokenize(template.text) for template in templates]
    if not template_words or not all(
        0 < len(words) <= stride for words in template_words
    ):
        raise ValueError(
            f"templates of 1 to {stride} words are needed; raise stride for longer"
        )
    vocabulary = sorted({word for words in template_words for word in words})

    scanned = materialize(
        _tokenize_documents(docs, phrases, vocabulary, stride), "licenses"
    )
    blocks = scanned.select("row", posexplode("blocks").alias("block", "tokens"))
    notice = struct("label", "containment", "n_blocks", "first_word")
    notices = (
        _find_matching_blocks(
            blocks,
            templates,
            _sort_tokens_by_frequency(blocks, vocabulary),
            containment,
        )
        .groupBy("row", "label")
        .agg(
            F.max("containment").alias("containment"),
            count_distinct("block").alias("n_blocks"),
            (F.min("block").cast("long") * stride).alias("first_word"),
        )
        .groupBy("row")
        .agg(collect_list(notice).alias("notices"))
    )
    base_score = when(col("n_base") > 0, 1.0).otherwise(0.0)
    return (
        scanned.join(notices, "row", "left")
        .withColumn("notices", sort_array(coalesce("notices", array())))
        .select(
            *("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"),
            sort_array(array_union("base_labels", "notices.label")).alias("labels"),
            greatest(base_score, array_max("notices.containment")).alias("score"),
            "notices",
        )
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD, text.encode().lower().decode())


def _tokenize_documents(
    docs: DataFrame, phrases: Mapping[str, str], vocabulary: Sequence[str], stride: int
) -> DataFrame:
    """Match phrases and build blocks in a single pass. Blocks keep only template words."""
    # Splitting on the separators is several times faster than extracting the words.
    parts = split(ascii_lower(col("text")), f"[{_SEPARATORS}]+")
    words, strides = col("words"), col("strides")
    matches = [
        _find_phrase_positions(words, _tokenize(phrase), label)
        for phrase, label in phrases.items()
    ]

    def get_vocabulary_words(start: Column) -> Column:
        return F.filter(
            F.slice(words, start, stride), lambda word: word.isin(*vocabulary)
        )

    def union_next_stride(tokens: Column, index: Column) -> Column:
        return array_union(tokens, coalesce(get(strides, index + 1), array()))

    starts = sequence(lit(1), greatest(F.size(words), lit(1)), lit(stride))
    return (
        select_texts(docs)
        .select("doc_id", array_remove(parts, "").alias("words"))
        .select(
            "doc_id",
            F.size(words).cast("long").alias("n_words"),
            concat(
                constant([], "array<struct<start long, label string>>"), *matches
            ).alias("at"),
            transform(starts, get_vocabulary_words).alias("strides"),
        )
        .select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            "n_words",
            F.size("at").cast("long").alias("n_base"),
            array_min("at.start").alias("first_word"),
            array_max("at.start").alias("last_word"),
            sort_array(array_distinct("at.label")).alias("base_labels"),
            transform(strides, union_next_stride).alias("blocks"),
        )
    )


def _find_phrase_positions(words: Column, phrase: list[str], label: str) -> Column:
    """Return a ``(start, label)`` struct for each occurrence of the phrase."""
    starts = F.filter(
        sequence(lit(0), F.size(words) - 1),
        lambda start: F.slice(words, start + 1, len(phrase)) == lit(phrase),
    )
    matches = when(array_contains(words, phrase[0]), starts).otherwise(array())
    return transform(
        matches, lambda i: struct(i.alias("start"), lit(label).alias("label"))
    )


def _sort_tokens_by_frequency(
    blocks: DataFrame, vocabulary: Sequence[str]
) -> list[str]:
    """Sort the vocabulary by descending block frequency, collecting at most one row per word."""
    words = blocks.select(explode("tokens").alias("word"))
    counts = dict(words.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (-counts.get(word, 0), word))


def _template_prefixes(
    templates: Sequence[Template], token_order: Sequence[str], containment: float
) -> list[dict]:
    """Build prefix-filter rows from each template's rarest tokens; a match needs at least one."""
    token_ranks = {word: rank for rank, word in enumerate(token_order, 1)}
    prefixes = []
    for template in templates:
        tokens = sorted(
            {token_ranks[word] for word in _tokenize(template.text)}, reverse=True
        )
        min_overlap = math.ceil(Fraction(str(containment)) * len(tokens))
        row = {"label": template.label, "template": tokens, "needed": min_overlap}
        prefixes += [
            {"token": token, **row} for token in tokens[: len(tokens) - min_overlap + 1]
        ]
    return prefixes


def _find_matching_blocks(
    blocks: DataFrame,
    templates: Sequence[Template],
    token_order: Sequence[str],
    containment: float,
) -> DataFrame:
    """Return ``row, block, label, containment`` per block-template match, possibly duplicated."""
    prefixes = _template_prefixes(templates, token_order, containment)
    schema = "token long, label string, template array<long>, needed int"
    prefix_index = create_literal_df(blocks.sparkSession, prefixes, schema)
    prefix_words = sorted({token_order[prefix["token"] - 1] for prefix in prefixes})
    min_size = min(prefix["needed"] for prefix in prefixes)

    size = F.size("tokens")
    vocabulary = constant(token_order, "array<string>")
    token_ranks = transform("tokens", lambda word: array_position(vocabulary, word))
    block_prefix = F.slice("tokens", 1, size - min_size + 1)
    length_filter = size >= col("needed")
    # Enough tokens must remain from the rarest shared token onward to reach the required overlap.
    position_filter = size - col("position") >= col("needed")
    return (
        blocks.filter(
            (size >= min_size) & exists("tokens", lambda word: word.isin(*prefix_words))
        )
        .withColumn("tokens", sort_array(token_ranks, asc=False))
        .select("*", posexplode(block_prefix).alias("position", "token"))
        .join(broadcast(prefix_index), "token")
        .filter(length_filter & position_filter)
        .withColumn("overlap", F.size(array_intersect("tokens", "template")))
        .filter(col("overlap") >= col("needed"))
        .withColumn("containment", col("overlap") / F.size("template"))
        .select("row", "block", "label", "containment")
    )
