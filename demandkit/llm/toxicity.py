"""Toxic span tagging with a conditional random field (CRF), and document scoring from its marginals.

The CRF is trained on token-level tags. When only document-level labels are available, `tag_by_cues`
derives weak token labels from the words that distinguish toxic documents. No word list is built in.
"""

import functools
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    count_if,
    exp,
    expr,
    inline,
    log,
    make_valid_utf8,
    try_divide,
    xxhash64,
    zeroifnull,
)

from demandkit.functions.batches import split_by_lengths
from demandkit.llm.columns import pack_columns, unpack_columns, text_or_empty
from demandkit.llm.crf import Tagger, minimise_lbfgs, token_features
from demandkit.llm.workers import (
    BoundedCache,
    slice_by_bytes,
    find_runs,
    broadcast_model,
    text_udf,
)
from demandkit.sources.folders import Scratch

TOKEN = re.compile(r"\w+")

# Minimum toxic-to-clean frequency ratio and minimum log-likelihood ratio for a cue.
_MIN_CUE_RATIO, _MIN_CUE_EVIDENCE = 20, 7.0
# A cue explains a document's label only if no other cue in it is stronger by more than this factor.
_CUE_DOMINANCE_RATIO = 3
_SEQUENCE_TOKENS = 12
_CUE_COUNTS_TYPE = pa.list_(
    pa.struct({"cue": "string", "words": "int32", "uses": "int32"})
)
_SPANS_TYPE = pa.list_(pa.struct({"start": "int64", "end": "int64"}))
_TAGS_TYPE = pa.struct({"evidence": pa.list_(pa.float64()), "toxic_spans": _SPANS_TYPE})


class ToxicityModel(NamedTuple):
    """A CRF tagger and the weights that map `_extract_score_features` output to log odds."""

    tagger: Tagger
    aggregation: tuple[float, ...] = (0.5, 3.0, 0.0)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 3_000,
    max_sequences: int = 8_000,
) -> ToxicityModel:
    """Train a model on `labels` (doc_id, toxic), using at most `max_documents` per class.

    The sampled documents are tagged in full, and the CRF is trained on up to `max_sequences`
    sequences with a cue and as many without. No other size limits apply.

    Sampling is deterministic. Null ids and labels are ignored. An id with conflicting labels is
    treated as toxic, and an id with several texts uses the first in sort order. Unless both
    classes are present, no token is tagged as toxic.
    """
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        matched_labels = scratch.write(
            valid_labels.groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
            .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        sampled_labels = broadcast(
            _stratified_sample(matched_labels, col("toxic"), ["doc_id"], max_documents)
        )
        texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
        texts_by_doc = texts.join(sampled_labels, "doc_id").groupBy("doc_id", "toxic")
        labelled_df = scratch.write(
            texts_by_doc.agg(expr("min(text) text")).drop("doc_id").distinct()
        )
        tagger = fit_tagger(
            scratch.write(tag_by_cues(labelled_df)), col("has_cue"), max_sequences
        )
        return _calibrate_model(
            tagger, labelled_df, dict(matched_labels.groupBy("toxic").count().collect())
        )


def tag_by_cues(labelled_df: DataFrame) -> DataFrame:
    """Convert (text, toxic) rows into short, weakly labelled sequences (tokens, tags, has_cue).

    Cues are the words and stems that distinguish toxic texts. All of them are collected to the
    driver, so `labelled_df` should be a sample. Every token of a clean text is tagged clean. In a
    toxic text, tokens with its strongest cues are tagged toxic. Its sequences with a weaker cue are
    dropped as ambiguous, as are toxic texts without any cue.
    """
    class_counts = dict(labelled_df.groupBy("toxic").count().collect())
    n_toxic = class_counts.get(True, 0)
    n_clean = class_counts.get(False, 0)
    toxic_freq = expr("sum(IF(toxic, words, 0))")
    clean_freq = expr("sum(IF(toxic, 0, words))")

    def llr_term(observed: Column, class_size: int) -> Column:
        expected = (toxic_freq + clean_freq) * class_size / max(n_toxic + n_clean, 1)
        return zeroifnull(observed * log(try_divide(observed, expected)))

    is_cue = (
        (count_if("toxic") > 1)
        & (toxic_freq * n_clean >= _MIN_CUE_RATIO * clean_freq * n_toxic)
        & (
            llr_term(toxic_freq, n_toxic) + llr_term(clean_freq, n_clean)
            >= _MIN_CUE_EVIDENCE
        )
    )
    cues = (
        labelled_df.select("toxic", _count_cues("text").alias("cues"))
        .select("toxic", inline("cues"))
        .groupBy("cue")
        .agg(expr("sum(IF(toxic, uses, 0))").alias("strength"), is_cue.alias("is_cue"))
        .filter("is_cue")
    )
    strengths = broadcast_model(
        labelled_df.sparkSession, {row.cue: row.strength for row in cues.collect()}
    )
    tag_partition = functools.partial(_tag_sequences, strengths=strengths)
    return labelled_df.mapInArrow(
        tag_partition, "tokens array<string>, tags array<boolean>, has_cue boolean"
    )


def fit_tagger(
    sequences: DataFrame, stratify_by: Column | None = None, max_sequences: int = 8_000
) -> Tagger:
    """Fit a tagger on a stratified sample of (tokens, tags) rows, up to `max_sequences` per stratum.

    `stratify_by` is a boolean column. It defaults to whether a sequence has a toxic tag.
    """
    stratify_by = array_contains("tags", True) if stratify_by is None else stratify_by
    sample = _stratified_sample(
        sequences, stratify_by, ["tokens", "tags"], max_sequences
    )
    rows = sorted(sample.select("tokens", "tags").collect())
    return Tagger.fit([row.tokens for row in rows], [row.tags for row in rows])


def tag_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the score and toxic_spans columns, computed only from each row's full text.

    A span [start, end), in code points, is a run of tokens with toxic probability of at least 0.5.
    The score, from 0 to 1, aggregates the marginals of all tokens. Null text is treated as empty
    and scores like a short text with no toxic evidence. Rows are scored independently, so
    duplicates are preserved and other columns pass through whatever they contain.
    """
    broadcast_tagger = broadcast_model(docs.sparkSession, model.tagger)
    tagged = pack_columns(
        docs, tags=_tag_texts(make_valid_utf8(text_or_empty()), tagger=broadcast_tagger)
    )
    log_odds = sum(
        col("evidence")[i] * weight for i, weight in enumerate(model.aggregation)
    )
    scored = tagged.select("row", "tags.*").withColumn(
        "score", 1 / (1 + exp(-log_odds))
    )
    return unpack_columns(scored, "score", "toxic_spans")


def _calibrate_model(
    tagger: Tagger, labelled_df: DataFrame, class_counts: dict[bool, int]
) -> ToxicityModel:
    """Tune the aggregation weights by logistic regression, reweighted to match `class_counts`."""
    features = _tag_texts(
        "text", tagger=broadcast_model(labelled_df.sparkSession, tagger)
    )["evidence"]
    model = ToxicityModel(tagger)
    rows = sorted(labelled_df.select("toxic", features).collect())
    if not rows:
        return model
    is_toxic, features = map(np.array, zip(*rows))
    sample_counts = Counter(is_toxic.tolist())
    weights = np.array(
        [class_counts[toxic] / sample_counts[toxic] for toxic in is_toxic.tolist()]
    )
    weights /= weights.mean()

    def loss_and_gradient(delta: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ (model.aggregation + delta)
        log_normalizer = np.logaddexp(0, log_odds)
        loss = weights @ (log_normalizer - is_toxic * log_odds) + delta @ delta / 2
        return (
            loss,
            weights * (np.exp(log_odds - log_normalizer) - is_toxic) @ features + delta,
        )

    aggregation = model.aggregation + minimise_lbfgs(
        loss_and_gradient, np.ones(features.shape[1])
    )
    return ToxicityModel(tagger, tuple(aggregation.tolist()))


def _stratified_sample(
    df: DataFrame, condition: Column, key_cols: list[str], size: int
) -> DataFrame:
    """Return, in hash order, up to `size` rows that match `condition` and as many that don't."""
    positives, negatives = (
        df.filter(predicate).orderBy(xxhash64(*key_cols))
        for predicate in (condition, ~condition)
    )
    return positives.limit(size).union(negatives.limit(size))


@text_udf("array<struct<cue: string, words: int, uses: int>>")
def _count_cues(texts: pa.Array) -> pa.Array:
    def count_in_text(text: str) -> list[tuple[str, int, int]]:
        word_counts = defaultdict(int)
        occurrences = defaultdict(int)
        for word, n_occurrences in Counter(map(str.lower, TOKEN.findall(text))).items():
            for cue in set(token_features(word)[1:]):
                word_counts[cue] += 1
                occurrences[cue] += n_occurrences
        # Log-scale the counts so that long texts don't dominate.
        return [
            (cue, word_counts[cue].bit_length(), occurrences[cue].bit_length())
            for cue in word_counts
        ]

    return pa.array(map(count_in_text, texts.to_pylist()), _CUE_COUNTS_TYPE)


def _tag_sequences(
    batches: Iterator[pa.RecordBatch], strengths: Broadcast
) -> Iterator[pa.RecordBatch]:
    def max_cue_strength(token: str) -> int:
        return max(strengths.value.get(cue, 0) for cue in token_features(token))

    def generate_sequences(text: str, toxic: bool) -> Iterator[dict]:
        tokens = TOKEN.findall(text)
        token_strengths = list(map(strength_cache.__getitem__, tokens))
        max_strength = max(token_strengths, default=0)
        if toxic and not max_strength:
            return
        for start in range(0, len(tokens), _SEQUENCE_TOKENS):
            span = slice(start, start + _SEQUENCE_TOKENS)
            if not (
                toxic
                and any(
                    0 < _CUE_DOMINANCE_RATIO * strength < max_strength
                    for strength in token_strengths[span]
                )
            ):
                tags = [toxic and strength > 0 for strength in token_strengths[span]]
                yield {
                    "tokens": tokens[span],
                    "tags": tags,
                    "has_cue": any(token_strengths[span]),
                }

    strength_cache = BoundedCache(max_cue_strength, limit=300_000)
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            rows = batch[chunk].to_pylist()
            if tagged := [
                seq
                for row in rows
                for seq in generate_sequences(row["text"], row["toxic"])
            ]:
                yield pa.RecordBatch.from_pylist(tagged)


@text_udf("evidence array<double>, toxic_spans array<struct<start: long, end: long>>")
def _tag_texts(texts: pa.Array, tagger: Broadcast) -> pa.Array:
    strings = texts.to_pylist()
    sequences = list(map(TOKEN.findall, strings))
    marginals = split_by_lengths(
        tagger.value.marginals(sequences), list(map(len, sequences))
    )
    return pa.array(
        zip(
            map(_extract_score_features, marginals),
            map(_extract_toxic_spans, strings, marginals),
        ),
        _TAGS_TYPE,
    )


def _extract_score_features(marginals: np.ndarray) -> list[float]:
    """Return the intercept, toxic mass and token count, the last two on a smoothed log scale.

    Marginals are squared so that low probabilities don't add up to a high score in long texts.
    """
    toxic_mass = np.square(marginals).sum()
    return [1.0, math.log(0.25 + toxic_mass), math.log1p(len(marginals) / 500)]


def _extract_toxic_spans(text: str, marginals: np.ndarray) -> list[tuple[int, int]]:
    is_toxic = marginals >= 0.5
    if not is_toxic.any():
        return []
    offsets = [match.span() for match in TOKEN.finditer(text)]
    toxic_runs = (
        (start, length)
        for start, length in zip(*find_runs(is_toxic))
        if is_toxic[start]
    )
    return [
        (offsets[start][0], offsets[start + length - 1][1])
        for start, length in toxic_runs
    ]
