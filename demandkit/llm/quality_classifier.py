"""Document quality scoring with an additive model over simple text statistics.

The model is trained on a bounded sample of labelled documents. Scoring requires no shuffle.
"""

import math
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, make_valid_utf8, xxhash64

from demandkit.functions.batches import to_list_array
from demandkit.llm.additive_model import AdditiveModel, BoostingParams, Term
from demandkit.llm.columns import pack_columns, unpack_columns, text_or_empty
from demandkit.llm.quality import SENTENCE_TERMINATORS
from demandkit.llm.workers import broadcast_model, text_udf
from demandkit.sources.folders import Scratch

_CHAR_CLASSES = ("letter", "capital", "digit", "space", "stop", "pause", "sign")
FEATURES = (
    *(f"{char_class}_share" for char_class in _CHAR_CLASSES),
    "character_entropy",
    "log_words",
    "word_length",
    "short_word_share",
    "plain_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_triple_share",
    "log_line_words",
    "finished_line_share",
    "repeated_line_share",
)
# Punctuation that normally occurs within a sentence.
_PAUSE_PUNCTUATION = ",;:'\"()-–—‘’“”«»¿¡、，"
# Limits the rows collected when loading a stored model. The defaults produce about 3,000 cells.
MAX_CELLS = 1_000_000


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 30_000,
    params: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit a model to `labels` (doc_id, quality), using at most `max_documents` labelled documents.

    Documents are sampled by a hash of doc_id, which is deterministic and preserves class balance.
    Null ids and labels are ignored. An id with conflicting labels is labelled 0, and an id with
    several texts uses the first in sort order. With no labelled documents, every text scores 0.5.
    """
    valid_labels = labels.select(
        "doc_id", (col("quality").cast("int") > 0).alias("good")
    ).dropna()
    with Scratch(docs.sparkSession, "quality") as scratch:
        sampled_labels = scratch.write(
            valid_labels.groupBy("doc_id")
            .agg(F.min("good").alias("good"))
            .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
            .orderBy(xxhash64("doc_id"))
            .limit(max_documents)
        )
        sample = (
            docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
            .join(broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "good")
            .agg(F.min("text").alias("text"))
            .select("doc_id", "good", _features("text").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
    feature_matrix = np.reshape(sample["features"].to_pylist(), (-1, len(FEATURES)))
    return AdditiveModel.fit(feature_matrix, sample["good"].to_numpy() * 1.0, params)


def score_documents(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add or overwrite a score column with the probability that the whole text is high quality.

    Null text is treated as empty, and all features of an empty text are 0. Rows are scored
    independently, so identical texts get the same score, duplicate rows are preserved and other
    columns are unrestricted.
    """
    score = _score(
        make_valid_utf8(text_or_empty()),
        model=broadcast_model(docs.sparkSession, model),
    )
    return unpack_columns(pack_columns(docs, score=score), "score")


def explain_documents(
    docs: DataFrame, model: AdditiveModel, n_reasons: int = 3
) -> DataFrame:
    """Like `score_documents`, but also add reasons: the top `n_reasons` terms by absolute effect.

    Each reason holds the term's features and its log-odds contribution, which is negative if it
    lowers the score. Ties are broken by term order in the model. The intercept and all terms
    together determine the score.
    """
    if n_reasons < 0:
        raise ValueError(f"the number of reasons can't be {n_reasons}")
    text = make_valid_utf8(text_or_empty())
    model_broadcast = broadcast_model(docs.sparkSession, model)
    explained = pack_columns(
        docs, verdict=_explain(text, model=model_broadcast, n_reasons=n_reasons)
    )
    return unpack_columns(explained.select("row", "verdict.*"), "score", "reasons")


def export_lookup_tables(spark: SparkSession, model: AdditiveModel) -> DataFrame:
    """Export the model as one row per cell: feature names, bin upper bounds and log-odds.

    The first row has no features and holds the intercept.
    """
    cells = [([], [], model.intercept)]
    for term in model.terms:
        names = [FEATURES[feature] for feature in term.features]
        bounds = [[*edges.tolist(), math.inf] for edges in term.edges]
        for bins, value in np.ndenumerate(term.table):
            cells.append(
                (
                    names,
                    [axis_bounds[i] for axis_bounds, i in zip(bounds, bins)],
                    float(value),
                )
            )
    return spark.createDataFrame(
        cells, "features array<string>, up_to array<double>, value double"
    )


def restore_model(tables: DataFrame) -> AdditiveModel:
    """Rebuild a model from the output of `export_lookup_tables`, with rows in any order.

    Values may have been edited, for example to disable a term. Raises ValueError on duplicate
    cells, missing cells or a missing intercept.
    """
    cells = tables["features", "up_to", "value"].take(MAX_CELLS + 1)
    cells_by_term = defaultdict(list)
    if len(cells) > MAX_CELLS:
        raise ValueError(f"a model may have {MAX_CELLS} cells at most")
    for names, bounds, value in cells:
        cells_by_term[tuple(map(FEATURES.index, names))].append((tuple(bounds), value))
    if len(intercepts := cells_by_term.pop((), [])) != 1:
        raise ValueError(f"a model needs one intercept, not {len(intercepts)}")
    terms = []
    for features in sorted(cells_by_term, key=lambda indices: (len(indices), indices)):
        cell_bounds, values = zip(*sorted(cells_by_term[features]))
        bounds = [sorted({*axis_bounds, math.inf}) for axis_bounds in zip(*cell_bounds)]
        shape = list(map(len, bounds))
        if not len(cell_bounds) == len(set(cell_bounds)) == math.prod(shape):
            raise ValueError(
                f"missing or repeated cells for {[FEATURES[i] for i in features]}"
            )
        edges = tuple(np.array(axis_bounds[:-1]) for axis_bounds in bounds)
        terms.append(Term(features, edges, np.reshape(values, shape)))
    return AdditiveModel(intercepts[0][1], tuple(terms))


def extract_text_features(text: str) -> list[float]:
    """Compute the feature vector for one text, in `FEATURES` order."""
    code_points, counts = np.unique(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), return_counts=True
    )
    char_freqs = counts / max(len(text), 1)
    class_freqs = Counter()
    for code_point, freq in zip(code_points.tolist(), char_freqs.tolist()):
        class_freqs[_classify_char(chr(code_point))] += freq
    words = text.split()
    lines = list(filter(None, map(str.strip, text.split("\n"))))
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), int, len(words))
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    return [
        *(class_freqs[char_class] for char_class in _CHAR_CLASSES),
        -char_freqs @ np.log2(char_freqs),
        math.log1p(len(words)),
        word_lengths.sum() / n_words,
        (word_lengths <= 3).sum() / n_words,
        sum(map(str.isalpha, words)) / n_words,
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        (len(words[2:]) - len(set(zip(words, words[1:], words[2:])))) / n_words,
        math.log1p(len(words) / n_lines),
        sum(line[-1] in SENTENCE_TERMINATORS for line in lines) / n_lines,
        (len(lines) - len(set(lines))) / n_lines,
    ]


def _classify_char(character: str) -> str:
    if character.isalpha() or unicodedata.category(character)[0] == "M":
        return "capital" if character.isupper() else "letter"
    if character.isspace():
        return "space"
    if character.isnumeric():
        return "digit"
    return (
        "stop"
        if character in SENTENCE_TERMINATORS
        else "pause" if character in _PAUSE_PUNCTUATION else "sign"
    )


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([extract_text_features(text.as_py()) for text in texts], float)


@text_udf("array<double>")
def _features(texts: pa.Array) -> pa.Array:
    return to_list_array(
        _build_feature_matrix(texts).ravel(), [len(FEATURES)] * len(texts)
    )


@text_udf("double")
def _score(texts: pa.Array, model: Broadcast) -> pa.Array:
    return pa.array(model.value.chances(_build_feature_matrix(texts)))


@text_udf(
    "score double, reasons array<struct<features: array<string>, log_odds: double>>"
)
def _explain(texts: pa.Array, model: Broadcast, n_reasons: int) -> pa.Array:
    feature_matrix = _build_feature_matrix(texts)
    fitted_model = model.value
    effects = fitted_model.effects(feature_matrix)
    top_terms = np.argsort(-np.abs(effects), axis=1, kind="stable")[:, :n_reasons]
    names = [[FEATURES[i] for i in term.features] for term in fitted_model.terms]
    features = pa.array(names, pa.list_(pa.string())).take(top_terms.ravel())
    log_odds = np.take_along_axis(effects, top_terms, 1).ravel()
    reasons = pa.StructArray.from_arrays([features, log_odds], ["features", "log_odds"])
    columns = [
        fitted_model.chances(feature_matrix),
        to_list_array(reasons, [top_terms.shape[1]] * len(feature_matrix)),
    ]
    return pa.StructArray.from_arrays(columns, ["score", "reasons"])
