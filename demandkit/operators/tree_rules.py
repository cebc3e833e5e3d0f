"""A global gradient-boosted tree model for all SKUs, trained on histograms aggregated in Spark.

Rows with identical binned features are first pre-aggregated into cells. Each tree level then takes
one query: cell residuals are summed into a histogram per node and feature, cumulative sums score
every threshold, and only each node's best split is collected (Chen and Guestrin, 2016).
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expm1, expr, lit

from demandkit.functions.numbers import TOLERANCE
from demandkit.learners.boosting import BASE_SCORE, BoostingParams
from demandkit.learners.examples import MISSING_SENTINEL
from demandkit.operators.features import LAG_COLUMNS
from demandkit.session import task_count
from demandkit.sources.folders import Scratch

RULE_SCHEMA = (
    "tree int, node int, feature string, threshold int, n_rows bigint, value double"
)
# Limits tree size, since all nodes are collected to the driver and compiled into one expression.
MAX_DEPTH = 10

_SEASON_PREFIX = "season_"
_MIN_GAIN = 1e-6
# A cell contributes only to its own season's histogram. A season split sends all other cells left.
_BEST_SPLITS_SQL = f"""
    WITH histogram AS (
        SELECT node, place, feature, bin, sum(n) AS n, sum(residual) AS g
        FROM {{cells}} LATERAL VIEW stack(
            {2 + len(LAG_COLUMNS)}, 0, 'promo_flag', promo_flag, 1, '{_SEASON_PREFIX}' || season, 0,
            {", ".join(f"2, '{lag}', {lag}" for lag in LAG_COLUMNS)}
        ) AS place, feature, bin
        GROUP BY ALL
    ), sides AS (
        SELECT node, place, feature, bin AS threshold,
               sum(IF(place = 0, n, 0)) OVER whole AS n_all,
               sum(IF(place = 0, g, 0)) OVER whole AS g_all,
               n AS n_own, g AS g_own, sum(n) OVER up_to AS n_up_to, sum(g) OVER up_to AS g_up_to
        FROM (SELECT * FROM histogram DISTRIBUTE BY node)
        WINDOW whole AS (PARTITION BY node), up_to AS (PARTITION BY node, feature ORDER BY bin)
    ), splits AS (
        SELECT node, place, feature, threshold,
               IF(place = 1, n_all - n_own, n_up_to) AS n_left, n_all - n_left AS n_right,
               IF(place = 1, g_all - g_own, g_up_to) AS g_left, g_all - g_left AS g_right,
               g_left * g_left / (n_left + 1) + g_right * g_right / (n_right + 1) AS score,
               g_all * g_all / (n_all + 1) AS unsplit
        FROM sides
    ), ranked AS (
        SELECT *, max(score) OVER (PARTITION BY node) AS best
        FROM splits WHERE feature IS NOT NULL AND n_left > 0 AND n_right > 0
    )
    SELECT node, min(struct(place, feature, threshold, n_left, g_left, n_right, g_right))
    FROM ranked WHERE best - unsplit > {_MIN_GAIN} AND score >= best * (1 - {TOLERANCE})
    GROUP BY node
"""


class Rule(NamedTuple):
    """A tree node. Node k routes rows with `feature` <= `threshold` to 2k, and others to 2k + 1."""

    tree: int
    node: int
    feature: str | None
    threshold: int | None
    n_rows: int
    value: float


def with_binned_lags(features_df: DataFrame) -> DataFrame:
    """Replace each lag with its log-scale bin (eight per factor of e, from 0), or -1 if missing."""
    bin_template = "IF({0} = {1}, -1, int(floor(8 * ln(1 + greatest({0}, 0)))))"
    return features_df.withColumns(
        {lag: expr(bin_template.format(lag, MISSING_SENTINEL)) for lag in LAG_COLUMNS}
    )


def fit_rules(
    features_df: DataFrame, params: BoostingParams = BoostingParams(10, 5)
) -> DataFrame:
    """Fit boosted trees to log(1 + sales) on all training rows, and return one `Rule` per node.

    Features are the promotion flag, the one-hot encoded season, and the lags from
    `with_binned_lags`. Ties between splits are broken by that order, then by lowest threshold.
    """
    if not 0 <= params.max_depth <= MAX_DEPTH:
        raise ValueError(
            f"the depth must be from 0 to {MAX_DEPTH}, not {params.max_depth}"
        )
    residual = expr(f"sum(ln(1 + greatest(sales, 0)) - {BASE_SCORE}) AS residual")
    grouped = with_binned_lags(features_df.filter("is_train")).groupBy(
        "promo_flag", "season", *LAG_COLUMNS
    )
    cells_df = grouped.agg(count("*").alias("n"), residual).repartition(
        task_count(features_df)
    )
    checkpoint_df, rules = None, []
    with Scratch(features_df.sparkSession, "rules") as scratch:
        for tree_id in range(1, params.rounds + 1):
            checkpoint_df, previous_df = scratch.write(cells_df), checkpoint_df
            scratch.release(previous_df)
            if not (tree := _grow_tree(checkpoint_df, tree_id, params)):
                break
            rules += tree.values()
            fitted_sum = expr(f"n * {_tree_to_sql(tree, 'value')}")
            cells_df = checkpoint_df.withColumn(
                "residual", col("residual") - fitted_sum
            )
    return features_df.sparkSession.createDataFrame(rules, RULE_SCHEMA).coalesce(1)


def predict_from_rules(rules: Sequence[Rule]) -> Column:
    """Return a column that predicts sales from `rules` for rows from `with_binned_lags`."""
    trees = {}
    for rule in rules:
        trees.setdefault(rule.tree, {})[rule.node] = rule
    tree_outputs = (
        expr(_tree_to_sql(tree, "value")) for _, tree in sorted(trees.items())
    )
    return expm1(sum(tree_outputs, lit(BASE_SCORE)))


def _grow_tree(
    cells_df: DataFrame, tree_id: int, params: BoostingParams
) -> dict[int, Rule]:
    def make_leaf(node: int, n_rows: int, residual: float) -> dict[int, Rule]:
        value = params.rate * residual / (n_rows + 1)
        return {node: Rule(tree_id, node, None, None, n_rows, value)}

    n_rows, residual = cells_df.select(F.sum("n"), F.sum("residual")).first()
    tree = make_leaf(1, n_rows, residual) if n_rows else {}
    for depth in range(params.max_depth):
        if max(tree, default=0) < 1 << depth:
            break
        assigned_df = cells_df.selectExpr(
            "*", f"explode(array({_tree_to_sql(tree, 'node')})) AS node"
        )
        splits_df = cells_df.sparkSession.sql(
            _BEST_SPLITS_SQL, cells=assigned_df.filter(f"node >= {1 << depth}")
        )
        for node, split in sorted(splits_df.collect()):
            tree[node] = tree[node]._replace(
                feature=split.feature, threshold=split.threshold
            )
            tree |= make_leaf(2 * node, split.n_left, split.g_left)
            tree |= make_leaf(2 * node + 1, split.n_right, split.g_right)
    return tree


def _tree_to_sql(tree: dict[int, Rule], field: str, node: int = 1) -> str:
    """Build a SQL expression for the `node` or `value` of the leaf that a row falls into."""
    rule = tree[node]
    if rule.feature is None:
        return f"{rule.value!r}D" if field == "value" else str(node)
    left_condition = f"{rule.feature} <= {rule.threshold}"
    if rule.feature.startswith(_SEASON_PREFIX):
        # Hex-encode the season name so that it needs no SQL escaping.
        left_condition = f"NOT season <=> string(X'{rule.feature.removeprefix(_SEASON_PREFIX).encode().hex()}')"
    left, right = (
        _tree_to_sql(tree, field, child) for child in (2 * node, 2 * node + 1)
    )
    return f"IF({left_condition}, {left}, {right})"
