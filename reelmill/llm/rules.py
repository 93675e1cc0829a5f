"""Sparse rule ensembles (RuleFit): extract rules from boosted trees, then select and weight them with a lasso.

See Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008).
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from reelmill.functions.expressions import identifier

_NUM_SPLIT_CANDIDATES = 64
_LEARNING_RATE = 0.3
_LASSO_TOLERANCE = 1e-5


class Condition(NamedTuple):
    """A threshold test on one feature: `>` if `above` is true, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{identifier(self.statistic)} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds of label 1 are `intercept` plus the weights of the matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self) -> Column:
        """Return the predicted probability as a single expression over the feature columns."""
        terms = [
            f"IF({' AND '.join(map(str, rule))}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        ]
        return expr(
            f"1 / (1 + exp(-({_balanced_sum([f'{self.intercept!r}D', *terms])})))"
        )


def fit_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    trees: int,
    depth: int,
    penalty: float,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 labels. If either class is missing, it has no rules and predicts the smoothed prior."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior, {})
    # Deduplicate rules that match the same rows, keeping the shortest.
    candidates: dict[bytes, Rule] = {}
    for rule in sorted(
        _tree_paths(features, labels, prior, trees, depth, seed), key=len
    ):
        candidates.setdefault(
            np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(candidates.values())
    if not rules:
        return RuleEnsemble(prior, {})
    intercept, weights = fit_lasso_logistic(
        np.array([_evaluate_rule(rule, features) for rule in rules]).T, labels, penalty
    )
    return RuleEnsemble(
        intercept,
        {rule: weight for rule, weight in zip(rules, weights.tolist()) if weight},
    )


def fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Minimize mean log loss plus `penalty` times the weights' L1 norm, by accelerated proximal gradient descent."""
    _, unique_idx, inverse = np.unique(
        np.packbits(rule_matrix, axis=1), axis=0, return_index=True, return_inverse=True
    )
    row_weights = np.bincount(inverse) / len(labels)
    positive_weights = np.bincount(inverse, labels) / len(labels)
    means = row_weights @ rule_matrix[unique_idx]
    design = np.column_stack(
        [np.ones(len(unique_idx)), rule_matrix[unique_idx] - means]
    )
    step = 4 / np.linalg.eigvalsh(design.T @ (design * row_weights[:, None]))[-1]
    shrinkage = step * penalty * (np.arange(design.shape[1]) > 0)
    weights = lookahead = np.zeros(design.shape[1])
    momentum_steps, gradient_norm = 0, np.inf
    while gradient_norm > _LASSO_TOLERANCE:
        updated = lookahead - step * (
            (row_weights * _sigmoid(design @ lookahead) - positive_weights) @ design
        )
        updated = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        gradient_norm = np.abs(updated - lookahead).max() / step
        momentum_steps = (
            0 if (lookahead - updated) @ (updated - weights) > 0 else momentum_steps + 1
        )
        weights, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - weights)
    return float(weights[0] - means @ weights[1:]), weights[1:]


def _tree_paths(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    trees: int,
    depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees, each on a 50% row subsample, and yield the path to every non-root node."""
    thresholds = {
        name: _candidate_thresholds(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in features.items()
        if len(thresholds[name])
    }
    rng = np.random.default_rng(seed)
    log_odds = np.full(len(labels), prior)
    for _ in range(trees):
        sample_mask = rng.random(len(labels)) < 0.5
        predicted = _sigmoid(log_odds)
        gradient = sample_mask * (labels - predicted)
        hessian = sample_mask * predicted * (1 - predicted)
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            if len(path) == depth or not (
                split := _best_split(bins, rows, gradient[rows], hessian[rows])
            ):
                log_odds[rows] += (
                    _LEARNING_RATE * gradient[rows].sum() / (hessian[rows].sum() + 1)
                )
                continue
            name, split_bin = split
            for above in (False, True):
                rule = (
                    *path,
                    Condition(name, above, float(thresholds[name][split_bin])),
                )
                nodes.append((rule, rows[(bins[name][rows] > split_bin) == above]))
                yield rule


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, at evenly spaced quantiles and in the widest gaps."""
    distinct = np.unique(values)
    quantile_idx = np.searchsorted(
        distinct,
        np.quantile(
            values,
            np.arange(_NUM_SPLIT_CANDIDATES) / _NUM_SPLIT_CANDIDATES,
            method="lower",
        ),
    )
    gap_idx = np.union1d(
        quantile_idx[quantile_idx < len(distinct) - 1],
        np.argsort(np.diff(distinct))[-_NUM_SPLIT_CANDIDATES:],
    )
    return (distinct[gap_idx] + distinct[gap_idx + 1]) / 2


def _best_split(
    bins: Mapping[str, np.ndarray],
    rows: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[str, int] | None:
    """Return the feature and bin with the highest gain, if any. Of tied bins, pick the middle to maximize margin."""
    best, best_gain = None, 1e-6
    for name, binned in bins.items():
        cum_grad, cum_hess = (
            np.cumsum(np.bincount(binned[rows], values))
            for values in (gradient, hessian)
        )
        gains = cum_grad**2 / (cum_hess + 1) + (cum_grad[-1] - cum_grad) ** 2 / (
            cum_hess[-1] - cum_hess + 1
        )
        if (gain := gains.max() - gains[-1]) > best_gain:
            tied_bins = np.flatnonzero(gains == gains.max())
            best = (name, int(tied_bins[len(tied_bins) // 2]))
            best_gain = gain
    return best


def _evaluate_rule(rule: Rule, features: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.all(
        [(features[name] > threshold) == above for name, above, threshold in rule],
        axis=0,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, so the expression stays shallow even with many terms."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
        if mid
        else terms[0]
    )
