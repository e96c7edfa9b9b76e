"""A greedy rule list and a logistic regression that improve on a simple count of the six signals.

Both are fitted to the counts per signal pattern. These take one pass over the transactions, have
at most 64 rows and are sufficient statistics for the signals.
"""

from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from cardsieve.errors import ConvergenceError
from cardsieve.functions.measures import row_sum
from cardsieve.operators.grading import count_signal_patterns
from cardsieve.operators.signals import SIGNALS
from cardsieve.schemas import TEXT, build_schema
from cardsieve.session import create_small_dataframe

FALSE_POSITIVE_BUDGET = Fraction(2, 100)

# L2 regularization strength: the loss is the mean log loss plus this times the sum of squared signal weights.
WEIGHT_PENALTY = 0.00005
MAX_NEWTON_STEPS = 200
STEP_TOLERANCE = 1e-7

RULE_LIST_SCHEMA = build_schema(
    round_no=IntegerType(),
    rule_mask=IntegerType(),
    new_frauds=LongType(),
    new_false_alarms=LongType(),
    total_frauds=LongType(),
    total_false_alarms=LongType(),
)
WEIGHTS_SCHEMA = build_schema(term=TEXT, weight=DoubleType())


def _choose_rules(
    unmatched: Mapping[int, tuple[int, int]], budget: Fraction
) -> Iterator[tuple[int, ...]]:
    """Greedily select rules from the (fraud, genuine) counts per pattern mask, yielding one row per rule."""
    max_false_positives = budget * sum(genuine for _, genuine in unmatched.values())
    total_frauds = total_false_positives = 0
    for round_no in count(1):
        candidates = []
        for rule in range(1, 1 << len(SIGNALS)):
            matches = [
                counts
                for pattern, counts in unmatched.items()
                if pattern & rule == rule
            ]
            frauds = sum(fraud for fraud, _ in matches)
            false_positives = sum(genuine for _, genuine in matches)
            if (
                frauds
                and total_false_positives + false_positives <= max_false_positives
            ):
                candidates.append((rule, frauds, false_positives))
        if not candidates:
            return
        # Ties go to the first candidate, which has the smallest mask.
        rule, frauds, false_positives = max(
            candidates, key=lambda c: (Fraction(c[1], c[1] + c[2]), c[1])
        )
        total_frauds = total_frauds + frauds
        total_false_positives = total_false_positives + false_positives
        yield round_no, rule, frauds, false_positives, total_frauds, total_false_positives
        unmatched = {
            pattern: counts
            for pattern, counts in unmatched.items()
            if pattern & rule != rule
        }


def fit_greedy_rules(
    labeled: DataFrame, budget: Fraction = FALSE_POSITIVE_BUDGET
) -> DataFrame:
    """Greedily fit an ordered list of fraud rules with a false positive rate of at most ``budget``.

    A rule matches where all its signals fire; bit i of ``rule_mask`` represents the i-th signal.
    Each round selects the rule with the highest precision on unmatched rows, breaking ties by coverage.
    """
    mask = row_sum(F.shiftleft(name, bit) for bit, name in enumerate(SIGNALS))
    patterns = (
        count_signal_patterns(labeled)
        .select(mask, "frauds", F.col("transactions") - F.col("frauds"))
        .collect()
    )
    rules = _choose_rules(
        {pattern: (frauds, genuine) for pattern, frauds, genuine in patterns}, budget
    )
    return create_small_dataframe(
        labeled.sparkSession,
        (dict(zip(RULE_LIST_SCHEMA.names, row, strict=True)) for row in rules),
        RULE_LIST_SCHEMA,
    )


def _fit_logistic(
    design: np.ndarray, counts: np.ndarray, frauds: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimize the mean log loss of grouped outcomes plus a ridge penalty, using Newton's method with step halving."""
    counts, frauds = counts / counts.sum(), frauds / counts.sum()

    def loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return (
            counts @ np.logaddexp(0, margins)
            - frauds @ margins
            + penalties @ weights**2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            design.T @ (counts * probabilities - frauds) + 2 * penalties * weights
        )
        hessian = (
            design.T * counts * probabilities * (1 - probabilities)
        ) @ design + np.diag(2 * penalties)
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < STEP_TOLERANCE:
            return weights
    raise ConvergenceError(
        f"The signal weights did not converge in {MAX_NEWTON_STEPS} steps"
    )


def fit_signal_weights(
    labeled: DataFrame, penalty: float = WEIGHT_PENALTY
) -> DataFrame:
    """Return the intercept and signal weights of a ridge logistic regression; empty unless both classes occur."""
    terms = ("intercept", *SIGNALS)
    patterns = (
        count_signal_patterns(labeled)
        .select(F.lit(1), *SIGNALS, "transactions", "frauds")
        .collect()
    )
    matrix = np.array(patterns, dtype=float).reshape(-1, len(terms) + 2)
    design = matrix[:, :-2]
    counts = matrix[:, -2]
    frauds = matrix[:, -1]
    rows = []
    if 0 < frauds.sum() < counts.sum():
        weights = _fit_logistic(
            design, counts, frauds, np.array([0] + [penalty] * len(SIGNALS))
        )
        rows = [
            {"term": term, "weight": weight}
            for term, weight in zip(terms, weights.tolist(), strict=True)
        ]
    return create_small_dataframe(labeled.sparkSession, rows, WEIGHTS_SCHEMA)
