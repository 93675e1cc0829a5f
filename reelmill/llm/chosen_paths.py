"""Task-local parts of the Chosen Path similarity join: shingle sets, MinHash signatures and random paths.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each tree node samples
1 / threshold signature positions on average, and has a child for every MinHash token found there. Two sets at
the threshold therefore share one node per level on average, while less similar sets soon share none.
A node is identified by the hash of its path, so each set's nodes can be computed independently of other sets.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmill.llm.arrays import (
    extend_hashes,
    unique_counts,
    lengths_to_offsets,
    concat_ranges,
)
from reelmill.llm.words import Words

SIGNATURE_TOKENS = 128
TOKEN_DTYPE = np.dtype("<u2")
# Number of tree levels expanded between shuffles.
LEVELS_PER_STEP = 4
# Number of independent subtrees per oversized node, which keeps recall from degrading with depth.
SUBTREES = 2

_HASH_COEFFICIENTS = (
    extend_hashes(np.arange(2 * SIGNATURE_TOKENS, dtype=np.uint64), 1).astype(np.uint32)
    | 1
)
_MULTIPLIERS, _ADDENDS = _HASH_COEFFICIENTS.reshape(2, -1)
_SHINGLES_PER_BATCH = 1024
# Maximum false negative rate of the signature filter for a pair at the threshold.
_SIGNATURE_MISS_PROBABILITY = 1e-6
_MAX_TREES = 1000


@dataclass(frozen=True)
class PathSearch:
    """Finds pairs of `shingle_words`-word shingle sets with a Jaccard similarity of at least `threshold`.

    `recall` is the probability of finding a pair exactly at the threshold, regardless of tree depth. It is much
    higher for more similar pairs, and for pairs outside oversized nodes.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.recall < 1
        ):
            raise ValueError(
                "Needs at least one word per shingle, 0 < threshold <= 1 and 0 < recall < 1"
            )

    @cached_property
    def trees(self) -> int:
        """Number of independent trees needed for the recall, from the extinction probability of a branching process."""
        match_rates, (extra_prob, min_branches) = np.linspace(
            0, 1, SIGNATURE_TOKENS + 1
        ), math.modf(1 / self.threshold)

        def propagate_miss_prob(miss_prob: np.ndarray) -> np.ndarray:
            for _ in range(LEVELS_PER_STEP):
                child_miss_prob = 1 - match_rates * (1 - miss_prob)
                miss_prob = child_miss_prob**min_branches * (
                    1 - extra_prob * (1 - child_miss_prob)
                )
            return miss_prob

        tree_miss_prob = np.zeros_like(match_rates)
        for _ in range(math.ceil(math.log(2.0**64, self.growth))):
            tree_miss_prob = propagate_miss_prob(tree_miss_prob**SUBTREES)
        for n_trees in range(1, _MAX_TREES):
            if (
                self._agreement_chances @ tree_miss_prob**n_trees
                + _SIGNATURE_MISS_PROBABILITY
                <= 1 - self.recall
            ):
                return n_trees
        raise ValueError(f"A recall of {self.recall} is out of reach at this threshold")

    @property
    def growth(self) -> float:
        """Expected fan-out: the number of nodes that a member of an oversized node reaches in one step."""
        return SUBTREES / self.threshold**LEVELS_PER_STEP

    @property
    def branching_limit(self) -> float:
        """The mean similarity within a node below which one more step at least halves its comparisons."""
        return (2 * self.growth) ** (-1 / LEVELS_PER_STEP)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. A text shorter than a shingle yields one."""
        words = Words.of(pc.ascii_lower(texts))
        size = self.shingle_words
        starts = lengths_to_offsets(words.lengths + size)
        padded = np.zeros(starts[-1] + size, np.uint64)
        padded[concat_ranges(starts[:-1], words.lengths)] = words.vocabulary_hashes()[
            words.codes
        ]
        hashes = padded[: starts[-1]]
        for shift in range(1, size):
            hashes = extend_hashes(hashes, padded[shift : shift + len(hashes)])
        counts = np.maximum(words.lengths - size + 1, words.lengths > 0)
        return [
            unique_counts(hashes[start : start + count])[0]
            for start, count in zip(starts.tolist(), counts.tolist())
        ]

    def descend(
        self, nodes: np.ndarray, signatures: np.ndarray, n_trees: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand `n_trees` trees from each row's node by one step. Return the nodes reached and their row indices."""
        extra_prob, min_branches = math.modf(1 / self.threshold)
        rows = np.arange(len(nodes)).repeat(n_trees)
        nodes = extend_hashes(
            nodes[rows], 1 + np.tile(np.arange(n_trees), len(signatures))
        )
        for _ in range(LEVELS_PER_STEP):
            fan_out = int(min_branches) + (
                extend_hashes(nodes, 0) / 2.0**64 < extra_prob
            )
            branches = extend_hashes(nodes.repeat(fan_out), concat_ranges(1, fan_out))
            rows = rows.repeat(fan_out)
            nodes = extend_hashes(
                branches, signatures[rows, branches % SIGNATURE_TOKENS]
            )
        return nodes, rows

    def may_link(
        self,
        left: np.ndarray,
        left_sizes: np.ndarray,
        right: np.ndarray,
        right_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return a boolean matrix of the (`left`, `right`) pairs that pass the signature and set size filters."""
        match_counts = np.empty((len(left), len(right)), np.uint8)
        for signature, row in zip(left, match_counts):
            (right == signature).view(np.uint8).sum(axis=1, dtype=np.uint8, out=row)
        size_mask = self._reach(
            np.minimum.outer(left_sizes, right_sizes),
            np.maximum.outer(left_sizes, right_sizes),
        )
        return (match_counts >= self._least_agreement) & size_mask

    def links(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return the row index pairs whose exact Jaccard similarity meets the threshold. Empty sets never match."""
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
        offsets = lengths_to_offsets(sizes)
        overlap = np.zeros((len(sets), len(sets)), np.int64)
        for row in range(len(sets) - 1):
            in_set = np.zeros(len(shingles), bool)
            tail = offsets[row + 1 :]
            in_set[codes[offsets[row] : tail[0]]] = True
            overlap[row, row + 1 :] = np.diff(
                lengths_to_offsets(in_set[codes[tail[0] :]])[tail - tail[0]]
            )
        return np.argwhere(
            (overlap > 0) & self._reach(overlap, np.add.outer(sizes, sizes) - overlap)
        )

    def _reach(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return (
            numerator * self._exact_threshold.denominator
            >= denominator * self._exact_threshold.numerator
        )

    @cached_property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @cached_property
    def _least_agreement(self) -> int:
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances), _SIGNATURE_MISS_PROBABILITY
            )
        )

    @cached_property
    def _agreement_chances(self) -> np.ndarray:
        """Binomial distribution of the number of matching signature tokens for a pair at the threshold."""
        n_tokens = SIGNATURE_TOKENS
        similarity = float(self.threshold)
        return np.array(
            [
                math.comb(n_tokens, k)
                * similarity**k
                * (1 - similarity) ** (n_tokens - k)
                for k in range(n_tokens + 1)
            ]
        )


def signature_of(shingles: np.ndarray) -> bytes:
    """Compute the set's MinHash signature: the low 16 bits of its minimum under each random permutation."""
    min_hashes = np.full(SIGNATURE_TOKENS, 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
        permuted = np.multiply.outer(
            _MULTIPLIERS,
            shingles[start : start + _SHINGLES_PER_BATCH].astype(np.uint32),
        )
        permuted += _ADDENDS[:, None]
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
    return min_hashes.astype(TOKEN_DTYPE).tobytes()


def signature_matrix(signatures: pa.Array) -> np.ndarray:
    """Decode binary signatures into a matrix with one row of tokens per signature."""
    return np.frombuffer(
        b"".join(signatures.to_numpy(zero_copy_only=False)), TOKEN_DTYPE
    ).reshape(-1, SIGNATURE_TOKENS)


def to_star_edges(pairs: np.ndarray) -> np.ndarray:
    """Reduce each connected component of the pairs to edges from its other ids to its minimum id."""
    ids, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(-1, 2)
    root = np.arange(len(ids))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
    return np.column_stack([ids, ids[root]])[ids != ids[root]]
