"""Word shingling, MinHash signatures (labels), and the sorted prefix tries of an LSH forest (Bawa et al. 2005)."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, lit, substring, xxhash64

from dealsieve.llm.batches import Words, hash_strings

DIGIT_BYTES = 2
SHINGLES_PER_BATCH = 512
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's shingles of `n_words` lowercased words.

    A text with fewer words, including an empty one, produces a single shingle.
    """
    words = Words.of(texts)
    hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    for start, stop in pairwise(words.bounds.tolist()):
        width = min(n_words, stop - start)
        shingles = np.zeros(stop - start - width + 1, np.uint64)
        for offset in range(start, start + width):
            shingles *= HASH_MULTIPLIER
            shingles += hashes[offset : offset + len(shingles)]
        shingles.sort()
        yield shingles[np.append(True, shingles[1:] != shingles[:-1])]


def unpack_shingle_sets(packed: pa.Array) -> list[np.ndarray]:
    """Return zero-copy NumPy views of serialized shingle sets."""
    return [np.frombuffer(value.as_buffer(), np.uint64) for value in packed]


@dataclass(frozen=True)
class Forest:
    """An LSH forest of `n_trees` tries. In each trie, a set's label consists of `depth` MinHash digits.

    Two sets with Jaccard similarity s match on one digit with probability s, and on a d-digit prefix with s ** d.
    """

    n_trees: int = 32
    depth: int = 8
    seed: int = 42

    def labels(self, sets: list[np.ndarray]) -> list[bytes]:
        """Compute each set's MinHash signature, the concatenation of its labels in all trees."""
        n_permutations = self.n_trees * self.depth
        permutations = (
            np.random.default_rng(self.seed).integers(
                2**32, size=n_permutations, dtype=np.uint32
            )
            | 1
        )
        signatures = []
        for shingles in sets:
            hashes = (shingles >> 32).astype(np.uint32)[:, None]
            batch_starts = range(0, len(hashes), SHINGLES_PER_BATCH)
            minima = [
                (hashes[start : start + SHINGLES_PER_BATCH] * permutations).min(axis=0)
                for start in batch_starts
            ]
            signatures.append(np.min(minima, axis=0).astype(np.uint16).tobytes())
        return signatures

    def nodes(self, labels: str, depth: int) -> Column:
        """Return an array column with a set's node id (LSH bucket) at `depth` in each tree."""
        prefixes = [
            substring(labels, 1 + tree * self.depth * DIGIT_BYTES, depth * DIGIT_BYTES)
            for tree in range(self.n_trees)
        ]
        return array(
            *(xxhash64(lit(tree), prefix) for tree, prefix in enumerate(prefixes))
        )

    def recall(self, similarity: float, depth: int) -> float:
        """Return the probability that two sets share a prefix of `depth` digits in at least one tree."""
        return 1 - (1 - similarity**depth) ** self.n_trees

    def depth_for(
        self, link_counts: Mapping[float, float], target_recall: float
    ) -> int:
        """Return the longest prefix length that meets `target_recall`, given the link count at each similarity."""
        for depth in range(self.depth, 0, -1):
            expected_matches = sum(
                count * self.recall(similarity, depth)
                for similarity, count in link_counts.items()
            )
            if expected_matches >= target_recall * sum(link_counts.values()):
                return depth
        raise ValueError(
            f"{self.n_trees} trees can't reach a recall of {target_recall} at this threshold."
        )


class SortedTries:
    """An in-memory LSH forest for a few sets. Each trie is a sorted list of labels, and each node a contiguous range."""

    def __init__(self, forest: Forest, labels: list[bytes]):
        digits = np.frombuffer(b"".join(labels), np.uint16).reshape(
            len(labels), forest.n_trees, forest.depth
        )
        self.order = np.argsort(
            digits.view(f"S{forest.depth * DIGIT_BYTES}")[..., 0], axis=0
        )
        sorted_labels = np.take_along_axis(digits, self.order[..., None], axis=0)
        self.shared_with_previous = np.zeros(self.order.shape, np.int32)
        self.shared_with_previous[1:] = np.logical_and.accumulate(
            sorted_labels[1:] == sorted_labels[:-1], axis=2
        ).sum(axis=2)

    def meet(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Return a boolean matrix of the (`left`, `right`) pairs that share a node at `depth` in at least one tree."""
        nodes = np.empty_like(self.shared_with_previous)
        np.put_along_axis(
            nodes,
            self.order,
            np.cumsum(self.shared_with_previous < depth, axis=0),
            axis=0,
        )
        collisions = np.zeros((len(left), len(right)), bool)
        for left_nodes, right_nodes in zip(
            nodes[left].T.copy(), nodes[right].T.copy(), strict=True
        ):
            collisions |= left_nodes[:, None] == right_nodes
        return collisions
