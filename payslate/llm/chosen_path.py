"""Candidate generation for the chosen-path similarity join.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each set is embedded as a fixed
number of MinHash *tokens*; two sets match on a token with probability equal to their Jaccard similarity. A *run*
starts with all sets in one bucket, splits it on a sampled token, then recursively splits each oversized bucket on its
own sample of tokens. It stops at small buckets, which are compared by brute force, and at dense buckets, whose sets
are too similar to separate. Runs repeat until the false negative probability is low enough for the depth reached.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payslate.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    mix64,
    counts_to_offsets,
    generate_random_keys,
    iter_slices,
    to_struct_array,
    union_components,
)
from payslate.llm.frames import materialise, split_by_keys, union_all

N_TOKENS = 128
EMBEDDING_SCHEMA = "size long, tokens binary, sketch binary"

# A split samples _BRANCHING / similarity tokens, so a similar pair is expected to share more than one child bucket.
_BRANCHING = 1.1
# A bucket is dense if the mean similarity in a sample of about _JUDGED_SETS sets is at least _DENSE * similarity.
_DENSE, _JUDGED_SETS = 0.75, 32
# Runs are initially planned for half this depth. Buckets still oversized at the maximum depth are treated as dense.
_MAX_DEPTH = 24


def embed(elements: np.ndarray, offsets: np.ndarray, seed: int) -> pa.Array:
    """MinHash non-empty sets of hashed elements, storing four bytes per hash in ``tokens`` and a fifth in ``sketch``."""
    min_hashes = [
        np.minimum.reduceat(elements * multiplier, offsets[:-1])
        for multiplier in generate_random_keys(N_TOKENS, seed) | 1
    ]
    tokens = mix64(np.column_stack(min_hashes)).ravel()
    token_offsets = N_TOKENS * np.arange(len(offsets))
    return to_struct_array(
        size=np.diff(offsets),
        tokens=to_binary_array((tokens >> 32).astype("<u4"), token_offsets).cast(
            pa.binary()
        ),
        sketch=to_binary_array(tokens.astype(np.uint8), token_offsets).cast(
            pa.binary()
        ),
    )


@dataclass(frozen=True)
class ChosenPath:
    """Candidate search that connects a pair at the ``similarity`` threshold with probability ``recall``.

    Recall is higher for more similar pairs. A bucket with more than ``bucket_size`` sets is oversized.
    """

    similarity: float = 0.8
    recall: float = 0.999
    bucket_size: int = 1_000
    seed: int = 0

    def __post_init__(self):
        if not (0.1 <= self.similarity <= 1 and 0 < self.recall <= 0.99999):
            raise ValueError(
                "similarity must be from 0.1 to 1, and recall above 0 and at most 0.99999"
            )

    def candidate_links(self, sets: DataFrame) -> DataFrame:
        """Return ``node, lowest`` edges of star graphs over the embedded ``sets``; each candidate pair shares a star.

        Most sets never need a second split, so the few runs required for depth 1 are enough for them.
        """
        small_dfs = []
        dense_dfs = []
        runs = range(self.runs_needed(1))
        depth = _MAX_DEPTH // 2
        if (
            pending := self._split(
                _assign_initial_buckets(sets, runs), small_dfs, dense_dfs
            )
        ) is not None:
            sets = materialise(
                pending.select("node", "tokens", "sketch").distinct(), "crowded-sets"
            )
            while runs := range(
                runs.stop, self.runs_needed(1) + self.runs_needed(depth)
            ):
                depth = max(
                    depth,
                    self._descend(
                        _assign_initial_buckets(sets, runs), small_dfs, dense_dfs
                    ),
                )

        buckets = (
            union_all(small_dfs)
            .groupBy("bucket")
            .agg(F.collect_list(F.struct("node", "sketch")).alias("members"))
        )
        candidates = buckets.filter(F.size("members") > 1).select(
            F.sort_array("members").alias("members")
        )
        links = candidates.mapInArrow(
            partial(_link_by_brute_force, min_agreeing=self._min_agreeing()),
            "node long, lowest long",
        )
        return union_all([links, *(df.select("node", "lowest") for df in dense_dfs)])

    def runs_needed(self, depth: int) -> int:
        """Return the number of runs of up to ``depth`` splits needed to stay within the false negative budget."""
        match_counts = np.arange(self._min_agreeing(), N_TOKENS + 1)
        n_children, p_extra_child = divmod(_BRANCHING / self.similarity, 1)
        p_collision = match_counts / N_TOKENS
        for _ in range(depth - 1):
            p_collision = (
                match_counts
                / N_TOKENS
                * (
                    1
                    - (1 - p_collision) ** n_children
                    * (1 - p_extra_child * p_collision)
                )
            )
        probabilities = self._chances()[match_counts]
        return next(
            runs
            for runs in count(1)
            if probabilities @ (1 - p_collision) ** runs <= self._allowed_loss()
        )

    def _allowed_loss(self) -> float:
        """Return the false negative budget for each of three stages: sketch filtering, initial runs and deep runs."""
        return (1 - self.recall) / 3

    def _chances(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching tokens for a pair exactly at the similarity threshold."""
        p, q = self.similarity, 1 - self.similarity
        return np.array(
            [
                math.comb(N_TOKENS, k) * p**k * q ** (N_TOKENS - k)
                for k in range(N_TOKENS + 1)
            ]
        )

    def _min_agreeing(self) -> int:
        return int(self._chances().cumsum().searchsorted(self._allowed_loss(), "right"))

    def _descend(
        self, df: DataFrame, small_dfs: list[DataFrame], dense_dfs: list[DataFrame]
    ) -> int:
        """Split until every bucket is small or dense, and return the depth reached."""
        depth = 1
        while (
            pending := self._split(
                df, small_dfs, dense_dfs, is_last=depth == _MAX_DEPTH
            )
        ) is not None:
            df, depth = self._branch(pending), depth + 1
        return depth

    def _split(
        self,
        df: DataFrame,
        small_dfs: list[DataFrame],
        dense_dfs: list[DataFrame],
        is_last: bool = False,
    ) -> DataFrame | None:
        """Split each bucket on the token selected by its id.

        Append rows in small and dense buckets to ``small_dfs`` and ``dense_dfs``. Return any remaining rows, or None.
        """
        token = F.substring(
            "tokens", 4 * F.pmod("bucket", F.lit(N_TOKENS)).cast("int") + 1, F.lit(4)
        )
        df = df.select(
            "node", "tokens", "sketch", F.xxhash64("bucket", token).alias("bucket")
        )
        sizes = df.groupBy("bucket").agg(
            F.count("*").alias("n_sets"), F.min("node").alias("lowest")
        )
        oversized, small = split_by_keys(
            df, sizes.filter(F.col("n_sets") > self.bucket_size), "bucket", "node"
        )
        small_dfs.append(small)
        if oversized is None:
            return None

        oversized = materialise(oversized, "crowded-buckets")
        min_density = 0 if is_last else _DENSE * self.similarity
        dense, pending = split_by_keys(
            oversized, _find_dense_buckets(oversized, min_density), "bucket", "node"
        )
        if dense is not None:
            dense_dfs.append(dense)
        return None if pending.isEmpty() else pending

    def _branch(self, df: DataFrame) -> DataFrame:
        """Replicate each bucket once per token it will be split on."""
        jitter = F.pmod(F.xxhash64("bucket"), F.lit(1 << 20)) / (1 << 20)
        branches = F.sequence(F.lit(1), F.floor(jitter + _BRANCHING / self.similarity))
        return df.withColumn(
            "bucket",
            F.explode(
                F.transform(branches, lambda branch: F.xxhash64("bucket", branch))
            ),
        )


def _assign_initial_buckets(sets: DataFrame, runs: range) -> DataFrame:
    return sets.withColumn(
        "bucket",
        F.explode(F.sequence(F.lit(runs.start).cast("long"), F.lit(runs.stop - 1))),
    )


def _find_dense_buckets(oversized: DataFrame, min_density: float) -> DataFrame:
    """Return the buckets whose mean sketch similarity, estimated from a small sample, is at least ``min_density``."""
    samples = (
        oversized.withColumn("lot", F.pmod(F.xxhash64("bucket", "node"), "n_sets"))
        .filter(F.col("lot") < _JUDGED_SETS)
        .groupBy("bucket")
        .agg(
            F.sort_array(F.collect_list(F.struct("lot", "node", "sketch")))[
                "sketch"
            ].alias("sketches")
        )
    )

    def count_matches_with_next(sketch: Column, index: Column) -> Column:
        next_sketch = F.col("sketches")[(index + 1) % F.size("sketches")]
        positions = F.sequence(F.lit(1), F.lit(N_TOKENS))
        return F.size(
            F.filter(
                positions,
                lambda pos: F.substring(sketch, pos, 1)
                == F.substring(next_sketch, pos, 1),
            )
        )

    n_matches = F.aggregate(
        F.transform("sketches", count_matches_with_next),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return samples.filter(
        n_matches >= min_density * N_TOKENS * F.size("sketches")
    ).select("bucket")


def _link_by_brute_force(
    batches: Iterator[pa.RecordBatch], min_agreeing: int
) -> Iterator[pa.RecordBatch]:
    """Compare sketches pairwise within each bucket, and link each set to the lowest node in its connected component."""
    for buckets in (
        batch[0][row_slice]
        for batch in batches
        for row_slice in iter_slices(batch[0], N_TOKENS)
    ):
        members = buckets.flatten()
        sizes = buckets.value_lengths().to_numpy()
        nodes = members.field("node").to_numpy()
        sketches = to_byte_buffers(members.field("sketch"))[0].reshape(-1, N_TOKENS)
        left = np.arange(len(nodes))
        roots = np.arange(len(nodes))
        ends = np.repeat(counts_to_offsets(sizes)[1:], sizes)
        for distance in range(1, sizes.max()):
            left = left[left + distance < ends[left]]
            unconnected = left[roots[left] != roots[left + distance]]
            matches = sketches.take(unconnected, axis=0) == sketches.take(
                unconnected + distance, axis=0
            )
            similar = unconnected[
                matches.view(np.uint8).sum(axis=1, dtype=np.uint8) >= min_agreeing
            ]
            union_components(roots, similar, similar + distance)
        non_root = nodes != nodes[roots]
        yield pa.record_batch(
            {"node": nodes[non_root], "lowest": nodes[roots][non_root]}
        )
