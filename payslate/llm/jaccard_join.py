"""The self-join of a corpus on the Jaccard similarity of word shingles, and the removal of near duplicates.

Copies of a text are first merged into one set. The chosen-path search connects the sets into candidate groups, and
an exact comparison of shingles within each group then decides the links. A large group is cut into blocks, and a set
meets only the blocks that hold candidates of its own. No pair is ever written out: each two blocks give just a count
of links and one spanning link for each set.

A text of fewer words than a shingle is one shingle. So is a text without words, which makes null and empty texts
duplicates of each other. Texts of any length are compared whole. A repeated row is a copy like any other, a row
without an id is linked like any other, and an empty table gives an empty one.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payslate.llm.arrays import (
    Words,
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    make_sliced_udf,
    union_components,
    hash_windows,
)
from payslate.llm.chosen_path import EMBEDDING_SCHEMA, ChosenPath, embed
from payslate.llm.frames import (
    materialise,
    pack_row,
    split_by_keys,
    spread_join,
    unpack_row,
    to_valid_utf8,
)
from payslate.operators.components import connected_components

DEFAULT_SEARCH = ChosenPath()
# Target number of shingles per block. Each set adds a fixed overhead, which also bounds the number of sets per block.
BLOCK_SHINGLES = 1 << 18
_SET_SHINGLES = 512
_MATRIX_COLUMNS = 2_048


def link_near_duplicates(
    documents: DataFrame, search: ChosenPath = DEFAULT_SEARCH, shingle_words: int = 5
) -> DataFrame:
    """Return ``doc_id, class_id, class_size, n_links`` for each row of ``documents`` (``doc_id, text``).

    Two rows are linked if their similarity is at least ``search.similarity``. A class is a connected component of
    the link graph, identified by its lowest ``doc_id``.
    """
    rows, sets = _classify(documents, search, shingle_words)
    classes = sets.groupBy("root").agg(
        F.min("origin.doc_id").alias("class_id"), F.sum("n_copies").alias("class_size")
    )
    classes_by_digest = spread_join(sets, classes, "root", "digest").drop("origin")
    linked = spread_join(
        rows.select("origin", "digest"), classes_by_digest, "digest", "origin"
    )
    return linked.select("origin.doc_id", "class_id", "class_size", "n_links")


def drop_near_duplicates(
    documents: DataFrame, search: ChosenPath = DEFAULT_SEARCH, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` (nulls last) in each near-duplicate class, preserving all columns."""
    _, sets = _classify(documents, search, shingle_words)
    canonical_keys = sets.groupBy("root").agg(F.min("origin").alias("origin"))
    distinct_rows = documents.select(pack_row(None), _row_key()).dropDuplicates(
        ["origin"]
    )
    return unpack_row(distinct_rows.join(canonical_keys, "origin", "left_semi"), {})


def _row_key() -> Column:
    """Build a composite key that identifies and orders rows even when ids are null or duplicated."""
    text_hash = F.xxhash64(to_valid_utf8("text"))
    return F.struct(
        F.isnull("doc_id").alias("last"), "doc_id", text_hash.alias("text_hash")
    ).alias("origin")


def _classify(
    documents: DataFrame, search: ChosenPath, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their text ``digest``, and the class ``root`` and per-row ``n_links`` for each digest."""
    texts = documents.select(_row_key(), to_valid_utf8("text").alias("text"))
    embed_udf = make_sliced_udf(
        partial(_embed_texts, shingle_words=shingle_words, seed=search.seed),
        EMBEDDING_SCHEMA,
    )
    rows = texts.select(
        "origin", F.md5("text").alias("digest"), embed_udf("text").alias("set")
    )
    rows = materialise(rows.select("origin", "digest", "set.*"), "embedded-texts")
    sets = rows.groupBy("digest", "size", "tokens", "sketch").agg(
        F.min("origin").alias("origin"), F.count("*").alias("n_copies")
    )
    sets = materialise(
        sets.withColumn("node", F.monotonically_increasing_id()), "distinct-texts"
    )

    members = _assign_blocks(
        sets.drop("tokens", "sketch"),
        materialise(search.candidate_links(sets), "candidate-links"),
    )
    verified_links = materialise(
        _compare_blocks(members, texts, search.similarity, shingle_words),
        "compared-sets",
    )
    classified = (
        sets.join(
            connected_components(verified_links.select("node", "lowest")),
            "node",
            "left",
        )
        .join(
            verified_links.groupBy("node").agg(F.sum("n_others").alias("n_others")),
            "node",
            "left",
        )
        .withColumn("n_links", F.col("n_copies") - 1 + F.coalesce("n_others", F.lit(0)))
        .select(
            "digest",
            "origin",
            "n_copies",
            "n_links",
            F.coalesce("root", "node").alias("root"),
        )
    )
    return rows, materialise(classified, "classified-sets")


def _assign_blocks(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each set in ``links`` a candidate ``group``, a ``block`` in it, and blocks to compare with (``others``)."""
    groups = connected_components(links).selectExpr(
        "explode(array(node, root)) AS node", "root AS `group`"
    )
    members = materialise(
        sets.join(groups.dropDuplicates(["node"]), "node"), "candidate-sets"
    )
    weight = F.least(F.col("size") + _SET_SHINGLES, F.lit(BLOCK_SHINGLES // 2))
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum(weight) / BLOCK_SHINGLES).alias("n_blocks")
    )
    multi_block, single_block = split_by_keys(
        members, block_counts.filter("n_blocks > 1"), "group", "node"
    )
    single_block = single_block.selectExpr("*", "0L AS block", "array(0L) AS others")
    if multi_block is None:
        return single_block

    multi_block = multi_block.withColumn(
        "block", F.pmod(F.xxhash64("node"), "n_blocks")
    ).drop("n_blocks")
    stars = links.selectExpr("explode(array(node, lowest)) AS node", "lowest")
    stars = (
        stars.groupBy("node")
        .agg(F.collect_set("lowest").alias("stars"))
        .join(multi_block, "node")
    )
    stars = materialise(
        stars.select("node", "block", F.explode("stars").alias("star")),
        "candidate-stars",
    )
    star_blocks = spread_join(
        stars,
        stars.groupBy("star").agg(F.collect_set("block").alias("blocks")),
        "star",
        "node",
    )
    candidate_blocks = star_blocks.groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_list("blocks"))).alias("others")
    )
    return single_block.unionByName(multi_block.join(candidate_blocks, "node"))


def _compare_blocks(
    members: DataFrame, texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return each matched set's linked row count and lowest connected node within each block pair."""
    block_pairs = (
        texts.join(members.hint("shuffle_hash"), "origin")
        .dropDuplicates(["origin"])
        .withColumn("other", F.explode("others"))
        .withColumns(
            {"left": F.least("block", "other"), "right": F.greatest("block", "other")}
        )
        .select("group", "left", "right", "block", "node", "n_copies", "text")
    )

    def compare_block_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        nodes, n_copies, blocks = (
            table[name].to_numpy() for name in ("node", "n_copies", "block")
        )
        left, right = (
            np.flatnonzero(blocks == table[side].to_numpy())
            for side in ("left", "right")
        )
        similarities = _compute_jaccard_similarities(
            *_hash_shingles(table["text"].combine_chunks(), shingle_words), left, right
        )
        adjacency = (similarities >= threshold) & (left[:, None] != right)
        n_neighbours = np.zeros_like(n_copies)
        roots = np.arange(len(nodes))
        n_neighbours[left], n_neighbours[right] = (
            adjacency @ n_copies[right],
            n_copies[left] @ adjacency,
        )
        left_indices, right_indices = adjacency.nonzero()
        union_components(roots, left[left_indices], right[right_indices])
        return pa.table(
            {"node": nodes, "n_others": n_neighbours, "lowest": nodes[roots]}
        ).filter(n_neighbours > 0)

    return block_pairs.groupBy("group", "left", "right").applyInArrow(
        compare_block_pair, "node long, n_others long, lowest long"
    )


def _embed_texts(texts: pa.Array, shingle_words: int, seed: int) -> pa.Array:
    return embed(*_hash_shingles(texts, shingle_words), seed)


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's 64-bit shingle hashes as a ragged array. Short texts are padded to one shingle."""
    words = Words(texts)
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, 1)
    starts = counts_to_offsets(n_shingles + shingle_words - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = words.hashes()
    return hash_windows(padded, shingle_words)[
        concat_ranges(starts[:-1], n_shingles)
    ], counts_to_offsets(n_shingles)


def _compute_jaccard_similarities(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise Jaccard similarities of the ``left`` and ``right`` sets by multiplying incidence matrices.

    Entries that compare a set with itself are not meaningful.
    """
    n_sets = len(offsets) - 1
    flat_indices = np.sort(
        np.unique(shingles, return_inverse=True)[1] * n_sets
        + offsets_to_group_ids(offsets)
    )
    columns, rows = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) > 0], n_sets
    )
    sizes = np.bincount(rows)

    in_left, in_right = (
        np.bincount(columns, np.isin(rows, side)) > 0 for side in (left, right)
    )
    is_shared = in_left & in_right & (np.bincount(columns) > 1)
    rows, columns = (
        rows[is_shared[columns]],
        is_shared.cumsum()[columns[is_shared[columns]]] - 1,
    )
    intersection_sizes = np.zeros((len(left), len(right)))
    for start in range(0, is_shared.sum(), _MATRIX_COLUMNS):
        chunk = slice(*columns.searchsorted([start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros((n_sets, columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes / (sizes[left, None] + sizes[right] - intersection_sizes)
