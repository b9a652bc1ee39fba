"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Similar pairs (edges) are found by querying a count-vector R-tree (:mod:`milepost.llm.count_tree`) and verifying the
candidates. A corpus does not fit in one tree, so distinct texts are partitioned into cells of bounded size, with one
tree per cell. Prefix filtering determines, with no false negatives, which texts need a cell and which other cells
they must probe: under any fixed shingle ordering, the prefixes of two similar sets overlap.

Texts are split into words on ASCII whitespace, and A to Z are lowercased. A text with fewer words than the shingle
width yields one shingle. A null text or one without words has no shingles and matches nothing, not even its exact
duplicates. The similarity threshold is inclusive.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.batches import (
    sizes_to_offsets,
    map_texts,
    concat_ranges,
    to_lists,
    to_structs,
)
from milepost.llm.count_tree import CountTree
from milepost.llm.expressions import digest, text_or_empty
from milepost.llm.shingles import shingle_sets
from milepost.operators.components import connected_components
from milepost.operators.joins import join_lookup
from milepost.sources.scratch import Store, materialize, scratch_tables

# Target cell size and fixed overhead per set, both measured in shingles.
CELL_WEIGHT, SET_WEIGHT = 250_000, 200
QUERIES_PER_SEARCH = 64


def find_near_duplicate_groups(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``copy_of`` for each row.

    ``component_id`` is the minimum id in the connected component, and ``copy_of`` is the minimum id with identical
    text. Either is null only if all those ids are null. Rows that share an id are matched independently by text.
    """
    groups = _assign_groups(docs, width, threshold)
    return groups.select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), "copy_of"
    )


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the minimum id in each :func:`find_near_duplicate_groups` group.

    Ties are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    versions = (
        _assign_groups(docs, width, threshold)
        .groupBy(_row_version_key(F.col("text_key")), "first")
        .count()
    )
    duplicates = versions.filter("version != first OR count > 1").selectExpr(
        "version", "version = first AS keeps_one"
    )
    rows = docs.select(
        F.struct("*").alias("row"), _row_version_key(digest(text_or_empty()))
    )
    rows = join_lookup(rows, duplicates, ["version"], "left", salt_by="version")
    return (
        rows.filter("keeps_one IS NULL")
        .union(rows.filter("keeps_one").dropDuplicates(["version"]))
        .select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each similar pair of distinct texts once, as ``doc_id``, ``other_id`` and ``similarity``.

    Exact duplicates are represented by their ``copy_of`` id. The number of pairs is quadratic in the size of a
    near-duplicate group, so use :func:`find_near_duplicate_groups` unless every pair is needed.
    """
    with scratch_tables(docs.sparkSession) as store:
        index = _Index.build(docs, width, threshold, store)
        cells = index.signatures.select(
            "shingle", F.col("cell").alias("other_cell")
        ).distinct()
        probes = (
            index.signatures.join(store(cells), "shingle")
            .filter("other_cell < cell")
            .select("node", "other_cell")
        )
        edges = index.search(
            index.homes.withColumn("label", F.col("node")),
            probes,
            _all_links,
            at_home=True,
        )
        ids = index.sets.select("node", "first.doc_id")
        edges = edges.join(ids.toDF("label", "one"), "label").join(
            ids.toDF("other_label", "other"), "other_label"
        )
        pair_ids = F.sort_array(F.array("one", "other"))
        return materialize(
            edges.select(
                pair_ids[0].alias("doc_id"), pair_ids[1].alias("other_id"), "similarity"
            )
        )


def _row_version_key(text_key: Column) -> Column:
    """Build the key that identifies a row and orders it within its group, with null ids last."""
    return F.struct(
        F.isnull("doc_id").alias("lacks_id"), "doc_id", text_key.alias("text_key")
    ).alias("version")


def _assign_groups(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key``, ``n_shingles``, ``copy_of`` and its group's ``first`` version key.

    Pairs that are already connected need no comparison. The first pass queries each cell with its own sets and a few
    representatives of other cells, which connects even a very large near-duplicate group in linear time. In the
    second pass, only sets outside the largest component for one of their signatures probe all cells that contain it.
    """
    with scratch_tables(docs.sparkSession) as store:
        index = _Index.build(docs, width, threshold, store)
        labels = index.homes.withColumn("label", F.col("node"))
        edges = index.search(
            labels,
            _representative_probes(index.signatures),
            _spanning_links,
            at_home=True,
        )
        labels = store(_relabel(labels, store(edges)))
        edges = index.search(
            labels,
            _cross_cell_probes(index.signatures, labels, store),
            _spanning_links,
            at_home=False,
        )
        labels = _relabel(labels, store(edges))

        members = index.sets.join(labels, "node", "left").select(
            "first", F.coalesce("label", "node").alias("label")
        )
        members = store(
            members.select(
                "*", "first.text_key", F.col("first.doc_id").alias("copy_of")
            )
        )
        canonical = members.groupBy("label").agg(F.min("first").alias("first"))
        canonical = join_lookup(
            members.drop("first"), canonical, ["label"], salt_by="text_key"
        ).drop("label")
        rows = index.profiles.select("doc_id", "text_key", "n_shingles")
        rows = join_lookup(rows, canonical, ["text_key"], "left", salt_by="doc_id")
        canonical_key = F.coalesce("first", _row_version_key(F.col("text_key")))
        return materialize(
            rows.withColumns(
                {"first": canonical_key, "copy_of": F.coalesce("copy_of", "doc_id")}
            )
        )


def _representative_probes(signatures: DataFrame) -> DataFrame:
    """Return probes that chain the cells sharing a signature: one representative per cell probes the next cell."""
    sampled = signatures.groupBy("shingle", "cell").agg(
        F.min_by("node", F.xxhash64("shingle", "node")).alias("node")
    )
    next_cell = F.lead("cell").over(
        Window.partitionBy("shingle").orderBy(F.xxhash64("shingle", "cell"))
    )
    return sampled.select("node", next_cell.alias("other_cell")).dropna()


def _cross_cell_probes(
    signatures: DataFrame, labels: DataFrame, store: Store
) -> DataFrame:
    """Return probes that cover every pair of sets with a common signature but different cells and labels."""
    labelled = signatures.join(labels.select("node", "label"), "node")
    counts = store(labelled.groupBy("shingle", "label", "cell").count())
    sizes = counts.groupBy("shingle", "label").agg(F.sum("count").alias("size"))
    dominant_labels = store(
        sizes.groupBy("shingle").agg(
            F.max(F.struct("size", "label"))["label"].alias("main")
        )
    )
    cells = store(
        counts.select("shingle", F.col("cell").alias("other_cell")).distinct()
    )
    unmerged = store(labelled.join(dominant_labels, "shingle").filter("label != main"))
    return (
        unmerged.join(cells, "shingle")
        .filter("other_cell != cell")
        .select("node", "other_cell")
    )


def _relabel(labels: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges.select("label", "other_label")).toDF(
        "label", "merged"
    )
    labels = join_lookup(labels, components, ["label"], "left", salt_by="node")
    return labels.select("node", "cell", F.coalesce("merged", "label").alias("label"))


class _Query(NamedTuple):
    """A shingle set to search a cell for. ``number`` is its index in that cell, or None if it is from another cell."""

    number: int | None
    label: int
    shingles: np.ndarray


# Maps a query and its candidates to edges (label, other label, similarity), given the labels of the cell's sets.
_Linker = Callable[
    [CountTree, np.ndarray, _Query, np.ndarray], Iterable[tuple[int, int, float]]
]


@dataclass(frozen=True)
class _Index:
    """Materialized tables for one join. A ``node`` identifies a distinct text with possible (near-)duplicates."""

    threshold: Fraction
    store: Store
    # Per input row: doc_id, text_key, n_shingles.
    profiles: DataFrame
    # Per node: its minimum version key and its shingles.
    sets: DataFrame
    # Cell assignment for each node that may have an edge.
    homes: DataFrame
    # Rows of (node, cell, shingle). Similar nodes share at least one of these shingles.
    signatures: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, width: int, threshold: float, store: Store
    ) -> "_Index":
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle holds at least one word, and the threshold lies above 0 and at most at 1"
            )
        ratio = Fraction(threshold).limit_denominator(10**6)
        texts = docs.select("doc_id", "text", digest(text_or_empty()).alias("text_key"))
        profiles = store(_build_prefix_profiles(texts, width, ratio))

        candidates = join_lookup(
            texts, _find_candidates(profiles), ["text_key"], "semi", salt_by="doc_id"
        )
        candidates = candidates.groupBy("text_key").agg(
            F.min(_row_version_key(F.col("text_key"))).alias("first"),
            F.first("text").alias("text"),
        )
        shingles = map_texts(
            candidates,
            lambda batch: to_lists(*shingle_sets(batch, width)),
            "array<bigint>",
        )
        node = F.monotonically_increasing_id().alias("node")
        sets = store(candidates.select(node, "first", shingles.alias("shingles")))

        signatures = _build_signatures(sets, ratio, store)
        cell_assignments = store(_assign_cells(signatures, store))
        signatures = store(
            signatures.join(cell_assignments, "node").select("node", "cell", "shingle")
        )
        return cls(ratio, store, profiles, sets, cell_assignments, signatures)

    def search(
        self, labels: DataFrame, probes: DataFrame, linker: _Linker, *, at_home: bool
    ) -> DataFrame:
        """Find edges by querying each node's ``other_cell`` in ``probes``, and its own cell if ``at_home``."""
        probes = self.store(probes.toDF("node", "cell").distinct())
        local_nodes = (
            labels
            if at_home
            else labels.join(probes.select("cell").distinct(), "cell", "semi")
        )
        probe_nodes = probes.join(labels.drop("cell"), "node").withColumn(
            "is_visitor", F.lit(True)
        )
        rows = local_nodes.withColumn("is_visitor", F.lit(False)).unionByName(
            probe_nodes
        )
        rows = rows.join(self.sets, "node").select(
            "cell", "is_visitor", "label", "shingles"
        )
        threshold = self.threshold

        def search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tree, cell_labels, queries in _iter_search_batches(
                batches, threshold, at_home
            ):
                results = zip(
                    queries,
                    tree.candidates([query.shingles for query in queries]),
                    strict=True,
                )
                edges = [
                    edge
                    for query, candidates in results
                    for edge in linker(tree, cell_labels, query, candidates)
                ]
                if edges:
                    yield pa.record_batch(
                        list(zip(*edges, strict=True)),
                        ["label", "other_label", "similarity"],
                    )

        rows = rows.repartition("cell").sortWithinPartitions(
            "cell", "is_visitor", "label"
        )
        return rows.mapInArrow(
            search_cells, "label bigint, other_label bigint, similarity double"
        )


def _build_prefix_profiles(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Compute each row's longest shingles (``prefix``) and how many can be unique to it if it has a match (``slack``).

    The threshold bounds how many of a set's shingles a similar set can lack. If both prefixes exceed that bound by e,
    they share at least e shingles. This margin grows with set size, and the matching set may be the smaller one.
    """

    def min_overlap(sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * threshold.numerator // threshold.denominator)

    def margin(sizes: np.ndarray) -> np.ndarray:
        return np.minimum(1 + (sizes - min_overlap(sizes)) // 2, min_overlap(sizes))

    def profile_batch(batch: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(batch, width)
        sizes = np.diff(offsets)
        prefix_lengths = sizes - min_overlap(sizes) + margin(sizes)
        prefix = to_lists(
            shingles[concat_ranges(offsets[:-1], prefix_lengths)],
            sizes_to_offsets(prefix_lengths),
        )
        return to_structs(
            n_shingles=sizes,
            prefix=prefix,
            slack=prefix_lengths - margin(min_overlap(sizes)),
        )

    profiles = map_texts(
        texts, profile_batch, "n_shingles bigint, prefix array<bigint>, slack bigint"
    ).alias("profile")
    rows = texts.select("doc_id", "text_key", profiles)
    return rows.select(
        F.monotonically_increasing_id().alias("row_no"),
        "doc_id",
        "text_key",
        "profile.*",
    )


def _find_candidates(profiles: DataFrame) -> DataFrame:
    """Return the ``text_key`` of each text that passes the prefix filter and may have an exact or near duplicate."""
    postings = profiles.select("row_no", F.explode("prefix").alias("shingle"))
    frequencies = postings.groupBy("shingle").agg(
        F.count("*").alias("n_uses"), F.min("row_no").alias("row_no")
    )
    unique_counts = frequencies.filter("n_uses = 1").groupBy("row_no").count()
    candidates = profiles.join(unique_counts, "row_no", "left").filter(
        "n_shingles > 0 AND coalesce(count, 0) <= slack"
    )
    return candidates.select("text_key").distinct()


def _build_signatures(sets: DataFrame, threshold: Fraction, store: Store) -> DataFrame:
    """Return each set's rarest shingles that are also among another set's rarest, with the minimum node as ``anchor``.

    Counts are materialized before being joined back so that adaptive query execution can split skewed shingles.
    """
    postings = sets.withColumn("size", F.size("shingles").cast("bigint"))
    postings = postings.select("node", "size", F.explode("shingles").alias("shingle"))
    frequencies = store(postings.groupBy("shingle").count().filter("count > 1"))
    # Two sets that share k shingles cannot have them all among the k - 1 most frequent of either.
    rank = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("count"), F.desc("shingle")))
        .cast("bigint")
    )
    ranked = postings.join(frequencies, "shingle").select(
        "node", "size", "shingle", rank.alias("rank")
    )
    rarest = store(
        ranked.filter(
            F.col("rank") * threshold.denominator >= F.col("size") * threshold.numerator
        )
    )
    anchors = rarest.groupBy("shingle").agg(
        F.min("node").alias("anchor"), F.count("*").alias("n_sets")
    )
    return store(
        rarest.join(store(anchors.filter("n_sets > 1")), "shingle").select(
            "node", "size", "shingle", "anchor"
        )
    )


def _assign_cells(signatures: DataFrame, store: Store) -> DataFrame:
    """Assign each ``node`` a ``cell``, co-locating sets with the same minimum anchor where capacity allows."""
    nodes = store(
        signatures.groupBy("node", "size").agg(F.min("anchor").alias("anchor"))
    )
    n_cells_needed = F.ceil(F.sum(F.col("size") + SET_WEIGHT) / CELL_WEIGHT).alias(
        "n_parts"
    )
    n_cells = nodes.agg(n_cells_needed).first()[0] or 1
    nodes = join_lookup(
        nodes, nodes.groupBy("anchor").agg(n_cells_needed), ["anchor"], salt_by="node"
    )
    salt = F.pmod(F.xxhash64("node"), "n_parts")
    return nodes.select(
        "node",
        F.pmod(F.pmod(F.xxhash64("anchor"), n_cells) + salt, n_cells).alias("cell"),
    )


def _iter_search_batches(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, at_home: bool
) -> Iterator[tuple[CountTree, np.ndarray, list[_Query]]]:
    """Yield each cell's tree and labels with batches of queries. Cross-cell probes are streamed to bound memory."""

    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            sets = (shingles.values.to_numpy() for shingles in batch["shingles"])
            yield from zip(
                *(batch[name].to_pylist() for name in ("cell", "is_visitor", "label")),
                sets,
                strict=True,
            )

    for (_, is_probe), group in groupby(iter_rows(), key=lambda row: row[:2]):
        queries = (
            _Query(None if is_probe else i, *row[2:]) for i, row in enumerate(group)
        )
        if not is_probe:
            local_queries = list(queries)
            tree = CountTree([query.shingles for query in local_queries], threshold)
            labels = np.array([query.label for query in local_queries])
            queries = iter(local_queries if at_home else [])
        while query_batch := list(islice(queries, QUERIES_PER_SEARCH)):
            yield tree, labels, query_batch


def _all_links(
    tree: CountTree, labels: np.ndarray, query: _Query, candidates: np.ndarray
) -> list[tuple]:
    if query.number is not None:
        candidates = candidates[candidates > query.number]
    matches, similarities = tree.verify(query.shingles, candidates)
    return [
        (query.label, *edge)
        for edge in zip(labels[matches].tolist(), similarities.tolist(), strict=True)
    ]


def _spanning_links(
    tree: CountTree, labels: np.ndarray, query: _Query, candidates: np.ndarray
) -> list[tuple]:
    """Return one edge to each other matching component in the cell and merge it into the query's in ``labels``."""
    label = query.label if query.number is None else int(labels[query.number])
    matches, similarities = tree.verify(
        query.shingles, candidates[labels[candidates] != label]
    )
    similarity_by_label = dict(
        zip(labels[matches].tolist(), similarities.tolist(), strict=True)
    )
    if similarity_by_label:
        labels[np.isin(labels, list(similarity_by_label))] = label
    return [(label, *edge) for edge in similarity_by_label.items()]
