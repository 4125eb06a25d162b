"""Exact Jaccard self-join on word shingles, using prefix filtering under multiple global orderings.

1. Compute each shingle's document frequency. The primary ordering is rarest first. Most documents have
   too many unique shingles to match any other document and are pruned.
2. Deduplicate identical sets to one representative.
3. Within each size band, a shingle's leader is the minimum id that has it in its prefix. A set is assigned to the
   *canopy* of each leader of its prefix, so every similar pair shares a canopy, and a set is shuffled once per leader
   rather than once per match.
4. Within a canopy tile, verify a pair only if its prefixes overlap under all orderings (Rong et al., 2013).

A canopy too large for one tile is first partitioned into tiles twice, with its hub (its most typical set) replicated
to every tile. This connects a cluster of near-duplicates in linear time, whether they match each other or only their
original. Only sets outside the largest component are then compared with the whole canopy, tile by tile.

Text is split on ASCII whitespace, with ASCII letters lowercased. Shingles are compared by 64-bit hash. A text
shorter than the shingle width forms a single shingle. Null or blank text has no shingles and never matches.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    nullif,
    sequence,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from paysieve.llm.arrays import ddl_to_arrow_schema, mark_run_starts, rows_to_table
from paysieve.llm.census import Fingerprints, judge_by_census
from paysieve.llm.components import connected_components, with_root
from paysieve.llm.documents import (
    KEY,
    NULL_ID_SENTINEL,
    attach,
    hash_partition_id,
    explode_range,
    join_skewed_aggregate,
    select_keyed_texts,
)
from paysieve.llm.hashing import hash_ngrams, hash_words
from paysieve.llm.jaccard_tiles import Tile, prefix_length
from paysieve.sources.scratch import Stage, stage, workspace

_SETS_SCHEMA = "doc long, variant long, size long, n_shared long, rarest long, digest binary, shared binary, prefix array<long>"
# Minimum shingle count per set when sizing tiles, which bounds the number of sets per tile as well as shingles.
_MIN_WEIGHT = 256
_BOTH_SIDES = 2


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``shingle_words``-word shingles have a similarity of at least ``threshold``.

    ``n_orders``, ``tile_shingles`` and ``block_bytes`` tune runtime and memory use without affecting results.
    Rows that share an id form one graph node. Rows with a null id never match.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_orders: int = 3
    tile_shingles: int = 1 << 18
    block_bytes: int | None = None
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.n_orders) < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and shingle_words and n_orders at least 1"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Add ``n_shingles`` and ``component_id``, the minimum id in the connected component (null for null ids)."""
        with workspace(documents.sparkSession) as keep:
            sets = keep(self._shingle_sets(documents))
            set_groups = keep(_group_identical_sets(sets, keep))
            members = keep(self._canopy_members(sets, set_groups, keep))
            edges = self._bridges(_assign_canopy_tiles(members)).union(
                set_groups.select("doc", "representative")
            )
            components = connected_components(edges, keep)
            oversized = members.where("n_parts > 1")
            if oversized.count():
                tiles = self._outsider_tiles(
                    keep(with_root(oversized.drop("shared"), "doc", components)), keep
                )
                edges = self._bridges(
                    tiles.join(
                        oversized.select(*KEY, "canopy", "shared"), [*KEY, "canopy"]
                    )
                )
                components = connected_components(edges.union(components), keep)
            labelled = with_root(sets, "doc", components).select(
                *KEY,
                col("size").alias("n_shingles"),
                nullif("root", lit(NULL_ID_SENTINEL)).alias("component_id"),
            )
            return attach(documents, stage(labelled), self.id_col, self.text_col)

    def pairs(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct sets, and a mapping from each matched document to its set.

        The first DataFrame has ``left_id``, ``right_id`` and ``similarity``, with each set identified by its minimum
        document id. The second maps ``doc_id`` to that ``representative_id``. Unlike ``components``, the first grows
        quadratically with the size of a near-duplicate cluster.
        """
        threshold = self._fraction()
        n_orders = self.n_orders
        schema = "left_id long, right_id long, similarity double"
        arrow_schema = ddl_to_arrow_schema(schema)

        def join_tile(rows: pa.Table) -> pa.Table:
            return rows_to_table(
                list(Tile(rows, threshold, n_orders).pairs()), arrow_schema
            )

        with workspace(documents.sparkSession) as keep:
            sets = keep(self._shingle_sets(documents))
            set_groups = keep(_group_identical_sets(sets, keep))
            members = keep(self._canopy_members(sets, set_groups, keep)).withColumn(
                "n_rows", col("n_parts")
            )
            tiles = _grid(members, members).where("row <= column")
            edges = tiles.groupBy("canopy", "row", "column").applyInArrow(
                join_tile, schema
            )
            membership = (
                set_groups.select("doc", "representative")
                .toDF("doc_id", "representative_id")
                .distinct()
            )
            return stage(edges.where("left_id != right_id").distinct()), stage(
                membership
            )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep the document with the minimum id in each component, and drop duplicate (id, text) rows."""
        labelled = self.components(documents.select(self.id_col, self.text_col))
        duplicate_ids = labelled.where(col(self.id_col) != col("component_id")).select(
            self.id_col
        )
        return documents.join(duplicate_ids, self.id_col, "left_anti").dropDuplicates(
            [self.id_col, self.text_col]
        )

    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _shingle_sets(self, documents: DataFrame) -> DataFrame:
        """Return the size of each shingle set and, for match candidates, the shared shingles, rarest first."""
        width = self.shingle_words
        threshold = self._fraction()

        def extract_shingles(row: dict) -> Fingerprints:
            words = hash_words(row["text"])
            hashes = np.sort(hash_ngrams(words, min(width, max(len(words), 1))))
            return Fingerprints(hashes[mark_run_starts(hashes)])

        def summarize_set(
            row: dict, fingerprints: Fingerprints, counts: np.ndarray, _: np.ndarray
        ) -> list[tuple]:
            is_shared = counts > 1
            size = len(counts)
            n_shared = int(np.count_nonzero(is_shared))
            base_fields = (
                row["doc"],
                row["variant"],
                size,
                n_shared,
                int(counts.min()) if size else 0,
            )
            length = prefix_length(size, n_shared, threshold)
            if not size or length < 1 or row["doc"] == NULL_ID_SENTINEL:
                return [(*base_fields, None, None, None)]
            shared = fingerprints.keys[is_shared][
                counts[is_shared].argsort(kind="stable")
            ]
            return [
                (
                    *base_fields,
                    xxh3_128_digest(fingerprints.keys),
                    shared.tobytes(),
                    shared[:length].view(np.int64),
                )
            ]

        texts = select_keyed_texts(documents, self.id_col, self.text_col).withColumn(
            "text", col("text").cast("binary")
        )
        return judge_by_census(
            texts, extract_shingles, summarize_set, _SETS_SCHEMA, self.block_bytes
        )

    def _canopy_members(
        self, sets: DataFrame, set_groups: DataFrame, keep: Stage
    ) -> DataFrame:
        """Return one row per distinct set and canopy in which it may have a match, with the canopy's ``n_parts``.

        As a corpus grows, more sets share shingles without being similar to any other set. ``shared`` is therefore
        joined once, here, so later steps shuffle it only for canopy members.
        """
        candidates = sets.where("digest IS NOT NULL")
        representative_keys = set_groups.where("doc = representative")
        representatives = keep(
            candidates.drop("digest", "shared").join(
                representative_keys, list(KEY), "left_semi"
            )
        )
        # Assign each set to its own size band and to the bands of any smaller sets it could match.
        bands = (
            floor(log2(greatest(floor(col("size") * ratio), lit(1))))
            for ratio in (self.threshold, 1)
        )
        banded = representatives.select(
            "doc", "prefix", explode(sequence(*bands)).alias("band")
        )
        postings = banded.select("doc", "band", explode("prefix")).selectExpr(
            "doc", "col ^ band AS shingle"
        )
        leaders = postings.groupBy("shingle").agg(
            F.min("doc").alias("canopy"), count("*").alias("n")
        )
        canopies = (
            join_skewed_aggregate(postings, leaders.where("n > 1"), "shingle", keep)
            .select("doc", "canopy")
            .distinct()
        )
        members = keep(
            canopies.join(
                representatives.select(*KEY, "size", "n_shared", "rarest"), "doc"
            )
        )

        # The hub is the set whose rarest shingle is most frequent: the original of a near-duplicate cluster.
        hub = F.max(struct("rarest", "doc"))["doc"].alias("hub")
        canopy_stats = members.groupBy("canopy").agg(
            F.min("size").alias("min_size"), self._n_parts().alias("n_parts"), hub
        )
        numerator, denominator = self._fraction().as_integer_ratio()
        can_match = (
            col("n_shared") * (numerator + denominator)
            >= (col("size") + col("min_size")) * numerator
        )
        members = (
            join_skewed_aggregate(members, canopy_stats, "canopy", keep)
            .where(can_match)
            .drop("min_size", "rarest")
        )
        return members.join(candidates.select(*KEY, "shared"), list(KEY))

    def _n_parts(self) -> Column:
        return ceil(
            F.sum(greatest("n_shared", lit(_MIN_WEIGHT))) / self.tile_shingles
        ).cast("int")

    def _outsider_tiles(self, members: DataFrame, keep: Stage) -> DataFrame:
        """Build tiles that pair each set outside its canopy's largest component with every set in the canopy."""
        sizes = members.groupBy("canopy", "root").count()
        largest = sizes.groupBy("canopy").agg(
            F.max(struct("count", "root"))["root"].alias("root")
        )
        remaining = keep(
            join_skewed_aggregate(
                members, largest, ["canopy", "root"], keep, "left_anti"
            )
        )
        grid_row_counts = keep(
            remaining.groupBy("canopy").agg(self._n_parts().alias("n_rows"))
        )
        return _grid(
            remaining.join(grid_row_counts, "canopy"),
            members.join(grid_row_counts, "canopy"),
        )

    def _bridges(self, tiles: DataFrame) -> DataFrame:
        threshold = self._fraction()
        n_orders = self.n_orders
        schema = "node long, root long"
        arrow_schema = ddl_to_arrow_schema(schema)

        def connect_tile(rows: pa.Table) -> pa.Table:
            return rows_to_table(
                list(Tile(rows, threshold, n_orders).bridges(rows["root"].to_numpy())),
                arrow_schema,
            )

        return tiles.groupBy("canopy", "row", "column").applyInArrow(
            connect_tile, schema
        )


def _group_identical_sets(sets: DataFrame, keep: Stage) -> DataFrame:
    """Map each candidate document to the minimum id with an identical shingle set."""
    candidates = sets.where("digest IS NOT NULL").select(*KEY, "digest")
    representatives = candidates.groupBy("digest").agg(
        F.min("doc").alias("representative")
    )
    return join_skewed_aggregate(candidates, representatives, "digest", keep).drop(
        "digest"
    )


def _assign_canopy_tiles(members: DataFrame) -> DataFrame:
    """Assign a small canopy to one tile. Partition a large one in two independent ways, with the hub in every tile."""
    replicated = members.withColumn("row", explode_range(least("n_parts", lit(2))))
    all_tiles = sequence(lit(0), col("n_parts") - 1)
    hashed_tile = hash_partition_id(col("n_parts"), *KEY, "canopy", "row")
    columns = when(col("doc") == col("hub"), all_tiles).otherwise(array(hashed_tile))
    tiles = replicated.withColumn("column", explode(columns))
    return tiles.withColumns({"side": lit(_BOTH_SIDES), "root": col("doc")})


def _grid(left: DataFrame, right: DataFrame) -> DataFrame:
    """Build an ``n_rows`` by ``n_parts`` tile grid per canopy, so each left-right pair lands in exactly one tile."""
    left = left.withColumns(
        {"row": hash_partition_id(col("n_rows"), *KEY), "side": lit(0)}
    )
    right = right.withColumns(
        {"column": hash_partition_id(col("n_parts"), *KEY), "side": lit(1)}
    )
    column_ids = explode_range(col("n_parts"))
    row_ids = explode_range(col("n_rows"))
    return left.withColumn("column", column_ids).unionByName(
        right.withColumn("row", row_ids)
    )
