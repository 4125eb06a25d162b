"""Detect and remove passages that are exact or near duplicates of text in an earlier document.

1. Every n-gram of ``seed_words`` words is a seed. A corpus-wide count selects the regions where repeated seeds are
   dense enough for a passage or its source. A second count joins each seed in those regions to the earliest document
   containing it, so a passage in a million documents produces a million pairs rather than a quadratic number.
2. The segments of a document around its seeds from one source are joined to that source, unless too few of their
   seeds occur that early to form a passage. Shared seeds are chained with gap penalties, and the chains are aligned.
3. Using only first occurrences would miss a passage whose seeds also occur in even earlier documents. Regions that
   still have uncovered words are therefore paired again among themselves, which resolves clusters of such duplicates
   without generating all pairs. In this step every window of ``min_words`` words is also a seed, so a region that
   contains only fragments cannot become the representative of a cluster.
4. Each remaining region selects rare seeds (probes) such that any further passage must contain one, and is compared
   with the earlier regions containing them, excluding duplicates and those with too little overlap to be a source.
   The number of pairs is quadratic in the number of regions sharing a seed, so they are prefiltered with word
   sketches in the task that generates them. Only pairs that pass are shuffled and aligned.

Every exact duplicate of ``min_words`` words is therefore found, and every near duplicate is compared with a source.
Words are split on ASCII whitespace, with A to Z lowercased, and are compared by 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    lit,
    nullif,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from paysieve.llm.arrays import (
    ddl_to_arrow_schema,
    iter_slices_by_bytes,
    merge_spans,
    rows_to_table,
)
from paysieve.llm.census import Fingerprints, judge_by_census
from paysieve.llm.chaining import (
    Alignment,
    NGramIndex,
    align_chain,
    iter_anchor_batches,
    chain_anchors,
    find_candidate_target_spans,
    find_candidate_spans,
    merge_chains,
    guaranteed_seed_length,
)
from paysieve.llm.documents import (
    KEY,
    NULL_ID_SENTINEL,
    attach,
    join_skewed_aggregate,
    select_keyed_texts,
    temp_column_name,
    split_by_id_filter,
    text_or_empty,
)
from paysieve.llm.hashing import hash_ngrams, sliding_minimum, hash_words
from paysieve.llm.sketches import may_match, build_source_sketch, build_target_sketch
from paysieve.sources.scratch import Stage, stage, workspace

# A region's text column stores its word hashes.
_REGIONS_SCHEMA = "doc long, variant long, offset long, text binary"
_REGION_KEY = (*KEY, "offset")
_SOURCE_KEY = ("source", "source_variant", "source_offset")
_TARGETS_SCHEMA = f"{_REGIONS_SCHEMA}, is_covered binary, counts binary, holders binary"
_COVERAGE_SCHEMA = "doc long, variant long, offset long, is_covered binary"
_SEGMENTS_SCHEMA = f"{_REGIONS_SCHEMA}, is_covered binary, source long"
_SKETCHES_SCHEMA = f"{_REGIONS_SCHEMA}, sketch binary"
_SOURCES_SCHEMA = f"{_SKETCHES_SCHEMA}, digest binary"
_POSTINGS_SCHEMA = "doc long, variant long, offset long, is_probe boolean, seed long"
_PASSAGE_COLUMNS = ("source", "start", "end", "source_start", "source_end", "edits")
_MATCHES_SCHEMA = ", ".join(f"{name} long" for name in (*KEY, *_PASSAGE_COLUMNS))
_ROWS_PER_BATCH = 256
_BYTES_PER_SCREENING = 64 << 10
# Posting lists up to this size produce so few pairs that sketches are not attached.
_SMALL_POSTING_LIST_SIZE = 3
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def _find_shared_positions(hashes: np.ndarray, other_hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that also occur in ``other_hashes``."""
    if not len(other_hashes):
        return np.empty(0, np.int64)
    other_hashes = np.sort(other_hashes)
    return (
        other_hashes.take(other_hashes.searchsorted(hashes), mode="clip") == hashes
    ).nonzero()[0]


def _drop_nested_passages(passages: Iterator[Alignment]) -> Iterator[Alignment]:
    """Yield the passages that are not contained in another passage."""
    max_end = 0
    for passage in sorted(passages, key=lambda p: (p.start, -p.end)):
        if passage.end > max_end:
            max_end = passage.end
            yield passage


class _Matcher(NamedTuple):
    """Per-row matching steps that run on the executors."""

    min_words: int
    max_edit_share: float
    seed_words: int
    max_gap_words: int

    @property
    def min_source_words(self) -> int:
        return int((1 - self.max_edit_share) * self.min_words)

    def text_seeds(self, row: dict) -> Fingerprints:
        """Return the seed hashes of a document."""
        words = hash_words(row["text"])
        return Fingerprints(hash_ngrams(words, self.seed_words), detail=words)

    def regions(
        self, row: dict, fingerprints: Fingerprints, counts: np.ndarray, _: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the regions of a document that could contain a duplicate passage or its source."""
        for start, end in self._possible(
            (counts > 1).nonzero()[0], self.min_source_words
        ):
            yield row["doc"], row["variant"], start, fingerprints.detail[
                start:end
            ].tobytes()

    def seeds(self, row: dict) -> Fingerprints:
        """Return the seed hashes of a region, each tagged with its document id."""
        words = np.frombuffer(row["text"], np.uint64)
        ngrams = hash_ngrams(words, self.seed_words)
        return Fingerprints(ngrams, np.full(len(ngrams), row["doc"]), words)

    def seeds_and_windows(self, row: dict) -> Fingerprints:
        """Return the same hashes as ``seeds``, then those of all ``min_words`` windows, each with its position."""
        words = np.frombuffer(row["text"], np.uint64)
        ngrams = [
            hash_ngrams(words, width) for width in (self.seed_words, self.min_words)
        ]
        positions = np.concatenate([np.arange(len(hashes)) for hashes in ngrams])
        return Fingerprints(
            np.concatenate(ngrams), np.full(len(positions), row["doc"]), positions
        )

    def targets(
        self,
        row: dict,
        fingerprints: Fingerprints,
        counts: np.ndarray,
        first_ids: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield the spans of a region that could contain a passage. Seeds in no earlier document get a count of 0."""
        counts = np.where(first_ids < row["doc"], counts, 0)
        for start, end in self._possible(counts.nonzero()[0], self.min_words):
            seeds = slice(start, end - self.seed_words + 1)
            columns = (
                fingerprints.detail[start:end],
                np.zeros(end - start, bool),
                counts[seeds],
                first_ids[seeds],
            )
            yield row["doc"], row["variant"], row["offset"] + start, *(
                column.tobytes() for column in columns
            )

    def first_stretches(self, row: dict) -> Iterator[tuple]:
        """Pair segments of a target with the earliest documents containing its seeds."""
        first_ids = np.frombuffer(row["holders"], np.int64)
        return self._stretches(row, np.arange(len(first_ids)), first_ids)

    def further_stretches(
        self,
        row: dict,
        fingerprints: Fingerprints,
        _: np.ndarray,
        first_ids: np.ndarray,
    ) -> Iterator[tuple]:
        """Pair segments of a target with the earliest unresolved targets containing its seeds."""
        return self._stretches(row, fingerprints.detail, first_ids)

    def compare(self, row: dict) -> Iterator[tuple]:
        """Yield the matches between a segment and the source region it was joined to."""
        words, source = (
            np.frombuffer(row[name], np.uint64) for name in ("text", "source_text")
        )
        for match in self._passages(
            words, source, np.frombuffer(row["is_covered"], bool).copy()
        ):
            yield row["doc"], row["variant"], row["source"], *match.moved(
                row["offset"], row["source_offset"]
            )

    def unresolved(self, row: dict) -> Iterator[tuple]:
        """Yield a target's coverage mask, updated with its document's matches, unless every word is covered."""
        is_covered = np.frombuffer(row["is_covered"], bool).copy()
        for start, end in (
            (np.array(row["bounds"] or [], np.int64) - row["offset"])
            .clip(0)
            .reshape(-1, 2)
            .tolist()
        ):
            is_covered[start:end] = True
        if not is_covered.all():
            yield row["doc"], row["variant"], row["offset"], is_covered.tobytes()

    def open_parts(self, row: dict) -> Iterator[tuple]:
        """Yield the spans of a target that could contain a passage with an uncovered word."""
        words = np.frombuffer(row["text"], np.uint64)
        is_covered = np.frombuffer(row["is_covered"], bool)
        for start, end in self._editable(
            np.frombuffer(row["counts"], np.uint32).nonzero()[0]
        ):
            if not is_covered[start:end].all():
                yield row["doc"], row["variant"], row["offset"] + start, words[
                    start:end
                ].tobytes()

    def probes(self, row: dict) -> Iterator[tuple]:
        """Select probe seeds, rarest first, until the remaining seeds cannot form a passage with an uncovered word."""
        words = np.frombuffer(row["text"], np.uint64)
        ngrams = hash_ngrams(words, self.seed_words)
        is_covered = np.frombuffer(row["is_covered"], bool)
        counts = np.frombuffer(row["counts"], np.uint32)
        remaining, probes = counts.nonzero()[0], [ngrams[:0]]
        while len(coverable := self._in_doubt(remaining, is_covered)):
            right = coverable.searchsorted(remaining)
            distances = np.minimum(
                *(
                    abs(coverable.take(side, mode="clip") - remaining)
                    for side in (right - 1, right)
                )
            )
            nearby = remaining[
                distances <= max(distances.min(), self.max_gap_words + self.seed_words)
            ]
            probes.append(
                np.unique(ngrams[nearby[counts[nearby] <= 1.25 * counts[nearby].min()]])
            )
            remaining = np.delete(
                remaining, _find_shared_positions(ngrams[remaining], probes[-1])
            )
        seeds = np.concatenate(probes).tobytes()
        yield row["doc"], row["variant"], row["offset"], seeds, build_target_sketch(
            words, is_covered
        )

    def wanted_seeds(self, row: dict) -> Fingerprints:
        """Return a target's or region's seeds. Ids are inverted, so a seed's leader is the last target that has it."""
        ngrams = hash_ngrams(np.frombuffer(row["text"], np.uint64), self.seed_words)
        return Fingerprints(
            ngrams,
            np.full(len(ngrams), ~row["doc"] if row["is_probe"] else NULL_ID_SENTINEL),
        )

    def offers(
        self, row: dict, fingerprints: Fingerprints, _: np.ndarray, leaders: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the seeds a region shares with later targets, its sketch and digest, if dense enough for a source."""
        if not row["is_probe"]:
            is_shared = ~leaders > row["doc"]
            spans = self._possible(is_shared.nonzero()[0], self.min_source_words)
            if seeds := b"".join(
                fingerprints.keys[start:end][is_shared[start:end]].tobytes()
                for start, end in spans
            ):
                sketch = build_source_sketch(np.frombuffer(row["text"], np.uint64))
                yield row["doc"], row["variant"], row[
                    "offset"
                ], seeds, sketch, xxh3_128_digest(row["text"])

    def probed_seeds(self, row: dict) -> Fingerprints:
        """Return a target's probes or a candidate source's seeds. A seed's leader is the last target to probe it."""
        keys = np.frombuffer(row["text"], np.uint64)
        return Fingerprints(
            keys,
            np.full(len(keys), ~row["doc"] if row["is_probe"] else NULL_ID_SENTINEL),
        )

    def postings(
        self, row: dict, fingerprints: Fingerprints, _: np.ndarray, leaders: np.ndarray
    ) -> Iterator[tuple]:
        """Yield a posting for each probe, and for each source seed that a later document probes."""
        seeds = (
            fingerprints.keys
            if row["is_probe"]
            else np.unique(fingerprints.keys[~leaders > row["doc"]])
        )
        for seed in seeds.view(np.int64).tolist():
            yield row["doc"], row["variant"], row["offset"], row["is_probe"], seed

    def _stretches(
        self, row: dict, positions: np.ndarray, first_ids: np.ndarray
    ) -> Iterator[tuple]:
        """For each earlier document, yield the segments around its seeds where it could be a passage's source."""
        words = np.frombuffer(row["text"], np.uint64)
        is_covered = np.frombuffer(row["is_covered"], bool)
        seed_first_ids = first_ids[: len(words) - self.seed_words + 1]
        for source in reversed(np.unique(first_ids[first_ids < row["doc"]]).tolist()):
            # A seed that first occurs in a later document cannot be in this source or any earlier one.
            if not len(
                coverable := self._in_doubt(
                    (seed_first_ids <= source).nonzero()[0], is_covered
                )
            ):
                return
            seeds = positions[first_ids == source]
            for start, end in zip(
                *merge_spans((seeds - self.min_words).clip(0), seeds + self.min_words)
            ):
                if coverable.searchsorted(start) < coverable.searchsorted(end):
                    segment = (
                        words[start:end].tobytes(),
                        is_covered[start:end].tobytes(),
                    )
                    yield row["doc"], row["variant"], row[
                        "offset"
                    ] + start, *segment, source

    def _in_doubt(self, seeds: np.ndarray, is_covered: np.ndarray) -> np.ndarray:
        """Return the positions of uncovered words that a passage built from these seeds could cover."""
        is_coverable = np.zeros_like(is_covered)
        for start, end in self._editable(seeds):
            is_coverable[start:end] = ~is_covered[start:end]
        return is_coverable.nonzero()[0]

    def _editable(self, seeds: np.ndarray) -> list[tuple[int, int]]:
        return find_candidate_target_spans(
            seeds,
            self.seed_words,
            self.min_words,
            self.max_edit_share,
            self.max_gap_words,
        )

    def _possible(
        self, positions: np.ndarray, min_words: int, width: int | None = None
    ) -> list[tuple[int, int]]:
        return find_candidate_spans(
            positions,
            width or self.seed_words,
            min_words,
            self.max_edit_share,
            self.max_gap_words,
        )

    def _shared(
        self, words: np.ndarray, other: np.ndarray, min_words: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the spans that share enough words and enough seeds with the other text."""
        if len(words) >= self.min_words and np.array_equal(words, other):
            yield 0, len(words)
        elif spans := self._possible(
            _find_shared_positions(words, other), min_words, width=1
        ):
            seeds = _find_shared_positions(
                hash_ngrams(words, self.seed_words), hash_ngrams(other, self.seed_words)
            )
            for start, end in spans:
                lo, hi = seeds.searchsorted((start, end - self.seed_words + 1))
                yield from self._possible(seeds[lo:hi], min_words)

    def _passages(
        self, words: np.ndarray, source: np.ndarray, is_covered: np.ndarray
    ) -> Iterator[Alignment]:
        """Narrow both texts to the spans that could match each other, then align those spans."""
        for lo, hi in self._shared(words, source, self.min_words):
            if is_covered[lo:hi].all():
                continue
            for source_start, source_end in self._shared(
                source, words[lo:hi], self.min_source_words
            ):
                if is_covered[lo:hi].all():
                    break
                for start, end in self._shared(
                    words[lo:hi], source[source_start:source_end], self.min_words
                ):
                    span = slice(lo + start, lo + end)
                    for match in _drop_nested_passages(
                        self._align(
                            words[span],
                            source[source_start:source_end],
                            is_covered[span],
                        )
                    ):
                        yield match.moved(span.start, source_start)

    def _align(
        self, words: np.ndarray, source: np.ndarray, is_covered: np.ndarray
    ) -> Iterator[Alignment]:
        """Yield the alignments that cover new words, updating ``is_covered`` in place."""
        width = self.min_words
        overlap = self.seed_words - 1
        seeds = [hash_ngrams(text, self.seed_words) for text in (words, source)]
        if not len(self._in_doubt(_find_shared_positions(*seeds), is_covered)):
            return
        for anchors in iter_anchor_batches(
            *seeds, self.seed_words, int((1 + self.max_edit_share) * len(words)) + 1
        ):
            for chain in merge_chains(
                list(chain_anchors(anchors, overlap)), overlap, self.max_gap_words
            ):
                start = chain[0].target
                end = chain[-1].target + chain[-1].length
                if is_covered[start:end].all():
                    continue
                for match in align_chain(
                    chain, words, source, self.max_gap_words, self.max_edit_share
                ):
                    mask = is_covered[match.start : match.end]
                    if (
                        len(mask) >= width
                        and match.edits <= self.max_edit_share * len(mask)
                        and not mask.all()
                    ):
                        mask[:] = True
                        yield match
            if is_covered.all():
                return

        # In highly repetitive text, chaining can miss a window that occurs verbatim in the source.
        window_index = NGramIndex(hash_ngrams(source, width))
        first, counts = window_index.find(hash_ngrams(words, width))
        missed = ((counts > 0) & ~sliding_minimum(is_covered, width)).nonzero()[0]
        for start, source_start in zip(
            missed.tolist(), window_index.places[first[missed]].tolist()
        ):
            is_covered[start : start + width] = True
            yield Alignment(start, start + width, source_start, source_start + width, 0)


@dataclass(frozen=True)
class PassageDedup:
    """Deduplicates passages of at least ``min_words`` words within ``max_edit_share`` edits per word of a source.

    The source is a document with a lower id, so the first occurrence is kept, as are repeats within a document.
    Null text is treated as empty. Rows with the same id and text get the same result. Rows that share an id are not
    compared with each other, and null ids sort last.

    A passage starts and ends with an exactly matching seed. By default, seeds are short enough that the allowed edits
    cannot alter all of them: 4 words at an edit rate of 0.2. A larger ``seed_words`` loses that guarantee.
    """

    min_words: int = 50
    max_edit_share: float = 0.2
    seed_words: int | None = None
    max_gap_words: int = 24
    block_bytes: int | None = None
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self):
        if (
            not 0
            < 2 * (1 if self.seed_words is None else self.seed_words)
            <= self.min_words
        ):
            raise ValueError("a passage must be at least twice as long as a seed")

    def passages(self, documents: DataFrame) -> DataFrame:
        """Return one row per match: ``doc_id``, ``source_id``, start and end word offsets on both sides, and ``edits``.

        Matches may overlap.
        """
        with workspace(documents.sparkSession) as keep:
            doc_id = nullif("doc", lit(NULL_ID_SENTINEL)).alias("doc_id")
            source_id = col("source").alias("source_id")
            return stage(
                self._matches(documents, keep).select(
                    doc_id, source_id, *_PASSAGE_COLUMNS[1:]
                )
            )

    def remove(self, documents: DataFrame) -> DataFrame:
        """Remove duplicate passages from the text, and add ``n_removed_words``, ``n_passages`` and ``source_ids``.

        Overlapping matches count as one passage. All other text is unchanged, and null text stays null.
        """
        summary_col = temp_column_name("found")
        result_col = temp_column_name("cut")
        summary = struct(
            _collect_span_bounds(), sort_array(collect_set("source")).alias("sources")
        ).alias(summary_col)
        with workspace(documents.sparkSession) as keep:
            summaries = stage(self._matches(documents, keep).groupBy(*KEY).agg(summary))
        # Only send texts that have matches to the Python UDF.
        text = when(
            col(summary_col).isNotNull(), text_or_empty(self.text_col).cast("binary")
        )
        remove_udf = arrow_udf(
            _remove_passages, "text string, n_removed_words long, n_passages long"
        ).asNondeterministic()
        candidates, unmatched = split_by_id_filter(
            documents, summaries.select("doc"), self.id_col
        )
        rows = attach(candidates, summaries, self.id_col, self.text_col).union(
            unmatched.withColumn(summary_col, lit(None))
        )
        rows = rows.withColumn(result_col, remove_udf(text, f"{summary_col}.bounds"))
        return rows.withColumns(
            {
                self.text_col: coalesce(f"{result_col}.text", self.text_col),
                **{
                    name: col(result_col)[name]
                    for name in ("n_removed_words", "n_passages")
                },
                "source_ids": coalesce(f"{summary_col}.sources", array()),
            }
        ).drop(summary_col, result_col)

    def _matches(self, documents: DataFrame, keep: Stage) -> DataFrame:
        texts = select_keyed_texts(documents, self.id_col, self.text_col).withColumn(
            "text", col("text").cast("binary")
        )
        seed_words = self.seed_words or guaranteed_seed_length(
            self.min_words, self.max_edit_share
        )
        matcher = _Matcher(
            self.min_words, self.max_edit_share, seed_words, self.max_gap_words
        )
        map_with_counts = partial(judge_by_census, block_bytes=self.block_bytes)

        def align_segments(
            segments: DataFrame, sources: DataFrame, *join_keys: str
        ) -> DataFrame:
            # A frequently copied source is a hot join key. Nothing downstream needs the key, so Spark can split it.
            pairs = segments.join(
                sources.select(*_REGION_KEY, "text").toDF(*_SOURCE_KEY, "source_text"),
                list(join_keys),
            )
            return _flat_map(pairs, matcher.compare, _MATCHES_SCHEMA)

        def filter_unresolved(targets: DataFrame, matches: DataFrame) -> DataFrame:
            bounds = matches.groupBy(*KEY).agg(_collect_span_bounds())
            coverage = targets.select(*_REGION_KEY, "is_covered").join(
                bounds, list(KEY), "left"
            )
            coverage = keep(_flat_map(coverage, matcher.unresolved, _COVERAGE_SCHEMA))
            texts, _ = split_by_id_filter(
                targets.drop("is_covered", "holders"), coverage.select("doc")
            )
            return keep(texts.join(coverage, list(_REGION_KEY)))

        regions = keep(
            map_with_counts(texts, matcher.text_seeds, matcher.regions, _REGIONS_SCHEMA)
        )
        targets = keep(
            map_with_counts(regions, matcher.seeds, matcher.targets, _TARGETS_SCHEMA)
        )
        matches = keep(
            align_segments(
                _flat_map(targets, matcher.first_stretches, _SEGMENTS_SCHEMA),
                regions,
                "source",
            )
        )
        targets, n_previous = filter_unresolved(targets, matches), np.inf
        # These passes only reduce work for the final one, so continue only while they halve the unresolved targets.
        while 0 < 2 * (n_unresolved := targets.count()) <= n_previous:
            queries = targets.drop("counts")
            segments = map_with_counts(
                queries,
                matcher.seeds_and_windows,
                matcher.further_stretches,
                _SEGMENTS_SCHEMA,
                weight=2,
            )
            new_matches = keep(align_segments(segments, targets, "source"))
            matches, targets, n_previous = (
                matches.union(new_matches),
                filter_unresolved(targets, new_matches),
                n_unresolved,
            )
        if not n_unresolved:
            return matches.distinct()

        spans_and_regions = _union_probes_and_sources(
            _flat_map(targets, matcher.open_parts, _REGIONS_SCHEMA), regions
        )
        candidates = map_with_counts(
            spans_and_regions, matcher.wanted_seeds, matcher.offers, _SOURCES_SCHEMA
        )
        # Deduplicate sources: identical regions produce identical passages, and only the earliest is kept.
        first = F.min(struct("doc", "offset", "variant", "text", "sketch")).alias(
            "first"
        )
        candidates = candidates.groupBy("digest").agg(first).select("first.*")
        combined = keep(
            _union_probes_and_sources(
                _flat_map(targets, matcher.probes, _SKETCHES_SCHEMA), candidates
            )
        )
        postings = keep(
            map_with_counts(
                combined.drop("sketch"),
                matcher.probed_seeds,
                matcher.postings,
                _POSTINGS_SCHEMA,
            )
        )
        pairs = keep(
            _generate_candidate_pairs(postings, combined.drop("text"), matcher, keep)
        )
        sources, _ = split_by_id_filter(regions, pairs.select("source"))
        probe_matches = align_segments(
            pairs.join(targets.drop("counts"), list(_REGION_KEY)), sources, *_SOURCE_KEY
        )
        earliest = probe_matches.groupBy(*KEY, "start", "end").agg(
            F.min(struct(*_PASSAGE_COLUMNS)).alias("first")
        )
        return matches.union(earliest.select(*KEY, "first.*")).distinct()


def _generate_candidate_pairs(
    postings: DataFrame, sketches: DataFrame, matcher: _Matcher, keep: Stage
) -> DataFrame:
    """Pair the keys of each target and earlier regions containing its probes, prefiltering large posting lists."""

    @arrow_udf("boolean")
    def prefilter(targets: pa.Array, sources: pa.Array) -> pa.Array:
        limits = (matcher.min_words, matcher.max_edit_share)
        chunks = iter_slices_by_bytes(targets, _BYTES_PER_SCREENING)
        return pa.array(
            np.concatenate(
                [may_match(targets[chunk], sources[chunk], *limits) for chunk in chunks]
            )
        )

    # Seeds from a common line usually have the same posting list, so a target only needs to be joined to it once.
    list_aggs = bit_xor(xxhash64(*_REGION_KEY)).alias("crowd"), (
        count("*") > _SMALL_POSTING_LIST_SIZE
    ).alias("is_large")
    list_stats = postings.where("NOT is_probe").groupBy("seed").agg(*list_aggs)
    members = (
        join_skewed_aggregate(postings, list_stats, "seed", keep)
        .drop("seed")
        .distinct()
    )
    members = members.join(sketches, [*_REGION_KEY, "is_probe"])
    members = keep(members.withColumn("sketch", when(col("is_large"), col("sketch"))))
    source_regions = members.where("NOT is_probe").select(
        *_REGION_KEY, "crowd", "sketch"
    )
    pairs = members.where("is_probe").join(
        source_regions.toDF(*_SOURCE_KEY, "crowd", "source_sketch"), "crowd"
    )
    # Marking the filter nondeterministic keeps it in the join's tasks, where it only sees the join's output.
    pairs = pairs.where("source < doc").where(
        prefilter.asNondeterministic()("sketch", "source_sketch")
    )
    return pairs.select(*_REGION_KEY, *_SOURCE_KEY).distinct()


def _union_probes_and_sources(probes: DataFrame, sources: DataFrame) -> DataFrame:
    return probes.withColumn("is_probe", lit(True)).unionByName(
        sources.withColumn("is_probe", lit(False))
    )


def _collect_span_bounds() -> Column:
    return flatten(collect_list(array("start", "end"))).alias("bounds")


def _flat_map(
    rows: DataFrame, step: Callable[[dict], Iterator[tuple]], schema: str
) -> DataFrame:
    arrow_schema = ddl_to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        results = (
            result
            for chunk in chunks
            for row in chunk.to_pylist()
            for result in step(row)
        )
        for output_rows in batched(results, _ROWS_PER_BATCH):
            yield from rows_to_table(output_rows, arrow_schema).to_batches()

    return rows.mapInArrow(map_batches, schema)


def _remove_passages(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    result_type = pa.struct(
        [
            ("text", pa.string()),
            ("n_removed_words", pa.int64()),
            ("n_passages", pa.int64()),
        ]
    )
    for texts, bounds in batches:
        for chunk in iter_slices_by_bytes(texts):
            rows = zip(texts[chunk].to_pylist(), bounds[chunk].to_pylist())
            yield pa.array(
                [
                    _remove_word_spans(text, spans) if spans else (None, 0, 0)
                    for text, spans in rows
                ],
                result_type,
            )


def _remove_word_spans(text: bytes, bounds: list[int]) -> tuple[str, int, int]:
    """Remove the words between alternating start and end offsets, along with each word's trailing whitespace."""
    starts, ends = merge_spans(np.array(bounds[::2]), np.array(bounds[1::2]))
    is_space = _IS_SPACE.take(np.frombuffer(b" " + text, np.uint8))
    offsets = np.append((is_space[:-1] & ~is_space[1:]).nonzero()[0], len(text))
    cleaned_text = b"".join(
        text[start:end]
        for start, end in zip([0, *offsets[ends]], [*offsets[starts], None])
    )
    return cleaned_text.decode(errors="replace"), (ends - starts).sum(), len(starts)
