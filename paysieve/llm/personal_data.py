"""Detect and redact PII by bootstrapped contextual extraction, using only DataFrame functions.

Validated email addresses, IP addresses, card numbers and phone numbers are the *seeds*. Other tokens that look like
identifiers are *candidates*. The words around a mention are its *patterns*, and distinct patterns and values form a
bipartite graph over the whole corpus. Scores propagate between the two sides: a pattern is scored from the values it
surrounds, and a candidate takes the score of its best pattern. Candidates with a trusted pattern are reported, and
contribute their score to other patterns in the next pass.

Offsets are zero-based code points, with exclusive ends. Null text is treated as empty. Rows with the same id and text
get the same result, and duplicate mentions count once in the graph. Ids may be null or duplicated.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    desc,
    encode,
    explode,
    forall,
    format_string,
    inline_outer,
    isnotnull,
    lead,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    right,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    upper,
    when,
)

from paysieve.llm.documents import (
    KEY,
    attach,
    join_skewed_aggregate,
    select_keyed_texts,
    temp_column_name,
)
from paysieve.sources.scratch import Stage, stage, workspace


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike(r"^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    return length(_extract_digits(value)).between(13, 19) & (
        aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    )


class _PiiRule(NamedTuple):
    """A detection rule. ``pattern`` only runs on texts containing ``needs``, and matches must pass ``is_valid``."""

    name: str
    needs: str
    pattern: str
    is_valid: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic run time and stack
# overflows on long runs of letters or digits.
_SEED_RULES = (
    _PiiRule(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    _PiiRule("ip", ".", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    _PiiRule("card", "", r"[0-9](?:[ -]?[0-9])++", _is_card),
    _PiiRule(
        "phone",
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
)
# Matches a whole token containing a digit, @ or underscore, plus any digit groups that continue it.
_CANDIDATE_RULE = _PiiRule(
    "identifier",
    "",
    r"(?<![\p{L}0-9_@.+-])(?:\([0-9]++\) ?)?(?=[\p{L}.+-]*+[0-9_@])[\p{L}0-9_@]++"
    r"(?:[.+-][\p{L}0-9_@]++|(?<=[0-9]) [0-9]++)*+",
    lambda value: length(value) >= 6,
)
SEED_KINDS = tuple(rule.name for rule in _SEED_RULES)
DISCOVERED = _CANDIDATE_RULE.name

_CONTEXT_CHARS = 48
_WORD, _BETWEEN = r"\p{L}++", r"[^\p{L}0-9]*+"
# A pattern's score is the lower bound of a 95% confidence interval, so a few chance matches do not make it trusted.
_Z_SCORE = 1.96


def _stretches(rule: _PiiRule) -> Column:
    """Split the text into segments that each end with a match, plus a trailing segment without one."""
    text = col("text")
    pairs = arrays_zip(
        split(text, rule.pattern), regexp_extract_all(text, lit(rule.pattern), 0)
    )

    def build_segment(pair: Column, index: Column) -> Column:
        gap, value = pair["0"], pair["1"]
        return struct(
            lit(rule.name).alias("kind"),
            index.alias("place"),
            (length(gap) + length(value)).alias("n_chars"),
            when(rule.is_valid(value), value).alias("value"),
            left(gap, lit(_CONTEXT_CHARS)).alias("head"),
            right(gap, lit(_CONTEXT_CHARS)).alias("before"),
        )

    return when(text.contains(rule.needs), transform(pairs, build_segment)).otherwise(
        array()
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from one and two words before a mention (``<>``) and two words after it, keeping punctuation."""
    patterns = (
        concat(regexp_substr(before, lit(rf"{_WORD}{_BETWEEN}\z")), lit("<>")),
        concat(regexp_substr(before, lit(rf"(?:{_WORD}{_BETWEEN}){{2}}\z")), lit("<>")),
        concat(lit("<>"), regexp_substr(after, lit(rf"\A(?:{_BETWEEN}{_WORD}){{2}}"))),
    )
    return array_compact(
        array(*(lower(regexp_replace(pattern, r"\s+", " ")) for pattern in patterns))
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract all seeds, and all candidates that do not overlap a seed, with their offsets and context patterns."""
    segments = concat(*(_stretches(rule) for rule in (*_SEED_RULES, _CANDIDATE_RULE)))
    rows = texts.where(col("text").rlike("[0-9@_]")).select(
        *KEY, inline_outer(segments)
    )
    rows = rows.where("place > 0 OR n_chars IS NOT NULL").distinct().repartition(*KEY)

    kind_window = Window.partitionBy(*KEY, "kind").orderBy("place")
    rows = rows.withColumns(
        {
            "end": F.sum("n_chars").over(kind_window),
            "after": lead("head").over(kind_window),
        }
    )
    rows = rows.where("value IS NOT NULL").withColumn(
        "start", col("end") - length("value")
    )

    is_seed = col("kind") != DISCOVERED
    doc_window = Window.partitionBy(*KEY)
    last_end = F.max(when(is_seed, col("end"))).over(doc_window.orderBy("start"))
    next_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    rows = rows.withColumn(
        "overlaps", (last_end > col("start")) | (next_start < col("end"))
    )
    return rows.where(is_seed | ~col("overlaps").eqNullSafe(True)).select(
        *KEY,
        "kind",
        "start",
        "end",
        "value",
        _context_patterns(col("before"), col("after")).alias("patterns"),
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    margin = _Z_SCORE * sqrt(
        successes * (trials - successes) / trials + _Z_SCORE**2 / 4
    )
    return F.round((successes + _Z_SCORE**2 / 2 - margin) / (trials + _Z_SCORE**2), 9)


@dataclass(frozen=True)
class PiiRedactor:
    """Detects and redacts PII using validated seeds and learned context patterns.

    A pattern is trusted when, with 95% confidence, at least ``min_confidence`` of its distinct values are of one kind.
    Scoring stops when a pass discovers nothing new, or after ``max_passes``. A candidate equal to a seed found
    elsewhere is reported regardless of context. ``extra_seeds`` may list known personal identifiers, such as
    customer numbers, in ``value`` and ``kind`` columns.
    """

    min_confidence: float = 0.5
    max_passes: int = 5
    extra_seeds: DataFrame | None = None
    id_col: str = "doc_id"
    text_col: str = "text"

    def find(self, documents: DataFrame) -> DataFrame:
        """Add ``spans``, sorted by kind and start, with ``kind``, ``start``, ``end``, ``like`` and ``confidence``.

        A discovered span has the kind ``identifier``, and ``like`` holds the kind of seed whose patterns found it.
        """
        order = array_position(lit([*SEED_KINDS, DISCOVERED]), col("kind")).alias(
            "order"
        )
        span = struct("kind", "start", "end", "like", "confidence").alias("span")
        with workspace(documents.sparkSession) as keep:
            sorted_spans = sort_array(collect_list(struct(order, span)))["span"]
            spans = stage(
                self._spans(documents, keep)
                .groupBy(*KEY)
                .agg(sorted_spans.alias("spans"))
            )
        annotated = attach(documents, spans, self.id_col, self.text_col)
        return annotated.withColumn("spans", coalesce("spans", array()))

    def redact(self, documents: DataFrame) -> DataFrame:
        """Replace each span with a placeholder such as ``<EMAIL>``, keeping all rows and columns. Null text stays null.

        Overlapping spans are replaced by a single placeholder for the kind of the first span.
        """
        preceding = (
            Window.partitionBy(*KEY)
            .orderBy("start", "kind")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        resume = col("resume")
        start = col("start")
        plan_col = temp_column_name("plan")
        step = struct(resume, start, format_string("<%s>", upper("kind")).alias("mark"))
        steps = sort_array(collect_list(when(start >= resume, step))).alias("steps")
        with workspace(documents.sparkSession) as keep:
            spans = self._spans(documents, keep).withColumn(
                "resume", coalesce(F.max("end").over(preceding), lit(0))
            )
            plans = stage(
                spans.groupBy(*KEY).agg(
                    struct(steps, F.max("end").alias("resume")).alias(plan_col)
                )
            )
        text = col(self.text_col)
        redacted = when(col(plan_col).isNull(), text).otherwise(
            _apply_redactions(text, col(plan_col))
        )
        return (
            attach(documents, plans, self.id_col, self.text_col)
            .withColumn(self.text_col, redacted)
            .drop(plan_col)
        )

    def trusted_patterns(self, documents: DataFrame) -> DataFrame:
        """Return each trusted ``pattern`` with its seed kind (``like``) and ``confidence``, for review."""
        with workspace(documents.sparkSession) as keep:
            mentions = keep(
                _extract_mentions(
                    select_keyed_texts(documents, self.id_col, self.text_col)
                )
            )
            graph = keep(_build_pattern_value_graph(mentions, keep))
            return stage(
                self._score_patterns(graph, self._bootstrap(mentions, graph, keep))
            )

    def _spans(self, documents: DataFrame, keep: Stage) -> DataFrame:
        mentions = keep(
            _extract_mentions(select_keyed_texts(documents, self.id_col, self.text_col))
        )
        known_values = self._bootstrap(
            mentions, keep(_build_pattern_value_graph(mentions, keep)), keep
        )
        return mentions.join(known_values, "value").drop("value", "patterns")

    def _bootstrap(
        self, mentions: DataFrame, graph: DataFrame, keep: Stage
    ) -> DataFrame:
        """Return each seed and discovered ``value`` with its seed kind (``like``) and ``confidence``."""
        seeds = mentions.where(col("kind") != DISCOVERED).select("value", "kind")
        if self.extra_seeds is not None:
            seeds = seeds.union(self.extra_seeds.select("value", "kind").dropna())
        known_values = seeds = keep(
            seeds.groupBy("value").agg(
                F.min("kind").alias("like"), lit(1.0).alias("confidence")
            )
        )
        n_discovered = 0
        for _ in range(self.max_passes):
            scores = graph.join(
                self._score_patterns(graph, known_values), "pattern"
            ).join(seeds, "value", "left_anti")
            best = scores.groupBy("value").agg(
                F.max(struct("confidence", "like")).alias("best")
            )
            discovered = keep(best.select("value", "best.like", "best.confidence"))
            n_previous = n_discovered
            known_values = seeds.union(discovered)
            n_discovered = discovered.count()
            if n_discovered == n_previous:
                break
        return known_values

    def _score_patterns(self, graph: DataFrame, known_values: DataFrame) -> DataFrame:
        score = _wilson_lower_bound(F.sum("confidence"), F.max("n_values"))
        scored = (
            graph.join(known_values, "value")
            .groupBy("pattern", "like")
            .agg(score.alias("score"))
        )
        return scored.where(col("score") >= self.min_confidence).withColumnRenamed(
            "score", "confidence"
        )


def _build_pattern_value_graph(mentions: DataFrame, keep: Stage) -> DataFrame:
    """Return the distinct (``pattern``, ``value``) edges, with each pattern's distinct value count as ``n_values``."""
    edges = keep(
        mentions.select(explode("patterns").alias("pattern"), "value").distinct()
    )
    return join_skewed_aggregate(
        edges,
        edges.groupBy("pattern").agg(count("*").alias("n_values")),
        "pattern",
        keep,
    )


def _apply_redactions(text: Column, plan: Column) -> Column:
    """Copy the text from each step's ``resume`` to its ``start`` and append its ``mark``, then copy the remainder."""

    def decode_slice(utf32: Column, start: Column, end: Column) -> Column:
        chunk = substring(
            utf32, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
        )
        # The decoder strips one leading byte order mark, so prepend one to preserve any that belongs to the text.
        return decode(concat(lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

    def apply_plan(utf32: Column) -> Column:
        steps = transform(
            plan.steps,
            lambda step: concat(
                decode_slice(utf32, step.resume, step.start), step.mark
            ),
        )
        return concat(
            array_join(steps, ""), decode_slice(utf32, plan.resume, length(utf32) / 4)
        )

    # Encode once as fixed-width UTF-32, so each slice can be located without scanning the preceding text.
    return transform(array(encode(text, "UTF-32")), apply_plan)[0]
