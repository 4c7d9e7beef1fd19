"""Finding and redacting personal data with boosted trees over candidate spans.

The strict base patterns are always redacted. Loose generators propose more spans, which may overlap.
Gradient-boosted trees score each on its format and context, a logistic curve turns the score into a
probability, and each kind has the threshold that reached the wanted precision on held-out examples.

The trees are compiled into column expressions, so applying them needs no Python and no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    call_function,
    coalesce,
    col,
    concat,
    count,
    desc,
    exists,
    exp,
    explode,
    expr,
    get,
    greatest,
    lead,
    length,
    lit,
    pmod,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from tillroll.llm import trees
from tillroll.llm.corpus import with_row_struct, bounded_sample
from tillroll.llm.expressions import let, prefix_scan, text_or_empty
from tillroll.llm.pii_patterns import (
    BASE_MATCHERS,
    CANDIDATE_MATCHERS,
    KINDS,
    digits,
    find_spans,
    passes_luhn,
)
from tillroll.workspace import intermediates, materialise

# Words before a number or code that speak against its being personal.
_NON_PII_CUES = "order invoice ref serial tracking sku item isbn total price commit sha checksum hash revision uuid"


def _has_cue(context: Column, cues: Sequence[str]) -> Column:
    return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(cues)})(?!\p{{L}})")


def _extract_features(candidate: Column) -> Column:
    kind, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )
    of_format = [
        *(kind == finder.kind for finder in CANDIDATE_MATCHERS),
        length(value),
        *(
            regexp_count(value, lit(characters))
            for characters in ("[0-9]", "[a-z]", "[A-Z]", " ", "-", r"\.", ":")
        ),
        F.ascii(value),
        value.rlike(r"[\[(+]| dot "),
        (length(digits(value)) > 12) & passes_luhn(value),
    ]
    of_context = [
        coalesce(
            *(
                when(kind == finder.kind, _has_cue(before, finder.cues))
                for finder in CANDIDATE_MATCHERS
            )
        ),
        _has_cue(before, _NON_PII_CUES.split()),
        before.rlike(r"""[:=] ?["']?\z"""),
        before.rlike(r"\w[-./]\z") | after.rlike(r"^[-./]\w"),
    ]
    return array(*(feature.cast("double") for feature in of_format + of_context))


def _ensemble_margin(
    ensemble: Sequence[tuple[float, trees.Tree]], features: Column
) -> Column:
    """The trees' weighted sum. Their many nodes are parsed as one text, which is far quicker than a call for each."""
    votes = ", ".join(
        f"{weight!r}D * {trees.as_sql(tree, 'known')}" for weight, tree in ensemble
    )
    summed = expr(
        f"known -> aggregate(array({votes or '0D'}), 0D, (so_far, vote) -> so_far + vote)"
    )
    return call_function("transform", array(features), summed)[0]


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _drop_covered_spans(spans: Column) -> Column:
    """Drop the added spans that lie inside another span. Of equal spans, a base one wins, and then the likeliest."""

    def rank(span: Column) -> Column:
        return struct(
            span["start"],
            -span["end"],
            ~span["base"],
            -span["probability"],
            span.alias("span"),
        )

    def uncovered(ordered: Column) -> Column:
        def thin_out(reached: Column) -> Column:
            return F.filter(
                ordered,
                lambda span, place: span["base"]
                | (span["end"] > _previous_max_end(reached, place)),
            )

        return let(prefix_scan(ordered["end"], greatest), thin_out)

    return let(sort_array(transform(spans, rank))["span"], uncovered)


def _previous_max_end(reached: Column, place: Column) -> Column:
    return coalesce(get(reached, place - 1), lit(0))


def _redact_spans(text: Column, spans: Column) -> Column:
    """The text with its kind in brackets for each span, given in order of start. Overlapping spans get one mark."""

    def rewrite(characters: Column, reached: Column) -> Column:
        def gap(place: Column, until: Column) -> Column:
            start = _previous_max_end(reached, place)
            return when(
                until >= start,
                array_join(F.slice(characters, start + 1, until - start), ""),
            )

        def marked(span: Column, place: Column) -> Column:
            return concat(
                gap(place, span["start"]), lit("["), upper(span["kind"]), lit("]")
            )

        return concat(
            array_join(transform(spans, marked), ""), gap(size(spans), size(characters))
        )

    ends = prefix_scan(spans["end"], greatest)
    rewritten = let(
        split(text, ""),
        lambda characters: let(ends, lambda reached: rewrite(characters, reached)),
    )
    return when(size(spans) > 0, rewritten).otherwise(text)


def sort_spans_by_kind(spans: Column) -> Column:
    """Spans in the order of ``KINDS``, and then by start."""
    kinds = lit(list(KINDS))
    ranked = transform(
        spans,
        lambda span: struct(array_position(kinds, span["kind"]), span.alias("span")),
    )
    return sort_array(ranked)["span"]


@dataclass(frozen=True)
class PiiModel:
    """Weighted trees, the logistic curve over their sum, and the least probability that is redacted for each kind."""

    ensemble: Sequence[tuple[float, trees.Tree]]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def probability(self, features: Column) -> Column:
        """The calibrated chance that a candidate with these features is personal data."""
        return _logistic(
            self.slope * _ensemble_margin(self.ensemble, features) + self.intercept
        )

    def spans(self, text: Column) -> Column:
        """(kind, start, end, base, probability) of the spans to redact in a non-null text, in order of start."""

        def span(match: Column, base: bool) -> Column:
            probability = (
                lit(1.0) if base else let(_extract_features(match), self.probability)
            )
            place = (match[name].alias(name) for name in ("kind", "start", "end"))
            return struct(
                *place, lit(base).alias("base"), probability.alias("probability")
            )

        def is_likely(scored: Column) -> Column:
            thresholds = (
                when(scored["kind"] == kind, least)
                for kind, least in self.thresholds.items()
            )
            return scored["probability"] >= coalesce(*thresholds, lit(float("inf")))

        base = transform(
            find_spans(text, BASE_MATCHERS), lambda match: span(match, True)
        )
        added = F.filter(
            transform(
                find_spans(text, CANDIDATE_MATCHERS), lambda match: span(match, False)
            ),
            is_likely,
        )
        return _drop_covered_spans(concat(base, added))

    def redact(self, docs: DataFrame) -> DataFrame:
        """(doc_id, spans, text) for every row, with marks such as ``[EMAIL]`` in place of the spans.

        Positions count code points, and a null text is empty. Each row is judged by its whole text alone,
        also if its doc_id is null or repeated. Other columns are ignored, and an empty table gives no rows.
        """
        # As a generator's output, the spans are found once however often later columns and filters use them.
        texts = with_row_struct(docs).select("doc_id", text_or_empty().alias("text"))
        found = texts.withColumn("spans", explode(array(self.spans(col("text")))))
        return found.select(
            "doc_id", "spans", _redact_spans(col("text"), col("spans")).alias("text")
        )


def _label_candidates(annotated: DataFrame) -> DataFrame:
    """(kind, features, label, held_out), where the label says whether a candidate is exactly an annotated span."""
    candidate = col("candidate")

    def is_candidate(span: Column) -> Column:
        same_place = (span["start"] == candidate["start"]) & (
            span["end"] == candidate["end"]
        )
        return same_place & (span["kind"] == candidate["kind"])

    return annotated.withColumn(
        "candidate", explode(find_spans(col("text"), CANDIDATE_MATCHERS))
    ).select(
        "candidate.kind",
        _extract_features(candidate).alias("features"),
        coalesce(exists("spans", is_candidate), lit(False))
        .cast("double")
        .alias("label"),
        (pmod(F.hash("text"), 3) == 0).alias("held_out"),
    )


def _calibrate_thresholds(scored: DataFrame, precision: float) -> dict[str, float]:
    """For each kind, the lowest probability above which the held-out candidates reach ``precision``; 0.5 at least."""
    likeliest_first = Window.partitionBy("kind").orderBy(desc("probability"))
    levels = scored.groupBy("kind", "probability").agg(
        F.sum("label").alias("right"), count("*").alias("all")
    )
    next_lower = lead("probability", default=0.0).over(likeliest_first)
    cuts = levels.select(
        "kind",
        (
            F.sum("right").over(likeliest_first) / F.sum("all").over(likeliest_first)
        ).alias("precision"),
        greatest((col("probability") + next_lower) / 2, lit(0.5)).alias("cut"),
    )
    return dict(
        sorted(
            cuts.filter(col("precision") >= precision)
            .groupBy("kind")
            .min("cut")
            .collect()
        )
    )


def fit_pii_model(
    annotated: DataFrame,
    precision: float = 0.95,
    n_trees: int = 20,
    max_depth: int = 5,
    max_texts: int = 20_000,
) -> PiiModel:
    """Learn from at most ``max_texts`` rows of (text, spans), where spans lists the true (kind, start, end).

    Two thirds of the texts train the trees, and the rest calibrate them. A kind that never reaches
    ``precision`` is never added. Without candidates for both steps, the model finds the base spans only.
    """
    with intermediates(annotated.sparkSession):
        sample = bounded_sample(
            annotated.select("text", "spans").filter("text IS NOT NULL"),
            "text",
            max_texts,
        )
        # Boosting runs many small jobs, which the bounded sample gets through soonest as one partition.
        candidates = materialise(_label_candidates(sample.coalesce(1)), "candidates")
        training = candidates.filter("NOT held_out")
        held_out = candidates.filter("held_out")
        if training.isEmpty() or held_out.isEmpty():
            return PiiModel((), 0.0, 0.0, {})

        booster = GBTClassifier(
            maxIter=n_trees,
            maxDepth=max_depth,
            stepSize=0.3,
            minInstancesPerNode=5,
            seed=0,
        )
        boosted = booster.fit(
            training.select(array_to_vector("features").alias("features"), "label")
        )
        ensemble = list(zip(boosted.treeWeights, map(trees.tree_of, boosted.trees)))

        margin = _ensemble_margin(ensemble, col("features"))
        margins = materialise(
            held_out.select("kind", "label", margin.alias("sum")), "margins"
        )
        curve = LogisticRegression(regParam=1e-3).fit(
            margins.withColumn("features", array_to_vector(array("sum")))
        )
        slope = float(curve.coefficients[0])
        intercept = curve.intercept
        scored = margins.withColumn(
            "probability", _logistic(slope * col("sum") + intercept)
        )
        return PiiModel(
            ensemble, slope, intercept, _calibrate_thresholds(scored, precision)
        )
