"""Find personal data by patterns and by weak supervision, with built-in functions only.

Patterns find mail addresses, IP addresses, card and phone numbers; their spans are
always reported.  Looser patterns cut out further candidates: written-out mail
addresses, numbers grouped like phone or social security numbers, and titled names.
Three labelers vote on every span: its format, lists of known words, and the words
before it.  Expectation-maximisation over the counts of all vote combinations
estimates how reliable each labeler is, with the spans of the first patterns as known
examples.  The resulting probabilities of the candidates train the final classifier, a
naive Bayes model over a candidate's votes, in which no opinion has no weight.  All
smoothing is in proportion to the candidates, so decisions don't depend on the corpus size.

Positions are code points, ends exclusive.  Null texts count as empty.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from comment_pulse.llm.storage import stored
from comment_pulse.sources.tables import read_table

# Each is found leftmost first, without overlaps.  Look-aheads at the start, look-behinds
# and possessive repeats only spare the search starts that can't succeed.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?=[0-9])(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATE_PATTERNS = {
    "address": r"\b[A-Za-z0-9._-]{1,64}+ ?[(\[{] ?at ?[)\]}] ?[A-Za-z0-9-]{1,64}+(?: ?[(\[{] ?dot ?[)\]}] ?[A-Za-z0-9-]{1,64}+|\.[A-Za-z0-9-]{1,64}+)++",
    "number": r"(?=[0-9(])(?<![0-9+.(-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{2,3}[-. ][0-9]{4}(?![ .-]?[0-9])",
    "person": r"(?=[DFHMPS])\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra|Sr)\.? \p{Lu}\p{Ll}{1,30}+(?: \p{Lu}\p{Ll}{1,30}+)?",
}
# Every match contains one of these.  Texts without them aren't searched for the pattern.
NEEDED = {"email": ["@"], "phone": ["+"], "address": ["at)", "at]", "at}", "at )", "at ]", "at }"]}
MIN_PROBABILITY = 0.9
CONTEXT = 40   # characters before a span that the context labeler reads

_PERSONAL_WORDS = (r"(?i)(mail|phone|tel|mobile|call|contact|fax|reach|write|whatsapp|ssn|social security|card|visa|ip|"
                   r"address|name|patient|kontakt|anruf|telefon|courriel|correo|llam)[^\n]{0,15}$")
_OTHER_WORDS = r"(?i)(isbn|issn|order|invoice|version|chapter|section|figure|page|item|part|serial|price|total)[^\n]{0,15}$"
_KNOWN_WORDS = (r"(?i)(gmail|yahoo|hotmail|outlook|icloud|\b(?:mail|contact|info)|james|mary|john|anna|maria|peter|paul|laura|david|"
                r"michael|sarah|thomas|marie|jean|pierre|hans|carlos|juan|jose|smith|jones|garcia|m(?:ü|ue)ller)")
_FAKE_NUMBERS = r"^[^0-9]*(?:([0-9])[^0-9]*)(?:\1[^0-9]*)*$|555.{0,2}01[0-9]{2}$"


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern, as an array of start_at, end_at and value."""
    mark = "\u0001"
    marked = F.regexp_replace(F.replace(text, F.lit(mark), F.lit("\u0002")), pattern, f"{mark}$0{mark}")
    empty = F.expr("cast(array() as array<struct<start_at: int, end_at: int, value: string>>)")
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), empty.alias("found"))

    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece)
        span = F.struct(state["at"].alias("start_at"), end.alias("end_at"), piece.alias("value"))
        found = F.when(state["inside"], F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"), found.alias("found"))

    found = F.aggregate(F.split(marked, mark), start, step, lambda s: s["found"])
    return F.when(F.contains(marked, F.lit(mark)), found).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(value: Column) -> Column:
    """Whether the digits in a value pass the Luhn check."""
    doubled = F.transform(F.split(F.reverse(_digits(value)), "(?<=.)(?=.)"), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    """Whether a match of a base pattern counts."""
    if kind == "ip":
        return value.rlike(r"^(?:0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$")
    if kind == "card":
        return luhn_valid(value)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _spans_of_kind(text: Column, kind: str, pattern: str) -> Column:
    """The matches that count, with their kind and the text before them."""
    def span(match: Column) -> Column:
        start = match["start_at"]
        before = F.substring(text, F.greatest(F.lit(1), start - CONTEXT + 1), F.least(F.lit(CONTEXT), start))
        return F.struct(F.lit(kind).alias("kind"), start.alias("start_at"), match["end_at"].alias("end_at"),
                        match["value"].alias("value"), before.alias("before"))

    searched = text
    if kind in NEEDED:
        searched = F.when(reduce(or_, (text.contains(part) for part in NEEDED[kind])), text).otherwise("")
    return F.transform(F.filter(matches(searched, pattern), lambda m: _valid(kind, m["value"])), span)


def pattern_spans(docs: DataFrame) -> DataFrame:
    """doc_id of each row of `docs` (doc_id, text) and its spans: for each match its
    kind, start_at, end_at, value and the text before it."""
    text = F.coalesce("text", F.lit(""))
    patterns = BASE_PATTERNS | CANDIDATE_PATTERNS
    return docs.select("doc_id", F.concat(*(_spans_of_kind(text, k, p) for k, p in patterns.items())).alias("spans"))


def _votes(span: Column) -> list[Column]:
    """Votes of the labelers on a span: 1 for personal, -1 against, 0 for no opinion."""
    digits = F.length(_digits(span["value"]))
    by_format = (F.when(span["kind"].isin(*BASE_PATTERNS), 1).when(span["kind"] == "address", 1)
                 .when((span["kind"] == "number") & ~digits.isin(9, 10), -1).otherwise(0))
    by_list = F.when(span["value"].rlike(_KNOWN_WORDS), 1).when(span["value"].rlike(_FAKE_NUMBERS), -1).otherwise(0)
    by_context = F.when(span["before"].rlike(_PERSONAL_WORDS), 1).when(span["before"].rlike(_OTHER_WORDS), -1).otherwise(0)
    return [by_format.alias("format"), by_list.alias("list"), by_context.alias("context")]


_LABELERS = ("format", "list", "context")
_RELIABILITY = 0.9  # share of right votes that is assumed at first


class SpanModel(NamedTuple):
    prior: float                                # log odds of a span being personal
    weights: dict[str, dict[str, float]]        # feature -> value -> log odds


def label_probabilities(rows: list[Row], rounds: int = 50) -> list[float]:
    """Probability that the spans of each combination of kind and votes are personal.

    `rows` hold the kind, the votes and a count.  Labelers are taken as independent
    given the truth, and no opinion tells nothing.  Spans of the base patterns are
    personal; together they weigh no more than all candidates.
    """
    known = [row["kind"] in BASE_PATTERNS for row in rows]
    total = sum(r["count"] for r, base in zip(rows, known) if not base) or 1
    scale = min(1.0, total / max(1, sum(r["count"] for r, base in zip(rows, known) if base)))
    weights = [r["count"] / total * (scale if base else 1) for r, base in zip(rows, known)]
    share = 0.5
    positive = {(name, truth): _RELIABILITY if truth else 1 - _RELIABILITY for name in _LABELERS for truth in (0, 1)}
    chances = [1.0] * len(rows)
    for _ in range(rounds):
        for k, row in enumerate(rows):
            if not known[k]:
                yes, no = (p * math.prod(positive[name, truth] if row[name] > 0 else 1 - positive[name, truth]
                                         for name in _LABELERS if row[name]) for truth, p in ((1, share), (0, 1 - share)))
                chances[k] = yes / (yes + no)
        share = (0.5 + sum(c * w for c, w, base in zip(chances, weights, known) if not base)) / 2
        for name, truth in positive:
            votes = [(row[name], w * (c if truth else 1 - c)) for row, w, c in zip(rows, weights, chances) if row[name]]
            start = _RELIABILITY if truth else 1 - _RELIABILITY  # keeps the labels from trading places
            positive[name, truth] = (start + sum(w for vote, w in votes if vote > 0)) / (1 + sum(w for _, w in votes))
    return chances


def train_span_model(spans: DataFrame) -> SpanModel:
    """Fit the labelers on all spans and the classifier on the candidates, through
    counts of the few combinations of kinds and votes."""
    rows = spans.groupBy("kind", *_LABELERS).count().orderBy("kind", *_LABELERS).collect()
    candidates = [(row, chance) for row, chance in zip(rows, label_probabilities(rows)) if row["kind"] not in BASE_PATTERNS]
    least = 0.001 * sum(row["count"] for row, _ in candidates) or 1.0
    sums: dict[tuple[str, str], list[float]] = defaultdict(lambda: [least, least])
    totals = [least, least]
    for row, chance in candidates:
        for truth, weight in enumerate(((1 - chance) * row["count"], chance * row["count"])):
            totals[truth] += weight
            for feature in _LABELERS:
                if row[feature]:
                    sums[feature, str(row[feature])][truth] += weight
    weights: dict[str, dict[str, float]] = defaultdict(dict)
    for (feature, value), (no, yes) in sums.items():
        weights[feature][value] = math.log(yes / totals[1]) - math.log(no / totals[0])
    return SpanModel(math.log(totals[1] / totals[0]), dict(weights))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row for each row of `docs` (doc_id, text) with its spans, an array of kind,
    start_at and end_at, in the order of their kinds."""
    found = stored(pattern_spans(docs), "personal-spans")
    rated = found.select("doc_id", F.transform("spans", lambda s: F.struct(
        s["kind"].alias("kind"), s["start_at"].alias("start_at"), s["end_at"].alias("end_at"), *_votes(s))).alias("spans"))
    model = train_span_model(rated.select(F.explode("spans").alias("s")).select("s.*"))

    def log_odds(span: Column) -> Column:
        total = F.lit(model.prior)
        for feature, weights in model.weights.items():
            pairs = [F.lit(x) for pair in weights.items() for x in pair]
            total = total + F.coalesce(F.element_at(F.create_map(*pairs), span[feature].cast("string")), F.lit(0.0))
        return total

    limit = math.log(MIN_PROBABILITY / (1 - MIN_PROBABILITY))
    kept = F.filter("spans", lambda s: s["kind"].isin(*BASE_PATTERNS) | (log_odds(s) >= limit))
    return rated.select("doc_id", F.transform(kept, lambda s: F.struct(
        s["kind"].alias("kind"), s["start_at"].alias("start_at"), s["end_at"].alias("end_at"))).alias("spans"))


def run_find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents", "doc_id", "text"))
    kinds = [*BASE_PATTERNS, *CANDIDATE_PATTERNS]
    rank = lambda s: F.array_position(F.array(*map(F.lit, kinds)), s["kind"])
    in_order = F.array_sort("spans", lambda a, b: F.when(a["start_at"] != b["start_at"], a["start_at"] - b["start_at"])
                            .otherwise((rank(a) - rank(b)).cast("int")))
    digest = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start_at"], s["end_at"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_PATTERNS))
    return found.withColumn("spans", in_order).select(
        "doc_id", *map(count, BASE_PATTERNS), F.sha2(digest(base), 256).alias("base_sha256"), digest(F.col("spans")).alias("spans"))
