"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Strict patterns with checks give the base spans.  Looser patterns give further
candidates, such as ``jane [at] example [dot] com``.  Three labelers vote on every span:
a pattern on its plain form, a gazetteer of known domain endings, card ranges and
calling codes, and the words in front.  No span is labelled by hand;
expectation-maximisation estimates from the votes alone how reliable each labeler is and
how likely each span is personal data.  Those likelihoods train the span classifier,
which sees a span's form and the words in front of it and decides about the candidates.

Texts are read once.  The models are fitted on counts by votes and hashed features, whose
number does not depend on the corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorstream.session import materialize

KINDS = ("email", "ip", "card", "phone")

# Patterns start where a run of their characters starts, so that runs are not tried from every character.
_LOCAL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
BASE = {
    "email": _LOCAL + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": _LOCAL + r"\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])",
    "card": r"(?<![0-9A-Za-z./])[0-9]{4}([./])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z.+-])(?:\([0-9]{2,4}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3,4}[\x20.-][0-9]{4}(?![0-9A-Za-z.-])",
}
# A text without this cannot hold a match.
NEEDS = {"email": "@", "phone": "+"}
LOOSE_NEEDS = {"email": "at", "ip": ":"}

# Known domain endings, first digits of card issuers, calling codes.
GAZETTEER = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|info|io|de|fr|es|it|nl|uk|eu|ch|at|be|pl|se|us|ca|au|jp|br|in)$",
    "ip": r"^(?!0|127\.|255\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5))",
    "phone": r"^\(?[2-9]|^\+(?:1|33|34|39|44|49|31)(?![0-9])",
}
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|kontakt|correo|courriel)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|login|client)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:phone|call|tel|fax|mobile|cell|telefon|téléphone|teléfono)\b",
}
CONTRARY = r"(?i)(?:\b(?:isbn|issn|version|order|invoice|page|pages|total|price|part|serial)\b|[#$€=])"
CUE_CHARS = 30
# What the plain form of a span looks like; cards must also have a valid check digit.
PLAIN = {
    "email": r"^[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}$",
    "ip": r"^(?:(?:0|[1-9][0-9]{0,2})(?:\.|$)){4}$|:.*(?:[A-Fa-f]|[0-9]{3})",
    "card": r"^[0-9]",
    "phone": r"^\+[1-9]|^\(?[2-9][0-9]{2}\)?[\x20.-]?[2-9][0-9]{2}[\x20.-]",
}

# The classifier adds candidates that are at least this likely.
LEAST_PROBABILITY = 0.9
LABELERS = ("pattern", "gazetteer", "context")
# The form and the two words in front are hashed into so many places each; place 0 is common to all spans.
FEATURE_BUCKETS = 256
FEATURES = 1 + 3 * FEATURE_BUCKETS


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Find the spans of personal data in every text.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    a row per row of ``documents``: ``doc_id``, ``base`` and ``spans`` (base spans
    and those that the classifier adds), arrays of ``start``, ``rank`` (the kind's
    place in ``KINDS``), ``end`` and ``kind``, in order of start and kind.  Places
    count characters from 0, the end is exclusive.  Null texts have no spans.

    Base spans are the leftmost non-overlapping matches per kind that pass its
    check: parts of an IP address are at most 255, a card number has 14 to 19
    digits and a valid check digit, a phone number has 10 to 15 digits.  Added
    spans overlap no base span.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents.select("doc_id", text.alias("text"))
    found = found.select("doc_id", _all_spans(BASE, NEEDS, _valid).alias("base"), _all_spans(LOOSE, LOOSE_NEEDS, None).alias("loose"))
    found = found.withColumn("loose", F.when((F.size("base") > 0) & (F.size("loose") > 0), _apart("loose", "base")).otherwise(F.col("loose")))
    found = materialize(found.select("doc_id", *(F.transform(name, _described).alias(name) for name in ("base", "loose"))), "spans")

    spans = found.select(F.inline(F.concat("base", "loose"))).select("rank", *LABELERS, F.explode("features").alias("feature"))
    counts = spans.groupBy("rank", *LABELERS, "feature").agg(F.count("*").alias("spans"))
    likely = _classifier([tuple(row) for row in counts.collect()])  # bounded by the votes and features there are
    added = F.filter("loose", likely)
    bare = lambda spans: F.transform(spans, lambda s: F.struct(s.start.alias("start"), s["rank"].alias("rank"), s.end.alias("end"), s.kind.alias("kind")))
    return found.select("doc_id", F.array_sort(bare("base")).alias("base"), F.array_sort(bare(F.concat("base", added))).alias("spans"))


def span_list(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def _all_spans(patterns: dict[str, str], needs: dict[str, str], check) -> Column:
    """Matches of the patterns of all kinds that pass their check."""
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,match:string,before:string>>")
    spans = []
    for kind, pattern in patterns.items():
        matches = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        kept = _placed(matches, pattern, kind, check)
        if kind == "card" and check:
            kept = F.when(F.exists(matches, lambda m: F.length(m) >= 14), kept)
        else:
            kept = F.when(F.size(matches) > 0, kept)
        kept = F.when(F.contains("text", F.lit(needs[kind])), kept) if kind in needs else kept
        spans.append(F.coalesce(kept, none))
    return F.concat(*spans)


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it.

    Every step combines values twice as far apart as the step before, so a long array
    takes few passes; appending to an array value by value would copy it each time.
    """
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values).cast("double"))).cast("int"))

    def double(done: Column, step: Column) -> Column:
        apart = F.least(F.pow(F.lit(2.0), step).cast("int"), F.size(done))
        earlier = F.concat(F.array_repeat(F.lit(None).cast("int"), apart), F.slice(done, F.lit(1), F.size(done) - apart))
        return F.zip_with(done, earlier, lambda value, before: F.when(before.isNull(), value).otherwise(combine(value, before)))

    return F.when(F.size(values) > 1, F.aggregate(steps, values, double)).otherwise(values)


def _placed(matches: Column, pattern: str, kind: str, check) -> Column:
    """Places of the matches of a pattern: the texts between them tell how far apart they lie."""
    pairs = F.zip_with(F.split("text", pattern), matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    pairs = F.filter(pairs, lambda pair: pair.match.isNotNull())
    ends = _running(F.transform(pairs, lambda pair: F.length(pair.gap) + F.length(pair.match)), lambda a, b: a + b)
    spans = F.zip_with(pairs, ends, lambda pair, end: F.struct(pair.gap.alias("gap"), pair.match.alias("match"), end.alias("end")))
    return F.transform(
        F.filter(spans, lambda s: check(kind, s.match)) if check else spans,
        lambda s: F.struct(
            (s.end - F.length(s.match)).alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            s.end.alias("end"),
            F.lit(kind).alias("kind"),
            s.match.alias("match"),
            F.right(s.gap, F.lit(CUE_CHARS)).alias("before"),
        ),
    )


def _apart(spans: str, others: str) -> Column:
    """The spans that overlap none of the others."""
    mark = lambda name, other: F.transform(name, lambda s: F.struct(s.start.alias("start"), F.lit(other).alias("other"), s.alias("span")))
    both = F.array_sort(F.concat(mark(spans, False), mark(others, True)))
    far = 2**31 - 1
    # The furthest end of the others that start before a span, and the nearest start of those after it.
    reach = _running(F.transform(both, lambda m: F.when(m.other, m.span.end).otherwise(0)), lambda a, b: F.greatest(a, b))
    ahead = F.reverse(F.transform(both, lambda m: F.when(m.other, m.start).otherwise(far)))
    ahead = F.reverse(_running(ahead, lambda a, b: F.least(a, b)))
    clear = F.zip_with(both, F.arrays_zip(reach.alias("reach"), ahead.alias("ahead")), lambda m, near: F.when(
        ~m.other & (near["reach"] <= m.start) & (near["ahead"] >= m.span.end), m.span
    ))
    return F.filter(clear, lambda span: span.isNotNull())


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        part = lambda p: F.coalesce(F.regexp_replace(p, "^0+(?=[0-9])", "").try_cast("int") <= 255, F.lit(False))
        return F.forall(F.split(match, r"\."), part)
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), F.call_function("luhn_check", digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _described(span: Column) -> Column:
    """A span with its votes (1 for personal data, -1 against, 0 silent) and its features for the classifier."""
    by_kind = lambda test: F.coalesce(*(F.when(span.kind == kind, test(kind)) for kind in KINDS))
    vote = lambda test: F.when(test, 1).otherwise(-1)
    written_out = F.regexp_replace(span.match, r"\x20?[\[(]at[\])]\x20?", "@")
    plain = F.when(span.kind == "email", F.regexp_replace(written_out, r"\x20?[\[(]dot[\])]\x20?", ".")).otherwise(span.match)
    fits = lambda kind: plain.rlike(PLAIN[kind]) & (_valid(kind, span.match) if kind == "card" else F.lit(True))
    context = F.when(by_kind(lambda kind: span.before.rlike(CUES[kind])), 1).when(span.before.rlike(CONTRARY), -1).otherwise(0)

    form = F.regexp_replace(F.regexp_replace(span.match, "[A-Za-z_%+-]*[A-Za-z][A-Za-z0-9_%+-]*", "a"), "[0-9]+", "9")
    word = lambda back: F.lower(F.regexp_extract(span.before, r"([^\s:]+)[\s:]*" + r"(?:[^\s:]+[\s:]*)" * back + "$", 1))
    hashed = [F.pmod(F.hash(feature), F.lit(FEATURE_BUCKETS)) + 1 + slot * FEATURE_BUCKETS for slot, feature in enumerate((form, word(0), word(1)))]
    return F.struct(
        *(span[name].alias(name) for name in ("start", "rank", "end", "kind")),
        by_kind(lambda kind: vote(fits(kind))).alias("pattern"),
        by_kind(lambda kind: vote(plain.rlike(GAZETTEER[kind]))).alias("gazetteer"),
        context.alias("context"),
        F.array(F.lit(0), *hashed).alias("features"),
    )


def _classifier(counts: list[tuple]) -> Callable[[Column], Column]:
    """Fit a naive Bayes model for each kind on the likelihoods that the votes give.

    ``counts`` holds kind, votes, feature and number of spans.  A feature seen equally
    often on both sides, or never, leaves the odds as they are.
    """
    weights = [0.0] * (FEATURES * len(KINDS))
    for rank in range(len(KINDS)):
        own = [row[1:] for row in counts if row[0] == rank]
        likely = vote_likelihoods([(votes, spans) for *votes, feature, spans in own if feature == 0])
        sums: dict[int, list[float]] = defaultdict(lambda: [0.0, 0.0])
        for *votes, feature, spans in own:
            share = likely[tuple(votes)]
            sums[feature][0] += spans * share
            sums[feature][1] += spans * (1 - share)
        yes, no = (max(total, 1e-9) for total in sums[0])
        weights[rank * FEATURES] = math.log(yes / no)
        for feature, (yes_part, no_part) in sums.items():
            if feature:
                weights[rank * FEATURES + feature] = math.log((yes_part * (yes + no) / yes + 1) / (no_part * (yes + no) / no + 1))
    table = F.lit(weights)
    least = math.log(LEAST_PROBABILITY / (1 - LEAST_PROBABILITY))

    def decide(span: Column) -> Column:
        weight = lambda feature: F.get(table, span["rank"] * FEATURES + feature)
        return F.aggregate(span.features, F.lit(0.0), lambda total, feature: total + weight(feature)) >= least

    return decide


def vote_likelihoods(counts: list[tuple[tuple, int]], rounds: int = 50) -> dict[tuple, float]:
    """How likely each pattern of votes marks personal data, by expectation-maximisation.

    Labelers err independently of each other, and a silent one says nothing.  To begin
    with, each is taken to vote right four times in five; these beliefs weigh as much as
    ten spans.
    """
    counts = [(tuple(pattern), count) for pattern, count in counts]
    belief = {True: {1: 8.0, -1: 2.0}, False: {1: 2.0, -1: 8.0}}
    share, votes = 0.5, [{side: {v: w / 10 for v, w in belief[side].items()} for side in belief} for _ in LABELERS]
    likely: dict[tuple, float] = {}
    for _ in range(rounds):
        for pattern, _count in counts:
            yes = share * math.prod(votes[i][True][v] for i, v in enumerate(pattern) if v)
            no = (1 - share) * math.prod(votes[i][False][v] for i, v in enumerate(pattern) if v)
            likely[pattern] = yes / (yes + no)
        total = sum(count for _, count in counts)
        share = (5 + sum(count * likely[pattern] for pattern, count in counts)) / (10 + total)
        for i in range(len(LABELERS)):
            for side in belief:
                sums = dict(belief[side])
                for pattern, count in counts:
                    if pattern[i]:
                        sums[pattern[i]] += count * (likely[pattern] if side else 1 - likely[pattern])
                votes[i][side] = {v: s / sum(sums.values()) for v, s in sums.items()}
    return likely
