"""Personal data in texts: exact rules, and candidates judged by boosted trees.

Four rules find e-mail addresses, IP addresses, payment cards and phone numbers.
Looser generators propose further, overlapping spans. No rule can confirm those, so
gradient-boosted trees learn from the rules' spans written in looser forms at their
places, against proposals that are ordinary numbers or texts. A threshold per kind, set
on all documents outside the training, decides which proposals join the rules' spans.

Everything runs as Spark SQL expressions; the fitted trees become one too.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.common import free_name, stored, text_or_empty, with_results

KINDS = ("email", "ip", "card", "phone")

#: What a rule matches, leftmost and without overlap. A match that could only fail
#: again from within the same run of letters or digits isn't tried there.
RULES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

#: Looser forms: spelled-out signs, other separators and other lengths.
GENERATORS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|[(\[] ?at ?[)\]]) ?[A-Za-z0-9-]++(?:(?:\.| ?[(\[] ?dot ?[)\]] ?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]{1,3}+(?: ?[.,] ?[0-9]{1,3}+){3}+(?![0-9])",
    "card": r"(?<![0-9])(?<![0-9][ .-])[0-9](?:[ .-]?[0-9]){12,18}+(?![ .-]?[0-9])",
    "phone": r"(?<![0-9A-Za-z])(?:\+|00)?\(?[0-9](?:[ ().-]{0,2}+[0-9]){6,14}+(?![0-9A-Za-z])",
}

#: Words that announce such data shortly before it.
CUES = r"(?i)\b(?:e-?mail|mail|contact|ip|host|server|address|card|visa|payment|phone|tel|call|mobile|fax)\b"

#: Numbers in use for something else: dates and years, ISBNs.
DATED = r"^(?:[0-9]{1,2}[ .-][0-9]{1,2}[ .-])?(?:1[5-9]|20)[0-9]{2}(?![0-9])|^97[89][ -]?[0-9]"
#: Whole and decimal numbers, also with their thousands set apart.
PLAIN = r"^[0-9]+(?:\.[0-9]+)?$|^[0-9]{1,3}(?:[ .][0-9]{3})+$"
#: A part above 255.
TOO_LARGE = r"(?<![0-9])(?:[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(?![0-9])"
#: Lengths of card numbers, the shorter ones with the figures they begin with.
CARD_NUMBER = r"^(?:4[0-9]{12}|3[0689][0-9]{12}|3[47][0-9]{13}|[0-9]{16,19})$"

#: What the generators propose though it is no personal data.
ORDINARY = {"email": "5 @ 3.50", "ip": "10, 20, 30, 40", "card": "1234.5678.9012.3456", "phone": "2024-03-15 10"}

SPAN = "array<struct<start:int,end:int,value:string>>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits, which may be empty, passes the check used for card numbers."""
    figures = F.split(F.reverse(number), "")
    total = F.aggregate(
        F.transform(figures, lambda d, i: F.when(i % 2 == 0, d.try_cast("int")).otherwise(d.try_cast("int") * 2 - F.when(d >= "5", 9).otherwise(0))),
        F.lit(0),
        lambda s, d: s + F.coalesce(d, F.lit(0)),
    )
    return total % 10 == 0


def holds(kind: str, value: Column) -> Column:
    """Whether a rule's match is kept."""
    if kind == "ip":
        small = lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (F.coalesce(F.substring(F.ltrim(part, F.lit("0")), 1, 3).try_cast("int"), F.lit(0)) <= 255)
        return F.forall(F.split(value, r"\."), small)
    if kind == "card":
        return luhn(digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(8, 15)
    return F.lit(True)


def matches(text: Column, pattern: str) -> Column:
    """Start, end (exclusive) and text of every match, counted in code points."""
    values, gaps = F.regexp_extract_all(text, F.lit(pattern), 0), F.split(text, pattern)

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))
    pairs = F.zip_with(values, F.slice(gaps, F.lit(1), F.size(values)), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
    return F.when(F.rlike(text, F.lit(pattern)), F.aggregate(pairs, begin, step)["found"]).otherwise(F.array().cast(SPAN))


def ordinary(span: Column) -> Column:
    """Whether a proposed span can't be personal data of its kind, however it is written."""
    value, number = span["value"], digits(span["value"])
    inside_word = F.rlike(span["before"], F.lit(r"[\p{L}_]$")) | F.rlike(span["after"], F.lit(r"^[\p{L}_]"))
    unnamed = F.rlike(value, F.lit(PLAIN)) & ~F.rlike(span["before"], F.lit(CUES))
    return (
        F.when(span["kind"] == "email", ~F.rlike(value, F.lit("[A-Za-z]{2}$")))
        .when(span["kind"] == "ip", inside_word | F.contains(value, F.lit(",")) | F.rlike(value, F.lit(TOO_LARGE)))
        .when(span["kind"] == "card", inside_word | ~luhn(number) | ~F.rlike(number, F.lit(CARD_NUMBER)))
        .otherwise(inside_word | unnamed | F.rlike(value, F.lit(DATED)))
    )


def loose_forms(span: Column) -> Column:
    """A rule's span as people also write it: signs spelled out, no +, other separators, a shorter card number."""
    value, number = span["value"], digits(span["value"])
    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    spelled = lambda at, dot: F.concat(name, F.lit(at), F.replace(host, F.lit("."), F.lit(dot)))
    start = F.concat(F.lit("37"), F.substring(number, 3, 12))
    short = F.concat(start, F.element_at(F.filter(F.array(*(F.lit(str(d)) for d in range(10))), lambda d: luhn(F.concat(start, d))), 1))
    local = F.regexp_replace(value, r"^\+", "")
    return (
        F.when(span["kind"] == "email", F.array(spelled(" [at] ", " [dot] "), spelled("(at)", "(dot)"), spelled(" (at) ", "."), spelled(" @ ", ".")))
        .when(span["kind"] == "ip", F.array(F.replace(value, F.lit("."), F.lit(" . ")), F.replace(value, F.lit("."), F.lit(". "))))
        .when(span["kind"] == "card", F.array(F.regexp_replace(number, "([0-9]{4})(?=[0-9])", "$1."), short, F.regexp_replace(short, "^(.{4})(.{6})", "$1 $2 ")))
        .otherwise(F.array(local, F.concat(F.lit("00"), local), F.regexp_replace(local, "[ ().-]+", "-"), F.regexp_replace(value, r"^\+[0-9]+[ .-]+", "")))
    )


def features(span: Column) -> dict[str, Column]:
    """Form and surroundings of a proposed span as numbers."""
    value, number = span["value"], digits(span["value"])
    return {
        "kind": F.array_position(F.array(*map(F.lit, KINDS)), span["kind"]),
        "length": F.length(value),
        "digits": F.length(number),
        "groups": F.size(F.split(value, "[^0-9A-Za-z]+")),
        "passes_luhn": luhn(number).cast("int"),
        "largest_group": F.array_max(F.transform(F.split(value, "[^0-9A-Za-z]+"), F.length)),
        "figures_per_kind": F.size(F.array_distinct(F.split(number, ""))),
        "sign": F.rlike(value, F.lit(r"[@+]")).cast("int"),
        "too_large_part": F.rlike(value, F.lit(TOO_LARGE)).cast("int"),
        "joined_before": F.rlike(span["before"], F.lit(r"[\p{L}0-9_.,/+-]$")).cast("int"),
        "joined_after": F.rlike(span["after"], F.lit(r"^[\p{L}0-9_/-]")).cast("int"),
        "announced": F.rlike(span["before"], F.lit(CUES)).cast("int"),
        "ordinary": ordinary(span).cast("int"),
    }


@dataclass
class SpanJudge:
    """Boosted trees as nested choices, and the score from which each kind is taken."""

    trees: list[tuple[float, object]] = field(default_factory=list)
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, span: Column) -> Column:
        values = [v.cast("double") for v in features(span).values()]

        def choose(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(values[feature] <= threshold, choose(left)).otherwise(choose(right))

        margin = reduce(lambda a, b: a + b, (F.lit(weight) * choose(tree) for weight, tree in self.trees))
        return 1 / (1 + F.exp(-2 * margin))


def rule_spans(text: Column) -> dict[str, Column]:
    """Each kind's matches that hold."""

    def kept(kind: str) -> Column:
        return F.filter(matches(text, RULES[kind]), lambda s: holds(kind, s["value"]))

    return {kind: kept(kind) for kind in KINDS}


def overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def proposals(text: Column) -> Column:
    """Generated spans with their kind and the text around them."""

    return F.concat(*(with_context(text, kind, matches(text, GENERATORS[kind])) for kind in KINDS))


def with_context(text: Column, kind: str, spans: Column) -> Column:
    """Spans of one kind with the text around them."""

    def described(span: Column) -> Column:
        begin = F.greatest(span["start"] - 24, F.lit(0))
        return F.struct(
            F.lit(kind).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            span["value"].alias("value"),
            F.substring(text, begin + 1, span["start"] - begin).alias("before"),
            F.substring(text, span["end"] + 1, F.lit(12)).alias("after"),
        )

    return F.transform(spans, described)


def fit_judge(
    docs: DataFrame, max_documents: int = 20_000, precision: float = 0.99, id_column: str = "doc_id", text_column: str = "text"
) -> SpanJudge:
    """Fit trees on about ``max_documents`` documents at most, and thresholds on all others.

    The rules' spans, written in looser forms at their places, are the examples of
    personal data. Counterexamples are ordinary proposals, found or put in such places,
    and proposals of another kind there. Other proposals that no rule confirms may be
    personal data and are left out, so a loose form isn't lost for being common.

    A quarter of the documents, and all beyond ``max_documents``, take no part in the
    training. On them each kind's threshold is set to the lowest score from which at
    least ``precision`` of the examples are personal data. A kind without such a score,
    or of which the rules find nothing, adds nothing.
    """
    text = F.col("text")
    rows = docs.select(docs[id_column].alias("id"), text_or_empty(docs[text_column]).alias("text"))
    base = F.concat(*(with_context(text, kind, spans) for kind, spans in rule_spans(text).items()))
    found = stored(rows.select("id", base.alias("base"), proposals(text).alias("proposed")).where((F.size("base") > 0) | (F.size("proposed") > 0)), "spans")

    free = F.filter("proposed", lambda p: ~F.exists("base", lambda b: overlaps(b, p)))
    rejected = found.select("id", F.explode(free).alias("span")).where(ordinary(F.col("span"))).select("id", "span", F.lit(0.0).alias("label"))

    usual = F.element_at(F.create_map(*(F.lit(x) for pair in ORDINARY.items() for x in pair)), F.col("own.kind"))
    written = found.select("id", F.explode("base").alias("own")).select("id", "own", F.explode(F.concat(loose_forms(F.col("own")), F.array(usual))).alias("value"))
    begin = F.length("own.before")
    place = F.struct(begin.alias("start"), (begin + F.length("value")).alias("end"))
    there = written.select("id", "own.kind", place.alias("place"), proposals(F.concat("own.before", "value", "own.after")).alias("proposed"))
    made = there.select("id", "kind", F.explode(F.filter("proposed", lambda p: overlaps(p, F.col("place")))).alias("span"))
    examples = rejected.union(made.select("id", "span", ((F.col("span.kind") == F.col("kind")) & ~ordinary(F.col("span"))).cast("double")))
    steps = 1 << 20
    share = min(steps, max_documents * steps // max(1, docs.count()))
    held = (F.pmod(F.xxhash64("id"), F.lit(4)) == 0) | (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(steps)) >= share)
    table = stored(
        examples.select(held.alias("held"), F.col("span.kind").alias("name"), "label", *(c.cast("double").alias(n) for n, c in features(F.col("span")).items())),
        "span-features",
    )
    training = table.where(~F.col("held"))
    if training.select("label").distinct().count() < 2:
        return SpanJudge()
    names = list(features(F.col("span")))
    inputs = VectorAssembler(inputCols=names, outputCol="features").transform(training)
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=1, cacheNodeIds=False).fit(inputs.select("features", "label"))

    def tree(node) -> object:
        if node.getClass().getSimpleName() == "LeafNode":
            return float(node.prediction())
        return node.split().featureIndex(), float(node.split().threshold()), tree(node.leftChild()), tree(node.rightChild())

    judge = SpanJudge([(w, tree(t._call_java("rootNode"))) for w, t in zip(model.treeWeights, model.trees, strict=True)])
    others = VectorAssembler(inputCols=names, outputCol="features").transform(table.where("held"))
    scored = model.transform(others).select("name", "label", (F.floor(F.element_at(vector_to_array("probability"), 2) * 10_000) / 10_000).alias("score"))
    counts = scored.groupBy("name", "score").agg(F.sum("label").alias("right"), F.count("*").alias("all")).orderBy(F.desc("score")).collect()
    for kind in KINDS:
        right = total = 0
        for row in (r for r in counts if r.name == kind):
            right, total = right + row.right, total + row["all"]
            if right >= precision * total:
                judge.thresholds[kind] = row.score
    return judge


def find_personal_data(docs: DataFrame, judge: SpanJudge, text_column: str = "text") -> DataFrame:
    """``docs`` plus ``base_spans`` and ``spans``, arrays of (kind, start, end).

    Places are code points from 0, the end exclusive, ordered by kind (e-mail, IP,
    card, phone), then start. ``spans`` holds the rules' spans and the proposals
    taken, none of which overlaps a span of the rules or a better proposal. Null
    and empty texts have none. Columns named like the results are replaced.
    """
    text = text_or_empty(docs[text_column])

    def placed(order: int, found: Column) -> Column:
        return F.transform(found, lambda s: F.struct(F.lit(order).alias("order"), s["start"].alias("start"), s["end"].alias("end")))

    base = F.concat(*(placed(order, found) for order, found in enumerate(rule_spans(text).values())))
    rows = with_results(docs, {"base_spans": base})
    proposed = free_name("proposed_spans", docs.columns)
    added = F.array().cast("array<struct<order:int,start:int,end:int>>")
    if judge.thresholds:
        limit = lambda p: F.element_at(F.create_map(*(F.lit(x) for pair in judge.thresholds.items() for x in pair)), p["kind"])
        free = F.filter(proposals(text_or_empty(rows[text_column])), lambda p: ~F.exists("base_spans", lambda b: overlaps(b, p)))
        order = lambda p: F.array_position(F.array(*map(F.lit, KINDS)), p["kind"]).cast("int") - 1
        scored = F.transform(free, lambda p: F.struct(judge.score(p).alias("score"), order(p).alias("order"), p["start"].alias("start"), p["end"].alias("end"), limit(p).alias("limit")))
        rows = with_results(rows, {proposed: F.filter(scored, lambda p: p["score"] >= p["limit"])})
        better = lambda p, q: overlaps(p, q) & (F.struct(-q["score"], q["order"], q["start"]) < F.struct(-p["score"], p["order"], p["start"]))
        best = F.filter(proposed, lambda p: ~F.exists(proposed, lambda q: better(p, q)))
        added = F.transform(best, lambda p: F.struct(p["order"].alias("order"), p["start"].alias("start"), p["end"].alias("end")))
    named = lambda spans: F.transform(F.sort_array(spans), lambda s: F.struct(F.element_at(F.array(*map(F.lit, KINDS)), s["order"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return with_results(rows, {"spans": named(F.concat("base_spans", added)), "base_spans": named(F.col("base_spans"))}).drop(proposed)


def span_list(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
