"""Personal data in text: spans found by patterns and judged by weak supervision.

Patterns give candidate spans.  Labelers vote on each: its format, a gazetteer
of known beginnings or endings, the words before it and the characters around
it.  Credentials and bank accounts have no check of their own, so that the
votes alone decide on them.  Expectation-maximisation estimates how reliable each labeler is from the
counts of vote combinations, and a logistic classifier is trained on the
result.  Spans that pass their kind's own check always stay; the classifier
decides on the others.

Everything that runs on documents is built-in SQL functions.  Only the counts
of vote combinations, a few hundred at most, reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECKED = ("email", "ip", "card", "phone")  # kinds with a check that makes a match count by itself
KINDS = (*CHECKED, "secret", "account")
LABELERS = ("format", "gazetteer", "context", "edges")

# Matches of these are the leftmost non-overlapping ones of the plain patterns
#   [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+    [0-9]+(\.[0-9]+){3}
#   [0-9]([ -]?[0-9])+  with 13 digits or more            \+[0-9][ ().0-9-]+[0-9]
# but each run of characters is tried once only, so long texts take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12}(?:[ -]?+[0-9])*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Other ways to write the same: "name (at) host (dot) com", "(212) 555-0100"; and what only votes can judge:
# the value in 'token = "..."' or "password: ...", and international account numbers.
VARIANTS = {
    "email": r"\b[A-Za-z0-9._%+-]{1,64}+ ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}+"
             r"(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{1,63}+){1,5}+(?!@)",
    "phone": r"(?<![0-9+().-])(?<![0-9][ -])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
    # First what rules out most places at little cost, then the name of the value.
    "secret": r"(?i)(?<=[:=]\s?[\"']?)"
              r"(?<=(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)[\"']?\s?[:=]\s?[\"']?)"
              r"(?<![A-Z0-9+/_.~$!-])[A-Z0-9+/_.~$!-]{8,500}+",
    "account": r"[A-Z]{2}[0-9]{2}(?<![A-Za-z0-9].{4})(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
}
SECRET_FORMAT = r"\A(?=.*[0-9])(?=.*[A-Za-z]).{10,}\z"
MARKS = {"email": ["@"], "phone": ["+"]}  # texts without any of these can't match the pattern
VARIANT_MARKS = {"secret": ["password", "passwd", "pwd", "secret", "token", "key"]}  # in any case of letters
GAZETTEER = {
    "email": r"(?i)(com|org|net|edu|gov|info|io|co|uk|de|fr|es|it|nl|eu|ch|at|be|pl|us|ca|au|jp|in|br)\z",
    "ip": r"\A(?!0|127\.|255\.|22[4-9]\.|2[3-4][0-9]\.)",
    "card": r"\A(4|5[1-5]|2[2-7]|3[47]|3[068]|6011|65|62|35)",
    "phone": r"\A(\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?[2-9])",
    "secret": r"\A(AKIA|gh[opsu]_|sk-|xox[abp]-|eyJ|[0-9a-f]{32,}\z|[A-Za-z0-9+/_-]{20,}\z)",
    "account": r"\A(A[DELTZ]|B[AEGHRY]|C[HRYZ]|D[EKO]|E[ES]|F[IOR]|G[BEILRT]|H[RU]|I[ELST]|KW|L[BITUV]|M[CDEKRTU]"
               r"|N[LO]|P[KLST]|QA|R[OS]|S[AEIKM]|T[NR]|UA|VG|XK)",
}
HINTS = {
    "email": r"(?i)(e-?mail|contact|write|reach|address)[^\n]{0,20}\z",
    "ip": r"(?i)(\bip\b|address|host|server|client|login|from)[^\n]{0,20}\z",
    "card": r"(?i)(card|visa|master|amex|credit|debit|payment)[^\n]{0,20}\z",
    "phone": r"(?i)(phone|tel|call|mobile|cell|fax|contact|whatsapp)[^\n]{0,20}\z",
    "secret": r"(?i)([\"']|key\s?[:=]\s?|password\s?[:=]\s?)\z",
    "account": r"(?i)(iban|account|konto|compte|cuenta|bank|transfer)[^\n]{0,20}\z",
}
EDGE = r"[\p{L}\p{N}_\"'=/]"  # a character that makes a span look like part of something else
DOUBTS = r"(?i)(isbn|order|invoice|version|serial|part|sku|token|hash|\bid|build|release|section)[^\n]{0,20}\z"
CONTEXT_CHARS = 40


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(places, F.lit(0), lambda total, d: total + d) % 10 == 0


def _passes(kind: str, value: Column) -> Column:
    """The check that makes a match of the kind's pattern count by itself."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"\A(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(\.|\z)){4}\z")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _account_check(value: Column) -> Column:
    """Whether the check digits of an international account number are right: modulo 97, letters from A = 10 on."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4))), "")
    return F.aggregate(turned, F.lit(0), lambda rest, c: F.when(
        F.ascii(c) < 58, (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97)) == 1


def _format_vote(kind: str, variant: bool, value: Column, passes: Column) -> Column:
    if kind in CHECKED:
        return F.lit(0) if variant else F.when(passes, 1).otherwise(-1)
    return F.when(value.rlike(SECRET_FORMAT) if kind == "secret" else _account_check(value), 1).otherwise(-1)


def _running(values: Column) -> Column:
    """Running totals before each element and after the last."""
    start = F.array(F.lit(0).cast("long"))
    return F.aggregate(values, start, lambda sums, v: F.concat(sums, F.array(F.element_at(sums, -1) + v)))


def _starts(lengths: Column, group: int = 256) -> Column:
    """Running totals before each element, by groups, so that many elements stay cheap."""
    groups = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / group).cast("int")),
                         lambda i: F.slice(lengths, i * group + 1, group))
    totals = F.transform(groups, lambda g: F.aggregate(g, F.lit(0).cast("long"), lambda total, v: total + v))
    pairs = F.arrays_zip(groups.alias("g"), F.slice(_running(totals), 1, F.size(totals)).alias("s"))
    return F.flatten(F.transform(pairs, lambda p: F.transform(
        F.slice(_running(p["g"]), 1, F.size(p["g"])), lambda v: v + p["s"])))


def _matches(docs: DataFrame, name: str, pattern: str, marks: list[str] | None,
             any_case: bool = False) -> DataFrame:
    """Add ``name``: each match with its value, offsets in code points and surroundings.

    The pieces between matches give the offsets and the surroundings.
    """
    text = F.col("_text")
    there = text.rlike(pattern)
    if marks:
        searched = F.lower(text) if any_case else text
        there = reduce(Column.__or__, [searched.contains(mark) for mark in marks]) & there
    cut = F.when(there, F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"),
                                 F.split(text, pattern, -1).alias("pieces")))
    docs = docs.withColumn("_cut", cut)
    values, pieces = F.col("_cut.values"), F.col("_cut.pieces")
    lengths = F.zip_with(values, F.slice(pieces, 1, F.size(values)),
                         lambda v, p: (F.length(v) + F.length(p)).cast("long"))
    docs = docs.withColumn("_at", F.when(F.col("_cut").isNotNull(), _starts(lengths)))

    def span(m: Column) -> Column:
        start = m["at"] + F.length(m["before"])
        return F.struct(start.alias("start"), (start + F.length(m["value"])).alias("end"), m["value"].alias("value"),
                        F.right(m["before"], F.lit(CONTEXT_CHARS)).alias("before"),
                        F.left(m["after"], F.lit(1)).alias("after"))

    # Zipped first: what a lambda takes from outside may be worked out anew for each element.
    n = F.size(values)
    around = F.arrays_zip(F.col("_at").alias("at"), values.alias("value"), F.slice(pieces, 1, n).alias("before"),
                          F.slice(pieces, 2, n).alias("after"))
    return docs.withColumn(name, F.transform(around, span)).drop("_cut", "_at")


def _judged(kind: str, variant: bool, span: Column) -> Column:
    """A candidate with the labelers' votes: 1 for, -1 against, 0 for none."""
    value, before = span["value"], span["before"]
    edge = r"[\p{L}\p{N}]" if kind == "secret" else EDGE
    passes = F.lit(False) if variant else _passes(kind, value)
    votes = {
        "format": _format_vote(kind, variant, value, passes),
        "gazetteer": F.when(value.rlike(GAZETTEER[kind]), 1).otherwise(-1),
        "context": F.when(before.rlike(HINTS[kind]), 1).when(before.rlike(DOUBTS), -1).otherwise(0),
        "edges": F.when(before.rlike(edge + r"\z") | span["after"].rlike(edge), -1)
                  .otherwise(1),
    }
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), F.lit(kind).alias("kind"),
                    passes.alias("base"), *(v.alias(name) for name, v in votes.items()))


def candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_candidates``: spans by kind and start, with the labelers' votes."""
    docs = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    found = []
    for kind in KINDS:
        spans = None
        if kind in PATTERNS:
            docs = _matches(docs, f"_{kind}", PATTERNS[kind], MARKS.get(kind))
            spans = F.coalesce(F.transform(f"_{kind}", lambda s: _judged(kind, False, s)), F.array())
        if kind in VARIANTS:
            docs = _matches(docs, f"_{kind}_variant", VARIANTS[kind], VARIANT_MARKS.get(kind), any_case=True)
            more = F.transform(f"_{kind}_variant", lambda s: _judged(kind, True, s))
            more = F.coalesce(more, F.array())
            spans = more if spans is None else F.array_sort(F.concat(spans, more))
        found.append(spans)
    extra = [c for c in docs.columns if c in {f"_{k}{v}" for k in KINDS for v in ("", "_variant")}]
    return docs.withColumn("_candidates", F.concat(*found)).drop("_text", *extra)


@dataclass(frozen=True)
class SpanClassifier:
    """Log-odds that a candidate is personal data: one term per kind and per labeler's vote."""

    terms: dict[tuple[str, object], float]

    def log_odds(self, span: Column) -> Column:
        kinds = [F.when(span["kind"] == kind, self.terms.get(("kind", kind), 0.0)).otherwise(0.0) for kind in KINDS]
        votes = [F.when(span[name] == vote, self.terms.get((name, vote), 0.0)).otherwise(0.0)
                 for name in LABELERS for vote in (-1, 0, 1)]
        return reduce(Column.__add__, kinds + votes)


def aggregate_votes(rows: list[tuple], rounds: int = 50) -> np.ndarray:
    """The chance that each combination of votes is right, by expectation-maximisation.

    ``rows`` are ``(kind, votes, count)``.  Labelers are taken to err
    independently; each starts out as right more often than not.
    """
    counts = np.array([n for *_, n in rows], float)
    votes = np.array([v for _, v, _ in rows], int) + 1
    kinds = np.array([KINDS.index(k) for k, *_ in rows])
    right = 1 / (1 + np.exp(-1.5 * (votes - 1).sum(axis=1)))
    for _ in range(rounds):
        total = np.zeros((2, len(rows)))
        for truth, share in enumerate((1 - right, right)):
            weight = counts * share
            prior = np.bincount(kinds, weight, len(KINDS)) + 1
            total[truth] = np.log(prior / (np.bincount(kinds, counts, len(KINDS)) + 2))[kinds]
            for j in range(votes.shape[1]):
                seen = np.bincount(votes[:, j], weight, 3) + (2, 1, 1) if not truth else np.bincount(
                    votes[:, j], weight, 3) + (1, 1, 2)
                total[truth] += np.log(seen / seen.sum())[votes[:, j]]
        right = 1 / (1 + np.exp(np.clip(total[0] - total[1], -50, 50)))
    return right


def fit_spans(docs: DataFrame, text: str = "text") -> SpanClassifier:
    """Estimate the labelers' reliabilities on all candidates of ``docs`` and train the classifier."""
    counted = (candidates(docs.select(F.col(text).alias("text")))
               # Not plain explode: its filter for empty arrays would find all candidates twice more.
               .select(F.explode_outer("_candidates").alias("c")).where("c is not null")
               .groupBy("c.kind", *(f"c.{name}" for name in LABELERS)).agg(F.count(F.lit(1)).alias("n"))
               .orderBy("kind", *LABELERS).collect())
    if not counted:
        return SpanClassifier({})
    rows = [(r["kind"], [r[name] for name in LABELERS], r["n"]) for r in counted]
    right = aggregate_votes(rows)
    names = [("kind", kind) for kind in KINDS] + [(name, vote) for name in LABELERS for vote in (-1, 0, 1)]
    x = np.array([[float(kind == value if name == "kind" else votes[LABELERS.index(name)] == value)
                   for name, value in names] for kind, votes, _ in rows])
    weight = np.array([math.sqrt(n) for *_, n in rows])  # so that the commonest combinations don't decide alone
    terms = np.zeros(len(names))
    for _ in range(25):  # Newton steps for the penalised logistic loss
        p = 1 / (1 + np.exp(-np.clip(x @ terms, -30, 30)))
        slope = x.T @ (weight * (right - p)) - 0.1 * terms
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(names))
        terms += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return SpanClassifier({name: float(term) for name, term in zip(names, terms)})


def find_personal_data(docs: DataFrame, classifier: SpanClassifier, *, sure: float = 0.9,
                       text: str = "text", to: str = "spans") -> DataFrame:
    """Add a column ``to``: ``start, end, kind, base`` of each span, by kind (as in KINDS) and start.

    Offsets count code points; ``end`` is exclusive.  ``base`` tells whether the
    kind's own check is passed; other candidates are in if the classifier gives
    them a chance of ``sure`` or more.  A null text has no spans.  Rows and
    other columns stay as they are, but for a column already named ``to``.
    """
    limit = math.log(sure / (1 - sure))
    wanted = F.filter("_candidates", lambda s: s["base"] | (classifier.log_odds(s) >= limit))
    return (candidates(docs, text).withColumn(to, F.transform(wanted, lambda s: F.struct(
        *(s[name].alias(name) for name in ("start", "end", "kind", "base"))))).drop("_candidates"))


def redact(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Put the kind, such as ``<email>`` or ``<secret>``, in the place of each span.

    Of spans that overlap, the one that starts first gives the placeholder; all their text goes.
    """
    start = F.struct(F.lit(0).cast("long").alias("past"),
                     F.array().cast("array<struct<from:bigint,to:bigint,kind:string>>").alias("parts"))

    def add(done: Column, span: Column) -> Column:
        part = F.array(F.struct(done["past"].alias("from"), span["start"].alias("to"), span["kind"].alias("kind")))
        return F.struct(F.greatest(done["past"], span["end"]).alias("past"),
                        F.when(span["start"] >= done["past"], F.concat(done["parts"], part))
                        .otherwise(done["parts"]).alias("parts"))

    parts = F.transform("_hidden.parts", lambda p: F.concat(
        F.substring(F.col(text), (p["from"] + 1).cast("int"), (p["to"] - p["from"]).cast("int")),
        F.lit("<"), p["kind"], F.lit(">")))
    rest = F.substring(F.col(text), (F.col("_hidden.past") + 1).cast("int"), F.length(text))
    hidden = docs.withColumn("_hidden", F.when(F.size(spans) > 0, F.aggregate(F.array_sort(spans), start, add)))
    return hidden.withColumn(text, F.when(F.col("_hidden").isNull(), F.col(text)).otherwise(
        F.concat(F.array_join(parts, ""), rest))).drop("_hidden")
