"""Personal data in documents, by weak supervision.

Patterns propose spans. Labelers vote on each: its form (check digits, ranges), a gazetteer of
names and domains, the words before it, and what it touches. How far each labeler is to be trusted
isn't known; expectation-maximisation estimates it from how they agree, and gives every combination
of votes a chance of being personal data. A logistic classifier of spans is fitted to those chances.
Spans of a sound form always count; the classifier adds others.

All work on documents is done by column expressions. What the estimates need of the corpus is the
number of spans for each kind and combination of votes, a few hundred rows at any size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.shared import Workspace

# Kinds with a sound form of their own, in the order of results; then those that only votes decide.
# Repetitions are possessive so that they neither recur nor backtrack on long texts.
SOUND = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
VOTED = {
    "number": r"(?<![0-9+-])\(?[0-9]{3}\)?[\x20-][0-9]{2,3}-[0-9]{4}(?![0-9-])",
    # Groups of four and at last a shorter one, which has a digit if it stands apart: a word may follow.
    "account": r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2}"
    r"(?:(?:\x20?[A-Z0-9]{4}){1,5}(?:(?:\x20(?=[A-Z]{0,2}[0-9]))?[A-Z0-9]{1,3})?|(?:\x20(?=[A-Z]{0,2}[0-9]))?[A-Z0-9]{3})\b",
    "name": r"\b(?:Mr|Mrs|Ms|Dr|Herr|Frau|Mme|Sra?)\.?\x20[A-Z][a-z]{2,20}\b",
}
KINDS = [*SOUND, *VOTED]

FIRST_NAMES = "Anna Carlos David Elena Emma Hans James Jean John Juan Laura Maria Marie Mary Michael Paul Peter Robert Sarah Thomas".split()
DOMAINS = "com org net edu gov de fr es uk eu io".split()
_NEAR = r"(?i)\b(?:phone|tel|call|fax|mobile|mail|contact|card|visa|iban|account|ssn|name|address|born|from|dear)\b"
_FAR = r"(?i)\b(?:version|release|order|invoice|isbn|issn|figure|table|chapter|article|section|page|model)\b"
CONTEXT_CHARS = 40
# Matches of a text whose places are summed up at a time.
BLOCK_MATCHES = 400
LABELERS = ("form", "gazetteer", "context", "edges")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find spans of personal data in each document.

    Returns the id column and ``spans``, by kind in the order of KINDS, then by start: kind, start and
    end in characters (the end exclusive), and ``sound``, whether its form alone decides. Null and
    empty texts have none. Repeated rows get a row each; other columns are ignored.
    """
    proposed = Workspace(docs.sparkSession, "personal_data").save(_proposed(docs, id_column, text_column))
    spans = proposed.select(F.explode("spans").alias("s"))
    votes = [F.col("s")[name].alias(name) for name in LABELERS]
    counts = spans.groupBy(F.col("s.kind").alias("kind"), *votes).count()
    model = SpanModel.fit([(row["kind"], tuple(row[name] for name in LABELERS), row["count"]) for row in counts.collect()])
    return proposed.select(
        F.col("id").alias(id_column),
        F.transform(
            F.filter("spans", lambda s: s["sound"] | (s["kind"].isin(*VOTED) & (model.chance(s) > 0.5) & ~_touched(s))),
            lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["sound"].alias("sound")),
        ).alias("spans"),
    )


def _touched(span: Column) -> Column:
    """Whether a span overlaps one of a sound form, which says it all."""
    return F.exists("spans", lambda s: s["sound"] & (s["start"] < span["end"]) & (span["start"] < s["end"]))


def _proposed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Every span that a pattern finds, with the votes on it."""
    text = F.coalesce(F.col("text"), F.lit(""))
    matched = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).select("id", text.alias("text"))
    for kind, pattern in {**SOUND, **VOTED}.items():
        # Texts between the matches give their places. The text is split only where there is a match.
        matched = matched.withColumn(kind, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    placed = matched.select(
        "id",
        "text",
        *(
            F.when(F.size(kind) > 0, _places(kind, F.split("text", pattern, -1))).alias(kind)
            for kind, pattern in {**SOUND, **VOTED}.items()
        ),
    )
    empty = F.array().cast("array<struct<start: int, value: string, before: string, after: string>>")
    each = [F.transform(F.coalesce(F.col(kind), empty), partial(_voted, kind)) for kind in KINDS]
    return placed.select("id", F.concat(*each).alias("spans"))


def _places(kind: str, between: Column) -> Column:
    """Start and value of each match with the text around it, from the matches and the texts between them."""
    n = F.size(kind)
    found = F.arrays_zip(
        F.col(kind).alias("value"),
        F.slice(between, 1, n).alias("gap"),
        F.slice(between, 2, n).alias("next_gap"),
        F.concat(F.array(F.lit("")), F.slice(kind, 1, n - 1)).alias("last"),
        F.concat(F.slice(kind, 2, n), F.array(F.lit(""))).alias("next"),
        _before(F.transform(F.arrays_zip(F.col(kind).alias("m"), F.slice(between, 1, n).alias("g")), lambda p: F.char_length(p["m"]) + F.char_length(p["g"]))).alias("at"),
    )
    return F.transform(
        found,
        lambda p: F.struct(
            (p["at"] + F.char_length(p["gap"])).alias("start"),
            p["value"].alias("value"),
            F.right(F.concat(p["last"], p["gap"]), F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(F.concat(p["next_gap"], p["next"]), F.lit(1)).alias("after"),
        ),
    )


def _before(lengths: Column) -> Column:
    """For each length, the sum of those before it.

    A list that grows by one is copied each time, so sums are made for blocks first and then within each block.
    """
    firsts = F.sequence(F.lit(0), F.size(lengths) - 1, F.lit(BLOCK_MATCHES))
    blocks = F.transform(firsts, lambda i: F.slice(lengths, i + 1, BLOCK_MATCHES))
    totals = _running(F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, b: a + b)))
    return F.flatten(F.zip_with(blocks, totals, lambda block, before: F.transform(_running(block), lambda x: x + before)))


def _running(numbers: Column) -> Column:
    start = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("found"))
    return F.aggregate(
        numbers,
        start,
        lambda done, x: F.struct((done["sum"] + x).alias("sum"), F.concat(done["found"], F.array(done["sum"])).alias("found")),
        lambda done: done["found"],
    )


def _voted(kind: str, span: Column) -> Column:
    """A span with each labeler's vote: 1 for personal data, -1 against, 0 for neither."""
    value, start = span["value"], span["start"]
    end = start + F.char_length(value)
    before, after = span["before"], span["after"]
    sound = _sound(kind, value) if kind in SOUND else F.lit(False)
    listed = {
        "email": F.lower(F.substring_index(value, ".", -1)).isin(*DOMAINS),
        "name": F.substring_index(value, " ", -1).isin(*FIRST_NAMES),
    }.get(kind, F.lit(False))
    touches = before.rlike(r"[\p{L}\p{N}_/=#-]$") | after.rlike(r"^[\p{L}\p{N}_/=#-]")
    form = F.when(sound, 1).otherwise(-1) if kind in SOUND else F.lit(0)
    return F.struct(
        F.lit(kind).alias("kind"),
        start.alias("start"),
        end.alias("end"),
        sound.alias("sound"),
        form.alias("form"),
        F.when(listed, 1).otherwise(0).alias("gazetteer"),
        F.when(before.rlike(_NEAR), 1).when(before.rlike(_FAR), -1).otherwise(0).alias("context"),
        F.when(touches, -1).otherwise(1).alias("edges"),
    )


def _sound(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("long"), F.lit(256)) <= 255)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "card":
        return F.length(digits).between(16, 19) & (_luhn(digits) % 10 == 0)
    return F.lit(True)


def _luhn(digits: Column) -> Column:
    """Sum of the digits, every second from the right doubled, less 9 if that has two digits."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(each, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b)


@dataclass(frozen=True)
class SpanModel:
    """Weights of a logistic classifier: a constant, one for each kind, and one for each labeler's vote."""

    constant: float
    kinds: dict[str, float]
    votes: dict[tuple[str, int], float]

    @staticmethod
    def fit(counted: list[tuple[str, tuple[int, ...], int]], rounds: int = 30, steps: int = 300) -> SpanModel:
        """Fit to how often each combination of votes occurs. Without spans all weights are zero."""
        chances = _agreed(counted, rounds)
        total = sum(n for *_, n in counted) or 1
        weights: dict = {}
        for _ in range(steps):
            slopes: dict = {}
            for (kind, votes, n), chance in zip(counted, chances):
                parts = ["constant", kind, *zip(LABELERS, votes)]
                error = (_logistic(sum(weights.get(p, 0.0) for p in parts)) - chance) * n / total
                for part in parts:
                    slopes[part] = slopes.get(part, 0.0) + error
            weights = {p: 0.999 * weights.get(p, 0.0) - slope for p, slope in slopes.items()}
        pairs = {p: w for p, w in weights.items() if isinstance(p, tuple)}
        return SpanModel(weights.get("constant", 0.0), {k: weights.get(k, 0.0) for k in KINDS}, pairs)

    def chance(self, span: Column) -> Column:
        score = F.lit(self.constant)
        for kind, weight in self.kinds.items():
            score = score + F.when(span["kind"] == kind, weight).otherwise(0.0)
        for (name, vote), weight in self.votes.items():
            score = score + F.when(span[name] == vote, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-score))


def _logistic(x: float) -> float:
    return 1 / (1 + math.exp(-max(min(x, 35.0), -35.0)))


def _agreed(counted: list[tuple[str, tuple[int, ...], int]], rounds: int) -> list[float]:
    """The chance of being personal data for each combination of votes, by expectation-maximisation.

    Given the truth, labelers are taken to vote independently. It starts from the majority of votes.
    """
    chances = [_logistic(2.0 * sum(votes)) for _, votes, _ in counted]
    for _ in range(rounds):
        sides = []
        for side in (1, 0):
            shares = [(c if side else 1 - c) * n for c, (*_, n) in zip(chances, counted)]
            whole = sum(shares)
            heard: dict = {}
            for share, (_, votes, _) in zip(shares, counted):
                for pair in zip(LABELERS, votes):
                    heard[pair] = heard.get(pair, 0.0) + share
            sides.append((whole, {pair: (x + 1) / (whole + 3) for pair, x in heard.items()}))
        chances = []
        for _, votes, _ in counted:
            (yes, of_yes), (no, of_no) = sides
            odds = math.log((yes + 1) / (no + 1)) + sum(math.log(of_yes[p] / of_no[p]) for p in zip(LABELERS, votes))
            chances.append(_logistic(odds))
    return chances
