"""Personal data in whole texts: fixed formats, and looser ones that are learnt.

Addresses, numbers and cards in their usual formats are always reported.
Looser candidates (spelt-out addresses, national phone numbers, identity
numbers, titled names) are judged without hand labels.  Three labelers vote on
every candidate: its format, a gazetteer of known parts, and words that stand
before it.  Expectation-maximisation weighs how reliable each labeler is, and
its soft labels train a small classifier on the look of the span and its
surroundings, which decides.  Both learn from counts of vote and feature
patterns over all texts: a table whose size the number of patterns bounds.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarmeld.llm import spans
from solarmeld.llm.store import written

KINDS = ["email", "ip", "card", "phone"]
# A match starts where a run starts, or right after the match before it;
# trying every later letter of the run would find nothing else.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@"
         r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

LOOSE_KINDS = ["spelt_email", "local_phone", "identity_number", "person"]
LOOSE = {
    "spelt_email": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++"
                   r"(?:\x20?[\[(]dot[\])]\x20?[A-Za-z0-9-]++)++",
    "local_phone": r"(?<![0-9+(.-])\(?[0-9]{3,5}\)?[\x20/-][0-9]{3,4}[\x20-][0-9]{3,4}(?![0-9.-])",
    "identity_number": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "person": r"(?<![A-Za-z])(?:Mr|Mrs|Ms|Dr|Herr|Frau|Mme|Sr|Sra)\.?\x20[A-Z][a-z]++(?:\x20[A-Z][a-z]++)?",
}
STRICT = {
    "spelt_email": r"(?i)[\[(]dot[\])]\x20?(?:com|org|net|edu|de|fr|es)\z",
    "local_phone": r"\A(?:\([0-9]{3}\)\x20|0[0-9]{2,4}[\x20/-]|[0-9]{3}-)[0-9]{3}-?[0-9]?[\x20-]?[0-9]{3,4}\z",
    "identity_number": r"\A(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\z",
    "person": r"\A\w+\.?\x20[A-Z][a-z]++\x20[A-Z][a-z]++\z",
}
# Common given names, mail providers and North American area codes.
GAZETTEER = (r"(?i)\b(?:anna|anne|carlos|david|elena|hans|jean|john|jose|juan|laura|maria|marie|mary|michael|"
             r"peter|pierre|robert|sarah|thomas|gmail|hotmail|outlook|yahoo|gmx|icloud|"
             r"202|212|213|305|312|404|415|617|646|702|713|718|818|917)\b")
CUES = (r"(?i)\b(?:call|phone|tel|fax|mobile|cell|mail|e-mail|email|contact|write|ssn|social|passport|"
        r"name|signed|regards|telefon|téléphone|teléfono|correo|courriel)\b")
CONTEXT = 40
# One quick look decides whether a text can hold any of the above.
MAY_HOLD = r"[@0-9]|[\[(]at[\])]|(?:Mr|Mrs|Ms|Dr|Herr|Frau|Mme|Sr|Sra)\.?\x20[A-Z]"

VOTES = ["by_format", "by_gazetteer", "by_context"]
FEATURES = ["look", "length_class", "cue", "line_start"]


def luhn(found: Column) -> Column:
    """Whether the digits of a card number add up."""
    digits = F.split(F.reverse(F.regexp_replace(found, "[^0-9]", "")), "")

    def value(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * 2
        return F.when(place % 2 == 0, digit.cast("int")).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    total = F.aggregate(F.transform(F.filter(digits, lambda d: d != ""), value), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def certain_spans(text: Column) -> Column:
    """E-mail and IP addresses, card numbers that add up, and international phone numbers."""
    count = lambda s: F.length(F.regexp_replace(s["found"], "[^0-9]", ""))
    ip = F.filter(spans.find_spans(text, "ip", IP), lambda s: s["found"].rlike(rf"\A{BYTE}(?:\.{BYTE}){{3}}\z"))
    card = F.filter(F.filter(spans.find_spans(text, "card", CARD), lambda s: count(s).between(13, 19)),
                    lambda s: luhn(s["found"]))
    phone = F.filter(spans.find_spans(text, "phone", PHONE), lambda s: count(s).between(9, 15))
    return spans.joined([spans.find_spans(text, "email", EMAIL), ip, card, phone])


def loose_spans(text: Column) -> Column:
    return spans.joined([spans.find_spans(text, kind, LOOSE[kind]) for kind in LOOSE_KINDS])


def described(candidates: Column, text: Column) -> Column:
    """Candidates with the votes of the labelers and the classifier's features."""
    def describe(s: Column) -> Column:
        before = F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT)))
        strict = F.coalesce(*[F.when(s["kind"] == k, s["found"].rlike(p)) for k, p in STRICT.items()])
        cue = before.rlike(CUES)
        return F.struct(
            s.alias("span"),
            F.when(strict, 1).otherwise(-1).alias("by_format"),
            F.when(s["found"].rlike(GAZETTEER), 1).otherwise(0).alias("by_gazetteer"),
            F.when(cue, 1).otherwise(0).alias("by_context"),
            F.concat_ws(" ", s["kind"], F.when(strict, "strict").otherwise("loose")).alias("look"),
            F.least(F.floor(F.length(s["found"]) / 8), F.lit(4)).cast("string").alias("length_class"),
            cue.cast("string").alias("cue"),
            ((before == "") | before.endswith("\n")).cast("string").alias("line_start"))
    return F.transform(candidates, describe)


def label_patterns(patterns: list[dict], rounds: int = 50) -> list[float]:
    """Probability that each vote pattern marks personal data, without labels.

    Each pattern has its votes and ``n``, how often it occurs.  Labelers are
    taken to err independently; counts start from one of each vote, and half
    of the mass starts on the side that most labelers vote for.
    """
    belief = [0.5 + 0.15 * max(-3, min(3, sum(p[v] for v in VOTES))) for p in patterns]
    for _ in range(rounds):
        share = [(1 + sum(p["n"] * b for p, b in zip(patterns, belief))),
                 (1 + sum(p["n"] * (1 - b) for p, b in zip(patterns, belief)))]
        rates = []
        for v in VOTES:
            counts = {value: [1.0, 1.0] for value in (-1, 0, 1)}
            counts[1][0] += 1
            counts[-1][1] += 1
            for p, b in zip(patterns, belief):
                counts[p[v]][0] += p["n"] * b
                counts[p[v]][1] += p["n"] * (1 - b)
            total = [sum(c[side] for c in counts.values()) for side in (0, 1)]
            rates.append({value: (c[0] / total[0], c[1] / total[1]) for value, c in counts.items()})
        belief = []
        for p in patterns:
            yes, no = share
            for v, rate in zip(VOTES, rates):
                yes, no = yes * rate[p[v]][0], no * rate[p[v]][1]
            belief.append(yes / (yes + no))
    return belief


def train_classifier(patterns: list[dict], belief: list[float]) -> tuple[float, dict[str, dict[str, float]]]:
    """Log odds of the soft labels: the prior, and a table for each feature's values."""
    yes = 1 + sum(p["n"] * b for p, b in zip(patterns, belief))
    no = 1 + sum(p["n"] * (1 - b) for p, b in zip(patterns, belief))
    tables = {}
    for feature in FEATURES:
        counts: dict[str, list[float]] = defaultdict(lambda: [1.0, 1.0])
        for p, b in zip(patterns, belief):
            counts[p[feature]][0] += p["n"] * b
            counts[p[feature]][1] += p["n"] * (1 - b)
        tables[feature] = {value: math.log(c[0] / (yes + 1)) - math.log(c[1] / (no + 1)) for value, c in counts.items()}
    return math.log(yes / no), tables


def log_odds(candidate: Column, prior: float, tables: dict[str, dict[str, float]]) -> Column:
    total = F.lit(prior)
    for feature, weights in tables.items():
        for value, weight in weights.items():
            total = total + F.when(candidate[feature] == value, weight).otherwise(0.0)
    return total


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``certain`` spans and ``learnt`` spans.

    A null text has none.  Rows that repeat an id are searched each on its own.
    """
    text = F.when(F.col(text_col).rlike(MAY_HOLD), F.col(text_col))
    found = (docs.select(F.col(id_col).alias("id"), text.alias("text"))
             .select("id", "text", certain_spans(F.col("text")).alias("certain"), loose_spans(F.col("text")).alias("loose"))
             .select("id", "certain", described(spans.apart_from(F.col("loose"), F.col("certain")), F.col("text"))
                     .alias("candidates")))
    found = written(found, "personal-data")
    patterns = [row.asDict() for row in (
        found.filter(F.size("candidates") > 0).select(F.explode("candidates").alias("c")).select("c.*")
        .groupBy(*VOTES, *FEATURES).agg(F.count("*").alias("n")).orderBy(*VOTES, *FEATURES).collect())]
    prior, tables = train_classifier(patterns, label_patterns(patterns))
    learnt = F.transform(F.filter("candidates", lambda c: log_odds(c, prior, tables) > 0), lambda c: c["span"])
    return found.select("id", "certain", learnt.alias("learnt"))
