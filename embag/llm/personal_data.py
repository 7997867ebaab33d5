"""Personal data in documents: fixed formats, and secrets found by weak supervision.

E-mail addresses, IP addresses, payment cards and phone numbers have formats that decide.
Passwords and access tokens don't. For those, three weak labelers vote on every long
string of letters and digits: its shape (a regular expression), a word list of credential
names before it (a gazetteer), and the signs around it (its context). No vote is trusted
by itself: expectation-maximisation estimates how reliable each labeler is from how they
agree, and the estimated labels train a naive Bayes classifier that decides each span.
Shorter strings, and strings with other signs, are judged where a credential name and ``=``
or ``:`` stand before them. Two labelers always agree there, so agreement tells nothing of
their reliability: it is set, and a classifier of its own learns from these spans.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embag.llm.inputs import input_table

KINDS = ["email", "ip", "card", "phone", "secret"]
BASE_KINDS = KINDS[:4]
# Stand-ins for a dot between label characters and a separator between digits. They turn
# repeated groups into plain character runs, which Java matches without deep recursion.
DOT, GAP, OTHER = "\x01", "\x02", "\x03"
LOCAL = f"[A-Za-z0-9._%+{DOT}-]"
EMAIL = f"(?:(?<!{LOCAL})|\\G){LOCAL}++@[A-Za-z0-9-]++{DOT}[A-Za-z0-9{DOT}-]++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# Separators stand only between digits, so this is a whole run; shorter ones have too few digits.
CARD = f"[0-9][0-9{GAP}]{{11,}}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
SECRET = "(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{16,}+"
NAMES = "api|access|auth|bearer|credentials?|key|passphrase|passwd|password|private|pwd|secret|token"
CREDENTIALS = f"(?i)\\b(?:{NAMES})\\b[^A-Za-z0-9]*$"
# A credential name, = or :, and what is assigned: up to the closing quote, or else to white space.
LEAD = f"(?i)(?<![A-Za-z0-9])(?:{NAMES})[\"'\\]]{{0,2}}\\s{{0,3}}[=:]{{1,2}}>?\\s{{0,3}}"
ASSIGNED = LEAD + "(?:\"[^\"\\n]{4,}+\"|'[^'\\n]{4,}+'|[^\\s\"'<>]{3,}[^\\s\"'<>.,;:)\\]}])"
# The first sign of a candidate that is one only for the name before it.
SHORT = "short"
SPAN = "struct<start:int,kind:int,end:int>"
MATCH = "struct<start:int,end:int,match:string,before:string>"
# Matches whose places are counted together.
STRETCH = 256


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out a single time, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _found(text: Column, pattern: str) -> Column:
    """Matches from left to right: ``array<struct<start, end, match, before>>``, in code points."""
    # Each step copies the list it adds to, so lists are short: first those of one stretch of
    # matches, with places counted from its start, then the list of stretches.
    stretches = lambda p: F.transform(F.sequence(F.lit(0), F.floor((F.size(p) - 1) / STRETCH).cast("int")), lambda i: F.slice(p, i * STRETCH + 1, STRETCH))

    def spans(t: Column) -> Column:
        pairs = F.zip_with(F.regexp_extract_all(t, F.lit(pattern), F.lit(0)), F.split(t, pattern, -1), lambda m, g: F.struct(m.alias("m"), g.alias("g")))
        # The last gap has no match after it.
        return F.filter(F.flatten(_once(pairs, lambda p: _in_a_row(F.transform(stretches(p), _places)))), lambda s: s["match"].isNotNull())

    return _once(text, lambda t: F.when(t.rlike(pattern), spans(t)).otherwise(F.expr(f"CAST(array() AS array<{MATCH}>)")))


def _places(pairs: Column) -> Column:
    """``struct<at, spans>``: the characters that these matches and gaps take, and the matches' places in them."""

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["g"])
        end = start + F.coalesce(F.length(pair["m"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), pair["m"].alias("match"), F.right(pair["g"], F.lit(40)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.expr(f"CAST(array() AS array<{MATCH}>)").alias("spans")), add)


def _in_a_row(stretches: Column) -> Column:
    """The spans of each stretch, with places counted from the start of the first one."""

    def add(state: Column, stretch: Column) -> Column:
        moved = F.transform(stretch["spans"], lambda s: F.struct((s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end"),
                                                                 s["match"].alias("match"), s["before"].alias("before")))
        return F.struct((state["at"] + stretch["at"]).alias("at"), F.concat(state["spans"], F.array(moved)).alias("spans"))

    begun = F.struct(F.lit(0).alias("at"), F.expr(f"CAST(array() AS array<array<{MATCH}>>)").alias("spans"))
    return F.aggregate(stretches, begun, add, lambda s: s["spans"])


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check."""
    def worth(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def _spans(found: Column, kind: str) -> Column:
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))


def base_spans(text: Column) -> Column:
    """The spans of the fixed formats: ``array<struct<start, kind, end>>`` with kinds as places in ``KINDS``."""
    digits = lambda s: F.regexp_replace(s["match"], "[^0-9]", "")
    none = F.expr(f"CAST(array() AS array<{SPAN}>)")

    def spans(plain: Column) -> Column:
        dotted = F.regexp_replace(plain, r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", DOT)
        joined = F.regexp_replace(plain, "(?<=[0-9])[ -](?=[0-9])", GAP)
        return F.concat(
            F.when(plain.contains("@"), _spans(_found(dotted, EMAIL), "email")).otherwise(none),
            _spans(F.filter(_found(plain, IP), lambda s: s["match"].rlike(f"^{BYTE}(?:\\.{BYTE}){{3}}$")), "ip"),
            _spans(F.filter(_found(joined, CARD), lambda s: F.when(F.length(digits(s)).between(12, 19), _luhn(digits(s))).otherwise(False)), "card"),
            F.when(plain.contains("+"), _spans(F.filter(_found(plain, PHONE), lambda s: F.length(digits(s)).between(9, 15)), "phone")).otherwise(none))

    return _once(F.translate(text, DOT + GAP, OTHER * 2), spans)


def candidates(text: Column) -> Column:
    """Strings that may be secrets, with the labelers' ``votes`` and the classifier's ``signs``.

    ``array<struct<start, end, votes string, signs array<string>>>``; a vote is 1 or 0.
    """
    mixed = F.filter(_found(text, SECRET), lambda s: s["match"].rlike("[0-9]") & s["match"].rlike("[A-Za-z]"))

    def described(s: Column) -> Column:
        match, before = s["match"], s["before"]
        hexadecimal = match.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$")
        shape = hexadecimal | (match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("[0-9].*[0-9].*[0-9]"))
        named, assigned = before.rlike(CREDENTIALS), before.rlike("[=:]\\s*[\"']?$")
        share = F.floor(F.length(F.regexp_replace(match, "[^0-9]", "")) * 4 / F.length(match))
        signs = F.array(F.concat(F.lit("size "), F.least(F.length(match) / 8, F.lit(6)).cast("int").cast("string")),
                        F.concat(F.lit("digits "), share.cast("string")), F.concat(F.lit("hex "), hexadecimal.cast("string")),
                        F.concat(F.lit("named "), named.cast("string")), F.concat(F.lit("assigned "), assigned.cast("string")))
        votes = F.concat(*(v.cast("int").cast("string") for v in (shape, named, assigned)))
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), votes.alias("votes"), signs.alias("signs"))

    return F.concat(F.transform(mixed, described), _assigned(text))


def _assigned(text: Column) -> Column:
    """Candidates after a credential name that aren't long strings of letters and digits."""

    def value(s: Column) -> Column:
        lead = F.length(F.regexp_extract(s["match"], LEAD + "[\"']?", 0))
        quoted = s["match"].rlike("[\"']$").cast("int")
        return F.struct((s["start"] + lead).alias("start"), (s["end"] - quoted).alias("end"),
                        F.substring(s["match"], lead + 1, F.length(s["match"]) - lead - quoted).alias("match"))

    def described(s: Column) -> Column:
        match = s["match"]
        # Letters with digits or signs, but no phrase and no address of a page.
        shape = match.rlike("[A-Za-z]") & match.rlike("[0-9!#$%&*+=?@^~|\\\\]") & ~match.rlike("\\s|://")
        signs = F.array(F.lit(SHORT), F.concat(F.lit("short size "), F.least(F.length(match) / 4, F.lit(6)).cast("int").cast("string")),
                        F.concat(F.lit("short mixed "), shape.cast("string")))
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), F.concat(shape.cast("int").cast("string"), F.lit("11")).alias("votes"),
                        signs.alias("signs"))

    long = lambda m: m.rlike("^[A-Za-z0-9_-]{16,}$") & m.rlike("[0-9]") & m.rlike("[A-Za-z]")
    return F.transform(F.filter(F.transform(_found(text, ASSIGNED), value), lambda s: ~long(s["match"])), described)


class Voters(NamedTuple):
    """The share of true spans, and each labeler's rate of 1 votes on true and on false ones."""

    share: float
    on_true: list[float]
    on_false: list[float]

    def belief(self, votes: str) -> float:
        """The probability that a span with these votes is true."""
        yes, no = self.share, 1 - self.share
        for vote, t, f in zip(votes, self.on_true, self.on_false, strict=True):
            yes, no = yes * (t if vote == "1" else 1 - t), no * (f if vote == "1" else 1 - f)
        return yes / (yes + no)


# Reliabilities where a name and an assignment are given: only the shape can tell.
GIVEN = Voters(0.5, [0.95, 0.8, 0.8], [0.05, 0.2, 0.2])


def estimate_voters(counts: dict[str, int], steps: int = 100) -> Voters:
    """Expectation-maximisation over how often each combination of votes occurs."""
    n_voters = len(next(iter(counts)))
    now = Voters(0.5, [0.8] * n_voters, [0.2] * n_voters)
    for _ in range(steps):
        true = {v: n * now.belief(v) for v, n in counts.items()}
        total, all_true = sum(counts.values()), sum(true.values())
        rate = lambda of, size, i: (sum(n for v, n in of.items() if v[i] == "1") + 0.1) / (size + 0.2)
        false = {v: n - true[v] for v, n in counts.items()}
        now = Voters((all_true + 0.1) / (total + 0.2), [rate(true, all_true, i) for i in range(n_voters)],
                     [rate(false, total - all_true, i) for i in range(n_voters)])
    return now


def learn_secrets(docs: DataFrame, text_col: str = "text") -> dict[str, float]:
    """Log-odds that a span is a secret: of each sign, and of any span under the empty string
    or, where a name before it made it a candidate, under ``SHORT``.

    The corpus is reduced to counts of votes and signs, which take a few hundred values.
    Without candidates the result is empty, and nothing is a secret.
    """
    seen = docs.select(F.explode(candidates(F.coalesce(text_col, F.lit("")))).alias("c")).groupBy("c.votes", "c.signs").count().collect()
    if not seen:
        return {}
    odds = {}
    for first in ("", SHORT):
        own = [(votes, signs, n) for votes, signs, n in seen if (signs[0] == SHORT) == (first == SHORT)]
        by_votes: dict[str, int] = defaultdict(int)
        for votes, _, n in own:
            by_votes[votes] += n
        if not own:
            continue
        voters = GIVEN if first else estimate_voters(by_votes)
        true, false = defaultdict(lambda: 0.5), defaultdict(lambda: 0.5)
        for votes, signs, n in own:
            for sign in {first, *signs}:
                true[sign] += n * voters.belief(votes)
                false[sign] += n * (1 - voters.belief(votes))
        prior = math.log(true[first] / false[first])
        odds |= {sign: math.log(true[sign] / false[sign]) - (0.0 if sign == first else prior) for sign in {*true, *false}}
    return odds


def all_spans(text: Column, odds: dict[str, float]) -> Column:
    """Base spans and secrets, by start and then by kind."""
    if not odds:
        return F.array_sort(base_spans(text))
    known = F.create_map(*(F.lit(x) for item in sorted(odds.items()) for x in item))
    prior = lambda c: F.when(c["signs"][0] == SHORT, F.lit(0.0)).otherwise(F.lit(odds.get("", 0.0)))
    score = lambda c: F.aggregate(c["signs"], prior(c), lambda total, s: total + F.coalesce(F.element_at(known, s), F.lit(0.0)))
    secrets = _spans(F.filter(candidates(text), lambda c: score(c) > 0), "secret")
    return F.array_sort(F.concat(base_spans(text), _outermost(secrets)))


def _outermost(spans: Column) -> Column:
    """The spans that lie in no longer one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["kind"].alias("kind"))))

    def add(state: Column, s: Column) -> Column:
        span = F.struct(s["start"].alias("start"), s["kind"].alias("kind"), (-s["back"]).alias("end"))
        return F.when(-s["back"] > state["at"], F.struct((-s["back"]).alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))).otherwise(state)

    begun = F.struct(F.lit(0).alias("at"), F.expr(f"CAST(array() AS array<{SPAN}>)").alias("spans"))
    return F.aggregate(ordered, begun, add, lambda s: s["spans"])


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``found array<struct<start, kind, end>>`` in code points, end exclusive.

    Null and empty texts have none. Every row is judged by itself, so repeated rows stay.
    """
    return docs.withColumn("found", all_spans(F.coalesce(text_col, F.lit("")), learn_secrets(docs, text_col)))


def mask_personal_data(docs: DataFrame, text_col: str = "text", size_col: str | None = "n_chars") -> DataFrame:
    """``docs`` with each span replaced by its kind in square brackets, and ``size_col`` corrected.

    Texts without personal data, null ones included, and all other columns stay as they are.
    """
    labels = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    text = F.col("text")

    def put(state: Column, s: Column) -> Column:
        between = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        moved = F.struct(s["end"].alias("at"), F.concat(state["parts"], F.array(between, F.get(labels, s["kind"]))).alias("parts"))
        return F.when(s["end"] > state["at"], moved).otherwise(state)

    begun = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate("found", begun, put, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    # The row is packed away, as its columns may have any name.
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    rows = rows.withColumn("found", all_spans(F.coalesce("text", F.lit("")), learn_secrets(docs, text_col)))
    rows = rows.select("row", F.when(F.size("found") > 0, masked).alias("masked"))
    new = {text_col: F.col("masked")} | ({size_col: F.length("masked").cast("long")} if size_col else {})
    return rows.select(*(F.coalesce(new[c], F.col("row")[c]).alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's personal data: counts per format, a digest of the formats' spans, and all spans."""
    rows = find_personal_data(input_table(spark, data_dir, "documents", "doc_id", "text"))
    # The function given to ``filter`` takes the span alone: a second argument would be its place in the list.
    of_kind = lambda i: F.filter("found", lambda s: s["kind"] == i)
    counts = [F.size(of_kind(i)).cast("long").alias(f"n_{k}") for i, k in enumerate(BASE_KINDS)]
    base = F.filter("found", lambda s: s["kind"] < len(BASE_KINDS))
    return rows.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
