"""Personal data in texts by weak supervision, in built-in Spark functions only.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers; looser ones find more
candidates, such as numbers without a country code or addresses with the at sign written out. Four
labelers vote on every candidate: the strict pattern, a gazetteer (domains, network ranges, issuer and
calling codes), the words before it, and its digits. Expectation maximisation estimates how reliable
each labeler is from their agreement alone, and its results train a naive Bayes classifier of spans,
which decides on the candidates that the strict patterns leave open.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import full_text, read_documents, saved

KINDS = ("email", "ip", "card", "phone")
# Possessive quantifiers and the look-behinds (a match starts where a run of its characters starts,
# or where the last match ended) find the plain patterns' matches in linear time and constant stack.
_LOCAL, _HOST = r"[A-Za-z0-9._%+-]", r"[A-Za-z0-9-]"
STRICT = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": (r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+ ?[(\[]at[)\]] ?"
              r"[a-z0-9-]{1,63}+(?: ?(?:[(\[]dot[)\]]|\.) ?[a-z0-9-]{2,63}+){1,8}+"),
    "phone": r"(?<![0-9+(.-])(?<![0-9+] )\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9]|[ .-][0-9])",
}
GAZETTEER = {
    "email": r"(?i)(?:\.|dot[)\]] ?)(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at|be|pl|pt|se|us|ca|au|jp)$",
    "ip": r"^(?!0|10\.|127\.|169\.254\.|172\.(?:1[6-9]|2[0-9]|3[01])\.|192\.168\.|22[4-9]|2[3-5][0-9])",
    "card": r"^(?:3[47]|4|5[1-5]|2[2-7]|6011|65)",
    "phone": r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
}
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write to|reach)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|login|from)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|payment)\b",
    "phone": r"(?i)\b(?:phone|tel|mobile|cell|call|fax|whatsapp)\b",
}
AGAINST = r"(?i)\b(?:version|isbn|issn|order|invoice|serial|ticket|page|build)\b"
CONTEXT = 32  # characters before a span that the context labeler reads
ADD_ABOVE = 0.9  # probability from which an open candidate counts as personal data
ROUNDS = 25
LABELERS = range(4)


def _by_kind(kind: Column, columns: dict[str, Column]) -> Column:
    return reduce(lambda rest, k: F.when(kind == k, columns[k]).otherwise(rest), columns, F.lit(None))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits' Luhn sum ends in zero."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        double = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 1, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, span: Column) -> Column:
    count = F.length(_digits(span))
    return {"email": F.lit(True),
            "ip": span.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"),
            "card": F.when(count.between(12, 19), _luhn(_digits(span))).otherwise(False),
            "phone": count.between(9, 15)}[kind]


def _matches(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """Array of the pattern's matches: start, kind's number, end, span, before, base."""
    between, spans = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,nth:int,end:int,span:string,before:string>>")

    def place(seen: Column, pair: Column) -> Column:
        start = seen["at"] + F.length(pair["gap"])
        end = start + F.length(pair["span"])
        one = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("nth"), end.alias("end"),
                       pair["span"].alias("span"), F.right(pair["gap"], F.lit(CONTEXT)).alias("before"))
        return F.struct(end.alias("at"), F.array_append(seen["found"], one).alias("found"))

    pairs = F.zip_with(F.slice(between, 1, F.size(spans)), spans,
                       lambda gap, span: F.struct(gap.alias("gap"), span.alias("span")))
    placed = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("found")), place, lambda s: s["found"])
    base = lambda x: _valid(kind, x["span"]) if strict else F.lit(False)
    return F.transform(placed, lambda x: x.withField("base", base(x)))


def find_candidates(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans``: strict matches (base), open candidates that overlap none, and their votes."""
    text = F.col("text")
    worth = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+")),
             "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike(r"[0-9][\x20-]?[0-9]")}
    worth_loose = {"email": text.rlike(r"(?i)[(\[]at[)\]]"), "phone": text.rlike(r"[0-9][ .-][0-9]{3}")}
    kind = "array<struct<start:int,nth:int,end:int,span:string,before:string,base:boolean>>"
    none = F.array().cast(kind)
    strict = {k: F.when(worth[k], _matches(text, k, STRICT[k], True)).otherwise(none) for k in KINDS}
    loose = [F.when(worth_loose[k], _matches(text, k, LOOSE[k], False)).otherwise(none) for k in LOOSE]
    rows = docs.select("doc_id", full_text().alias("text")).select(
        "doc_id", *(strict[k].alias(k) for k in KINDS), F.concat(*loose).alias("loose"))
    rows = rows.select("doc_id", F.filter(F.concat(*KINDS), lambda x: x["base"]).alias("base"), F.concat(
        F.filter("card", lambda x: ~x["base"] & F.length(_digits(x["span"])).between(13, 19)), "loose").alias("open"))
    apart = lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
    rows = rows.select("doc_id", F.sort_array(F.concat("base", F.filter("open", apart))).alias("spans"))
    return rows.withColumn("spans", F.transform("spans", lambda x: x.withField("vote", F.array(*votes(x)))))


def votes(span: Column) -> list[Column]:
    """The labelers' votes on a span: 1 for personal data, -1 against, 0 for none."""
    kind = F.element_at(F.array(*map(F.lit, KINDS)), span["nth"] + 1)
    sign = lambda yes: F.when(yes, 1).otherwise(-1)
    listed = _by_kind(kind, {k: span["span"].rlike(GAZETTEER[k]) for k in KINDS})
    cue = _by_kind(kind, {k: span["before"].rlike(CUES[k]) for k in KINDS})
    dull = _digits(span["span"]).rlike(r"([0-9])\1{5}|012345|123456")
    return [F.when(span["base"], 1).when(kind == "card", -1).otherwise(0),  # loose matches were never strict
            F.when(~span["base"] & (kind == "phone"), 0).otherwise(sign(listed)),
            F.when(span["before"].rlike(AGAINST), -1).when(cue, 1).otherwise(0),
            F.when(kind == "email", 0).otherwise(sign(~dull))]


def _posterior(prior: Column, yes: Column, no: Column, vote: list[Column]) -> Column:
    """Probability of personal data, given each labeler's rate of approval on such and other spans."""
    odds = F.log(prior / (1 - prior))
    for j in LABELERS:
        odds += (F.when(vote[j] == 1, F.log(yes[j] / no[j])).when(vote[j] == -1, F.log((1 - yes[j]) / (1 - no[j])))
                 .otherwise(0.0))
    return 1 / (1 + F.exp(-odds))


def estimate_reliability(ballots: DataFrame) -> DataFrame:
    """One row: prior, yes, no (arrays by labeler), by expectation maximisation.

    ``ballots`` has ``vote`` (array of votes) and ``n``; there are at most 81 different ballots.
    """
    double = lambda value: F.lit(float(value))

    def one_round(state: Column, _: Column) -> Column:
        def add(total: Column, ballot: Column) -> Column:
            def parts(chance: Column) -> Column:
                shares = [F.when(ballot["vote"][j] == 1, share).otherwise(0.0) if approved
                          else F.when(ballot["vote"][j] != 0, share).otherwise(0.0)
                          for j in LABELERS for share in (chance, 1 - chance) for approved in (True, False)]
                return F.array(chance, double(1), *shares)

            chance = _posterior(state["prior"], state["yes"], state["no"], [ballot["vote"][j] for j in LABELERS])
            return F.zip_with(total, _let(chance, parts), lambda a, b: a + b * ballot["n"])

        def rates(sums: Column) -> Column:
            # Smoothing keeps all rates within 0 and 1, and a labeler's word never counts for certain.
            rate = lambda at: (sums[at] + 1) / (sums[at + 1] + 2)
            return F.struct(rate(0).alias("prior"), F.array(*(rate(2 + 4 * j) for j in LABELERS)).alias("yes"),
                            F.array(*(rate(4 + 4 * j) for j in LABELERS)).alias("no"))

        return _let(F.aggregate("ballots", F.array_repeat(double(0), 2 + 4 * len(LABELERS)), add), rates)

    start = F.struct(double(0.5).alias("prior"), F.array_repeat(double(0.8), len(LABELERS)).alias("yes"),
                     F.array_repeat(double(0.2), len(LABELERS)).alias("no"))
    return (ballots.agg(F.collect_list(F.struct("vote", F.col("n").cast("double").alias("n"))).alias("ballots"))
            .select(F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round).alias("model")).select("model.*"))


def features(span: Column) -> Column:
    """What the final classifier sees of a span: a few values of each of five features."""
    vote = span["vote"]
    return F.array(*(F.concat(F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit(""))) for name, value in {
        "listed": vote[1], "context": vote[2], "digits": vote[3],
        "kind": span["nth"], "length": F.least(F.length(span["span"]) / 4, F.lit(8)).cast("int")}.items()))


def train_classifier(spans: DataFrame) -> DataFrame:
    """One row: ``start`` and ``weight`` (map by feature), the log odds of a naive Bayes classifier.

    ``spans`` has one candidate ``x`` per row. Labels are the labelers' joint verdicts.
    """
    voted = spans.select("x.vote", features(F.col("x")).alias("features"))
    model = F.broadcast(estimate_reliability(voted.groupBy("vote").agg(F.count("*").alias("n"))))  # one row
    chance = _posterior(F.col("prior"), F.col("yes"), F.col("no"), [F.col("vote")[j] for j in LABELERS])
    seen = (voted.groupBy("vote", "features").agg(F.count("*").alias("n")).crossJoin(model)
            .select("n", chance.alias("chance"), F.explode(F.array_append("features", F.lit("all"))).alias("feature"))
            .groupBy("feature").agg((F.sum(F.col("n") * F.col("chance")) + 1).alias("yes"),
                                    (F.sum(F.col("n") * (1 - F.col("chance"))) + 1).alias("no"))
            .select("feature", F.log(F.col("yes") / F.col("no")).alias("odds")))
    return (seen.agg(F.map_from_entries(F.collect_list(F.struct("feature", "odds"))).alias("odds"))
            .select(F.coalesce(F.try_element_at("odds", F.lit("all")), F.lit(0.0)).alias("start"), "odds"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, and ``spans``, an array in order of start and kind.

    Each span has start, end (in characters, exclusive), kind, span (its text), base (found by a strict
    pattern) and score. Strict matches always stay; open candidates need a score above 0.9. A null text
    counts as empty and has no spans; an empty table gives no rows; other columns are ignored.
    """
    found = saved(find_candidates(docs))
    model = F.broadcast(train_classifier(found.select(F.explode("spans").alias("x"))))  # one row

    def scored(span: Column) -> Column:
        odds = F.aggregate(features(span), F.col("start"),
                           lambda total, f: total + F.coalesce(F.try_element_at("odds", f), F.col("start")) - F.col("start"))
        return F.struct(span["start"].alias("start"), span["nth"].alias("nth"), span["end"].alias("end"),
                        F.element_at(F.array(*map(F.lit, KINDS)), span["nth"] + 1).alias("kind"),
                        span["span"].alias("span"), span["base"].alias("base"), (1 / (1 + F.exp(-odds))).alias("score"))

    return found.crossJoin(model).select("doc_id", F.filter(
        F.transform("spans", scored), lambda x: x["base"] | (x["score"] > ADD_ABOVE)).alias("spans"))


def documents_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    base = F.filter("spans", lambda x: x["base"])
    count = lambda kind: F.size(F.filter("spans", lambda x: x["base"] & (x["kind"] == kind))).cast("long")
    return find_personal_data(read_documents(spark, source_dir)).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
