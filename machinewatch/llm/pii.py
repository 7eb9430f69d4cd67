"""Personal data in texts, found by regexes and by weak supervision.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  Wider patterns propose further candidates.  Three labelers vote on
every candidate: the strict form, a gazetteer of known endings and prefixes,
and the words around it.  Expectation-maximisation estimates how reliable each
labeler is, and a naive Bayes classifier trained on the resulting labels
decides on the wider candidates.  Everything runs as DataFrame expressions;
only the table of vote patterns, whose size is fixed, reaches the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from machinewatch.llm.storage import with_plain_names, written

KINDS = ["email", "ip", "card", "phone"]
_LOCAL = "A-Za-z0-9._%+-"
# Equal to the plain patterns, but a search never starts twice in one run of characters.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDE_PATTERNS = {
    "email": r"(?i)(?<![a-z0-9._-])[a-z0-9._-]{1,64}+\x20?[\[(]at[\])]\x20?[a-z0-9-]{1,64}+(?:\x20?(?:\.|[\[(]dot[\])])\x20?[a-z0-9-]{1,64}+){1,5}",
    "phone": r"(?<![0-9+.(-])(?:\([0-9]{2,5}\)|0[0-9]{1,4})(?:[\x20/-][0-9]{2,5}){1,4}(?![0-9])",
}
_IP = rf"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{{1,2}})(?:\.|$)){{4}}$"
# Endings and prefixes that the gazetteer labeler knows: domains, card issuers, country codes.
KNOWN = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "ip": r"^(?!0)(?!127\.)(?!255\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^(?:\+(?:1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])|\(|0)",
}
# Words beside personal data, and beside numbers that only look like it, in English, German, French and Spanish.
NEAR = r"(?i)\b(?:e-?mail|mail|contact|kontakt|correo|tel|phone|call|mobile|fax|telefon|téléphone|teléfono|card|karte|carte|tarjeta|visa|ip|host|server)\b"
FAR = r"(?i)\b(?:version|release|isbn|issn|section|figure|table|page|seite|chapter|license|licence|rfc)\b"
ACCEPT = 0.9
BROADCAST_SPANS = 250_000  # about 10 MB
CONTEXT = 24
_LABELERS = ["strict", "known", "context"]
_FEATURES = ["form", "known", "context", "digits"]


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid(kind: Column, match: Column) -> Column:
    """Whether a match of a strict pattern has the parts its kind needs."""
    digits = _digits(match)
    return (F.when(kind == "email", True).when(kind == "ip", match.rlike(_IP))
            .when(kind == "card", F.length(digits).between(16, 19) & F.call_function("luhn_check", F.when(F.length(digits) <= 19, digits)))
            .when(kind == "phone", F.length(digits).between(8, 15)).otherwise(False))


def _matches(kind: str, wide: bool, pattern: str) -> Column:
    """All matches of one pattern with the length and the nearest characters of the text between them."""
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    between = F.transform(F.split("text", pattern, -1), lambda p: F.struct(
        F.length(p).alias("n"), F.right(p, F.lit(CONTEXT)).alias("tail"), F.left(p, F.lit(CONTEXT)).alias("head")))
    rows = F.arrays_zip(found.alias("match"), F.slice(between, 1, F.size(found)).alias("before"), F.slice(between, 2, F.size(found)).alias("after"))
    return F.when(F.col("text").rlike(pattern), F.struct(F.lit(kind).alias("kind"), F.lit(wide).alias("wide"), rows.alias("rows")))


def candidates(docs: DataFrame) -> DataFrame:
    """One row per match of any pattern: doc_id, text_hash, kind, wide, match, start, end, before, after.

    Positions count code points; the end is exclusive.  Strict matches that
    fail their kind's check are dropped, and so are wide ones that touch a
    strict one.
    """
    patterns = [_matches(k, False, p) for k, p in PATTERNS.items()] + [_matches(k, True, p) for k, p in WIDE_PATTERNS.items()]
    found = (_keyed(docs).select("doc_id", "text_hash", F.explode(F.array_compact(F.array(*patterns))).alias("m"))
             .select("doc_id", "text_hash", "m.kind", "m.wide", F.posexplode("m.rows").alias("place", "row"))
             .select("doc_id", "text_hash", "kind", "wide", "place", F.col("row.match").alias("match"),
                     F.col("row.before").alias("before"), F.col("row.after").alias("after"))
             .dropDuplicates(["doc_id", "text_hash", "kind", "wide", "place"]))
    in_order = Window.partitionBy("doc_id", "text_hash", "kind", "wide").orderBy("place")
    end = F.sum(F.col("before.n") + F.length("match")).over(in_order)
    placed = (found.withColumn("end", end).withColumn("start", F.col("end") - F.length("match"))
              .where(F.col("wide") | _valid(F.col("kind"), F.col("match"))))
    text = Window.partitionBy("doc_id", "text_hash").orderBy("start", "end")
    strict = ~F.col("wide")
    reached = F.max(F.when(strict, F.col("end"))).over(text.rowsBetween(Window.unboundedPreceding, -1))
    backwards = Window.partitionBy("doc_id", "text_hash").orderBy(F.desc("start"), F.desc("end"))
    following = F.min(F.when(strict, F.col("start"))).over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    touched = F.coalesce(reached > F.col("start"), F.lit(False)) | F.coalesce(following < F.col("end"), F.lit(False))
    return placed.withColumn("touched", touched).where(strict | ~F.col("touched")).select(
        "doc_id", "text_hash", "kind", "wide", "match", "start", "end",
        F.col("before.tail").alias("before"), F.col("after.head").alias("after"))


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def votes(found: DataFrame) -> DataFrame:
    """Add each labeler's vote (1 for personal data, -1 against, 0 abstaining) and the classifier's features."""
    kind, match, around = F.col("kind"), F.col("match"), F.concat_ws(" ", "before", "after")
    known = F.lit(False)
    for k, pattern in KNOWN.items():
        known = F.when(kind == k, match.rlike(pattern)).otherwise(known)
    return found.withColumns({
        "strict": F.when(~F.col("wide"), 1).when(F.length(_digits(match)).between(9, 13) | (kind == "email"), 0).otherwise(-1),
        "known": F.when(known, 1).otherwise(-1),
        "context": F.when(around.rlike(FAR), -1).when(around.rlike(NEAR), 1).otherwise(0),
        "form": F.concat(kind, F.when(match.rlike(r"[()\[\]]"), " bracket").otherwise(" plain")),
        "digits": F.least(F.length(_digits(match)), F.lit(20)),
    })


def reliabilities(patterns: list[dict], rounds: int = 50) -> tuple[list[float], dict[tuple, float]]:
    """Expectation-maximisation over counted vote patterns.

    Returns each pattern's probability of being personal data, and each
    labeler's probability of a vote given the truth, keyed by (labeler, vote,
    truth).
    """
    belief = [min(0.95, max(0.05, 0.5 + sum(p[v] for v in _LABELERS) / 6)) for p in patterns]
    rate: dict[tuple, float] = {}
    for _ in range(rounds):
        weight = {y: sum(p["count"] * (b if y else 1 - b) for p, b in zip(patterns, belief)) for y in (0, 1)}
        for labeler in _LABELERS:
            for vote in (-1, 0, 1):
                for y in (0, 1):
                    seen = sum(p["count"] * (b if y else 1 - b) for p, b in zip(patterns, belief) if p[labeler] == vote)
                    rate[labeler, vote, y] = (seen + (2 if vote == 2 * y - 1 else 1)) / (weight[y] + 4)
        total = sum(weight.values()) + 2
        for i, p in enumerate(patterns):
            odds = math.log((weight[1] + 1) / total) - math.log((weight[0] + 1) / total)
            odds += sum(math.log(rate[v, p[v], 1] / rate[v, p[v], 0]) for v in _LABELERS)
            belief[i] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief, rate


def span_classifier(patterns: list[dict], belief: list[float]) -> Column:
    """A naive Bayes classifier trained on probable labels, as a Column of its probability."""
    weight = {y: sum(p["count"] * (b if y else 1 - b) for p, b in zip(patterns, belief)) for y in (0, 1)}
    odds = F.lit(math.log((weight[1] + 1) / (weight[0] + 1)))
    for feature in _FEATURES:
        seen: dict = defaultdict(lambda: [1.0, 1.0])
        for p, b in zip(patterns, belief):
            seen[p[feature]][1] += p["count"] * b
            seen[p[feature]][0] += p["count"] * (1 - b)
        step = F.lit(0.0)
        for value, (no, yes) in seen.items():
            ratio = math.log(yes / (weight[1] + len(seen))) - math.log(no / (weight[0] + len(seen)))
            step = F.when(F.col(feature) == value, F.lit(ratio)).otherwise(step)
        odds = odds + step
    return 1 / (1 + F.exp(-odds))


def personal_spans(docs: DataFrame) -> DataFrame:
    """Spans of personal data: doc_id, text_hash, kind, wide (added by the classifier), start, end."""
    found = written(votes(candidates(docs)), "candidates")
    patterns = [r.asDict() for r in found.groupBy(*dict.fromkeys(_LABELERS + _FEATURES)).count().collect()]
    belief, _ = reliabilities(patterns)
    return found.where(~F.col("wide") | (span_classifier(patterns, belief) >= ACCEPT)).select(
        "doc_id", "text_hash", "kind", "wide", "start", "end")


def _with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Attach each document's spans as an array in order of kind and start."""
    order = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).alias("order")
    grouped = spans.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(
        F.array_sort(F.collect_list(F.struct(order, "start", "end", "kind", "wide"))).alias("spans"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    return docs.join(grouped, same, "left").drop("id", "hash").withColumn("spans", F.coalesce("spans", F.array()))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of each document.

    Returns one row per input row: doc_id, n_email, n_ip, n_card, n_phone
    (strict matches), base (strict spans) and spans (all spans), both as
    ``kind:start:end`` in order of kind and start.  A null text is empty.
    Repeated rows and null doc_ids are handled like others; other columns are
    ignored.
    """
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    strict = F.filter("spans", lambda s: ~s["wide"])
    count = lambda k: F.size(F.filter("spans", lambda s: ~s["wide"] & (s["kind"] == k))).cast("long").alias(f"n_{k}")
    return _with_spans(_keyed(docs).select("doc_id", "text_hash"), personal_spans(docs)).select(
        "doc_id", *[count(k) for k in KINDS], named(strict).alias("base"), named(F.col("spans")).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """The documents with each span of personal data replaced by its kind, as in ``[EMAIL]``.

    All other columns and rows stay as they are; a null text stays null.
    """
    spans = written(personal_spans(docs), "spans")
    text = Window.partitionBy("doc_id", "text_hash").orderBy("start", "end")
    reached = F.coalesce(F.max("end").over(text.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    apart = (spans.withColumn("reached", reached).where("end > reached")
             .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
             .agg(F.array_sort(F.collect_list(F.struct(F.greatest("start", "reached").alias("start"), "end", "kind", "reached"))).alias("_spans")))
    if spans.count() <= BROADCAST_SPANS:
        apart = F.broadcast(apart)
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))) == F.col("_hash"))
    joined = with_plain_names(docs, "doc_id", "text").join(apart, same, "left")
    body = F.array_join(F.transform("_spans", lambda s: F.concat(
        F.substring(F.col("text"), (s["reached"] + 1).cast("int"), (s["start"] - s["reached"]).cast("int")),
        F.lit("["), F.upper(s["kind"]), F.lit("]"))), "")
    rest = F.substring(F.col("text"), (F.element_at("_spans", -1)["end"] + 1).cast("int"), F.length("text"))
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.concat(body, rest))
    return joined.withColumn("text", text).drop("_id", "_hash", "_spans").toDF(*docs.columns)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, as counts, a checksum of the strict spans, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2("base", 256).alias("base_sha256"), "spans")
