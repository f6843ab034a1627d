"""Personal data in texts: fixed patterns, and identifiers discovered by context.

Addresses, phone and card numbers are found by patterns with checks.  They are also
seeds: the word before an identifier is its cue.  Cues and identifiers form a graph,
scored in turns: a cue is as reliable as identifiers follow it rather than other kinds
or ordinary words, and an identifier as likely as its best cue.  Tokens of which nothing
is known yet count neither for nor against a cue.  Tokens that look like an identifier but match
no fixed pattern are reported when reliable cues announce them.  Everything runs as
DataFrame functions; the graph is joined and aggregated by cue and by value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .spans import computed_once, in_blocks, match_spans
from .text import documents_of, prepare

_LOCAL = "[A-Za-z0-9._%+-]"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# The patterns start only where a run of their characters starts, or behind the
# last match, and never give back what they took: one look at each character.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
# What may be an identifier of an unknown form: groups of digits, or one token.
_GROUPS = r"(?=(?:[^0-9]{0,3}[0-9]){7})\(?[0-9]{2,8}\)?(?:[ ./-]{1,2}[0-9]{2,8}){1,4}"
_TOKEN = r"[A-Za-z]{0,4}[-/]?[0-9][0-9A-Za-z/-]{4,30}[0-9]"
CANDIDATE = rf"(?<![^\s:=#(])(?:{_GROUPS}|{_TOKEN})(?![^\s.,;:)!?])"
LEAST_SEEDS = 5
RELIABLE = 0.8
ROUNDS = 3
BROADCAST_ROWS = 10_000


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the check digit of a number is right."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda digit: digit.cast("int"))
    doubled = F.transform(
        digits, lambda d, k: F.when(k % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


CHECKS = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
    "card": _luhn,
    "phone": lambda value: F.char_length(_digits(value)).between(10, 15),
}


def base_spans(text: Column) -> Column:
    """Checked matches of all kinds, sorted: ``start``, ``kind`` (its number), ``end``, ``value`` and ``before``."""

    def of(number: int, kind: str) -> Column:
        found = F.filter(match_spans(text, PATTERNS[kind]), lambda span: CHECKS[kind](span["value"]))
        return F.transform(
            found, lambda s: F.struct(s["start"], F.lit(number).alias("kind"), s["end"], s["value"], s["before"])
        )

    return F.array_sort(F.concat(*[of(number, kind) for number, kind in enumerate(KINDS)]))


def _cue(before: Column) -> Column:
    """The last word in front of an identifier, in lower case."""
    return F.lower(F.regexp_extract(before, r"(?:^|\s)(\S+)\s*$", 1))


def _key(doc_id: Column, text: Column) -> Column:
    """A row's identity; equal rows share their findings."""
    return F.xxhash64(doc_id, text)


def _with_base(docs: DataFrame) -> DataFrame:
    rows = documents_of(docs).withColumn("text", F.coalesce("text", F.lit("")))
    rows = rows.withColumn("spans", base_spans(F.col("text")))
    others = F.filter(
        match_spans(F.col("text"), CANDIDATE),
        lambda own: ~F.exists("spans", lambda span: (span["start"] < own["end"]) & (own["start"] < span["end"])),
    )
    rows = rows.withColumn("others", others)

    def seen(span: Column, kind: Column) -> Column:
        return F.struct(
            span["start"], span["end"], span["value"], kind.alias("kind"), _cue(span["before"]).alias("cue"),
            span["before"].rlike(r"\s$").cast("int").alias("apart"),
        )

    mentions = F.concat(
        F.transform("spans", lambda span: seen(span, span["kind"])),
        F.transform("others", lambda span: seen(span, F.lit(None).cast("int"))),
    )
    return rows.select("doc_id", _key(F.col("doc_id"), F.col("text")).alias("key"), "spans", mentions.alias("mentions"))


def discover(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Identifiers without a known form that reliable cues announce (``key``, ``start``, ``kind``, ``end``)."""
    mentions = found.select("key", F.explode("mentions").alias("m")).select("key", "m.*").where("cue <> ''").checkpoint()
    # One edge per cue and value, with the seed's kind if it is one.
    edges = mentions.groupBy("cue", "value").agg(
        F.max("kind").alias("seed"), F.count("*").alias("times"), F.sum("apart").alias("apart")
    ).checkpoint()
    seeds = edges.where("seed IS NOT NULL").select("cue", F.col("seed").alias("kind"))
    support = seeds.groupBy("cue", "kind").count().where(F.col("count") >= LEAST_SEEDS).drop("count")
    words = docs.select(F.explode(F.split(F.lower(F.col("text").cast("string")), r"\s+")).alias("cue"))
    announced = edges.groupBy("cue").agg(F.sum("apart").alias("announced"))
    ordinary = words.groupBy("cue").count().join(announced, "cue").select(
        "cue", F.greatest(F.col("count") - F.col("announced"), F.lit(0)).alias("ordinary")
    )
    graph = support.join(ordinary, "cue", "left").join(edges, "cue").checkpoint()
    scored = graph.withColumn("likelihood", F.lit(0.0))
    for turn in range(ROUNDS):
        if turn:
            likely = graph.join(reliable, ["cue", "kind"]).groupBy("value", "kind")
            scored = graph.join(likely.agg(F.max("reliability").alias("likelihood")), ["value", "kind"], "left")
        unknown = F.coalesce("likelihood", F.lit(0.0))
        weight = F.when(F.col("seed") == F.col("kind"), 1.0).when(F.col("seed").isNotNull(), 0.0).otherwise(unknown)
        told = F.when(F.col("seed").isNotNull(), 1.0).otherwise(unknown)
        against = F.coalesce(F.first("ordinary"), F.lit(0))
        reliability = F.sum(weight * F.col("times")) / (F.sum(told * F.col("times")) + against)
        cues = scored.groupBy("cue", "kind").agg(reliability.alias("reliability"))
        reliable = cues.where(F.col("reliability") >= RELIABLE)
    unseen = mentions.where("kind IS NULL").drop("kind").join(reliable, "cue")
    return unseen.groupBy("key", "start", "end").agg(F.max_by("kind", "reliability").alias("kind"))


def _written(spans: Column, name: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", name[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def find(docs: DataFrame) -> DataFrame:
    """Personal data of every row of ``docs``: counts of the fixed kinds and all spans.

    Spans read ``kind:start:end``, comma-joined in order of start; discovered
    identifiers carry the kind of their cue with ``_cued`` behind it.  A null text
    counts as empty.
    """
    prepare(docs.sparkSession)
    found = _with_base(docs).checkpoint()
    number = F.col("kind") + len(KINDS)
    extra = discover(found, docs).groupBy("key").agg(
        F.collect_list(F.struct("start", number.alias("kind"), "end")).alias("extra")
    )

    def count(number: int) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == number)).cast("long")

    names = F.array(*[F.lit(kind) for kind in KINDS], *[F.lit(f"{kind}_cued") for kind in KINDS])
    plain = F.transform("spans", lambda s: F.struct(s["start"], s["kind"], s["end"]))
    every = F.array_sort(F.concat(plain, F.coalesce("extra", F.array().cast("array<struct<start:int,kind:int,end:int>>"))))
    return found.join(extra, "key", "left").select(
        "doc_id",
        *[count(number).alias(f"n_{kind}") for number, kind in enumerate(KINDS)],
        F.sha2(_written(F.col("spans"), names), 256).alias("base_sha256"),
        _written(every, names).alias("spans"),
    )


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with every piece of personal data replaced by its kind, such as ``[email]``.

    Null texts stay null; all other columns and all rows stay as they are.
    """
    prepare(docs.sparkSession)
    extra = discover(_with_base(docs).select("key", "mentions").checkpoint(), docs)
    extra = extra.groupBy("key").agg(F.collect_list(F.struct("start", "kind", "end")).alias("extra")).checkpoint()
    if extra.count() <= BROADCAST_ROWS:
        extra = F.broadcast(extra)
    # The row travels as one column, so that its names cannot clash with those used here.
    text = F.col("text").cast("string")
    key = _key(F.col("doc_id").cast("long"), F.coalesce(text, F.lit("")))
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), key.alias("key"))
    plain = F.transform(base_spans(F.col("text")), lambda s: F.struct(s["start"], s["kind"], s["end"]))
    found = F.array_sort(F.concat(plain, F.coalesce("extra", F.array().cast("array<struct<start:int,kind:int,end:int>>"))))
    rows = rows.join(extra, "key", "left").withColumn("found", found)
    masked = F.when(F.size("found") > 0, _masked(F.col("text"), F.col("found"))).otherwise(F.col("text"))
    return rows.select(*[(masked if name == "text" else F.col("row")[name]).alias(name) for name in docs.columns])


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with the kind of each span in its place; of overlapping spans the first counts.

    Spans are taken in blocks, each with its own stretch of the text, so that neither
    the text nor what is written of it is gone through again for every span.
    """
    names = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def mask_block(so_far: Column, block: Column) -> Column:
        begin = so_far["last"]["at"]
        end = F.greatest(begin, F.array_max(F.transform(block, lambda span: span["end"])))

        def written(stretch: Column) -> Column:
            def replace(done: Column, span: Column) -> Column:
                before = F.substring(stretch, done["at"] - begin + 1, span["start"] - done["at"])
                ended = F.struct(span["end"].alias("at"), F.concat(done["text"], before, names[span["kind"]]).alias("text"))
                overlapping = F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["text"].alias("text"))
                return F.when(span["start"] >= done["at"], ended).otherwise(overlapping)

            return F.aggregate(block, F.struct(begin.alias("at"), F.lit("").alias("text")), replace)

        return F.struct(
            computed_once(F.substring(text, begin + 1, end - begin), written).alias("last"),
            F.concat(so_far["parts"], F.array(so_far["last"]["text"])).alias("parts"),
        )

    rest = F.lit(2**31 - 1)
    nothing = F.struct(start.alias("last"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(
        in_blocks(spans),
        nothing,
        mask_block,
        lambda done: F.concat(
            F.array_join(done["parts"], ""), done["last"]["text"], F.substring(text, done["last"]["at"] + 1, rest)
        ),
    )
