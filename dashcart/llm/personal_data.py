"""Find personal data: pattern matches first, then identifiers that a bootstrapped context model adds.

The four base kinds (email, ip, card, phone) are regular expressions with a
validity rule. Their matches seed a graph of contexts and identifier-like
tokens (tokens with an at sign, four dotted numbers, or six digits and more). A
context is the word or two before a token together with a coarse class of the
token, so differently written numbers meet in one context. In each round a
context's confidence is the share of its distinct tokens believed to be of a
kind, and a token's belief is the confidence of its best context. Believed
tokens count as seeds of further contexts in the next round. Tokens that
follow a trusted context, yet match no base pattern, are reported as further
spans of that kind: a card number with a mistyped digit, or a phone number
without its country code.

All positions are code points, with an exclusive end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.session import reliable_checkpoint
from .columns import let

KINDS = ("email", "ip", "card", "phone")

# Possessive forms of the plain patterns: the same leftmost matches without backtracking over long runs.
PATTERNS = {
    "email": (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# From a token's first digit or at sign on; short groups of digits with single blanks between them are one token.
TOKEN = r"[0-9@]\S*+(?:(?<=[0-9)])(?<![0-9]{6})\x20(?=\(?[0-9]{2,5}(?![0-9]))\S++){0,7}+"
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_SPANS = "array<struct<start:int,end:int,hit:string,before:string>>"


def _located(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """Start, end, matched text and preceding characters of every match, in order."""
    def walk(hits: Column, gaps: Column) -> Column:
        begin = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("out"))

        def step(acc: Column, i: Column) -> Column:
            gap, hit = F.get(gaps, i), F.get(hits, i)
            start = acc["at"] + F.length(gap)
            before = F.substring(gap, -context_chars, context_chars) if context_chars else F.lit("")
            span = F.struct(start.alias("start"), (start + F.length(hit)).alias("end"), hit.alias("hit"), before.alias("before"))
            return F.struct((start + F.length(hit)).alias("at"), F.concat(acc["out"], F.array(span)).alias("out"))

        return F.aggregate(F.sequence(F.lit(0), F.size(hits) - 1), begin, step)["out"]

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda hits: F.when(F.size(hits) == 0, F.array().cast(_SPANS))
               .otherwise(let(F.split(text, pattern, -1), lambda gaps: walk(hits, gaps))))


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the check-digit rule of payment cards."""
    def add(total: Column, i: Column) -> Column:
        d = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = d * 2
        return total + F.when(i % 2 == 0, d).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, hit: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(hit, r"\."), lambda p: let(F.ltrim(p, F.lit("0")), lambda q: (F.length(q) < 3)
                                                         | ((F.length(q) == 3) & (q <= "255"))))
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "card":
        return let(digits, lambda d: F.when(F.length(d).between(16, 19), _luhn(d)).otherwise(F.lit(False)))
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """Valid matches of the base patterns as structs of kind number, start and end; kinds in their listed order."""
    def of(number: int, kind: str) -> Column:
        found = F.when(text.contains(NEEDS[kind]), _located(text, PATTERNS[kind])).otherwise(F.array().cast(_SPANS))
        return F.transform(F.filter(found, lambda s: _valid(kind, s["hit"])),
                           lambda s: F.struct(F.lit(number).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return F.concat(*[of(number, kind) for number, kind in enumerate(KINDS)])


def _token_class(token: Column) -> Column:
    """Coarse class of a token: with an at sign, dotted like an address, or a number as long as a phone's or a card's; else null."""
    digits = F.length(F.regexp_replace(token, "[^0-9]++", ""))
    return (F.when(token.contains("@"), "@").when(token.rlike(r"^[^0-9]*+[0-9]++(?:\.[0-9]++){3}"), ".")
            .when(digits.between(6, 13), "9").when(digits.between(14, 24), "99"))


def _occurrences(docs: DataFrame, context_chars: int) -> DataFrame:
    """One row per identifier-like token: where it is, its contexts, and the base kind that covers it, if any."""
    tokens = docs.select("_id", "_hash", "_base", F.explode_outer(_located(F.col("_text"), TOKEN, context_chars)).alias("t")) \
        .where(F.col("t").isNotNull())
    head = F.regexp_extract("t.before", r"(?<!\S)\S*+$", 0)
    whole = F.regexp_replace(F.concat("_head", "t.hit"), r"(?<=[^.,;:!?)\]}'\"])[.,;:!?)\]}'\"]++$", "")
    tokens = (tokens.withColumn("_head", head).withColumn("token", whole).withColumn("_class", _token_class(F.col("token")))
              .where(F.col("_class").isNotNull())
              .withColumn("start", F.col("t.start") - F.length("_head"))
              .withColumn("end", F.col("start") + F.length("token")))
    before = F.lower(F.regexp_replace(F.regexp_replace(F.regexp_replace("t.before", r"(?<!\S)\S++$", ""), "[0-9]", "9"), r"\s+", " "))
    near = F.filter(F.split(before, " "), lambda w: w != "")
    cover = F.filter("_base", lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start")))
    last = F.element_at(F.concat(F.array(F.lit("^")), F.col("_near")), -1)
    pair = F.array_join(F.slice(F.concat(F.array(F.lit("^"), F.lit("^")), F.col("_near")), -2, 2), " ")
    return (tokens.select("_id", "_hash", "start", "end", "token", F.get(cover, F.lit(0))["kind"].alias("kind"),
                          near.alias("_near"), "_class")
            .withColumn("contexts", F.array(F.concat_ws("\t", last, "_class"), F.concat_ws("\t", pair, "_class")))
            .drop("_near", "_class"))


def discovered_spans(docs: DataFrame, rounds: int = 3, min_seeds: int = 3, min_confidence: float = 0.8,
                     context_chars: int = 60) -> DataFrame:
    """Further spans per document (``_id``, ``_hash``, ``_more``), from contexts that almost always precede one kind."""
    seen = reliable_checkpoint(_occurrences(docs, context_chars))
    edges = seen.select(F.explode("contexts").alias("context"), "token", "kind") \
        .groupBy("context", "token").agg(F.max("kind").alias("kind"))
    # A context with fewer tokens than it needs seeds stays unusable in every round.
    sizes = edges.groupBy("context").agg(F.count(F.lit(1)).alias("_tokens")).where(F.col("_tokens") >= min_seeds)
    edges = reliable_checkpoint(edges.join(sizes, "context"))
    seeds = seen.where(F.col("kind").isNotNull()).select("token", F.col("kind").alias("as_kind")).distinct() \
        .withColumn("belief", F.lit(1.0))
    beliefs = seeds
    for _ in range(rounds):
        trusted = reliable_checkpoint(
            edges.join(beliefs, "token").groupBy("context", "as_kind")
            .agg((F.sum("belief") / F.max("_tokens")).alias("confidence"), F.count(F.lit(1)).alias("_seeds"))
            .where((F.col("_seeds") >= min_seeds) & (F.col("confidence") >= min_confidence)).drop("_seeds"))
        learned = (edges.where(F.col("kind").isNull()).join(trusted, "context").groupBy("token", "as_kind")
                   .agg(F.max("confidence").alias("belief")))
        beliefs = seeds.unionByName(learned).groupBy("token", "as_kind").agg(F.max("belief").alias("belief"))
    placed = seen.where(F.col("kind").isNull()).withColumn("context", F.explode("contexts")).drop("kind", "contexts") \
        .join(trusted, "context")
    one = placed.groupBy("_id", "_hash", "start", "end").agg(F.min("as_kind").alias("kind"))
    return one.groupBy("_id", "_hash").agg(F.collect_list(F.struct("kind", "start", "end")).alias("_more"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text: str = "text", broadcast_rows: int = 100_000,
                       **bootstrap) -> DataFrame:
    """Append ``pii_base`` and ``pii_spans``: arrays of (kind number in ``KINDS``, start, end), by kind, then start.

    ``pii_base`` has the base matches; ``pii_spans`` has these and the ones the
    context model adds. Null and empty texts have empty arrays; other columns
    stay as they are, and columns with these two names are replaced. Repeated
    rows get the same spans. The added spans are joined by broadcast up to
    ``broadcast_rows`` documents and by a shuffle beyond.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.drop("pii_base", "pii_spans")
    thin = rows.select(F.col(id_col).alias("_id"), F.xxhash64(whole).alias("_hash"), whole.alias("_text"),
                       base_spans(whole).alias("_base"))
    more = reliable_checkpoint(discovered_spans(thin, **bootstrap))
    small = more.limit(broadcast_rows + 1).count() <= broadcast_rows
    # The documents may have columns of any name, so those of the join are told apart by a prefix.
    added = more.select(*[F.col(c).alias(f"__pii{c}") for c in more.columns])
    keyed = rows.withColumns({"__pii_key": F.xxhash64(whole), "pii_base": base_spans(whole)})
    joined = keyed.join(F.broadcast(added) if small else added,
                        F.col(id_col).eqNullSafe(F.col("__pii_id")) & (F.col("__pii_key") == F.col("__pii_hash")), "left")
    every = F.sort_array(F.concat("pii_base", F.coalesce("__pii_more", F.array().cast("array<struct<kind:int,start:int,end:int>>"))))
    return joined.withColumn("pii_spans", every).drop("__pii_key", *added.columns)


def count_kind(spans: Column, number: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == number)).cast("long")


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """Replace every found span in ``text`` with its kind in square brackets; overlapping spans become one mark.

    Texts without personal data, and null texts, stay as they are.
    """
    found = find_personal_data(docs, text=text, **options)
    by_place = F.sort_array(F.transform("pii_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                       s["kind"].alias("kind"))))
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def write(acc: Column, s: Column) -> Column:
        fresh = s["start"] >= acc["at"]
        upto = F.substr(F.col(text), acc["at"] + 1, s["start"] - acc["at"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(acc["out"], upto, F.get(names, s["kind"]))).otherwise(acc["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate(by_place, start, write, lambda a: F.concat(
        a["out"], F.substr(F.col(text), a["at"] + 1, F.length(F.col(text)))))
    return found.withColumn(text, F.when(F.size("pii_spans") > 0, done).otherwise(F.col(text))).drop("pii_base", "pii_spans")
