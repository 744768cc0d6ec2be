"""Personal data in texts: identifiers by pattern, and terms that give them away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by pattern.  How
strongly a term reveals one of these protected values is then estimated from the corpus:
normalised pointwise mutual information between documents that hold the term and documents
that hold the value.  Terms above the disclosure threshold become spans too,
wherever they stand.  Everything is made of Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.stored import stored

SPAN = "start int, end int, value string"
KINDS = ("email", "ip", "card", "phone")
TERM = "term"

LOCAL = "A-Za-z0-9._%+-"
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# Possessive repeats and tests of what stands before keep the search linear in long texts;
# \G lets a match begin where the last one ended.
PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDED = {"email": "@", "ip": ".", "phone": "+"}  # texts without it have no match

CONTEXT = 60  # characters on either side of a protected value that make up its surroundings
MIN_CONTEXTS = 3  # different surroundings of a value in whose documents a term must stand
DISCLOSURE = 0.8  # normalised mutual information, 1 for a term that never stands elsewhere
LETTER = r"[\p{L}\p{N}_]"
WORD = LETTER + "{2,}"
SLOTS = 1 << 20  # hashes that tell most other words from the terms looked for


def spans_of(text: Column, pattern: Column) -> Column:
    """All matches of ``pattern``, leftmost first, with code point offsets, end exclusive."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("end"), F.lit(None).cast(f"array<struct<{SPAN}>>").alias("all"))
    start = start.withField("all", F.coalesce(start["all"], F.array().cast(f"array<struct<{SPAN}>>")))

    def place(done: Column, pair: Column) -> Column:
        begin = done["end"] + F.length(pair["between"])
        end = begin + F.length(pair["found"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["found"].alias("value"))
        return F.struct(end.alias("end"), F.array_append(done["all"], span).alias("all"))

    pairs = F.arrays_zip(
        found.alias("found"), F.slice(between, 1, F.greatest(F.size(found), F.lit(0))).alias("between")
    )
    placed = F.aggregate(pairs, start, place, lambda done: done["all"])
    return F.when(F.size(found) > 0, placed).otherwise(F.array().cast(f"array<struct<{SPAN}>>"))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check: every second one from the right counts double."""
    turned = F.reverse(digits(value))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(turned, i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) % 10 == 0


def identifiers(text: Column, kind: str) -> Column:
    """Spans of one kind of identifier; matches that fail its check are dropped."""
    checks = {
        "email": lambda span: F.lit(True),
        "ip": lambda span: span["value"].rlike(rf"\A{OCTET}(?:\.{OCTET}){{3}}\z"),
        "card": lambda span: passes_luhn(span["value"]),
        "phone": lambda span: F.length(digits(span["value"])).between(9, 15),
    }
    spans = F.filter(spans_of(text, F.lit(PATTERNS[kind])), checks[kind])
    if kind not in NEEDED:
        return spans
    none = F.array().cast(f"array<struct<{SPAN}>>")
    return F.when(F.contains(text, F.lit(NEEDED[kind])), spans).otherwise(none)


def discloses(n: int) -> Column:
    """Whether ``with_term`` documents tell enough of ``with_value`` ones, of ``n`` in all."""
    information = F.log2(
        F.col("together") * F.lit(float(n)) / (F.col("with_term") * F.col("with_value"))
    )
    return information >= DISCLOSURE * -F.log2(F.col("together") / F.lit(n + 1.0))


def likely_terms(docs: DataFrame, terms: DataFrame, *kept: str) -> DataFrame:
    """``kept`` columns and ``term`` for each different word of a text that may be among ``terms``.

    Words are told apart by one of SLOTS hashes, so a few others stay.  However many terms there
    are, the hashes fit into every task: only words that pass need to meet the terms themselves.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0))
    slot = F.pmod(F.xxhash64("term"), F.lit(SLOTS)).alias("slot")
    return (
        docs.select(*kept, F.explode(words).alias("term"))
        .select("*", slot)
        .join(F.broadcast(terms.select(slot).distinct()), "slot", "left_semi")
        .drop("slot")
    )


def revealing_terms(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Terms (``term``, in lower case) that disclose a protected value.

    ``found`` has ``id``, ``text`` and a span array for each kind.  Whole documents are counted, and
    a term counts for a value only if it shares documents with it in MIN_CONTEXTS different
    surroundings of the value, so exact and near copies of one document make no term revealing.
    """
    near = stored(
        found.select("id", "text", F.explode(F.flatten(F.array(*KINDS))).alias("span"))
        .select(
            "id",
            F.col("span.value").alias("value"),
            F.expr(
                f"""xxhash64(
                    substring(text, greatest(span.start - {CONTEXT}, 0) + 1, least(span.start, {CONTEXT})),
                    substring(text, span.end + 1, {CONTEXT}))"""
            ).alias("context"),
        )
        .distinct(),
        "pii-values",
    )
    n = docs.count()
    varied = (
        near.groupBy("value")
        .agg(F.count_distinct("id").alias("with_value"), F.count_distinct("context").alias("contexts"))
        .where(F.col("contexts") >= MIN_CONTEXTS)
        .drop("contexts")
    )
    around = F.col("text")
    for pattern in PATTERNS.values():  # parts of the values themselves are no terms
        around = F.regexp_replace(around, pattern, " ")
    terms = F.array_distinct(F.regexp_extract_all(F.lower(around), F.lit(WORD), 0))
    beside = (
        found.select("id", "text")
        .join(near.join(varied, "value"), "id")
        .select("id", "value", "context", "with_value", F.explode(terms).alias("term"))
    )
    # A term stands in at least the documents in which it is beside some value.  Common words
    # fail the test on that count alone, before they are looked for in all documents.
    somewhere = beside.groupBy("term").agg(F.count_distinct("id").alias("with_term"))
    candidates = stored(
        beside.groupBy("value", "with_value", "term")
        .agg(F.count_distinct("context").alias("contexts"), F.count_distinct("id").alias("together"))
        .where(F.col("contexts") >= MIN_CONTEXTS)
        .join(somewhere, "term")
        .where(discloses(n))
        .drop("with_term"),
        "pii-candidates",
    )
    with_term = likely_terms(docs, candidates).groupBy("term").agg(F.count("*").alias("with_term"))
    revealing = candidates.join(with_term, "term").where(discloses(n)).select("term").distinct()
    return stored(revealing, "pii-terms")


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """An array of (start, end, value) spans for each kind and ``term`` beside ``keep`` columns.

    ``id_col`` and ``text_col`` are kept unless other columns are named; kept columns may not be
    named like a kind of span.

    Offsets count code points and ends are exclusive.  Null texts count as empty and have no
    spans.  One row per input row, as long as ids are not null and not repeated; rows that
    repeat an id share the terms found in any of them.
    """
    row = F.struct(*(keep or [id_col, text_col])).alias("row")
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), row
    )
    spans = texts.select("*", *(identifiers(F.col("text"), kind).alias(kind) for kind in KINDS))
    some = F.size(F.flatten(F.array(*KINDS))) > 0
    terms = revealing_terms(spans.where(some), texts)

    hits = stored(
        likely_terms(texts, terms, "id")
        .join(terms, "term")
        .groupBy("id")
        .agg(F.sort_array(F.collect_set("term")).alias("terms")),
        "pii-hits",
    )
    # Terms hold letters and digits only, so they can stand in a pattern as they are.
    any_term = F.concat(
        F.lit(f"(?iu)(?<!{LETTER})(?:"), F.array_join("terms", "|"), F.lit(f")(?!{LETTER})")
    )
    none = F.array().cast(f"array<struct<{SPAN}>>")
    return spans.join(hits, "id", "left").select(
        "row.*",
        *KINDS,
        F.when(F.col("terms").isNull(), none).otherwise(spans_of(F.col("text"), any_term)).alias(TERM),
    )


def listing(kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of all spans of these kinds, in order, joined by commas."""

    def written(kind: str) -> Column:
        return F.transform(
            kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string"))
        )

    return F.array_join(F.concat(*map(written, kinds)), ",")


def redacted(text: Column) -> Column:
    """``text`` with each span of a found document replaced by its kind, as in ``[EMAIL]``."""

    def tagged(kind: str) -> Column:
        tag = F.lit(f"[{kind.upper()}]").alias("tag")
        return F.transform(kind, lambda s: F.struct(s["start"], s["end"], tag))

    def write(done: Column, span: Column) -> Column:
        kept = F.substring(text, done["end"] + 1, F.greatest(span["start"] - done["end"], F.lit(0)))
        tag = F.when(span["end"] > done["end"], span["tag"]).otherwise("")
        return F.struct(
            F.greatest(done["end"], span["end"]).alias("end"),
            F.concat(done["text"], kept, tag).alias("text"),
        )

    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))
    return F.aggregate(
        F.array_sort(F.concat(*map(tagged, (*KINDS, TERM)))),
        start,
        write,
        lambda done: F.concat(done["text"], F.substring(text, done["end"] + 1, F.length(text))),
    )
