"""Find and mask personal data with DataFrame functions alone.

Four kinds have a fixed form: mail addresses, IP addresses, payment cards and
phone numbers. These are also the seeds from which others are found. A lexical
pattern is the word before a seed or another identifier together with the kinds of
characters in it. Values found by one pattern are seeds for the next.
Patterns and the values seen in them form a graph: a pattern is as credible as
its values are on average, a value as the best pattern it was seen in. Values
of credible patterns are personal data too, though no fixed form fits them. A
number that has a fixed form but fails its check, such as a card's check digit,
counts against the patterns it is seen in and is never found by them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.llm.workers import prepare

KINDS = ("email", "ip", "card", "phone", "context")
_LOCAL = "A-Za-z0-9._%+-"
#: Each finds what the plain form finds, but tries only places where a match can begin, so that long runs take linear time.
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
IDENTIFIER = r"(?<![A-Za-z0-9@._%+-])(?=[A-Za-z@._%+-]{0,63}[0-9])[A-Za-z0-9][A-Za-z0-9@._%+-]{5,63}"
BYTE_PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: A pattern counts if it was seen with this many different seeds, and if it is at least this credible.
MIN_SEEDS = 3
MIN_CREDIBLE = 0.8
ROUNDS = 3
CONTEXT = "value:bigint,pattern:string"
#: Characters of a long text that are read at once. The work on a piece grows with the square of its matches.
PIECE_CHARS = 8_000
#: No match goes on from white space to a letter. Without a plus sign there is no phone number, so none goes on
#: from one dotted number to the next either.
_CUT = r"\s(?=[A-Za-z])"
_PIECE = rf"(?s).{{{PIECE_CHARS}}}.*?(?:{_CUT}|\z)|.+"
_PIECE_NO_PHONE = rf"(?s).{{{PIECE_CHARS}}}.*?(?:{_CUT}|\.[0-9]{{1,3}}\s(?=[0-9]{{1,3}}\.)|\z)|.+"


def located(text: Column, pattern: str) -> Column:
    """Matches of a pattern in turn: their text, start and end in code points, and the text before each."""
    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"), F.split(text, pattern, -1).alias("gaps"))
    lengths = F.transform(F.array(parts), lambda p: F.struct(
        p.hits.alias("hits"), p.gaps.alias("gaps"),
        F.transform(p.hits, F.length).alias("h"), F.transform(p.gaps, F.length).alias("g")))

    def total(numbers: Column, count: Column) -> Column:
        return F.aggregate(F.slice(numbers, 1, count), F.lit(0), lambda a, x: a + x)

    return F.flatten(F.transform(lengths, lambda p: F.transform(p.hits, lambda hit, i: F.struct(
        hit.alias("value"), (total(p.g, i + 1) + total(p.h, i)).alias("start"),
        (total(p.g, i + 1) + total(p.h, i + 1)).alias("end"), F.get(p.gaps, i).alias("before")))))


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE_PART}(?:\.{BYTE_PART}){{3}}$")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "card":
        figures = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
        return F.aggregate(figures, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0
    return F.lit(True)


def _context(match: Column) -> tuple[Column, Column]:
    """The value of a match as a hash, and its pattern."""
    word = F.lower(F.regexp_extract(F.right(match.before, F.lit(40)), r"(\S+)\s+\S{0,2}$", 1))
    return F.xxhash64(match.value).alias("value"), F.concat_ws(
        " ", word, F.when(match.value.contains("@"), "@"), F.when(match.value.rlike("[A-Za-z]"), "letters")).alias("pattern")


def pieces(text: Column) -> Column:
    """A text in pieces that no match goes across: text, and start and end in code points."""
    found = F.regexp_extract_all(text, F.when(text.contains("+"), F.lit(_PIECE)).otherwise(F.lit(_PIECE_NO_PHONE)), F.lit(0))
    sizes = F.transform(F.array(found), lambda parts: F.struct(parts.alias("parts"), F.transform(parts, F.length).alias("sizes")))
    return F.flatten(F.transform(sizes, lambda p: F.transform(p.parts, lambda part, i: F.struct(
        part.alias("text"), F.aggregate(F.slice(p.sizes, 1, i), F.lit(0), lambda a, x: a + x).alias("start"),
        F.aggregate(F.slice(p.sizes, 1, i + 1), F.lit(0), lambda a, x: a + x).alias("end")))))


def _is_long() -> Column:
    return F.length("text") > PIECE_CHARS


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in whole texts.

    docs has doc_id and text; other columns are ignored. Returns doc_id,
    row_key (a hash of doc_id and text, which equal rows share), base (spans of
    the fixed forms) and spans (these and the ones found by context), one row
    for each input row. A span is start and end in code points, end exclusive,
    and kind, an index into KINDS; spans are in order of start, then kind.
    Spans of different kinds may overlap. A null text counts as empty. A long
    text is read in pieces; a word before a piece is no context for its first span.
    """
    prepare(docs.sparkSession)
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    short = keyed.where(~_is_long()).select("doc_id", "row_key", F.lit(0).alias("at"), "text", F.lit(False).alias("part"))
    long = (keyed.where(_is_long()).dropDuplicates(["row_key"]).select("doc_id", "row_key", F.explode(pieces(F.col("text"))).alias("p"))
            .select("doc_id", "row_key", F.col("p.start").alias("at"), "p.text", F.lit(True).alias("part")))
    read = _read(short.union(long.repartition("row_key", "at"))).checkpoint()
    joined_up = (read.where("part").groupBy("row_key").agg(F.array_sort(F.flatten(F.collect_list("base"))).alias("base")))
    whole = read.where("not part").select("doc_id", "row_key", "base").unionByName(
        keyed.where(_is_long()).select("doc_id", "row_key").join(joined_up, "row_key"))
    span = "array<struct<start:int,kind:int,end:int>>"
    return (whole.join(_by_context(read), "row_key", "left")
            .withColumn("spans", F.array_sort(F.concat("base", F.coalesce("more", F.array().cast(span))))).drop("more"))


def _read(texts: DataFrame) -> DataFrame:
    """Matches of each text or piece, which begins at `at`: base, seeds (the same with their context) and others."""
    text, at = F.col("text"), F.col("at")
    hint = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike(r"[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]"),
            "phone": text.rlike(r"\+[0-9]")}
    seeds = [F.when(hint[kind], F.transform(
        F.filter(located(text, PATTERNS[kind]), lambda m: _valid(kind, m.value)),
        lambda m: F.struct((m.start + at).alias("start"), F.lit(n).alias("kind"), (m.end + at).alias("end"), *_context(m)))).otherwise(
            F.array().cast(f"array<struct<start:int,kind:int,end:int,{CONTEXT}>>"))
        for n, kind in enumerate(KINDS[:4])]
    others = F.when(text.rlike("[0-9]"), F.transform(located(text, IDENTIFIER), lambda m: F.struct(
        (m.start + at).alias("start"), (m.end + at).alias("end"), *_context(m),
        m.value.rlike(f"^(?:[0-9]{{12,19}}|{PATTERNS['ip']})$").alias("failed"))))
    return (texts.select("doc_id", "row_key", "at", "part", F.array_sort(F.concat(*seeds)).alias("seeds"), others.alias("others"))
            .withColumn("base", F.transform("seeds", lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end"))))
            .withColumn("others", F.filter("others", lambda s: ~F.exists("base", lambda b: (b.start < s.end) & (b.end > s.start)))))


def _by_context(read: DataFrame) -> DataFrame:
    """row_key and more: spans of values that credible patterns point to."""
    rows = read.dropDuplicates(["row_key", "at"])
    seeds = rows.select(F.explode("seeds").alias("s")).select("s.pattern", "s.value", F.lit(1).alias("seed"), F.lit(False).alias("failed"))
    others = rows.where("size(others) > 0").select("row_key", F.explode("others").alias("s")).select("row_key", "s.*")
    edges = (seeds.union(others.select("pattern", "value", F.lit(0), "failed")).groupBy("pattern", "value")
             .agg(F.max("seed").alias("seed"), F.max("failed").alias("failed")).checkpoint())
    values = edges.groupBy("value").agg(F.max("seed").cast("double").alias("score"))
    for _ in range(ROUNDS):
        patterns = (edges.join(values, "value").groupBy("pattern")
                    .agg(F.avg("score").alias("credible"), F.count_if(F.col("score") >= MIN_CREDIBLE).alias("seeds")).where(F.col("seeds") >= MIN_SEEDS))
        values = (edges.join(patterns, "pattern", "left").groupBy("value")
                  .agg(F.when(F.max("failed"), 0.0).otherwise(F.greatest(F.max("seed"), F.coalesce(F.max("credible"), F.lit(0.0)))).alias("score"))
                  ).checkpoint()
    credible = patterns.where(F.col("credible") >= MIN_CREDIBLE).select("pattern")
    return (others.where("not failed").join(credible, "pattern", "left_semi").groupBy("row_key")
            .agg(F.collect_list(F.struct("start", F.lit(4).alias("kind"), "end")).alias("more")))


def _longer(span: Column, other: Column) -> Column:
    return F.struct(span.start.alias("start"), span.kind.alias("kind"), F.greatest(span.end, other.end).alias("end"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each span in text by its kind in angle brackets, as in <email>.

    Other columns are kept as they are. Overlapping spans are
    masked as one, under the kind of the first. A null text stays null.
    """
    spans = find_personal_data(docs).where("size(spans) > 0").select("row_key", "spans").dropDuplicates(["row_key"])
    keyed = docs.withColumn("row key", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))
    found = keyed.join(spans.select(F.col("row_key").alias("row key"), "spans"), "row key", "left")
    whole = F.array(F.struct(F.col("text").alias("text"), F.lit(0).alias("start"), F.length("text").alias("end")))
    parts = F.transform(F.when(_is_long(), pieces(F.col("text"))).otherwise(whole), lambda p: _masked(
        p.text, F.transform(F.filter("spans", lambda s: (s.start >= p.start) & (s.start < p.end)), lambda s: F.struct(
            (s.start - p.start).alias("start"), s.kind.alias("kind"), (s.end - p.start).alias("end")))))
    return found.withColumn("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.array_join(parts, ""))).select(*docs.columns)


def _masked(text: Column, spans: Column) -> Column:
    """A text with its spans, in order of start, replaced by their kinds."""
    apart = F.aggregate(spans, F.array().cast("array<struct<start:int,kind:int,end:int>>"), lambda done, s: F.when(
        F.coalesce(F.try_element_at(done, F.lit(-1)).end, F.lit(0)) <= s.start, F.concat(done, F.array(s))).otherwise(
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(_longer(F.element_at(done, -1), s)))))
    names = F.array(*(F.lit(f"<{kind}>") for kind in KINDS))

    def cut(found: Column) -> Column:
        def before(i: Column) -> Column:
            return F.when(i > 0, F.get(found, i - 1).end).otherwise(0)

        masked = F.transform(found, lambda s, i: F.concat(text.substr(before(i) + 1, s.start - before(i)), F.get(names, s.kind)))
        return F.concat(F.array_join(masked, ""), text.substr(before(F.size(found)) + 1, F.length(text)))

    return F.element_at(F.transform(F.array(apart), cut), 1)


def joined(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of personal data by kind and all spans of every document."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    counts = [F.size(F.filter("base", lambda s: s.kind == n)).cast("long").alias(f"n_{kind}") for n, kind in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
