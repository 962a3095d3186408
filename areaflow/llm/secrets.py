"""Finding secrets in texts, and the parts of credentials that only count together.

Keyed values, cloud access ids and long hexadecimal strings are reported wherever they stand.  A
user name, a short password, an opaque string or an address of a service proves nothing alone.
These weak candidates are reported when complementary parts lie within reach in the same
paragraph: a name near a secret, a secret near a name, an address near both.

All steps are Spark expressions.  Texts are read once into the lengths of matches and of the gaps
between them; positions, paragraphs and links follow from running sums and nearest neighbours in
order of position, so no parts are paired with each other.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areaflow.session import materialize

# Kinds in the order in which spans that start together are listed.
ASSIGN, ACCESS, HEX, IDENTIFIER, SECRET, OPAQUE, ENDPOINT = KINDS = ("assign", "access", "hex", "identifier", "secret", "opaque", "endpoint")
STRONG = KINDS[:3]
SIGN = r"""["']?\x20*[:=]\x20*["']?"""
PATTERNS = {
    ASSIGN: rf"(?i)(password|passwd|secret|token|api_?key){SIGN}([A-Za-z0-9+/_.=-]+)",
    ACCESS: r"AKIA[A-Z0-9]{14,}",
    HEX: r"(?<![0-9a-f])[0-9a-f]{16,}",
    IDENTIFIER: rf"(?i)\b(?:user_?name|user|login|account|client_?id|access_?key_?id){SIGN}[A-Za-z0-9_.@+-]{{2,}}",
    SECRET: rf"""(?i)\b(?:password|passwd|pwd|passphrase|secret|token|api_?key|secret_?access_?key|private_?key){SIGN}[^\s"',;]{{4,}}""",
    OPAQUE: r"(?<![A-Za-z0-9+/=])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
    ENDPOINT: rf"(?i)\b(?:(?:https?|ftp|ssh|postgresql|mysql|mongodb|redis|amqp)://[^\s\"'<>]+|(?:host|hostname|server|endpoint){SIGN}[A-Za-z0-9.:-]{{4,}})",
}
# Small-letter strings of which every match of a kind holds one: texts without them skip its pattern.
CLUES = {
    ASSIGN: ("passw", "secret", "token", "apikey", "api_key"),
    ACCESS: ("akia",),
    IDENTIFIER: ("user", "login", "account", "client", "access"),
    SECRET: ("passw", "pwd", "passphrase", "secret", "token", "apikey", "api_key", "private"),
    ENDPOINT: ("://", "host", "server", "endpoint"),
}
LEAST_VALUE = 12  # characters of a keyed value
BREAK = r"\n[\x20\t\r]*\n"  # ends a paragraph
REACH = 400       # characters between parts of one credential


def found(text: Column, small: Column, kind: str) -> Column:
    """One struct for each match of a kind: its order, its length, and the length and paragraph ends of the gap before it.

    ``small`` is the text in small letters.
    """
    pattern = F.lit(PATTERNS[kind])
    cut = F.arrays_zip(F.regexp_extract_all(text, pattern, 0).alias("match"), F.split(text, PATTERNS[kind], -1).alias("gap"))

    def described(pair: Column, at: Column) -> Column:
        value = F.regexp_extract(pair["match"], PATTERNS[kind], 2) if kind == ASSIGN else pair["match"]
        return F.struct(F.lit(KINDS.index(kind)).alias("kind"), at.alias("at"), F.length(pair["gap"]).alias("gap"),
                        F.regexp_count(pair["gap"], F.lit(BREAK)).alias("breaks"), F.length(pair["match"]).alias("length"),
                        (F.length(value) >= (LEAST_VALUE if kind == ASSIGN else 0)).alias("counts"),
                        (pair["match"].rlike("[a-f]") if kind == HEX else F.lit(True)).alias("secret"))

    matches = F.filter(F.transform(cut, described), lambda m: m["length"].isNotNull())
    possible = reduce(or_, [small.contains(clue) for clue in CLUES[kind]]) & text.rlike(PATTERNS[kind]) if kind in CLUES else text.rlike(PATTERNS[kind])
    return F.when(possible, matches)


def candidates(docs: DataFrame) -> DataFrame:
    """(key, doc_id, hits): the matches of all kinds in each row of ``docs``; ``key`` tells rows apart."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    both = docs.select(F.monotonically_increasing_id().alias("key"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn("small", F.lower("text"))
    hits = F.flatten(F.array_compact(F.array(*[found(F.col("text"), F.col("small"), kind) for kind in KINDS])))
    return both.select("key", "doc_id", hits.alias("hits"))


def linked(hits: DataFrame, reach: int = REACH) -> DataFrame:
    """(key, doc_id, kind, start, end, identifier, secret, endpoint): the spans to report of ``candidates``.

    ``start`` and ``end`` count code points, the end excluded.  The last three columns hold the
    nearest other part of each kind within ``reach`` characters in the same paragraph, as
    (start, end), or null.
    """
    matches = hits.select("key", "doc_id", F.inline("hits"))
    before = Window.partitionBy("key", "kind").orderBy("at")
    placed = matches.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before)).withColumn(
        "paragraph", F.sum("breaks").over(before)).withColumn("start", F.col("end") - F.col("length")).where("counts")
    strong = F.col("kind") < len(STRONG)
    # A weak candidate that overlaps a strong one says nothing new.
    forward = Window.partitionBy("key").orderBy("start", "kind", "end")
    backward = Window.partitionBy("key").orderBy(F.desc("start"), F.desc("kind"), F.desc("end"))
    news = placed.withColumn("covered", F.greatest(
        (F.coalesce(F.max(F.when(strong, F.col("end"))).over(forward), F.lit(0)) > F.col("start")),
        (F.coalesce(F.min(F.when(strong, F.col("start"))).over(backward), F.col("end")) < F.col("end")))).where(strong | ~F.col("covered"))
    parts = {
        "identifier": F.col("kind").isin(KINDS.index(ACCESS), KINDS.index(IDENTIFIER)),
        "secret": F.col("kind").isin(KINDS.index(ASSIGN), KINDS.index(SECRET), KINDS.index(OPAQUE)) | ((F.col("kind") == KINDS.index(HEX)) & F.col("secret")),
        "endpoint": F.col("kind") == KINDS.index(ENDPOINT),
    }
    near = {}
    for name, is_part in parts.items():
        span = F.when(is_part, F.struct("start", "end"))
        sides = []
        for side in (forward, backward):
            other = F.last(span, ignorenulls=True).over(side.partitionBy("key", "paragraph").rowsBetween(Window.unboundedPreceding, -1))
            apart = F.greatest(other["start"] - F.col("end"), F.col("start") - other["end"], F.lit(0))
            sides.append(F.when(other.isNotNull() & (apart <= reach), F.struct(apart.alias("apart"), other["start"].alias("start"), other["end"].alias("end"))))
        near[name] = F.least(*sides)
    joined = news.select("*", *[column.alias(f"_{name}") for name, column in near.items()])
    named, kept = F.col("_identifier").isNotNull(), F.col("_secret").isNotNull()
    report = (strong | ((F.col("kind") == KINDS.index(IDENTIFIER)) & kept) | (F.col("kind").isin(KINDS.index(SECRET), KINDS.index(OPAQUE)) & named)
              | ((F.col("kind") == KINDS.index(ENDPOINT)) & kept & named))
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return joined.where(report).select(
        "key", "doc_id", names[F.col("kind")].alias("kind"), F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"),
        *[F.when(F.col(f"_{name}").isNotNull(), F.struct(F.col(f"_{name}.start"), F.col(f"_{name}.end"))).alias(name) for name in near])


def secret_spans(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """The spans of ``linked`` for all rows of ``docs``.  Null and empty texts have none; other columns are left out."""
    return linked(materialize(candidates(docs), "secret_candidates"), reach)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of strong spans of each kind in each row of ``documents``, and all spans as kind:start:end."""
    hits = materialize(candidates(spark.read.parquet(f"{data_dir}/documents.parquet")), "secret_candidates")
    order = F.array_position(F.array(*[F.lit(kind) for kind in KINDS]), F.col("kind")).alias("order")
    spans = linked(hits).groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", order, "end", "kind"))).alias("spans"))
    every = hits.select("key", "doc_id").join(spans, "key", "left").withColumn("spans", F.coalesce("spans", F.expr("array()").cast(spans.schema["spans"].dataType)))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return every.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in STRONG],
        F.sha2(listed(of(*STRONG)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
