"""Secrets in documents, told apart by who else has them.

Spans come from patterns.  The digest of each found value is then counted over the distinct
repositories and owners of the whole corpus: a value that several owners carry is a copied
example, one that a single owner has looks live."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiroute.llm.tables import stored, text_or_empty
from lexiroute.sources.tables import read_table

ASSIGN = (r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
#: A private key: up to its end line, or else its header fields and lines of base64.  Line ends may
#: be written as escapes.
PRIVATE_KEY = (r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----(?:[^-]*+(?:-[^-]++){0,12}-----END [A-Z ]{0,40}PRIVATE KEY-----"
               r"|(?:\s*+[A-Z][A-Za-z-]{2,20}: [^\n]*+){0,5}(?:(?:\s|\\[nr]){0,8}[A-Za-z0-9+/=]{16,}+){0,400})")
#: Kinds in the order in which spans with the same start are listed.  The first three are the
#: base kinds; the others are the fixed shapes of private keys, platform tokens and signed tokens.
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "private": PRIVATE_KEY,
    "platform": r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}",
    "signed": r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}",
}
BASE = ["assign", "access", "hex"]
SHORTEST_ASSIGNED = 6
COPIED_BY_OWNERS = 2
BLOCK = 64  # numbers that are summed up together

_SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def _sums(values: Column, first: Column) -> Column:
    """``first`` and its sums with all values up to each."""
    return F.aggregate(values, F.array(first), lambda sums, v: F.concat(sums, F.array(F.element_at(sums, -1) + v)))


def running_totals(values: Column) -> Column:
    """The sum of a non-empty array of integers up to each element.

    Appending copies an array, so blocks are summed first, then the elements of each block."""
    def totals(v: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.size(v) - 1, F.lit(BLOCK)), lambda i: F.slice(v, i + 1, BLOCK))
        before = _sums(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda x, y: x + y)), F.lit(0))
        return F.flatten(F.zip_with(blocks, before, lambda b, x: F.slice(_sums(F.coalesce(b, F.array().cast("array<int>")), x), 2, BLOCK)))

    # Within a lambda, its variable is computed once; any other expression anew for each element.
    return F.transform(F.array(values), totals)[0]


def find_spans(text: Column, kind: str) -> Column:
    """The matches of one kind as an array of (start, rank, end, kind, value), in code points.

    Splitting at the matches gives the lengths between them, which sum up to positions."""
    rank = list(PATTERNS).index(kind)
    pairs = F.arrays_zip(F.split(text, PATTERNS[kind], -1).alias("gap"), F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)).alias("hit"))

    def located(p: Column) -> Column:
        ends = running_totals(F.transform(p, lambda x: F.length(x.gap) + F.coalesce(F.length(x.hit), F.lit(0))))
        return F.zip_with(p, ends, lambda x, end: F.when(x.hit.isNotNull(), F.struct(
            (end - F.length(x.hit)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
            (F.regexp_extract(x.hit, ASSIGN, 1) if kind == "assign" else x.hit).alias("value"))))

    shortest = SHORTEST_ASSIGNED if kind == "assign" else 1
    spans = F.filter(F.transform(F.array(pairs), located)[0], lambda s: F.length(s.value) >= shortest)
    return F.when(text.rlike(PATTERNS[kind]), spans).otherwise(F.array().cast(f"array<{_SPAN}>"))


def secret_spans(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``spans``, each with ``start``, ``end``, ``kind``,
    ``value``, ``owners`` and ``repositories`` (how many distinct ones in the corpus carry the
    value) and ``copied``, sorted by start.

    A null text counts as empty and has no spans.  A null owner or repository is one of its
    own.  Repeated rows give repeated results."""
    found = stored(docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), F.col(owner).alias("owner"),
        F.col(repository).alias("repository"),
        F.array_sort(F.concat(*[find_spans(text_or_empty(), k) for k in PATTERNS])).alias("found")), "secrets")
    each = found.where(F.size("found") > 0).select("row", "owner", "repository", F.explode("found").alias("s")) \
        .withColumn("digest", F.sha2(F.when(F.col("s.kind") == "private", F.regexp_replace("s.value", r"\s|\\[nr]", ""))
                                     .otherwise(F.col("s.value")), 256))
    holders = each.groupBy("digest", "owner", "repository").agg(F.lit(1).alias("one"))
    by_owner = holders.groupBy("digest", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    spread = by_owner.groupBy("digest").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    judged = (each.join(spread, "digest").groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "s.start", "s.rank", "s.end", "s.kind", "s.value", "owners", "repositories",
        (F.col("owners") >= COPIED_BY_OWNERS).alias("copied")))).alias("spans")))
    return found.select("doc_id", "row").join(judged, "row", "left").select("doc_id", "spans")


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))


def secrets_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts of the base kinds, a digest of their spans, all spans, and how many
    values look live or copied.  A source is an owner; its documents in one language are a
    repository."""
    docs = read_table(spark, tables_dir, "documents").withColumn("repository", F.struct("source", "lang"))
    spans = F.coalesce("spans", F.array())
    found = secret_spans(docs, "source", "repository")

    def number(*kinds: str) -> Column:
        return F.size(F.filter(spans, lambda s: s.kind.isin(*kinds))).cast("long")

    return found.select(
        "doc_id", *[number(k).alias(f"n_{k}") for k in BASE],
        F.sha2(_listed(F.filter(spans, lambda s: s.kind.isin(BASE))), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
        F.size(F.filter(spans, lambda s: ~s.copied)).cast("long").alias("n_live"),
        F.size(F.filter(spans, lambda s: s.copied)).cast("long").alias("n_copied"))
