"""Secrets in texts, told from published examples by how far copies have spread.

Patterns find candidates in every text. Across the corpus each value is then
counted by the repositories and owners it occurs with. What few repositories
hold looks like a live credential, whoever owns them. One or two owners may also
use theirs in many places, but what is in still more is an example that people copy.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.common import texts
from loanlens.session import materialize

# Kinds of candidates in order of precedence: assignments to secret-sounding
# names, cloud access keys, long hexadecimal runs, and random-looking mixtures of
# capital and small letters and digits. Only the last need be specific to an
# owner to be reported.
ASSIGNMENT = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "mixed": r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}={0,2}",
}
BASE = ("assign", "access", "hex")
ASSIGNED_LENGTH = 12
REDACTED = "[redacted]"


def matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches with their number and the length of the text before them,
    since the end of the last one: splitting gives the text between matches."""
    found = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    rows = F.transform(found, lambda x, i: F.struct(F.lit(kind).alias("kind"), i.alias("nth"), F.length(x["before"]).alias("gap"), x["match"].alias("match")))
    return F.when(text.rlike(pattern), F.filter(rows, lambda x: x["match"].isNotNull())).otherwise(F.slice(rows, 1, 0))


def candidates(docs: DataFrame, repository_col: str, owner_col: str, id_col: str, text_col: str) -> DataFrame:
    """One row for each match, with its place and secret value, and one with a
    null kind for each text without matches."""
    keep = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(repository_col).cast("string").alias("repository"),
        F.col(owner_col).cast("string").alias("owner"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    found = F.concat(*(matches(F.col("text"), k, p) for k, p in KINDS.items()))
    rows = keep.select("row", "doc_id", "repository", "owner", F.sha2("text", 256).alias("text_sha256"), F.explode_outer(found).alias("m"))
    rows = rows.select("*", "m.*").drop("m")
    size = F.length("match")
    so_far = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("end", F.sum(F.col("gap") + size).over(so_far)).withColumn("start", F.col("end") - size)
    return rows.withColumn("value", F.when(F.col("kind") == "assign", F.regexp_extract("match", ASSIGNMENT, 2)).otherwise(F.col("match")))


def scan(docs: DataFrame, repository_col: str, owner_col: str, max_owners: int = 2, id_col: str = "doc_id", text_col: str = "text", few: int = 10, many: int = 100) -> DataFrame:
    """Every secret of every text: ``row`` (a number for each input row),
    ``doc_id``, ``text_sha256``, ``kind``, ``start``, ``end`` (in characters,
    end exclusive), ``value``, ``n_repositories``, ``n_owners`` and ``live``
    (at most ``few`` repositories hold the value, or at most ``many`` of at most
    ``max_owners``).

    A text without secrets, also a null or empty one, has one row with a null
    kind. Repeated rows are reported one by one. Null repositories
    and owners count as none.
    """
    stored = materialize(candidates(docs, repository_col, owner_col, id_col, text_col), "secrets")
    found = stored.where(F.col("kind").isNotNull()).withColumn("value_sha256", F.sha2("value", 256))
    spread = found.groupBy("value_sha256").agg(F.count_distinct("repository").alias("n_repositories"), F.count_distinct("owner").alias("n_owners"))
    live = (F.col("n_repositories") <= few) | ((F.col("n_repositories") <= many) & (F.col("n_owners") <= max_owners))
    known = found.join(spread, "value_sha256").withColumn("live", live)
    short = (F.col("kind") == "assign") & (F.length("value") < ASSIGNED_LENGTH)
    example = (F.col("kind") == "mixed") & ~F.col("live")
    dropped = short | example
    shown = ("kind", "start", "end", "value", "n_repositories", "n_owners", "live")
    secrets = known.select("row", "doc_id", "text_sha256", *(F.when(~dropped, F.col(c)).alias(c) for c in shown))
    return secrets.unionByName(stored.where(F.col("kind").isNull()).select("row", "doc_id", "text_sha256"), allowMissingColumns=True)


def spans_by_text(secrets: DataFrame) -> DataFrame:
    """One row for each text: counts by kind, how many secrets look live and how
    many are shared, and the spans as ``kind:start:end`` in order of their start."""
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", order.alias("order"), "end", "kind")
    spell = lambda spans: F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    listed = secrets.groupBy("row", "doc_id").agg(
        *(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in KINDS),
        F.count_if("live").alias("n_live"),
        F.count_if(~F.col("live")).alias("n_shared"),
        F.collect_list(F.when(F.col("kind").isNotNull(), span)).alias("found"),
    )
    base = F.filter("found", lambda s: s["kind"].isin(*BASE))
    return listed.select("doc_id", *(f"n_{k}" for k in KINDS), "n_live", "n_shared", spell(base).alias("base_spans"), spell(F.col("found")).alias("spans"))


def redact(docs: DataFrame, repository_col: str = "doc_id", owner_col: str = "source") -> DataFrame:
    """All documents with every live-looking secret replaced by a marker, and
    ``n_chars``, if there is such a column, set to the new length. Examples that
    are copied widely stay as they are."""
    live = scan(docs, repository_col, owner_col).where("live").groupBy(F.col("doc_id").alias("found_id"), F.col("text_sha256").alias("found_sha256")).agg(F.collect_set("value").alias("values"))
    rows = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"), F.struct("*").alias("row"))
    joined = rows.join(live, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_sha256") == F.col("found_sha256")), "left")
    longest_first = F.array_sort("values", lambda a, b: F.length(b) - F.length(a))
    clean = F.when(F.col("values").isNull(), F.col("row.text")).otherwise(F.aggregate(longest_first, F.col("row.text"), lambda text, value: F.replace(text, value, F.lit(REDACTED))))
    text = joined.select("row", clean.alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.when(F.col("clean") == F.col("row.text"), F.col("row.n_chars")).otherwise(F.length("clean")).cast("long") if "n_chars" in docs.columns else None}
    return text.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
