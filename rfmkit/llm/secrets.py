"""Secrets in texts, judged by who else has them.

Patterns find candidates. A value that many owners share is a copied example (a
sample key from a manual, say); one that stays with a single owner looks live.
So the hashes of all candidates are counted over the whole corpus by distinct
repositories and owners. Candidates that a pattern proves are always reported,
with the verdict beside them; mixed strings of letters and digits without such
proof are reported only where their owner frequency makes them look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmkit.llm.corpus import read_table, text_or_empty
from rfmkit.session import checkpoint_dir

#: Kind, pattern, group that holds the secret, and its least length; in order of report.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)

#: Strings that are secrets only if their owner frequency says so: letters in both cases and digits.
#: A match starts where a run of such characters does, so that each run is read once; hyphens before the string are not part of it.
MIXED = ("mixed", r"(?<![A-Za-z0-9_-])-*+((?=[A-Za-z_-]*[0-9])(?=[A-Z0-9_-]*[a-z])(?=[a-z0-9_-]*[A-Z])[A-Za-z0-9_-]{24,})", 1, 24)

#: Matches whose positions are summed up in one go; longer lists are put together from such pieces.
PIECE = 128

#: A value that more owners have is a copied example.
MOST_OWNERS = 2

#: What stands in a text in place of a live secret.
MASK = "[secret]"


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of ``pattern`` as an array of ``(start, kind, end, value)``, in code points.

    The text between matches and the matches themselves give the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    parts = F.arrays_zip(
        found.alias("found"), values.alias("value"),
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
    )
    nothing = F.array().cast("array<struct<start:int,kind:string,end:int,value:string>>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        own_start = end - F.length(part["value"]) if kind == MIXED[0] else start
        span = F.struct(own_start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        kept = F.length(part["value"]) >= least
        return F.struct(end.alias("at"), F.when(kept, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    def spans_of(matches: Column) -> Column:
        def piece(done: Column, first: Column) -> Column:
            own = F.aggregate(F.slice(matches, first, PIECE), F.struct(done["at"].alias("at"), nothing.alias("spans")), step)
            return F.struct(own["at"].alias("at"), F.array_append(done["pieces"], own["spans"]).alias("pieces"))

        firsts = F.sequence(F.lit(1), F.size(matches), F.lit(PIECE))
        return F.aggregate(firsts, F.struct(F.lit(0).alias("at"), pieces.alias("pieces")), piece, lambda done: F.flatten(done["pieces"]))

    named = parts.cast("array<struct<found:string,value:string,gap:int>>")
    pieces = F.array().cast("array<array<struct<start:int,kind:string,end:int,value:string>>>")
    # As the only element of an array, the matches are found once and not anew for each piece.
    all_spans = F.transform(F.array(named), spans_of)[0]
    return F.when(F.size(found) > 0, all_spans).otherwise(nothing)


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _ordered(spans: Column) -> Column:
    """By start, then kind in the order of report."""
    place = F.create_map(*[F.lit(x) for i, (kind, *_) in enumerate((*PATTERNS, MIXED)) for x in (kind, i)])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("a"), place[s["kind"]].alias("b"), s.alias("s")))
    return F.transform(F.array_sort(keyed), lambda k: k["s"])


def find_secrets(docs: DataFrame, repository: str = "source", owner: Column | None = None) -> DataFrame:
    """All candidate secrets of each row of ``docs``, with their corpus-wide verdicts.

    ``docs`` has ``doc_id``, ``text`` and the column named by ``repository``.
    ``owner`` defaults to the part of the repository's name before a slash. Null
    texts count as empty; a null repository or owner counts as one of its own.

    Returns one row for each row of ``docs``: ``doc_id``, ``text_hash`` (64-bit),
    ``base`` (spans that a pattern proves) and ``judged`` (those and the mixed
    strings that look live, each with ``owners``, ``repositories`` and ``live``).
    Spans are in code points, ends exclusive. Only spans are written and
    shuffled, never texts.
    """
    checkpoint_dir(docs.sparkSession)
    text = text_or_empty()
    repo = F.coalesce(F.col(repository), F.lit(""))
    found = docs.select(
        "doc_id",
        F.xxhash64(text).alias("text_hash"),
        repo.alias("repository"),
        F.coalesce(owner, F.lit("")).alias("owner") if owner is not None else F.substring_index(repo, "/", 1).alias("owner"),
        _ordered(F.concat(*[_spans(text, *p) for p in PATTERNS])).alias("base"),
        _spans(text, *MIXED).alias("mixed"),
    )
    apart = F.filter("mixed", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    rows = found.withColumn("mixed", apart).withColumn("row", F.monotonically_increasing_id()).checkpoint()

    candidates = rows.select(
        "row", "repository", "owner", F.explode(F.concat("base", "mixed")).alias("span")
    ).withColumn("value_hash", F.sha2(F.col("span.value"), 256))
    owned = candidates.select("value_hash", "repository", "owner").distinct()
    spread = owned.groupBy("value_hash").agg(
        F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories")
    )
    live = F.col("owners") <= MOST_OWNERS
    judged = (
        candidates.join(spread, "value_hash")
        .where(live | (F.col("span.kind") != MIXED[0]))
        .groupBy("row")
        .agg(F.collect_list(F.struct("span.*", "owners", "repositories", live.alias("live"))).alias("judged"))
        .withColumn("judged", _ordered(F.col("judged")))
    )
    return rows.join(judged, "row", "left").select("doc_id", "text_hash", "base", "judged")


def mask_secrets(docs: DataFrame, repository: str = "source") -> DataFrame:
    """``docs`` with each live-looking secret in ``text`` replaced by ``MASK``.

    Copied examples stay. All rows and columns stay, and ``n_chars``, if there,
    is counted anew for changed texts.
    """
    live = (
        find_secrets(docs, repository)
        .select("doc_id", "text_hash", F.filter("judged", lambda s: s["live"])["value"].alias("_values"))
        .where(F.size("_values") > 0)
        .groupBy("doc_id", "text_hash")
        .agg(F.first("_values").alias("_values"))
        .select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), "_values")
    )
    longest_first = F.array_sort(F.array_distinct("_values"), lambda a, b: F.length(b) - F.length(a))
    masked = F.aggregate(longest_first, F.col("text"), lambda text, value: F.replace(text, value, F.lit(MASK)))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64(text_or_empty()) == F.col("_hash"))
    joined = docs.join(live, same, "left").withColumn("text", F.when(F.col("_values").isNull(), F.col("text")).otherwise(masked))
    if "n_chars" in docs.columns:
        counted = F.length("text").cast(docs.schema["n_chars"].dataType)
        joined = joined.withColumn("n_chars", F.when(F.col("_values").isNull(), F.col("n_chars")).otherwise(counted))
    return joined.select(*docs.columns)


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of all documents: counts and spans by kind, and which look live."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    judged = F.coalesce(F.col("judged"), F.array())
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind, *_ in PATTERNS],
        F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
        F.coalesce(_joined(F.col("judged")), F.lit("")).alias("spans"),
        F.coalesce(_joined(F.filter("judged", lambda s: s["live"])), F.lit("")).alias("live_spans"),
    )
