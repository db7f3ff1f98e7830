"""Credentials in texts, told from widely copied examples by how many owners and repositories hold them.

Everything runs in DataFrame expressions.  A pattern's matches and the gaps
between them give each match's place, so texts are read once and only the
matches travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargewise.llm.tables import saved

# Kind, pattern, the group that holds the secret, its least length and what else the secret must hold.
PATTERNS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, None),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20, None),
    ("hex", r"[0-9a-f]{24,}", 0, 24, None),
]
# Long random-looking strings; these count only where they are live.
CANDIDATES = [
    ("opaque", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}={0,2}", 0, 32, r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"),
]


def _matches(text: Column, number: int, pattern: str, group: int, least: int, also: str | None) -> Column:
    """For each match: kind, number, length of the gap before it, its length, whether it holds, the secret's hash."""
    secrets = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) if group else secrets
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole))

    def row(match: Column, at: Column) -> Column:
        secret = match["secret"]
        holds = F.length(secret) >= least
        if also:
            holds = holds & secret.rlike(also)
        return F.struct(F.lit(number).alias("kind"), at.alias("at"), F.length(match["gap"]).alias("gap"),
                        F.length(match["whole"]).alias("length"), holds.alias("holds"), F.xxhash64(secret).alias("secret"))

    found = F.transform(F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), secrets.alias("secret")), row)
    return F.when(text.rlike(pattern), found).otherwise(F.filter(found, lambda _: F.lit(False)))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", most_owners: int = 1,
                 most_repositories: int = 100) -> DataFrame:
    """Secrets of every text: counts and places, and how many are live-looking or copied.

    docs needs doc_id, text, and columns for the owner and the repository of each
    text.  Returns a row per row: doc_id, n_assign, n_access, n_hex, base_sha256
    (digest of the three kinds' places), spans (all places as kind:start:end),
    n_live (secrets that at most `most_owners` owners hold, in at most `most_repositories`
    repositories) and n_copied (the others: a second owner is enough, and so is one owner with
    more repositories than a key in use would be in).
    Places count characters, the end is exclusive, and kinds are listed in the order of
    PATTERNS.  Long random-looking strings join the spans only where they are
    live.  A null or empty text has no secrets; a null owner is an owner like any other.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kinds = PATTERNS + CANDIDATES
    names = F.array(*[F.lit(k[0]) for k in kinds])
    scanned = saved(docs.select(
        "doc_id", F.xxhash64(F.col(owner)).alias("owner"), F.xxhash64(F.col(repository)).alias("repository"),
        F.concat(*[_matches(text, i, *k[1:]) for i, k in enumerate(kinds)]).alias("found"),
        F.monotonically_increasing_id().alias("row")), "secret-matches")

    in_order = Window.partitionBy("row", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.col("length")).over(in_order)
    spans = (scanned.select("row", "owner", "repository", F.inline("found")).withColumn("end", end).filter("holds")
             .select("row", "owner", "repository", "kind", (F.col("end") - F.col("length")).alias("start"), "end", "secret"))
    held = spans.select("secret", "owner", "repository").distinct().groupBy("secret", "owner").agg(F.count("*").alias("n"))
    held = held.groupBy("secret").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    judged = spans.join(held, "secret").withColumn("live", (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories))
    base = F.col("kind") < len(PATTERNS)
    place = F.struct("start", "kind", "end", F.element_at(names, F.col("kind") + 1).alias("name"))
    by_row = judged.groupBy("row").agg(
        *[F.count(F.when(F.col("kind") == i, 1)).alias(f"n_{k[0]}") for i, k in enumerate(PATTERNS)],
        F.sort_array(F.collect_list(F.when(base, place))).alias("base"),
        F.sort_array(F.collect_list(F.when(base | F.col("live"), place))).alias("all"),
        F.count(F.when(F.col("live"), 1)).alias("n_live"), F.count(F.when(~F.col("live"), 1)).alias("n_copied"))
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return scanned.select("row", "doc_id").join(by_row, "row", "left").select(
        "doc_id", *[number(f"n_{k[0]}") for k in PATTERNS],
        F.sha2(F.coalesce(_joined(F.col("base")), F.lit("")).cast("binary"), 256).alias("base_sha256"),
        F.coalesce(_joined(F.col("all")), F.lit("")).alias("spans"), number("n_live"), number("n_copied"))
