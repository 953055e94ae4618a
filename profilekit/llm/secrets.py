"""Secret scan with corpus-wide ownership frequency.

Every text is searched for credentials in three known forms, and for other long runs that
mix letters and digits. Each distinct value is hashed and counted over the corpus by the
repositories (documents) and owners (sources) that hold it. A value that many owners hold
is a copied example, such as the key of a tutorial; a value that few hold looks live.
Known forms are always reported; other runs only when they look live: besides having few
owners, they must look random. Letters and digits alternate often inside them, unlike in
slugs, paths and compound names; UUIDs and web addresses name things and do not count.

All steps are Spark SQL functions. A match's place follows from the text between matches:
splitting a text by a pattern and extracting the same pattern see the same matches. Running
sums over the matches of a text give the places, so the work grows with their number even in
a text that is one long list of hashes. Places count code points, with the end exclusive. Null and blank texts have no secrets. Repeated
rows count once towards frequency and are reported for each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilekit.llm.corpus import read_corpus, spare_names
from profilekit.session import materialize

# Owners from which on a value counts as a copied example.
EXAMPLE_OWNERS = 3
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
BARE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
# A web address is matched as a whole, so that no run inside it is; one with a login is searched.
ADDRESS = r"(?i:https?://|ftp://|www\.)(?![^\s/@]*@)[^\s<>\"']+"
PATTERNS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "bare": f"{ADDRESS}|{BARE}"}
UUID = r"(?i)(?<![0-9a-f])[0-9a-f]{8}-(?:[0-9a-f]{4}-){3}[0-9a-f]{12}(?![0-9a-f])"
# Places where letters meet digits, or a capital that starts no word follows a small letter.
SWITCH = r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z](?![a-z]{2}))"
# A random run switches at least once in so many characters: one with separators, and one without.
RANDOM_STEP, UNBROKEN_STEP = 6, 8
KINDS = tuple(PATTERNS)
_MATCH = "struct<rank: int, nth: int, gap: int, size: int, wanted: boolean, hash: bigint>"


def _looks_random(run: Column) -> Column:
    """Whether a run, without UUIDs, is long and switches often between kinds of characters."""
    rest = F.regexp_replace(run, UUID, "")
    step = F.when(rest.rlike("[-_/+]"), RANDOM_STEP).otherwise(UNBROKEN_STEP)
    switches = F.regexp_count(rest, F.lit(SWITCH)) * step >= F.length(rest)
    return (F.length(rest) >= 20) & (switches | rest.rlike("^[A-Z0-9]+$"))


def _matches(text: Column, kind: str) -> Column:
    """Matches of one kind: their order, size, distance to the match before, and the hash of their value."""
    pattern = PATTERNS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)

    def described(match: Column, nth: Column) -> Column:
        value = F.regexp_extract(match["found"], ASSIGN, 2) if kind == "assign" else match["found"]
        wanted = match["found"].rlike(f"^{BARE}$") & _looks_random(value) if kind == "bare" else F.length(value) >= 6
        return F.struct(
            F.lit(KINDS.index(kind)).alias("rank"),
            nth.alias("nth"),
            F.length(match["gap"]).alias("gap"),
            F.length(match["found"]).alias("size"),
            wanted.alias("wanted"),
            F.xxhash64(value).alias("hash"),
        )

    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("found"))
    return F.when(text.rlike(pattern), F.transform(pairs, described)).otherwise(F.array().cast(f"array<{_MATCH}>"))


def all_matches(text: Column) -> Column:
    """Matches of all kinds in a text."""
    return F.concat(*(_matches(text, kind) for kind in KINDS))


def candidates(rows: DataFrame) -> DataFrame:
    """One row per candidate with its place; other runs count only where they touch no known form.

    ``rows`` has one row per text: ``copy`` (unique), ``matches`` and columns to carry along.
    """
    carried = [c for c in rows.columns if c != "matches"]
    single = rows.select(*carried, F.explode("matches").alias("m")).select(*carried, "m.*").repartition("copy")
    so_far = Window.partitionBy("copy", "rank").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    placed = single.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int")).where("wanted")
    placed = placed.withColumn("start", F.col("end") - F.col("size"))
    known = F.col("rank") < KINDS.index("bare")
    in_text = Window.partitionBy("copy")
    forwards, backwards = in_text.orderBy("start", "rank"), in_text.orderBy(F.desc("start"), F.desc("rank"))
    before = F.max(F.when(known, F.col("end"))).over(forwards.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(known, F.col("start"))).over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    apart = (F.coalesce(before, "start") <= F.col("start")) & (F.coalesce(after, "end") >= F.col("end"))
    return placed.withColumn("apart", apart).where(known | F.col("apart")).select(*carried, "start", "rank", "end", "hash")


def ownership(candidates: DataFrame) -> DataFrame:
    """Distinct ``owners`` and ``repositories`` per value; reads ``hash``, ``owner`` and ``repository``."""
    held = candidates.select("hash", "owner", "repository").distinct()
    by_owner = held.groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    return by_owner.groupBy("hash").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))


def judged_secrets(rows: DataFrame) -> DataFrame:
    """Per ``row`` with candidates: its ``secrets`` in order, each with ``live`` and ``done``, the end of those before.

    ``rows`` has ``row`` (a key of the text), ``repository``, ``owner``, and what ``candidates`` reads.
    """
    single = materialize(candidates(rows))
    judged = single.join(ownership(single), "hash").withColumn("live", F.col("owners") < EXAMPLE_OWNERS)
    kept = judged.where((F.col("rank") < KINDS.index("bare")) | F.col("live")).select("row", "start", "rank", "end", "live").distinct()
    earlier = Window.partitionBy("row").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    kept = kept.withColumn("done", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    return kept.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "rank", "end", "live", "done"))).alias("secrets"))


def _listed(secrets: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """Per row: id, counts of the known forms, ``base_sha256`` of their places, all ``spans`` and the ``live_spans``."""
    rows = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("copy"),
            F.col(id_col).alias("repository"),
            F.col(owner_col).alias("owner"),
            all_matches(F.col(text_col)).alias("matches"),
        )
    ).withColumn("row", F.col("copy"))
    secrets = F.coalesce("secrets", F.array().cast("array<struct<start: int, rank: int, end: int, live: boolean, done: int>>"))
    joined = rows.select("row", "repository").join(judged_secrets(rows), "row", "left").withColumn("secrets", secrets)

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["rank"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["rank"] < KINDS.index("bare"))
    return joined.select(
        F.col("repository").alias(id_col),
        *map(count, KINDS[:3]),
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
        _listed(F.filter("secrets", lambda s: s["live"])).alias("live_spans"),
    )


def _masked(text: Column, secrets: Column) -> Column:
    """The text with each secret replaced; what overlaps an earlier secret goes with it.

    The text is cut in a fixed-width encoding, where a place is found without reading up to it.
    """

    def part(wide: Column, begin: Column, end: Column) -> Column:
        return F.decode(F.substring(wide, 4 * begin + 1, 4 * (end - begin)), "UTF-32")

    def masked(wide: Column) -> Column:
        def replaced(s: Column) -> Column:
            mark = F.when(s["live"], "<secret>").otherwise("<example-secret>")
            return F.when(s["start"] >= s["done"], F.concat(part(wide, s["done"], s["start"]), mark)).otherwise("")

        rest = part(wide, F.array_max(secrets["end"]), F.floor(F.length(wide) / 4).cast("int"))
        return F.concat(F.array_join(F.transform(secrets, replaced), ""), rest)

    return F.transform(F.array(F.encode(text, "UTF-32")), masked)[0]


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """The documents with secrets replaced by ``<secret>``, copied examples by ``<example-secret>``.

    All rows and columns stay. Only documents with candidates, a small part, are joined.
    """
    key, secrets_of, secrets = spare_names(docs, "text_key", "secrets_of", "secrets")
    text = F.col(text_col)
    suspect = F.coalesce(text.rlike(f"{ASSIGN}|{ACCESS}|{HEX}|{BARE}"), F.lit(False))
    with_key = docs.where(suspect).withColumn(key, F.sha2(text, 256))
    found = with_key.select(
        F.monotonically_increasing_id().alias("copy"),
        F.col(id_col).alias("repository"),
        F.col(owner_col).alias("owner"),
        F.col(key).alias("row"),
        all_matches(text).alias("matches"),
    )
    judged = judged_secrets(found).select(F.col("row").alias(secrets_of), F.col("secrets").alias(secrets))
    replaced = F.when(F.col(secrets).isNull(), text).otherwise(_masked(text, F.col(secrets)))
    masked = with_key.join(judged, F.col(key) == F.col(secrets_of), "left").withColumn(text_col, replaced).select(*docs.columns)
    return docs.where(~suspect).unionByName(masked)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document."""
    return scan_secrets(read_corpus(spark, data_dir, "documents"))
