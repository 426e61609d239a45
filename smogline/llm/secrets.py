"""Find credentials in texts by patterns and by character Markov models, in DataFrame operations only."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.sources.tables import output_dir, read_table, write_parquet

# Kinds of spans in their order. A match's last group must have as many characters as stated.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"(AKIA[A-Z0-9]+)", 1, 20),
    "hex": (r"([0-9a-f]{24,})", 1, 24),
    "random": (r"([A-Za-z0-9+/_=-]{20,})", 1, 20),
}
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SAMPLE_DOCUMENTS = 2_000
# Weight, in counts, of a character's overall frequency against its frequency after another one.
BACK_OFF = 5


def labelled_samples(documents: DataFrame, max_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Strings labelled random or not: 16 base-64 digests per document id, and the words of the same documents.

    The documents are the ``max_documents`` whose ids have the smallest hashes.
    """
    ids = documents.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    digest = F.sha2(F.concat_ws("/", "doc_id", "k"), 256)
    seeds = ids.select("doc_id", F.explode(F.sequence(F.lit(1), F.lit(16))).alias("k"))
    random = seeds.select(F.regexp_replace(F.base64(F.unhex(digest)), "=", "").alias("value"), F.lit(True).alias("random"))
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit("[A-Za-z0-9+/_=-]{2,}"), F.lit(0))
    ordinary = documents.join(F.broadcast(ids), "doc_id").select(F.explode(words).alias("value"), F.lit(False).alias("random"))
    return random.unionByName(ordinary.where(f"not value rlike '{PATTERNS['hex'][0]}|{PATTERNS['access'][0]}'"))


def train_markov(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random to ordinary, of every character given the one before.

    ``samples`` has the columns value and random. The result has one number per
    pair of characters of ALPHABET; rare pairs go by the second character alone.
    """
    chars = F.split("value", "")
    pairs = F.zip_with(chars, F.slice(chars, 2, F.greatest(F.length("value"), F.lit(1))), lambda a, b: F.concat(a, b))
    counts = samples.select("random", F.explode(pairs).alias("pair")).where("pair is not null").groupBy("random", "pair").count()
    seen = {(r.random, r.pair): r["count"] for r in counts.collect()}
    rates = {}
    for random in (True, False):
        single = [sum(seen.get((random, a + b), 0) for a in ALPHABET) + 0.5 for b in ALPHABET]
        single = [n / sum(single) for n in single]
        for a in ALPHABET:
            row = [seen.get((random, a + b), 0) + BACK_OFF * p for b, p in zip(ALPHABET, single)]
            rates |= {(random, a + b): math.log(n / sum(row)) for b, n in zip(ALPHABET, row)}
    return [rates[True, a + b] - rates[False, a + b] for a in ALPHABET for b in ALPHABET]


def log_ratio(value: Column, model: list[float]) -> Column:
    """Sum of the model's ratios over a string of ALPHABET characters."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    following = F.slice(codes, 2, F.greatest(F.length(value), F.lit(1)))
    places = F.zip_with(codes, following, lambda a, b: a * len(ALPHABET) + b)
    return F.aggregate(places, F.lit(0.0), lambda total, place: total + F.coalesce(F.get(table, place), F.lit(0.0)))


def _matches(kind: str) -> Column:
    """Every match of a kind: the characters since the last one, its own, and its last group."""
    pattern, group, _ = PATTERNS[kind]
    text, regex = F.col("text"), F.lit(pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.length).alias("size"),
        F.regexp_extract_all(text, regex, F.lit(group)).alias("value"),
    )
    rows = F.transform(found, lambda m, k: F.struct(F.lit(kind).alias("kind"), k.alias("k"), m["gap"].alias("gap"), m["size"].alias("size"), m["value"].alias("value")))
    return F.when(text.rlike(pattern), F.filter(rows, lambda m: m["size"].isNotNull()))


def find_secrets(documents: DataFrame, model: list[float], margin: float = 10.0) -> DataFrame:
    """Credentials in every text: assigned passwords and keys, access keys, hex digests, random strings.

    Matches of one kind do not overlap; different kinds may. A string of 20 or
    more characters counts as random where the Markov models find it at least
    exp(``margin``) times likelier as a random string than as an identifier.

    Returns one row per input row: doc_id and spans, an array of (kind, start,
    stop, place) sorted by start, then kind; positions are in characters. Null and
    empty texts have no spans. Repeated rows each get a row. An empty table gives
    an empty result; other columns are ignored.
    """
    rows = documents.select(
        F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row")).alias("id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    every = [F.coalesce(_matches(kind), F.array().cast("array<struct<kind:string,k:int,gap:int,size:int,value:string>>")) for kind in PATTERNS]
    found = rows.select("id", F.concat(*every).alias("found"))
    found = write_parquet(found, output_dir(documents.sparkSession, "secret-matches"))
    before = Window.partitionBy("id", "kind").orderBy("k")
    stop = F.sum(F.col("gap") + F.col("size")).over(before)
    matches = found.select("id", F.inline("found")).withColumn("stop", stop)
    place = F.array_position(F.array(*(F.lit(k) for k in PATTERNS)), F.col("kind"))
    long_enough = F.lit(False)
    for kind, (_, _, least) in PATTERNS.items():
        long_enough = F.when(F.col("kind") == kind, F.length("value") >= least).otherwise(long_enough)
    secret = long_enough & F.when(F.col("kind") == "random", log_ratio(F.col("value"), model) >= margin).otherwise(True)
    spans = (
        matches.where(secret)
        .select("id", F.struct((F.col("stop") - F.col("size")).alias("start"), place.alias("place"), "stop", "kind").alias("span"))
        .groupBy("id")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
    none = F.array().cast("array<struct<start:bigint,place:bigint,stop:bigint,kind:string>>")
    return found.select("id").join(spans, "id", "left").select("id.doc_id", F.coalesce("spans", none).alias("spans"))


def secret_report(spark, data_dir: str) -> DataFrame:
    """Secrets of every document, by kind, with a digest of the spans that the patterns alone find."""
    documents = read_table(spark, data_dir, "documents")
    found = find_secrets(documents, train_markov(labelled_samples(documents)))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )
