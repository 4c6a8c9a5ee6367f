"""Which pages to keep, judged by their addresses.

Rules decide first. A rule names a host and the beginning of a path; it holds
for that host and all of its subdomains, and the longest that fits wins. Pages
that no rule decides are judged by gradient-boosted trees over properties of
the address alone: its length and depth, digits, entropy, parameters, and how
often addresses under the same host suffix were blocked. The trees are trained
on labelled addresses. Without any, hosts named after unwanted subjects are the
blocked examples. What the rules decide is no example: a rule about one part of
a site says nothing about the rest of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.sources.sinks import materialize

# Verdict, host, beginning of the path.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
# Words in the names of hosts that offer gambling, adult content, medicines,
# advertising, pirated goods or links for their own sake.
UNWANTED = ("ads", "adserver", "adult", "bet", "bets", "betting", "bingo", "casino", "casinos", "cialis", "escort", "escorts",
            "jackpot", "linkfarm", "lottery", "payday", "pills", "poker", "porn", "porno", "replica", "sex", "slots", "spam",
            "viagra", "warez", "xxx")
# Labelled addresses that the trees are trained on, at most. The suffix
# statistics use all of them.
FIT_ROWS = 50_000
# Addresses that the overall share counts for in a suffix's share.
PRIOR = 20.0

FEATURES = ("length", "host_length", "path_length", "depth", "labels", "digits", "letters", "hyphens", "host_hyphens",
            "parameters", "entropy", "secure", "blocked_share", "blocked_share_2")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased and path without query and fragment. Both are
    empty for a null or an address without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, on, under in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == on) | host.endswith("." + on)) & path.startswith(under)
        found = F.when(fits, F.struct(F.lit(on + under).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def names_unwanted(host: Column) -> Column:
    """Whether one of the words that make up ``host`` is in :data:`UNWANTED`."""
    return F.arrays_overlap(F.split(host, r"[^\p{L}]+"), F.array(*map(F.lit, UNWANTED)))


def _described(pages: DataFrame) -> DataFrame:
    """``pages`` (``url``, ``host``, ``path``) with properties of the address."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))

    def share(pattern: str) -> Column:
        return F.length(F.regexp_replace(url, pattern, "")) / size

    letters = F.filter(F.split(url, ""), lambda c: c != "")
    shares = F.transform(F.array_distinct(letters), lambda c: (size - F.length(F.replace(url, c, F.lit("")))) / size)
    entropy = F.aggregate(shares, F.lit(0.0), lambda total, p: total - p * F.log2(p))
    labels = F.split("host", r"\.")
    return pages.select(
        "*", F.length(url).alias("length"), F.length("host").alias("host_length"), F.length("path").alias("path_length"),
        (F.size(F.split("path", "/")) - 1).alias("depth"), F.size(labels).alias("labels"),
        share("[^0-9]").alias("digits"), share("[^a-zA-Z]").alias("letters"), share("[^-]").alias("hyphens"),
        (F.size(F.split("host", "-")) - 1).alias("host_hyphens"),
        F.size(F.regexp_extract_all(url, F.lit(r"[?&][^?&#]+"), F.lit(0))).alias("parameters"), entropy.alias("entropy"),
        url.startswith("https").cast("int").alias("secure"),
        F.element_at(labels, -1).alias("suffix"), F.substring_index("host", ".", -2).alias("suffix_2"))


def judge(pages: DataFrame, labelled: DataFrame | None = None,
          rules: Sequence[tuple[str, str, str]] = RULES, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and
    ``blocked_probability`` for each row of ``pages`` (``page_id``, ``url``).

    ``labelled`` (``url``, ``blocked`` 0 or 1) trains the trees; by default
    all pages do, as blocked where :func:`names_unwanted` holds. Where all labels agree, or there are none,
    undecided pages get that verdict, or ``allow``. Repeated rows are each
    returned; further columns are ignored.
    """
    spark = pages.sparkSession
    host, path = (F.coalesce(c, F.lit("")) for c in host_and_path(F.col("url")))
    found = rule_for(F.col("host"), F.col("path"), rules)
    judged = materialize(_described(pages.select("page_id", "url", host.alias("host"), path.alias("path")))
                         .withColumn("found", found).select("*", "found.*").drop("found", "url"), spark, "addresses")
    if labelled is None:
        known = judged.withColumn("blocked", names_unwanted(F.col("host")).cast("int"))
    else:
        known = materialize(_described(labelled.where("blocked in (0, 1)").select(
            "url", host.alias("host"), path.alias("path"), "blocked")), spark, "labelled")
    total, blocked = known.agg(F.count("*"), F.coalesce(F.sum("blocked"), F.lit(0))).first()
    if blocked in (0, total):
        return judged.select("page_id", "host", "path", "rule",
                             F.coalesce("verdict", F.lit("block" if blocked else "allow")).alias("verdict"),
                             F.lit(float(blocked > 0)).alias("blocked_probability"))

    overall = blocked / total
    shares = {c: known.groupBy(c).agg(((F.sum("blocked") + PRIOR * overall) / (F.count("*") + PRIOR)).alias(n))
              for c, n in (("suffix", "blocked_share"), ("suffix_2", "blocked_share_2"))}

    def features(rows: DataFrame) -> DataFrame:
        for c, share in shares.items():
            rows = rows.join(share, c, "left")
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
            rows.fillna(overall, ["blocked_share", "blocked_share_2"]))

    described = F.xxhash64("host", "path", "length", "entropy")
    chosen = known.where(F.pmod(described, F.lit(1 << 20)) < int((1 << 20) * min(1.0, fit_rows / total)))
    sample = materialize(features(chosen).select("features", "blocked"), spark, "sample")
    trees = GBTClassifier(labelCol="blocked", maxIter=10, maxDepth=4, seed=1).fit(sample)
    scored = trees.transform(features(judged)).withColumn("p", vector_to_array("probability")[1])
    return scored.select("page_id", "host", "path", "rule",
                         F.coalesce("verdict", F.when(F.col("p") >= 0.5, "block").otherwise("allow")).alias("verdict"),
                         F.col("p").alias("blocked_probability"))
