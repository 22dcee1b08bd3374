"""Which pages to crawl or keep, judged by their address alone: rules first, then gradient-boosted trees.

The trees see lexical features of an address: lengths, depth, share of digits, entropy, parameters, and how often addresses
with the same host suffix were blocked.  They learn from labelled addresses: an address is to be blocked if the text of its
page is poor.  Labels that were made from the hosts say nothing about other pages of a suffix; with these, the trees see no
features of the host.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.llm.quality import QualityModel, fit_quality, score_quality
from snapkeep.llm.storage import stored

#: Verdicts by host and path; a rule holds for subdomains too, and for all paths that start with its own.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Different labelled addresses to fit the trees on, about, for each label; chosen by hash.
SAMPLE_URLS = 20_000
#: Host suffixes share this many counters, so that their table has a fixed size.
SUFFIX_COUNTERS = 4096
#: Pages whose text is less likely good than this have poor addresses.
LEAST_QUALITY = 0.5
SIGNS = "abcdefghijklmnopqrstuvwxyz0123456789-_.~/?=&%:#+"
FEATURES = ["length", "host_length", "depth", "host_depth", "digits", "entropy", "parameters", "top_blocked", "site_blocked"]
HOST_FEATURES = {"host_length", "host_depth", "top_blocked", "site_blocked"}
SEED = 5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path of an address; both empty if it is null or has no ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest of ``rules`` that holds, or null."""
    def holds(rule: str) -> Column:
        name, _, start = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)

    return F.coalesce(*(F.when(holds(rule), F.lit(rule)) for rule in sorted(rules, key=lambda r: (-len(r), r))), F.lit(None).cast("string"))


def _with_features(urls: DataFrame, blocked: DataFrame, hosts: bool) -> DataFrame:
    """``urls`` with the columns of ``FEATURES``, all computed from ``url``, ``host`` and ``path``.

    Without ``hosts``, those that describe the whole address leave out all up to the end of the host.
    """
    url = F.coalesce(F.lower("url" if hosts else F.regexp_replace("url", r"(?s)^.*?://[^/?#]*", "")), F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    count = lambda text, sign: F.length(text) - F.length(F.replace(text, sign, F.lit("")))
    share = lambda sign: count(url, sign) / length
    entropy = F.aggregate(F.array(*map(F.lit, SIGNS)), F.lit(0.0),
                          lambda total, sign: total - F.when(share(sign) > 0, share(sign) * F.log2(share(sign))).otherwise(0.0))
    rows = urls.select("*", length.cast("double").alias("length"), F.length("host").cast("double").alias("host_length"),
                       count(F.col("path"), F.lit("/")).cast("double").alias("depth"), count(F.col("host"), F.lit(".")).cast("double").alias("host_depth"),
                       (F.length(F.regexp_replace(url, "[^0-9]", "")) / length).alias("digits"), entropy.alias("entropy"),
                       count(url, F.lit("=")).cast("double").alias("parameters"), _counter(1).alias("top"), _counter(2).alias("site"))
    for name in ("top", "site"):
        rows = rows.join(F.broadcast(blocked.select(F.col("counter").alias(name), F.col("share").alias(f"{name}_blocked"))), name, "left").drop(name)
    return rows.fillna(0.5, ["top_blocked", "site_blocked"])


def _counter(labels: int) -> Column:
    """The counter of the last ``labels`` parts of the host."""
    return F.pmod(F.xxhash64(F.substring_index("host", ".", -labels), F.lit(labels)), F.lit(SUFFIX_COUNTERS)).cast("int")


def judge_urls(urls: DataFrame, labelled: DataFrame, rules: dict[str, str] = RULES, sample_urls: int = SAMPLE_URLS,
               hosts: bool = True) -> DataFrame:
    """A verdict for every row of ``urls`` (``page_id``, ``url``; other columns are ignored).

    ``labelled`` has ``url`` and ``blocked`` (true or false); set ``hosts`` to false if the labels follow from the hosts, so that
    the trees judge by the rest of an address.  Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none
    holds), ``verdict`` (``block`` or ``allow``) and ``score``, the trees' probability of ``block``.  With labels of one kind or
    none, addresses without a rule are allowed unless all labels say block.  Null addresses are judged like empty ones.
    """
    spark = urls.sparkSession
    parts = lambda rows, *columns: rows.select(*columns, "url", *(c.alias(n) for c, n in zip(host_and_path(F.col("url")), ("host", "path"), strict=True)))
    known = parts(labelled.where("url is not null and blocked is not null"), "blocked")
    # Repeated addresses become one row with a weight, so that a few frequent ones can neither crowd the sample nor miss it.
    known = known.groupBy("url", "host", "path", "blocked").agg(F.count("*").alias("copies"))
    totals = {r["blocked"]: (r["n"], r["copies"]) for r in known.groupBy("blocked").agg(F.count("*").alias("n"), F.sum("copies").alias("copies")).collect()}
    counts = known.select("blocked", "copies", F.explode(F.array(_counter(1), _counter(2))).alias("counter")).groupBy("counter").agg(
        F.sum("copies").alias("n"), F.sum(F.when(F.col("blocked"), F.col("copies")).otherwise(0)).alias("n_blocked")).collect()
    blocked = spark.createDataFrame([(r["counter"], (r["n_blocked"] + 1) / (r["n"] + 2)) for r in counts], "counter int, share double")
    rows = _with_features(parts(urls, "page_id"), blocked, hosts)
    if len(totals) == 2:
        share = F.when(F.col("blocked"), min(1.0, sample_urls / totals[True][0])).otherwise(min(1.0, sample_urls / totals[False][0]))
        chosen = known.where(F.pmod(F.xxhash64("url"), F.lit(1_000_003)) < 1_000_003 * share).withColumn("weight", F.col("copies") / share)
        vectors = VectorAssembler(inputCols=[f for f in FEATURES if hosts or f not in HOST_FEATURES], outputCol="features")
        trees = GBTClassifier(labelCol="label", featuresCol="features", weightCol="weight", maxIter=15, maxDepth=4, stepSize=0.3, seed=SEED)
        model = trees.fit(vectors.transform(_with_features(chosen, blocked, hosts)).select("features", "weight", F.col("blocked").cast("double").alias("label")))
        rows = model.transform(vectors.transform(rows)).withColumn("score", vector_to_array("probability")[1])
    else:
        rows = rows.withColumn("score", F.lit(1.0 if True in totals else 0.0))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.lit(None)
    decided = rows.select("page_id", "host", "path", rule.alias("rule"), "score")
    return decided.select("page_id", "host", "path", "rule", F.when(F.col("rule").isNotNull(), verdicts[F.col("rule")] if rules else None)
                          .when(F.col("score") >= 0.5, "block").otherwise("allow").alias("verdict"), "score")


def page_text(html: Column) -> Column:
    """The visible text of a page: no scripts, styles, comments or tags."""
    inner = F.regexp_replace(html, r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->", " ")
    return F.regexp_replace(inner, r"<[^>]*>", " ")


def label_pages(pages: DataFrame, model: QualityModel) -> DataFrame:
    """``page_id``, ``url`` and ``blocked``: whether the text of the page is poor.  Pages without text have no label."""
    texts = pages.select("page_id", "url", page_text(F.col("html")).alias("text")).where(F.col("text").rlike(r"\S"))
    return score_quality(texts, model).select("page_id", "url", (F.col("quality_score") < LEAST_QUALITY).alias("blocked"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A verdict for the address of every page; the trees learn which addresses lead to poor texts."""
    read = lambda name: spark.read.parquet(f"{sf_dir}/{name}.parquet")
    pages = read("pages")
    labelled = stored(label_pages(pages, fit_quality(read("documents"), read("labels"))), "labelled-pages")
    return judge_urls(pages, labelled)
