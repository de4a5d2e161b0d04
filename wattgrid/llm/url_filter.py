"""Judge addresses by rules, and the rest by how they are written.

A rule allows or blocks a host, its subdomains and the paths below it. The
addresses that rules judge are the examples for two character models, one of
accepted and one of rejected addresses. Each predicts a character from up to
ORDER characters before it, and blends the longest context it has seen with the
shorter ones. An address is allowed if the mean log-likelihood difference of
its characters reaches a threshold calibrated on the judged addresses.

Counts are kept per distinct run of characters, however many there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.staging import staged

#: Host and path, and whether their addresses are allowed.
RULES = (("com/", True), ("example.com/en/", False), ("www.example.com/en/", True),
         ("net/es/", False), ("net/fr/", False))
#: Longest context of a character.
ORDER = 5
#: Weight of the shorter context's prediction, in characters seen.
SMOOTHING = 2.0
#: Equal chances that the shortest context blends with.
ALPHABET = 256
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Host after the first ``://``, A-Z in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """Path after the host, without query and fragment; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, bool]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``allowed``; null if none does."""
    fits = []
    for rule, allowed in sorted(rules, key=lambda r: -len(r[0])):
        rule_host, slash, rule_path = rule.partition("/")
        fit = (F.concat(F.lit("."), host).endswith("." + rule_host)
               & path.startswith(slash + rule_path))
        fits.append(F.when(fit, F.struct(F.lit(rule).alias("rule"), F.lit(allowed).alias("allowed"))))
    return F.coalesce(*fits)


def _runs(addresses: DataFrame, *columns: str) -> DataFrame:
    """One row per character of every address: the ``run`` of it and the ORDER before it."""
    padded = F.split(F.concat(F.lit("\x02" * ORDER), "host", "path", F.lit("\x03")), "")
    places = F.sequence(F.lit(1), F.size("_c") - ORDER)
    return (addresses.withColumn("_c", F.filter(padded, lambda c: c != ""))
            .select(*columns, F.explode(F.transform(
                places, lambda i: F.array_join(F.slice("_c", i, ORDER + 1), ""))).alias("run")))


def _likelihood(seen: str, total: str, less: int) -> str:
    """SQL for the log-likelihood of a run's last character, blended over ``_orders``.

    ``less`` occurrences are left out, so an example does not vouch for itself.
    """
    return (f"ln(aggregate(_orders, CAST({1 / ALPHABET!r} AS DOUBLE), (p, o) -> "
            f"(greatest(o.{seen} - {less}, 0) + {SMOOTHING!r}D * p) "
            f"/ (greatest(o.{total} - {less}, 0) + {SMOOTHING!r}D)))")


def character_scores(addresses: DataFrame) -> DataFrame:
    """Log-likelihood difference of every distinct ``run``.

    ``addresses`` has ``host``, ``path`` and ``allowed`` (null if no rule judged it).
    ``as_allowed`` and ``as_blocked`` leave one occurrence out of that class.
    """
    runs = _runs(addresses, "allowed").groupBy("run").agg(
        F.count_if(F.col("allowed")).alias("good"), F.count_if(~F.col("allowed")).alias("bad"))
    runs = staged(runs, "url-runs")
    shorter = runs.select("run", "good", "bad", F.explode(
        F.sequence(F.lit(1), F.lit(ORDER + 1))).alias("length"))
    shorter = shorter.withColumn("key", F.expr("right(run, length)"))
    seen = shorter.groupBy("length", "key").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    seen = seen.withColumn("context", F.expr("left(key, length - 1)"))
    totals = seen.groupBy("length", "context").agg(
        F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
    counts = seen.join(totals, ["length", "context"]).drop("context")
    blended = (shorter.select("run", "length", "key").join(counts, ["length", "key"])
               .groupBy("run").agg(F.sort_array(F.collect_list(F.struct(
                   "length", "good", "bad", "all_good", "all_bad"))).alias("_orders")))

    def difference(good_less: int, bad_less: int) -> Column:
        return F.expr(f"{_likelihood('good', 'all_good', good_less)} - "
                      f"{_likelihood('bad', 'all_bad', bad_less)}")
    return blended.select("run", difference(0, 0).alias("score"),
                          difference(1, 0).alias("as_allowed"), difference(0, 1).alias("as_blocked"))


def calibrated_threshold(scored: DataFrame) -> float:
    """The score equally many standard deviations from both kinds of examples.

    Without rejected examples everything passes; with rejected ones only, nothing does.
    """
    rows = {r["allowed"]: r for r in scored.where("allowed IS NOT NULL").groupBy("allowed").agg(
        F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    if False not in rows:
        return float("-inf")
    if True not in rows:
        return float("inf")
    good, bad = rows[True], rows[False]
    if not good["spread"] + bad["spread"]:
        return (good["mean"] + bad["mean"]) / 2
    return ((good["mean"] * bad["spread"] + bad["mean"] * good["spread"])
            / (good["spread"] + bad["spread"]))


def judge_urls(pages: DataFrame, url_col: str = "url",
               rules: Sequence[tuple[str, bool]] = RULES) -> DataFrame:
    """Judge every row's url.

    Returns the rows with ``host``, ``path``, ``rule`` (null if none fits), ``url_score``
    (null if a rule fits) and ``verdict`` (allow or block).

    A null url, or one without ``://``, has an empty host and path and is scored
    like any other address. Equal addresses get equal verdicts. Without examples
    from the rules every address is allowed. An empty table gives no rows.
    """
    own = {"host", "path", "rule", "url_score", "verdict"}
    split = pages.select(*[c for c in pages.columns if c.lower() not in own],
                         host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    ruled = split.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    addresses = staged(ruled.select("host", "path", F.col("_rule.allowed").alias("allowed"))
                       .distinct(), "url-addresses")
    runs = character_scores(addresses)
    own_score = (F.when(F.col("allowed").isNull(), F.col("score"))
                 .when(F.col("allowed"), F.col("as_allowed")).otherwise(F.col("as_blocked")))
    scored = staged(_runs(addresses, "host", "path", "allowed").join(runs, "run")
                    .groupBy("host", "path", "allowed").agg(F.avg(own_score).alias("score")),
                    "url-scores")
    threshold = calibrated_threshold(scored)
    scores = scored.where("allowed IS NULL").select("host", "path", F.col("score").alias("url_score"))
    allowed = F.coalesce(F.col("_rule.allowed"), F.col("url_score") >= threshold)
    return (ruled.join(scores, ["host", "path"], "left")
            .select(*split.columns, F.col("_rule.rule").alias("rule"), "url_score",
                    F.when(allowed, "allow").otherwise("block").alias("verdict")))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "url_score")
