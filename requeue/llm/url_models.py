"""Filter for page addresses: rules first, then two character models.

Addresses that a rule decides teach what accepted and rejected ones look like.  Each class has
a variable-order Markov model: the chance of a character after the longest stretch before
it that was seen, smoothed with the chances after shorter stretches.  An address that no rule
fits is judged by the mean log ratio of the two chances over its characters.  All steps
are DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requeue.llm.tables import keep, table

# Characters before the one to predict.
ORDER = 4
# Weight of the shorter stretch's chance, in observations.
PRIOR = 2.0
CHARACTERS = 96
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
START = "\x02"


@dataclass(frozen=True)
class Rule:
    """Accepts or rejects a host, its subdomains, and the paths below a start."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def host_path_and_address(url: Column) -> tuple[Column, Column, Column]:
    """The address is all after ``://``, with query and fragment.

    All are empty for a null url or one without ``://``.
    """
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), CAPITALS, SMALL)
    address = F.concat(host, F.substr(rest, F.char_length(host) + 1))
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), address


def _windows(address: Column) -> Column:
    """Each character with the ``ORDER`` before it; the start is padded."""
    characters = F.split(F.concat(F.lit(START * ORDER), address), "")
    places = F.sequence(F.lit(1), F.char_length(address))
    windows = F.transform(places, lambda i: F.array_join(F.slice(characters, i, ORDER + 1), ""))
    return F.when(F.char_length(address) > 0, windows).otherwise(F.array().cast("array<string>"))


def window_ratios(addresses: DataFrame) -> DataFrame:
    """window, ratio: log of accepted over rejected chance for every window of ``addresses`` (address, verdict).

    Only rows with a verdict teach.  Counts cover all of them, each distinct address once.
    """
    windows = addresses.select("verdict", F.explode(_windows(F.col("address"))).alias("window"))
    counted = keep(windows.groupBy("window").agg(
        F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block")
    ))
    # A stretch's counts are the sums over all that end in it, so each order comes from the next longer one.
    counts = [counted.withColumnRenamed("window", "stretch")]
    for _ in range(ORDER):
        ending = F.expr("substring(stretch, 2)").alias("stretch")
        counts.insert(0, counts[0].groupBy(ending).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")))
    # At most one row per character shares what stands before it, or the shorter stretch.
    before = Window.partitionBy(F.expr("left(stretch, length(stretch) - 1)"))

    def smoothed(kind: str, shorter: Column) -> Column:
        return ((F.col(kind) + PRIOR * shorter) / (F.col(f"{kind}_all") + PRIOR)).alias(f"{kind}_chance")

    chances = None
    for order in counts:
        order = order.select("*", *(F.sum(kind).over(before).alias(f"{kind}_all") for kind in ("allow", "block")))
        if chances is None:
            chances = order.select("stretch", *(smoothed(kind, F.lit(1.0 / CHARACTERS)) for kind in ("allow", "block")))
            continue
        shorter = chances.select(F.col("stretch").alias("ending"), F.col("allow_chance").alias("allow_short"), F.col("block_chance").alias("block_short"))
        joined = order.join(shorter, F.expr("substring(stretch, 2)") == F.col("ending"))
        chances = joined.select("stretch", *(smoothed(kind, F.col(f"{kind}_short")) for kind in ("allow", "block")))
    return chances.select(F.col("stretch").alias("window"), (F.log("allow_chance") - F.log("block_chance")).alias("ratio"))


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """struct column ``row`` with each row of ``pages`` (url), and host, path, rule, verdict, ratio.

    The rule with the longest text wins.  The models' cut lies between the mean ratios of the
    two classes, nearer to the one that varies less.  Where a class has no address to learn
    from, and for an empty address, the verdict is allow unless a rule fits.
    """
    host, path, address = host_path_and_address(F.col("row.url"))
    rows = pages.select(F.struct("*").alias("row")).select("row", host.alias("host"), path.alias("path"), address.alias("address"))
    longest = sorted(rules, key=lambda rule: -len(rule.text))
    fitting = F.coalesce(*(F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in longest))
    rows = rows.withColumn("by_rule", fitting)
    addresses = rows.groupBy("address").agg(F.min("by_rule.verdict").alias("verdict"))
    # An address becomes as many rows as it has characters, so the small table is spread over all tasks first.
    addresses = keep(addresses.repartition(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), "address"))
    ratios = window_ratios(addresses)
    uses = addresses.select("address", "verdict", F.explode(_windows(F.col("address"))).alias("window"))
    uses = uses.groupBy("address", "verdict", "window").agg(F.count("*").alias("uses"))
    means = uses.join(ratios, "window").groupBy("address", "verdict").agg((F.sum(F.col("uses") * F.col("ratio")) / F.sum("uses")).alias("ratio"))
    means = keep(means)
    spread = {r.verdict: r for r in means.where("verdict is not null").groupBy("verdict").agg(F.mean("ratio").alias("mean"), F.stddev_pop("ratio").alias("width")).collect()}
    cut = float("-inf")
    if len(spread) == 2:
        allow, block = spread["allow"], spread["block"]
        width = allow.width + block.width
        cut = (allow.mean * block.width + block.mean * allow.width) / width if width else (allow.mean + block.mean) / 2
    judged = rows.join(means.select("address", "ratio"), "address", "left")
    by_model = F.when(F.coalesce("ratio", F.lit(float("inf"))) >= cut, "allow").otherwise("block")
    return judged.select(
        "row", "host", "path", F.col("by_rule.rule").alias("rule"), F.coalesce("by_rule.verdict", by_model).alias("verdict"), "ratio"
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's url."""
    return judge(table(spark, tables_dir, "pages").select("page_id", "url")).select("row.page_id", "host", "path", "rule", "verdict")
