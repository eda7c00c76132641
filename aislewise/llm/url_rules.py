"""URL filtering by long lists of host and path rules, without joins.

The rules' keys are held in a cascade of Bloom filters. The first level encodes
the listed keys. The second encodes the keys of the corpus that pass the first
by mistake, the third the listed keys that pass the second, and so on until none
is left. As every key that the corpus can ask for took part, the answers are
exact, though each level is only a few bits per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.repeated_lines import LOWER, UPPER
from aislewise.session import cut_lineage

BITS_PER_KEY = 12
HASHES = 3
#: A level is broadcast with the plan, so it holds at most this many bits (64 MB).
MAX_BITS = 1 << 29

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in
    lower case; empty for NULL or without ``://``."""
    return F.translate(_url_part(url, r"(?s)^.*?://([^/?#]*)"), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return _url_part(url, r"(?s)^.*?://[^/?#]*([^?#]*)")


def _url_part(url: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))


def _positions(key: Column, level: int, bits: int) -> list[Column]:
    return [F.xxhash64(F.lit(level * HASHES + k), key).bitwiseAND(F.lit(bits - 1)) for k in range(HASHES)]


class FilterLevel:
    """One Bloom filter: its words of 64 bits as a one-row subquery."""

    def __init__(self, keys: DataFrame, level: int):
        count = keys.count()
        self.level, self.bits = level, 1 << max(6, (count * BITS_PER_KEY - 1).bit_length())
        if self.bits > MAX_BITS:
            raise ValueError(f"{count} keys need more than {MAX_BITS} bits; split the rules into several lists")
        places = keys.select(F.explode(F.array(*_positions(F.col("key"), level, self.bits))).alias("place"))
        words = places.select(F.shiftright("place", 6).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place").bitwiseAND(F.lit(63)).cast("int")).alias("bit"))
        zeros = keys.sparkSession.range(self.bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bit"))
        words = words.unionByName(zeros).groupBy("word").agg(F.bit_or("bit").alias("bit"))
        self.words = cut_lineage(words.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bit"))), lambda x: x["bit"]).alias("words")))

    def passes(self, key: Column) -> Column:
        words, found = self.words.scalar(), F.lit(True)
        for place in _positions(key, self.level, self.bits):
            word = F.get(words, F.shiftright(place, 6).cast("int"))
            found = found & (F.call_function("getbit", word, place.bitwiseAND(F.lit(63)).cast("int")) == 1)
        return found


class FilterCascade:
    """Exact membership in ``listed`` (key) for every key of ``universe`` (key),
    which holds distinct keys and no listed one."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        self.levels: list[FilterLevel] = []
        inside, outside = listed, universe
        while not inside.isEmpty():
            self.levels.append(FilterLevel(inside, len(self.levels)))
            inside, outside = cut_lineage(outside.filter(self.levels[-1].passes(F.col("key")))), inside

    def contains(self, key: Column) -> Column:
        answer = F.lit(len(self.levels) % 2 == 1)
        for number in reversed(range(len(self.levels))):
            answer = F.when(self.levels[number].passes(key), answer).otherwise(F.lit(number % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``pages`` (url and any other columns) with host, path, rule and verdict.

    ``rules`` has rule (a host and a path, like ``example.com/de/``) and verdict
    (``block`` or ``allow``). A rule fits its host and all subdomains if the url's
    path starts with the rule's. The longest rule wins and gives the verdict; a
    rule listed with both verdicts blocks. A url that no rule fits has a NULL rule
    and the verdict ``otherwise``. A NULL url or one without ``://`` has an empty
    host and path. Columns of the added names are replaced.
    """
    rule_host = F.substring_index("rule", "/", 1)
    listed = rules.filter("rule IS NOT NULL").select(
        F.concat(F.translate(rule_host, UPPER, LOWER), F.expr("substring(rule, char_length(substring_index(rule, '/', 1)) + 1)")).alias("key"),
        F.size(F.split(rule_host, r"\.")).alias("labels"),
        (F.char_length("rule") - F.char_length(rule_host)).alias("path_length"), "verdict",
    )
    listed = cut_lineage(listed.groupBy("key", "labels", "path_length").agg(F.max("verdict").alias("verdict")))
    # Hosts have at most 127 labels and rules few path lengths: a short list.
    shapes = [tuple(x) for x in listed.select("labels", "path_length").distinct().orderBy("labels", "path_length").collect()]
    parts = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    labels = F.size(F.split("host", r"\."))
    fits = lambda n, length: (labels >= n) & (F.char_length("path") >= length)
    keyed = parts.withColumns({
        f"key_{k}": F.when(fits(n, length), F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, length)))
        for k, (n, length) in enumerate(shapes)
    })
    keys = [F.col(f"key_{k}") for k in range(len(shapes))]
    universe = cut_lineage(keyed.select(F.explode(F.array(*keys) if keys else F.array().cast("array<string>")).alias("key")).filter("key IS NOT NULL").distinct())
    cascades = {}
    for verdict in ("block", "allow"):
        own = listed.filter(F.col("verdict") == verdict).select("key")
        cascades[verdict] = FilterCascade(own, universe.join(own, "key", "left_anti"))

    def match(key):
        verdict = F.when(cascades["block"].contains(key), F.lit("block")).when(cascades["allow"].contains(key), F.lit("allow"))
        return F.when(key.isNotNull() & verdict.isNotNull(), F.struct(F.char_length(key).alias("length"), key.alias("rule"), verdict.alias("verdict")))

    longest = F.array_max(F.array(*map(match, keys))) if keys else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    judged = keyed.withColumn("longest", longest)
    return judged.select(
        *[F.col(f"`{c}`") for c in parts.columns],
        F.col("longest.rule").alias("rule"), F.coalesce("longest.verdict", F.lit(otherwise)).alias("verdict"),
    )


def judge_urls_query(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the url of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, spark.createDataFrame(RULES, "rule string, verdict string")).drop("url")


URL_VERDICTS_SQL = """
WITH parts AS (
  SELECT page_id,
         translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), ''),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
  FROM pages
), rules(rule, host, path, verdict) AS (
  VALUES ('net/', 'net', '/', 'block'), ('example.net/en/', 'example.net', '/en/', 'allow'),
         ('example.com/de/', 'example.com', '/de/', 'block'), ('org/fr/', 'org', '/fr/', 'allow')
)
SELECT p.page_id, any_value(p.host) AS host, any_value(p.path) AS path,
       arg_max(r.rule, length(r.rule)) AS rule, coalesce(arg_max(r.verdict, length(r.rule)), 'allow') AS verdict
FROM parts p LEFT JOIN rules r
  ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
GROUP BY p.page_id
"""
