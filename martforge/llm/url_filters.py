"""URL filters that apply the block list as it stood when each page was fetched.

List entries carry the date from which they hold, and a later entry for the same site or path
replaces an earlier one. Turned into validity intervals, they are joined to the captures by site and
time, so that a crawl of many years is judged by the lists of its own days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:@]+)"
PATH = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*/([^/?#]+)"


def url_keys(url: Column) -> Column:
    """What a list entry can name for a URL: its host, each parent domain, and host/first folder."""
    host = F.lower(F.regexp_extract(url, HOST, 1))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folder = F.regexp_extract(url, PATH, 1)
    keys = F.concat(domains, F.when(folder != "", F.array(F.concat(host, F.lit("/"), folder))).otherwise(F.array()))
    return F.when(host != "", keys).otherwise(F.array())


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``pattern``, ``category``, ``valid_from`` and ``valid_to`` (exclusive, NULL while in force).

    ``entries`` has ``pattern``, ``category`` (NULL takes the pattern off the list) and
    ``listed_at``. Of entries for one pattern and time, the greatest category holds. Entries without
    a pattern or time are left out. Hosts match in any case, folders only as written.
    """
    host = F.substring_index("pattern", "/", 1)
    pattern = F.concat(F.lower(host), F.substr("pattern", F.length(host) + 1))
    dated = (entries.select(pattern.alias("pattern"), "category", F.col("listed_at").alias("valid_from"))
             .where("pattern IS NOT NULL AND valid_from IS NOT NULL")
             .groupBy("pattern", "valid_from").agg(F.max("category").alias("category")))
    following = F.lead("valid_from").over(Window.partitionBy("pattern").orderBy("valid_from"))
    return dated.withColumn("valid_to", following).where("category IS NOT NULL")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The captures ``page_id``, ``url``, ``fetched_at`` with the entry that held at fetch time.

    ``pattern`` and ``category`` are NULL where no entry held. Of several, the longest pattern wins.
    Only distinct pairs of URL and time are joined. Captures without a URL or time match nothing.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    keyed = (captures.select("url", "fetched_at").distinct()
             .withColumn("pattern", F.explode(F.array_distinct(url_keys(F.col("url"))))))
    active = ((F.col("fetched_at") >= F.col("valid_from"))
              & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    matched = (keyed.join(validity_intervals(entries), "pattern").where(active).groupBy("url", "fetched_at")
               .agg(F.max(F.struct(F.length("pattern").alias("length"), "pattern", "category")).alias("entry")))
    return (captures.join(matched, ["url", "fetched_at"], "left")
            .select("page_id", "url", "fetched_at", "entry.pattern", "entry.category",
                    F.col("entry").isNotNull().alias("blocked")))
