"""Allow and block rules for web addresses, looked up through a blocked Bloom filter.

A rule names a host with all its subdomains and the start of a path. Every
page has a few canonical forms that a rule for it could have; the filter keeps
the forms that are possibly listed, and a hash join with the list itself
removes those that are not. The filter's size is bounded, so it can be sent to
all tasks however long the list is; a longer list only lets more forms pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of 64 bits: 16 at least, and at most 1 MB together.
LEAST_BLOCKS, MOST_BLOCKS = 1 << 4, 1 << 17
BITS = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path up to ``?`` or ``#``; both empty without ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    return F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.regexp_extract(url, _PARTS, 2)


def canonical_forms(host: str, path: str, labels: int, folders: int) -> Column:
    """Every host suffix of up to ``labels`` labels with every path start at one of the first ``folders`` slashes, and with the whole path if it has no more."""
    hosts = F.array_distinct(F.array(*(F.substring_index(host, ".", -count) for count in range(1, labels + 1))))
    parts = F.split(path, "/", folders + 2)
    deepest = F.least(F.size(parts) - 1, F.lit(folders))
    starts = F.when(deepest > 0, F.transform(F.sequence(F.lit(1), deepest), lambda i: F.concat(F.array_join(F.slice(parts, F.lit(1), i), "/"), F.lit("/"))))
    whole = F.when(F.size(parts) <= folders + 1, F.array(F.col(path)))
    none = F.array().cast("array<string>")
    paths = F.array_distinct(F.concat(F.coalesce(starts, none), F.array(F.lit("")), F.coalesce(whole, none)))
    return F.when(F.col(host) != "", F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p)))))


def _block(form: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(form), F.lit(blocks)).cast("int")


def _mask(form: Column) -> Column:
    """The bits of a form within its block."""
    mask = F.lit(0).cast("long")
    for number in range(BITS):
        bit = F.pmod(F.shiftright(F.xxhash64(form, F.lit("bits")), 6 * number), F.lit(64)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask


def possibly_listed(forms: Column, rules: DataFrame) -> Column:
    """Those of the array ``forms`` that the Bloom filter of the rules lets pass."""
    blocks = LEAST_BLOCKS
    wanted = rules.count() // 4
    while blocks < min(wanted, MOST_BLOCKS):
        blocks *= 2
    filled = rules.groupBy(_block(F.col("rule"), blocks).alias("block")).agg(F.bit_or(_mask(F.col("rule"))).alias("bits"))
    words = [0] * blocks
    for row in filled.collect():  # a row for each block at most
        words[row.block] = row.bits
    table = F.from_json(F.lit(str(words)), "array<bigint>")
    return F.filter(forms, lambda x: F.get(table, _block(x, blocks)).bitwiseAND(_mask(x)) == _mask(x))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has columns rule (host and path in one, such as ``example.net/en/``)
    and verdict; a rule's path ends with ``/``, is a page's whole path, or is
    missing. The longest rule that fits decides. Pages without one, null and
    malformed urls among them, get ``otherwise``. Rules that are null count for
    nothing; of equal ones the smallest verdict counts. Only page_id and url
    are read.
    """
    rules = rules.where("rule is not null").groupBy("rule").agg(F.min("verdict").alias("verdict"))
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    # No longer form of a page can be a rule.
    labels = F.size(F.split(F.substring_index("rule", "/", 1), r"\."))
    longest = rules.agg(F.max(labels), F.max(F.size(F.split("rule", "/")) - 1)).first()
    forms = canonical_forms("host", "path", *(x or 1 for x in longest))
    rows = rows.withColumn("forms", F.coalesce(possibly_listed(forms, rules), F.array().cast("array<string>")))
    none = F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict")
    missed = rows.where(F.size("forms") == 0).select("page_id", "host", "path", *none)
    hits = rows.where(F.size("forms") > 0).withColumn("row", F.monotonically_increasing_id())
    hits = hits.select("row", "page_id", "host", "path", F.explode("forms").alias("rule")).join(rules, "rule", "left")
    found = F.when(F.col("verdict").isNotNull(), F.struct(F.length("rule").alias("length"), "rule", "verdict"))
    judged = hits.groupBy("row").agg(F.first("page_id").alias("page_id"), F.first("host").alias("host"), F.first("path").alias("path"), F.max(found).alias("best"))
    return missed.unionByName(
        judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
    )
