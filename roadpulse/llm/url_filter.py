"""Judge URLs by path rules and a list of blocked hosts.

The list is a sorted array of 64-bit digests, mapped into memory from a file that
each task writes in its own temporary folder.  Hosts are looked up by binary search,
a batch at once, and a hit counts only if the stored string is the same.

A short list goes whole to every task.  A long one is dealt into parts by digest, and the
distinct domains of the pages go to the part that could hold them.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.session import Workspace

#: Verdict, host and path prefix.  The longest rule that fits decides.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Hosts of advertising, gambling, adult and link-farm sites, blocked with their subdomains.
BLOCKED_HOSTS = tuple(
    f"{name}.example.{suffix}"
    for name in ("ads-track", "free-bets", "cheap-pills", "spam-farm", "casino-win", "adult-x")
    for suffix in ("com", "net", "org")
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class DigestArray:
    """Strings by sorted digest, in one file: digests, offsets, then the strings' bytes."""

    def __init__(self, entries: Sequence[str]):
        keyed = sorted((xxhash.xxh64_intdigest(x), x.encode()) for x in set(entries))
        self.size = len(keyed)
        digests = np.array([k for k, _ in keyed], np.uint64)
        offsets = np.cumsum([0] + [len(x) for _, x in keyed]).astype(np.uint64)
        self.image = digests.tobytes() + offsets.tobytes() + b"".join(x for _, x in keyed)

    def open(self, file) -> None:
        """Write the image to ``file`` and map it."""
        file.write(self.image)
        file.flush()
        self.digests = np.memmap(file.name, np.uint64, "r", 0, self.size)
        self.offsets = np.memmap(file.name, np.uint64, "r", 8 * self.size, self.size + 1)
        self.strings = 8 * (2 * self.size + 1)
        self.bytes = np.memmap(file.name, np.uint8, "r")

    def holds(self, values: Sequence[str]) -> np.ndarray:
        """Which of the values are in the array."""
        keys = np.array([xxhash.xxh64_intdigest(x) for x in values], np.uint64)
        at = np.searchsorted(self.digests, keys)
        out = np.zeros(len(values), bool)
        for i in np.flatnonzero((at < self.size) & (self.digests[np.minimum(at, self.size - 1)] == keys)):
            place = at[i]
            while place < self.size and self.digests[place] == keys[i] and not out[i]:
                a, b = (self.strings + int(x) for x in self.offsets[place : place + 2])
                out[i] = self.bytes[a:b].tobytes() == values[i].encode()
                place += 1
        return out


def _probe(batches: Iterator[pa.RecordBatch], listed: DigestArray) -> Iterator[pa.RecordBatch]:
    with tempfile.NamedTemporaryFile() as file:
        listed.open(file)
        for batch in batches:
            coded = batch["host"].dictionary_encode()
            hosts = coded.dictionary.to_pylist()
            parents = [[host.split(".", n)[n] for n in range(host.count(".") + 1)] for host in hosts]
            hit = listed.holds([x for some in parents for x in some])
            owner = np.repeat(np.arange(len(hosts)), [len(x) for x in parents])
            bad = np.bincount(owner, weights=hit, minlength=len(hosts)) > 0
            yield batch.append_column("listed", pa.array(bad[np.asarray(coded.indices)]))


def _probe_part(domains: pa.Table, listed: pa.Table) -> pa.Table:
    """Those of one part's domains that are in its share of the list."""
    domains = domains.select(["domain"])
    if not len(domains) or not len(listed):
        return domains.slice(0, 0)
    array = DigestArray(listed["domain"].to_pylist())
    with tempfile.NamedTemporaryFile() as file:
        array.open(file)
        return domains.filter(pa.array(array.holds(domains["domain"].to_pylist())))


def _list_size(listed: DataFrame) -> tuple[int, int]:
    """Bytes that the array of a ``domain`` column takes, and the most labels of a domain."""
    size, labels = listed.agg(F.sum(F.octet_length("domain") + 16), F.max(F.size(F.split("domain", "[.]")))).first()
    return size or 0, labels or 0


def _blocked_among(hosts: DataFrame, listed: DataFrame, labels: int, part_bytes: int) -> DataFrame:
    """Distinct ``host`` values that are in ``listed``, or whose parent domain is."""
    space = Workspace(hosts.sparkSession, "url-filter")
    parents = f"transform(sequence(1, least(size(split(host, '[.]')), {labels})), n -> substring_index(host, '.', -n))"
    pairs = space.save(hosts.distinct().select("host", F.explode(F.expr(parents)).alias("domain")), "domains")
    domains = space.save(pairs.select("domain").distinct(), "distinct")
    parts = 1 + (_list_size(domains)[0] + _list_size(listed)[0]) // part_bytes
    dealt = [x.select("domain", F.pmod(F.xxhash64("domain"), F.lit(parts)).alias("part")).groupBy("part") for x in (domains, listed)]
    found = space.save(dealt[0].cogroup(dealt[1]).applyInArrow(_probe_part, "domain string"), "found")
    return space.save(pairs.join(found, "domain").select("host").distinct(), "blocked")


def read_hosts(spark: SparkSession, path: str) -> DataFrame:
    """The hosts of a text file, or a folder of them, as column ``host``.

    A line holds one host, after an address if there is one, as in a hosts file; what
    follows a ``#`` is a comment.
    """
    line = F.trim(F.regexp_replace(F.regexp_replace("value", "#.*", ""), r"\s+", " "))
    return spark.read.text(path).select(F.element_at(F.split(line, " "), -1).alias("host")).where("host != ''")


def judge_urls(
    pages: DataFrame,
    blocked: Sequence[str] | DataFrame = BLOCKED_HOSTS,
    rules: Sequence[tuple[str, str, str]] = RULES,
    max_list_bytes: int = 16 << 20,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block).

    The host stands after the first ``://`` and is lower-cased (A-Z); a null URL or one
    without ``://`` has neither host nor path, fits no rule and is allowed.  Where no
    rule fits, a host is blocked if it or a parent domain is in ``blocked``: some names, or
    a table with a column ``host``, of any size.  Case (A-Z), blanks, nulls and repeats in it
    don't matter.  Up to ``max_list_bytes`` it goes to every task; a longer one is dealt into
    parts of that size.  Repeated pages are judged each.
    """
    spark = pages.sparkSession
    if not isinstance(blocked, DataFrame):
        blocked = spark.createDataFrame(pa.table({"host": pa.array(list(blocked), pa.string())}))
    listed = blocked.select(F.translate(F.trim("host"), UPPER, LOWER).alias("domain")).where("domain != ''").distinct()
    size, labels = _list_size(listed)
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER).alias("host"),
        F.regexp_extract(url, pattern, 2).alias("path"),
    )

    def fits(host: str, path: str) -> Column:
        return ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)

    ordered = sorted(rules, key=lambda x: -len(x[1] + x[2]))
    rule = F.coalesce(*[F.when(fits(host, path), host + path) for _, host, path in ordered], F.lit(None).cast("string"))
    verdict = F.coalesce(*[F.when(fits(host, path), said) for said, host, path in ordered], F.lit(None).cast("string"))
    if not size:
        rows = rows.withColumn("listed", F.lit(False))
    elif size <= max_list_bytes:
        array = DigestArray([x.domain for x in listed.collect()])
        rows = rows.mapInArrow(lambda x: _probe(x, array), "page_id long, host string, path string, listed boolean")
    else:
        found = _blocked_among(rows.select("host"), listed, labels, max_list_bytes)
        rows = rows.join(found.withColumn("listed", F.lit(True)), "host", "left")
    return rows.select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"),
    )


def url_verdicts(spark: SparkSession, folder: str, blocklist: str | None = None) -> DataFrame:
    """The verdict on every page's URL in ``folder``, by the hosts in the text file ``blocklist`` if given."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), read_hosts(spark, blocklist) if blocklist else BLOCKED_HOSTS)
