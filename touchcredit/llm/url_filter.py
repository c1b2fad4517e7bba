"""URL filter: fixed rules first, then a model for the addresses that no rule decides.

The model is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled addresses.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains, below a path."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash sign, A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash sign."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as struct<rule, verdict>; null when none does."""
    found: Column | None = None
    for rule in sorted(rules, key=lambda r: (-len(r.name), -len(r.host), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return found if found is not None else F.lit(None).cast("struct<rule: string, verdict: string>")


def ngram_buckets(host: str, path: str, buckets: int, sizes: Sequence[int] = (3, 4, 5)) -> np.ndarray:
    """Hashed character n-grams, kept apart by whether they lie in the host or in the path."""
    found = set()
    for mark, part in (("h", f"^{host}$"), ("p", f"^{path}$")):
        for n in sizes:
            for i in range(max(1, len(part) - n + 1)):
                found.add(zlib.crc32(f"{mark}{part[i:i + n]}".encode("utf-8", "surrogatepass")) % buckets)
    return np.fromiter(sorted(found), np.int64, len(found))


@dataclass(frozen=True)
class UrlModel:
    """Weights of the n-gram buckets; a positive sum blocks."""

    weights: np.ndarray
    offset: float

    def blocked_chance(self, host: str, path: str) -> float:
        at = ngram_buckets(host, path, len(self.weights))
        z = self.offset + self.weights[at].sum() / np.sqrt(len(at))
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def train_url_model(labelled: Sequence[tuple[str, str, bool]], buckets: int = 1 << 14, rounds: int = 20,
                    rate: float = 0.5, penalty: float = 1e-4, seed: int = 7) -> UrlModel:
    """Fit from (host, path, blocked) rows by stochastic gradient steps; both classes weigh the same."""
    weights, offset = np.zeros(buckets), 0.0
    rows = [(ngram_buckets(host, path, buckets), float(blocked)) for host, path, blocked in labelled]
    shares = {k: sum(y == k for _, y in rows) / max(1, len(rows)) for k in (0.0, 1.0)}
    draw = np.random.default_rng(seed)
    for n in range(rounds if rows else 0):
        for i in draw.permutation(len(rows)):
            at, blocked = rows[i]
            scale = 1 / np.sqrt(len(at))
            chance = 1 / (1 + np.exp(-np.clip(offset + weights[at].sum() * scale, -500, 500)))
            step = rate / (1 + n) * (blocked - chance) * 0.5 / shares[blocked]
            weights[at] += step * scale - penalty * rate * weights[at]
            offset += 0.1 * step
    return UrlModel(weights, offset)


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule], labelled: DataFrame, id_column: str = "page_id",
                url_column: str = "url", max_labelled: int = 5_000) -> DataFrame:
    """Verdict on every page: (id, host, path, rule, verdict, blocked_chance).

    ``labelled`` is a small table (url, blocked); more than ``max_labelled``
    rows are refused.  A null address, or one without ``://``, has an empty
    host and path, fits no rule and is judged by the model; repeated rows are
    judged each.  Where a rule decides, ``blocked_chance`` is null.
    """
    examples = labelled.where(F.col("blocked").isNotNull()) \
        .select(url_host(F.col("url")), url_path(F.col("url")), "blocked").limit(max_labelled + 1).collect()
    if len(examples) > max_labelled:
        raise ValueError(f"more than {max_labelled} labelled addresses")
    model = train_url_model([(h, p, bool(b)) for h, p, b in sorted(examples)])

    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.blocked_chance(h, p) if v is None else None
                     for h, p, v in zip(*(batch.column(c).to_pylist() for c in ("host", "path", "verdict")))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())],
                                             names=[*batch.schema.names, "blocked_chance"])

    rows = pages.select(id_column, url_host(pages[url_column]).alias("host"), url_path(pages[url_column]).alias("path")) \
        .withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)) \
        .select(id_column, "host", "path", "_rule.rule", "_rule.verdict")
    kind = rows.schema[0].dataType.simpleString()
    judged = rows.mapInArrow(chances, f"`{id_column}` {kind}, host string, path string, rule string, verdict string, "
                                      "blocked_chance double")
    by_model = F.when(F.col("blocked_chance") >= 0.5, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce("verdict", by_model))
