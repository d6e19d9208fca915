"""URL allowlist and blocklist filtering, backed by memory-mapped sorted arrays of hashes.

A rule consists of a host and a path prefix. It matches that host and all its subdomains if the
URL's path starts with the prefix. The index stores the 64-bit xxHash of every rule in ascending
order, alongside the full rule text. Each URL is expanded into host suffix and path prefix
combinations, which are looked up with a batched binary search. Hash matches are verified against
the stored text, so collisions never change a verdict. Pages are never shuffled, regardless of
the number of rules.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.array_files import ArrayStore
from larder.llm.expressions import null_to_empty
from larder.llm.ragged import positions_by_value, concat_ranges
from larder.llm.words import hash_strings

Digest = Callable[[pa.Array], np.ndarray]

ALLOW, BLOCK = "allow", "block"
RULES_PER_SHARD = 2_000_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PROBES_PER_SEARCH = 200_000


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host is the text after the first `://`, up to the next `/`, `?` or `#`.
    """
    return _lower_ascii(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path up to `?` or `#`, or an empty string if the URL is null or lacks `://`."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


@dataclass(frozen=True)
class RuleIndex:
    """A sharded index of URL rules. Lookups only probe host and path lengths used by some rule."""

    folder: ArrayStore
    shards: int
    filled_shards: frozenset[int]
    host_lengths: list[int]
    path_lengths: list[int]
    digest: Digest

    def longest_rule(self, host: Column | str, path: Column | str) -> Column:
        """Return the longest match as a (rule, verdict) struct, with null fields if none matches.

        Ties are broken in favor of the rule with the longer host.
        """

        @F.arrow_udf("rule string, verdict string")
        def match_rules(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            result_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})
            shard_arrays = {
                shard: self.folder.map(str(shard)) for shard in self.filled_shards
            }
            for hosts, paths in batches:
                best_matches = [(None, None)] * len(hosts)
                for row_indices, probes in self._probes(
                    hosts.to_pylist(), paths.to_pylist()
                ):
                    for i, verdict in sorted(
                        self._confirmed(shard_arrays, pa.array(probes))
                    ):
                        if len(probes[i]) >= len(best_matches[row_indices[i]][0] or ""):
                            best_matches[row_indices[i]] = probes[i], verdict
                yield pa.array(best_matches, result_type)

        return match_rules(host, path)

    def _probes(
        self, hosts: list[str], paths: list[str]
    ) -> Iterator[tuple[list[int], list[str]]]:
        """Yield batches of row indices and their candidate rule strings, shorter hosts first."""
        row_indices, probes = [], []
        for row_index, (host, path) in enumerate(zip(hosts, paths)):
            prefixes = [
                path[:length] for length in self.path_lengths if length <= len(path)
            ]
            for length in self.host_lengths:
                if length > len(host):
                    break
                if length == len(host) or host[-length - 1] == ".":
                    probes += [host[-length:] + prefix for prefix in prefixes]
                    row_indices += [row_index] * len(prefixes)
            if len(probes) >= _PROBES_PER_SEARCH:
                yield row_indices, probes
                row_indices, probes = [], []
        if probes:
            yield row_indices, probes

    def _confirmed(
        self, shard_arrays: dict[int, dict], probes: pa.Array
    ) -> Iterator[tuple[int, str]]:
        """Yield the index and verdict of each probe that exactly matches a stored rule."""
        keys = self.digest(probes)
        for shard, probe_indices in positions_by_value(keys % np.uint64(self.shards)):
            if shard not in shard_arrays:
                continue
            stored_keys = shard_arrays[shard]["keys"].to_numpy()
            starts, ends = (
                stored_keys.searchsorted(keys[probe_indices], side)
                for side in ("left", "right")
            )
            probe_indices, rule_indices = np.repeat(
                probe_indices, ends - starts
            ), concat_ranges(starts, ends - starts)
            is_equal = pc.equal(
                shard_arrays[shard]["rules"].take(rule_indices),
                probes.take(probe_indices),
            )
            is_equal = is_equal.to_numpy(zero_copy_only=False)
            is_blocked = (
                shard_arrays[shard]["blocks"].take(rule_indices[is_equal]).to_pylist()
            )
            yield from zip(
                probe_indices[is_equal].tolist(),
                (BLOCK if b else ALLOW for b in is_blocked),
            )


def index_rules(
    rules: DataFrame,
    rules_per_shard: int = RULES_PER_SHARD,
    digest: Digest = hash_strings,
) -> RuleIndex:
    """Write `rules` (host, path, verdict) as sorted arrays, with one task and file per shard.

    A null or empty path matches every path; other paths get a leading `/` if it is missing. Rules
    without a host or verdict are ignored. If duplicate rules conflict, `block` takes precedence.
    Any verdict other than `allow` or `block` fails the job.
    """
    spark = rules.sparkSession
    array_store = ArrayStore(spark, "url-rules")
    verdict = F.col("verdict")
    path = null_to_empty("path")
    verdict_error = F.raise_error(
        F.concat(F.lit("a rule has the unknown verdict "), verdict)
    )
    is_normalized = (path == "") | path.startswith("/")
    valid_rules = rules.filter((F.col("host") != "") & verdict.isNotNull()).select(
        _lower_ascii(F.col("host")).alias("host"),
        F.when(is_normalized, path).otherwise(F.concat(F.lit("/"), path)).alias("path"),
        F.when(verdict.isin(ALLOW, BLOCK), verdict == BLOCK)
        .otherwise(verdict_error)
        .alias("blocks"),
    )
    num_rules, host_lengths, path_lengths = valid_rules.agg(
        F.count("*"), F.collect_set(F.length("host")), F.collect_set(F.length("path"))
    ).first()
    num_shards = num_rules // rules_per_shard + 1

    @F.arrow_udf("int")
    def assign_shard(texts: pa.Array) -> pa.Array:
        return pa.array((digest(texts) % np.uint64(num_shards)).astype(np.int32))

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            rows = pa.concat_batches(batches)
            keys = digest(rows["rule"])
            rows = rows.take(np.argsort(keys))
            shard_name = str(rows["shard"][0])
            array_store.write(
                shard_name,
                keys=np.sort(keys),
                rules=rows["rule"],
                blocks=rows["blocks"],
            )
            yield rows.select(["shard"]).slice(0, 1)

    written_shards = (
        valid_rules.groupBy(F.concat("host", "path").alias("rule"))
        .agg(F.max("blocks").alias("blocks"))
        .withColumn("shard", assign_shard("rule"))
        .repartitionById(num_shards, "shard")
        .mapInArrow(write_shard, "shard int")
    )
    filled_shards = frozenset(row.shard for row in written_shards.collect())
    array_store.publish(spark)
    return RuleIndex(
        array_store,
        num_shards,
        filled_shards,
        sorted(host_lengths),
        sorted(path_lengths),
        digest,
    )


def apply_url_rules(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict) for every row of `pages` (page_id, url).

    If no rule matches, e.g. for a null or malformed URL, `rule` is null and `verdict` is `default`.
    """
    parsed = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    matched = parsed.withColumn("match", index.longest_rule("host", "path"))
    verdict = F.coalesce("match.verdict", F.lit(default))
    return matched.select(*parsed.columns, "match.rule", verdict.alias("verdict"))


def drop_blocked(pages: DataFrame, index: RuleIndex, default: str = ALLOW) -> DataFrame:
    """Filter `pages` to rows whose `url` is allowed, preserving all columns."""
    match = index.longest_rule(url_host("url"), url_path("url"))
    return pages.filter(F.coalesce(match.verdict, F.lit(default)) == ALLOW)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())
