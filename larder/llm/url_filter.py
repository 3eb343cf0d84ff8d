"""URL allowlists and blocklists, stored as sorted arrays of digests in memory-mapped files.

Spark hashes and sorts the rules into files of bounded size. Each executor downloads them to local disk
once, and its workers share the memory pages read by their binary searches. A list can therefore be far
larger than a worker's memory, and the URLs are never shuffled.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    translate,
    xxhash64,
)

from larder.llm.tasks import Batches, apply_arrow_udf, map_batches
from larder.scale.workspace import checkpoint, new_scratch_path
from larder.sources.storage import list_directory

ALLOW, BLOCK = "allow", "block"
FILE_BYTES = 32 << 20

# Must match the seed of Spark's xxhash64.
_SEED = 42
_ENTRY_SIZE_BYTES = 24
_ARROW_MAGIC = "ARROW1"
# Appended to a host to form a sentinel key indicating that it has rules. Never occurs in a host or path.
_HAS_RULES_MARKER = "#"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_RULE_MATCH_TYPE = pa.struct({"rule": pa.string(), "verdict": pa.string()})


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host after the first ``://``, up to ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


class DigestArray:
    """Lookup table of ``digest``, ``key`` and ``verdict``, partitioned by digest modulo file count and sorted by digest."""

    def __init__(self, paths: Sequence[str]):
        self._files = [
            pa.ipc.open_file(pa.memory_map(path)).get_batch(0) for path in paths
        ]

    def verdicts(self, keys: Sequence[str]) -> np.ndarray:
        """Look up each key's verdict, or ``None`` if absent. Full keys are compared to handle hash collisions."""
        hashes = (xxhash.xxh64_intdigest(key.encode(), _SEED) for key in keys)
        digests = np.fromiter(hashes, np.uint64, len(keys)).view(np.int64)
        lookup_keys = pa.array(keys, pa.string())
        results = np.full(len(keys), None, object)
        for partition_id, entries in enumerate(self._files):
            key_indices = np.flatnonzero(digests % len(self._files) == partition_id)
            sorted_digests = entries["digest"].to_numpy()
            positions, ends = (
                np.searchsorted(sorted_digests, digests[key_indices], side)
                for side in ("left", "right")
            )
            while (pending := positions < ends).any():
                key_indices, positions, ends = (
                    key_indices[pending],
                    positions[pending],
                    ends[pending],
                )
                is_match = np.asarray(
                    pc.equal(
                        entries["key"].take(positions), lookup_keys.take(key_indices)
                    )
                )
                results[key_indices[is_match]] = (
                    entries["verdict"]
                    .take(positions[is_match])
                    .to_numpy(zero_copy_only=False)
                )
                positions = positions + 1
        return results


@dataclass(frozen=True)
class UrlFilter:
    """Compiled URL rules, valid only in the Spark application that compiled them."""

    file_names: tuple[str, ...]
    path_lengths: tuple[int, ...]

    @classmethod
    def compile(cls, rules: DataFrame, file_bytes: int = FILE_BYTES) -> "UrlFilter":
        """Compile a table of ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).

        A null path is treated as empty and matches every URL on the host. Rules are ignored if they have no host,
        have an invalid verdict or could never match a URL. If a rule has both verdicts, ``block`` takes precedence.
        """
        spark = rules.sparkSession
        host, path = col("host"), col("path")
        normalized_rules = rules.select(
            _ascii_lower(host).alias("host"),
            coalesce(path, lit("")).alias("path"),
            "verdict",
        )
        valid_rules = normalized_rules.filter(
            host.rlike(r"^[^/?#]+\z")
            & path.rlike(r"^(/[^?#]*)?\z")
            & col("verdict").isin(ALLOW, BLOCK)
        )
        rules_with_markers = valid_rules.select(
            explode(array(path, lit(_HAS_RULES_MARKER))).alias("rest"),
            "host",
            "verdict",
        )
        entries = checkpoint(
            rules_with_markers.groupBy(concat(host, "rest").alias("key")).agg(
                F.max("verdict").alias("verdict"),
                F.max(F.length(nullif(col("rest"), lit(_HAS_RULES_MARKER)))).alias(
                    "path_length"
                ),
            )
        )
        total_bytes, path_lengths = entries.agg(
            F.sum(octet_length("key") + _ENTRY_SIZE_BYTES), collect_set("path_length")
        ).first()
        if not total_bytes:
            return cls((), ())
        num_files = total_bytes // file_bytes + 1
        hashed_entries = entries.select(
            xxhash64("key").alias("digest"), "key", "verdict"
        )
        partition_id = pmod("digest", lit(num_files)).cast("int")
        partitioned_entries = hashed_entries.repartitionById(
            num_files, partition_id
        ).sortWithinPartitions("digest")
        output_dir = new_scratch_path(spark, "url-rules")
        file_names = _write_arrow_files(partitioned_entries, output_dir)
        if len(file_names) != num_files:
            raise RuntimeError(
                f"expected {num_files} rule files in {output_dir}, found {len(file_names)}"
            )
        for name in file_names:
            spark.sparkContext.addFile(f"{output_dir}/{name}")
        return cls(tuple(file_names), tuple(sorted(path_lengths)))

    def judge(self, pages: DataFrame, default: str = ALLOW) -> DataFrame:
        """Add the ``host`` and ``path`` parsed from ``url``, the best-matching ``rule`` and the ``verdict``.

        A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule
        wins, with ties going to the longer host. If none matches, ``rule`` is null and the verdict is ``default``.
        The same applies to null URLs and URLs without ``://``, whose host and path are empty.
        Rows are evaluated independently on the full URL, so duplicates get the same result and empty input gives
        empty output. Existing columns with these four names are overwritten, and others pass through.
        """
        parsed = pages.withColumns(
            {"host": url_host(col("url")), "path": url_path(col("url"))}
        )
        rule_match = apply_arrow_udf(
            pages,
            self._longest_rules,
            "rule string, verdict string",
            struct("host", "path"),
        )
        return parsed.withColumns(
            {
                "rule": rule_match["rule"],
                "verdict": coalesce(rule_match["verdict"], lit(default)),
            }
        )

    def _longest_rules(self, urls: pa.StructArray) -> pa.StructArray:
        rule_lookup = DigestArray([SparkFiles.get(name) for name in self.file_names])
        hosts = urls.field("host").to_pylist()
        paths = urls.field("path").to_pylist()
        domains_by_host = {host: _domain_suffixes(host) for host in set(hosts)}
        domains = list(
            {domain for domains in domains_by_host.values() for domain in domains}
        )
        markers = rule_lookup.verdicts(
            [domain + _HAS_RULES_MARKER for domain in domains]
        )
        domains_with_rules = {
            domain for domain, marker in zip(domains, markers) if marker
        }
        row_indices, candidate_keys = [], []
        for row_index, (host, path) in enumerate(zip(hosts, paths)):
            for domain in filter(
                domains_with_rules.__contains__, domains_by_host[host]
            ):
                candidate_keys += [
                    domain + path[:length]
                    for length in self.path_lengths
                    if length <= len(path)
                ]
            row_indices += [row_index] * (len(candidate_keys) - len(row_indices))
        best_matches: list[tuple[str | None, str | None]] = [(None, None)] * len(hosts)
        for row_index, key, verdict in zip(
            row_indices, candidate_keys, rule_lookup.verdicts(candidate_keys)
        ):
            if verdict and len(key) > len(best_matches[row_index][0] or ""):
                best_matches[row_index] = (key, verdict)
        return pa.array(best_matches, _RULE_MATCH_TYPE)


def _domain_suffixes(host: str) -> list[str]:
    """Return the host and its parent domains, longest first, up to the DNS limit on label count."""
    labels = host.rsplit(".", 127)
    return [".".join(labels[start:]) for start in range(len(labels))]


def _write_arrow_files(entries: DataFrame, output_dir: str) -> list[str]:
    """Write one Arrow file per partition and return the file names in partition order.

    Spark's text writer is used because it supports any file system, is safe under retries and preserves raw bytes.
    It appends a line separator to each row, so Arrow's trailing magic bytes are used as the separator.
    """
    serialized = map_batches(entries, _serialize_arrow_file, "content binary").select(
        col("content").cast("string")
    )
    serialized.write.text(output_dir, compression="none", lineSep=_ARROW_MAGIC)
    file_names = [
        name
        for name in list_directory(entries.sparkSession, output_dir)
        if name.startswith("part-")
    ]
    return sorted(file_names, key=lambda name: int(name.split("-")[1]))


def _serialize_arrow_file(batches: Batches) -> Batches:
    schema = pa.schema(
        {"digest": pa.int64(), "key": pa.string(), "verdict": pa.string()}
    )
    entries = pa.concat_batches(
        [
            pa.RecordBatch.from_pylist([], schema),
            *(batch.cast(schema) for batch in batches),
        ]
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, schema) as writer:
        writer.write_batch(entries)
    yield pa.record_batch(
        {"content": [sink.getvalue().to_pybytes().removesuffix(_ARROW_MAGIC.encode())]}
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
