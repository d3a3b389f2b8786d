"""Streaming job that cleans the feed and writes a log of typed order line versions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2, struct, to_json, unhex, unix_micros

from linewright.operators.feed import get_invalid_rows, get_valid_versions
from linewright.schema import KEY, LINE_COLUMNS
from linewright.sources.keyed import KeyedTable
from linewright.sources.scratch import pin
from linewright.sources.warehouse import Release
from linewright.streaming.runner import StreamJob

VERSION_LOG = "line_version_log"
QUARANTINE = "stream_quarantine"

_LOGGED_DIGESTS_TABLE = KeyedTable("logged_version_digests", (KEY, "digest"))


def version_log(feed: DataFrame) -> StreamJob:
    """Append deduplicated valid versions to the log, and quarantine every invalid row.

    Duplicates are detected however late they arrive, using stored digests keyed by order line.
    Executors keep no state, and a micro-batch reads only the digest files covering its line keys.
    """
    return StreamJob("version_log", feed, _append_batch)


def _append_batch(release: Release, rows: DataFrame) -> None:
    version_json = to_json(
        struct(unix_micros("changed_at").alias("changed"), *LINE_COLUMNS)
    )
    distinct_versions = (
        get_valid_versions(rows).select("changed_at", *LINE_COLUMNS).distinct()
    )
    incoming_versions = pin(
        distinct_versions.withColumn("digest", unhex(sha2(version_json, 256)))
    )
    digests = incoming_versions.select(*_LOGGED_DIGESTS_TABLE.order)
    digests_slice = _LOGGED_DIGESTS_TABLE.excerpt(
        release, digests, _LOGGED_DIGESTS_TABLE.order
    )
    digests_slice.replace(digests)
    new_versions = incoming_versions.join(
        digests_slice.matching, "digest", "anti"
    ).drop("digest")
    release.write_all(
        {}, append={VERSION_LOG: new_versions, QUARANTINE: get_invalid_rows(rows)}
    )
