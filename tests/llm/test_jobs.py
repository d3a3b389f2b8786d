"""Tests for the built-in jobs and the pipeline on sample, edge-case and empty corpora."""

import hashlib
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from linewright.llm import queries, recipe
from linewright.llm.__main__ import main
from linewright.llm.starter.prose import Prose
from linewright.sources.scratch import pin
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    preserves_colliding_columns,
    with_colliding_columns,
)
from tests.support import collect_dicts, keyed, table

# The token is a fake test value.
ROW_WITH_SECRET = (8, "é token=0123456789abcdef", "a")
EDGE_CASE_TABLES = {
    "documents": (DOCUMENTS_SCHEMA, [*EDGE_CASE_ROWS, ROW_WITH_SECRET]),
    "labels": ("doc_id long, quality int", [(4, 1), (4, 1), (None, 0), (5, None)]),
    "benchmark": (
        "item_id long, text string",
        [(None, None), (1, "one id with a first text")],
    ),
    "pages": (
        "page_id long, url string, html string",
        [(None, None, None), (1, "", "")] * 2,
    ),
    "embeddings": (
        "vec_id long, embedding array<float>",
        [(0, [1.0]), (None, None), (1, [])],
    ),
}


def write_corpus(spark, corpus_dir, keep_rows: bool) -> str:
    for name, (schema, rows) in EDGE_CASE_TABLES.items():
        df = with_colliding_columns(table(spark, schema, rows if keep_rows else []))
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("odd"), keep_rows=True)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty"), keep_rows=False)


@pytest.mark.parametrize(
    "job", [*queries.JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_shard_listing_reports_text_sizes_and_checksums(spark, odd_corpus):
    listing_df = queries.shard_listing(spark, odd_corpus).select(
        "doc_id", "size", "text_crc32"
    )
    contents = [
        (doc_id, (text or "").encode())
        for doc_id, text, _ in [*EDGE_CASE_ROWS, ROW_WITH_SECRET]
    ]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content)) for doc_id, content in contents
    ]
    assert Counter(map(tuple, listing_df.collect())) == Counter(expected)


def test_cli_writes_hex_fingerprints(spark, odd_corpus, tmp_path):
    main(["simhash_groups", "--data", odd_corpus, "--output", str(tmp_path / "groups")])
    groups = set(spark.read.parquet(str(tmp_path / "groups")).collect())
    assert {(doc_id, "0" * 16, 1) for doc_id in (1, 2, 3, None)} < groups
    assert all(f"{int(row.fingerprint, 16):016x}" == row.fingerprint for row in groups)


def test_secret_findings_include_spans_and_sha256_digest(spark, odd_corpus):
    findings = {
        row.doc_id: row[1:]
        for row in queries.secret_findings(spark, odd_corpus).collect()
    }
    spans = "assign:2:24,hex:8:24"
    assert findings[8] == (1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert findings[1] == (0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


def test_pipeline_handles_edge_case_rows(spark, odd_corpus, tmp_path):
    rows = collect_dicts(
        corpus_pipeline.run(spark, odd_corpus, str(tmp_path / "shards"))
    )
    text_counts = Counter(row["text"] for row in rows)
    assert preserves_colliding_columns(rows) and list(
        tmp_path.glob("shards/shard=0/*/*.parquet")
    )
    assert (
        text_counts["the very same row comes twice"] == 2
        and "one id with a first text" not in text_counts
    )
    assert len({(row["shard"], row["slot"]) for row in rows}) == len(rows)


def test_each_filter_stage_drops_its_injected_document(spark, medium_data):
    input_df = recipe.read_table(spark, medium_data, "documents").select(
        "doc_id", "text", "source"
    )
    labels = recipe.read_table(spark, medium_data, "labels")
    high_quality_df = input_df.join(labels.where("quality = 1"), "doc_id")
    originals = [
        row.text
        for row in high_quality_df.where("length(text) > 3000")
        .orderBy("doc_id")
        .take(2)
    ]
    benchmark_text = recipe.read_table(spark, medium_data, "benchmark").first().text
    injected_rows = {
        "quality_classifier": (
            -1,
            Prose(1).words(200, 200).upper().replace(" ", "!! "),
            "src1",
        ),
        "simhash_near_dedup": (10**6, originals[0].replace(" ", "  "), "src1"),
        "benchmark_decontamination": (
            -3,
            f"{originals[1][:900]} {benchmark_text}",
            "src1",
        ),
    }
    docs = input_df.unionByName(table(spark, DOCUMENTS_SCHEMA, injected_rows.values()))
    for name, stage in corpus_pipeline.STAGES[:3]:
        before = keyed(docs, "doc_id")
        docs = pin(stage(spark, docs, medium_data))
        after = keyed(docs, "doc_id")
        assert injected_rows[name][0] in before.keys() - after.keys()
        assert len(after) > 0.8 * len(before) and all(
            before[i] == after[i] for i in after
        )
