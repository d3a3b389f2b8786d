import random

import numpy as np
import pytest

from linewright.llm import decontamination
from linewright.llm.decontamination import (
    OverlapThresholds,
    drop_contaminated,
    flag_contamination,
)
from linewright.llm.starter.prose import Prose
from linewright.llm.tiling import greedy_tiles
from linewright.llm.words import hash_words
from tests.llm.support import (
    LONG_TEXT,
    preserves_colliding_columns,
    make_numbered_df,
    make_edge_case_documents,
)
from tests.support import collect_dicts, keyed, table

ITEMS_SCHEMA = "item_id long, text string"


def reference_greedy_tiling(
    item: list, doc: list, min_match: int
) -> list[tuple[int, int, int]]:
    item, doc, tiles = [*item, None], [*doc, None], []

    def match_length(item_start: int, doc_start: int) -> int:
        pairs = enumerate(zip(item[item_start:], doc[doc_start:], strict=False))
        return next(
            n
            for n, (item_word, doc_word) in pairs
            if item_word is None or item_word != doc_word
        )

    while True:
        matches = (
            (-match_length(i, j), i, j)
            for i in range(len(item))
            for j in range(len(doc))
        )
        neg_length, item_start, doc_start = min(matches)
        if -neg_length < min_match:
            return tiles
        tiles.append((item_start, doc_start, -neg_length))
        item[item_start : item_start - neg_length] = doc[
            doc_start : doc_start - neg_length
        ] = [None] * -neg_length


def test_hash_words_ignores_case_and_punctuation_unless_verbatim():
    texts = ["", "Élan, vital!", "élan\u2014VITAL", "漢字 x", "?!"]
    words = hash_words(texts)
    hashes = [text_hashes.tolist() for text_hashes in words.by_text(words.hashes)]
    assert list(map(len, hashes)) == [0, 2, 2, 3, 0] and hashes[1] == hashes[2]
    assert np.diff(hash_words(texts, verbatim=True).borders).tolist() == [0, 4, 3, 3, 1]
    full_text_words = hash_words([LONG_TEXT])
    sentence_words = hash_words(LONG_TEXT.split(". "))
    assert len(full_text_words.hashes) == len(LONG_TEXT.split())
    assert np.array_equal(full_text_words.hashes, sentence_words.hashes)


def test_greedy_tiling_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        item, doc = (rng.choices(range(1, 4), k=rng.randint(0, 25)) for _ in range(2))
        min_match = rng.randint(1, 4)
        actual = greedy_tiles(
            np.array(item, np.int64), np.array(doc, np.int64), min_match
        )
        assert actual == reference_greedy_tiling(item, doc, min_match)
    assert greedy_tiles(np.ones(50, np.int64), np.ones(500_000, np.int64), 4) == [
        (0, 0, 50)
    ]


@pytest.mark.parametrize("filter_bits", [64, 1 << 20])
def test_flag_contamination_matches_all_pairs_tiling(
    spark, monkeypatch, as_if_huge, filter_bits
):
    monkeypatch.setattr(decontamination, "FILTER_BITS", filter_bits)
    rng = random.Random(2)
    items = [rng.choices("abcde", k=rng.randint(2, 16)) for _ in range(10)]
    docs = [rng.choices("abcdef", k=rng.randint(0, 60)) for _ in range(60)]
    flagged_df = flag_contamination(
        make_numbered_df(spark, map(" ".join, docs)),
        make_numbered_df(spark, map(" ".join, items), ITEMS_SCHEMA),
        OverlapThresholds(min_match=3, min_coverage=0.6, min_words=6),
    )
    rows = collect_dicts(flagged_df)
    assert 10 < sum(row["contaminated"] for row in rows) < 50
    for row in rows:
        matches = []
        for item_id, item in enumerate(items):
            tiles = sorted(reference_greedy_tiling(item, docs[row["doc_id"]], 3))
            covered_words = sum(length for _, _, length in tiles)
            if covered_words >= min(len(item), max(0.6 * len(item), 6)):
                matches.append((-covered_words / len(item), item_id, tiles))
        assert row["matched_items"] == len(matches)
        if matches:
            tiles = [tuple(tile.values()) for tile in row["tiles"]]
            assert (-row["coverage"], row["item_id"], tiles) == min(matches)


def test_drops_reordered_and_reformatted_passages_but_keeps_short_quotes(spark):
    prose = Prose(4)
    parts = [prose.words(8, 8) for _ in range(5)]
    item = ". ".join(parts)
    texts = [
        f"{LONG_TEXT} {item}",
        " ".join(f"{part} {prose.sentences(1, 3)}" for part in reversed(parts)),
        item.upper().replace(" ", "!! "),
        f"{parts[0]} {prose.sentences(3, 3)} " * 9,
        prose.sentences(30, 30),
    ]
    clean_df = drop_contaminated(
        make_numbered_df(spark, texts), make_numbered_df(spark, [item], ITEMS_SCHEMA)
    )
    assert keyed(clean_df, "doc_id", "text") == {3: texts[3], 4: texts[4]}


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    leaked_text = "The very same row comes twice."
    items = [
        (1, None),
        (2, ""),
        (3, "a text"),
        (9, leaked_text),
        (9, leaked_text),
        (8, leaked_text),
    ]
    benchmark = table(spark, ITEMS_SCHEMA, [*items, (None, "a text without any id")])
    rows = collect_dicts(flag_contamination(make_edge_case_documents(spark), benchmark))
    actual = [
        (r["doc_id"], r["item_id"], r["matched_items"])
        for r in rows
        if r["contaminated"]
    ]
    assert sorted(actual, key=str) == [(4, 8, 2), (4, 8, 2), (None, None, 1)]
    assert len(rows) == 11 and preserves_colliding_columns(rows)
    assert (
        drop_contaminated(
            make_edge_case_documents(spark), table(spark, ITEMS_SCHEMA, [])
        ).count()
        == 11
    )
