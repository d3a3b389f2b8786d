import json
import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from linewright.llm.pretokens import PreTokenizer
from linewright.llm.tokens import count_tokens
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    preserves_colliding_columns,
    with_colliding_columns,
)
from tests.support import collect_dicts, table

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    "\u3000",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|",
]
FRAGMENTS += [
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "ΑΣ",
    "İ",
    "e\u0301",
    "\u0301",
    "漢字",
    "12",
]
FRAGMENTS += ["word", " Word", "é", "Ðß", "×", "Да", ".", "'"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / request.param


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(3)

    def sample_fragment() -> str:
        low, high = rng.choice([(0, 0x180), (0, 0x180), (0x2000, 0x2030), (0, 0xD800)])
        astral_char = chr(rng.randrange(0x10000, 0x20000))
        bmp_char = chr(rng.randrange(low, high))
        return rng.choice([*rng.choices(FRAGMENTS, k=4), *[bmp_char] * 4, astral_char])

    return [
        "".join(sample_fragment() for _ in range(rng.randint(0, 12)))
        for _ in range(count)
    ]


def test_token_counts_summed_over_pre_tokens_match_reference_tokenizer(path):
    pre_tokenizer = PreTokenizer(path.read_text())
    reference_tokenizer = Tokenizer.from_file(str(path))
    texts = make_edge_case_texts(8000) + [
        f"a{chr(code)}b {chr(code)}" for code in range(0x2100)
    ]
    pre_tokens, text_indices, pre_token_indices = pre_tokenizer.occurrences(texts)
    subword_counts = list(map(pre_tokenizer.pieces, pre_tokens.to_pylist()))
    token_counts = [0] * len(texts)
    for text_index, pre_token_index in zip(
        text_indices, pre_token_indices, strict=True
    ):
        token_counts[text_index] += subword_counts[pre_token_index]
    for text, count in zip(texts, token_counts, strict=True):
        assert count == len(
            reference_tokenizer.encode(text, add_special_tokens=False)
        ), ascii(text)


@pytest.mark.parametrize("broadcast_bytes", [0, 3000])
def test_edge_case_token_counts_are_exact_regardless_of_broadcast_threshold(
    spark, path, broadcast_bytes
):
    reference_tokenizer = Tokenizer.from_file(str(path))
    rows = EDGE_CASE_ROWS + [
        (n, text, "s")
        for n, text in enumerate(make_edge_case_texts(100) + ["ab" * 9000])
    ]
    docs = with_colliding_columns(table(spark, DOCUMENTS_SCHEMA, rows)).selectExpr(
        "*", "0 AS n_bytes"
    )
    result_rows = collect_dicts(
        count_tokens(docs, str(path), broadcast_bytes=broadcast_bytes)
    )
    texts = [(doc_id, text or "") for doc_id, text, _ in rows]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(reference_tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in texts
    ]
    actual = [(row["doc_id"], row["n_bytes"], row["n_tokens"]) for row in result_rows]
    assert sorted(actual, key=str) == sorted(
        expected, key=str
    ) and preserves_colliding_columns(result_rows)


def test_rejects_unsupported_tokenizer(path):
    config = json.loads(path.read_text()) | {"pre_tokenizer": {"type": "Whitespace"}}
    with pytest.raises(ValueError, match="supported"):
        PreTokenizer(json.dumps(config))
