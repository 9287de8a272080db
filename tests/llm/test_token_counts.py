import json
import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from signalyard.llm import plans
from signalyard.llm.byte_pairs import BpeEncoder
from signalyard.llm.fragments import (
    FragmentCache,
    split_fragments,
    load_tokenizer,
    get_tokenizer_path,
)
from signalyard.llm.token_counts import count_tokens
from tests.llm.support import EDGE_CASE_TEXTS, assert_extra_columns_preserved, documents

# Synthetic edge cases for normalization, pre-tokenization and BPE merges.
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u0085",
    "\u3000",
    "\x1c",
    "\x00",
    ".",
    ",",
    "'s",
    "'",
]
EDGE_CASE_FRAGMENTS += [
    "a",
    "aaa",
    "The",
    "e\u0301",
    "\u0301",
    "İ",
    "ΟΣ",
    "12",
    "!!",
    "日本",
    "😀",
    "<|",
    "|>",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", ".\n"]


@cache
def loaded(name: str) -> tuple[Tokenizer, BpeEncoder]:
    tokenizer = load_tokenizer(get_tokenizer_path(name))
    return tokenizer, BpeEncoder(tokenizer)


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return loaded(name)[0].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [plans.COUNTING_TOKENIZER, plans.PACKING_TOKENIZER])
@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=25
    ).map("".join)
)
def test_fragment_encoding_matches_reference_tokenizer(name, text):
    fragments = split_fragments(pa.array([text]))[0].to_pylist()
    expected = reference_token_ids(name, text)
    assert [
        token for fragment in fragments for token in reference_token_ids(name, fragment)
    ] == expected
    assert loaded(name)[1].encode(fragments).flatten().to_pylist() == expected


@pytest.mark.parametrize("name", [plans.COUNTING_TOKENIZER, plans.PACKING_TOKENIZER])
def test_unicode_word_encoding_matches_reference_tokenizer(name):
    rng = random.Random(0)
    letters = [chr(code_point) for code_point in range(0x41, 0x600)]
    words = [
        rng.choice(["", " "]) + "".join(rng.choices(letters, k=n % 4))
        for n in range(20_000)
    ]
    assert loaded(name)[1].encode(words).to_pylist() == [
        reference_token_ids(name, word) for word in words
    ]


def test_counts_tokens_per_row_for_edge_cases(spark, word_tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(EDGE_CASE_FRAGMENTS),
        "a" * 20_001,
        "Many words, again. " * 30_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one"), (3, "one")]
    docs_df = documents(spark, rows).selectExpr("*", "'stale' AS n_tokens")
    result = count_tokens(docs_df, word_tokenizer).collect()
    expected = [
        len(reference_token_ids(plans.COUNTING_TOKENIZER, text)) for _, text in rows
    ]
    assert [row.n_tokens for row in result] == expected
    assert_extra_columns_preserved(result)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "")]])
def test_empty_or_null_input_has_zero_tokens(spark, word_tokenizer, rows):
    counts_df = count_tokens(documents(spark, rows), word_tokenizer)
    assert [row.n_tokens for row in counts_df.collect()] == [0] * len(rows)


def test_token_counts_plan_matches_reference_tokenizer(spark, medium_data):
    texts = dict(
        plans.read_table(spark, medium_data, "documents")["doc_id", "text"].collect()
    )
    result = plans.token_counts(spark, medium_data).collect()
    assert len(result) == len(texts)
    for doc_id, *metrics in result:
        count = len(reference_token_ids(plans.COUNTING_TOKENIZER, texts[doc_id]))
        assert metrics == [len(texts[doc_id].encode()), count, count > 2048]


def test_full_cache_recomputes_uncached_fragments(monkeypatch):
    monkeypatch.setattr("signalyard.llm.fragments._REMEMBERED_FRAGMENTS", 2)
    cache_misses = []

    def compute_lengths(fragments: list[str]) -> pa.Array:
        cache_misses.extend(fragments)
        return pa.array(map(len, fragments), pa.int64())

    length_cache = FragmentCache(compute_lengths)
    assert length_cache(pa.array(["a", "bb", "a", "ccc"])).to_pylist() == [1, 2, 1, 3]
    assert length_cache(pa.array(["ccc", "bb"])).to_pylist() == [3, 2]
    assert cache_misses == ["a", "bb", "ccc", "ccc"]


def test_rejects_unsupported_tokenizers(byte_tokenizer, tmp_path):
    definition = json.loads(byte_tokenizer.read_text())
    definition["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="comes before"):
        BpeEncoder(Tokenizer.from_str(json.dumps(definition)))

    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="independently"):
        load_tokenizer(tmp_path / "prefixed.json")
