import os
from collections import Counter
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_rows
from tests.support import values
from tillstar.llm import queries
from tillstar.llm.pre_tokens import load_tokenizer
from tillstar.llm.texts import Texts
from tillstar.llm.token_counts import count_tokens

FOLDER = Path(os.environ["TOKENIZER_DIR"])
FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *" \n\t'stmd1.!é日😀  \x85\x1c▁",
    "  ",
    "re",
    "ve",
    "ll",
    "the",
    "<|endoftext|>",
    "<|",
    "<s>",
]


@cache
def library_counter(name):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=str(FOLDER / name))
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(str(FOLDER / name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@cache
def cutter_and_counter(name):
    tokenizer = load_tokenizer(FOLDER / name)
    return tokenizer.cutter(), tokenizer.counter()


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        max_size=4,
    )
)
def test_counts_per_pre_token_sum_to_library_token_count(name, texts):
    pre_tokenize, token_counter = cutter_and_counter(name)
    normalized, offsets = pre_tokenize(Texts.of(pa.array(texts, pa.string())))
    for text, (start, end) in zip(texts, pairwise(normalized.bounds)):
        text_offsets = offsets[(start <= offsets) & (offsets <= end)]
        assert sum(
            token_counter(
                [
                    normalized.data[a:b].tobytes().decode()
                    for a, b in pairwise(text_offsets)
                ]
            )
        ) == library_counter(name)(text)


@pytest.mark.parametrize(
    ("name", "broadcast_bytes"), [(FILES[0], 0), *zip(FILES, (3000, 10**6, 3000))]
)
def test_edge_case_counts_match_library_across_broadcast_limits(
    spark, name, broadcast_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        "it's <|endoftext|> they'll",
        generate_text(1, 40_000),
        "x" * 30_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "same id"), (4, "same id")]
    counts = count_tokens(documents(spark, rows), FOLDER / name, broadcast_bytes)
    expected = [
        (doc_id, len((text or "").encode()), library_counter(name)(text))
        for doc_id, text in rows
    ]
    assert Counter(values(counts)) == Counter(expected)


def test_sample_corpus_counts_match_library(spark, medium_shop):
    token_counter = library_counter(queries.TOKENIZER_FILE)
    rows = sorted(read_rows(medium_shop, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            len(text.encode()),
            num_tokens := token_counter(text),
            num_tokens > 1024,
        )
        for doc_id, text in rows
    ]
    assert values(queries.token_counts(spark, medium_shop)) == expected


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="neither"):
        load_tokenizer(FOLDER / "byte_bpe_50k.tiktoken")
