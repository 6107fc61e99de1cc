"""Split texts into pre-tokens at boundaries a tokenizer never merges across, and count the tokens in each."""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np

from tillstar.llm.arrays import run_start_mask
from tillstar.llm.texts import CharacterClassifier, Texts

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)

# English contraction suffixes, which byte-level tokenizers treat as separate pre-tokens.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")

PreTokenizer = Callable[[Texts], tuple[Texts, np.ndarray]]
PieceCounter = Callable[[list[str]], list[int]]


@dataclass(frozen=True)
class JsonTokenizer:
    """A ``tokenizers`` model that is either byte-level or drops whitespace. Each special token counts as one token."""

    content: str
    byte_level: bool
    specials: tuple[str, ...]

    def cutter(self) -> PreTokenizer:
        """Build a pre-tokenizer that returns the preprocessed texts and their pre-token boundaries."""
        if not self.byte_level:
            return _split_before_spaces
        from tokenizers.pre_tokenizers import ByteLevel

        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

        def classify_char(char: str) -> int:
            # Probe the library, because its Unicode tables may differ from Python's.
            return next(
                (
                    i
                    for i, probe in enumerate("a1!")
                    if len(pre_tokenize(probe + char)) == 1
                ),
                _SPACE,
            )

        classifier = CharacterClassifier(classify_char)
        longest_first = sorted(self.specials, key=len, reverse=True)
        special_pattern = re.compile(
            "|".join(map(re.escape, longest_first)).encode() or b"(?!)"
        )
        return lambda texts: (
            texts,
            _byte_level_boundaries(texts, classifier.of(texts.data), special_pattern),
        )

    def counter(self) -> PieceCounter:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda strings: [
            len(tokens)
            for tokens in tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ]


@dataclass(frozen=True)
class SentencePieceTokenizer:
    """A ``sentencepiece`` model that prepends a space to each text and has spaces only at the start of pieces."""

    content: bytes

    def cutter(self) -> PreTokenizer:
        def pre_tokenize(texts: Texts) -> tuple[Texts, np.ndarray]:
            starts = texts.bounds[:-1][np.diff(texts.bounds) > 0]
            bounds = texts.bounds + np.searchsorted(starts, texts.bounds)
            return _split_before_spaces(
                Texts(np.insert(texts.data, starts, ord(" ")), bounds)
            )

        return pre_tokenize

    def counter(self) -> PieceCounter:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=self.content)

        def count_pieces(strings: list[str]) -> list[int]:
            # The model adds the leading space itself, except to an empty text. A single space is one piece.
            return [
                len(ids) or 1
                for ids in processor.encode(
                    [string[1:] for string in strings], num_threads=1
                )
            ]

        return count_pieces


def load_tokenizer(path: str | Path) -> JsonTokenizer | SentencePieceTokenizer:
    """Load a local ``.json`` or ``.model`` file. Raises ``ValueError`` if its pre-tokenization is unsupported."""
    path = Path(path)
    if path.suffix == ".model":
        return SentencePieceTokenizer(path.read_bytes())
    if path.suffix != ".json":
        raise ValueError(
            f"{path.name} is neither a tokenizers .json file nor a sentencepiece .model file."
        )
    content = path.read_text(encoding="utf-8")
    config = json.loads(content)
    pre_tokenizer = config["pre_tokenizer"] or {}
    byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
    )
    added_tokens = config["added_tokens"]
    tokenizer = JsonTokenizer(
        content, byte_level, tuple(token["content"] for token in added_tokens)
    )
    if byte_level:
        supported = not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
    else:
        supported = tokenizer.counter()([" "]) == [0] and not any(
            " " in special for special in tokenizer.specials
        )
    if not supported:
        raise ValueError(
            f"{path.name} can merge across pre-tokens, so its tokens cannot be counted from them."
        )
    return tokenizer


def _split_before_spaces(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Split before each run of spaces, unless it follows U+2581, which sentencepiece treats as a space."""
    is_space = texts.data == ord(" ")
    is_boundary = np.append(is_space & run_start_mask(is_space), True)
    is_boundary[
        [match.end() for match in re.finditer("▁".encode(), texts.data.tobytes())]
    ] = False
    is_boundary[texts.bounds] = True
    return texts, np.flatnonzero(is_boundary)


def _byte_level_boundaries(
    texts: Texts, char_classes: np.ndarray, special_pattern: re.Pattern
) -> np.ndarray:
    """Find boundaries between runs of letters, numbers, whitespace and other characters, as byte-level tokenizers do."""
    data, raw = texts.data, texts.data.tobytes()
    special_spans = [
        m.span()
        for span in pairwise(texts.bounds.tolist())
        for m in special_pattern.finditer(raw, *span)
    ]
    is_forced = np.zeros(len(data) + 1, bool)
    is_forced[texts.bounds] = is_forced[np.array(special_spans, np.int64).ravel()] = (
        True
    )
    is_boundary = is_forced | np.append(run_start_mask(char_classes), True)

    # The last whitespace character before a run is its own pre-token, or part of that run if it is a plain space.
    last_space = np.flatnonzero(
        (char_classes == _SPACE) & is_boundary[1:] & ~is_forced[1:]
    )
    final_bytes = data[last_space]
    is_boundary[last_space + 1] = final_bytes != ord(" ")
    multibyte_idx = np.flatnonzero(final_bytes >= 0x80)
    last_space[multibyte_idx] -= np.where(
        data[last_space[multibyte_idx] - 1] >= 0xC0, 1, 2
    )
    is_boundary[last_space] = True

    starts, ends = (
        np.array([m.span() for m in _CONTRACTION.finditer(raw)], np.int64)
        .reshape(-1, 2)
        .T
    )
    is_contraction = is_boundary[starts] & ~is_forced[starts + 1] & ~is_forced[ends - 1]
    is_boundary[starts[is_contraction] + 1], is_boundary[ends[is_contraction]] = (
        False,
        True,
    )

    for start, end in special_spans:
        is_boundary[start + 1 : end] = False
    return np.flatnonzero(is_boundary)
