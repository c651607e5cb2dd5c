"""Vocabulary readers and the pre-tokenization pattern for byte-level BPE tokenizers."""

import base64
import functools
import json
import os
import sys
from dataclasses import dataclass
from pathlib import Path

import regex
import tiktoken

# Standard pre-tokenization pattern for byte-level tokenizers: contractions, then letters, digits or symbols with an
# optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

RANKS_FILE = "byte_bpe_50k.tiktoken"
MERGES_FILE = "byte_bpe_50k.json"
SINGLE_BYTES = [bytes([value]) for value in range(256)]


@dataclass(frozen=True)
class MergeList:
    """A tokenizer definition: its merges in rank order and the strings that always encode to one special token."""

    merges: list[tuple[bytes, bytes]]
    special_strings: list[str]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory` (default: $TOKENIZER_DIR). Only the driver reads the file."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a `.tiktoken` file, which has one base64 token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_merge_list(path: str) -> MergeList:
    """The merges in a `tokenizer.json`. Settings that would change the tokens of plain byte-level BPE are refused."""
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_settings = [
        config["normalizer"],
        (pre_tokenizer.get("type"), model["type"]) != ("ByteLevel", "BPE"),
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ["single_word", "lstrip", "rstrip"]
        ),
    ]
    if any(unsupported_settings):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file stores visible bytes as themselves and maps the rest, in order, to code points starting at U+0100.
    remapped_bytes = [
        value
        for value in range(256)
        if chr(value) == " " or not chr(value).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    merges = [
        tuple(part.translate(byte_decoder).encode("latin-1") for part in pair)
        for pair in pairs
    ]
    return MergeList(merges, [token["content"] for token in added_tokens])


@functools.cache
def _compatible_unicode_class(name: str) -> str:
    """Restrict a Unicode class such as `\\p{L}` to exclude characters too new for the tokenizer libraries."""
    class_chars = "".join(
        regex.findall(f"{name}+", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    ranks = {token: rank for rank, token in enumerate(SINGLE_BYTES)}
    probe = tiktoken.Encoding(
        "probe", pat_str=name, mergeable_ranks=ranks, special_tokens={}
    )
    unsupported = set(
        map(
            ord,
            set(class_chars) - set(probe.decode(probe.encode_ordinary(class_chars))),
        )
    )
    if not unsupported:
        return name
    range_starts = sorted(
        code_point for code_point in unsupported if code_point - 1 not in unsupported
    )
    range_ends = sorted(
        code_point for code_point in unsupported if code_point + 1 not in unsupported
    )
    ranges = "".join(
        f"{chr(start)}-{chr(end)}"
        for start, end in zip(range_starts, range_ends, strict=True)
    )
    # Check the lower bound first so common characters skip the long list of ranges.
    return f"[{name}--[[^\\x00-{chr(range_starts[0] - 1)}]&&[{ranges}]]]"


def compile_split_pattern(pattern: str = SPLIT_PATTERN) -> regex.Pattern:
    """Compile a split pattern with letter and digit classes that match those of the tokenizer libraries."""
    for name in (r"\p{L}", r"\p{N}"):
        pattern = pattern.replace(name, _compatible_unicode_class(name))
    return regex.compile(pattern, regex.VERSION1)
