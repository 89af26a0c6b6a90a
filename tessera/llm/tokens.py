"""Token ids of many texts by a byte-level BPE vocabulary: each distinct word of
a batch is encoded once."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

#: How byte-level vocabularies part a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A word can be encoded by itself unless a space and other white space meet, since runs of white space are merged.
WHITE = r"[\s\v\x{85}\p{Z}]"
UNSURE = rf"{WHITE} (?:{WHITE}|\z)"
EDGE = rf"^{WHITE}|{WHITE}$|^$"
SLICE_BYTES = 6 << 20


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class TextEncoder:
    """The ids that ``tokenizers.Tokenizer.encode`` gives without special tokens.

    ``spec`` is the content of a tokenizer file with a byte-level BPE model whose
    ids follow the order of its merges. Names of special tokens in a text are ordinary
    text. A word is never joined with the space after it, so texts are cut
    before spaces; the few where that could be wrong are encoded whole.
    """

    def __init__(self, spec: str):
        spec = json.loads(spec)
        split, merges = spec["pre_tokenizer"], spec["model"]["merges"]
        special = {t["content"] for t in spec["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        merged = [spec["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
        if spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or merged != sorted(merged):
            raise ValueError("the tokenizer has no byte-level vocabulary in merge order")
        self.model = tiktoken.Encoding("file", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.width = np.zeros(max(ranks.values()) + 1, np.int64)  # bytes that an id stands for
        for token, i in ranks.items():
            self.width[i] = len(token)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start (one entry more than texts). Null is empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, UNSURE)
        lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        firsts = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
        words = lists.flatten()
        first = pc.if_else(whole, texts, words.take(pa.array(firsts)))
        after = words.dictionary_encode()
        blank, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        entries = pc.binary_join_element_wise(blank, after.dictionary, space)
        apart = pc.match_substring_regex(after.dictionary, EDGE).to_numpy(zero_copy_only=False)

        joined = entries.filter(pa.array(~apart))
        ids = np.array(self.model.encode_ordinary(str(joined.buffers()[2] or b"", "utf-8")), "<u4")
        ends = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum(pc.binary_length(joined).to_numpy())) + 1
        others = [np.array(self.model.encode_ordinary(t), "<u4") for t in entries.filter(pa.array(apart)).to_pylist() + first.to_pylist()]
        sides = np.r_[0, ends, len(ids) + np.cumsum([len(o) for o in others], dtype=np.int64)] * 4
        known = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sides) - 1, [None, pa.py_buffer(sides), pa.py_buffer(b"".join([ids, *others]))])

        place = np.argsort(np.argsort(apart, kind="stable"))  # of each entry among the joined and then the other ones
        code = place[after.indices.to_numpy()] if len(place) else np.zeros(0, np.int64)
        code[firsts] = len(place) + np.arange(len(firsts))
        found = known.take(pa.array(code))
        offsets = np.frombuffer(found.buffers()[1], np.int64, len(code) + 1) // 4
        return np.frombuffer(found.buffers()[2], "<u4", offsets[-1]), np.r_[offsets[firsts], offsets[-1]]


@lru_cache(1)
def encoder(spec: str) -> TextEncoder:
    """One encoder for all tasks of a worker."""
    return TextEncoder(spec)


def slices(texts: pa.Array, limit: int = SLICE_BYTES):
    """Ranges of rows that hold about ``limit`` bytes of text each; a longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield start, end
        start = end
