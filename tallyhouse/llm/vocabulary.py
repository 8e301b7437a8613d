"""Pre-tokenization, merging and decoding for a byte-level BPE vocabulary loaded from a ``tokenizers`` JSON file.

The ``tokenizers`` library is used only to normalise and pre-tokenize text outside the fast path, because its
own Unicode tables define word boundaries. Merging and decoding are vectorised.
"""

import heapq
import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    to_list_array,
    get_buffer_and_offsets,
    sizes_to_offsets,
    get_value_lengths,
)

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points from U+0100 on.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
)

# The pipeline of tokenizers that lowercase text and drop whitespace. It splits Latin letters followed by
# ASCII punctuation into at most two words, so such chunks take a fast path that bypasses the library.
_LOWER_CASE_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_PLAIN_CHUNK_PATTERN = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]*)(?P<marks>[!-&(-/:;?|]*)$"

SHORT_WORD_BYTES = 48


@dataclass(frozen=True)
class Vocabulary:
    tokens: pa.StringArray
    specials: dict[bytes, int]
    byte_ids: np.ndarray
    """Token id of each byte: row 0 for bytes inside a word, row 1 for the last byte of a word."""
    pairs: pa.Int64Array
    """The two token ids of each merge packed into one integer, ordered by rank."""
    rank_of: dict[int, int]
    merged: np.ndarray
    splitter: Tokenizer
    drops_white_space: bool
    decodes_bytes: bool

    @staticmethod
    def read(path: str | Path) -> "Vocabulary":
        """Load the file on the driver; executors don't need it. Truncation and padding settings are ignored."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        steps = _flatten_steps(spec["normalizer"]) + _flatten_steps(
            spec["pre_tokenizer"]
        )
        decoder_types = [step["type"] for step in _flatten_steps(spec["decoder"])]
        if (
            model["type"] != "BPE"
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            )
            or (
                spec["normalizer"]
                and any(token["normalized"] for token in added_tokens)
            )
            or "ByteLevel" not in (step["type"] for step in steps)
            or decoder_types not in ([], ["ByteLevel"])
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        token_to_id = model["vocab"] | {
            token["content"]: token["id"] for token in added_tokens
        }
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        pairs = [token_to_id[left] << 32 | token_to_id[right] for left, right in merges]
        symbols = [
            chr(code_point)
            for code_point in sorted(_CODE_POINT_TO_BYTE, key=_CODE_POINT_TO_BYTE.get)
        ]
        suffixes = ("", model["end_of_word_suffix"] or "")
        splitter_spec = spec | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        return Vocabulary(
            tokens=pa.array(
                map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
            ),
            specials={token["content"].encode(): token["id"] for token in added_tokens},
            byte_ids=np.array(
                [
                    [token_to_id[symbol + suffix] for symbol in symbols]
                    for suffix in suffixes
                ]
            ),
            pairs=pa.array(pairs, pa.int64()),
            rank_of={pair: rank for rank, pair in enumerate(pairs)},
            merged=np.array(
                [token_to_id[left + right] for left, right in merges], np.int64
            ),
            splitter=Tokenizer.from_str(json.dumps(splitter_spec)),
            drops_white_space=steps == _LOWER_CASE_NORMALISERS
            and all(re.fullmatch(r"<\S+", t["content"]) for t in added_tokens),
            decodes_bytes=bool(decoder_types),
        )

    def split(
        self, texts: pa.Array
    ) -> tuple[pa.ListArray, pa.ListArray, pa.BinaryArray]:
        """Pre-tokenize and dictionary-encode into chunk indices per text, word indices per chunk and distinct words.

        A chunk is a whitespace-delimited substring, or the whole text if the tokenizer preserves whitespace.
        """
        texts = texts.fill_null("").cast(pa.string())
        if not self.drops_white_space:
            words = pa.array(
                map(self._words_of, texts.to_pylist()), pa.list_(pa.binary())
            )
            return to_list_array(
                np.arange(len(texts)), np.ones(len(texts), int)
            ), *_dictionary_encode_lists(words)
        text_chunks, chunks = _dictionary_encode_lists(pc.ascii_split_whitespace(texts))
        letters, punctuation = pc.extract_regex(chunks, _PLAIN_CHUNK_PATTERN).flatten()
        delimited = pc.binary_join_element_wise(
            pc.utf8_lower(letters), punctuation, " "
        )
        fallback_chunks = [
            b" ".join(self._words_of(chunk))
            for chunk in chunks.filter(delimited.is_null()).to_pylist()
        ]
        delimited = pc.replace_with_mask(
            delimited, delimited.is_null(), pa.array(fallback_chunks, pa.string())
        )
        chunk_words, words = _dictionary_encode_lists(
            pc.split_pattern(pc.ascii_trim(delimited, " "), " ")
        )
        return text_chunks, chunk_words, words.cast(pa.binary())

    def merge(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode each word as token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
        sizes = get_value_lengths(words)
        is_special = pc.is_in(
            words, pa.array(list(self.specials), pa.binary())
        ).to_numpy(zero_copy_only=False)
        is_short = (sizes > 0) & (sizes <= SHORT_WORD_BYTES) & ~is_special
        fallback_rows = np.flatnonzero(~is_short)
        results = [
            (
                fallback_rows,
                pa.array(
                    map(self._merge_one, words.take(fallback_rows).to_pylist()),
                    pa.list_(pa.int32()),
                ),
            )
        ]

        # Batch words of equal length into a matrix. A merge shortens a word by one token, moving it to the next batch.
        (data, starts), max_length = get_buffer_and_offsets(words), sizes[is_short].max(
            initial=0
        )
        rows = np.zeros(0, int)
        symbols = np.zeros((0, max_length), np.int64)
        for length in range(max_length, 0, -1):
            new_rows = np.flatnonzero(is_short & (sizes == length))
            is_last_byte = (np.arange(length) == length - 1).astype(int)
            rows = np.concatenate([rows, new_rows])
            symbols = np.vstack(
                [
                    symbols,
                    self.byte_ids[
                        is_last_byte, data[starts[new_rows, None] + np.arange(length)]
                    ],
                ]
            )
            ranks = np.full(symbols.shape, len(self.pairs), np.int32)
            ranks[:, :-1] = self._ranks(symbols[:, :-1] << 32 | symbols[:, 1:])
            merge_pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(rows)), merge_pos]
            is_done = min_rank == len(self.pairs)
            results.append(
                (
                    rows[is_done],
                    to_list_array(
                        symbols[is_done].astype(np.int32).ravel(),
                        np.full(is_done.sum(), length),
                    ),
                )
            )
            rows = rows[~is_done]
            symbols = symbols[~is_done]
            merge_pos = merge_pos[~is_done]
            symbols = np.where(
                np.arange(length - 1) < merge_pos[:, None],
                symbols[:, :-1],
                symbols[:, 1:],
            )
            symbols[np.arange(len(rows)), merge_pos] = self.merged[min_rank[~is_done]]
        return merge_in_row_order(results)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text, including special tokens. Null and unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        sizes = get_value_lengths(ids)
        if tokens.null_count:
            sizes = np.diff(
                sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    sizes_to_offsets(sizes)
                ]
            )
        texts = pc.binary_join(
            to_list_array(tokens.drop_null(), sizes), "" if self.decodes_bytes else " "
        )
        if self.decodes_bytes:
            return pa.array(
                [
                    _symbols_to_bytes(text).decode(errors="replace")
                    for text in texts.to_pylist()
                ],
                pa.string(),
            )
        return texts

    def _words_of(self, text: str) -> list[bytes]:
        parts = [text]
        normalizer = self.splitter.normalizer
        if found_specials := [
            special.decode() for special in self.specials if special.decode() in text
        ]:
            parts = re.split(
                f"({'|'.join(map(re.escape, sorted(found_specials, key=len, reverse=True)))})",
                text,
            )
        words = []
        for segment, special in zip(parts[::2], [*parts[1::2], None]):
            segment = normalizer.normalize_str(segment) if normalizer else segment
            words += (
                _symbols_to_bytes(word)
                for word, _ in self.splitter.pre_tokenizer.pre_tokenize_str(segment)
            )
            words += [special.encode()] if special else []
        return words

    def _ranks(self, pairs: np.ndarray) -> np.ndarray:
        if not pairs.size:
            return pairs
        return (
            pc.index_in(pairs.ravel(), self.pairs)
            .fill_null(len(self.pairs))
            .to_numpy()
            .reshape(pairs.shape)
        )

    def _merge_one(self, word: bytes) -> list[int]:
        """Apply the same merges as ``merge`` to a single word of any length, using a heap for O(n log n) time."""
        if word in self.specials:
            return [self.specials[word]]
        if not word:
            return []
        symbols = [
            *self.byte_ids[0, list(word[:-1])].tolist(),
            int(self.byte_ids[1, word[-1]]),
            None,
        ]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        heap = []

        def get_pair_rank(pos: int) -> int | None:
            if symbols[pos] is None or symbols[next_pos[pos]] is None:
                return None
            return self.rank_of.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        def enqueue(*positions: int) -> None:
            for pos in positions:
                if (rank := get_pair_rank(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))

        enqueue(*range(len(word)))
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank == get_pair_rank(pos):
                symbols[pos], symbols[next_pos[pos]] = int(self.merged[rank]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                enqueue(prev_pos[pos], pos)
        return [symbol for symbol in symbols if symbol is not None]


def merge_in_row_order(parts: list[tuple[np.ndarray, pa.ListArray]]) -> pa.ListArray:
    """Concatenate partial results, given as (row indices, lists) pairs, and restore the original row order."""
    rows, lists = zip(*parts)
    return pa.concat_arrays(lists).take(np.argsort(np.concatenate(rows), kind="stable"))


def _dictionary_encode_lists(lists: pa.ListArray) -> tuple[pa.ListArray, pa.Array]:
    encoded = lists.flatten().dictionary_encode()
    return to_list_array(encoded.indices, get_value_lengths(lists)), encoded.dictionary


def _symbols_to_bytes(symbols: str) -> bytes:
    return symbols.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def _flatten_steps(step: dict | None) -> list[dict]:
    if step and step["type"] == "Sequence":
        return [
            *step.get("normalizers", []),
            *step.get("pretokenizers", []),
            *step.get("decoders", []),
        ]
    return [step] if step else []
