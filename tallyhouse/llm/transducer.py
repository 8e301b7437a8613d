"""A word-to-token-id lexicon stored as a minimal acyclic finite-state transducer (FST) in one flat file.

Each arc consumes a byte and emits token ids. An id is emitted as soon as the input prefix determines
it, and equivalent states are then merged, so words share suffixes as well as prefixes
(Mihov and Maurel, "Direct construction of minimal acyclic subsequential transducers", 2000).
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import (
    to_list_array,
    get_buffer_and_offsets,
    sizes_to_offsets,
    concat_ranges,
    get_value_lengths,
)

END_OF_WORD = 256
NUM_LABELS = 257


def compile_transducer(lexicon: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile a lexicon to bytes: the start state and arc count, then arc keys, targets, output offsets and outputs."""
    states: dict[tuple, int] = {(): 0}

    def build_state(
        entries: list[tuple[bytes, tuple]], depth: int, num_emitted: int
    ) -> int:
        arcs = []
        for label, group in groupby(
            entries,
            lambda entry: entry[0][depth] if depth < len(entry[0]) else END_OF_WORD,
        ):
            group = list(group)
            output_prefix = (
                group[0][1]
                if len(group) == 1
                else commonprefix([ids for _, ids in group])
            )
            arcs.append(
                (
                    label,
                    (
                        0
                        if label == END_OF_WORD
                        else build_state(group, depth + 1, len(output_prefix))
                    ),
                    output_prefix[num_emitted:],
                )
            )
        return states.setdefault(tuple(sorted(arcs)), len(states))

    start = build_state(
        sorted((word, tuple(ids)) for word, ids in lexicon.items()), 0, 0
    )
    arcs = [
        (state_id * NUM_LABELS + label, *rest)
        for outgoing_arcs, state_id in states.items()
        for label, *rest in outgoing_arcs
    ]
    keys, targets, outputs = zip(*arcs) if arcs else ((), (), ())
    offsets = sizes_to_offsets([len(output) for output in outputs])
    ids = [token_id for output in outputs for token_id in output]
    return np.array(
        [start, len(arcs), *keys, *targets, *offsets, *ids], "<i8"
    ).tobytes()


class Transducer:
    """A compiled transducer, memory-mapped so that all workers on a host share one copy."""

    def __init__(self, path: str):
        content = np.asarray(np.memmap(path, "<i8", "r"))
        self.start, num_arcs = content[:2]
        self.keys, self.targets, self.offsets, self.outputs = np.split(
            content[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]
        )

    def look_up(self, words: pa.BinaryArray) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words found in the lexicon and their token ids. Each step advances all words by one byte."""
        (data, starts), lengths = get_buffer_and_offsets(words), get_value_lengths(
            words
        )
        is_known = np.zeros(len(words), bool)
        rows = np.arange(len(words) if len(self.keys) else 0)
        states = np.full(len(rows), self.start)
        emissions_by_depth = [np.zeros((2, 0), int)]
        while len(rows):
            depth = len(emissions_by_depth) - 1
            has_next_byte = lengths[rows] > depth
            labels = np.full(len(rows), END_OF_WORD)
            labels[has_next_byte] = data[starts[rows[has_next_byte]] + depth]
            keys = states * NUM_LABELS + labels
            arcs = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            has_arc = self.keys[arcs] == keys
            is_known[rows[has_arc & ~has_next_byte]] = True
            has_output = has_arc & (self.offsets[arcs + 1] > self.offsets[arcs])
            emissions_by_depth.append(np.stack([rows[has_output], arcs[has_output]]))
            rows = rows[has_arc & has_next_byte]
            states = self.targets[arcs[has_arc & has_next_byte]]
        emissions = np.hstack(emissions_by_depth)
        emissions = emissions[:, is_known[emissions[0]]]
        rows, arcs = emissions[:, np.argsort(emissions[0], kind="stable")]
        output_lengths = self.offsets[arcs + 1] - self.offsets[arcs]
        ids = self.outputs[concat_ranges(self.offsets[arcs], output_lengths)].astype(
            np.int32
        )
        return is_known, to_list_array(
            ids, np.bincount(rows, output_lengths, len(words)).astype(int)[is_known]
        )
