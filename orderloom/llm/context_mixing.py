"""NumPy implementation of a context-mixing model (Mahoney, 2005).

Each byte is encoded as binary decisions: its Huffman code, conditioned on the previous byte.
Several hashed contexts each predict a decision from counts. A logistic mixer combines the
predictions, with weights gated by how often each context was seen, and an adaptive probability map
(APM) refines the result. The mixer and APM learn online: they predict a block of decisions before
being updated with it. Both are initialised by fitting to a histogram of all training decisions.
"""

import heapq
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np

ORDERS = (3, 5)
"""Context lengths in bytes. An additional context is the current word, up to seven bytes back."""

NUM_CONTEXTS = len(ORDERS) + 1

_NORMALISATION_TABLE = bytes.maketrans(b"\t\n\x0b\x0c\r", b" " * 5).lower()
_SPAN_BYTES = 2**13
_WINDOW_BATCH_SIZE = 2**15
# Blocks start small and grow, because the model learns most at the start of a document.
_FIRST_BLOCK, _LARGEST_BLOCK = 2**12, 2**14
_NUM_NODES = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ORDER_MASKS = np.array([[256**order - 1] for order in ORDERS], np.uint64)
_BYTE_REPEAT_MULTIPLIER = 0x0101010101010101
_ONES, _SPACES, _TOP_BITS = (
    np.uint64(byte * _BYTE_REPEAT_MULTIPLIER) for byte in (1, ord(" "), 128)
)

_SLOT_BATCH_SIZE = 2**16
_PRIOR_COUNT = 0.4
_LOGIT_STEP = 1 / 40
_MAX_LOGIT = 12
# A context's confidence (0 to 3) is the number of these thresholds that its count has reached.
_CONFIDENCE_STEPS = (1, 8, 128)
_GATE_BITS = 2 * NUM_CONTEXTS
_NUM_GATES = 2**_GATE_BITS
_MAP_STEPS = 2 * _MAX_LOGIT + 1
_MIXER_DAMPING = 200
_MAP_DAMPING = 50
_MAX_WEIGHT_STEP = 0.05

# A level encodes a context's confidence and its log odds, quantised to this step.
_LEVEL_STEP = 0.5
_NUM_LEVELS = 4 * (round(2 * _MAX_LOGIT / _LEVEL_STEP) + 1)
_FIT_STEPS = 25
_FIT_DAMPING = 10
_MAX_FIT_STEP = 0.25

NUM_MIXER_STATES = 2 * _NUM_LEVELS**NUM_CONTEXTS
"""A decision's mixer state encodes the level of each context and the observed bit."""


def normalise_text(text: bytes) -> bytes:
    """Lowercase ASCII letters, collapse whitespace and append a line feed as the end marker."""
    normalised = text.translate(_NORMALISATION_TABLE).strip()
    return (
        b" ".join(normalised.split()) if b"  " in normalised else normalised
    ) + b"\n"


class ContextEncoder:
    """Encodes normalised texts as binary decisions and the table slots that predict them."""

    def __init__(self, pair_counts: np.ndarray, table_bits: int) -> None:
        self.shape = (NUM_CONTEXTS, 2**table_bits + _NUM_NODES)
        self.slots = NUM_CONTEXTS * self.shape[1]
        self._hash_shift = np.uint64(64 - table_bits)
        self._table_starts = np.arange(NUM_CONTEXTS)[:, None] * self.shape[1]
        paths = [
            path
            for byte_counts in pair_counts
            for path in _build_huffman_paths(byte_counts)
        ]
        self._lengths = np.array([len(path) for path in paths])
        self._ends = self._lengths.cumsum()
        self._steps = np.array([step for path in paths for step in path], np.int16)

    def decisions(self, text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(slots, bits)`` for each block of a text, with one row of slots per context."""
        return ((slots, bits) for slots, bits, _ in self.decisions_in_lanes([text]))

    def decisions_in_lanes(
        self, texts: Sequence[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, list[int]]]:
        """Batched ``decisions``: yield the next block of each text, concatenated, and the lengths.

        Batching does not change a text's blocks, but pads them with empty ones to keep lanes in sync.
        """
        windows = [_trailing_byte_windows(text) for text in texts]
        sizes = [_FIRST_BLOCK] * len(texts)
        for start in range(0, max(map(len, texts)), _SPAN_BYTES):
            spans = [
                lane_windows[start : start + _SPAN_BYTES] for lane_windows in windows
            ]
            contexts, pairs = self._hashed(np.concatenate(spans, dtype=np.uint64))
            contexts += self._table_starts
            pair_idx, steps = self._spell(pairs)
            bounds = pair_idx.searchsorted([0, *accumulate(map(len, spans))]).tolist()
            offsets, ends = bounds[:-1], bounds[1:]
            while offsets != ends:
                blocks = []
                for lane, (offset, end, size) in enumerate(
                    zip(offsets, ends, sizes, strict=True)
                ):
                    blocks.append(slice(offset, min(offset + size, end)))
                    if offset < end:
                        sizes[lane] = min(2 * size, _LARGEST_BLOCK)
                block_steps = np.concatenate([steps[block] for block in blocks])
                slots = pick(
                    contexts, np.concatenate([pair_idx[block] for block in blocks])
                )
                slots += (block_steps >> 1).astype(np.intp)
                yield slots, block_steps & 1, [
                    block.stop - block.start for block in blocks
                ]
                offsets = [block.stop for block in blocks]

    def count(self, texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield counter indices (two per slot) and their increments for ``texts``.

        Identical (context, byte) events are pre-aggregated, so each is Huffman-encoded only once.
        """
        events_by_context = [[] for _ in range(NUM_CONTEXTS)]
        for windows, counts in _count_windows(texts):
            contexts, pairs = self._hashed(windows)
            for buffer, events in zip(
                events_by_context, contexts << 16 | pairs, strict=True
            ):
                run_ends, run_counts = _aggregate_runs(
                    events[1:] != events[:-1], counts
                )
                buffer.append((pick(events, run_ends), run_counts))
        for table_start in self._table_starts:
            events, counts = map(
                np.concatenate, zip(*events_by_context.pop(0), strict=True)
            )
            # Counters are cheaper to aggregate when sorted by slot.
            order = events.argsort()
            for start in range(0, len(order), _SPAN_BYTES):
                batch = order[start : start + _SPAN_BYTES]
                batch_events = pick(events, batch)
                pair_idx, steps = self._spell(batch_events & 0xFFFF)
                counter_idx = (
                    pick(2 * ((batch_events >> 16) + table_start), pair_idx) + steps
                )
                yield counter_idx, pick(pick(counts, batch), pair_idx)

    def situations(
        self, texts: Sequence[bytes], lookup_levels: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the mixer states of all decisions in ``texts``, with their occurrence counts.

        Identical bytes that match in every context are Huffman-encoded only once.
        """
        for windows, counts in _count_windows(texts):
            contexts, pairs = self._hashed(windows)
            events = contexts << 16 | pairs
            run_ends, run_counts = _aggregate_runs(
                (events[:, 1:] != events[:, :-1]).any(axis=0), counts
            )
            pair_idx, steps = self._spell(pick(pairs, run_ends))
            counter_idx = pick(
                2 * (pick(contexts, run_ends) + self._table_starts), pair_idx
            )
            counter_idx += steps.astype(np.intp)
            states = (steps & 1).astype(np.int32)
            for levels in lookup_levels(counter_idx):
                states *= _NUM_LEVELS
                states += levels
            yield states, pick(run_counts, pair_idx)

    def _hashed(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the context hashes of each window's last byte, and the window's last byte pair."""
        history = windows >> np.uint64(8)
        # The lowest set bit of ``space_flags`` marks the most recent space in the history.
        space_xor = history ^ _SPACES
        space_flags = (space_xor - _ONES) & ~space_xor & _TOP_BITS
        contexts = np.empty((NUM_CONTEXTS, len(windows)), np.uint64)
        np.bitwise_and(history, _ORDER_MASKS, out=contexts[:-1])
        np.bitwise_and(
            history, space_flags ^ (space_flags - np.uint64(1)), out=contexts[-1]
        )
        contexts *= _HASH_MULTIPLIER
        contexts >>= self._hash_shift
        return contexts.view(np.int64), windows.view(np.int64) & 0xFFFF

    def _spell(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Huffman-encode byte pairs, returning each step's pair index and the flattened steps."""
        lengths = pick(self._lengths, pairs)
        ends = lengths.cumsum()
        pair_idx = np.zeros(ends[-1], np.intp)
        pair_idx[ends[:-1]] = 1
        step_idx = pick(pick(self._ends, pairs) - ends, pair_idx.cumsum(out=pair_idx))
        step_idx += np.arange(len(step_idx))
        return pair_idx, pick(self._steps, step_idx)


def pick(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Index the last axis without bounds checking, which would cost more than the lookup."""
    return table.take(places, axis=-1, mode="wrap")


def pack_predictions(counts: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Pack each slot's counts of zeros and ones into 16 bits, given the slot's context index.

    The upper bits hold the log odds. The lower bits have a separate confidence field per context,
    so a bitwise OR of a decision's predictions gives its gate index.
    """
    packed = np.empty(len(counts), np.int16)
    for start in range(0, len(counts), _SLOT_BATCH_SIZE):
        batch = slice(start, start + _SLOT_BATCH_SIZE)
        zeros, ones = counts[batch].T
        logits = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))
        quantised = np.rint(logits.clip(-_MAX_LOGIT, _MAX_LOGIT) / _LOGIT_STEP)
        confidence = np.searchsorted(_CONFIDENCE_STEPS, zeros + ones, side="right")
        packed[batch] = quantised * _NUM_GATES + (confidence << 2 * contexts[batch])
    return packed


def leave_one_out_levels(counts: np.ndarray) -> np.ndarray:
    """Return two levels per slot: one with a 0 bit held out of its counts, and one with a 1 bit.

    Each training decision is evaluated without its own count. Otherwise the longest context would
    always appear correct, and the overfitted model would score unseen text poorly.
    """
    levels = np.empty(counts.shape, np.uint8)
    for bit, held_out in enumerate(np.eye(2, dtype=np.float32)):
        zeros, ones = (counts - held_out).clip(min=0).T
        logits = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))
        quantised = np.rint(
            (logits.clip(-_MAX_LOGIT, _MAX_LOGIT) + _MAX_LOGIT) / _LEVEL_STEP
        )
        levels[:, bit] = 4 * quantised + np.searchsorted(
            _CONFIDENCE_STEPS, zeros + ones, side="right"
        )
    return levels


class Mixer:
    """The online-learning components: the gated weights and the adaptive probability map (APM).

    Their arrays are replaced rather than mutated, so a shallow copy learns independently. Lanes of
    a multi-lane mixer also learn independently, because each has its own gates.
    """

    def __init__(self) -> None:
        self._weights = np.full(
            (NUM_CONTEXTS, _NUM_GATES), 1 / NUM_CONTEXTS, np.float32
        )
        self._corrections = np.zeros(_NUM_GATES * _MAP_STEPS, np.float32)
        self._lesson = None

    def fit(self, states: np.ndarray, counts: np.ndarray) -> None:
        """Fit the weights, then the APM, to a histogram of mixer states by damped Newton steps."""
        bits, *levels = np.unravel_index(states, (2, *[_NUM_LEVELS] * NUM_CONTEXTS))
        gates = sum((level & 3) << 2 * context for context, level in enumerate(levels))
        inputs = (np.array(levels) >> 2) * _LEVEL_STEP - _MAX_LOGIT

        def mix_logits(weights: np.ndarray) -> np.ndarray:
            return (
                (pick(weights, gates) * inputs)
                .sum(axis=0)
                .clip(-_MAX_LOGIT, _MAX_LOGIT)
            )

        def compute_derivatives(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            probs = 1 / (1 + np.exp(-logits))
            return counts * (bits - probs), counts * probs * (1 - probs)

        def sum_by_gate(factors: np.ndarray) -> np.ndarray:
            return np.array(
                [np.bincount(gates, factors * x, _NUM_GATES) for x in inputs]
            )

        weights = self._weights
        for _ in range(_FIT_STEPS):
            errors, variances = compute_derivatives(mix_logits(weights))
            gradients = sum_by_gate(errors) - _FIT_DAMPING * (weights - self._weights)
            hessians = np.array([sum_by_gate(variances * x) for x in inputs]).T
            hessians = hessians + _FIT_DAMPING * np.eye(NUM_CONTEXTS)
            steps = np.linalg.solve(hessians, gradients.T[..., None])[..., 0].T
            weights = weights + steps / np.maximum(
                abs(steps).max(axis=0) / _MAX_FIT_STEP, 1
            )

        logits = mix_logits(weights)
        corrections = self._corrections
        bins = ((logits + _MAX_LOGIT).astype(np.intp) << _GATE_BITS) + gates
        for _ in range(_FIT_STEPS):
            errors, variances = compute_derivatives(logits + corrections[bins])
            gradients = (
                np.bincount(bins, errors, len(corrections)) - _FIT_DAMPING * corrections
            )
            steps = gradients / (
                np.bincount(bins, variances, len(corrections)) + _FIT_DAMPING
            )
            corrections = corrections + steps.clip(-_MAX_FIT_STEP, _MAX_FIT_STEP)
        self._weights, self._corrections = weights.astype(
            np.float32
        ), corrections.astype(np.float32)

    def in_lanes(self, num_lanes: int) -> "Mixer":
        """Return a mixer with one lane per text, each initialised from these weights and APM."""
        mixer = Mixer()
        mixer._weights = np.tile(self._weights, num_lanes)
        mixer._corrections = np.tile(
            self._corrections.reshape(_MAP_STEPS, -1), num_lanes
        ).ravel()
        return mixer

    def code(self, predictions: np.ndarray, bits: np.ndarray) -> float:
        """Apply the update from the previous block and return this block's code length in bits."""
        return self.code_lanes(predictions, bits, [len(bits)])[0]

    def code_lanes(
        self, predictions: np.ndarray, bits: np.ndarray, lengths: Sequence[int]
    ) -> list[float]:
        """Batched ``code``: takes one block per lane, concatenated, with the given ``lengths``."""
        self.learn()
        blocks = [slice(*bounds) for bounds in pairwise(accumulate(lengths, initial=0))]
        gates = (np.bitwise_or.reduce(predictions) & (_NUM_GATES - 1)).astype(np.intp)
        for lane, block in enumerate(blocks[1:], 1):
            gates[block] += lane * _NUM_GATES
        inputs = (predictions >> _GATE_BITS).astype(np.float32)
        weighted = pick(self._weights * _LOGIT_STEP, gates)
        weighted *= inputs
        logits = weighted.sum(axis=0).clip(-_MAX_LOGIT, _MAX_LOGIT)
        bins = (
            (logits + _MAX_LOGIT).astype(np.int32) * (len(blocks) * _NUM_GATES)
        ).astype(np.intp)
        bins += gates
        logits += pick(self._corrections, bins)
        loss_signs = (1 - 2 * bits).astype(np.float32)
        logits *= loss_signs
        inverse_probs = np.exp(logits, out=logits)
        inverse_probs += 1
        self._lesson = inputs, gates, bins, loss_signs, inverse_probs
        code_lengths = np.log2(inverse_probs)
        return [float(code_lengths[block].sum()) for block in blocks]

    def learn(self) -> None:
        """Take a damped gradient step on the last block, averaged over each weight's samples."""
        if self._lesson is None:
            return
        (inputs, gates, bins, loss_signs, inverse_probs), self._lesson = (
            self._lesson,
            None,
        )
        # ``inverse_probs`` is the reciprocal of the probability assigned to the observed bit.
        errors = loss_signs / inverse_probs - loss_signs
        bin_counts = np.bincount(bins, minlength=len(self._corrections))
        gate_counts = bin_counts.reshape(_MAP_STEPS, -1).sum(axis=0)
        inputs *= errors
        steps = np.array(
            [np.bincount(gates, x, len(gate_counts)) for x in inputs], np.float32
        )
        steps *= _LOGIT_STEP / (gate_counts + _MIXER_DAMPING)
        self._weights = self._weights + steps.clip(-_MAX_WEIGHT_STEP, _MAX_WEIGHT_STEP)
        apm_steps = np.bincount(bins, errors, len(bin_counts)) / (
            bin_counts + _MAP_DAMPING
        )
        self._corrections = self._corrections + apm_steps.astype(np.float32)


def _trailing_byte_windows(text: bytes) -> np.ndarray:
    return np.ndarray(len(text), ">u8", b" " * 7 + text, strides=(1,))


def _count_windows(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct eight-byte windows and their counts, in batches of bounded size.

    Windows are sorted from the last byte backwards. Every context ends just before that byte, so a
    single sort makes identical (context, byte) events adjacent for all contexts.
    """
    sort_keys = np.concatenate(
        [_trailing_byte_windows(text).view("<u8") for text in texts], dtype=np.uint64
    )
    sort_keys.sort()
    for start in range(0, len(sort_keys), _WINDOW_BATCH_SIZE):
        batch = sort_keys[start : start + _WINDOW_BATCH_SIZE]
        run_ends, counts = _aggregate_runs(batch[1:] != batch[:-1])
        yield pick(batch, run_ends).byteswap(inplace=True), counts


def _aggregate_runs(
    is_run_end: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's last index and total count, given which items differ from the next."""
    run_ends = np.flatnonzero(np.append(is_run_end, True))
    totals = (
        run_ends + 1 if counts is None else pick(counts.cumsum(), run_ends)
    ).astype(np.uint32)
    totals[1:] -= totals[:-1]
    return run_ends, totals


def _build_huffman_paths(byte_counts: np.ndarray) -> list[list[int]]:
    """Return each byte's path from the root, with each step encoded as ``2 * node + bit``.

    Frequently visited nodes get low indices, so a context's hottest slots are close together.
    """
    paths: list[list[int]] = [[] for _ in byte_counts]
    trees = [
        (count + 1 / _NUM_NODES, [byte])
        for byte, count in enumerate(byte_counts.tolist())
    ]
    heapq.heapify(trees)
    for node in reversed(range(len(trees) - 1)):
        branches = heapq.heappop(trees), heapq.heappop(trees)
        for bit, (_, leaves) in enumerate(branches):
            for byte in leaves:
                paths[byte].insert(0, 2 * node + bit)
        (weight, leaves), (other_weight, other_leaves) = branches
        heapq.heappush(trees, (weight + other_weight, leaves + other_leaves))
    return paths
