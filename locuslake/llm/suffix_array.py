"""Linear-time suffix array and longest common prefix (LCP) construction for one shard of text.

Suffixes are sorted with SA-IS, from Nong, Zhang and Chan, "Linear Suffix Array Construction by
Almost Pure Induced-Sorting" (2009). The LCP computation follows Kärkkäinen, Manzini and Puglisi,
"Permuted Longest-Common-Prefix Array" (2009). A suffix is *S-type* if it is smaller than the next
one and *L-type* if larger. An S-type suffix that follows an L-type one is *leftmost S-type* (LMS).
"""

import numpy as np

from locuslake.llm.arrays import lengths_to_offsets, indices_within_segments, run_starts

_EMPTY = -1
_MIN_LOOKAHEAD = 256


def _classify(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. All suffixes in a run of one symbol share a type."""
    starts = run_starts(text)
    is_s_run = np.append(text[starts[:-1]] < text[starts[1:]], True)
    return np.repeat(is_s_run, np.diff(starts, append=len(text)))


def _induce_sort_pass(
    text: np.ndarray, seeds: np.ndarray, is_induced: np.ndarray
) -> np.ndarray:
    """Sort the suffixes marked `is_induced` from `seeds`, which are sorted by first symbol.

    Buckets are scanned in order, and each suffix inserts the one starting a position earlier at the
    head of that suffix's bucket. Entries up to the first empty slot are final, so they are batched.
    """
    sizes = np.bincount(text[is_induced], minlength=int(text.max()) + 1)
    seed_sizes = np.bincount(text[seeds], minlength=len(sizes))
    heads = lengths_to_offsets(sizes + seed_sizes)
    n_slots = heads[-1]
    slots = np.full(n_slots + 1, _EMPTY, np.int64)
    slots[np.cumsum(sizes)[text[seeds]] + np.arange(len(seeds))] = seeds
    follows_induced = np.append(False, is_induced[:-1])
    cursor, lookahead = 0, _MIN_LOOKAHEAD
    while cursor < n_slots:
        block = slots[cursor : cursor + lookahead]
        gap = block.argmin()
        ready = block[:gap] if block[gap] == _EMPTY else block
        cursor = cursor + len(ready)
        lookahead = max(_MIN_LOOKAHEAD, 4 * len(ready))
        induced = ready[follows_induced[ready]] - 1
        if len(induced):
            symbols = text[induced]
            order = symbols.argsort(kind="stable")
            symbols = symbols[order]
            starts = run_starts(symbols)
            buckets = symbols[starts]
            counts = np.concatenate([starts[1:], [len(symbols)]]) - starts
            slots[(heads[buckets] - starts).repeat(counts) + np.arange(len(order))] = (
                induced[order]
            )
            heads[buckets] += counts
    return slots[:-1][is_induced[slots[:-1]]]


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the L-type and S-type suffixes, each in the order induced by `seeds`."""
    l_suffixes = _induce_sort_pass(text, seeds, ~is_s_type)
    # The right-to-left pass is the same pass over the reversed alphabet. The sentinel is the
    # smallest suffix and is never induced.
    s_suffixes = _induce_sort_pass(
        text.max() - text, l_suffixes[::-1], np.append(is_s_type[:-1], False)
    )
    return l_suffixes, np.append(s_suffixes, len(text) - 1)[::-1]


def _rank_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the zero-based dense rank of each sorted substring."""
    is_new = np.append(False, lengths[1:] != lengths[:-1])
    tied = np.flatnonzero(~is_new)[1:]
    depth = 0
    while len(tied):
        differs = text[starts[tied] + depth] != text[starts[tied - 1] + depth]
        is_new[tied[differs]] = True
        depth += 1
        tied = tied[~differs & (lengths[tied] > depth)]
    return np.cumsum(is_new)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text of at least two symbols, of which only the last is 0."""
    is_s_type = _classify(text)
    is_lms = is_s_type & ~np.append(True, is_s_type[:-1])
    lms_starts = np.flatnonzero(is_lms)
    _, s_suffixes = _induced_sort(
        text, is_s_type, lms_starts[text[lms_starts].argsort(kind="stable")]
    )
    seeds = s_suffixes[is_lms[s_suffixes]]

    lms_indices = (np.cumsum(is_lms) - 1)[seeds]
    ranks = _rank_substrings(
        text, seeds, (np.diff(lms_starts, append=lms_starts[-1]) + 1)[lms_indices]
    )
    if ranks[-1] + 1 < len(ranks):
        reduced = np.empty(len(ranks), np.min_scalar_type(ranks[-1]))
        reduced[lms_indices] = ranks
        seeds = lms_starts[_sort_suffixes(reduced)]

    l_suffixes, s_suffixes = _induced_sort(text, is_s_type, seeds)
    sub_bucket_sizes = np.bincount(2 * text.astype(np.int64) + is_s_type)
    is_s_slot = np.repeat(np.arange(len(sub_bucket_sizes)) % 2 == 1, sub_bucket_sizes)
    suffixes = np.empty(len(text), np.int64)
    suffixes[~is_s_slot], suffixes[is_s_slot] = l_suffixes, s_suffixes
    return suffixes


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic suffix order."""
    if not len(data):
        return np.empty(0, np.int64)
    return _sort_suffixes(np.append(data.astype(np.uint16) + 1, np.uint16(0)))[1:]


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes, comparing eight bytes at a time."""
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    limits = len(data) - np.maximum(left, right)
    lengths = limits.copy()
    tied, depth = np.arange(len(left)), 0
    while len(tied):
        difference = words[left[tied] + depth] ^ words[right[tied] + depth]
        differs = difference != 0
        bits = difference[differs]
        lengths[tied[differs]] = (
            depth + np.bitwise_count((bits - 1) & ~bits).astype(np.int64) // 8
        )
        depth += 8
        tied = tied[~differs & (limits[tied] > depth)]
    return np.minimum(lengths, limits)


def build_permuted_lcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix with its suffix array predecessor, in text order.

    If the same byte precedes both suffixes, the value is one less than at the previous position.
    Only the remaining, irreducible values are computed by direct comparison.
    """
    if not len(data):
        return np.empty(0, np.int64)
    predecessors = np.empty(len(data), np.int64)
    predecessors[suffixes] = np.append(len(data), suffixes[:-1])
    is_reducible = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data[predecessors[1:] - 1]
    )
    irreducible = np.flatnonzero(np.append(True, ~is_reducible))
    lcp_lengths = _common_prefix_lengths(data, irreducible, predecessors[irreducible])
    run_lengths = np.diff(irreducible, append=len(data))
    return np.repeat(lcp_lengths, run_lengths) - indices_within_segments(run_lengths)
