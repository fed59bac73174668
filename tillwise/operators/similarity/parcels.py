"""Serialize the vectors that a task sends to the same search bucket into a single payload row.

Each vector is shuffled to many buckets, usually with only a few of its terms. Storing these slices
as separate rows would take several times as many bytes.

The low bits of a term id identify its *family*, which is kept in one bucket as far as it fits. Term
numbering does not affect the matches, but a vector is replicated to fewer buckets when the terms of
a family co-occur.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillwise.functions import blocks
from tillwise.functions.numbers import SCORE_TOLERANCE
from tillwise.functions.packing import (
    to_byte_planes,
    chunks,
    flat,
    from_byte_planes,
    deserialize_payloads,
    serialize_arrays,
)
from tillwise.operators.similarity.sparse_block import (
    Matches,
    CandidateIndex,
    Slots,
    SparseBlock,
)

# Maps a term's document frequency (df) to a positive factor of its weight. The remaining factor
# mostly repeats within a vector, so it compresses well. Any such function gives the same matches.
IdfFunction = Callable[[np.ndarray], np.ndarray]

# Score upper bounds are quantized into logarithmic bands, four per factor of two.
NUM_BANDS = 25
FAMILY_BITS = 14
NUM_FAMILIES = 1 << FAMILY_BITS
# Size of the query term bitmap: a prime number of bits, taking 4 MB.
QUERY_FILTER_BITS = 33_554_393
# Sentinel band marking a load row as the total for a whole family rather than a single term.
WHOLE_FAMILY = -1
LOAD_SCHEMA = "term bigint, band bigint, weights bigint"
PAYLOAD_SCHEMA = "task int, parcel binary"
RESULT_SCHEMA = "task int, matches binary"
_METADATA_COLUMNS = ("id", "asks", "offered", "copy_key")
_THRESHOLD_QUANTIZATION_STEPS = (1 << 16) - 1
_SHAPE_DECIMALS = 14
_FLOAT_TOLERANCE = 4 * np.finfo(float).eps


def uniform_idf(dfs: np.ndarray) -> np.ndarray:
    return np.ones(len(dfs))


class EncodedEntries:
    """A block's terms and weights, encoded for the shuffle.

    Terms are dictionary-encoded, so a payload stores each term and its df once. A weight is the
    product of its term's IDF, its vector's scale and a multiplier that is usually an integer.
    """

    def __init__(self, rows: pa.Table, block: SparseBlock, rarity: IdfFunction):
        self.terms = flat(rows, "terms")
        self.dfs = flat(rows, "dfs")
        factors = block.weights / rarity(self.dfs)
        self.scales = np.ones(len(block.ids))
        is_positive = factors > _FLOAT_TOLERANCE
        np.minimum.at(self.scales, block.row_of[is_positive], factors[is_positive])
        ratios = factors / self.scales[block.row_of]
        rounded = np.rint(ratios)
        self.multiples = np.where(
            np.abs(ratios - rounded) < _FLOAT_TOLERANCE * rounded, rounded, ratios
        )

    def packed(
        self, row_indices: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> dict:
        """Encode one slice of each vector in ``row_indices`` as payload arrays."""
        entries = blocks.expand_ranges(starts, lengths)
        terms, first_indices, codes = np.unique(
            self.terms[entries], return_index=True, return_inverse=True
        )
        multiples = self.multiples[entries]
        byte_multiples = np.where(
            (multiples % 1 == 0) & (multiples < 256), multiples, 0
        ).astype(np.uint8)
        return {
            "lengths": to_byte_planes(lengths),
            "codes": codes.astype(np.min_scalar_type(len(terms))).view(np.uint8),
            "gaps": to_byte_planes(np.diff(terms, prepend=0)),
            "dfs": to_byte_planes(self.dfs[entries[first_indices]]),
            "scales": self.scales[row_indices],
            "multiples": byte_multiples,
            "other_multiples": multiples[byte_multiples == 0],
        }

    @staticmethod
    def unpacked(deserialized: pa.Table, rarity: IdfFunction) -> dict[str, pa.Array]:
        """Decode ``terms``, ``dfs`` and ``weights`` for all slices in deserialized payloads."""
        terms, dfs = [], []
        for payload in zip(
            deserialized["codes"], deserialized["gaps"], deserialized["dfs"]
        ):
            codes, deltas, frequencies = (array.values.to_numpy() for array in payload)
            dictionary = from_byte_planes(deltas).cumsum()
            codes = codes.view(np.min_scalar_type(len(dictionary)))
            terms.append(dictionary[codes])
            dfs.append(from_byte_planes(frequencies)[codes])
        lengths = _numbers(deserialized, "lengths")
        dfs = np.concatenate(dfs)
        multiples = flat(deserialized, "multiples").astype(float)
        multiples[multiples == 0] = flat(deserialized, "other_multiples")
        weights = (
            np.repeat(flat(deserialized, "scales"), lengths) * multiples * rarity(dfs)
        )
        columns = {"terms": np.concatenate(terms), "dfs": dfs, "weights": weights}
        return {
            name: blocks.from_ragged(lengths, values)
            for name, values in columns.items()
        }


class Postings(NamedTuple):
    """Vector entries indexed as targets (side 0) or probes (side 1).

    A probe and a target form a candidate pair if their bands sum to less than ``NUM_BANDS``.
    """

    entries: np.ndarray
    sides: np.ndarray
    bands: np.ndarray


class CommonTerms(NamedTuple):
    """Tile layout for high-frequency terms.

    ``terms`` is sorted ascending, ``loads`` counts the weights shuffled per term, side and band, and
    ``room`` is the tile capacity. Each side is ordered by band and split into chunks of that size.
    A posting is replicated to the tiles that pair its chunk with each chunk of the other side that
    could contain a match.
    """

    terms: np.ndarray
    loads: np.ndarray
    room: int

    def partners(self) -> np.ndarray:
        return -(-self.loads.cumsum(axis=2)[:, ::-1, ::-1] // self.room)

    def tiles(
        self, postings: Postings, terms: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return posting indices, repeated per tile, and tile ids. Non-common terms use tile 0."""
        own_chunks, tile_counts = np.zeros((2, len(terms)), dtype=np.int64) + [[0], [1]]
        is_common = np.isin(terms, self.terms)
        load_index = (
            np.searchsorted(self.terms, terms[is_common]),
            postings.sides[is_common],
            postings.bands[is_common],
        )
        offsets_from_end = _hash_values(ids[is_common]) % self.loads[load_index].clip(1)
        own_chunks[is_common] = (
            self.loads.cumsum(axis=2)[load_index] - 1 - offsets_from_end
        ) // self.room
        tile_counts[is_common] = self.partners()[load_index]
        replicas = np.repeat(np.arange(len(terms)), tile_counts)
        own_chunks = own_chunks[replicas]
        other_chunks = blocks.expand_ranges(np.zeros_like(tile_counts), tile_counts)
        return replicas, np.where(
            postings.sides[replicas],
            (own_chunks << 32) + other_chunks,
            (other_chunks << 32) + own_chunks,
        )


class TopKPruner(NamedTuple):
    """Prunes targets outside every probe's top ``size``, given probe weights >= ``least_weight``.

    For common terms, such as a category, many targets have the same suffix up to a scale factor.
    Every probe ranks those in the same order, so only the top few need to be shuffled.
    """

    size: int
    least_weight: float

    def outclassed(self, block: SparseBlock, targets: np.ndarray) -> np.ndarray:
        """Return entries dominated by ``size`` others for any probe that shares no rarer term."""
        last_entries = np.repeat(block.starts + block.lengths - 1, block.lengths)
        with np.errstate(divide="ignore", invalid="ignore"):
            relative_weights = (block.weights / block.weights[last_entries]).round(
                _SHAPE_DECIMALS
            )
        hashes = blocks.hash_uint64(block.terms.view(np.uint64))
        hashes = blocks.hash_uint64(hashes ^ relative_weights.view(np.uint64))
        prefix_sums = np.cumsum(hashes)
        suffix_hashes = prefix_sums[last_entries] - prefix_sums + hashes
        targets = targets[np.isfinite(relative_weights[targets])]
        groups = pa.array(suffix_hashes[targets]).dictionary_encode().indices.to_numpy()
        in_large_group = np.bincount(groups)[groups] > self.size
        targets = targets[in_large_group]
        groups = groups[in_large_group]
        order = np.lexsort((-block.weights[targets], groups))
        targets = targets[order]
        starts = blocks.find_run_starts(groups[order])
        kth_indices = np.repeat(
            starts + self.size - 1, np.diff(starts, append=len(order))
        )
        excess = np.flatnonzero(np.arange(len(order)) > kth_indices)
        weights = block.weights[targets]
        # Prune only if the margin survives score rounding, or on a tie that lower ids win anyway.
        margin = (weights[kth_indices[excess]] - weights[excess]) * self.least_weight
        return targets[
            excess[
                (margin > SCORE_TOLERANCE)
                | (weights[excess - self.size] == weights[excess])
            ]
        ]


@dataclass(frozen=True)
class VectorPacker:
    """Packs vectors with a ``shard`` and a score threshold (``bar``) into per-bucket payloads.

    Targets whose score bound is below ``floor`` are pruned. If ``depth`` is set, full vectors are
    shuffled and only that many targets are needed per term. For terms with a df above ``rare_df``,
    the ``leading`` column gives the positions of those entries.

    ``family_loads`` counts the weights shuffled per family, excluding common terms. ``contest``, if
    set, prunes targets that cannot reach the top k. ``up_to_df`` restricts postings to terms with
    at most that df. ``asked`` is a bitmap indexed by term modulo ``QUERY_FILTER_BITS``; no target
    is shuffled for a term whose bit is unset.
    """

    rare_df: int
    rarity: IdfFunction
    floor: float = 0.0
    depth: int | None = None
    family_loads: np.ndarray | None = None
    contest: TopKPruner | None = None
    up_to_df: int | None = None
    asked: np.ndarray | None = None

    def loads(
        self, df_threshold: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the weights to shuffle per family, and per term with a df above ``df_threshold``.

        Probe bands are numbered after target bands.
        """
        for rows in chunks(batches):
            block = SparseBlock(rows)
            terms = flat(rows, "terms")
            dfs = flat(rows, "dfs")
            entries, sides, bands = self._visits(rows, block)
            posting_loads = {"term": terms[entries], "band": sides * NUM_BANDS + bands}
            posting_loads = pa.table(
                posting_loads | {"weights": self._pieces(block, entries)[1]}
            )
            totals = posting_loads.filter(dfs[entries] > df_threshold).group_by(
                ["term", "band"], False
            )
            totals = totals.aggregate([("weights", "sum")])
            yield from totals.rename_columns(posting_loads.column_names).to_batches()
            unique_entries = entries[blocks.find_run_starts(entries)]
            totals = sum_loads_by_family(
                terms[unique_entries], self._pieces(block, unique_entries)[1]
            )
            families = np.flatnonzero(totals)
            columns = [families, np.full(len(families), WHOLE_FAMILY), totals[families]]
            yield pa.record_batch(columns, names=posting_loads.column_names)

    def pack(
        self,
        common_terms: CommonTerms,
        num_buckets: int,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches):
            block = SparseBlock(rows)
            terms = flat(rows, "terms")
            postings = self._visits(rows, block)
            ids = block.ids[block.row_of[postings.entries]]
            replicas, tiles = common_terms.tiles(postings, terms[postings.entries], ids)
            tasks = self._buckets(
                common_terms, terms[postings.entries[replicas]], tiles, num_buckets
            )
            shards = rows["shard"].to_numpy()
            encoded = EncodedEntries(rows, block, self.rarity)
            thresholds = (
                rows["bar"].to_numpy().clip(0, 1) * _THRESHOLD_QUANTIZATION_STEPS
            ).astype(np.uint16)
            for task, indices in blocks.grouped(tasks, np.arange(len(tasks))).items():
                entries = postings.entries[replicas[indices]]
                run_starts = blocks.find_run_starts(block.row_of[entries])
                row_indices = block.row_of[entries[run_starts]]
                slot_counts = np.diff(run_starts, append=len(entries))
                slice_starts, lengths = self._pieces(block, entries[run_starts])
                deltas = np.diff(entries, prepend=0)
                deltas[run_starts] = entries[run_starts] - slice_starts
                payload = serialize_arrays(
                    {
                        "id": block.ids[row_indices],
                        "shard": shards[row_indices],
                        "bar": thresholds[row_indices],
                    }
                    | encoded.packed(row_indices, slice_starts, lengths)
                    | {"slots": to_byte_planes(slot_counts), "tiles": tiles[indices]}
                    | {"steps": to_byte_planes(deltas)}
                    | {"sides": postings.sides[replicas[indices]].astype(np.int8)}
                )
                yield pa.record_batch(
                    {"task": pa.array([task], pa.int32()), "parcel": [payload]}
                )

    def _buckets(
        self,
        common_terms: CommonTerms,
        terms: np.ndarray,
        tiles: np.ndarray,
        num_buckets: int,
    ) -> np.ndarray:
        """Range-partition families into buckets of equal load, and hash-partition tiles."""
        cell_keys = _cell_keys(terms, tiles)
        if self.family_loads is None:
            return cell_keys % num_buckets
        loads = self.family_loads
        families = terms % NUM_FAMILIES
        offsets = blocks.lengths_to_offsets(loads)[families] + cell_keys % loads[
            families
        ].clip(1)
        range_buckets = offsets // max(1, -(-loads.sum() // num_buckets))
        return (
            np.where(np.isin(terms, common_terms.terms), cell_keys, range_buckets)
            % num_buckets
        )

    def _pieces(
        self, block: SparseBlock, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of the vector slice that each posting needs."""
        starts, lengths = (
            array[block.row_of[entries]] for array in (block.starts, block.lengths)
        )
        return (
            (starts, lengths) if self.depth else (entries, starts + lengths - entries)
        )

    def _visits(self, rows: pa.Table, block: SparseBlock) -> Postings:
        is_query, is_target, thresholds = (
            rows[name].to_numpy()[block.row_of] for name in ("asks", "offered", "bar")
        )
        probe_mask = is_query & (block.reaches >= thresholds)
        target_mask = is_target & (block.reaches >= self.floor)
        if self.up_to_df:
            is_rare = flat(rows, "dfs") <= self.up_to_df
            probe_mask = probe_mask & is_rare
            target_mask = target_mask & is_rare
        if self.depth:
            target_mask = self._leading(
                rows, block, target_mask & (flat(rows, "dfs") <= self.rare_df)
            )
        elif self.contest:
            target_mask[self.contest.outclassed(block, np.flatnonzero(target_mask))] = (
                False
            )
        if self.asked is not None:
            words, bits = np.divmod(flat(rows, "terms") % QUERY_FILTER_BITS, 64)
            target_mask &= (self.asked[words] >> bits) & 1 == 1
        entries, sides = np.nonzero(np.column_stack([target_mask, probe_mask]))
        entry_bands = _bound_to_band(block.reaches)
        required_bands = _bound_to_band(thresholds / block.reaches)
        return Postings(
            entries,
            sides,
            np.where(
                sides, NUM_BANDS - 1 - required_bands[entries], entry_bands[entries]
            ),
        )

    def _leading(
        self, rows: pa.Table, block: SparseBlock, is_rare: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the entries that may be in their term's top ``depth`` by score bound."""
        top_mask = np.zeros(len(is_rare), dtype=bool)
        entries = np.flatnonzero(is_rare)
        bounds = block.reaches[entries].clip(0, 1)
        top_mask[
            entries[blocks.best_per_owner(block.terms[entries], bounds, self.depth)]
        ] = True
        counts, positions = blocks.to_ragged(rows["leading"])
        top_mask[np.repeat(block.starts, counts) + positions.to_numpy()] = True
        return top_mask


def sum_loads_by_family(terms: np.ndarray, loads: np.ndarray) -> np.ndarray:
    """Sum ``loads`` by term family."""
    return np.bincount(terms % NUM_FAMILIES, loads, NUM_FAMILIES).astype(np.int64)


def pack_full_vectors(
    rarity: IdfFunction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize full vectors, with their role flags and ``copy_key``, into payloads by ``task``."""
    for rows in chunks(batches):
        block = SparseBlock(rows)
        encoded = EncodedEntries(rows, block, rarity)
        metadata = {name: rows[name].combine_chunks() for name in _METADATA_COLUMNS}
        for task, row_indices in blocks.grouped(
            rows["task"].to_numpy(), np.arange(len(rows))
        ).items():
            payload = serialize_arrays(
                {name: column.take(row_indices) for name, column in metadata.items()}
                | encoded.packed(
                    row_indices, block.starts[row_indices], block.lengths[row_indices]
                )
            )
            yield pa.record_batch(
                {"task": pa.array([task], pa.int32()), "parcel": [payload]}
            )


def unpack_full_vectors(payloads: pa.Table, rarity: IdfFunction) -> pa.Table:
    deserialized = deserialize_payloads(payloads["parcel"].drop_null())
    metadata = {
        name: blocks.to_ragged(deserialized[name])[1] for name in _METADATA_COLUMNS
    }
    return pa.table(metadata | EncodedEntries.unpacked(deserialized, rarity))


def unpack_bucket(
    payloads: pa.Table, rarity: IdfFunction
) -> tuple[pa.Table, CandidateIndex]:
    """Decode a bucket into each vector's ``shard`` and rounded-down ``bar``, and a candidate index."""
    deserialized = deserialize_payloads(payloads["parcel"])
    slot_counts, deltas = _numbers(deserialized, "slots"), _numbers(
        deserialized, "steps"
    )
    positions = deltas.cumsum() - np.repeat(
        blocks.lengths_to_offsets(deltas)[blocks.lengths_to_offsets(slot_counts)],
        slot_counts,
    )
    rows = pa.table(
        {name: flat(deserialized, name) for name in ("id", "shard")}
        | {"bar": flat(deserialized, "bar") / _THRESHOLD_QUANTIZATION_STEPS}
        | EncodedEntries.unpacked(deserialized, rarity)
        | {"places": blocks.from_ragged(slot_counts, positions)}
        | {
            name: blocks.from_ragged(slot_counts, flat(deserialized, name))
            for name in ("tiles", "sides")
        }
    )
    rows = rows.drop_columns("dfs").sort_by("id")
    block, (slot_counts, positions) = SparseBlock(rows), blocks.to_ragged(
        rows["places"]
    )
    entries = np.repeat(block.starts, slot_counts) + positions.to_numpy()
    tiles = blocks.to_ragged(rows["tiles"])[1].dictionary_encode().indices.to_numpy()
    cells = (
        pa.array((block.terms[entries] << 32) + tiles)
        .dictionary_encode()
        .indices.to_numpy()
    )
    all_slots = Slots(entries, cells.astype(np.int64))
    is_probe = flat(rows, "sides") == 1
    candidate_index = CandidateIndex(
        block, all_slots.where(is_probe), all_slots.where(~is_probe)
    )
    return rows.select(["shard", "bar"]), candidate_index


def pack_matches(matches: Matches, ids: np.ndarray, shards: np.ndarray) -> pa.Table:
    """Serialize matches, which must be sorted by left row, into one payload per left-row shard."""
    indices_by_shard = blocks.grouped(
        shards[matches.left], np.arange(len(matches.left))
    )
    payloads = []
    for left, right, scores in map(matches.where, indices_by_shard.values()):
        run_starts = blocks.find_run_starts(left)
        arrays = {
            "gaps": to_byte_planes(np.diff(ids[left[run_starts]], prepend=0)),
            "lengths": to_byte_planes(np.diff(run_starts, append=len(left))),
            "others": to_byte_planes(ids[right]),
        }
        payloads.append(serialize_arrays(arrays | {"scores": scores}))
    tasks = pa.array(list(indices_by_shard), pa.int32())
    return pa.table({"task": tasks, "matches": pa.array(payloads, pa.binary())})


def unpack_matches(payloads: pa.Table, rows: pa.Table) -> Iterator[Matches]:
    """Yield the matches for the queries in ``rows``, which must be sorted by ascending id.

    The ``right`` side of each match holds an id rather than a row index.
    """
    query_rows = np.flatnonzero(rows["asks"].to_numpy())
    ids = rows["id"].to_numpy()[query_rows]
    for payload in payloads["matches"].drop_null():
        deserialized = deserialize_payloads([payload])
        planes = (flat(deserialized, name) for name in ("gaps", "lengths", "others"))
        deltas, lengths, other_ids = map(from_byte_planes, planes)
        starts, ends = (
            np.searchsorted(ids, deltas.cumsum(), side) for side in ("left", "right")
        )
        matches = Matches(
            np.repeat(starts, lengths), other_ids, flat(deserialized, "scores")
        )
        matches = matches.where(np.repeat(starts < ends, lengths))
        yield matches._replace(left=query_rows[matches.left])


def _numbers(deserialized: pa.Table, name: str) -> np.ndarray:
    """Decode and concatenate the byte-plane column ``name`` across deserialized payloads."""
    return np.concatenate(
        [from_byte_planes(planes.values.to_numpy()) for planes in deserialized[name]]
    )


def _bound_to_band(bounds: np.ndarray) -> np.ndarray:
    return (-4 * np.log2(bounds.clip(1e-9))).astype(np.int64).clip(0, NUM_BANDS - 1)


def _hash_values(values: np.ndarray) -> np.ndarray:
    return (blocks.hash_uint64(values.astype(np.uint64)) >> np.uint64(16)).astype(
        np.int64
    )


def _cell_keys(terms: np.ndarray, tiles: np.ndarray) -> np.ndarray:
    return _hash_values(_hash_values(terms) ^ tiles)
