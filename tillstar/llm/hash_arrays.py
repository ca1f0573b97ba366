"""Sorted arrays of 64-bit hashes with counts or ids as values, written by tasks and memory-mapped by readers.

The top 32 bits of a hash select its shard and a bucket of about 16 entries within it, so each entry stores only the
low 32 bits. The false positive rate is about one in 300 million lookups, regardless of size. Values are highly
repetitive, so they are dictionary-encoded per shard. Each shard is one Arrow file.
"""

import shutil
import tempfile
import uuid
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

from tillstar.files import resolve_uri_on_executor
from tillstar.llm.arrays import (
    make_list_array,
    lengths_to_offsets,
    parent_indices,
    row_hashes,
    run_offsets,
    stable_argsort,
)

BUCKET_ENTRIES = 16


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition the hash space into equal-width shards, so that sorted hashes have sorted shard ids."""
    return ((hashes >> 32) * num_shards >> 32).view(np.int64)


@dataclass(frozen=True)
class HashArrays:
    """`shards` files in a `folder` accessible to all executors. If `key_type` is uint64, full hashes are stored."""

    folder: str
    shards: int
    width: int
    key_type: type = np.uint32
    _mapped: dict[int, list[np.ndarray]] = field(
        default_factory=dict, compare=False, repr=False
    )

    def write(self, shard: int, hashes: np.ndarray, values: np.ndarray) -> None:
        """Write a shard's distinct hashes, each with a row of `width` values.

        The write is atomic and idempotent, so task retries are safe.
        """
        num_buckets = len(hashes) // BUCKET_ENTRIES + 1
        keys = hashes.astype(self.key_type)
        bucket = self._bucket_of(hashes, num_buckets)
        sort_keys = (bucket.view(np.uint64) << 32 | keys) << (
            32 - num_buckets.bit_length()
        )
        order = stable_argsort(hashes if self.key_type is np.uint64 else sort_keys)
        encoded = pc.dictionary_encode(row_hashes(values.T))
        codes = encoded.indices.to_numpy()
        unique_idx = np.empty(len(encoded.dictionary), np.int64)
        unique_idx[codes] = np.arange(len(codes))
        arrays = {
            "directory": lengths_to_offsets(
                np.bincount(bucket, minlength=num_buckets)
            ).astype(np.uint32),
            "keys": keys[order],
            "codes": codes.astype(np.min_scalar_type(len(unique_idx)))[order],
            "values": values[unique_idx]
            .astype(np.min_scalar_type(values.max(initial=0)))
            .ravel(),
        }
        batch = pa.record_batch(
            {
                name: make_list_array(array, [len(array)])
                for name, array in arrays.items()
            }
        )
        filesystem, path = self._locate(shard)
        filesystem.create_dir(path.rpartition("/")[0])
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write(batch)
        filesystem.move(temp_path, path)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the value row for each hash, returning zeros if it is absent. Each file is read in ascending order."""
        order = stable_argsort(hashes)
        runs = run_offsets(hashes[order])
        unique_hashes = hashes[order[runs[:-1]]]
        shard_ids = assign_shards(unique_hashes, self.shards)
        values = np.zeros((len(unique_hashes), self.width), np.int64)
        for start, stop in pairwise(run_offsets(shard_ids).tolist()):
            values[start:stop] = self._search(
                int(shard_ids[start]), unique_hashes[start:stop]
            )
        inverse_idx = np.empty_like(order)
        inverse_idx[order] = parent_indices(np.diff(runs))
        return values.take(inverse_idx, axis=0)

    def arrays(self, shard: int) -> list[np.ndarray]:
        """Return a shard's directory, keys, codes and distinct value rows as views of the memory-mapped file."""
        if shard not in self._mapped:
            with self._map(shard) as source:
                *index, values = (
                    column.values.to_numpy()
                    for column in pa.ipc.open_file(source).get_batch(0)
                )
            self._mapped[shard] = [*index, values.reshape(-1, self.width)]
        return self._mapped[shard]

    def _search(self, shard: int, hashes: np.ndarray) -> np.ndarray | int:
        """Look up hashes in one shard, using a vectorised binary search for the last key <= the target in each bucket."""
        directory, keys, codes, values = self.arrays(shard)
        if not len(keys):
            return 0
        target_keys = hashes.astype(self.key_type)
        bucket = self._bucket_of(hashes, len(directory) - 1)
        pos = directory[bucket].astype(np.int64)
        last_pos = directory[bucket + 1].astype(np.int64) - 1
        is_nonempty = pos <= last_pos
        for bit in reversed(range(int((last_pos - pos).max()).bit_length())):
            step = np.minimum(1 << bit, last_pos - pos)
            pos += step * (keys.take(pos + step, mode="clip") <= target_keys)
        is_found = is_nonempty & (keys.take(pos, mode="clip") == target_keys)
        return values.take(codes.take(pos, mode="clip"), axis=0) * is_found[:, None]

    def _bucket_of(self, hashes: np.ndarray, num_buckets: int) -> np.ndarray:
        return assign_shards(hashes * self.shards, num_buckets)

    def _locate(self, shard: int) -> tuple[fs.FileSystem, str]:
        return resolve_uri_on_executor(f"{self.folder}/{shard}.arrow")

    def _map(self, shard: int) -> pa.MemoryMappedFile:
        filesystem, path = self._locate(shard)
        if isinstance(filesystem, fs.LocalFileSystem):
            return pa.memory_map(path)
        # Remote files cannot be memory-mapped, so use a local copy. It is unlinked once open and freed when unmapped.
        with tempfile.NamedTemporaryFile() as local_copy, filesystem.open_input_stream(
            path
        ) as source:
            shutil.copyfileobj(source, local_copy)
            local_copy.flush()
            return pa.memory_map(local_copy.name)
