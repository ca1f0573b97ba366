"""Convert a stream of row versions into a signed changelog for maintaining sums incrementally."""

import json
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat_ws,
    create_map,
    explode,
    from_json,
    lit,
    pmod,
    split,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillstar.functions import alias_columns

STATE_SHARDS = 16_384


def to_signed_changelog(
    stream_df: DataFrame,
    key: Column,
    rank: Column,
    value: Column,
    num_shards: int = STATE_SHARDS,
) -> DataFrame:
    """When a key gets a row of higher `rank`, emit its `value` fields with `sign` 1 and retract the old ones with -1.

    `rank` must be a string without spaces, and `value` a struct. Spark's state store holds the top-ranked row per key.
    Calling Python for each state group costs far more than comparing rows, so keys are hashed into `num_shards` groups.
    A micro-batch rewrites only the shards it changes. `num_shards` must stay fixed for the lifetime of a checkpoint.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep each Arrow batch's top-ranked row per key before the shuffle, to avoid skew from hot keys."""
        for batch in batches:
            top_entries = (
                pa.table(batch)
                .group_by("key", use_threads=False)
                .aggregate([("entry", "max")])
            )
            yield from top_entries.rename_columns(["key", "entry"]).to_batches()

    def update_shard_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored_entries = (
            json.loads(zlib.decompress(state.get[0])) if state.exists else {}
        )
        updates = {}
        for batch in batches:
            for entry_key, entry in zip(
                batch["key"].tolist(), batch["entry"].tolist(), strict=True
            ):
                if entry > (
                    updates.get(entry_key) or stored_entries.get(entry_key, "")
                ):
                    updates[entry_key] = entry
        if updates:
            state.update(
                (zlib.compress(json.dumps(stored_entries | updates).encode(), level=1),)
            )
            yield pd.DataFrame(
                {
                    "new": list(updates.values()),
                    "old": list(map(stored_entries.get, updates)),
                },
                dtype=object,
            )

    # Serialise keys as JSON so that any type becomes a string and null is treated like any other key.
    entries_df = stream_df.select(
        *alias_columns(
            key=to_json(array(key)), entry=concat_ws(" ", rank, to_json(value))
        )
    )
    shard_id = pmod(xxhash64("key"), lit(num_shards))
    by_shard = (
        entries_df.mapInArrow(pre_aggregate, entries_df.schema.toNullable())
        .withColumn("shard", shard_id)
        .groupBy("shard")
    )
    changes_df = by_shard.applyInPandasWithState(
        update_shard_state,
        "new string, old string",
        "entries binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    changelog_df = changes_df.select(
        explode(create_map(lit(1), "new", lit(-1), "old")).alias("sign", "entry")
    ).dropna()
    parsed_value = from_json(
        split("entry", " ", 2)[1], stream_df.select(value).schema[0].dataType
    )
    return changelog_df.select("sign", parsed_value.alias("value")).select(
        "sign", "value.*"
    )
