"""Shuffle large numbers of tiny records by batching them into compressed Arrow tables.

Spark's per-row overhead exceeds the size of a four-byte fingerprint, so each task batches all its
records for one address into a single row, a *packet*. With millions of addresses, packets would
shrink back to one record each, so they are routed through a multi-stage shuffle in which each stage
resolves one digit of the address.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from purlin.llm.arrays import mix64, run_start_mask

PACKET_SCHEMA = "stop long, parcel binary"


def serialize_table(records: pa.Table) -> bytes:
    """Serialize a table as a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, records.schema, options=options) as stream:
        stream.write_table(records)
    return sink.getvalue().to_pybytes()


def deserialize_tables(payloads: Iterable[bytes]) -> pa.Table:
    """Deserialize one or more Arrow IPC streams into a single table."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    tables = [
        pa.ipc.open_stream(payload, options=options).read_all() for payload in payloads
    ]
    return pa.concat_tables(tables).combine_chunks()


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes packets from about ``places`` senders to as many addresses, ``fan_out`` per hop."""

    places: int
    fan_out: int

    @property
    def hops(self) -> int:
        """The number of shuffles from sender to destination address."""
        return max(1, math.ceil(math.log(self.places, self.fan_out)))

    def send(self, records: pa.Table, sender: int, hop: int = 1) -> pa.Table:
        """Batch records with a bigint ``address`` into one ``PACKET_SCHEMA`` row per next hop."""
        shuffle_keys = records["address"].to_numpy()
        if hop < self.hops:
            radix = math.ceil(self.places ** (1 / self.hops))
            sender_bucket = mix64(np.array([sender])) % radix ** (self.hops - hop)
            shuffle_keys = (
                sender_bucket * radix**hop + mix64(shuffle_keys) % radix**hop
            ).astype(np.int64)
        order = np.argsort(shuffle_keys, kind="stable")
        group_starts = np.flatnonzero(run_start_mask(shuffle_keys[order]))
        payloads = [
            serialize_table(records.take(indices))
            for indices in np.split(order, group_starts)[1:]
        ]
        return pa.table(
            {
                "stop": shuffle_keys[order[group_starts]],
                "parcel": pa.array(payloads, pa.binary()),
            }
        )

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Run the remaining shuffles so each packet's ``stop`` is the address of its records."""
        for hop in range(2, self.hops + 1):
            packets = self._resend(packets, lambda records: records, hop)
        return packets

    def answer(
        self, packets: DataFrame, handler: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        """Call ``handler`` once per address with all its records, and deliver the results."""
        return self.deliver(self._resend(self.deliver(packets), handler, 1))

    def _resend(
        self, packets: DataFrame, transform: Callable[[pa.Table], pa.Table], hop: int
    ) -> DataFrame:
        def forward_group(group: pa.Table) -> pa.Table:
            records = deserialize_tables(
                payload.as_buffer() for payload in group["parcel"]
            )
            return self.send(transform(records), group["stop"][0].as_py(), hop)

        return packets.groupBy("stop").applyInArrow(forward_group, PACKET_SCHEMA)
